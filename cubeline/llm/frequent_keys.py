"""Joins that neither gather a frequent key in one task nor send large tables to all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeline.sources.storage import folder_bytes, job_folder

#: A key counts as frequent from this part of all rows on, so there are at most as many frequent keys.
FREQUENT_PART = 1000
#: Stored tables up to this size are broadcast.
BROADCAST_BYTES = 64 << 20


def join_by_key(rows: DataFrame, lookup: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner join with ``lookup``, which holds each key once with the number ``size`` of its rows.

    The frequent keys, never more than :data:`FREQUENT_PART`, are broadcast, so their rows stay
    where they are; only rows of other keys are shuffled. Both tables should be stored ones.
    """
    frequent = F.col(size) * FREQUENT_PART >= F.lit(max(1, rows.count()))
    few = F.broadcast(lookup.where(frequent))
    rest = rows.join(F.broadcast(lookup.where(frequent).select(*keys)), keys, "left_anti")
    return rows.join(few, keys).unionByName(rest.join(lookup.where(~frequent), keys))


def stored_lookup(table: DataFrame, kind: str) -> DataFrame:
    """The table, written once and read back; broadcast in joins if its files are small enough."""
    spark = table.sparkSession
    folder = job_folder(spark, kind)
    table.write.parquet(folder)
    stored = spark.read.parquet(folder)
    return F.broadcast(stored) if folder_bytes(spark, folder) <= BROADCAST_BYTES else stored
