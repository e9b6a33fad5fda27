"""Relabelling the payload with English labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeline.operators.joins import broadcast_if_small
from cubeline.sources.sheets import unique_labels


def apply_labels(payload: DataFrame, level_labels: DataFrame) -> DataFrame:
    """Replace ``label`` with the English label of (level, code) where one exists.

    Row count never changes: a repeated (level, code) in ``level_labels``
    fails the job. Applying it twice gives the same result as once. The label
    table comes from the fixed workbook and is broadcast after a size check.
    """
    columns = payload.columns
    labels = unique_labels(level_labels).select("level", "code", F.col("label").alias("_english"))
    joined = payload.join(broadcast_if_small(labels), ["level", "code"], "left")
    return joined.withColumn("label", F.coalesce("_english", "label")).select(*columns)
