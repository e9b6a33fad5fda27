"""Keeping the consolidated cells and the payload current as cells keep landing.

A run receives the cells landed since the previous run (a cutoff window, or
one streaming micro-batch) and the release metadata as known at that time:

1. The run's cells are added to the log of landed cells, without sorting or
   merging them: what was logged before is never written again.
2. Release acceptance is recomputed from merged per-release flags (bool_or,
   so order and repeats do not matter), the responses and the metadata.
3. The run's cells compete with the stored winners of the regions they touch.
   Logged cells are only read again for releases whose acceptance, priority,
   exclusions or member texts changed: all their cells compete anew, and where
   such a release held a cell, so do that cell's figures of all other releases,
   so a newly rejected release loses its rows and the next-best cells return.

Both tables are :class:`RegionStore` tables; a run commits under its run id,
so a stopped run can be repeated and a finished one is skipped.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeline.config import DEFAULT_CONFIG, CubeConfig
from cubeline.functions.scalars import parse_measure
from cubeline.operators import consolidate as C
from cubeline.operators import hierarchy as H
from cubeline.operators.labels import apply_labels
from cubeline.schemas import CONSOLIDATED, PAYLOAD
from cubeline.sources import cells as S
from cubeline.sources.region_store import RegionStore
from cubeline.sources.storage import folder_bytes

LOGGED = T.StructType([
    T.StructField("region_code", T.StringType()), T.StructField("code_4", T.StringType()),
    T.StructField("age", T.StringType()), T.StructField("year", T.StringType()),
    T.StructField("source_table", T.StringType()), T.StructField("response_id", T.LongType()),
    T.StructField("cell_pos", T.IntegerType()), T.StructField("value", T.DoubleType()),
    T.StructField("short_key", T.BooleanType()), T.StructField("empty_values", T.BooleanType()),
])
# consolidated cells with the position that they landed at, which decides between cells of one release
WINNERS = T.StructType([*CONSOLIDATED.fields, LOGGED["response_id"], LOGGED["cell_pos"]])


def logged_cells(landed_cells: DataFrame) -> DataFrame:
    """Landed cells as the log keeps them: key, position, number and what is wrong with them."""
    flags = [column.alias(name) for name, column in S.bad_cell_flags().items()]
    cells = S.cube_scan(landed_cells.select("*", *flags), dedupe=False, carry=("short_key", "empty_values"))
    return cells.withColumn("value", parse_measure("value")).select(*LOGGED.names)


def _digests(df: DataFrame, key: str) -> DataFrame:
    """(key, digest) with an order-independent digest of all rows of each key."""
    nulls = [F.col(c).isNull() for c in df.columns]
    return df.groupBy(key).agg(F.sum(F.xxhash64(*df.columns, *nulls).cast("decimal(38,0)")).cast("string").alias("digest"))


def changed_releases(before: list[DataFrame], now: list[DataFrame]) -> DataFrame:
    """(source_table) of the releases whose rows differ between two states of the same tables."""
    old, new = (
        reduce(DataFrame.unionByName, (_digests(t, "source_table").withColumn("part", F.lit(k)) for k, t in enumerate(tables)))
        for tables in (before, now)
    )
    both = new.join(old.withColumnRenamed("digest", "old_digest"), ["source_table", "part"], "full")
    return both.where(~F.col("digest").eqNullSafe(F.col("old_digest"))).select("source_table").distinct()


def table_fingerprint(df: DataFrame) -> str:
    """An order-independent checksum of a table's rows (one small aggregate)."""
    row = df.select(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*df.columns)).alias("x")
    ).collect()[0]
    return f"{row['n']}:{row['x']}"


class IncrementalConsolidation:
    """The consolidated cell table of a stream of landed cells, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, config: CubeConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.root = root.rstrip("/")
        self.config = config
        self.cells = RegionStore(spark, f"{self.root}/cells", WINNERS)

    def _stored(self, name: str, rows: DataFrame) -> str:
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        return folder

    def _competing(self, batch: DataFrame, log: DataFrame, changed: DataFrame) -> tuple[DataFrame, list[str]]:
        """The cells among which this run's winners are, and the regions that they replace."""
        names = [n for n in LOGGED.names if n not in ("short_key", "empty_values")]
        incoming = batch.join(changed, "source_table", "left_anti").unionByName(log.join(changed, "source_table", "left_semi")).select(*names)
        winners = self.cells.read().select(*names)
        withdrawn = winners.join(changed, "source_table", "left_semi")
        # at most two rows for each region of the fixed region list
        touched = incoming.select("region_code", F.lit(False).alias("lost")).unionByName(
            withdrawn.select("region_code", F.lit(True).alias("lost"))).where(F.col("region_code").isNotNull()).distinct().collect()
        regions, lost = sorted({r["region_code"] for r in touched}), sorted({r["region_code"] for r in touched if r["lost"]})
        within = lambda some: F.col("region_code").isin(some)
        competing = incoming.unionByName(winners.where(within(regions)).join(changed, "source_table", "left_anti"))
        if lost:
            open_keys = withdrawn.select(*[F.col(k).alias(f"_{k}") for k in C.CELL_KEY])
            others = log.where(within(lost)).join(changed, "source_table", "left_anti").select(*names)
            same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in C.CELL_KEY))
            competing = competing.unionByName(others.join(open_keys, same, "left_semi"))
        return competing, regions

    def apply(
        self,
        run_id: str,
        new_landed: DataFrame,
        releases: DataFrame,
        responses: DataFrame,
        cube_variables: DataFrame,
        meta: dict | None = None,
    ) -> bool:
        """Merge one run's landed cells; returns False when the run was already committed."""
        if self.cells.has_run(run_id):
            return False
        last = self.cells.latest()
        state = last.meta if last else {}
        read = self.spark.read.parquet
        folders = [*state.get("landed", []), self._stored("landed", logged_cells(new_landed))]
        batch, log = (self.spark.read.schema(LOGGED).parquet(*some) for some in (folders[-1:], folders))

        seen = [batch.withColumn("has_cells", F.lit(True)), *([read(state["release_flags"])] if last else [])]
        flags = self._stored("release_flags", S.merge_release_flags(*seen))
        rejected = S.reject_bad_sources(releases, responses, None, cube_variables, self.config, landed_flags=read(flags))
        ranks = self._stored("precedence", C.release_precedence(
            releases, rejected, S.excluded_age_codes(cube_variables, self.config)))
        texts = self._stored("members", S.member_labels(cube_variables, self.config))
        precedence, members = read(ranks), read(texts)

        if last:
            changed = self._stored("changed", changed_releases([read(state["precedence"]), read(state["members"])], [precedence, members]))
            competing, regions = self._competing(batch, log, read(changed))
        else:
            competing = batch
            regions = sorted(r[0] for r in batch.select("region_code").distinct().collect() if r[0] is not None)
        winners = C.winning_cells(competing, precedence, members, self.config)
        self.cells.commit(run_id, winners, regions, {
            **(meta or {}), "regions": regions, "landed": folders, "release_flags": flags, "precedence": ranks, "members": texts})
        return True

    def table(self) -> DataFrame:
        """The stored consolidated cells after the last committed run."""
        return self.cells.read().select(*CONSOLIDATED.names)


def labels_fingerprint(level_labels: DataFrame) -> str:
    """An order-independent checksum of the label table."""
    return table_fingerprint(level_labels.select("level", "code", "label"))


class IncrementalPayload:
    """The payload of a :class:`IncrementalConsolidation` table, rebuilt per changed region.

    Every payload row belongs to one region and depends only on that region's
    consolidated cells and on the labels, so a region whose cells did not
    change keeps its stored rows, also when they were written anew, and a
    label change rebuilds all regions.
    """

    def __init__(self, spark: SparkSession, root: str, config: CubeConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.config = config
        self.store = RegionStore(spark, f"{root.rstrip('/')}/payload", PAYLOAD)

    def refresh(self, run_id: str, cells: RegionStore, level_labels: DataFrame) -> list[str]:
        """Rebuild the regions whose cells changed since the last refresh; returns them."""
        if self.store.has_run(run_id):
            return []
        current = cells.latest()
        entries = current.entries if current else {}
        fingerprint = labels_fingerprint(level_labels)
        last = self.store.latest()
        seen, digests = (last.meta["cells"], last.meta.get("digests", {})) if last else ({}, {})
        written = sorted(r for r in set(entries) | set(seen) if entries.get(r) != seen.get(r))
        # one digest per region, so bounded by the region list
        now = {r["region_code"]: r["digest"] for r in _digests(cells.read(written, commit=current).select(*CONSOLIDATED.names), "region_code").collect()}
        if last is None or last.meta["labels"] != fingerprint:
            regions = sorted(set(entries) | set(seen))
        else:
            regions = [r for r in written if now.get(r) != digests.get(r)]
        digests = {r: d for r, d in digests.items() if r not in written} | now
        facts = H.prepare_facts(cells.read(regions, commit=current), self.config)
        size = sum(folder_bytes(self.spark, folder) for folder in {entries[r] for r in regions if r in entries})
        payload = apply_labels(H.unlabelled_payload(facts, self.config, size), level_labels)
        self.store.commit(run_id, payload, regions, {
            "labels": fingerprint, "cells": entries, "digests": digests, "regions": regions})
        return regions

    def table(self) -> DataFrame:
        return self.store.read()
