"""A stored table replaced one region at a time.

Upserts without a table format: every commit writes the new rows of the
regions it changes into a fresh folder (files sorted by ``region_code``, so
that readers skip the parts of other regions) and then a manifest naming, for every region, the folder that holds its current
rows. A commit is visible only once its manifest is complete, so a stopped
run leaves the previous state intact, and commits are keyed by a run id, so
running a run twice changes nothing.

The manifest has one row per region. Regions come from the fixed region
list, so reading it on the driver is bounded by that list, not by the data.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeline.sources.storage import is_complete, list_folders, path_exists

_ENTRIES = T.StructType([T.StructField("region_code", T.StringType()), T.StructField("folder", T.StringType())])
_COMMIT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("run_id", T.StringType()), T.StructField("meta", T.StringType()),
])


@dataclass
class Commit:
    """One complete commit: its sequence number, run id, metadata and region folders."""

    seq: int
    run_id: str
    meta: dict
    folder: str
    entries: dict[str, str] = field(default_factory=dict)


class RegionStore:
    """A table of rows keyed by ``region_code``, replaced region by region."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._commits: list[Commit] | None = None

    # ---- reading ----------------------------------------------------------
    def _commit_folders(self) -> list[str]:
        return [f for f, _ in list_folders(self.spark, f"{self.root}/manifest")]

    def _load(self, folder: str) -> Commit | None:
        if not is_complete(self.spark, f"{folder}/commit"):
            return None
        row = self.spark.read.schema(_COMMIT).parquet(f"{folder}/commit").collect()[0]
        entries = {r["region_code"]: r["folder"] for r in self.spark.read.schema(_ENTRIES).parquet(f"{folder}/entries").collect()}
        return Commit(row["seq"], row["run_id"], json.loads(row["meta"]), folder, entries)

    def commits(self) -> list[Commit]:
        """All complete commits, oldest first (bounded by the number of runs).

        Loaded once per store object; this object's own commits are appended.
        A store has one writer at a time.
        """
        if self._commits is None:
            loaded = [self._load(f) for f in self._commit_folders()]
            self._commits = sorted([c for c in loaded if c is not None], key=lambda c: c.seq)
        return list(self._commits)

    def latest(self) -> Commit | None:
        done = self.commits()
        return done[-1] if done else None

    def has_run(self, run_id: str) -> bool:
        return any(c.run_id == run_id for c in self.commits())

    def read(self, regions: list[str] | None = None, commit: Commit | None = None) -> DataFrame:
        """Current rows, optionally of some regions only (other regions are skipped)."""
        commit = commit if commit is not None else self.latest()
        empty = self.spark.createDataFrame([], self.schema)
        if commit is None:
            return empty
        wanted = commit.entries if regions is None else {r: commit.entries[r] for r in regions if r in commit.entries}
        by_folder: dict[str, list[str]] = {}
        for region, folder in wanted.items():
            by_folder.setdefault(folder, []).append(region)
        out = empty
        for folder, regs in sorted(by_folder.items()):
            if not path_exists(self.spark, folder):
                continue
            part = self.spark.read.schema(self.schema).parquet(folder).where(F.col("region_code").isin(sorted(regs)))
            out = out.unionByName(part.select(*self.schema.names))
        return out

    # ---- writing ----------------------------------------------------------
    def commit(self, run_id: str, rows: DataFrame, regions: list[str], meta: dict | None = None) -> Commit:
        """Replace the rows of ``regions`` with ``rows`` (which must lie in those regions)."""
        previous = self.latest()
        seq = previous.seq + 1 if previous else 0
        entries = dict(previous.entries) if previous else {}
        if regions:
            data = f"{self.root}/data/{seq:012d}-{uuid.uuid4().hex}"
            # Sorted files instead of a folder for each region: a commit writes as many files
            # as its rows need, and rows stay in the task that made them.
            rows.select(*self.schema.names).sortWithinPartitions("region_code").write.parquet(data)
            entries.update({r: data for r in regions})
        folder = f"{self.root}/manifest/{seq:012d}-{uuid.uuid4().hex}"
        self.spark.createDataFrame(sorted(entries.items()), _ENTRIES).coalesce(1).write.parquet(f"{folder}/entries")
        commit_row = [(seq, run_id, json.dumps(meta or {}, sort_keys=True))]
        self.spark.createDataFrame(commit_row, _COMMIT).coalesce(1).write.parquet(f"{folder}/commit")
        done = Commit(seq, run_id, meta or {}, folder, entries)
        self._commits = self.commits() + [done]
        return done
