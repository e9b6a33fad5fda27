"""The cube build as one object of lazily planned, stored stages.

Stages that later steps reuse, the consolidated cells and the payload, are
written as tables in the shared storage folder and read back, which cuts
their lineage (a lost executor recomputes from the stored table, not from
the landed files) and lets Spark scan them with pruning afterwards.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeline.config import DEFAULT_CONFIG, CubeConfig
from cubeline.functions.scalars import parse_measure
from cubeline.operators import consolidate as C
from cubeline.operators import hierarchy as H
from cubeline.operators.labels import apply_labels
from cubeline.schemas import CONSOLIDATED, PAYLOAD, PAYLOAD_COLUMNS
from cubeline.sources import cells as S
from cubeline.sources.payload_store import current_payload
from cubeline.sources.sheets import build_level_labels
from cubeline.sources.storage import files_state, folder_bytes, job_folder, shared_root
from cubeline.sources.tables import Inputs


PAYLOAD_INPUTS = ["landed_cells", "responses", "releases", "cube_variables", "sheet_cells"]


class CubeBuild:
    """Plans and stores the stages of the cube for one folder of landed tables."""

    def __init__(self, spark: SparkSession, root: str, config: CubeConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.inputs = Inputs(spark, root)
        self.config = config
        self._winners_bytes = 0  # stored size of the winners, once written

    # ---- releases -------------------------------------------------------
    @cached_property
    def landed_bytes(self) -> int:
        """Stored size of the landed cells."""
        return folder_bytes(self.spark, f"{self.inputs.root.rstrip('/')}/landed_cells.parquet")

    def raw_cells(self, dedupe: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
        return S.cube_scan(self.inputs.landed_cells, dedupe=dedupe, by=by, source_bytes=self.landed_bytes if dedupe else 0)

    def members(self) -> DataFrame:
        return S.member_labels(self.inputs.cube_variables, self.config)

    def excluded_ages(self) -> DataFrame:
        return S.excluded_age_codes(self.inputs.cube_variables, self.config)

    def rejected_plan(self) -> DataFrame:
        i = self.inputs
        return S.reject_bad_sources(i.releases, i.responses, i.landed_cells, i.cube_variables, self.config)

    @cached_property
    def rejected(self) -> DataFrame:
        """The rejected releases with reasons, written as a report and read back."""
        folder = job_folder(self.spark, "rejected_releases")
        self.rejected_plan().write.parquet(folder)
        return self.spark.read.parquet(folder)

    def precedence(self) -> DataFrame:
        return C.release_precedence(self.inputs.releases, self.rejected, self.excluded_ages())

    # ---- consolidation --------------------------------------------------
    def winners_plan(self) -> DataFrame:
        """Winning cells with raw value text (the rows after the code exclusion)."""
        return C.winning_cells(self.raw_cells(dedupe=False), self.precedence(), self.members(), self.config,
                               carry=("landed_at",))

    @cached_property
    def winners(self) -> DataFrame:
        """Winning cells with their release position and raw value, written as a table."""
        folder = job_folder(self.spark, "consolidated_cells")
        plan = self.winners_plan().select(
            *[c.name for c in CONSOLIDATED.fields if c.name != "value"],
            parse_measure("value").alias("value"), F.col("value").alias("value_text"),
            "priority", "response_id", "cell_pos", "landed_at",
        )
        plan.write.parquet(folder)
        self._winners_bytes = folder_bytes(self.spark, folder)
        return self.spark.read.parquet(folder)

    @property
    def consolidated(self) -> DataFrame:
        """Consolidated cells: one per (region, code, age, year), the newest release winning."""
        return self.winners.select(*[c.name for c in CONSOLIDATED.fields])

    # ---- facts and payload ----------------------------------------------
    def facts(self, checked: bool = True) -> DataFrame:
        facts = H.prepare_facts(self.consolidated, self.config)
        return H.require_rows(self.consolidated, facts) if checked else facts

    def level_labels(self) -> DataFrame:
        return build_level_labels(self.inputs.sheet_cells, self.config)

    def unlabelled_payload(self) -> DataFrame:
        facts = self.facts()
        return H.unlabelled_payload(facts, self.config, self._winners_bytes)

    def payload_plan(self) -> DataFrame:
        return apply_labels(self.unlabelled_payload(), self.level_labels())

    @cached_property
    def payload(self) -> DataFrame:
        """The labelled payload, written partitioned by level and read back."""
        folder = job_folder(self.spark, "payload")
        self.payload_plan().select(*PAYLOAD_COLUMNS).write.partitionBy("level").parquet(folder)
        return self.spark.read.schema(PAYLOAD).parquet(folder).select(*PAYLOAD_COLUMNS)

    @cached_property
    def served(self) -> DataFrame:
        """The labelled payload as stored for the present state of the input tables; built only after a change.

        Queries that only read the payload use this, so they don't scan the landed cells again.
        """
        paths = [f"{self.inputs.root.rstrip('/')}/{name}.parquet" for name in PAYLOAD_INPUTS]
        tag = hashlib.sha1(f"{self.inputs.root.rstrip('/')} {self.config}".encode()).hexdigest()[:16]
        store = f"{shared_root(self.spark)}/cubeline/served/{tag}"
        return current_payload(self.spark, store, self.payload_plan, files_state(self.spark, paths))

    def selections(self) -> DataFrame:
        return self.inputs.selections
