"""Consolidation of landed cells as they stream in.

Each micro-batch is one run of :class:`IncrementalConsolidation`, keyed by the
streaming query's own id and its batch id: the batch's cells are logged, release
acceptance is recomputed from the whole responses and metadata, and the
consolidated table is replaced in the regions that the batch touches. There is no lateness cutoff; a late or repeated cell simply merges,
and a bad cell arriving after its release's other cells rejects the release
and brings back the next-best cells everywhere. A replayed batch is skipped once
committed, so restarts neither lose nor double-apply a batch. A new checkpoint
starts a new query, whose batches count as new.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from cubeline.config import DEFAULT_CONFIG, CubeConfig
from cubeline.plans.incremental import IncrementalConsolidation
from cubeline.schemas import LANDED_CELLS
from cubeline.streaming.sinks import arrivals, run_to_end


def run_consolidation(
    spark: SparkSession,
    source: str,
    releases: DataFrame,
    responses: DataFrame,
    cube_variables: DataFrame,
    store_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    config: CubeConfig = DEFAULT_CONFIG,
) -> IncrementalConsolidation:
    """Consolidate every landed-cell file now in ``source`` into the store and stop."""
    inc = IncrementalConsolidation(spark, store_root, config)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Spark writes the query's lasting id into its checkpoint before the first batch
        query_id = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()["value"])["id"]
        inc.apply(f"query={query_id} batch={batch_id}", batch, releases, responses, cube_variables, {"batch_id": batch_id})

    stream = arrivals(spark, source, LANDED_CELLS, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    run_to_end(query)
    return IncrementalConsolidation(spark, store_root, config)
