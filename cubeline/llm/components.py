"""Connected components of a table of links, without gathering it anywhere.

Links are first contracted within each partition, then by alternating star
steps: every node hands its larger, then its smaller neighbours to the smallest
one it knows, until each node points at the smallest node of its component.
Each round is written to the shared folder, so lineage stays short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeline.sources.storage import job_folder

EDGES = "node long, root long"


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links a-b and the smallest node each one reaches through them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, root = smallest_linked(batch["node"].to_numpy(), batch["root"].to_numpy())
        real = node != root
        yield pa.RecordBatch.from_pydict({"node": node[real], "root": root[real]})


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of every node to the smallest of them and the node itself."""
    if larger:
        links = links.union(links.select("root", "node"))
    lowest = links.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("_low"))
    joined = links.join(lowest, "node")
    if larger:
        out = joined.where("root > node").select(F.col("root").alias("node"), F.col("_low").alias("root"))
    else:
        out = joined.select(F.col("root").alias("node"), F.col("_low").alias("root")).union(joined.select("node", "_low"))
    return out.where("node > root").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node but the smallest of each component of the links (node, root) of longs."""
    spark, before = links.sparkSession, None
    links = links.where("node <> root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    links = links.mapInArrow(_contract, EDGES).distinct()
    while True:
        folder = job_folder(spark, "components")
        links.write.parquet(folder)
        links = spark.read.schema(EDGES).parquet(folder)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links
        before, links = state, _star(_star(links, larger=True), larger=False)
