"""N-gram Jaccard join: documents whose word shingles overlap enough, and their components.

A document's set holds its distinct five-word shingles (lower-cased A-Z; a shorter
text is one shingle). Sets are compared inside shards: the documents that share a
shard key. In a shard, shingles are hashed into groups, the group counts of each
document are a point in an R-tree, the sum of coordinate minima bounds the overlap
with a box or a point from above, and pairs that survive are verified exactly.

Shard keys of a small set are its lowest hashes, as many as make two similar sets
share one for certain. Larger sets would need too many: their keys are the whole
contents of up to 32 ranges of the hash with two to four shingles each, of which a
pair at the similarity bound shares one but for about one pair in a million, and
more similar pairs practically always.

Equal sets are compared once. Shards are worked through in turns, the first few keys
of each document first: later shards whose documents are already connected are left
out. A shared key may be among the first of one document and the later ones of another,
so each turn takes the keys of earlier turns along, but for shards that gain no member. Tasks take shards up to a number of shingles, and shards beyond it are
dealt into parts, so that very long documents don't swell a task. Texts that are null or
without words have an empty set and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cubeline.llm.components import component_roots
from cubeline.llm.frequent_keys import stored_lookup
from cubeline.llm.text_arrays import TextArrays, byte_slices, mix, running_hash, span_hash, window_hashes
from cubeline.sources.storage import job_folder

SHINGLE_WORDS = 5
SMALL_SET = 128
RANGES = 32
GROUPS = 256
COARSE = 64
FANOUT = 32
CROWD = 2048  # documents, and
CROWD_SHINGLES = 1 << 21  # shingles, that a part of a crowded shard holds on average
TASK_ROWS = 4096  # points that a task compares, and
TASK_SHINGLES = 1 << 20  # shingles that it verifies, on average
TURNS = (3, 10, RANGES)  # keys of each kind that every turn uses


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    t = TextArrays(data, offsets, lower=True)
    at = t.windows(SHINGLE_WORDS)
    hashes, first = window_hashes(t.words, at, SHINGLE_WORDS), np.searchsorted(at, t.first)
    running, out = None, []
    for k in range(t.n):
        if t.first[k + 1] - t.first[k] >= SHINGLE_WORDS or t.first[k] == t.first[k + 1]:
            out.append(np.unique(hashes[first[k] : first[k + 1]]))
        else:
            running = running_hash(t.words) if running is None else running
            out.append(span_hash(running, t.first[k : k + 1], t.first[k + 1 : k + 2]))
    return out


def _level(n: float) -> int:
    """Bits of the hash range number that leave two to four of n shingles to a range."""
    return max(0, int(np.ceil(np.log2(n / 4))))


def shard_keys(shingles: np.ndarray) -> list[np.ndarray]:
    """Keys of which two sets with a similarity of 0.8 or more share one, by the first turn that uses them."""
    n, keys = len(shingles), []
    if n <= SMALL_SET:
        keys.append(mix(shingles[: n - (4 * n + 4) // 5 + 1] if n else shingles))
    if 5 * n > 4 * SMALL_SET:
        for level in {_level(n), _level(n / 0.8)}:  # a similar set may have another level of its own
            ranges = (shingles >> np.uint64(64 - level)).astype(np.int64)
            ranges = ranges[: np.searchsorted(ranges, RANGES)]
            if len(ranges):
                start = np.flatnonzero(np.diff(ranges, prepend=-1))
                contents = np.add.reduceat(mix(shingles[: len(ranges)]), start)
                keys.append(mix(contents + mix((ranges[start] + (level << 8)).astype(np.uint64))))
    return [np.concatenate([part[low:high] for part in keys]) for low, high in zip((0, *TURNS), TURNS, strict=False)]


class CountTree:
    """R-tree over the group counts of sets, packed in the order of their sizes.

    A query returns the points that may overlap enough: for a box or a point, the
    overlap is at most the sum over the groups of the smaller count. Boxes hold the
    counts of groups taken together, which bound it too; points are then looked at group by group.
    """

    def __init__(self, points: np.ndarray):
        self.points, self.coarse = points, points.reshape(len(points), COARSE, -1).sum(2, dtype=np.int32)
        self.sizes = self.coarse.sum(1)
        self.order = np.lexsort((self.coarse[:, 0], self.sizes))
        self.levels = []  # of boxes, leaves first: (highest counts, smallest size)
        high, low = self.coarse[self.order], self.sizes[self.order]
        while len(high) > FANOUT:
            starts = np.arange(0, len(high), FANOUT)
            high, low = np.maximum.reduceat(high, starts), np.minimum.reduceat(low, starts)
            self.levels.append((high, low))

    def _may(self, k: int, high: np.ndarray, low: np.ndarray, point: np.ndarray) -> np.ndarray:
        return 9 * np.minimum(high, point).sum(1, dtype=np.int64) >= 4 * (low + self.sizes[k])

    def candidates(self, k: int, apart: np.ndarray) -> np.ndarray:
        """The points that may overlap enough with point k, of those that ``apart`` marks."""
        nodes = None
        for high, low in reversed(self.levels):
            nodes = np.arange(len(high)) if nodes is None else self._below(nodes, len(high))
            nodes = nodes[self._may(k, high[nodes], low[nodes], self.coarse[k])]
        found = self.order if nodes is None else self.order[self._below(nodes, len(self.order))]
        found = found[apart[found]]
        found = found[self._may(k, self.coarse[found], self.sizes[found], self.coarse[k])]
        return found[self._may(k, self.points[found], self.sizes[found], self.points[k])]

    @staticmethod
    def _below(nodes: np.ndarray, n: int) -> np.ndarray:
        children = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return children[children < n]


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each group, in the smallest type that holds the counts."""
    counts = np.bincount((shingles >> np.uint64(20) & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
    return counts.astype(np.min_scalar_type(counts.max()))


def unpack_counts(packed: list[bytes]) -> np.ndarray:
    """The counts of several sets; the length of each tells its type."""
    return np.stack([np.frombuffer(x, f"u{len(x) // GROUPS}") for x in packed])


def surviving(points: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Which sets may overlap enough with one that they aren't connected to yet."""
    tree = CountTree(points)
    return np.array([len(tree.candidates(k, roots != roots[k])) > 0 for k in range(len(points))])


def link_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect all that are connected."""
    tree, label, links = CountTree(np.stack([group_counts(s) for s in sets])), np.arange(len(sets)), []
    for k in range(len(sets) - 1):
        near = tree.candidates(k, label != label[k])
        near = near[near > k]
        if not len(near):
            continue
        sizes = np.array([len(sets[j]) for j in near])
        merged = np.concatenate([sets[j] for j in near])
        place = np.minimum(np.searchsorted(sets[k], merged), len(sets[k]) - 1)
        shared = np.add.reduceat(sets[k][place] == merged, np.cumsum(sizes) - sizes, dtype=np.int64)
        for j in near[100 * shared >= 80 * (sizes + len(sets[k]) - shared)]:
            if label[j] != label[k]:
                links.append((k, int(j)))
                label[label == label[j]] = label[k]
    return links


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and shard keys of every document."""
    for batch in batches:
        row = 0
        for data, offsets in byte_slices(batch["_text"]):
            sets = shingle_sets(data, offsets)
            turns = list(zip(*(shard_keys(s) for s in sets), strict=True))
            lists = {f"_keys{k}": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()),
                                                           pa.array(np.concatenate(keys).view(np.int64))) for k, keys in enumerate(turns)}
            total = lambda salt: pa.array(np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "_id": batch["_id"].slice(row, len(sets)), "_size": pa.array([len(s) for s in sets], pa.int64()),
                "_sum": total(0), "_sum2": total(0x5DEECE66D),
                "_counts": pa.array([group_counts(s).tobytes() for s in sets], pa.binary()), **lists})
            row += len(sets)


def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for data, offsets in byte_slices(batch["_text"]):
            sets = [s.tobytes() for s in shingle_sets(data, offsets)]
            yield pa.RecordBatch.from_pydict({"_id": batch["_id"].slice(row, len(sets)), "_set": pa.array(sets, pa.binary())})
            row += len(sets)


def _shards(table: pa.Table) -> Iterator[pa.Table]:
    """The shards of a group of shards that hold more than one document."""
    table = table.combine_chunks().sort_by("_key")
    keys = table["_key"].to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    return (table.slice(low, high - low) for low, high in zip(edges[:-1], edges[1:], strict=True) if high - low > 1)


def _survivors(table: pa.Table) -> pa.Table:
    """The rows whose group counts allow a new link within their shard."""
    kept = [table.schema.empty_table()]
    for shard in _shards(table):
        points = unpack_counts(shard["_counts"].to_pylist())
        kept.append(shard.filter(pa.array(surviving(points, shard["_root"].to_numpy()))))
    return pa.concat_tables(kept).select(["_key", "_id", "_parts", "_size"])


def _link_shards(table: pa.Table) -> pa.Table:
    """Links within every shard."""
    links = []
    for shard in _shards(table):
        ids = shard["_id"].to_numpy()
        links += [(ids[a], ids[b]) for a, b in link_sets([np.frombuffer(x, np.uint64) for x in shard["_set"].to_pylist()])]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"node": pa.array(a, pa.int64()), "root": pa.array(b, pa.int64())})


def _by_shard(members: DataFrame, more: DataFrame, tasks: int) -> GroupedData:
    """Members with the columns of ``more``, grouped so that all of a shard meet.

    A task takes many shards; the documents of a crowded one are dealt into parts, and every two parts meet in one task.
    """
    crowd = F.when(F.col("_parts") > 1, F.col("_key"))
    part = F.pmod(F.xxhash64("_id"), F.col("_parts")).cast("int")
    met = members.withColumn("_p", part).withColumn("_q", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return met.join(more, "_id").groupBy(crowd.isNull().alias("_c"), F.coalesce(crowd, F.pmod("_key", F.lit(tasks))).alias("_g"),
                                         F.least("_p", "_q").alias("_a"), F.greatest("_p", "_q").alias("_b"))


def _members() -> Column:
    return F.bit_xor(F.xxhash64("_id")).alias("_who")


def _one_of_each(shards: DataFrame) -> DataFrame:
    """One ``_key`` for every set of members: documents that share many keys share them all alike.

    Sets are told apart by their size, all 64 bits of the members' hashes and the lowest and highest member or root (``_a``, ``_b``).
    """
    return shards.groupBy("_n", "_who", "_a", "_b").agg(F.min("_key").alias("_key"), F.first("_total").alias("_total")).select("_key", "_n", "_total")


def _links(docs: DataFrame, keyed: DataFrame, counts: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Links found in the shards of (``_key``, ``_id``, ``_size``, ``_new``), but for shards without new members or that ``roots`` connects already."""
    spark = docs.sparkSession
    rooted = keyed.withColumn("_root", F.col("_id")) if roots is None else keyed.join(
        roots.select(F.col("node").alias("_id"), "root"), "_id", "left").select("_key", "_id", "_size", "_new", F.coalesce("root", "_id").alias("_root"))
    shards = rooted.groupBy("_key").agg(F.count("*").alias("_n"), F.sum("_size").alias("_total"), _members(), F.min("_root").alias("_a"), F.max("_root").alias("_b"),
                                         F.max("_new").alias("_grown"))
    shards = _one_of_each(shards.where("_grown AND _a < _b"))
    members_at, near_at, links_at = (job_folder(spark, "shards") for _ in range(3))
    parts = F.greatest(F.ceil(F.col("_n") / CROWD), F.ceil(F.col("_total") / CROWD_SHINGLES)).cast("int").alias("_parts")
    rooted.join(shards, "_key").select("_key", "_id", "_size", "_root", parts).write.parquet(members_at)
    members = spark.read.parquet(members_at)
    tasks = max(1, members.count() // TASK_ROWS)
    _by_shard(members, counts, tasks).applyInArrow(_survivors, "_key long, _id long, _parts int, _size long").distinct().write.parquet(near_at)
    near = spark.read.parquet(near_at)
    near = near.join(_one_of_each(near.groupBy("_key").agg(
        F.count("*").alias("_n"), F.sum("_size").alias("_total"), _members(), F.min("_id").alias("_a"), F.max("_id").alias("_b"))), "_key")
    tasks = max(1, (near.agg(F.sum("_size")).first()[0] or 0) // TASK_SHINGLES)
    wanted = stored_lookup(near.select("_id").distinct(), "shards")
    sets = docs.join(wanted, "_id", "left_semi").mapInArrow(_pack_sets, "_id long, _set binary")
    _by_shard(near, sets, tasks).applyInArrow(_link_shards, "node long, root long").write.parquet(links_at)
    return spark.read.parquet(links_at)


def _keys_until(described: DataFrame, turn: int) -> DataFrame:
    """``_key``, ``_id``, ``_size`` and whether the document has the key only from this turn on (``_new``)."""
    mark = lambda new: lambda key: F.struct(key.alias("_key"), F.lit(new).alias("_new"))
    lists = [F.transform(f"_keys{k}", mark(k == turn)) for k in range(turn + 1)]
    return described.select("_id", "_size", F.inline(F.concat(*lists)))


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) for every document."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.col("text").alias("_text"))
    described_at, keyed_at = job_folder(spark, "shingles"), job_folder(spark, "shingles")
    keys = ", ".join(f"_keys{k} array<long>" for k in range(len(TURNS)))
    texts.mapInArrow(_describe, f"_id long, _size long, _sum long, _sum2 long, _counts binary, {keys}").write.parquet(described_at)
    described = spark.read.parquet(described_at)
    same = ["_size", "_sum", "_sum2"]
    copies = described.where("_size > 0").groupBy(*same).agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    firsts = described.select("_id", *same).join(copies.drop("_n"), same, "left").select(
        "_id", "_size", F.when(F.col("_size") > 0, F.coalesce("_first", "_id")).otherwise(F.col("_id")).alias("_first"))
    firsts.write.parquet(keyed_at)
    firsts = spark.read.parquet(keyed_at)
    repeated = firsts.where("_first <> _id").select("_id")
    roots = None
    for k in range(len(TURNS)):
        keyed = _keys_until(described, k).join(repeated, "_id", "left_anti")
        links = _links(texts, keyed, described.select("_id", "_counts"), roots)
        roots = component_roots(links if roots is None else roots.unionByName(links))
    return firsts.join(roots.select(F.col("node").alias("_first"), "root"), "_first", "left").select(
        F.col("_id").alias("doc_id"), F.col("_size").alias("n_shingles"), F.coalesce("root", "_first").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those similar to one with a smaller id."""
    repeated = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(stored_lookup(repeated, "copies"), "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Set sizes and components of all documents of a folder of tables."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
