"""Embedding near-duplicates by spherical-cap filters.

Filter directions are all combinations of one codeword per block of coordinates
(random product codes), so all filters that a vector comes close enough to are decoded
block by block, without trying every direction. Every vector is listed under all
filters within a reach of its best one. Two similar vectors both come close to the
filter nearest to their midpoint, and there, and only there, the pair is counted.

Lists hold short forms of the vectors first. Whoever has no possible partner in a
filter leaves its list; only for the others whole vectors are fetched and compared, in
double precision. A long list is dealt into parts, and every two parts meet in a task.

Equal vectors are compared once and counted by their number. Vectors that are
null, zero, or hold null or non-finite components link with nothing, and only
vectors of the same length link. Rows that share an id are
counted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cubeline.llm.components import component_roots, smallest_linked
from cubeline.llm.frequent_keys import join_by_key
from cubeline.sources.storage import job_folder

SIMILAR_FROM = 0.95
REACH = 0.08
CROWD = 1024
TASK_ROWS = 100_000
SHORT_ERROR = 0.002  # of the cosine of two unit vectors kept in 16-bit numbers


class ProductCode:
    """Random filter directions for vectors of ``length``: one codeword from each of two blocks."""

    def __init__(self, length: int, words: int, seed: int = 11):
        rng = np.random.default_rng([seed, length])
        turn, _ = np.linalg.qr(rng.standard_normal((length, length)))  # spreads uneven coordinates over both blocks
        half = max(1, length // 2)
        self.blocks = []
        for low, high in ((0, half), (half, length)):
            code = rng.standard_normal((words, high - low))
            code /= np.linalg.norm(code, axis=1, keepdims=True) * np.sqrt(2) if high > low else 1
            self.blocks.append(code @ turn[low:high])
        self.words = words

    def decode(self, unit: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector, filter) of every filter within ``reach`` of the vector's best."""
        first, second = (unit @ block.T for block in self.blocks)
        enough = first.max(1) + second.max(1) - reach
        v, a = np.nonzero(first + second.max(1)[:, None] >= enough[:, None])
        pair, b = np.nonzero(first[v, a][:, None] + second[v] >= enough[v][:, None])
        return v[pair], a[pair] * self.words + b

    def between(self, unit: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The filter nearest to the midpoint of each pair of vectors."""
        found = np.empty(len(a), np.int64)
        scores = [unit @ block.T for block in self.blocks]
        for low in range(0, len(a), 4096):
            first, second = ((x[a[low : low + 4096]] + x[b[low : low + 4096]]).argmax(1) for x in scores)
            found[low : low + 4096] = first * self.words + second
        return found


def _units(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(1, keepdims=True)  # keeps squares of extreme components finite
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(id, key, vector as bytes of doubles) of the vectors that can link."""
    kind = "_id long, _key binary, _vector binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, packed = [], [], []
            for id_, x in zip(batch["_id"].to_pylist(), batch["_x"], strict=True):
                v = np.array([], np.float64) if not x.is_valid or x.values.null_count else x.values.to_numpy().astype(np.float64)
                if len(v) and np.isfinite(v).all() and v.any():
                    ids.append(id_)
                    packed.append(v.tobytes())
                    keys.append(hashlib.md5(packed[-1]).digest())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(packed, pa.binary())],
                                             names=["_id", "_key", "_vector"])

    return rows.mapInArrow(pack, kind)


def _stack(packed: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.float64).reshape(-1, length)


def _lists(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of every filter in a group of filters, and which pairs of them meet here."""
    table = table.combine_chunks().sort_by([("_filter", "ascending"), ("_rep", "ascending")])
    filters, part = table["_filter"].to_numpy(), table["_part"].to_numpy()
    edges = np.flatnonzero(np.diff(filters, prepend=-1, append=-1))
    crossing = table["_a"][0] != table["_b"][0]
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        if high - low > 1:
            own = part[low:high]
            yield table.slice(low, high - low), own[:, None] != own if crossing else ~np.eye(high - low, dtype=bool)


def _by_filter(listed: DataFrame) -> GroupedData:
    """Lists grouped so that every two rows of a filter meet once; short lists share a task."""
    crowd = F.when(F.col("_parts") > 1, F.col("_filter"))
    dealt = listed.withColumn("_part", F.pmod(F.xxhash64("_rep"), "_parts").cast("int")).withColumn(
        "_met", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    dealt = dealt.withColumn("_a", F.least("_part", "_met")).withColumn("_b", F.greatest("_part", "_met"))
    return dealt.groupBy(crowd.isNull().alias("_c"), F.coalesce(crowd, "_task").alias("_g"), "_a", "_b")


def near_duplicate_vectors(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                           similar_from: float = SIMILAR_FROM, reach: float = REACH) -> DataFrame:
    """One row per input row: ``id_column``, n_links, component_id and whether the row is its component's smallest id.

    ``reach`` is how far below its best score a vector is listed under filters; more finds more borderline pairs.
    """
    spark = rows.sparkSession
    base = rows.select(F.col(id_column).cast("long").alias("_id"), F.col(vector).alias("_x"))
    packed_at, distinct_at, listed_at, near_at, found_at, known_at = (job_folder(spark, "vectors") for _ in range(6))
    usable_vectors(base).write.parquet(packed_at)
    packed = spark.read.parquet(packed_at)
    (packed.groupBy("_key").agg(F.min("_id").alias("_rep"), F.count("*").alias("_copies"), F.first("_vector").alias("_vector"))
     .write.parquet(distinct_at))
    distinct = spark.read.parquet(distinct_at)
    # as many filters as vectors, so that the lists stay short as the table grows
    words = int(np.clip(2 ** np.ceil(np.log2(max(2, distinct.count())) / 2), 16, 4096))

    def list_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, ProductCode] = {}
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                lengths = np.array([len(x) // 8 for x in batch["_vector"].to_pylist()])
                for length in np.unique(lengths):
                    code = codes.setdefault(int(length), ProductCode(int(length), words))
                    own = batch.take(pa.array(np.flatnonzero(lengths == length)))
                    unit = _units(_stack(own["_vector"], int(length)))
                    v, filters = code.decode(unit, reach)
                    short = pa.array([x.tobytes() for x in unit.astype(np.float16)], pa.binary())
                    yield pa.RecordBatch.from_pydict({"_filter": filters + (int(length) << 32), "_rep": own["_rep"].take(pa.array(v)),
                                                      "_short": short.take(pa.array(v))})

    def with_partners(table: pa.Table) -> pa.Table:
        kept = [table.schema.empty_table()]
        for some, meet in _lists(table):
            short = np.frombuffer(b"".join(some["_short"].to_pylist()), np.float16).reshape(len(some), -1).astype(np.float32)
            kept.append(some.filter(pa.array(((short @ short.T >= similar_from - SHORT_ERROR) & meet).any(1))))
        return pa.concat_tables(kept).select(["_filter", "_rep"])

    def compare(table: pa.Table) -> pa.Table:
        links, counted = [], []
        for some, meet in _lists(table):
            number, length = int(some["_filter"][0].as_py()) & 0xFFFFFFFF, len(some["_vector"][0].as_py()) // 8
            unit, ids, copies = _units(_stack(some["_vector"], length)), some["_rep"].to_numpy(), some["_copies"].to_numpy()
            a, b = np.nonzero(np.triu((unit @ unit.T >= similar_from) & meet))
            here = ProductCode(length, words).between(unit, a, b) == number
            a, b = a[here], b[here]
            links.append((ids[a], ids[b]))
            counted += [(ids[a], copies[b]), (ids[b], copies[a])]
        if not links:
            return pa.table({name: pa.array([], pa.int64()) for name in ("node", "root", "n")})
        node, root = smallest_linked(*(np.concatenate(x) for x in zip(*links, strict=True)))
        who, n = (np.concatenate(x) for x in zip(*counted, strict=True))
        who, at = np.unique(who, return_inverse=True)
        sums = np.bincount(at, weights=n, minlength=len(who)).astype(np.int64)
        return pa.concat_tables([pa.table({"node": node, "root": root, "n": pa.nulls(len(node), pa.int64())}),
                                 pa.table({"node": who, "root": pa.nulls(len(who), pa.int64()), "n": sums})])

    distinct.mapInArrow(list_filters, "_filter long, _rep long, _short binary").write.parquet(listed_at)
    listed = spark.read.parquet(listed_at)
    tasks = max(1, listed.count() // TASK_ROWS)
    sized = lambda some: some.join(some.groupBy("_filter").agg(F.count("*").alias("_n")).where("_n > 1").select(
        "_filter", F.ceil(F.col("_n") / CROWD).cast("int").alias("_parts"), F.pmod(F.xxhash64("_filter"), F.lit(tasks)).alias("_task")), "_filter")
    _by_filter(sized(listed)).applyInArrow(with_partners, "_filter long, _rep long").distinct().write.parquet(near_at)
    near = sized(spark.read.parquet(near_at)).join(distinct.drop("_key"), "_rep")
    _by_filter(near).applyInArrow(compare, "node long, root long, n long").write.parquet(found_at)
    found = spark.read.parquet(found_at)
    roots = component_roots(found.where("root IS NOT NULL").select("node", "root"))
    counts = found.where("n IS NOT NULL").groupBy(F.col("node").alias("_rep")).agg(F.sum("n").alias("_n"))
    (distinct.select("_key", "_rep", "_copies").join(counts, "_rep", "left").join(roots.select(F.col("node").alias("_rep"), "root"), "_rep", "left")
     .select("_key", "_copies", (F.coalesce("_n", F.lit(0)) + F.col("_copies") - 1).alias("_n"), F.coalesce("root", "_rep").alias("_root"))
     .write.parquet(known_at))
    linked = join_by_key(packed.select("_id", "_key"), spark.read.parquet(known_at), ["_key"], "_copies").select("_id", "_n", "_root")
    component = F.coalesce("_root", "_id")
    return base.select("_id").join(linked, "_id", "left").select(
        F.col("_id").alias(id_column), F.coalesce("_n", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("_id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings of a folder of tables."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
