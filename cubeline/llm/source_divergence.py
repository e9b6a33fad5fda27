"""Source divergence audit: how differently the sources of a language use its terms.

Each source of a language has a count for every term kept, seen as a segment tree over
term ids. Equal subtrees are one node, whichever source or place they stand in. Two
sources are compared by walking both trees at once, and a pair of nodes met again is not
priced again, so stretches of rare terms cost next to nothing. Term ids are dealt in
blocks of :data:`BLOCK_TERMS`: a task builds the subtrees of one block for a bounded number
of sources, and the sums of the blocks add up.

Shares are smoothed, so that a term that a source lacks has one too. All arithmetic is in whole
numbers. Null texts, languages and sources count as empty; a source without terms takes part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeline.llm.text_arrays import TextArrays, byte_slices, mix
from cubeline.operators.joins import broadcast_if_small
from cubeline.sources.storage import job_folder

MIN_DOCUMENTS = 10
TOP_TERMS = 10
BLOCK_TERMS = 4096
TASK_SOURCES = 64
STEP = 1000  # a share counts billionths, worked out in three steps so that no product passes 64 bits

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

Divide = Callable[[Any, Any], Any]


def share(count: Any, total: Any, terms: Any, div: Divide) -> Any:
    """1 + the billionths that count + 2 is of total + 2 * terms, rounded down; for columns or arrays of whole numbers."""
    left, whole, billionths = count + 2, total + terms * 2, 0
    for unit in (STEP * STEP, STEP, 1):
        left = left * STEP
        billionths = div(left, whole) * unit + billionths
        left = left % whole
    return billionths + 1


def divergence(p: Any, q: Any, div: Divide) -> Any:
    """The triangular distance of two shares, rounded down."""
    return div((p - q) * (p - q), p + q)


def _div(a: Any, b: Any) -> Any:
    return F.call_function("div", a, b)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for data, offsets in byte_slices(batch["_text"], 1 << 21):
            t = TextArrays(data, offsets, lower=True, word_bytes=_LETTERS)
            raw, owner = t.data.tobytes(), t.text_of_word
            langs, sources = (batch[c].slice(row, t.n).dictionary_encode() for c in ("_lang", "_source"))
            group = langs.indices.to_numpy().astype(np.uint64) * np.uint64(1 << 32) + sources.indices.to_numpy().astype(np.uint64)
            _, first, counts = np.unique(t.words ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
            _, one, same = np.unique(t.words[first] ^ mix(group + np.uint64(1))[owner[first]], return_index=True, return_inverse=True)
            one, where = first[one], pa.array(row + owner[first[one]])
            yield pa.RecordBatch.from_pydict({
                "_lang": batch["_lang"].take(where), "_source": batch["_source"].take(where),
                "_term": pa.array([raw[a:b] for a, b in zip(t.starts[one].tolist(), t.ends[one].tolist(), strict=True)], pa.binary()).cast(pa.string()),
                "_n": pa.array(np.bincount(same, weights=counts, minlength=len(one)).astype(np.int64)),
                "_docs": pa.array(np.bincount(same, minlength=len(one)))})
            row += t.n


class SharedTrees:
    """Segment trees over the same leaves, one for each row of ``counts``; equal subtrees are one node.

    A level lists its nodes by their two children on the level below; the leaves are the different counts.
    """

    def __init__(self, counts: np.ndarray):
        self.leaves, nodes = np.unique(counts, return_inverse=True)
        nodes = nodes.reshape(counts.shape)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            base = int(nodes.max()) + 1
            known, at = np.unique(nodes[:, ::2] * base + nodes[:, 1::2], return_inverse=True)
            self.levels.append((known // base, known % base))
            nodes = at.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def sums(self, one: int, others: np.ndarray, price: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """``price`` (other tree, leaf of ``one``, leaf of the other) summed over all leaves, for each of the other trees."""
        who, a, b, back = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others], []
        for left, right in reversed(self.levels):
            who, a, b = np.tile(who, 2), np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
            base = int(max(a.max(), b.max())) + 1
            met, again = np.unique((who * base + a) * base + b, return_inverse=True)
            who, a, b = met // base // base, met // base % base, met % base
            back.append(again)
        value = price(who, self.leaves[a], self.leaves[b])
        for again in reversed(back):
            value = value[again].reshape(2, -1).sum(0)
        return value


def _compare(table: pa.Table) -> pa.Table:
    """Divergence over one block of terms for every pair of sources, or for those from two different parts."""
    table = table.combine_chunks()
    n, kept, two_parts = len(table), table["_kept"][0].as_py(), table["_a"][0] != table["_b"][0]
    total, part, terms = table["_total"].to_numpy(), table["_part"].to_numpy(), table["_terms"][0].as_py()
    counts = np.zeros((n, 1 << max(0, kept - 1).bit_length()), np.int64)
    counts[:, kept:] = -1  # places without a term
    held = table["_counts"].combine_chunks()
    place, number = held.flatten().flatten()
    counts[np.repeat(np.arange(n), held.value_lengths().fill_null(0).to_numpy()), place.to_numpy()] = number.to_numpy()
    trees, found = SharedTrees(counts), [np.empty((3, 0), np.int64)]
    for one in range(n):
        others = np.arange(one + 1, n)
        if two_parts:
            others = others[part[others] != part[one]]
        if len(others):
            def price(who: np.ndarray, a: np.ndarray, b: np.ndarray, one: int = one, totals: np.ndarray = total[others]) -> np.ndarray:
                p, q = share(a, total[one], terms, np.floor_divide), share(b, totals[who], terms, np.floor_divide)
                return np.where(a < 0, 0, divergence(p, q, np.floor_divide))

            found.append(np.stack([np.full(len(others), one), others, trees.sums(one, others, price)]))
    one, other, value = np.concatenate(found, axis=1)
    langs, names = table["_lang"], table["_source"]
    return pa.table({"_lang": langs.take(pa.array(one)), "_source": names.take(pa.array(one)), "_item": names.take(pa.array(other)),
                     "_value": pa.array(value)})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("_lang", "_source").orderBy(F.desc("_value"), F.asc("_item"))
    return rows.select(F.col("_lang").alias("lang"), F.col("_source").alias("source"), F.lit(part).alias("part"), F.col("_item").alias("item"),
                       F.col("_value").alias("value"), F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source apart.

    Part ``pair`` has the source's divergence from every other source of its language, part ``term`` the terms
    that it uses more than the language does, the ``top_terms`` most divergent ones. Terms in fewer than
    ``min_documents`` documents of the language are left out.
    """
    spark = docs.sparkSession
    counts_at, groups_at, terms_at, langs_at, kept_at, sources_at = (job_folder(spark, "divergence") for _ in range(6))
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(f"_{c}") for c in ("lang", "source", "text")))
    (texts.mapInArrow(_count_terms, "_lang string, _source string, _term string, _n long, _docs long")
     .groupBy("_lang", "_source", "_term").agg(F.sum("_n").alias("_n"), F.sum("_docs").alias("_docs")).write.parquet(counts_at))
    texts.select("_lang", "_source").distinct().write.parquet(groups_at)
    counts, groups = spark.read.parquet(counts_at), spark.read.parquet(groups_at)
    (counts.groupBy("_lang", "_term").agg(F.sum("_n").alias("_all"), F.sum("_docs").alias("_docs")).where(F.col("_docs") >= min_documents)
     .select("_lang", "_term", "_all").write.parquet(terms_at))
    terms = spark.read.parquet(terms_at)
    upto = lambda number, size: F.greatest(F.lit(1), F.ceil(F.col(number) / size)).cast("int")
    (groups.groupBy("_lang").agg(F.count("*").alias("_sources"))
     .join(terms.groupBy("_lang").agg(F.count("*").alias("_terms"), F.sum("_all").alias("_words")), "_lang", "left").fillna(0)
     .select("_lang", "_terms", "_words", upto("_terms", BLOCK_TERMS).alias("_blocks"), upto("_sources", TASK_SOURCES).alias("_parts"))
     .write.parquet(langs_at))
    langs = broadcast_if_small(spark.read.parquet(langs_at))

    # frequent terms first, so that places with small counts lie together
    by_count = Window.partitionBy("_lang", "_block").orderBy(F.desc("_all"), "_term")
    placed = (terms.join(langs, "_lang").select("_lang", "_term", "_all", F.pmod(F.xxhash64("_term"), "_blocks").cast("int").alias("_block"))
              .withColumn("_place", F.row_number().over(by_count) - 1))
    counts.drop("_docs").join(placed, ["_lang", "_term"]).write.parquet(kept_at)
    kept = spark.read.parquet(kept_at)
    groups.join(kept.groupBy("_lang", "_source").agg(F.sum("_n").alias("_total")), ["_lang", "_source"], "left").fillna(0).write.parquet(sources_at)
    sources = spark.read.parquet(sources_at).join(langs, "_lang")

    block = ["_lang", "_block"]
    sizes = kept.groupBy(*block).agg((F.max("_place") + 1).alias("_kept"))
    held = kept.groupBy("_source", *block).agg(F.collect_list(F.struct("_place", "_n")).alias("_counts"))
    dealt = (sources.withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .join(sizes, block, "left").fillna(0, ["_kept"]).join(held, ["_source", *block], "left")
             .withColumn("_part", F.pmod(F.xxhash64("_source"), "_parts").cast("int"))
             .withColumn("_met", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
             .select("_source", *block, "_kept", "_terms", "_total", "_counts", "_part", F.least("_part", "_met").alias("_a"), F.greatest("_part", "_met").alias("_b")))
    pair = ["_lang", "_source", "_item"]
    pairs = dealt.groupBy(*block, "_a", "_b").applyInArrow(_compare, "_lang string, _source string, _item string, _value long")
    both_ways = F.array(F.struct("_source", "_item"), F.struct(F.col("_item").alias("_source"), F.col("_source").alias("_item")))
    pairs = pairs.select("_lang", F.inline(both_ways), "_value").groupBy(*pair).agg(F.sum("_value").alias("_value"))

    own, all_ = share(F.col("_n"), F.col("_total"), F.col("_terms"), _div), share(F.col("_all"), F.col("_words"), F.col("_terms"), _div)
    used = kept.join(sources, ["_lang", "_source"]).select("_lang", "_source", F.col("_term").alias("_item"), own.alias("_p"), all_.alias("_q"))
    used = used.where("_p > _q").withColumn("_value", divergence(F.col("_p"), F.col("_q"), _div))
    return _ranked(pairs, "pair").unionByName(_ranked(used, "term").where(F.col("rank") <= top_terms))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of every language in the documents of a folder of tables."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
