"""Phrase collocation mining: which words stand together far more often than by chance.

Counting runs on a prefix-free parse of the corpus. A piece of text (between marks and
line breaks) is cut before every :data:`OVERLAP` words whose hash says so, and the chunk
before the cut takes these words along. So equal stretches of text fall into equal
chunks, any phrase of up to :data:`LONGEST` words lies whole in the one chunk whose own
words it starts with, and phrases are counted once in each different chunk, weighted with
the chunk's frequency.

A phrase can only be frequent if its shorter parts are. Words, pairs and triples are counted
by hash first, one after the other, and the frequent ones are marked in tables of bits of
fixed size, which every task gets. A table may let a rare phrase through but never holds a
frequent one back, and the final counts are exact.

Everything is counted per language (null: ``und``). Null texts are empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeline.llm.frequent_keys import join_by_key
from cubeline.llm.text_arrays import TextArrays, byte_slices, mix, running_hash, span_hash
from cubeline.operators.joins import broadcast_if_small
from cubeline.sources.storage import job_folder, remove_own_folder

LONGEST = 5
MARKED = 3  # phrases of up to so many words have a table of bits
OVERLAP = LONGEST - 1
MEAN_CHUNK = 64
MIN_COUNT = 100
TOP = 2000
TOP_PARTS = 256
FILTER_BITS = 26
COUNTED_BYTES = 1 << 20  # phrases are merged within so much text before they are shuffled

_MARKS = np.zeros(256, bool)
_MARKS[list(b".,;:!?\n\v\f\r")] = True
_WORD_BYTES = ~_MARKS
_WORD_BYTES[list(b" \t")] = False


def chunk_bounds(t: TextArrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each chunk: its first word, the first word of the next one and the end of the words it takes along."""
    n = len(t.starts)
    pieces = np.unique(np.concatenate([np.searchsorted(t.starts, np.flatnonzero(_MARKS[t.data])), t.first]))
    end_of = np.repeat(pieces[1:], np.diff(pieces))
    at = np.arange(n)
    at = at[at + OVERLAP <= end_of]
    cut = np.zeros(n, bool)
    cut[at] = span_hash(running_hash(t.words), at, at + OVERLAP) % np.uint64(MEAN_CHUNK) == 0
    cut[pieces[pieces < n]] = True
    first = np.flatnonzero(cut)
    after = np.append(first[1:], n)[: len(first)]
    return first, after, np.minimum(after + OVERLAP, end_of[first])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for data, offsets in byte_slices(batch["_text"]):
            t = TextArrays(data, offsets, lower=True, word_bytes=_WORD_BYTES)
            first, after, end = chunk_bounds(t)
            # the words with one space between them
            kept = t.inside.copy()
            kept[t.ends[t.ends < len(data)]] = True
            words = np.where(t.inside, t.data, np.uint8(32))[kept].tobytes()
            place = np.concatenate([[0], np.cumsum(kept)])
            bounds = zip(place[t.starts[first]].tolist(), place[t.ends[end - 1]].tolist(), strict=True)
            yield pa.RecordBatch.from_pydict({
                "_lang": batch["_lang"].take(pa.array(row + t.text_of_word[first])),
                "_chunk": pa.array([words[a:b] for a, b in bounds], pa.binary()).cast(pa.string()),
                "_own": pa.array(after - first, pa.int32())})
            row += t.n


def corpus_chunks(docs: DataFrame) -> DataFrame:
    """The dictionary of the parse: each different chunk of a language, how many words are its own, and its frequency."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("_lang"), F.col("text").alias("_text"))
    return texts.mapInArrow(_parse, "_lang string, _chunk string, _own int").groupBy("_lang", "_chunk", "_own").agg(
        F.count("*").alias("_times"))


def _language_hashes(names: pa.Array) -> np.ndarray:
    coded = names.dictionary_encode()
    known = mix(np.array([zlib.crc32(x.encode()) for x in coded.dictionary.to_pylist()], np.uint64) + np.uint64(1))
    return known[coded.indices.to_numpy()]


class _Chunks:
    """The chunks of a batch with the hashes of their phrases."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch):
        t = self.words = TextArrays(data, offsets)
        self.owner, self.at, self.running = t.text_of_word, np.arange(len(t.starts)), running_hash(t.words)
        self.language, self.times, self.end = _language_hashes(rows["_lang"]), rows["_times"].to_numpy(), t.first[self.owner + 1]
        self.own = self.at < (t.first[:-1] + rows["_own"].to_numpy())[self.owner]

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        return span_hash(self.running, at, at + size) ^ self.language[self.owner[at]]

    def holds(self, table: np.ndarray | None, size: int) -> np.ndarray:
        """At which words a phrase of this size begins that the table of bits has."""
        found = np.ones(len(self.at) + LONGEST, bool)
        if table is not None:
            inside = self.at[self.at + size <= self.end]
            bit = self.hashes(inside, size) >> np.uint64(64 - FILTER_BITS)
            found[inside] = table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)
        return found

    def counts(self, size: int, known: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, one place and frequency of each phrase of this size whose parts of ``part`` words are all ``known``."""
        possible = self.own & (self.at + size <= self.end)
        for step in range(size - part + 1):
            possible &= known[step : step + len(self.at)]
        start = self.at[possible]
        keys, one, same = np.unique(self.hashes(start, size), return_index=True, return_inverse=True)
        return keys, start[one], np.bincount(same, weights=self.times[self.owner[start]], minlength=len(one)).astype(np.int64)


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Chunks, pa.RecordBatch]]:
    for batch in batches:
        row = 0
        for data, offsets in byte_slices(batch["_chunk"], COUNTED_BYTES):
            rows = batch.slice(row, len(offsets) - 1)
            yield _Chunks(data, offsets, rows), rows
            row += len(rows)


def _bits_of_frequent(chunks: DataFrame, size: int, shorter: np.ndarray | None, min_count: int) -> np.ndarray:
    """A table of 2**FILTER_BITS bits with those of the frequent phrases of ``size`` words set.

    ``shorter`` is the table for phrases that are one word shorter. Counts are taken by hash: a rare
    phrase may pass for a frequent one, but not the reverse.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _ in _each(batches):
            part = max(1, size - 1)
            keys, _, n = chunk.counts(size, chunk.holds(shared.value, part), part)
            yield pa.RecordBatch.from_pydict({"_key": keys.view(np.int64), "_n": n})

    frequent = chunks.mapInArrow(count, "_key long, _n long").groupBy("_key").agg(F.sum("_n").alias("_n")).where(F.col("_n") >= min_count)
    place = F.shiftrightunsigned("_key", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    numbers = frequent.groupBy(F.shiftrightunsigned("_key", 70 - FILTER_BITS).alias("_at")).agg(F.bit_or(bit).alias("_bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[numbers["_at"].to_numpy()] = numbers["_bits"].to_numpy().view(np.uint64)
    return table


def frequent_phrases(chunks: DataFrame, min_count: int) -> DataFrame:
    """(_lang, _phrase, _words, _n) of the phrases of up to LONGEST words that occur ``min_count`` times or more."""
    tables: list[np.ndarray | None] = [None]
    for size in range(1, MARKED + 1):
        tables.append(_bits_of_frequent(chunks, size, tables[-1], min_count))
    shared = chunks.sparkSession.sparkContext.broadcast(tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, rows in _each(batches):
            raw, starts, ends = chunk.words.data.tobytes(), chunk.words.starts, chunk.words.ends
            for size in range(1, LONGEST + 1):
                part = min(size, MARKED)
                _, one, n = chunk.counts(size, chunk.holds(shared.value[part], part), part)
                bounds = zip(starts[one].tolist(), ends[one + size - 1].tolist(), strict=True)
                yield pa.RecordBatch.from_pydict({
                    "_lang": rows["_lang"].take(pa.array(chunk.owner[one])),
                    "_phrase": pa.array([raw[a:b] for a, b in bounds], pa.binary()).cast(pa.string()),
                    "_words": pa.array(np.full(len(one), size), pa.int32()), "_n": n})

    counted = chunks.mapInArrow(count, "_lang string, _phrase string, _words int, _n long")
    return counted.groupBy("_lang", "_phrase", "_words").agg(F.sum("_n").alias("_n")).where(F.col("_n") >= min_count)


def _weakest_cut() -> Column:
    """The lowest-scoring cut of a phrase, from the counts ``_f`` of its parts."""
    wide = lambda number: number.cast("decimal(19,0)")
    part = lambda place: F.element_at("_f", place)
    cut = lambda k: F.struct(
        F.call_function("div", wide(F.col("_n")) * wide(F.col("_all")) * F.lit(1000).cast("decimal(4,0)"), wide(part(k)) * wide(part(-k))).alias("score"),
        k.alias("k"), part(k).alias("l"), part(-k).alias("r"))
    return F.array_min(F.transform(F.sequence(F.lit(1), F.col("_words") - 1), cut))


def _parts(phrases: DataFrame) -> DataFrame:
    """Both parts of every cut of the phrases; ``_place`` is k for the first k words and -k for the rest."""
    words = F.split("_phrase", " ")
    joined = lambda place, start, size: F.struct(place.alias("_place"), F.array_join(F.slice(words, start, size), " ").alias("_part"))
    both = lambda k: F.array(joined(k, F.lit(1), k), joined(-k, k + 1, F.col("_words") - k))
    return phrases.select("*", F.inline(F.flatten(F.transform(F.sequence(F.lit(1), F.col("_words") - 1), both))))


def _held_in_longer(phrases: DataFrame) -> DataFrame:
    """(_lang, _phrase) of the phrases that occur only inside some longer one."""
    words = F.split("_phrase", " ")
    inner = lambda size: F.transform(F.sequence(F.lit(1), F.col("_words") - size + 1),
                                     lambda start: F.array_join(F.slice(words, start, size), " "))
    held = phrases.where("_words > 2").select("_lang", F.col("_n").alias("_longer"), F.explode(F.flatten(
        F.transform(F.sequence(F.lit(2), F.col("_words") - 1), inner))).alias("_phrase"))
    most = held.groupBy("_lang", "_phrase").agg(F.max("_longer").alias("_longer"))
    return phrases.join(most, ["_lang", "_phrase"]).where("_longer >= _n").select("_lang", "_phrase")


def _top(rows: DataFrame, order: list[Column], top: int) -> DataFrame:
    """The first ``top`` rows of each language with their ``rank``; parts of a language are ranked first."""
    part = F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS))
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words of each language by how much more often they occur than their parts suggest.

    Returns lang, rank, phrase, its count a, the counts l and r of the two parts at its weakest cut, the
    language's number of words n, and score = floor(1000 * a * n / (l * r)). Phrases that occur only
    inside a longer one are left out.
    """
    spark = docs.sparkSession
    chunks_at, totals_at, counts_at, parts_at, uses_at = (job_folder(spark, "phrases") for _ in range(5))
    corpus_chunks(docs).write.parquet(chunks_at)
    chunks = spark.read.parquet(chunks_at)
    chunks.groupBy("_lang").agg(F.sum(F.col("_own") * F.col("_times")).alias("_all")).write.parquet(totals_at)
    frequent_phrases(chunks, min_count).write.parquet(counts_at)
    remove_own_folder(spark, chunks_at)

    counts = spark.read.parquet(counts_at)
    phrases = counts.where("_words > 1")
    _parts(phrases).write.parquet(parts_at)
    parts = spark.read.parquet(parts_at)
    (counts.select("_lang", F.col("_phrase").alias("_part"), F.col("_n").alias("_count"))
     .join(parts.groupBy("_lang", "_part").agg(F.count("*").alias("_uses")), ["_lang", "_part"]).write.parquet(uses_at))
    counted = join_by_key(parts, spark.read.parquet(uses_at), ["_lang", "_part"], "_uses").groupBy("_lang", "_phrase", "_words", "_n").agg(
        F.map_from_entries(F.collect_list(F.struct("_place", "_count"))).alias("_f"))
    scored = (counted.join(_held_in_longer(phrases), ["_lang", "_phrase"], "left_anti")
              .join(broadcast_if_small(spark.read.parquet(totals_at)), "_lang").withColumn("_cut", _weakest_cut()))
    rows = scored.select(F.col("_lang").alias("lang"), F.col("_phrase").alias("phrase"), F.col("_n").alias("a"), "_cut.l", "_cut.r",
                         F.col("_all").alias("n"), "_cut.score")
    best = _top(rows, [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents of a folder of tables."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
