"""Suffix-array dedup: bytes covered by a string that also starts earlier.

The distinct repeated passages of a shard are one text, whose suffixes are sorted
by induced sorting: suffixes are classified as smaller or larger than the next one,
the leftmost-smaller substrings are sorted and named, the names are sorted in turn,
and from their order all other suffixes follow bucket by bucket in linear time. In
that order equal windows are neighbours, which the permuted common prefixes tell.

Bucket steps are array operations over a whole front of suffixes. The string of
names, whose alphabet is as large as itself, is sorted by doubling of ranks
instead of a further induction. Null and short texts lose nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeline.llm.anchors import Passages, covered, repeated_spans
from cubeline.llm.frequent_keys import stored_lookup
from cubeline.llm.text_arrays import byte_hashes, byte_slices, shared_length, span_hash

WINDOW_BYTES = 100
GRAM_BYTES = 24


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return data, byte_hashes(data), offsets


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one that follows; the last one is not."""
    change = np.flatnonzero(text[1:] != text[:-1])
    runs = np.diff(np.concatenate([[-1], change, [len(text) - 1]]))
    return np.repeat(np.append(text[change] < text[change + 1], False), runs)


def _induce(text: np.ndarray, small: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in theirs."""
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    starts = ends - counts
    order = np.full(len(text), -1, np.int64)

    def deal(front: np.ndarray, to_small: bool, free: np.ndarray) -> None:
        """Put the suffixes before those of the front into their buckets, in the order of the front."""
        before = front[front > 0] - 1
        before = before[small[before] == to_small]
        if not len(before):
            return
        char = text[before]
        sorted_ = np.argsort(char, kind="stable")
        found = np.bincount(char, minlength=256)
        rank = np.arange(len(before)) - np.repeat(np.cumsum(found) - found, found)
        place = np.repeat(free, found)
        order[place - 1 - rank if to_small else place + rank] = before[sorted_]
        free += -found if to_small else found

    used = np.flatnonzero(counts)
    marked = np.bincount(text[marks], minlength=256)
    mark_ends = np.cumsum(marked)
    free = starts.copy()
    deal(np.array([len(text)]), False, free)
    for c in used:  # larger suffixes, from the front
        done = starts[c]
        while done < free[c]:
            front, done = order[done : free[c]], free[c]
            deal(front, False, free)
        deal(marks[mark_ends[c] - marked[c] : mark_ends[c]], False, free)
    large_ends, free = free, ends.copy()
    for c in used[::-1]:  # smaller suffixes, from the back
        done = ends[c]
        while done > free[c]:
            front, done = order[free[c] : done][::-1], free[c]
            deal(front, True, free)
        deal(order[starts[c] : large_ends[c]][::-1], True, free)
    return order


def _order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of names by their first ``depth`` names at least."""
    rank, reach = names.astype(np.uint64), 1
    while True:
        after = np.zeros(len(rank), np.uint64)
        after[: max(0, len(rank) - reach)] = rank[reach:] + np.uint64(1)
        key = rank << np.uint64(32) | after
        order = np.argsort(key)
        key = key[order]
        new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])]).astype(np.uint64)
        rank = np.empty_like(new)
        rank[order] = new
        reach *= 2
        if reach >= depth or new[-1] == len(new) - 1:
            return order


def suffix_array(text: np.ndarray, running: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of the suffixes of a byte array in order, by their first ``depth`` bytes at least (default: all)."""
    if not len(text):
        return np.empty(0, np.int64)
    small = smaller_than_next(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost):
        # a first induction from the marks in text order sorts the substrings between them
        by_first = leftmost[np.argsort(text[leftmost], kind="stable")]
        order = _induce(text, small, by_first)
        is_mark = np.zeros(len(text), bool)
        is_mark[leftmost] = True
        marks = order[is_mark[order]]
        stop = np.append(leftmost[1:] + 1, len(text))[np.searchsorted(leftmost, marks)]
        content = span_hash(running, marks, stop)
        names = np.empty(len(text), np.int64)
        names[marks] = np.concatenate([[0], np.cumsum((content[1:] != content[:-1]) | (stop[1:] == len(text)) | (stop[:-1] == len(text)))])
        # a substring has two bytes or more besides the one that it shares with the next
        marks = leftmost[_order_names(names[leftmost], len(text) if depth is None else depth // 2 + 1)]
    else:
        marks = leftmost
    return _induce(text, small, marks)


def common_prefixes(running: np.ndarray, order: np.ndarray, longest: int) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``order``, by its place in the text; up to ``longest`` at least."""
    lengths, n = np.zeros(len(running) - 1, np.int64), len(running) - 1
    lengths[order[1:]] = shared_length(running, order[1:], order[:-1], n - np.maximum(order[1:], order[:-1]), longest)
    return lengths


def search_suffixes(shard: Passages, window: int = WINDOW_BYTES) -> np.ndarray:
    """Starts of the windows that also start earlier, in a text with a smaller id or before in the same one."""
    running = byte_hashes(shard.units)
    order = suffix_array(shard.units, running, window)
    whole = np.zeros(len(order), bool)
    whole[shard.windows(window)] = True
    order = order[whole[order]]
    if not len(order):
        return order
    shares = common_prefixes(running, order, window) >= window
    _, text_rank = np.unique(shard.text_id, return_inverse=True)
    inside = np.arange(len(whole)) - shard.per_unit(shard.begin[:-1] - shard.start)
    place = ((shard.per_unit(text_rank) << 40) + inside)[order]
    group = np.flatnonzero(~shares[order])
    first = np.repeat(np.minimum.reduceat(place, group), np.diff(np.append(group, len(order))))
    return order[place > first]


def repeated_byte_spans(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """(_id, _spans of byte positions) of the documents with windows that start earlier too."""
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.col("text").alias("_text"))
    return repeated_spans(texts, _bytes, window, min(GRAM_BYTES, window), True, np.uint8, byte_hashes,
                          lambda s: search_suffixes(s, window))


_KEPT = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                      T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])


@F.arrow_udf(_KEPT)
def _keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows, row = [], 0
    for data, offsets in byte_slices(texts):
        for low, high in zip(offsets[:-1], offsets[1:], strict=True):
            gone = covered(high - low, spans[row].as_py() or [])
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((int(high - low), int(gone.sum()), runs, data[low:high][~gone].tobytes()))
            row += 1
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.binary()], strict=True)],
                                      names=_KEPT.names)


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id with the size of the text, the removed bytes and runs of them, and the bytes kept (which may split characters)."""
    spans = stored_lookup(repeated_byte_spans(docs), "repeats")
    joined = docs.select("doc_id", "text").join(spans.withColumnRenamed("_id", "_span_id"), F.col("doc_id") == F.col("_span_id"), "left")
    return joined.select("doc_id", _keep("text", "_spans").alias("_k")).select("doc_id", "_k.*")


def byte_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Byte counts and a digest of the kept bytes, for every document of a folder of tables."""
    kept = drop_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
