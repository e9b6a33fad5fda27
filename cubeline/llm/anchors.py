"""Finding passages that occur more than once without comparing all text.

Of the k-grams inside a window of units (bytes or words), the one with the lowest
hash is the window's anchor. Equal windows have equal anchors wherever they stand,
and neighbouring windows mostly share theirs. So the steps are:

1. set equal texts but the first aside, list the few anchors of every other one and
   keep those that occur again;
2. cut out the passages around them: runs of windows with one anchor;
3. count equal passages once, under their first place;
4. hand the distinct passages to a search, all with the same anchor in one shard,
   that says which windows of a passage also stand in an earlier one;
5. give every text its repeated spans.

The search of step 4 is the caller's. An anchor with more passages than a shard should
hold, such as a phrase that many texts have in different surroundings, is left out of
it: its windows are spread by the hash of their whole content, and the first place of
each is kept, which says the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeline.llm.frequent_keys import join_by_key, stored_lookup
from cubeline.llm.text_arrays import byte_slices, powers, span_hash
from cubeline.sources.storage import job_folder, remove_own_folder

SHARD_BYTES = 1 << 20

#: Bytes and offsets of some texts -> their units, prefix sums of the units' hashes, where each text's units begin.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Passages:
    """Distinct passages of one shard: all their units, where each begins, and its first place."""

    units: np.ndarray
    begin: np.ndarray
    text_id: np.ndarray
    start: np.ndarray

    def per_unit(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(self.begin))

    def windows(self, width: int) -> np.ndarray:
        """Positions at which a window of one passage starts."""
        at = np.arange(len(self.units))
        return at[at + width <= self.per_unit(self.begin[1:])]


def _sliding(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """``of`` over every run of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values, reach = of(values[:-reach], values[reach:]), reach * 2
    return of(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def _grams(running: np.ndarray, gram: int) -> np.ndarray:
    """The hash of the k-gram at every position."""
    n = max(0, len(running) - gram)
    return (running[gram : gram + n] - running[:n]) * powers(len(running))[1][:n]


def anchor_positions(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions of the k-grams that are the lowest of some run of ``width`` k-grams."""
    if len(grams) < width:
        return np.empty(0, np.int64)
    edge = np.zeros(width - 1, grams.dtype)
    lowest = np.concatenate([edge, _sliding(grams, width, np.minimum), edge])
    return np.flatnonzero(_sliding(lowest, width, np.maximum) == grams)


def ranges_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def covered(n: int, spans: list[dict]) -> np.ndarray:
    """Which of n units the spans cover."""
    steps = np.zeros(n + 1, np.int32)
    if spans:
        np.add.at(steps, [s["from"] for s in spans], 1)
        np.add.at(steps, [s["to"] for s in spans], -1)
    return np.cumsum(steps[:-1]) > 0


def repeated_spans(texts: DataFrame, units: Units, window: int, gram: int, within: bool, kind: type,
                   sums: Callable[[np.ndarray], np.ndarray], search: Callable[[Passages], np.ndarray]) -> DataFrame:
    """(_id, _spans) of the texts (_id, _text) that hold windows which also start earlier.

    ``within`` counts earlier places in the same text too, else only texts with a smaller id. ``kind`` is the numpy
    type of a unit, ``sums`` gives the prefix sums of the hashes of units. ``search`` gets the
    passages of a shard and returns the positions of those windows that also start in an earlier passage.
    """
    spark = texts.sparkSession
    width = window - gram + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for data, offsets in byte_slices(batch["_text"]):
                _, running, first = units(data, offsets)
                grams = _grams(running, gram)
                for step in range(1, gram):  # k-grams that reach into the next text
                    crossing = first[1:-1] - step
                    grams[crossing[(crossing >= 0) & (crossing < len(grams))]] = _NONE
                at = anchor_positions(grams, width)
                at = at[grams[at] < _NONE]
                ends = np.searchsorted(at, first)
                yield pa.RecordBatch.from_pydict({
                    "_id": batch["_id"].slice(row, len(first) - 1), "_n": np.diff(first),
                    "_whole": pa.array([hashlib.md5(data[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary()),
                    "_anchors": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams[at].view(np.int64)))})
                row += len(first) - 1

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for data, offsets in byte_slices(batch["_text"]):
                payload, running, first = units(data, offsets)
                grams = _grams(running, gram)
                for k in range(len(first) - 1):
                    low, high = first[k], first[k + 1]
                    if high - low >= window:
                        lowest = _sliding(grams[low : high - gram + 1], width, np.minimum)
                        start = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
                        end = np.append(start[1:], len(lowest))
                        keys = lowest[start].view(np.int64)
                        again = np.isin(keys, batch["_again"][row].values.to_numpy())
                        start, end, keys = start[again], end[again], keys[again]
                        a, b = low + start, low + end + window - 1
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(len(keys), batch["_id"][row].as_py())), pa.array(keys),
                            pa.array(span_hash(running, a, b).view(np.int64)), pa.array(start), pa.array(end - start),
                            pa.array([payload[x:y].tobytes() for x, y in zip(a.tolist(), b.tolist(), strict=True)], pa.binary()),
                        ], schema=_PASSAGE_SCHEMA)
                    row += 1

    anchors_at, equal_at, listed_at, again_at, passages_at, found_at = (job_folder(spark, "repeats") for _ in range(6))
    texts.mapInArrow(anchors, "_id long, _n long, _whole binary, _anchors array<long>").write.parquet(anchors_at)
    described = spark.read.parquet(anchors_at)
    # equal texts: all but the first go whole and need no search
    equal = described.where(F.col("_n") >= window).groupBy("_whole").agg(F.min("_id").alias("_first"), F.count("*").alias("_k")).where("_k > 1")
    equal.write.parquet(equal_at)
    copies = stored_lookup(join_by_key(described.select("_id", "_n", "_whole"), spark.read.parquet(equal_at), ["_whole"], "_k")
                           .where("_id <> _first").select("_id", "_n"), "repeats")
    described.join(copies.select("_id"), "_id", "left_anti").select("_id", F.explode("_anchors").alias("_anchor")).write.parquet(listed_at)
    listed = spark.read.parquet(listed_at)
    again = listed.groupBy("_anchor").agg(F.count("*").alias("_k"), F.min("_id").alias("_a"), F.max("_id").alias("_b"))
    again.where("_k > 1" if within else "_a < _b").select("_anchor", "_k").write.parquet(again_at)
    met = join_by_key(listed, spark.read.parquet(again_at), ["_anchor"], "_k")
    wanted = stored_lookup(met.groupBy("_id").agg(F.collect_set("_anchor").alias("_again")), "repeats")
    texts.join(wanted, "_id").mapInArrow(passages, _PASSAGE_TYPE).write.parquet(passages_at)
    for folder in (anchors_at, listed_at):
        remove_own_folder(spark, folder)
    places = spark.read.parquet(passages_at)

    unit = np.dtype(kind)
    key = ["_anchor", "_content"]
    length = F.sum((F.col("_windows") + window - 1) * unit.itemsize).alias("_bytes")
    crowded = stored_lookup(places.groupBy("_anchor").agg(length).where(F.col("_bytes") > SHARD_BYTES).select("_anchor"), "repeats")
    distinct = lambda some: some.groupBy(*key).agg(F.min(F.struct("_id", "_start", "_units")).alias("_first")).select(*key, "_first.*")
    size = places.agg(length).first()[0] or 0
    shards = max(1, size // SHARD_BYTES)

    def look(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        packed = table["_units"].to_pylist()
        shard = Passages(np.frombuffer(b"".join(packed), unit), np.cumsum([0, *(len(x) // unit.itemsize for x in packed)]),
                         table["_id"].to_numpy(), table["_start"].to_numpy())
        hit = np.zeros(len(shard.units) + 1, bool)
        hit[search(shard)] = True
        spans = []
        for low, high in zip(shard.begin[:-1], shard.begin[1:], strict=True):
            start, end = ranges_of(hit[low:high])
            spans.append([{"from": a, "to": b} for a, b in zip(start.tolist(), end.tolist(), strict=True)])
        return table.drop_columns(["_units"]).rename_columns({"_id": "_first_id", "_start": "_first_start"}).append_column(
            "_hits", pa.array(spans, _SPANS))

    def window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1024):
                part = batch.slice(low, 1024)
                packed = part["_units"].to_pylist()
                begin = np.cumsum([0, *(len(x) // unit.itemsize for x in packed)])
                running = sums(np.frombuffer(b"".join(packed), unit))
                n = np.diff(begin) - window + 1
                row = np.repeat(np.arange(len(part)), n)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                at = begin[row] + offset
                yield pa.RecordBatch.from_pydict({
                    **{c: part[c].take(pa.array(row)) for c in (*key, "_id", "_start")}, "_offset": pa.array(offset),
                    "_window": pa.array(span_hash(running, at, at + window).view(np.int64))})

    (distinct(places.join(crowded, "_anchor", "left_anti")).groupBy(F.pmod("_anchor", F.lit(shards)).alias("_shard"))
     .applyInArrow(look, f"_anchor long, _content long, _first_id long, _first_start long, _hits {_SPANS_TYPE}")
     .write.parquet(found_at))
    found = spark.read.parquet(found_at)
    if not crowded.isEmpty():
        windows_at = job_folder(spark, "repeats")
        (distinct(places.join(crowded, "_anchor", "left_semi"))
         .mapInArrow(window_hashes, "_anchor long, _content long, _id long, _start long, _offset long, _window long")
         .write.parquet(windows_at))
        found = found.unionByName(_first_places(spark.read.parquet(windows_at), within))
    is_first = F.col("_id") == F.col("_first_id")
    if within:
        is_first &= F.col("_start") == F.col("_first_start")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("_windows").alias("to")))
    hits = places.drop("_units").join(found, key).withColumn("_hit", F.explode(F.when(is_first, F.col("_hits")).otherwise(whole)))
    span = F.struct((F.col("_start") + F.col("_hit.from")).alias("from"), (F.col("_start") + F.col("_hit.to") + window - 1).alias("to"))
    whole_text = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("_n").alias("to"))).alias("_spans")
    return hits.groupBy("_id").agg(F.collect_list(span).alias("_spans")).unionByName(copies.select("_id", whole_text))


def _first_places(windows: DataFrame, within: bool) -> DataFrame:
    """What a search finds in the passages, from the hashes of all their windows."""
    place = F.struct("_id", (F.col("_start") + F.col("_offset")).alias("_at")) if within else F.col("_id")
    firsts = windows.groupBy("_window").agg(F.min(place).alias("_low"), F.max(place).alias("_high"))
    firsts = stored_lookup(firsts.where("_low < _high").select("_window", "_low"), "repeats")
    passage = ["_anchor", "_content", "_id", "_start"]
    hits = windows.join(firsts, "_window").where(place > F.col("_low")).groupBy(*passage).agg(F.collect_list("_offset").alias("_at"))
    passages = windows.where("_offset = 0").select(passage)
    return passages.join(hits, passage, "left").select(
        "_anchor", "_content", F.col("_id").alias("_first_id"), F.col("_start").alias("_first_start"), _runs("_at").alias("_hits"))


_NONE = np.uint64(2**64 - 1)
_SPANS_TYPE = "array<struct<from: long, to: long>>"
_SPANS = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
_PASSAGE_TYPE = "_id long, _anchor long, _content long, _start long, _windows long, _units binary"
_PASSAGE_SCHEMA = pa.schema([("_id", pa.int64()), ("_anchor", pa.int64()), ("_content", pa.int64()), ("_start", pa.int64()),
                             ("_windows", pa.int64()), ("_units", pa.binary())])


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("from", T.LongType()), T.StructField("to", T.LongType())])))
def _runs(numbers: pa.Array) -> pa.Array:
    """Spans of the successive numbers in each array; none for null."""
    spans = []
    for some in numbers:
        n = np.sort(some.values.to_numpy()) if some.is_valid else np.empty(0, np.int64)
        new = np.flatnonzero(np.diff(n, prepend=-2) > 1)
        spans.append([{"from": a, "to": b + 1} for a, b in zip(n[new].tolist(), n[np.append(new[1:], len(n)) - 1].tolist(), strict=True)]
                     if len(n) else [])
    return pa.array(spans, _SPANS)
