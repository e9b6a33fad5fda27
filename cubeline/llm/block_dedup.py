"""Substring dedup: words covered by a window of words that an earlier document holds too.

Repeated passages are found by fixed-block anchors. Passages are cut into
non-overlapping blocks of half a window, which are indexed with their places; every
rolling window of block length probes the index. From each block of an earlier
document that it meets, the match is extended word by word to both sides, up to the
maximal exact repeat. Any repeated window holds a whole block of the earlier
passage, so a repeat as long as a window is never missed.

A document with fewer words than a window loses nothing. Null texts have no words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeline.llm.anchors import Passages, covered, repeated_spans
from cubeline.llm.frequent_keys import stored_lookup
from cubeline.llm.text_arrays import TextArrays, byte_slices, running_hash, shared_length, span_hash

WINDOW_WORDS = 50
GRAM_WORDS = 10
PROBES = 1 << 18  # places compared at once


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    t = TextArrays(data, offsets)
    return t.words, running_hash(t.words), t.first


def search_blocks(shard: Passages, window: int = WINDOW_WORDS) -> np.ndarray:
    """Starts of the windows that lie in a repeat of a passage from a document with a smaller id."""
    block = window // 2
    running, text_id = running_hash(shard.units), shard.per_unit(shard.text_id)
    begin, end = shard.per_unit(shard.begin[:-1]), shard.per_unit(shard.begin[1:])
    rolling = shard.windows(block)
    hashes = span_hash(running, rolling, rolling + block)
    is_block = (rolling - begin[rolling]) % block == 0
    by_hash = np.argsort(hashes[is_block], kind="stable")
    places, index = rolling[is_block][by_hash], hashes[is_block][by_hash]
    first = np.searchsorted(index, hashes)
    found = np.searchsorted(index, hashes, side="right") - first
    steps = np.zeros(len(shard.units) + 1, np.int64)
    parts = np.searchsorted(np.cumsum(found), np.arange(PROBES, found.sum() + PROBES, PROBES))
    for low, high in zip((0, *parts), (*parts, len(rolling)), strict=False):
        n = found[low:high]
        probe = np.repeat(rolling[low:high], n)
        met = places[np.repeat(first[low:high] - np.cumsum(n) + n, n) + np.arange(len(probe))]
        earlier = text_id[met] < text_id[probe]
        probe, met = probe[earlier], met[earlier]
        before = shared_length(running, probe, met, np.minimum(probe - begin[probe], met - begin[met]), window, back=True)
        after = shared_length(running, probe, met, np.minimum(end[probe] - probe, end[met] - met), window)
        whole = before + after >= window
        np.add.at(steps, (probe - before)[whole], 1)
        np.add.at(steps, (probe + after - window + 1)[whole], -1)
    return np.flatnonzero(np.cumsum(steps) > 0)


def repeated_word_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(_id, _spans of word numbers) of the documents that repeat windows of earlier ones."""
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.col("text").alias("_text"))
    return repeated_spans(texts, _words, window, min(GRAM_WORDS, window), False, np.uint64, running_hash,
                          lambda s: search_blocks(s, window))


@F.arrow_udf(T.StringType())
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out, row = [], 0
    for data, offsets in byte_slices(texts):
        t = TextArrays(data, offsets)
        for k in range(t.n):
            gone = spans[row].as_py()
            low, high = t.first[k], t.first[k + 1]
            keep = np.ones(offsets[k + 1] - offsets[k], bool)
            for number in np.flatnonzero(covered(high - low, gone or [])) + low:
                # a removed word takes the white space behind it along
                keep[t.starts[number] - offsets[k] : (t.starts[number + 1] if number + 1 < high else offsets[k + 1]) - offsets[k]] = False
            out.append(data[offsets[k] : offsets[k + 1]][keep].tobytes().decode())
            row += 1
    return pa.array(out, pa.string())


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with repeated words cut out of ``text``; those without any stay exactly as they are."""
    spans = stored_lookup(repeated_word_spans(docs), "repeats")
    text = F.when(spans["_spans"].isNull(), docs["text"]).otherwise(_cut(docs["text"], spans["_spans"])).alias("text")
    return docs.join(spans, docs["doc_id"] == spans["_id"], "left").select(*(text if c == "text" else docs[c] for c in docs.columns))


_DIGEST = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                        T.StructField("kept_sha256", T.StringType())])


@F.arrow_udf(_DIGEST)
def _digests(texts: pa.Array, spans: pa.Array) -> pa.Array:
    total, removed, kept, row = [], [], [], 0
    for data, offsets in byte_slices(texts):
        t = TextArrays(data, offsets)
        raw = data.tobytes()
        for k in range(t.n):
            low, high = t.first[k], t.first[k + 1]
            gone = covered(high - low, spans[row].as_py() or [])
            words = (low + np.flatnonzero(~gone)) if gone.any() else np.arange(low, high)
            text = b" ".join([raw[a:b] for a, b in zip(t.starts[words].tolist(), t.ends[words].tolist(), strict=True)])
            total.append(high - low)
            removed.append(int(gone.sum()))
            kept.append(hashlib.sha256(text).hexdigest())
            row += 1
    return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                      names=_DIGEST.names)


def passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of the kept words, for every document of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    spans = stored_lookup(repeated_word_spans(docs), "repeats")
    return docs.join(spans, docs["doc_id"] == spans["_id"], "left").select("doc_id", _digests("text", "_spans").alias("_d")).select("doc_id", "_d.*")
