"""Quality rules: plain text counts, then a calibrated n-gram classifier.

A document fails the base rules when it has too few words or repeats itself too
much. The others are judged by a logistic regression on hashed word and
character n-grams, trained on labelled documents and calibrated on labelled
documents that the training did not see. Scoring runs in Arrow batches against a
fixed probability threshold.

Null and empty texts have no words and fail the base rules. Without labelled
rows of both kinds there is nothing to learn, and the base rules alone decide
(probability 1).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeline.llm.text_arrays import TextArrays, byte_slices, window_hashes
from cubeline.llm.text_statistics import count_texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_FROM = 0.3
SAMPLE_ROWS = 4000

BUCKET_BITS = 16
CHARS = 4
GRAM_KINDS = 3

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT_TYPE = T.StructType(
    [T.StructField(name, T.LongType()) for name in BASE_COUNTS]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("probability", T.DoubleType()),
       T.StructField("kept", T.BooleanType())]
)
_GRAMS_TYPE = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())),
                            T.StructField("shares", T.ArrayType(T.FloatType()))])


@dataclass(frozen=True)
class QualityModel:
    """Weights by n-gram bucket; probability = sigmoid(slope * score + offset)."""

    weights: np.ndarray
    slope: float
    offset: float


def _grams(t: TextArrays) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per kind: the buckets of all n-grams in text order, and where each text's begin."""
    shift, size = np.uint64(64 - BUCKET_BITS), 1 << BUCKET_BITS
    yield (t.words >> shift).astype(np.int32), t.first
    at = t.windows(2)
    yield (window_hashes(t.words, at, 2) >> shift).astype(np.int32) + size, np.searchsorted(at, t.first)
    n = max(0, len(t.data) - CHARS + 1)
    code = np.zeros(n, np.uint32)
    for k in range(CHARS):
        code |= t.data[k : k + n].astype(np.uint32) << np.uint32(8 * k)
    code *= np.uint32(2654435769)
    # the few n-grams that reach into the next text are left out below
    ends = np.maximum(t.offsets[:-1], np.minimum(t.offsets[1:] - CHARS + 1, n))
    ids = (code >> np.uint32(32 - BUCKET_BITS)).astype(np.int32) + 2 * size
    yield ids, np.column_stack([np.minimum(t.offsets[:-1], n), np.minimum(ends, n)])


def _bounds(where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (where[:, 0], where[:, 1]) if where.ndim == 2 else (where[:-1], where[1:])


def score_texts(t: TextArrays, weights: np.ndarray) -> np.ndarray:
    """Sum over the kinds of the mean weight of each text's n-grams."""
    out = np.zeros(t.n)
    for ids, where in _grams(t):
        start, end = _bounds(where)
        sums = np.zeros(len(ids) + 1)
        np.cumsum(weights[ids], out=sums[1:])
        out += (sums[end] - sums[start]) / np.maximum(end - start, 1)
    return out


@F.arrow_udf(_GRAMS_TYPE)
def _gram_shares(texts: pa.Array) -> pa.Array:
    """Each text's n-gram buckets with their share among the n-grams of their kind."""
    ids, shares = [], []
    for data, offsets in byte_slices(texts):
        t = TextArrays(data, offsets)
        found = [(x, *_bounds(where)) for x, where in _grams(t)]
        for k in range(t.n):
            own = [np.unique(x[a[k] : b[k]], return_counts=True) for x, a, b in found]
            ids.append(np.concatenate([x for x, _ in own]))
            shares.append(np.concatenate([c / max(1, c.sum()) for _, c in own]).astype(np.float32))
    return pa.StructArray.from_arrays(
        [pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], names=["ids", "shares"])


def _calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (score, label), by Newton steps."""
    x, w = np.column_stack([score, np.ones(len(score))]), np.array([1.0, 0.0])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target))
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, passes: int = 8,
                rate: float = 2.0) -> QualityModel | None:
    """Logistic regression by adaptive gradient steps; every fifth row only calibrates."""
    size = GRAM_KINDS << BUCKET_BITS
    weights, seen, bias = np.zeros(size, np.float32), np.full(size, 1e-6, np.float32), 0.0
    learn = np.arange(len(good)) % 5 != 0
    if min(good[learn].sum(), (~good[learn]).sum(), good[~learn].sum(), (~good[~learn]).sum()) == 0:
        return None
    balance = {True: 0.5 / good[learn].mean(), False: 0.5 / (~good[learn]).mean()}
    for _ in range(passes):
        for k in np.flatnonzero(learn):
            ids, x = rows[k]
            p = 1 / (1 + np.exp(-np.clip(float(weights[ids] @ x) + bias, -30, 30)))
            error = (p - good[k]) * balance[bool(good[k])]
            slope = error * x
            seen[ids] += slope * slope
            weights[ids] -= rate * slope / np.sqrt(seen[ids] + 1e-4)
            bias -= 0.01 * error
    scores = np.array([float(weights[ids] @ x) for ids, x in rows])
    return QualityModel(weights, *_calibrate(scores[~learn], good[~learn]))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit the classifier on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    The bound keeps training small at any corpus size; None without rows of both labels.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col("quality").alias("_good"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    sample = docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text")).join(F.broadcast(chosen), "_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if batches else None
        table = table.sort_by("_id")
        grams = table["_grams"].combine_chunks()
        ids, shares = grams.field("ids"), grams.field("shares")
        rows = [(ids[k].values.to_numpy(), shares[k].values.to_numpy()) for k in range(len(table))]
        model = fit_weights(rows, table["_good"].to_numpy().astype(bool))
        if model:
            yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "slope": [model.slope],
                                              "offset": [model.offset]})

    def fit_any(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if sum(len(b) for b in batches):
            yield from fit(batches)

    fitted = (sample.select("_id", "_good", _gram_shares("_text").alias("_grams")).repartition(1)
              .mapInArrow(fit_any, "weights binary, slope double, offset double").collect())
    return QualityModel(np.frombuffer(fitted[0].weights, np.float32), fitted[0].slope, fitted[0].offset) if fitted else None


def apply_quality_rules(docs: DataFrame, model: QualityModel | None, keep_from: float = KEEP_FROM,
                        into: str = "quality_rules") -> DataFrame:
    """Add the struct column ``into`` with the counts, the probability and the verdict.

    An input column of that name is replaced; all others stay as they are.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(RESULT_TYPE)
    def judge(texts: pa.Array) -> pa.Array:
        model, parts = shared.value, []
        for data, offsets in byte_slices(texts):
            t = TextArrays(data, offsets)
            counts = count_texts(t)
            if model is None:
                p = np.ones(t.n)
            else:
                p = 1 / (1 + np.exp(-np.clip(model.slope * score_texts(t, model.weights) + model.offset, -30, 30)))
            failed = (counts["n_words"] < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
            parts.append([*(counts[name].astype(np.int64) for name in BASE_COUNTS), failed, p, ~failed & (p >= keep_from)])
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[]] * len(RESULT_TYPE)
        kinds = [pa.int64()] * len(BASE_COUNTS) + [pa.bool_(), pa.float64(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          names=RESULT_TYPE.names)

    return docs.withColumn(into, judge("text"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, probability and verdict of every document of a folder of tables."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return apply_quality_rules(docs, train_quality_model(docs, labels)).select("doc_id", "quality_rules.*")
