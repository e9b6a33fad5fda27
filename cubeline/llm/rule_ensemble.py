"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are fitted to labelled documents, each path from a root becomes a
conjunctive rule ("a > 1 and b <= 3"), a lasso logistic regression weighs the
rules, and those with a weight are compiled into one Spark column expression.

Null and empty texts have all statistics 0 and are scored like any other.
Without labelled rows of both kinds every text scores 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeline.llm.text_statistics import text_statistics

SAMPLE_ROWS = 10_000
HELD_OUT_OF = 5
LIKELY_FROM = 0.3

Condition = tuple[str, bool, float]  # statistic, whether it lies above, threshold


@dataclass(frozen=True)
class RuleEnsemble:
    """Score = sigmoid(offset + the weights of the rules that hold)."""

    offset: float
    rules: list[tuple[float, tuple[Condition, ...]]]


def _share(part: str, whole: str) -> Column:
    return F.col(f"_s.{part}") / F.greatest(F.col(f"_s.{whole}"), F.lit(1))


def text_features() -> dict[str, Column]:
    """Statistics that the rules may test, from the counts in column ``_s``."""
    return {
        "words": F.col("_s.n_words").cast("double"),
        "word_length": _share("word_chars", "n_words"),
        "symbols_per_word": _share("n_symbols", "n_words"),
        "marks_per_word": _share("n_marks", "n_words"),
        "upper_share": _share("n_upper", "n_chars"),
        "digit_share": _share("n_digits", "n_chars"),
        "repeated_lines": _share("n_dup_lines", "n_lines"),
        "repeated_words": _share("n_repeat_words", "n_words"),
        "distinct_words": _share("n_distinct_words", "n_words"),
        "words_per_line": _share("n_words", "n_lines"),
    }


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_OF == 0


def _holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(and_, (F.col(name) > limit if above else F.col(name) <= limit for name, above, limit in rule))


def _paths(tree, names: list[str]) -> list[tuple[Condition, ...]]:
    """The conditions on the way to every node below the root."""
    found, open_nodes = [], [(tree._call_java("rootNode"), {})]
    while open_nodes:
        node, path = open_nodes.pop()
        if path:
            found.append(tuple((n, above, limit) for (n, above), limit in sorted(path.items())))
        if node.subtreeDepth():
            split = node.split()
            name, limit = names[split.featureIndex()], float(split.threshold())
            low, high = path.get((name, False), limit), path.get((name, True), limit)
            open_nodes.append((node.leftChild(), path | {(name, False): min(low, limit)}))
            open_nodes.append((node.rightChild(), path | {(name, True): max(high, limit)}))
    return found


def train_rule_ensemble(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, trees: int = 12,
                        depth: int = 3, lasso: float = 0.002, seed: int = 7) -> RuleEnsemble | None:
    """Learn rules from at most ``sample_rows`` labelled documents that are not held out.

    The rows are chosen by a hash of their id; None without rows of both labels.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    features = text_features()
    sample = (docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text")).join(F.broadcast(chosen), "_id")
              .select("_id", "label", text_statistics("_text").alias("_s"))
              .select("_id", "label", *(c.alias(n) for n, c in features.items())))
    sample = sample.repartition(4, "_id").sortWithinPartitions("_id").persist()
    try:
        if sample.select("label").distinct().count() < 2:
            return None
        names = list(features)
        rows = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(rows)
        rules = sorted({path for tree in forest.trees for path in _paths(tree, names)})
        if not rules:
            return RuleEnsemble(0.0, [])
        tested = sample.select("label", F.array(*(_holds(r).cast("double") for r in rules)).alias("_held"))
        from pyspark.ml.functions import array_to_vector

        fitted = LogisticRegression(regParam=lasso, elasticNetParam=1.0, maxIter=60, standardization=False).fit(
            tested.select("label", array_to_vector("_held").alias("features")))
        return RuleEnsemble(float(fitted.intercept), [
            (float(w), r) for w, r in zip(fitted.coefficients.toArray(), rules, strict=True) if abs(w) > 1e-6])
    finally:
        sample.unpersist()


def rule_score(model: RuleEnsemble | None) -> Column:
    """The ensemble as one column expression over the columns of :func:`text_features`."""
    if model is None:
        return F.lit(0.5)
    total = reduce(add, (F.when(_holds(r), w).otherwise(0.0) for w, r in model.rules), F.lit(model.offset))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, model: RuleEnsemble | None) -> DataFrame:
    """doc_id, whether it is held out, its score and the prediction, for every document."""
    counted = docs.select("doc_id", text_statistics("text").alias("_s"))
    tested = counted.select("doc_id", *(c.alias(n) for n, c in text_features().items()))
    return (tested.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), rule_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= LIKELY_FROM).cast("int")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled documents of a folder of tables and score all its documents."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return score_quality(docs, train_rule_ensemble(docs, labels))
