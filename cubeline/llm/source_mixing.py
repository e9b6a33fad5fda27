"""Mixing sources to target weights.

Documents form a tree of domain, language and source. A token budget is dealt
down the tree by the weights of the siblings. A node can take at most the tokens
of ``max_epochs`` passes over its documents; what it can't take goes to its
siblings in proportion to their weights, and only what they can't take either
goes to the siblings of its parent. Each leaf then takes its documents in whole
epochs and, of one more epoch in seeded random order, the prefix that fits.

Everything runs in DataFrame operations. The order within a leaf is cut at one
hash value, found from sums over ranges of the hash, so no leaf is ever sorted
in one task, and texts aren't shuffled.

Null and empty texts have no tokens; they come along with the epochs that hold
them. Null languages, sources and domains are nodes of their own. Rows with the
same id are in or out together. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cubeline.operators.joins import broadcast_if_small
from cubeline.sources.storage import job_folder

LEVELS = ["_domain", "_language", "_source"]
MAX_EPOCHS = 4
RANGE_ROWS = 4096

Weights = dict[str, float]


def word_count(text: Column) -> Column:
    """Words of a text, the default measure of tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(node: Column, weights: Weights) -> Column:
    if not weights:
        return F.lit(1.0)
    listed = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
    return F.coalesce(F.try_element_at(listed, node), F.lit(1.0)).cast("double")


def deal_to_siblings(nodes: DataFrame, parent: list[str], budget: str = "_budget") -> DataFrame:
    """Deal each parent's ``budget`` to its children by ``_weight``, up to their ``_capacity``.

    A child is full when its capacity is at most its share of what is left after
    the children that fill up earlier. The column ``budget`` becomes the child's own.
    """
    group = W.partitionBy(*parent)
    earlier = group.orderBy(F.when(F.col("_weight") > 0, F.col("_capacity") / F.col("_weight")).otherwise(float("inf")),
                            *LEVELS[: len(parent) + 1]).rowsBetween(W.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    ranked = nodes.withColumn("_full", (F.col("_weight") > 0) & (
        (F.col(budget) - before("_capacity")) * F.col("_weight")
        >= F.col("_capacity") * (F.sum("_weight").over(group) - before("_weight"))))
    left = F.greatest(F.col(budget) - F.sum(F.when(F.col("_full"), F.col("_capacity")).otherwise(0.0)).over(group), F.lit(0.0))
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(group)
    share = F.when(F.col("_full"), F.col("_capacity")).when(F.col("_weight") > 0, left * F.col("_weight") / open_weight)
    return ranked.withColumn(budget, F.coalesce(share, F.lit(0.0))).drop("_full")


def leaf_budgets(leaves: DataFrame, weights: tuple[Weights, Weights, Weights], budget: float | None,
                 max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Give each leaf (:data:`LEVELS`, ``_tokens``) its ``_budget``; the whole budget defaults to all tokens."""
    leaves = leaves.withColumn("_capacity", F.col("_tokens").cast("double") * max_epochs)
    all_tokens = leaves.agg(F.coalesce(F.sum("_tokens"), F.lit(0)).cast("double").alias("_budget"))
    dealt = all_tokens if budget is None else all_tokens.select(F.lit(float(budget)).alias("_budget"))
    for depth, level in enumerate(LEVELS):
        parent = LEVELS[:depth]
        nodes = leaves.groupBy(*parent, level).agg(F.sum("_capacity").alias("_capacity"))
        nodes = nodes.withColumn("_weight", _weight(F.col(level), weights[depth]))
        nodes = nodes.join(dealt, parent) if parent else nodes.join(F.broadcast(dealt))  # the root is one row
        dealt = deal_to_siblings(nodes, parent).select(*parent, level, "_budget")
    return leaves.drop("_capacity").join(dealt, LEVELS)


def mix_sources(docs: DataFrame, weights: tuple[Weights, Weights, Weights] = ({}, {}, {}), budget: float | None = None,
                domain: Column | None = None, tokens: Column | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 0,
                into: str = "epoch") -> DataFrame:
    """The mixture: each document once for every epoch that takes it, its number from 0 in column ``into``.

    ``weights`` are those of domains, languages and sources among their siblings, 1 where not given. ``domain``
    and ``tokens`` default to one domain and to words. A column named ``into`` is replaced.
    """
    spark = docs.sparkSession
    own = docs.columns
    named = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    keyed = {"_domain": named(domain if domain is not None else F.lit("all")), "_language": named(F.col("lang")),
             "_source": named(F.col("source"))}
    count = tokens if tokens is not None else word_count(F.col("text"))
    slim = job_folder(spark, "mixing")
    docs.select(*(c.alias(n) for n, c in keyed.items()), F.col("doc_id").alias("_id"), count.alias("_n")).write.parquet(slim)
    slim = spark.read.parquet(slim)

    leaves = slim.groupBy(*LEVELS).agg(F.sum("_n").alias("_tokens"), F.count("*").alias("_rows"))
    plan = leaf_budgets(leaves, weights, budget, max_epochs)
    whole = F.when(F.col("_tokens") > 0, F.floor(F.col("_budget") / F.col("_tokens") + 1e-12)).otherwise(0)
    plan = plan.withColumn("_whole", F.least(whole, F.lit(max_epochs)).cast("int")).withColumn(
        "_rest", F.floor(F.col("_budget") + 1e-6 - F.col("_whole") * F.col("_tokens")))
    plan_at = job_folder(spark, "mixing")
    plan.write.parquet(plan_at)
    plan = broadcast_if_small(spark.read.parquet(plan_at))

    place = lambda key: F.xxhash64(F.lit(seed), F.col("_whole"), key)
    part = ((F.col("_at") / float(2**64) + 0.5) * F.ceil(F.col("_rows") / RANGE_ROWS)).cast("long")
    placed = slim.join(plan, LEVELS).where("_rest > 0").withColumn("_at", place(F.col("_id"))).withColumn("_part", part)
    running = W.partitionBy(*LEVELS).orderBy("_part").rowsBetween(W.unboundedPreceding, 0)
    parts = (placed.groupBy(*LEVELS, "_part", "_rest").agg(F.sum("_n").alias("_sum"))
             .withColumn("_end", F.sum("_sum").over(running)))
    # the first range of hashes that doesn't fit whole; the cut lies in it
    last = (parts.where("_end > _rest").groupBy(*LEVELS)
            .agg(F.min("_part").alias("_part"), F.min_by(F.col("_end") - F.col("_sum"), "_part").alias("_before")))
    inside = W.partitionBy(*LEVELS).orderBy("_at").rangeBetween(W.unboundedPreceding, 0)
    cut = (placed.join(broadcast_if_small(last), [*LEVELS, "_part"])
           .withColumn("_fits", F.col("_before") + F.sum("_n").over(inside) <= F.col("_rest"))
           .groupBy(*LEVELS).agg(F.min(F.when(~F.col("_fits"), F.col("_at"))).alias("_cut")))
    cuts = job_folder(spark, "mixing")
    plan.join(cut, LEVELS, "left").select(*LEVELS, "_whole", "_rest", "_cut").write.parquet(cuts)
    cuts = broadcast_if_small(spark.read.parquet(cuts))

    more = (F.col("_rest") > 0) & (F.col("_cut").isNull() | (place(F.col("_id")) < F.col("_cut")))
    epochs = F.col("_whole") + more.cast("int")
    # the documents' own columns go by number, so that their names can't clash with those used here
    numbered = docs.select(F.col("doc_id").alias("_id"), *(c.alias(n) for n, c in keyed.items()), *(docs[c].alias(f"_own{k}") for k, c in enumerate(own)))
    mixed = numbered.join(cuts, LEVELS).where(epochs > 0)
    return mixed.select(*(F.col(f"_own{k}").alias(c) for k, c in enumerate(own) if c != into), F.explode(F.sequence(F.lit(0), epochs - 1)).alias(into))


#: Sources that belong to a domain of their own; all others are curated collections.
DOMAINS = {"src0": "crawl"}
#: Half of the mixture comes from the crawl and half from the collections; English has twice the weight of others.
WEIGHTS = ({"crawl": 1.0, "curated": 1.0}, {"en": 2.0}, {})


def source_domain(source: Column) -> Column:
    listed = F.create_map(*(F.lit(x) for pair in DOMAINS.items() for x in pair))
    return F.coalesce(F.try_element_at(listed, source), F.lit("curated"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents table mixed to :data:`WEIGHTS`, as many tokens as it has, with each row's epoch."""
    return mix_sources(docs, WEIGHTS, domain=source_domain(F.col("source")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids, sources and epochs of the mixture drawn from a folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_documents(docs).select("doc_id", "lang", "source", "epoch")
