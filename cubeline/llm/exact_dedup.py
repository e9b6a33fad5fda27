"""Exact dedup: documents whose texts are equal but for white space.

Texts are grouped by a 128-bit hash of their content together with the content
itself: Spark compares the bytes of texts with one hash while it groups them, and
copies that lie together are merged before anything is shuffled. So a text that
fills a third of the corpus costs no more than any other, and texts that share a
hash but not their bytes stay apart.

Of equal texts, the one with the most characters (white space included) is kept,
then the one with the smallest id. A null text counts as empty, and all empty texts
are equal. Rows that share an id are counted one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeline.llm.frequent_keys import join_by_key
from cubeline.sources.storage import job_folder

WHITE_SPACE = " \t\n\v\f\r"


def _length_then_id() -> Column:
    """One number that is highest for the longest text and, among equals, for the smallest id."""
    return _scaled(F.col("_n")) - F.col("_id").cast("decimal(20,0)")


def _scaled(length: Column) -> Column:
    return length.cast("decimal(10,0)") * F.lit(2**32).cast("decimal(10,0)") * F.lit(2**32).cast("decimal(10,0)")


def _contents(texts: DataFrame) -> DataFrame:
    """One row for each different content: the size of its group, the id that stays and a digest."""
    groups = texts.groupBy("_hash", "_text").agg(
        F.count("*").alias("group_size"), F.max("_n").alias("_n"), F.max(_length_then_id()).alias("_best"))
    return groups.select("_hash", "_text", "group_size", (_scaled(F.col("_n")) - F.col("_best")).cast("long").alias("keep_id"),
                         F.sha2("_text", 256).alias("text_sha256"))


def mark_exact_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """doc_id, keep_id (the equal document that stays), group_size, kept and text_sha256 of every document."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.char_length(text).alias("_n"),
                        F.translate(text, WHITE_SPACE, "").alias("_text")).withColumn("_hash", content_hash(F.col("_text")))
    rows_at, contents_at, shared_at = (job_folder(spark, "copies") for _ in range(3))
    texts.select("_id", "_hash").write.parquet(rows_at)
    _contents(texts).drop("_text").write.parquet(contents_at)
    rows, contents = spark.read.parquet(rows_at), spark.read.parquet(contents_at)
    contents.groupBy("_hash").count().where("count > 1").select("_hash").write.parquet(shared_at)
    shared = spark.read.parquet(shared_at)
    if shared.isEmpty():
        marked = join_by_key(rows, contents, ["_hash"], "group_size")
    else:  # different texts with one hash: those are told apart by their bytes
        alone = contents.join(shared, "_hash", "left_anti")
        marked = join_by_key(rows.join(shared, "_hash", "left_anti"), alone, ["_hash"], "group_size")
        mixed = texts.join(shared, "_hash", "left_semi")
        marked = marked.unionByName(mixed.select("_id", "_hash", "_text").join(_contents(mixed), ["_hash", "_text"]).drop("_text"))
    return marked.select(F.col("_id").alias("doc_id"), "keep_id", "group_size", (F.col("_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    gone = mark_exact_copies(docs).where("NOT kept").select(F.col("doc_id").alias("_gone_id"))
    return docs.join(gone, F.col("doc_id") == F.col("_gone_id"), "left_anti")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document of a folder of tables."""
    return mark_exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
