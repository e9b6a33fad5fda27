"""Corpus pipeline: from raw documents to a token mixture for training.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as
Parquet and read again as the next one's docs. All but the last return the columns
of the documents table. ``folder`` holds the other tables, such as the labels.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeline.llm.block_dedup import drop_repeated_passages
from cubeline.llm.byte_bpe import decode_ids, encode_texts, read_vocabulary
from cubeline.llm.jaccard_join import keep_one_of_each
from cubeline.llm.quality_rules import apply_quality_rules, train_quality_model
from cubeline.llm.source_mixing import mix_documents
from cubeline.sources.storage import job_folder

BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 2 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let a batch of texts sent to Python hold about 2 MB, so that long texts don't fill an executor outside its heap.

    A limit in the settings that the application started with stays.
    """
    if not spark.sparkContext.getConf().contains(BATCH_LIMIT):
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    bound_batches(spark)
    model = train_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return apply_quality_rules(docs, model).where("quality_rules.kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    bound_batches(spark)
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of 50 words or more that an earlier document holds too."""
    bound_batches(spark)
    cut = drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the mixture of sources; a document stands in it once for each epoch that takes it."""
    return mix_documents(docs).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    bound_batches(spark)
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", exact.alias("exact"))


STAGES = [
    ("quality_rules", reject_low_quality),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        out = job_folder(spark, name)
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
