"""Typed reads of the landed input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cubeline.schemas import INPUTS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    The schema is passed explicitly, so Spark never infers types and only the
    columns a plan uses are read from the Parquet files.
    """
    return spark.read.schema(INPUTS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy handles on the landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUTS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
