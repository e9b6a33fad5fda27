"""Landed API response documents, read as the landed-cell and response tables.

A response document is ``{"data": [{"key": [...], "values": [...]}, ...]}``,
one JSON file per fetched page, stored under ``<root>/<source_table>/<region_code>/``.
Each element becomes one landed cell at its position in the document; each
file becomes one response. A file that does not parse becomes a response
with an error, so its release is rejected whole like any failed fetch, and
the remaining releases load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeline.schemas import LANDED_CELLS, RESPONSES
from cubeline.sources.storage import deal_out, folder_bytes

RESPONSE_DOCUMENT = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("key", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]))),
    T.StructField("_corrupt_record", T.StringType()),
])


def read_cube_responses(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(landed_cells, responses) from the response documents under ``root``.

    Files are parsed one per task (multi-line JSON); the release and region
    come from the two folder levels above each file, the response id is a
    64-bit hash of the file path, and the landing time is the file's
    modification time.
    """
    docs = (
        spark.read.schema(RESPONSE_DOCUMENT)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("recursiveFileLookup", "true")
        .json(root)
        .select("data", "_corrupt_record", F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_modification_time").alias("modified"))
    )
    parts = F.split(F.col("path"), "/")
    docs = docs.select(
        "data", "_corrupt_record", "path",
        F.xxhash64("path").alias("response_id"),
        F.element_at(parts, -3).alias("source_table"),
        F.element_at(parts, -2).alias("region_code"),
        F.col("modified").cast("timestamp_ntz").alias("landed_at"),
    )
    malformed = F.col("_corrupt_record").isNotNull() | F.col("data").isNull()
    responses = docs.select(
        "response_id", "source_table", "region_code", F.lit(1).alias("page"),
        F.col("landed_at").alias("requested_at"), F.lit(200).alias("http_status"),
        F.when(malformed, F.lit("response document did not parse")).alias("error"),
    )
    cells = docs.where(~malformed).select(
        "response_id", "source_table", "region_code", "landed_at",
        F.posexplode("data").alias("cell_pos", "element"),
    ).select(
        "response_id", "cell_pos", "source_table", "region_code",
        F.col("element.key").alias("key"), F.col("element.values").alias("values"), "landed_at",
    )
    return (
        cells.select(*[F.col(f.name).cast(f.dataType) for f in LANDED_CELLS.fields]),
        responses.select(*[F.col(f.name).cast(f.dataType) for f in RESPONSES.fields]),
    )


FETCHED_DOCUMENT = T.StructType([T.StructField(n, T.StringType()) for n in ("source_table", "region_code", "requested_at", "document")]
                                + [T.StructField("response_id", T.LongType())])


def read_fetched_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Response documents kept as text with their request, one JSON object per line; ``data`` is null if unreadable."""
    corrupt = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    parsed = F.from_json("document", RESPONSE_DOCUMENT, corrupt)
    rows = spark.read.schema(FETCHED_DOCUMENT).option("mode", "FAILFAST").json(folder).withColumn("_parsed", parsed)
    return rows.select("source_table", "region_code", F.col("requested_at").cast("timestamp_ntz").alias("requested_at"), "response_id",
                       F.when(F.col("_parsed._corrupt_record").isNull(), F.col("_parsed.data")).alias("data"))


def unusable_releases(documents: DataFrame) -> DataFrame:
    """Releases to leave out whole: those with an unreadable document, a key of under three parts or an empty values list."""
    data = F.col("data")
    reasons = {
        "n_unreadable": data.isNull(),
        "n_short_keys": F.exists(data, lambda e: F.coalesce(F.size(e["key"]), F.lit(0)) < 3),
        "n_empty_values": F.exists(data, lambda e: F.coalesce(F.size(e["values"]) == 0, F.lit(False))),
    }
    counted = documents.groupBy("source_table").agg(*(F.count_if(found).alias(name) for name, found in reasons.items()))
    return counted.where(" + ".join(reasons) + " > 0")


def latest_fetched(documents: DataFrame, unusable: DataFrame, source_bytes: int = 0) -> DataFrame:
    """Each usable release's figure per cell from the document fetched last, whatever order the files are read in.

    At equal times the higher ``response_id`` wins, and within a document the later element.
    Few cells repeat, so they are dealt out by cell as read and sorted once, by more tasks the
    larger the documents are (``source_bytes``, as stored).
    """
    elements = documents.join(unusable.select("source_table"), "source_table", "left_anti").select(
        "source_table", "region_code", "requested_at", "response_id", F.posexplode("data").alias("_pos", "_element"))
    part = lambda k, name: F.get("_element.key", F.lit(k)).alias(name)
    cells = elements.select("source_table", "region_code", part(0, "code_4"), part(1, "age"), part(2, "year"),
                            F.get("_element.values", F.lit(0)).alias("value"), "requested_at", "response_id", "_pos")
    key = ["source_table", "region_code", "code_4", "age", "year"]
    return deal_out(cells, source_bytes, *key).groupBy(*key).agg(
        F.max_by("value", F.struct("requested_at", "response_id", "_pos")).alias("value"),
        F.max("requested_at").alias("fetched_at"), F.count("*").alias("n_elements"))


def ingest_documents(spark: SparkSession, folder: str, report: str) -> DataFrame:
    """Latest fetched figures of the documents in ``folder``; the releases left out are written to ``report``."""
    documents = read_fetched_documents(spark, folder)
    unusable_releases(documents).write.parquet(report)
    return latest_fetched(documents, spark.read.parquet(report), folder_bytes(spark, folder))
