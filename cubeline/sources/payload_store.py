"""Storing and reading back the payload.

``payload_sink`` writes headed CSV with an explicit null marker into a new
folder; Spark's committer publishes the files and a ``_SUCCESS`` marker only
when every task has finished, so readers that require the marker never see a
partial folder. ``payload_scan`` checks marker and header before reading.
``materialize_payload`` keeps versioned Parquet copies partitioned by level.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cubeline.schemas import PAYLOAD, PAYLOAD_COLUMNS
from cubeline.sources.storage import is_complete, list_folders, remove_own_folder

log = logging.getLogger(__name__)

# Marker written for null cells, distinct from empty text.
NULL_MARKER = "\\N"

_CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Empty text is written quoted ("") so that it stays apart from the null marker.
_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": '""'}


class StoredPayloadError(ValueError):
    """A folder is not a complete, well-formed stored payload."""


def _texts(change: Callable[[Column], Column]) -> list[Column]:
    """The payload's columns with ``change`` applied to texts that begin with a backslash."""
    return [
        F.when(F.col(f.name).startswith("\\"), change(F.col(f.name))).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in PAYLOAD.fields
    ]


def payload_sink(payload: DataFrame, folder: str) -> str:
    """Write ``payload`` as headed CSV files into the new ``folder``; return it.

    A text that begins with a backslash gets another one, so that none equals the null marker.
    """
    escaped = payload.select(*_texts(lambda text: F.concat(F.lit("\\"), text)))
    escaped.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(folder)
    return folder


def _check_header(spark: SparkSession, folder: str) -> None:
    """Eagerly compare one file's header with the payload's columns.

    Every other file's header is compared by Spark's reader itself
    (``enforceSchema`` off), which fails the read on a mismatch.
    """
    first = spark.read.text(f"{folder}/*.csv").limit(1).collect()
    expected = ",".join(PAYLOAD_COLUMNS)
    if first and first[0]["value"] != expected:
        raise StoredPayloadError(f"{folder}: header {first[0]['value']!r} is not the payload's")


def payload_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by :func:`payload_sink` with the payload schema.

    Rejects a folder without its completion marker or whose files carry another
    header; rows that do not parse fail the read rather than turn into nulls.
    """
    folder = folder.rstrip("/")
    if not is_complete(spark, folder):
        raise StoredPayloadError(f"{folder}: no completion marker, the write did not finish")
    _check_header(spark, folder)
    return (
        spark.read.schema(PAYLOAD)
        .options(**_CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(folder)
        .select(*_texts(lambda text: F.substring(text, 2, 2**31 - 1)))
    )


def _version_root(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/payload_{version}"


def _read_stored(spark: SparkSession, folder: str) -> DataFrame | None:
    if not is_complete(spark, folder):
        return None
    try:
        stored = spark.read.parquet(folder)
        stored = stored.select(*PAYLOAD_COLUMNS)
        if [(f.name, f.dataType) for f in stored.schema.fields] != [(f.name, f.dataType) for f in PAYLOAD.fields]:
            return None
        stored.limit(1).collect()
        return stored
    except Exception as exc:  # an unreadable copy is rebuilt, never trusted
        log.warning("stored payload %s is unusable: %s", folder, exc)
        return None


def materialize_payload(
    spark: SparkSession, root: str, build: Callable[[], DataFrame], version: str = "v1",
    on_stored: Callable[[str], None] = lambda folder: None,
) -> DataFrame:
    """The stored payload of ``version``, building and storing it when no complete copy exists.

    The newest complete copy whose schema matches is reused after a one-row
    probe. Otherwise ``build()`` runs and its rows are written, partitioned by
    level, to a new folder of the version, which ``on_stored`` is told; a failed
    write still returns them.
    """
    base = _version_root(root, version)
    for folder, _mtime in reversed(list_folders(spark, base)):
        stored = _read_stored(spark, folder)
        if stored is not None:
            return stored
    built = build().select(*PAYLOAD_COLUMNS)
    target = f"{base}/{uuid.uuid4().hex}"
    try:
        built.write.mode("errorifexists").partitionBy("level").parquet(target)
    except Exception as exc:  # storing is best effort; the rows are still returned
        log.warning("could not store payload %s: %s", target, exc)
        return built
    on_stored(target)
    stored = _read_stored(spark, target)
    return stored if stored is not None else built


_own_copies: dict[str, str] = {}  # store -> the copy that this process wrote there last


def current_payload(spark: SparkSession, root: str, build: Callable[[], DataFrame], state: str) -> DataFrame:
    """The payload stored for one ``state`` of its input tables, built when there is none.

    When a new state replaces a copy that this process wrote, that copy is removed; collect results that
    read it before. Copies of other processes are left to the storage folder's own expiry.
    """
    def stored(folder: str) -> None:
        if root in _own_copies:
            remove_own_folder(spark, _own_copies[root])
        _own_copies[root] = folder

    return materialize_payload(spark, root, build, state, stored)
