"""Where jobs keep the tables they write.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(falling back to the context's checkpoint directory), so written tables and
streaming checkpoints survive the loss of any executor. Every write goes into
a fresh sub-folder, so a reader never sees a half-written table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Stored size of the rows that one task takes; in memory they take some twenty times as much.
TASK_BYTES = 8 << 20


def shared_root(spark: SparkSession) -> str:
    """The shared storage folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "cube jobs write their tables and checkpoints there"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, kind: str) -> str:
    """A new, unused folder for one run of job ``kind``."""
    return f"{shared_root(spark)}/cubeline/{kind}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a folder written by Spark was committed (holds ``_SUCCESS``)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files under the paths; their content isn't read."""
    files = reduce(DataFrame.unionByName, (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p).select("path", "length", "modificationTime")
        for p in paths))
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "{}-{}".format(*files.agg(F.count("*"), F.abs(F.coalesce(F.sum(one), F.lit(0)))).first())


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Size of all files in a folder."""
    fs, hpath = _fs(spark, folder)
    return int(fs.getContentSummary(hpath).getLength())


def deal_out(rows: DataFrame, source_bytes: int, *keys: str) -> DataFrame:
    """Deal rows out by ``keys``, into more tasks than usual if they come from a large source, so that no task grows with it."""
    tasks = source_bytes // TASK_BYTES
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys) if tasks > usual else rows.repartition(*keys)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this process has written itself."""
    fs, hpath = _fs(spark, folder)
    fs.delete(hpath, True)


def list_folders(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Sub-folders of ``folder`` with their modification times, oldest first."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    found = [
        (str(st.getPath().toString()), int(st.getModificationTime()))
        for st in fs.listStatus(hpath)
        if st.isDirectory()
    ]
    return sorted(found, key=lambda item: (item[1], item[0]))
