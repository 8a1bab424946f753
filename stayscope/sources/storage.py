"""Where jobs write: the shared folder the cluster names, and table writes.

On a cluster every job writes below a folder all executors share.  The
session's checkpoint folder (``spark.checkpoint.dir``) is that folder; it is
read from the session, never assumed.  Only a local session without one gets
a fresh temporary folder, since there the driver and executors share a disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only in a local session."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stayscope-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, below the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/stayscope/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    An overwrite is not atomic: readers during the write may see a partial
    table.  A rerun replaces the table completely, so a stopped job is
    repaired by running it again.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the last write of the table at ``path`` came to its end."""
    marker, files = _path(spark, f"{path}/_SUCCESS")
    return files.exists(marker)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a table that the calling job itself has written in this run."""
    folder, files = _path(spark, path)
    files.delete(folder, True)
