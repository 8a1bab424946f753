"""Running a streaming query into a result table, exactly once per batch.

Sources are folders of Parquet files that arrive over time.  Progress lives
in a checkpoint folder, so a restarted query resumes after the last committed
batch: no input file is lost or read twice.  Aggregates run without a
watermark - late rows, copies and corrections all count - and each batch
replaces the result table with the complete, current result, which makes a
replayed batch harmless.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayscope.sources.storage import read_written, write_table


def stream_files(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of the Parquet files arriving in ``folder``.

    ``file_glob`` names the table there: a single file, or a folder of files,
    whose own files are then the stream.
    """
    reader = spark.readStream.schema(schema)
    if file_glob and _is_folder(spark, f"{folder.rstrip('/')}/{file_glob}"):
        folder, file_glob = f"{folder.rstrip('/')}/{file_glob}", None
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(stream: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame, int], None],
                  mode: str = "complete") -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def keep_current(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Keep ``output`` equal to the complete result of an aggregating stream."""
    run_available(stream, checkpoint, lambda batch, _id: write_table(batch, output), mode="complete")


def append_once(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Append a stream's rows to a Parquet table with the exactly-once file sink."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", output)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    statuses = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p) or []
    return any(status.isDirectory() for status in statuses)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _latest(rows: DataFrame, keys) -> DataFrame:
    """The row of every key that arrived last, with the number of ``reports`` of all its rows."""
    values = [c for c in rows.columns if c not in (*keys, "arrival", "reports", "batch")]
    return (rows.repartition(*keys).groupBy(*keys)
            .agg(F.max(F.struct("arrival", *values)).alias("_last"), F.sum("reports").alias("reports"))
            .select(*keys, *[f"_last.{c}" for c in values], "reports", "_last.arrival"))


def append_changes(stream: DataFrame, output: str, checkpoint: str, keys, fold_every: int = 50) -> None:
    """Store the last row of every key that a batch reports; ``read_latest`` puts the batches together.

    ``stream`` has the ``keys``, values, the order of ``arrival`` and a number of ``reports``.
    The stored batches are all that is remembered, so no executor holds every key in memory.
    A batch writes its keys under its own number and touches nothing older, so a
    stop at any moment loses nothing: the batch is repeated and replaces its own rows alone.
    Every ``fold_every`` batches the latest row of all keys is written with it, so that
    readers need not look further back.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if batch_id and batch_id % fold_every == 0:
            rows = _since_fold(batch.sparkSession, output, fold_every, before=batch_id)[0].drop("batch").unionByName(batch)
        write_table(_latest(rows, keys), f"{output}/batch={batch_id}")

    run_available(stream, checkpoint, write_batch, mode="append")


def _since_fold(spark: SparkSession, output: str, fold_every: int, before: int | None = None) -> tuple[DataFrame, bool]:
    """The stored rows from the last batch that holds all keys, and whether they are of one batch."""
    changes = read_written(spark, output)
    if before is not None:
        changes = changes.where(F.col("batch") < before)
    last = changes.agg(F.max("batch")).first()[0] or 0
    start = last // fold_every * fold_every
    while start and not _exists(spark, f"{output}/batch={start}/_SUCCESS"):  # stopped while it was written
        start -= fold_every
    return changes.where(F.col("batch") >= start), start == last


def read_latest(spark: SparkSession, output: str, keys, fold_every: int = 50) -> DataFrame:
    """The latest row of every key that ``append_changes`` stored."""
    rows, single = _since_fold(spark, output, fold_every)
    return (rows if single else _latest(rows, keys)).drop("arrival", "batch")
