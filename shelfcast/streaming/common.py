"""Running a stream to completion and reading change logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.session import job_dir


def _listed(spark: SparkSession, path: str):
    """Hadoop path and file system of ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """Folder that holds one streaming job's logs and its checkpoint.

    They stay together and every later session finds them again, so a stopped job goes on
    where it was.  A landing folder is one source whatever files arrive in it; a single
    file that was replaced is a new source.
    """
    path, fs = _listed(spark, source)
    status = fs.getFileStatus(path)
    if status.isFile():
        source = f"{source}#{status.getLen()}-{status.getModificationTime()}"
    return job_dir(spark, job, source)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str, name: str) -> None:
    """Process everything available now in micro-batches, then stop.

    A rerun with the same checkpoint resumes after the last committed batch.
    """
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's changes to its own folder (replays overwrite it)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch_id={batch_id}")


def read_log(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """All committed batches of a change log, with their ``batch_id``; None if empty."""
    path, fs = _listed(spark, root)
    if not fs.exists(path) or len(fs.listStatus(path)) == 0:
        return None
    return spark.read.option("basePath", root).parquet(root)


def read_newest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest committed batch of a log; that batch may hold none."""
    path, fs = _listed(spark, root)
    done = [s.getPath().getName() for s in fs.listStatus(path)
            if fs.exists(_listed(spark, f"{s.getPath()}/_SUCCESS")[0])]
    newest = max(done, key=lambda name: int(name.removeprefix("batch_id=")))
    return spark.read.parquet(f"{root}/{newest}")


def latest_batch_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of each key that come from the latest batch that wrote the key."""
    w = Window.partitionBy(*keys)
    return (log.withColumn("_latest", F.max("batch_id").over(w))
            .where(F.col("batch_id") == F.col("_latest")).drop("_latest", "batch_id"))


def stream_source(spark: SparkSession, path: str) -> str:
    """Path to give a file stream source.

    Streams normally read a landing folder.  A single file is read through a glob
    that matches exactly that file, because the file source only accepts folders or
    glob patterns.
    """
    p, fs = _listed(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
