"""Shared pieces of the streaming jobs: feed readers, triggers and versioned tables.

Streams read a folder of Parquet files with a declared schema; new files are new data.
Progress and state live in a checkpoint folder per query, so a stopped query resumes
where it left off.

Tables that a stream rewrites (running totals, summaries, rule tables) are published as
numbered versions ``<table>/version=<batch id>``.  A batch that is replayed after a
failure rewrites the same version from the same inputs, so it never counts twice, and a
reader always sees the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_feed(spark: SparkSession, feed_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_dir)


def version_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/version={batch_id:012d}"


def publish_version(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write ``df`` as version ``batch_id`` of the table (overwriting a half-written replay)."""
    df.write.mode("overwrite").parquet(version_path(table_dir, batch_id))


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """Newest published version number (older than ``before``), or None when there is none."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            v = int(name.split("=", 1)[1])
            if (before is None or v < before) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(v)
    return max(versions, default=None)


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame | None:
    v = latest_version(spark, table_dir)
    if v is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(table_dir, v))


def previous_version(spark: SparkSession, table_dir: str, batch_id: int, schema: T.StructType | str) -> DataFrame:
    """The newest version older than ``batch_id`` (empty when none), as a merge base."""
    v = latest_version(spark, table_dir, before=batch_id)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table_dir, v))


def run_until_idle(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger; re-raise any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: str | None = None,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append ``df`` to a Parquet table with exactly-once commits (the sink keeps a log)."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)


def event_date_ts(col: str) -> F.Column:
    """A date column as a timestamp, usable as an event-time column for watermarks."""
    return F.col(col).cast("timestamp")
