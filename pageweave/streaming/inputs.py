"""Streaming file sources, and helpers that replay stored tables as file streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.streaming import DataStreamReader

from pageweave.sources.dataset import SCHEMAS
from pageweave.sources.files import HadoopPath
from pageweave.sources.scratch import new_scratch_path
from pageweave.sources.text import write_lines

DEDUP_BUCKETS = 64
REPLAY_FILES_PER_BATCH = 2


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files in `folder` as a single `line` column."""
    return (
        _reader(spark, files_per_batch).text(folder).select(col("value").alias("line"))
    )


def stream_table(
    spark: SparkSession,
    schema_name: str,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in `folder` using the input schema named `schema_name`."""
    return _reader(spark, files_per_batch).schema(SCHEMAS[schema_name]).parquet(folder)


def _write_replay_files(
    df: DataFrame, file_format: str, num_batches: int
) -> tuple[str, int]:
    """Write `df` to files in its stored order; return the folder and the files per batch."""
    folder = new_scratch_path(df.sparkSession, "arrivals")
    rows_per_file = math.ceil(df.count() / (num_batches * REPLAY_FILES_PER_BATCH))
    if file_format == "text":
        write_lines(df, folder, rows_per_file)
    else:
        df.write.option("maxRecordsPerFile", rows_per_file).save(folder, file_format)
    return folder, math.ceil(
        len(HadoopPath(df.sparkSession, folder).names()) / num_batches
    )


def replay_table(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of about `num_batches` micro-batches, for a backfill."""
    folder, files_per_batch = _write_replay_files(df, "parquet", num_batches)
    return _reader(df.sparkSession, files_per_batch).schema(df.schema).parquet(folder)


def replay_lines(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay a table's non-null `line` values as text files, batched as in `replay_table`."""
    folder, files_per_batch = _write_replay_files(
        df.select("line").dropna(), "text", num_batches
    )
    return stream_lines(df.sparkSession, folder, files_per_batch)


def deduplicate_stream(
    stream: DataFrame, key: str, watermark_delay: str | None = None
) -> DataFrame:
    """Keep one row per `key`, however far apart its duplicates arrive, and drop `received_at`.

    By default every key stays in state, so files may arrive in any order. With `watermark_delay`,
    such as "30 days", the state holds only keys first received within that interval of the newest
    row. Older rows are dropped as duplicates, which is correct as long as no row takes that long
    to reach the input folder.

    Streaming deduplication has no partial aggregation, so a heavily duplicated key would skew one
    task. A first pass, salted by input partition, leaves at most one row per key and salt bucket.
    """
    if watermark_delay:
        df = stream.withWatermark("received_at", watermark_delay)
        keys = [key, "received_at"]
    else:
        df, keys = stream.drop("received_at"), [key]
    salted = df.withColumn("_lane", spark_partition_id() % DEDUP_BUCKETS)
    return (
        salted.dropDuplicates([*keys, "_lane"])
        .dropDuplicates(keys)
        .drop("_lane", "received_at")
    )
