"""Corpus table readers and DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    zip_with,
)

from pageweave.session import session_settings
from pageweave.sources.files import HadoopPath
from pageweave.sources.scratch import ScratchTable, write_scratch

# A run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A single file below this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 64 * 2**20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from a dataset folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_repartitioned(
    spark: SparkSession, folder: str, name: str, partition_key: str
) -> DataFrame:
    """Read a corpus table, repartitioning a single small file across all cores by `partition_key`."""
    df = read_corpus_table(spark, folder, name)
    files = df.inputFiles()
    if (
        len(files) == 1
        and HadoopPath(spark, f"{folder}/{name}.parquet").size() < _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, partition_key)
    return df


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each write deletes its shuffle files on completion."""
    return session_settings(spark, _SHUFFLE_CLEANUP_CONF)


def materialize_phase(df: DataFrame, **metrics: Column) -> ScratchTable:
    """Materialize an expensive phase and delete its shuffle files, which are never read again."""
    with shuffle_cleanup(df.sparkSession):
        return write_scratch(df, **metrics)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in field_names}).drop(
        temp_name
    )


def pack_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` plus a `row` struct of all columns, so operators cannot overwrite them."""
    return docs.select(*input_cols, struct("*").alias("row"))


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def word_count(text: Column) -> Column:
    """Count whitespace-separated words."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    An expression referenced directly inside a lambda would be re-evaluated for every element.
    """
    return transform(array(value), body)[0]


def remove_byte_ranges(data: Column, starts: Column, ends: Column) -> Column:
    """Remove ascending byte ranges from `data`. Casting binary to string does not validate encoding."""

    def extract_kept_segments(all_bytes: Column) -> Column:
        segment_starts = array_prepend(ends, lit(0).cast("bigint"))
        segment_ends = array_append(starts, octet_length(all_bytes).cast("bigint"))
        return zip_with(
            segment_starts,
            segment_ends,
            lambda start, end: substring(all_bytes, start + 1, end - start),
        )

    return array_join(let(data, extract_kept_segments).cast("array<string>"), "").cast(
        "binary"
    )


def digest(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a string or binary column, for use as a join key."""
    return unhex(sha2(value, 256))


def deduplicate_texts(docs: DataFrame, *aggregates: Column) -> ScratchTable:
    """Materialize each distinct `text` with its `digest` and the `aggregates` over its duplicates.

    Duplicates are combined before the shuffle, so a heavily duplicated text does not become a hot
    key. Within each file, texts are in pseudorandom order and have consecutive `text_id` values.
    The `bytes` metric is the total size of the distinct texts.
    """
    distinct_df = docs.groupBy(text_or_empty().alias("text")).agg(*aggregates)
    sorted_df = distinct_df.withColumn(
        "digest", digest(col("text"))
    ).sortWithinPartitions("digest")
    indexed_df = sorted_df.withColumn("text_id", monotonically_increasing_id())
    return materialize_phase(
        indexed_df, bytes=coalesce(F.sum(octet_length("text")), lit(0))
    )
