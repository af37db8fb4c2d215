"""Readers and writers for UTF-8 text files with one record per line and no headers or quoting.

Spark's CSV source is unsuitable here: it quotes the empty string, reads it back as null and
misparses words that start with a quote.

U+FEFF at the start of a file is a byte order mark (BOM) and not part of the first line; anywhere
else it is a regular character. If a file's first line starts with U+FEFF, these writers prepend a
BOM so that the line round-trips unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)

from pageweave.functions.integers import parse_integer
from pageweave.sources.files import HadoopPath
from pageweave.sources.line_formats import (
    split_key_value,
    parse_league_pages,
    valid_stop_words,
    valid_link_lines,
)

BYTE_ORDER_MARK = "\ufeff"
# `monotonically_increasing_id` starts each partition's ids at a multiple of this value.
_PARTITION_ROWS = 2**33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a `line` column, including blank lines."""
    return spark.read.text(path).select(col("value").alias("line"))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read a link dump and return `page` and `links` for each valid line."""
    return valid_link_lines(read_lines(spark, path))


def read_stop_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop word file into a `word` column, without trimming or lowercasing."""
    return valid_stop_words(read_lines(spark, path).toDF("word"))


def read_league(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct `page` ids from a league file."""
    return parse_league_pages(read_lines(spark, path))


def read_delimiters(spark: SparkSession, path: str) -> str:
    """Read the characters in a delimiter file, excluding line endings."""
    return HadoopPath(spark, path).read_text().replace("\r", "").replace("\n", "")


def read_key_value(
    spark: SparkSession,
    path: str,
    key_col: str,
    value_col: str = "cnt",
    *,
    integer_keys: bool = False,
) -> DataFrame:
    """Read `key<TAB>value` lines. Integer fields that fail to parse become null."""
    raw_key, value = split_key_value(col("line"))
    typed_key = parse_integer(raw_key) if integer_keys else raw_key
    return read_lines(spark, path).select(
        typed_key.alias(key_col), value.alias(value_col)
    )


def read_run_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of saved count files partitioned as `run_id=.../key_kind=...`."""
    raw_df = spark.read.text(path)
    if not {"run_id", "key_kind"} <= set(raw_df.columns):
        if not raw_df.isEmpty():
            raise ValueError(
                f"{path} is not divided into run_id=.../key_kind=... folders"
            )
        raw_df = raw_df.withColumns({"run_id": lit(None), "key_kind": lit(None)})
    else:
        raw_df = spark.read.schema("value string, run_id bigint, key_kind string").text(
            path
        )
    return raw_df.select(
        col("run_id").cast("bigint"),
        # Spark writes empty partition values to the default partition, which reads back as null.
        coalesce("key_kind", lit("")).alias("key_kind"),
        col("value").alias("line"),
    )


def _escape_leading_bom(is_first_line: Column) -> Column:
    line = col("line")
    needs_bom = is_first_line & line.startswith(BYTE_ORDER_MARK)
    return (
        when(needs_bom, concat(lit(BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line")
    )


def write_lines(lines_df: DataFrame, path: str, lines_per_file: int = 0) -> None:
    """Write a single-column DataFrame to a new directory in row order, one file per partition.

    If `lines_per_file` is set, each partition rolls over to a new file after that many lines.
    """
    line_index = (
        monotonically_increasing_id()
        % _PARTITION_ROWS
        % (lines_per_file or _PARTITION_ROWS)
    )
    escaped_df = lines_df.toDF("line").select(_escape_leading_bom(line_index == 0))
    escaped_df.write.option("maxRecordsPerFile", lines_per_file).text(path)


def write_partitioned_lines(
    lines_df: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Write the `line` column as text files partitioned by `partition_cols`."""
    has_bom = col("line").startswith(BYTE_ORDER_MARK)
    observation = Observation()
    observed_df = lines_df.observe(observation, count_if(has_bom).alias("marks"))
    observed_df.filter(~has_bom).write.partitionBy(*partition_cols).text(path)
    if observation.get["marks"]:
        row_num = row_number().over(Window.partitionBy(*partition_cols).orderBy("line"))
        escaped_df = lines_df.filter(has_bom).select(
            *partition_cols, _escape_leading_bom(row_num == 1)
        )
        escaped_df.write.mode("append").partitionBy(*partition_cols).text(path)


def sort_within_files(
    df: DataFrame, order: Sequence[str], single_file: bool
) -> DataFrame:
    """Sort `df` within partitions so that each output file is sorted by `order`.

    Only `single_file` triggers a shuffle. It writes from a single task, so it is meant for reports.
    """
    partitioned_df = df.repartition(1) if single_file else df
    return partitioned_df.sortWithinPartitions(*order) if order else partitioned_df


def write_key_value(
    df: DataFrame,
    path: str,
    key_col: str,
    value_col: str = "cnt",
    *,
    order: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Write `key<TAB>value` lines to a new directory. Null values are written as empty strings."""
    value_str = coalesce(col(value_col).cast("string"), lit(""))
    line = concat(col(key_col).cast("string"), lit("\t"), value_str)
    write_lines(sort_within_files(df, order, single_file).select(line), path)


def write_keys(
    df: DataFrame, path: str, key_col: str, *, single_file: bool = False
) -> None:
    """Write one key per line to a new directory, sorted ascending within each file."""
    write_lines(
        sort_within_files(df, [key_col], single_file).select(
            col(key_col).cast("string")
        ),
        path,
    )
