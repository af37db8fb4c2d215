"""Top-N lists and competition ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from pageweave.operators.joins import lookup_join
from pageweave.operators.ordering import number_rows
from pageweave.sources.scratch import materialize, write_scratch

# Up to this many rows, ranking them directly is cheaper than ranking their histogram.
MAX_DIRECT_RANK_ROWS = 500
# Up to this value of N, a single task merges the top-N rows of all partitions.
MAX_MERGED_TOP_ROWS = 10_000


def check_top_size(n: int) -> None:
    """Raise ValueError if the top-N size is negative."""
    if n < 0:
        raise ValueError(f"n must not be negative, but is {n}")


def top_n(counts: DataFrame, n: int, key: str) -> DataFrame:
    """Return the `n` rows with the highest `cnt`, breaking ties by descending key."""
    check_top_size(n)
    order_by = [desc("cnt"), desc(key)]
    if n <= MAX_MERGED_TOP_ROWS:
        return counts.orderBy(*order_by).limit(n)
    return (
        number_rows(counts, order_by, name="_place")
        .filter(col("_place") <= n)
        .drop("_place")
    )


def top_n_per_group(
    df: DataFrame, n: int, group_cols: Sequence[str], sort_cols: Sequence[str | Column]
) -> DataFrame:
    """Return each group's top `n` rows by descending `sort_cols`, numbered from 1 in `pos`.

    Spark's window group limit keeps only `n` rows per group and task before the shuffle, so skewed
    groups are safe. Spark skips it for large `n`; the per-partition limit is then applied explicitly.
    """
    check_top_size(n)
    order_by = [desc(column) for column in sort_cols]

    def limit_per_group(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("pos", position).filter(col("pos") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_part", spark_partition_id())
        df = limit_per_group(with_partition_id, [*group_cols, "_part"]).drop("_part")
    return limit_per_group(df, group_cols).withColumn("pos", col("pos").cast("bigint"))


def competition_rank(
    df: DataFrame, group_cols: Sequence[str] = (), value_col: str = "cnt"
) -> DataFrame:
    """Add the 0-based ascending rank, `league_rank`, and dense rank, `count_level`, per group.

    Values 0, 0, 2, 4 get ranks 0, 0, 2, 3 and levels 0, 0, 1, 2. For large inputs the window runs
    over a histogram instead of the rows: counts that sum to L have at most sqrt(2L) + 1 distinct
    values. Null group keys form a regular group.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(value_col)

    def with_ranks(input_df: DataFrame, weight: Column) -> DataFrame:
        count_below = F.sum(weight).over(
            rank_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        level = (dense_rank().over(rank_window) - 1).cast("bigint")
        return input_df.withColumns(
            {"league_rank": coalesce(count_below, lit(0)), "count_level": level}
        )

    scratch_table = write_scratch(df)
    if scratch_table.count <= MAX_DIRECT_RANK_ROWS:
        return with_ranks(scratch_table.rows, lit(1))
    histogram = scratch_table.rows.groupBy(*group_cols, value_col).agg(
        count("*").alias("_size")
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct(*group_cols, value_col).alias("_key")
    ranks = with_ranks(histogram, col("_size")).select(
        join_key, "league_rank", "count_level"
    )
    ranked = lookup_join(scratch_table.rows.select("*", join_key), ranks, ["_key"])
    return ranked.select(*df.columns, "league_rank", "count_level")


def distinct_count_levels(counts: DataFrame) -> DataFrame:
    """Return a single row with `levels`, the number of distinct `cnt` values."""
    return counts.agg(count_distinct("cnt").alias("levels"))


def competition_rank_as_written(counts: DataFrame) -> DataFrame:
    """Add `league_rank` as it appears in legacy league files, for comparison with them.

    Legacy ranks differ from the true ranks in two ways: rank 1 is written as 0, and rows whose rank
    exceeds the number of distinct counts are dropped.
    """
    ranked = materialize(competition_rank(counts).drop("count_level"))
    rank = col("league_rank")
    filtered = ranked.filter(rank <= distinct_count_levels(ranked).scalar())
    return filtered.withColumn("league_rank", when(rank == 1, 0).otherwise(rank))
