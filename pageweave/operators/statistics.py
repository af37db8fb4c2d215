"""Exact summary statistics for count tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
)

from pageweave.functions.integers import integer_mean, integer_variance, to_wide_decimal

# Report label for each statistic column, in output order.
STATISTIC_LABELS = {
    "mean_cnt": "Mean",
    "sum_cnt": "Sum",
    "min_cnt": "Min",
    "max_cnt": "Max",
    "var_cnt": "Var",
}


def count_by_key(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """Count rows grouped by `keys`."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def count_statistics(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the row count and the sum, min, max, integer mean and variance of `cnt` per group."""
    return counts.groupBy(*group_cols).agg(
        count("*").alias("n_counts"),
        F.sum("cnt").alias("sum_cnt"),
        F.min("cnt").alias("min_cnt"),
        F.max("cnt").alias("max_cnt"),
        integer_mean(col("cnt")).alias("mean_cnt"),
        integer_variance(col("cnt")).alias("var_cnt"),
    )


def unpivot_statistics(statistics: DataFrame) -> DataFrame:
    """Unpivot a `count_statistics` row into five rows of `stat`, `val` and output order `pos`."""
    labelled = statistics.select(*STATISTIC_LABELS).toDF(*STATISTIC_LABELS.values())
    position = array_position(lit(labelled.columns), col("stat"))
    return labelled.unpivot([], labelled.columns, "stat", "val").withColumn(
        "pos", position
    )


def cumulative_histogram(counts: DataFrame) -> DataFrame:
    """Return the frequency `n` of each `cnt`, with running and grand totals of rows and counts.

    Counts that sum to L have at most sqrt(2L) + 1 distinct values, which bounds the size of the
    unpartitioned window.
    """
    running_window = Window.orderBy("cnt").rowsBetween(Window.unboundedPreceding, 0)
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weighted_count = col("cnt") * col("n")
    return count_by_key(counts, "cnt", name="n").withColumns(
        {
            "n_up_to": F.sum("n").over(running_window),
            "n_total": F.sum("n").over(total_window),
            "sum_up_to": F.sum(weighted_count).over(running_window),
            "sum_total": F.sum(weighted_count).over(total_window),
        }
    )


def inequality_summary(
    counts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Summarize the `cnt` distribution in one row: moments, exact percentiles, Gini coefficient."""
    cnt, n = col("cnt"), col("n")
    n_below = col("n_up_to") - n
    n_above = col("n_total") - col("n_up_to")
    # In the sum of all pairwise differences, a count is added once for each smaller count and
    # subtracted once for each larger one.
    pairwise_diff_sum = F.sum(to_wide_decimal(cnt * n) * (n_below - n_above)).cast(
        "double"
    )
    percentile_exprs = [
        F.min(when(100 * col("n_up_to") >= pct * col("n_total"), cnt)).alias(f"p{pct}")
        for pct in percentiles
    ]
    return cumulative_histogram(counts).agg(
        coalesce(F.sum(n), lit(0)).alias("n_counts"),
        coalesce(F.sum(cnt * n), lit(0)).alias("sum_cnt"),
        F.max(cnt).alias("max_cnt"),
        integer_mean(cnt, n).alias("mean_cnt"),
        integer_variance(cnt, n).alias("var_cnt"),
        *percentile_exprs,
        try_divide(pairwise_diff_sum, F.sum(n).cast("double") * F.sum(cnt * n)).alias(
            "gini"
        ),
    )
