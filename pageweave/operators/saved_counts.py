"""Operators on counts saved by previous runs, with columns `run_id`, `key_kind`, `item` and `cnt`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sqrt, try_divide, when

from pageweave.functions.integers import overflow_safe_sum, to_wide_decimal
from pageweave.operators.joins import lookup_join, side_join
from pageweave.operators.ordering import number_rows, running_total
from pageweave.operators.ranking import top_n_per_group
from pageweave.sources.keyed_table import KeyedTable
from pageweave.sources.scratch import materialize


def top_n_per_run(saved_counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` totals per run and key kind, numbered in ascending order in `pos`."""
    group_cols = ["run_id", "key_kind"]
    totals = (
        saved_counts.filter(col("item") != "")
        .groupBy(*group_cols, "item")
        .agg(overflow_safe_sum(col("cnt")).alias("cnt"))
    )
    page_id = when(col("key_kind") == "page", col("item").try_cast("bigint"))
    top_totals = top_n_per_group(totals, n, group_cols, ["cnt", page_id, "item"])
    group_size = count("*").over(Window.partitionBy(*group_cols))
    return top_totals.withColumn("pos", group_size + 1 - col("pos"))


def saved_word_totals(saved_counts: DataFrame) -> DataFrame:
    """Sum `cnt` for each non-empty `word` across all runs."""
    words = saved_counts.filter((col("key_kind") == "word") & (col("item") != ""))
    return words.groupBy(col("item").alias("word")).agg(
        overflow_safe_sum(col("cnt")).alias("cnt")
    )


def _with_double_ranks(
    pairs: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Replace `value_col` with 2 * rank - 1 within its group, weighting each row by its `n` keys.

    Ties get their average rank; doubling keeps it an integer.
    """
    histogram = pairs.groupBy(*group_cols, value_col).agg(F.sum("n").alias("n"))
    cumulative = running_total(histogram, col("n"), [value_col], group_cols)
    ranks = cumulative.select(
        *group_cols, value_col, (2 * col("total") - col("n")).alias("rank")
    )
    ranked = lookup_join(pairs, ranks, [*group_cols, value_col])
    return ranked.drop(value_col).withColumnRenamed("rank", value_col)


def compare_runs(saved_counts: DataFrame) -> DataFrame:
    """Compare each run's totals with those of the previous run with the same key kind.

    Counts the new, removed, shared and changed keys, and computes Spearman's `rank_correlation`
    over the shared keys, or null if either side is constant. Keys are aggregated to one row per
    distinct pair of totals before ranking.
    """
    group_cols = ["key_kind", "pos"]
    n = col("n")
    old = col("old")
    new = col("new")
    summed = saved_counts.groupBy("key_kind", "run_id", "item").agg(
        F.sum(to_wide_decimal(col("cnt"))).alias("cnt")
    )
    totals = materialize(summed)
    distinct_runs = totals.select("key_kind", "run_id").distinct()
    runs = materialize(number_rows(distinct_runs, ["run_id"], ["key_kind"]))

    # Each total is used twice: as `new` in its own run's comparison and as `old` in the next run's.
    run_offset = col("ahead")
    pairs = materialize(
        side_join(totals, runs, ["key_kind", "run_id"])
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy("key_kind", (col("pos") + run_offset).alias("pos"), "item")
        .agg(
            F.max(when(run_offset == 1, col("cnt"))).alias("old"),
            F.max(when(run_offset == 0, col("cnt"))).alias("new"),
        )
        .groupBy(*group_cols, "old", "new")
        .agg(count("*").alias("n"))
    )
    conditions = {
        "n_new": old.isNull(),
        "n_gone": new.isNull(),
        "n_shared": old.isNotNull() & new.isNotNull(),
        "n_changed": old != new,
    }
    counts = pairs.groupBy(group_cols).agg(
        *[
            F.sum(when(condition, n).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ]
    )

    def comoment(left: Column, right: Column) -> Column:
        """Sum the products of deviations from the mean exactly. The mean of m doubled ranks is m."""
        return (
            F.sum(to_wide_decimal(left) * right * n)
            - to_wide_decimal(F.sum(n)) * F.sum(n) * F.sum(n)
        ).cast("double")

    ranked = _with_double_ranks(
        _with_double_ranks(pairs.dropna(), group_cols, "old"), group_cols, "new"
    )
    correlation = try_divide(
        comoment(old, new), sqrt(comoment(old, old) * comoment(new, new))
    )
    correlations = ranked.groupBy(group_cols).agg(correlation.alias("rank_correlation"))
    prev_runs = runs.withColumn("pos", col("pos") + 1).withColumnRenamed(
        "run_id", "prev_run_id"
    )
    comparisons = (
        runs.join(prev_runs, group_cols)
        .join(counts, group_cols)
        .join(correlations, group_cols, "left")
    )
    return comparisons.drop("pos")


def compute_upsert_totals(table: KeyedTable, deltas: DataFrame) -> DataFrame:
    """Add `deltas`, one row per key, to the table's stored totals and return the rows to upsert."""
    deltas = materialize(deltas)
    combined = deltas.unionByName(table.lookup(deltas.select(table.keys)))
    sums = [
        F.sum(name).alias(name) for name in combined.columns if name not in table.keys
    ]
    return combined.groupBy(table.keys).agg(*sums)
