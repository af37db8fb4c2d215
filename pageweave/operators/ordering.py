"""Distributed sorting and row numbering for tables and groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from pageweave.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort ascending by key: words in UTF-8 byte order, ids numerically."""
    return df.orderBy(key)


def sort_by_count(counts: DataFrame, key: str) -> DataFrame:
    """Sort ascending by `cnt`, then by key."""
    return counts.orderBy("cnt", key)


def range_partition(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Split `df` into similarly sized ranges of `order_by`, with partition ids in `SLICE_COLUMN`.

    Range boundaries are sampled, so the result is materialized to give every consumer the same ones.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def running_total(
    df: DataFrame,
    value: Column,
    order_by: Sequence[str | Column],
    group_cols: Sequence[str] = (),
    name: str = "total",
) -> DataFrame:
    """Add the inclusive cumulative sum of `value` within each group, ordered by `order_by`.

    Each range partition is summed independently, then offset by the group's total in preceding
    partitions. Null group keys form a regular group; `value` must not be null.
    """
    partitioned = range_partition(df, [*group_cols, *order_by])
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = struct(SLICE_COLUMN, *group_cols).alias("_part")
    # Only a partition's first group can start in an earlier one, so each has at most one offset row.
    offsets = (
        partitioned.groupBy(SLICE_COLUMN, *group_cols)
        .agg(F.sum(value).alias("_size"))
        .select(join_key, F.sum("_size").over(preceding_window).alias("_offset"))
        .filter(col("_offset").isNotNull())
    )
    local_window = Window.partitionBy(SLICE_COLUMN, *group_cols).orderBy(*order_by)
    local_sum = F.sum(value).over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = partitioned.select("*", join_key).join(
        broadcast(offsets), "_part", "left"
    )
    return with_offsets.select(
        *df.columns, (coalesce("_offset", lit(0)) + local_sum).alias(name)
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_cols: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by `order_by`."""
    return running_total(df, lit(1), order_by, group_cols, name)
