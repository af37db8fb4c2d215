"""Approximate the most frequent values of a column without counting every distinct value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Sketches are merged in two stages, so the final task receives at most this many.
MERGE_BUCKETS = 1024


def find_heavy_hitters(
    df: DataFrame, value: Column, k: int, n_counters: int
) -> DataFrame:
    """Return up to `k` rows with an `item`, its estimated `count` and the exact `total` row count.

    The error of the frequent-items sketch is at most `3.5 / n_counters` of the total, regardless of
    row order or merge order. `value` must not be null.
    """
    sketch_size = lit(n_counters)
    sketch = call_function("approx_top_k_accumulate", col("value"), sketch_size)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), sketch_size)
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    return (
        df.select(
            value.alias("value"), (spark_partition_id() % MERGE_BUCKETS).alias("lane")
        )
        .groupBy("lane")
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(inline(top_k), "total")
    )
