"""Sorted Parquet tables with file pruning and data skipping for key lookups.

A large table is range-partitioned into buckets: files that each hold one key range and are listed
in a min/max index. A lookup opens only the buckets that may contain its keys, regardless of the
number of keys. Unlike hash partitioning, range partitioning keeps the buckets balanced under skew,
even if one key has a third of the rows. Lookups of few keys also skip Parquet pages within files.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from pageweave.operators.ordering import running_total
from pageweave.sources.files import ManagedPath, list_data_files
from pageweave.sources.scratch import scratch_scope

BUCKET_BYTES = 16 * 2**20
BUCKET_INDEX = "_buckets"
# Parquet stores min/max statistics per page, which readers use to skip pages.
PAGE_ROWS = 2048
# Pushing down more keys than this would bloat the query plan and skip few pages.
MAX_PUSHED_KEYS = 256
# Up to this many buckets, a broadcast range join is cheaper than sorting keys with bucket bounds.
MAX_BROADCAST_BUCKETS = 256


def _write_sorted_parquet(df: DataFrame, path: str, order: Sequence[str]) -> None:
    sorted_df = df.sortWithinPartitions(*order)
    sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path)


def write_sorted(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a new Parquet table with small pages and each file sorted by `order`.

    `df` is evaluated once. Output larger than one bucket is range-partitioned into buckets.
    """
    spark, (parent_dir, separator, _) = df.sparkSession, path.rstrip("/").rpartition(
        "/"
    )
    staging = ManagedPath(spark, parent_dir + separator or ".", "_draft")
    reader = spark.read.schema(df.schema)
    try:
        _write_sorted_parquet(df, staging.path, order)
        if (n_buckets := math.ceil(staging.size() / BUCKET_BYTES)) <= 1:
            staging.rename(path)
            return
        # Salt rows with a hash of their file location so that a hot key can span multiple buckets.
        salted_df = reader.parquet(staging.path).withColumn(
            "_at", xxhash64("_metadata")
        )
        _write_sorted_parquet(
            salted_df.repartitionByRange(n_buckets, *order, "_at").drop("_at"),
            path,
            order,
        )
    finally:
        staging.remove()
    by_file = reader.parquet(path).groupBy(col("_metadata.file_name"))
    sort_key = struct(*order)
    index_df = by_file.agg(F.min(sort_key), F.max(sort_key)).toDF("file", "low", "high")
    index_df.write.parquet(f"{path}/{BUCKET_INDEX}")


def _any_of(conditions: Sequence[Column]) -> Column:
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])


def build_key_filter(keys: DataFrame, name: str) -> Column:
    """Build a pushdown predicate that keeps at least the rows whose `name` value is in `keys`.

    A join is still required, since the predicate keeps every row when there are too many keys. It
    uses ORed equalities because Parquet checks an IN list only by its min and max values.
    """
    # The first rows usually either exceed the key limit or cover all of `keys`, avoiding a distinct.
    values = keys.select(name).take(sample_size := 16 * MAX_PUSHED_KEYS)
    if len(values) == sample_size and len(set(values)) <= MAX_PUSHED_KEYS:
        values = keys.select(name).distinct().take(MAX_PUSHED_KEYS + 1)
    if len(values := list(dict.fromkeys(values))) > MAX_PUSHED_KEYS:
        return lit(True)
    return _any_of([col(name) == value for (value,) in values])


def build_range_filter(
    ranges: Sequence[tuple[int, int]], low: Column, high: Column
) -> Column:
    """Build a predicate that keeps at least the rows where [`low`, `high`] overlaps any range.

    `ranges` must be sorted, and all bounds are inclusive. More than `MAX_PUSHED_KEYS` ranges are
    collapsed into a single covering range.
    """
    if len(ranges) > MAX_PUSHED_KEYS:
        ranges = [(ranges[0][0], ranges[-1][1])]
    return _any_of([(high >= start) & (low <= end) for start, end in ranges])


def _prune_buckets(buckets: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return each `bucket` whose [`low`, `high`] range contains a `key` from `keys_df`."""
    if buckets.count() <= MAX_BROADCAST_BUCKETS:
        in_range = col("key").between(col("low"), col("high"))
        return keys_df.join(broadcast(buckets), in_range).select("bucket").distinct()
    bounds_df = buckets.select(
        "bucket", posexplode(array("low", "high")).alias("end", "key")
    )
    # Sort keys and bounds together. A bucket matches if the running key count rises between its bounds.
    distinct_keys_df = keys_df.distinct().withColumn("end", lit(0.5))
    combined_df = bounds_df.unionByName(distinct_keys_df, allowMissingColumns=True)
    cumulative_df = running_total(
        combined_df, col("bucket").isNull().cast("int"), ["key", "end"]
    )
    n_keys = (F.max("total") - F.min("total")).alias("n_keys")
    key_counts_df = (
        cumulative_df.filter(col("bucket").isNotNull()).groupBy("bucket").agg(n_keys)
    )
    return key_counts_df.filter(col("n_keys") > 0).select("bucket")


def _prune_paths(folders: Sequence[str], keys: DataFrame) -> list[str]:
    """Return all unbucketed directories, plus the bucket files whose range contains any key."""
    spark = keys.sparkSession
    index_files = {
        directory: list_data_files(spark, f"{directory}/{BUCKET_INDEX}")
        for directory in folders
    }
    unbucketed_dirs = [
        directory for directory, names in index_files.items() if not names
    ]
    dir_by_index_file = {
        name: directory for directory, names in index_files.items() for name in names
    }
    if not dir_by_index_file:
        return unbucketed_dirs
    index_df = spark.read.parquet(
        *(
            f"{directory}/{BUCKET_INDEX}/{name}"
            for name, directory in dir_by_index_file.items()
        )
    )
    bounds = [
        struct(*(f"{bound}.{name}" for name in keys.columns))
        for bound in ("low", "high")
    ]
    bucket = struct("_metadata.file_name", "file").alias("bucket")
    buckets = index_df.select(bucket, *bounds).toDF("bucket", "low", "high")
    with scratch_scope(spark):
        keys_df = keys.select(struct(*keys.columns).alias("key"))
        matched_buckets = _prune_buckets(buckets, keys_df).select("bucket.*").collect()
    return unbucketed_dirs + [
        f"{dir_by_index_file[name]}/{file}" for name, file in matched_buckets
    ]


def read_near(
    folders: Sequence[str], schema: StructType | str, keys: DataFrame
) -> DataFrame:
    """Read a superset of the rows matching `keys`, a DataFrame of the tables' leading sort columns.

    `keys` is evaluated several times, so it should be materialized.
    """
    df = keys.sparkSession.read.schema(schema).parquet(*_prune_paths(folders, keys))
    for name in keys.columns:
        df = df.filter(build_key_filter(keys, name))
    return df
