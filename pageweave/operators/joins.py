"""Skew-resistant joins for data in which one key holds a large share of the rows.

The right side is measured in bytes. If it fits within the session's broadcast threshold, it is
broadcast and the left side is not shuffled. Otherwise, the hot keys of the left side are salted.
Adaptive query execution (AQE) is not a substitute: it cannot split a skewed partition when a side
comes directly from an aggregation, or when the next step reuses the join's partitioning.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from pageweave.functions.names import quoted
from pageweave.operators.heavy_hitters import find_heavy_hitters
from pageweave.session import get_broadcast_threshold, get_shuffle_partitions
from pageweave.sources.scratch import write_scratch

# Keep each salt bucket well below the partition size, since several can hash to one partition.
MAX_LOAD_PER_SALT = 1 / 8
# Any key outside the top MAX_HOT_KEYS holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
_FIELD_BYTES = 8
# Join types whose result is unaffected by replicating right-side rows across tasks.
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def _value_bytes(value: Column, data_type: DataType) -> Column:
    size = lit(_FIELD_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            size,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value, size, lambda acc, x: acc + _value_bytes(x, data_type.elementType)
        )
        return coalesce(array_bytes, size)
    if isinstance(data_type, (StringType, BinaryType)):
        return size + coalesce(octet_length(value), lit(0))
    if not isinstance(data_type, AtomicType):
        raise TypeError(
            f"cannot measure a column of {data_type.simpleString()}; use salted_join"
        )
    return size


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the in-memory size of `df` in bytes."""
    column_sizes = (
        _value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return coalesce(F.sum(sum(column_sizes, lit(_FIELD_BYTES))), lit(0))


def measure_size_bytes(df: DataFrame) -> int:
    """Scan `df` and return its in-memory size in bytes."""
    return df.agg(total_bytes(df)).first()[0]


def fits_broadcast(df: DataFrame, size: int | None = None) -> bool:
    """Return whether `df` is within the broadcast threshold, scanning it unless `size` is given."""
    return (
        measure_size_bytes(df) if size is None else size
    ) <= get_broadcast_threshold(df.sparkSession)


def side_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    size: int | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a `side` table with few rows per key.

    Unless `size` gives a measured upper bound in bytes, `side` is scanned an extra time to measure
    it, so it should be file-backed or materialized. See `salted_join` for `origin`.
    """
    _check_join_type(how)
    if fits_broadcast(side, size):
        return rows.join(broadcast(side), list(keys), how)
    if rows.isStreaming:
        # A stream cannot be profiled in advance, but the micro-batch size bounds the rows per key.
        return rows.join(side.hint("merge"), list(keys), how)
    return salted_join(rows, side, keys, how, origin=origin)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize and measure an expensive `lookup`, then join to it with `side_join`."""
    materialized = write_scratch(lookup, size=total_bytes(lookup))
    return side_join(
        rows, materialized.rows, keys, how, size=materialized.metrics["size"]
    )


def aggregate_matching_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate `rows` by `key`, keeping only the keys in `keys_df`, which must be distinct.

    A small key set is broadcast to filter the rows before aggregation. A large one filters the
    groups afterwards. In both cases, only partial aggregates of `rows` are shuffled.
    """
    if fits_broadcast(keys_df):
        return (
            rows.join(broadcast(keys_df), key, "left_semi")
            .groupBy(key)
            .agg(*aggregates)
        )
    return (
        rows.groupBy(key).agg(*aggregates).join(keys_df.select(key).hint("merge"), key)
    )


def salted_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `rows` across as many tasks as it needs.

    Detecting hot keys takes an extra pass that shuffles only sketches. It scans `rows` or, if
    given, `origin`: a table that is cheaper to read and has at least as many rows for every key.
    """
    _check_join_type(how)
    n_salts = hot_key_salt_counts(rows if origin is None else origin, keys)
    if n_salts is not None:
        rows = add_salt(rows, n_salts, "_salt")
        side = replicate_for_salts(side, n_salts, "_salt")
        keys = [*keys, "_salt"]
    # Without the hint, Spark could still broadcast `side` if it underestimates its size.
    return rows.join(side.hint("merge"), list(keys), how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two materialized tables that may both have hot keys."""
    n_salts = hot_key_salt_counts(right, keys)
    if n_salts is None:
        return salted_join(left, right, keys)
    left = replicate_for_salts(left, n_salts, "_part")
    right = add_salt(right, n_salts, "_part")
    return salted_join(left, right, [*keys, "_part"]).drop("_part")


def hot_key_salt_counts(
    rows: DataFrame, keys: Sequence[str], max_load: float = MAX_LOAD_PER_SALT
) -> Column | None:
    """Return an expression over `keys` for the number of salts per key, or None if no key is hot.

    A key is hot if its row count exceeds `max_load` times the average partition size, which bounds
    the number of hot keys. They are detected with a fixed-size sketch, whose error affects only
    load balance, not correctness.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    top_k = min(math.ceil(n_partitions / max_load), MAX_HOT_KEYS)
    key_hash = xxhash64(*[col(key).cast(rows.schema[key].dataType) for key in keys])

    hashes_by_salt_count = defaultdict(list)
    for hash_value, count, total in find_heavy_hitters(
        rows, key_hash, top_k, 16 * top_k
    ).collect():
        load = count * n_partitions / total
        if load > max_load:
            hashes_by_salt_count[
                2 ** math.ceil(math.log2(2 * load / MAX_LOAD_PER_SALT))
            ].append(hash_value)
    if not hashes_by_salt_count:
        return None
    cases = [
        when(key_hash.isin(hashes), n_salts)
        for n_salts, hashes in hashes_by_salt_count.items()
    ]
    return coalesce(*cases, lit(1))


def add_salt(rows: DataFrame, n_salts: Column, salt_col: str) -> DataFrame:
    """Add `salt_col`, assigning each row one of its key's `n_salts` salt values.

    The salt depends only on the row and its partition id, so it is stable across task retries, and
    exact duplicates are still spread as widely as they are in the input.
    """
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = pmod(F.hash(spark_partition_id(), *map(quoted, hashable_cols)), n_salts)
    return rows.withColumn(salt_col, when(n_salts > 1, salt).otherwise(0))


def replicate_for_salts(rows: DataFrame, n_salts: Column, salt_col: str) -> DataFrame:
    """Replicate each row once per salt value of its key, storing the salt in `salt_col`."""
    return rows.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1)))


def _check_join_type(how: str) -> None:
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
