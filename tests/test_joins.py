"""Test that size-aware and salted joins match a plain join and avoid partition skew."""

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    sha2,
    spark_partition_id,
    when,
)

from pageweave.operators import joins
from pageweave.session import get_broadcast_threshold, session_settings
from tests.support.compare import physical_plan, rows


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id") % 500)
    return spark.range(0, 6000, 1, 4).select(key.alias("key"), "id")


@pytest.fixture
def side(spark):
    return spark.range(400).select(nullif("id", lit(1)), "id").toDF("key", "value")


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def sixteen_partitions(spark, no_broadcast):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, side, no_broadcast, how):
    salted_df = joins.salted_join(skewed, side, ["key"], how)
    assert rows(salted_df) == rows(skewed.join(side, "key", how))


def test_salted_join_accepts_mixed_int_and_bigint_keys(skewed, side, no_broadcast):
    int_key_df = side.withColumn("key", col("key").cast("int"))
    assert rows(joins.salted_join(skewed, int_key_df, ["key"])) == rows(
        skewed.join(side, "key")
    )


def test_hot_key_is_spread_across_partitions(skewed, side, sixteen_partitions):
    assert max_partition_share(skewed.join(side, "key", "left")) > 0.5
    assert max_partition_share(joins.side_join(skewed, side, ["key"], "left")) < 0.2


def test_many_to_many_join_handles_skew_on_both_sides(skewed, sixteen_partitions):
    shifted_key = when(col("id") == 0, 0).otherwise(col("key") + 3)
    right_df = skewed.select(shifted_key, "id").toDF("key", "other_id")
    result = joins.many_to_many_join(skewed, right_df, ["key"])
    assert rows(result) == rows(skewed.join(right_df, "key"))
    assert max_partition_share(result) < 0.2


def test_uniformly_distributed_keys_are_not_salted(side):
    assert joins.hot_key_salt_counts(side, ["key"]) is None


@pytest.mark.parametrize("join", [joins.side_join, joins.lookup_join])
def test_side_table_is_broadcast_only_within_threshold(spark, skewed, side, join):
    long_text = concat(*[sha2(concat_ws("", "value", lit(n)), 512) for n in range(4)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert get_broadcast_threshold(spark) == 20 * 1024
        assert "BroadcastHashJoin" in physical_plan(join(skewed, side, ["key"]))
        wide_df = join(skewed, side.withColumn("value", long_text), ["key"])
        assert "Broadcast" not in physical_plan(wide_df)


def test_rejects_join_types_incompatible_with_salting(skewed, side):
    with pytest.raises(ValueError, match="how must be"):
        joins.side_join(skewed, side, ["key"], "full")
