"""Test the physical plan properties that the core queries rely on to scale."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from pageweave.graph.messages import repeat, routing
from pageweave.operators import leagues, links, vocabulary, words
from pageweave.sources.dataset import Dataset
from tests.support.compare import physical_plan


@pytest.fixture
def data(spark, small_dir):
    return Dataset(spark, small_dir)


def test_top_words_reads_one_column_and_shuffles_once(data):
    plan = physical_plan(
        words.top_words(words.count_words(data.titles, data.stop_words), 10)
    )
    assert "ReadSchema: struct<line:string>" in plan and "TakeOrderedAndProject" in plan
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_count" in plan


def test_in_degree_parses_each_line_once_and_shuffles_once(data):
    plan = physical_plan(links.in_degree(data.adjacency))
    assert plan.count("FileScan") == plan.count("RLIKE") == plan.count("Exchange") == 1
    assert "ReadSchema: struct<line:string>" in plan and "partial_sum" in plan


def test_small_league_is_broadcast_joined_before_aggregation(data):
    plan = physical_plan(leagues.member_in_links(data.adjacency, data.league))
    assert plan.index("partial_sum") < plan.index("BroadcastHashJoin")


def test_large_league_is_joined_after_aggregation(data, no_broadcast):
    plan = physical_plan(leagues.member_in_links(data.adjacency, data.league))
    assert plan.index("SortMergeJoin") < plan.index("partial_sum")


def test_top_n_per_group_applies_limit_before_shuffle(data):
    plan = physical_plan(vocabulary.top_words_by_site(data.titles, data.stop_words))
    assert "row_number(), 10, Partial" in plan


def test_each_graph_step_adds_one_shuffle(spark):
    edges_df = spark.range(100).select(
        col("id").alias("src"), (col("id") + 1).alias("dst")
    )
    with routing(edges_df, 100) as send:

        def count_shuffles(n_steps):
            initial_df = spark.range(100).toDF("page")
            state_df = repeat(
                lambda df: send(df).groupBy("page").count(), initial_df, n_steps
            )
            return physical_plan(state_df).count("ENSURE_REQUIREMENTS")

        assert (count_shuffles(1), count_shuffles(4)) == (2, 5)


def test_hot_source_edges_are_spread_across_partitions(spark):
    src = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("src")
    with routing(
        spark.range(200_000).select(src, col("id").alias("dst")), 200_000
    ) as send:
        sizes_df = (
            send(spark.range(200_000).toDF("page"))
            .groupBy(spark_partition_id())
            .count()
        )
        sizes = [size for _, size in sizes_df.collect()]
    assert sum(sizes) == 200_000 and max(sizes) < 80_000
