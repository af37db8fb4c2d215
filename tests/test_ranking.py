"""Test row numbering, top-N selection, ranking and integer statistics."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, pmod, rank, row_number, when

from pageweave.operators import ordering, ranking, statistics
from tests.support.compare import assert_rows, rows
from tests.support.datasets import make_df

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_counts_df(spark, values):
    return make_df(spark, "page bigint, cnt bigint", list(enumerate(values)))


@pytest.fixture
def grouped(spark):
    """Return a skewed DataFrame with half of its rows in one group and mostly tied counts."""
    group = when(col("id") % 2 == 0, 5).otherwise(col("id") % 11)
    count = pmod(F.hash("id"), 9)
    return spark.range(5000).select(group.alias("league"), "id", count.alias("cnt"))


@pytest.mark.parametrize("groups", [[], ["league"]])
def test_number_rows_matches_window_function(grouped, groups):
    position = row_number().over(Window.partitionBy(*groups).orderBy(desc("cnt"), "id"))
    result = ordering.number_rows(grouped, [desc("cnt"), "id"], groups)
    assert rows(result) == rows(grouped.withColumn("pos", position))


def test_skewed_group_spans_multiple_range_partitions(grouped):
    partitioned_df = ordering.range_partition(grouped, ["league", "id"])
    assert (
        partitioned_df.filter("league = 5")
        .select(ordering.SLICE_COLUMN)
        .distinct()
        .count()
        > 1
    )


def test_words_sort_in_utf8_byte_order(spark):
    ascending = ["", "Z", "a", "é", "ｚ", "🌼"]
    counts_df = make_df(
        spark, "word string, cnt bigint", [(word, 1) for word in reversed(ascending)]
    )
    for result in (
        ordering.sort_by_key(counts_df, "word"),
        ordering.sort_by_count(counts_df, "word"),
    ):
        assert [row.word for row in result.collect()] == ascending


@pytest.mark.parametrize(("n", "pages"), [(0, []), (2, [1, 3]), (9, [0, 1, 2, 3])])
def test_top_n_breaks_ties_by_larger_key(spark, n, pages):
    top_df = ranking.top_n(make_counts_df(spark, [200, 300, 200, 200]), n, "page")
    assert_rows(top_df.select("page"), [(page,) for page in pages])


def test_top_n_with_large_n_matches_order_by_limit(spark):
    n = ranking.MAX_MERGED_TOP_ROWS + 1
    counts_df = spark.range(n + 50).select("id", (col("id") % 7).alias("cnt"))
    expected = counts_df.orderBy(desc("cnt"), desc("id")).limit(n)
    assert rows(ranking.top_n(counts_df, n, "id")) == rows(expected)


@pytest.mark.parametrize("n", [3, 1100])
def test_top_n_per_group_matches_window_function(grouped, n):
    window = Window.partitionBy("league").orderBy(desc("cnt"), desc("id"))
    expected = grouped.withColumn("pos", row_number().over(window)).filter(
        col("pos") <= n
    )
    assert rows(ranking.top_n_per_group(grouped, n, ["league"], ["cnt", "id"])) == rows(
        expected
    )


@pytest.mark.parametrize("groups", [[], ["league"]])
def test_histogram_based_competition_rank_matches_window_function(grouped, groups):
    window = Window.partitionBy(*groups).orderBy("cnt")
    expected = grouped.select(
        "*", rank().over(window) - 1, dense_rank().over(window) - 1
    )
    assert rows(ranking.competition_rank(grouped, groups)) == rows(expected)


@pytest.mark.parametrize(
    ("counts", "true_ranks", "written_ranks"),
    [
        ([0, 0, 2, 4], [0, 0, 2, 3], [0, 0, 2, 3]),
        ([1, 2, 3, 4], [0, 1, 2, 3], [0, 0, 2, 3]),
        ([0, 0, 0, 4], [0, 0, 0, 3], [0, 0, 0]),
    ],
)
def test_standard_and_as_written_competition_ranks(
    spark, counts, true_ranks, written_ranks
):
    counts_df = make_counts_df(spark, counts)
    columns = ["page", "league_rank"]
    assert_rows(
        ranking.competition_rank(counts_df).select(columns), enumerate(true_ranks)
    )
    as_written_df = ranking.competition_rank_as_written(counts_df)
    assert_rows(as_written_df.select(columns), enumerate(written_ranks))


@pytest.mark.parametrize(
    "values", [[4, 3, 2, 1, 1, 1, 1], [7], [10**12, 10**12 + 5, 10**12 - 3 * 10**9]]
)
def test_variance_is_exact_and_uses_truncated_mean(spark, values):
    mean = sum(values) // len(values)
    variance = sum((value - mean) ** 2 for value in values) // len(values)
    expected = (len(values), sum(values), min(values), max(values), mean, variance)
    assert_rows(statistics.count_statistics(make_counts_df(spark, values)), [expected])


@pytest.mark.parametrize(
    "size", [ranking.MAX_DIRECT_RANK_ROWS, ranking.MAX_DIRECT_RANK_ROWS + 1]
)
def test_null_group_is_ranked_on_both_sides_of_size_threshold(spark, size):
    data = [(None if i % 2 else "a", i // 2) for i in range(size)]
    ranked_df = ranking.competition_rank(
        make_df(spark, "site string, cnt bigint", data), ["site"]
    )
    assert_rows(ranked_df, [(site, cnt, cnt, cnt) for site, cnt in data])


def test_running_total_across_partitions_with_null_groups_and_negative_values(spark):
    data = [(site, position, -2) for site in (None, "a") for position in range(1, 200)]
    df = make_df(spark, "site string, place bigint, change bigint", data)
    totals_df = ordering.running_total(df, col("change"), ["place"], ["site"])
    assert_rows(totals_df, [(*row, -2 * row[1]) for row in data])
