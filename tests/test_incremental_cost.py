"""Test bounds on rows scanned and shuffled for incremental batches, graph frontiers and hubs."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, timestamp_add

from pageweave.graph import density, propagation, traversal
from pageweave.graph.link_graph import LinkGraph
from pageweave.learning.new_links import suggest_popular_links, suggest_links
from pageweave.operators.recrawled_tables import InLinkCounts
from pageweave.operators.recrawls import valid_fetches
from pageweave.operators.similar_lists import similar_link_lists
from pageweave.session import session_settings
from pageweave.sources import pruning
from pageweave.sources.dataset import SCHEMAS
from pageweave.sources.keyed_table import BatchId
from pageweave.streaming.first_links import FirstInLinks
from pageweave.streaming.sessions import EditSessions
from tests.support.compare import assert_rows, collect_by_key
from tests.support.datasets import at, make_df

LARGE_ROW_COUNT = 200_000
MINUTES_PER_MONTH = 30 * 24 * 60
HISTORY, BATCH = 600_000, range(100_000, 110_000)
FIRST = BatchId("stream", 0)
SECOND = BatchId("stream", 1)


def iter_plan_nodes(plan):
    yield plan
    children = plan.children()
    for index in range(children.size()):
        yield from iter_plan_nodes(children.apply(index))


@pytest.fixture
def shuffled():
    """Return the list in which the `scanned` fixture records each shuffle's row count."""
    return []


@pytest.fixture
def scanned(spark, monkeypatch, shuffled):
    """Yield a list that records the row count of each scan in the plan of every Parquet write."""
    scan_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_record_metrics(writer, path):
        plan = writer._df.select("*")._jdf.queryExecution().executedPlan()
        original_write(writer, path)
        plan.execute().count()
        for node in iter_plan_nodes(plan):
            if "Scan" in (name := node.nodeName()):
                scan_counts.append(node.metrics().apply("numOutputRows").value())
            elif name == "Exchange":
                shuffled.append(node.metrics().apply("shuffleRecordsWritten").value())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_metrics)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield scan_counts


def make_add_edits(spark, page_ids, delay_minutes):
    """Build edits that add a link from `id + 1` to `id`, `delay_minutes` after its base time."""
    offset_minutes = (col("id") % 5000 + delay_minutes).cast("int")
    return spark.range(page_ids.start, page_ids.stop).select(
        (col("id") + delay_minutes * LARGE_ROW_COUNT).alias("edit_id"),
        (col("id") + 1).alias("src"),
        col("id").alias("dst"),
        timestamp_add("MINUTE", offset_minutes, lit(at())).alias("edited_at"),
        lit(True).alias("is_add"),
    )


def make_events(page_ids, links_df):
    created_df = make_add_edits(links_df.sparkSession, page_ids, 0).select(
        "dst", "edited_at"
    )
    return created_df.toDF("page_id", "created_at").unionByName(
        links_df, allowMissingColumns=True
    )


def test_late_link_and_late_page_avoid_full_scan(spark, tmp_path, scanned):
    table = FirstInLinks(spark, str(tmp_path))
    table._match_pages(
        make_events(
            range(1, LARGE_ROW_COUNT), make_add_edits(spark, range(LARGE_ROW_COUNT), 9)
        ),
        FIRST,
    )
    scanned.clear()
    table._match_pages(
        make_events(range(1), make_add_edits(spark, range(4000, 4001), 5)), SECOND
    )
    assert sum(scanned) < LARGE_ROW_COUNT / 10
    actual = collect_by_key(
        table.read().filter("page_id IN (0, 1, 4000)").select("page_id", "linked_at")
    )
    assert actual == {
        p: at(m).replace(tzinfo=None) for p, m in [(0, 9), (1, 10), (4000, 4005)]
    }


def test_late_edit_to_one_session_avoids_full_scan(spark, tmp_path, scanned):
    table = EditSessions(spark, str(tmp_path))
    table._update_sessions(make_add_edits(spark, range(LARGE_ROW_COUNT), 9), FIRST)
    scanned.clear()
    table._update_sessions(make_add_edits(spark, range(1), 5), SECOND)
    assert sum(scanned) < LARGE_ROW_COUNT / 10
    assert_rows(table.read().filter("src = 1"), [(1, at(5), at(9), 2, 0, 1)])


def test_links_to_existing_pages_shuffle_only_their_targets(
    spark, tmp_path, no_broadcast, request
):
    table = FirstInLinks(spark, str(tmp_path))
    page_ids = range(20_000)
    table._match_pages(make_events(page_ids, make_add_edits(spark, page_ids, 9)), FIRST)
    new_links_df = make_add_edits(spark, page_ids, MINUTES_PER_MONTH).filter(
        "dst % 10 = 0"
    )
    shuffled = request.getfixturevalue("shuffled")
    request.getfixturevalue("scanned")
    table._match_pages(make_events(range(0), new_links_df), SECOND)
    assert max(shuffled) <= len(page_ids) / 10
    assert table.read().filter(
        "linked_at = created_at + INTERVAL 9 MINUTES"
    ).count() == len(page_ids)


def test_batch_links_are_shuffled_once(
    spark, tmp_path, no_broadcast, scanned, shuffled
):
    table = FirstInLinks(spark, str(tmp_path))
    links_df = make_add_edits(spark, range(5000), 9)
    out_of_window_df = make_add_edits(spark, range(5000), MINUTES_PER_MONTH)
    table._match_pages(
        make_events(range(2500), links_df.union(out_of_window_df)), FIRST
    )
    assert max(shuffled) <= 5000 and table.read().dropna().count() == 2500


def test_new_edits_do_not_shuffle_old_sessions(spark, tmp_path, no_broadcast, request):
    table = EditSessions(spark, str(tmp_path))
    page_ids = range(20_000)
    table._update_sessions(make_add_edits(spark, page_ids, 9), FIRST)
    shuffled = request.getfixturevalue("shuffled")
    request.getfixturevalue("scanned")
    table._update_sessions(
        make_add_edits(spark, page_ids, MINUTES_PER_MONTH).filter("dst % 10 = 0"),
        SECOND,
    )
    assert max(shuffled) <= len(page_ids) / 10 and table.read().count() == 22_000


def test_single_edit_sessions_are_not_reaggregated(
    spark, tmp_path, no_broadcast, scanned, shuffled
):
    table = EditSessions(spark, str(tmp_path))
    table._update_sessions(
        make_add_edits(spark, range(5000), 9).union(
            make_add_edits(spark, range(10), 5)
        ),
        FIRST,
    )
    assert sum(shuffled) < 4 * 5000
    assert collect_by_key(table.read().groupBy("n_adds").count()) == {1: 4990, 2: 10}


@pytest.mark.parametrize("of_league", [False, True])
def test_single_page_recrawl_avoids_full_scan(spark, tmp_path, scanned, of_league):
    league_df = spark.range(3).toDF("page") if of_league else None
    counts = InLinkCounts(spark, str(tmp_path), league_df)
    counts.load_dump(
        spark.range(LARGE_ROW_COUNT).selectExpr(
            "id AS page", "array(0L, id + 1) AS links"
        )
    )
    scanned.clear()
    counts.apply(
        valid_fetches(
            make_df(spark, SCHEMAS["recrawl_lines"], [(1, "1: 1", at(), at())])
        )
    )
    assert sum(scanned) < LARGE_ROW_COUNT / 10
    assert_rows(
        counts.read().filter("page < 3"), [(0, LARGE_ROW_COUNT - 1), (1, 2), (2, 0)]
    )


@pytest.fixture
def large_batch(request, monkeypatch, shuffled):
    """Return a context manager asserting scan and shuffle limits for `BATCH` on `HISTORY` pages."""
    monkeypatch.setattr(pruning, "BUCKET_BYTES", 2**18)

    @contextmanager
    def assert_bounded_cost():
        scanned = request.getfixturevalue("scanned")
        yield
        assert max(scanned) < HISTORY / 4 and max(shuffled) <= 4 * len(BATCH)

    return assert_bounded_cost


def test_large_batch_of_late_links_has_bounded_cost(spark, tmp_path, large_batch):
    table = FirstInLinks(spark, str(tmp_path))
    existing_ids = range(BATCH.start + 5000, HISTORY)
    table._match_pages(
        make_events(existing_ids, make_add_edits(spark, range(HISTORY), 9)), FIRST
    )
    with large_batch():
        table._match_pages(
            make_events(BATCH[:5000], make_add_edits(spark, BATCH[5000:], 5)), SECOND
        )
    delays_df = table.read().selectExpr(
        "timestampdiff(MINUTE, created_at, linked_at) AS minutes"
    )
    assert collect_by_key(delays_df.groupBy("minutes").count()) == {
        5: 5000,
        9: len(existing_ids),
    }


def test_large_batch_of_late_session_edits_has_bounded_cost(
    spark, tmp_path, large_batch
):
    table = EditSessions(spark, str(tmp_path))
    table._update_sessions(make_add_edits(spark, range(HISTORY), 9), FIRST)
    with large_batch():
        table._update_sessions(make_add_edits(spark, BATCH, 5), SECOND)
    counts_by_size = collect_by_key(table.read().groupBy("n_adds").count())
    assert counts_by_size == {1: HISTORY - len(BATCH), 2: len(BATCH)}


@pytest.mark.parametrize("of_league", [False, True])
def test_large_batch_of_recrawls_has_bounded_cost(
    spark, tmp_path, large_batch, of_league
):
    counts = InLinkCounts(
        spark, str(tmp_path), spark.range(3).toDF("page") if of_league else None
    )
    counts.load_dump(
        spark.range(HISTORY).selectExpr("id AS page", "array(0L, id + 1) AS links")
    )
    lines_df = spark.range(BATCH.start, BATCH.stop).selectExpr(
        "id AS fetch_id", "id || ': 1' AS line"
    )
    with large_batch():
        counts.apply(valid_fetches(lines_df.withColumn("fetched_at", lit(at()))))
    assert_rows(
        counts.read().filter("page < 2"),
        [(0, HISTORY - len(BATCH)), (1, len(BATCH) + 1)],
    )


def test_scattered_keys_read_few_buckets_and_hot_key_reads_many(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pruning, "BUCKET_BYTES", 2**15)
    df = spark.range(LARGE_ROW_COUNT).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    pruning.write_sorted(df, table_dir := f"{tmp_path}/table", ["key"])
    n_buckets = spark.read.parquet(f"{table_dir}/{pruning.BUCKET_INDEX}").count()
    keys_df = df.filter("key % 50000 BETWEEN 0 AND 600").select("key")
    pruned_df = pruning.read_near([table_dir], df.schema, keys_df)
    assert (
        pruned_df.join(keys_df, "key").count()
        == keys_df.count()
        > pruning.MAX_PUSHED_KEYS
    )
    assert len(pruned_df.inputFiles()) <= 8 < n_buckets / 4
    hot_df = pruning.read_near(
        [table_dir], df.schema, df.filter("key < 0").select("key")
    )
    assert (
        hot_df.count() == LARGE_ROW_COUNT // 3 + 1
        and n_buckets / 4 < len(hot_df.inputFiles()) < n_buckets / 2
    )


@pytest.mark.parametrize("most", [0, 256], ids=["sorted", "broadcast"])
def test_bucket_lookup_includes_boundary_keys(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(pruning, "BUCKET_BYTES", 2**15)
    monkeypatch.setattr(pruning, "MAX_BROADCAST_BUCKETS", most)
    df = spark.range(50_000).selectExpr("id div 7000 AS day", "id % 7000 AS key")
    pruning.write_sorted(df, table_dir := f"{tmp_path}/table", ["day", "key"])
    index = (
        spark.read.parquet(f"{table_dir}/{pruning.BUCKET_INDEX}")
        .orderBy("low")
        .collect()
    )
    boundary_keys = [
        tuple(index[1].low),
        tuple(index[3].high),
        tuple(index[3].high),
        (99, 0),
    ]
    keys_df = make_df(spark, "day bigint, key bigint", boundary_keys).withColumn(
        "day", col("day").cast("int")
    )
    pruned_df = pruning.read_near([table_dir], df.schema, keys_df)
    assert {path.rpartition("/")[2] for path in pruned_df.inputFiles()} == {
        index[1].file,
        index[3].file,
    }


def test_bucket_lookup_with_many_keys_avoids_shuffle(
    spark, tmp_path, monkeypatch, request
):
    monkeypatch.setattr(pruning, "BUCKET_BYTES", 2**15)
    df = spark.range(50_000).toDF("key")
    pruning.write_sorted(df, table_dir := f"{tmp_path}/table", ["key"])
    shuffled = request.getfixturevalue("shuffled")
    request.getfixturevalue("scanned")
    pruned_df = pruning.read_near([table_dir], df.schema, df.filter("key < 10000"))
    assert not shuffled and 10_000 <= pruned_df.count() < 25_000


def test_key_filter_keeps_rare_key_after_many_duplicates(spark):
    keys_df = spark.range(10_000, numPartitions=1).selectExpr("id div 9999 AS key")
    assert_rows(
        spark.range(5).toDF("key").filter(pruning.build_key_filter(keys_df, "key")),
        [(0,), (1,)],
    )


def test_triangle_count_labels_each_pair_once(spark, no_broadcast, scanned, shuffled):
    n_pages = 2000
    ring_df = spark.range(n_pages).selectExpr(
        "id", f"transform(sequence(1, 5), n -> (id + n) % {n_pages})"
    )
    graph = LinkGraph(ring_df.toDF("page", "links"))
    assert graph.degrees.count() == n_pages
    shuffled.clear()
    triangles_df = density.count_page_triangles(graph)
    assert max(shuffled) <= 5 * n_pages
    assert_rows(triangles_df.select("n_neighbours", "triangles").distinct(), [(10, 30)])


def test_triangle_count_ignores_duplicates_self_loops_and_nulls(spark, no_broadcast):
    adjacency = [
        (1, [2, 2, 1, None]),
        (2, [1, 3]),
        (3, [1]),
        (3, [1]),
        (4, []),
        (5, [5]),
    ]
    graph = LinkGraph(
        spark.createDataFrame(adjacency, "page bigint, links array<bigint>")
    )
    expected = [(page, 2, 1, 1.0) for page in (1, 2, 3)] + [
        (4, 0, 0, 0.0),
        (5, 0, 0, 0.0),
    ]
    assert_rows(density.count_page_triangles(graph), expected)


def test_link_suggestions_avoid_cross_join_of_hub_sources_and_targets(
    spark, scanned, shuffled
):
    hub_degree = 20_000
    adjacency_df = spark.range(1, hub_degree + 1).selectExpr(
        "stack(2, id, array(0L), 0L, array(-id))"
    )
    graph = LinkGraph(adjacency_df.toDF("page", "links"))
    sites_df = spark.range(hub_degree + 1).selectExpr("id AS page", "'site' AS site")
    suggestions_df = suggest_links(graph, sites_df, suggest_popular_links(graph))
    # Each page linking to the hub keeps 5 suggestions and reads only the top 16 of 20,000 targets.
    assert max(scanned + shuffled) <= (
        5 + 16
    ) * hub_degree and suggestions_df.count() == 5 * (hub_degree + 1)


def test_duplicate_link_lists_cost_is_linear_in_links_and_pairs(
    spark, scanned, shuffled
):
    link_farm_df = spark.range(300).selectExpr(
        "id AS page", "sequence(1000L, 1099L + id % 2) AS links"
    )
    pairs_df = similar_link_lists(link_farm_df)
    assert (
        max(scanned + shuffled) <= 2 * 300 * 101 and pairs_df.count() == 300 * 299 // 2
    )


def test_sparse_steps_on_chain_do_not_rescan_visited_graph(spark, monkeypatch, scanned):
    chain_ids = range(LARGE_ROW_COUNT, LARGE_ROW_COUNT + 9)
    star_df = spark.range(1, LARGE_ROW_COUNT + 1).selectExpr(
        "stack(2, id, array(0L), 0L, array(id))"
    )
    chain_df = spark.range(chain_ids.start, chain_ids.stop).selectExpr(
        "id", "array(id + 1)"
    )
    graph = LinkGraph(star_df.union(chain_df).toDF("page", "links"))
    original_step = propagation._sparse_step
    scanned_per_step = []

    def instrumented_step(*args):
        scanned.clear()
        original_step(*args)
        scanned_per_step.append(sum(scanned))

    monkeypatch.setattr(propagation, "MIN_SPARSE_ROUTES", LARGE_ROW_COUNT)
    monkeypatch.setattr(propagation, "_sparse_step", instrumented_step)
    depths_df = traversal.click_depth(graph).filter(col("page") > LARGE_ROW_COUNT)
    assert_rows(
        depths_df, [(page + 1, page - LARGE_ROW_COUNT + 2, page) for page in chain_ids]
    )
    assert len(scanned_per_step) == 6 and max(scanned_per_step) < graph.size / 20
