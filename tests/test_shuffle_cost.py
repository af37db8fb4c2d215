"""Shuffle record counts of whole-table algorithms, from the Spark event log. All test data is synthetic."""

import json
import random
from contextlib import contextmanager

import numpy as np
import pytest

from pageweave.graph import blocks, components, density, traversal
from pageweave.graph.gateways import compute_dominators
from pageweave.operators import leagues, links, titled_pages
from pageweave.operators.phrases import word_index
from pageweave.operators.search import search_index
from pageweave.operators.similar_lists import similar_link_lists
from pageweave.sources import sizing
from pageweave.sources.scratch import materialize
from tests import test_graph
from tests.support.compare import assert_rows, collect_by_key
from tests.support.datasets import make_df

N_PAGES, N_LINKS = 500, 15_000


@pytest.fixture
def logged(spark, tmp_path, no_broadcast):
    """Return a context manager whose list is filled on exit with per-task shuffle read counts."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    @contextmanager
    def capture_shuffle_reads():
        conf = context.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield (records_read := [])
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for line in (tmp_path / "events").read_text().splitlines():
            if metrics := json.loads(line).get("Task Metrics"):
                records_read.append(
                    metrics["Shuffle Read Metrics"]["Total Records Read"]
                )

    return capture_shuffle_reads


@pytest.fixture(scope="module")
def web(spark):
    rng = random.Random(3)
    lines = [
        (page, rng.sample(range(N_PAGES), N_LINKS // N_PAGES))
        for page in range(N_PAGES)
    ]
    case = test_graph.build_graph_case(spark, lines)
    assert case.graph.n_pages == N_PAGES and not case.graph.pairs.isEmpty()
    return case


@pytest.fixture(scope="module")
def adjacency(spark, web):
    return materialize(
        make_df(spark, "page bigint, links array<bigint>", web.truth.adjacency)
    )


@pytest.fixture
def as_if_large(monkeypatch, many_partitions):
    monkeypatch.setattr(sizing, "BYTES_PER_PARTITION", 2000)


def test_block_size_stays_bounded_as_graph_grows():
    for size in 10**8, 10**10:
        assert (
            size / blocks._choose_block_count(size, 1, 12) <= blocks.MAX_LINKS_PER_BLOCK
        )
        assert (
            32 * size / blocks._choose_block_count(size, 32, 12)
            <= blocks.MAX_VALUES_PER_BLOCK
        )


def test_core_numbers_avoid_per_page_shuffle_in_each_iteration(web, logged):
    with logged() as records_read:
        actual = collect_by_key(density.core_numbers(web.graph, tests=60))
    assert actual == web.truth.core_numbers() and sum(records_read) < N_LINKS


def test_strong_components_avoid_joining_core_links(web, logged):
    with logged() as records_read:
        assert_rows(components.strong_components(web.graph), whole_graph_rows(True))
    assert sum(records_read) < N_LINKS / 2


def whole_graph_rows(*extra_values):
    return [(page, 0, N_PAGES, *extra_values) for page in range(N_PAGES)]


def test_dominator_search_skips_well_connected_pages(web, logged):
    centre = web.truth.centre
    with logged() as records_read:
        actual = collect_by_key(compute_dominators(web.graph))
    assert actual == dict.fromkeys(range(N_PAGES), (centre, 0)) | {
        centre: (None, N_PAGES - 1)
    }
    assert sum(records_read) < N_LINKS / 2


def test_page_profile_shuffles_adjacency_rows_instead_of_links(web, adjacency, logged):
    with logged() as records_read:
        actual = collect_by_key(
            links.page_profile(links.count_edges_and_lines(adjacency)).select(
                "page", "in_links"
            )
        )
    assert actual == dict(web.truth.in_links) and sum(records_read) < N_LINKS / 4


def test_site_matrix_parallelism_scales_with_link_count(
    spark, adjacency, logged, as_if_large
):
    titles = spark.range(N_PAGES).selectExpr("id AS page_id", "'a' AS site")
    with logged() as records_read:
        matrix = titled_pages.site_link_matrix(titles, adjacency)
        assert_rows(matrix, [("a", "a", N_LINKS, N_PAGES, 1.0)])
    assert max(records_read) < N_LINKS / 5


def test_bow_tie_regions_avoid_per_link_and_per_page_shuffle(web, logged):
    with logged() as records_read:
        actual = collect_by_key(traversal.bow_tie_regions(web.graph))
    assert (
        actual == dict.fromkeys(range(N_PAGES), "core") and sum(records_read) < N_PAGES
    )


def test_search_does_not_shuffle_titles_missing_a_query_word(spark, logged):
    # Each of the 40 words appears alone in 100 titles; only the last title contains two words.
    lines = [(page, f"w{page % 40}") for page in range(4000)] + [(4000, "w2_w1")]
    stop_words = make_df(spark, "word string", [])
    index = materialize(
        word_index(make_df(spark, "page_id bigint, line string", lines), stop_words)
    )
    request_rows = [
        (40 * a + b, "words", f"w{a} w{b}") for a in range(40) for b in range(a + 1, 40)
    ]
    requests = make_df(
        spark, "request_id bigint, match_kind string, line string", request_rows
    )
    with logged() as records_read:
        assert_rows(search_index(requests, index, stop_words), [(42, 4000, 2)])
    assert sum(records_read) < 100 * len(request_rows)


def test_league_distances_avoid_per_link_shuffle(spark, web, logged):
    with logged() as records_read:
        test_graph.test_league_distances(spark, web)
    assert sum(records_read) < N_LINKS / 4


def test_weak_components_first_contraction_avoids_per_link_shuffle(web, logged):
    with logged() as records_read:
        assert_rows(components.weak_components(web.graph), whole_graph_rows())
    assert sum(records_read) < N_LINKS / 4


def test_related_pages_parallelism_scales_with_link_count(
    spark, adjacency, logged, as_if_large
):
    with logged() as records_read:
        actual = leagues.related_pages(adjacency, spark.range(3).toDF("page")).collect()
    assert len(actual) == 30 and max(records_read) < N_LINKS / 5


def test_similar_link_lists_shuffle_volume_is_bounded(adjacency, logged):
    with logged() as records_read:
        assert_rows(similar_link_lists(adjacency, min_shared=30), [])
    assert sum(records_read) < 5.5 * N_LINKS
