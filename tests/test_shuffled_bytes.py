"""Shuffle, spill and output bytes of graph algorithms. All test data is synthetic."""

import json
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg
from pageweave.graph import messages, traversal
from pageweave.learning import new_links
from tests import test_graph, test_shuffle_cost
from tests.support.compare import assert_rows, collect_by_key
from tests.support.datasets import make_df

N_PAGES, N_LINKS = 4000, 32_000
logged = test_shuffle_cost.logged


@pytest.fixture
def bytes_per_link(logged, tmp_path):
    """Run a function and return its result and the bytes per link recorded in the Spark event log."""

    def measure(func):
        with logged():
            result = func()
        events = map(json.loads, (tmp_path / "events").read_text().splitlines())
        total_bytes = sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            + metrics["Disk Bytes Spilled"]
            + metrics["Output Metrics"]["Bytes Written"]
            for metrics in filter(None, (event.get("Task Metrics") for event in events))
        )
        return result, total_bytes / N_LINKS

    return measure


@pytest.fixture(scope="module")
def web(spark):
    """Build a graph where each page links to page 0, five pages in its group of 40 and two random pages."""
    rng, lines = random.Random(7), []
    for page in range(N_PAGES):
        group = range(page - page % 40, page - page % 40 + 40)
        lines.append((page, [0, *rng.sample(group, 5), *rng.sample(range(N_PAGES), 2)]))
    case = test_graph.build_graph_case(spark, lines)
    assert case.graph.n_pages == N_PAGES
    return case


def brute_force_suggestions(reference, sites, sources, n):
    """Yield the top `n` suggestions per source, ranked by the best global, site or co-citation link rate."""
    site_sizes = Counter(sites.values())
    site_link_counts = Counter(
        (sites[src], dst) for src in sites for dst in reference.targets[src] - {src}
    )
    for src in sources:
        rates, site = {}, sites[src]
        for dst in reference.pages:
            site_rate = (
                site_link_counts[site, dst] / (site_sizes[site] + 10) if site else 0
            )
            rates[dst] = max(reference.in_links[dst] / len(reference.pages), site_rate)
        for via in reference.targets[src] - {src}:
            for dst in reference.targets[via] - {via}:
                n_cocitations = len(
                    (reference.sources[via] & reference.sources[dst]) - {via, dst}
                )
                rate = (n_cocitations + 1 / len(reference.targets[via])) / (
                    len(reference.sources[via]) + 10
                )
                rates[dst] = max(rates[dst], rate)
        candidates = sorted(
            rates.keys() - reference.targets[src] - {src}, key=lambda p: (-rates[p], -p)
        )
        yield from ((src, dst, pos) for pos, dst in enumerate(candidates[:n], 1))


def run_suggest_links(spark, graph, sites, n):
    sites_df = make_df(spark, "page bigint, site string", list(sites.items()))
    return new_links.suggest_links(
        graph, sites_df, new_links.suggest_popular_links(graph, n), n
    )


def test_link_suggestions_stay_within_byte_budget(spark, web, bytes_per_link):
    sites = {page: f"site{page // 200}" for page in range(N_PAGES)}
    actual, cost = bytes_per_link(lambda: run_suggest_links(spark, web.graph, sites, 5))
    expected = brute_force_suggestions(web.truth, sites, range(0, N_PAGES, 25), 5)
    assert_rows(actual.filter("src % 25 = 0"), list(expected))
    assert actual.count() == 5 * N_PAGES
    assert cost < 150


def baseline_reach(graph, hops=3, sketch_bits=9):
    state = graph.pages.groupBy("page").agg(
        hll_sketch_agg("page", sketch_bits).alias("sketch")
    )
    with messages.routing(
        messages.with_self_loops(graph.links, graph.pages), graph.size
    ) as send:
        for _ in range(hops):
            state = (
                send(state).groupBy("page").agg(hll_union_agg("sketch").alias("sketch"))
            )
        return collect_by_key(state.select("page", hll_sketch_estimate("sketch")))


def test_packed_sketches_match_baseline_reach_within_byte_budget(web, bytes_per_link):
    actual, cost = bytes_per_link(
        lambda: collect_by_key(traversal.approx_page_reach(web.graph))
    )
    assert actual == baseline_reach(web.graph)
    assert cost < 90


@pytest.mark.parametrize(
    "lines", [test_graph.star_adjacency(), test_graph.mixed_adjacency()]
)
def test_reach_with_salted_source_or_extreme_ids(spark, monkeypatch, lines):
    monkeypatch.setattr(messages, "MIN_ROUTES_PER_PARTITION", 1)
    graph, _ = test_graph.build_graph_case(spark, lines)
    actual = collect_by_key(
        traversal.approx_page_reach(graph, clicks=2, sketch_bits=12)
    )
    assert actual == baseline_reach(graph, 2, 12)
