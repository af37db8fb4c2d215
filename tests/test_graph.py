"""Test the graph algorithms against brute-force reference implementations."""

import random
from typing import NamedTuple

import pytest

from pageweave.graph import betweenness, components, density, traversal
from pageweave.graph.gateways import compute_dominators
from pageweave.graph.link_graph import LinkGraph
from pageweave.session import session_settings
from tests.support.brute_force import ReferenceGraph, shortest_distances
from tests.support.compare import assert_rows, collect_by_key
from tests.support.datasets import MAX_ID, MIN_ID, make_df

LEAGUE = {1, 2, 3, 20, 112, 200, 300, MIN_ID, 424242}


def mixed_adjacency():
    """Build a random graph with a hub, clique, chains, cycles, isolated parts and extreme IDs."""
    rng = random.Random(5)
    adjacency = [
        (page, [1, *rng.choices(range(50), k=rng.randrange(4))]) for page in range(40)
    ]
    adjacency += [
        (1, [2, 2, 3, 100]),
        (2, [MIN_ID]),
        (MIN_ID, [MAX_ID]),
        (MAX_ID, [MIN_ID, -1]),
    ]
    adjacency += [(page, list(range(20, page))) for page in range(20, 28)]
    adjacency += [(page, [page + 1]) for page in range(100, 112)]
    adjacency += [(page, [page - 1]) for page in range(201, 213)]
    adjacency += [
        (400, [401]),
        (401, [400, 402]),
        (402, [403]),
        (403, [404]),
        (404, [402, 405]),
    ]
    return [*adjacency, (300, []), (301, [301, 302]), (301, [301, 302])]


def star_adjacency():
    """Build a skewed graph where one source has most edges, so they span several partitions."""
    return [
        (1, list(range(2, 150))),
        *[(page, [1]) for page in range(2, 150, 9)],
        (3, [4]),
    ]


class GraphCase(NamedTuple):
    graph: LinkGraph
    truth: ReferenceGraph


def build_graph_case(spark, adjacency):
    graph = LinkGraph(make_df(spark, "page bigint, links array<bigint>", adjacency))
    return GraphCase(graph, ReferenceGraph(adjacency))


@pytest.fixture(scope="module", params=["mixed", "star as if large", "no links"])
def case(request, spark):
    if request.param == "mixed":
        yield build_graph_case(spark, mixed_adjacency())
    elif request.param == "no links":
        yield build_graph_case(spark, [(1, []), (2, []), (9, [])])
    else:
        no_broadcast = session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
        with no_broadcast, pytest.MonkeyPatch.context() as patch:
            patch.setattr("pageweave.graph.messages.MIN_ROUTES_PER_PARTITION", 1)
            yield build_graph_case(spark, star_adjacency())


@pytest.fixture
def broom(spark, monkeypatch):
    """Build a chain that fans out and converges, so traversals run both dense and sparse steps."""
    monkeypatch.setattr("pageweave.graph.propagation.MIN_SPARSE_ROUTES", 0)
    monkeypatch.setattr("pageweave.graph.propagation.SPARSE_SHARE", 0.08)
    monkeypatch.setattr(
        "pageweave.graph.propagation.repeat", lambda step, state, _: step(state)
    )
    fan_in = [(page, [20]) for page in range(10, 16)]
    return build_graph_case(
        spark, [(0, [1] * 9), (1, [2]), (2, [3]), (3, list(range(10, 16))), *fan_in]
    )


def make_league_df(spark, pages):
    return make_df(spark, "page bigint", [(page,) for page in pages])


def test_weak_components(case):
    component_by_page = {
        page: case.truth.weak_component(page) for page in case.truth.pages
    }
    expected = [
        (page, min(members), len(members))
        for page, members in component_by_page.items()
    ]
    assert_rows(components.weak_components(case.graph), expected)


def test_weak_components_on_long_chain(spark):
    graph, _ = build_graph_case(spark, [(page, [page + 1]) for page in range(3000)])
    assert_rows(
        components.weak_components(graph), [(page, 0, 3001) for page in range(3001)]
    )


def assert_gateways(graph, reference):
    """Verify dominators by removing each page in turn and finding which become unreachable."""
    reachable = set(shortest_distances(reference.centre, reference.targets))
    dominated = {
        page: reachable
        - {page}
        - set(shortest_distances(reference.centre, {**reference.targets, page: set()}))
        for page in reachable
    }

    def find_immediate_dominator(page):
        dominators = (
            dominator for dominator in reachable if page in dominated[dominator]
        )
        return min(
            dominators, key=lambda dominator: len(dominated[dominator]), default=None
        )

    assert_rows(
        compute_dominators(graph),
        [(p, find_immediate_dominator(p), len(dominated[p])) for p in reachable],
    )


def test_dominators(case):
    assert_gateways(*case)


def test_dominators_with_long_bypass_paths(spark):
    rng = random.Random(1)
    tree = [(rng.randrange(page // 3, page // 2 + 1), [page]) for page in range(1, 400)]
    bypass_edges = [(rng.randrange(400), [rng.randrange(400)]) for _ in range(120)]
    assert_gateways(*build_graph_case(spark, [(0, [0] * 9), *tree, *bypass_edges]))


def test_strong_components(case):
    component_by_page = {
        page: case.truth.strong_component(page) for page in case.truth.pages
    }
    expected = [
        (
            page,
            min(members),
            len(members),
            all(case.truth.targets[member] <= members for member in members),
        )
        for page, members in component_by_page.items()
    ]
    assert_rows(components.strong_components(case.graph), expected)


def test_click_depth(case):
    actual = collect_by_key(traversal.click_depth(case.graph))
    depths = shortest_distances(case.truth.centre, case.truth.targets)
    assert sorted(actual) == case.truth.pages
    for page, (depth, parent) in actual.items():
        assert depth == depths.get(page)
        if depth:
            assert parent in case.truth.sources[page] and depths[parent] == depth - 1
        else:
            assert parent is None


def test_orphan_cascade(case):
    assert (
        collect_by_key(traversal.orphan_cascade(case.graph))
        == case.truth.orphan_waves()
    )


def expected_distances(reference, league):
    members = set(league) & set(reference.pages)
    distances = {page: shortest_distances(page, reference.targets) for page in members}
    return [
        (src, dst, distances[src].get(dst))
        for src in members
        for dst in members
        if src != dst
    ]


def test_league_distances(spark, case):
    result = traversal.league_distances(case.graph, make_league_df(spark, LEAGUE))
    assert_rows(result, expected_distances(case.truth, LEAGUE))


def test_league_distances_when_members_exceed_bitmask_width(spark):
    graph, reference = build_graph_case(spark, star_adjacency())
    result = traversal.league_distances(graph, make_league_df(spark, range(140)))
    assert_rows(result, expected_distances(reference, range(140)))


def test_page_triangles(case):
    actual = collect_by_key(density.count_page_triangles(case.graph))
    assert sorted(actual) == case.truth.pages
    for page, metrics in actual.items():
        degree = len(case.truth.neighbours[page])
        triangles = case.truth.triangles(page)
        assert metrics == (
            degree,
            triangles,
            pytest.approx(triangles / max(degree * (degree - 1) / 2, 1)),
        )


def test_core_numbers(case):
    assert collect_by_key(density.core_numbers(case.graph)) == case.truth.core_numbers()


def test_core_numbers_beyond_initial_search_range(spark):
    rng = random.Random(2)
    adjacency = [(page, rng.sample(range(page), page * 2 // 3)) for page in range(30)]
    graph, reference = build_graph_case(
        spark, adjacency + [(50 + k, list(range(15, 15 + k))) for k in range(15)]
    )
    assert (
        collect_by_key(density.core_numbers(graph, tests=2)) == reference.core_numbers()
    )


@pytest.mark.parametrize(
    "check",
    [test_click_depth, test_orphan_cascade, test_strong_components, test_core_numbers],
)
def test_sparse_steps_match_reference(broom, check):
    check(broom)


def test_sparse_steps_match_reference_league_distances(spark, broom):
    test_league_distances(spark, broom)


def assert_betweenness(graph, reference):
    actual = collect_by_key(betweenness.approx_betweenness(graph))
    exact = reference.betweenness()
    assert actual == pytest.approx(exact, abs=0.02)
    assert not any(actual[page] for page, value in exact.items() if value == 0)


def test_betweenness(case):
    assert_betweenness(*case)


def test_betweenness_on_typical_graph(spark, small_dir):
    assert_betweenness(
        *build_graph_case(spark, ReferenceGraph.of_dataset(small_dir).adjacency)
    )


def test_page_reach(spark, small_dir):
    graph, reference = build_graph_case(
        spark, ReferenceGraph.of_dataset(small_dir).adjacency
    )
    actual = collect_by_key(traversal.approx_page_reach(graph))
    ratios = [
        actual[page]
        / sum(
            hops <= 3 for hops in shortest_distances(page, reference.sources).values()
        )
        for page in reference.pages
    ]
    assert len(actual) == len(ratios) and 0.8 <= min(ratios) and max(ratios) <= 1.2


def test_restores_session_config_and_leaves_nothing_cached(spark, case):
    original_conf = spark.conf.getAll
    traversal.orphan_cascade(case.graph)
    assert spark.conf.getAll == original_conf
    assert not spark.sparkContext._jsc.getPersistentRDDs()
