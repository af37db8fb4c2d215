"""Approximate betweenness centrality by shortest-path sampling (Riondato and Kornaropoulos, 2014).

Each path is found by a balanced bidirectional BFS (Borassi and Natale, 2016), which visits a small
part of the graph and avoids expanding pages with high in-degree. All searches advance in lockstep.
Each visit is a small row that is written once: the sampled `pair`, the direction (`forward` or
not), the `page`, the number of shortest `paths` to it, and its `parent` on one of those paths,
sampled uniformly. When the frontiers meet, the parent pointers lead back to both endpoints.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from pageweave.functions.hashing import weighted_choice
from pageweave.graph.link_graph import LinkGraph, with_reverse_links
from pageweave.graph.messages import Step, routing
from pageweave.operators.joins import side_join, total_bytes
from pageweave.operators.ordering import number_rows
from pageweave.operators.statistics import count_by_key
from pageweave.sources.scratch import materialize, new_scratch_path, write_scratch

# Pages on less than this fraction of the paths have low variance and need fewer samples.
HEAVY_PAGE_THRESHOLD = 0.1
# Number of heavy pages (at or above the threshold) assumed when sizing the initial sample.
EXPECTED_HEAVY_PAGES = 8
# Compact the visits of the active searches whenever the active count drops to this fraction.
ACTIVE_SEARCH_FRACTION = 1 / 10

_VISITS_SCHEMA = (
    "pair bigint, forward boolean, page bigint, paths double, parent bigint, fanout bigint, "
    "other_paths double, other_parent bigint, step int"
)
# Maps each side of a search to whether it follows links forwards.
_IS_FORWARD_BY_SIDE = {"head": True, "tail": False}


def _fanout() -> Column:
    return (
        when(col("forward"), col("out_pages"))
        .otherwise(col("in_pages"))
        .alias("fanout")
    )


def _last_step() -> Column:
    return when(col("forward"), col("head.step")).otherwise(col("tail.step"))


def _sample_endpoints(
    candidates: DataFrame, n_sources: int, n_targets: int, pair_ids: range
) -> DataFrame:
    """Sample a source and a target for each pair and return them as its two initial visits.

    `candidates` must be numbered per direction. Pairs whose source equals their target are dropped.
    """
    forward = col("forward")
    n_candidates = when(forward, n_sources).otherwise(n_targets)
    position = pmod(xxhash64("pair", forward), n_candidates) + 1
    pair_sides = candidates.sparkSession.range(pair_ids.start, pair_ids.stop).select(
        col("id").alias("pair"), explode(lit([True, False])).alias("forward")
    )
    sampled = candidates.join(
        pair_sides.withColumn("pos", position), ["forward", "pos"]
    )
    is_distinct = F.count("*").over(Window.partitionBy("pair", "page")) == 1
    endpoints = sampled.withColumn("differ", is_distinct).filter("differ")
    return endpoints.select(
        "pair", "forward", "page", lit(1.0).alias("paths"), "fanout"
    )


def _expand_frontier(visits: DataFrame, send_messages: Step) -> DataFrame:
    """Expand each pair's frontier by one hop in the direction of `turn` and return the new visits.

    Only the opposite side's current frontier is reachable: to reach any of its earlier levels, the
    two sides would already have had to meet.
    """
    is_expanding = col("forward") == col("turn")
    is_frontier = col("step") == _last_step()
    messages = send_messages(
        visits.filter(is_expanding & is_frontier).select(
            "pair", "forward", "page", "paths"
        )
    )
    previous_visits = visits.filter(is_expanding | is_frontier).select(
        "pair",
        "page",
        when(is_expanding, True).alias("seen"),
        when(~is_expanding, col("paths")).alias("other_paths"),
        when(~is_expanding, col("parent")).alias("other_parent"),
    )
    passthrough_columns = ["forward", "fanout", "other_paths", "other_parent", "seen"]
    return (
        messages.unionByName(previous_visits, allowMissingColumns=True)
        # Keys are nearly unique, so map-side aggregation before the shuffle would only add cost.
        .repartition("pair", "page")
        .groupBy("pair", "page")
        .agg(
            F.sum("paths").alias("paths"),
            weighted_choice(col("src"), col("paths"), "pair", "page", "src").alias(
                "parent"
            ),
            *[F.max(name).alias(name) for name in passthrough_columns],
        )
        .filter(col("paths").isNotNull() & col("seen").isNull())
        .drop("seen")
    )


def _update_search_status(
    new_visits: DataFrame, searches: DataFrame | None
) -> DataFrame:
    """Return each pair's search status, with the last step and expansion cost of both sides.

    `met` is the meeting point, if any, and `turn` is the direction to expand next. A side whose
    expansion found no new pages has a null cost, which terminates the search.
    """
    frontiers, turn = new_visits, col("turn")
    if searches is not None:
        idle_side = when(turn, col("tail")).otherwise(col("head"))
        idle_status = searches.select("pair", ~turn, idle_side.step, idle_side.cost)
        idle_frontiers = idle_status.toDF("pair", "forward", "step", "fanout")
        frontiers = frontiers.unionByName(idle_frontiers, allowMissingColumns=True)

    def aggregate_side(forward: bool) -> Column:
        step, fanout = (
            when(col("forward") == forward, col(n)) for n in ("step", "fanout")
        )
        return struct(F.max(step).alias("step"), F.sum(fanout).alias("cost"))

    # Every field uses the same random draw. Aggregating the fields separately avoids the sort-based
    # aggregation that a single struct would require.
    weight = col("paths") * col("other_paths")
    fields = ("page", "forward", "parent", "other_parent")
    meeting_point = struct(
        *[weighted_choice(col(n), weight, "pair", "page").alias(n) for n in fields]
    )
    status = frontiers.groupBy("pair").agg(
        *[
            aggregate_side(forward).alias(name)
            for name, forward in _IS_FORWARD_BY_SIDE.items()
        ],
        when(meeting_point["page"].isNotNull(), meeting_point).alias("met"),
    )
    head_cost = col("head.cost")
    tail_cost = col("tail.cost")
    is_active = col("met").isNull() & (head_cost > 0) & (tail_cost > 0)
    return status.withColumn("turn", when(is_active, head_cost <= tail_cost))


def _bidirectional_search(
    graph: LinkGraph, endpoints: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run a bidirectional BFS for every pair and return the visits and the meeting points.

    Most searches finish within a few steps of each other. The stragglers then continue on a
    compacted copy of their own visits, so they do not rescan those of finished searches.
    """
    spark = endpoints.sparkSession
    visits_path = new_scratch_path(spark, "visits")

    def append_visits(visits: DataFrame, step: int) -> DataFrame:
        # Put the step in the partition path, not a literal, so all steps reuse the generated code.
        visits.write.parquet(f"{visits_path}/step={step}")
        return spark.read.schema(_VISITS_SCHEMA).parquet(visits_path)

    fanouts = graph.pages.select(col("page").alias("dst"), "out_pages", "in_pages")
    edges = side_join(with_reverse_links(graph.links), fanouts, ["dst"])
    edges = edges.select("src", "dst", "forward", _fanout())
    visits, active_searches, status_paths = append_visits(endpoints, 0), None, []
    compacted_dfs = []
    compacted_step = -1
    n_retained = 0
    with routing(edges, 2 * graph.size, ["forward"]) as send_messages:
        for step in count():
            status = _update_search_status(
                visits.filter(col("step") == step), active_searches
            )
            searches = write_scratch(
                status, open=F.count("turn"), size=total_bytes(status.drop("met"))
            )
            status_paths.append(searches.location.path)
            n_active, n_retained = searches.metrics["open"], max(
                n_retained, searches.count
            )
            if not n_active:
                status_history = spark.read.schema(searches.rows.schema).parquet(
                    *status_paths
                )
                return visits, status_history.filter(col("met").isNotNull())
            active_searches = searches.rows.dropna(subset=["turn"])
            join_active_searches = partial(
                side_join,
                side=active_searches.drop("met"),
                keys=["pair"],
                size=searches.metrics["size"],
            )
            recent_visits = visits.filter(col("step") > compacted_step)
            retained_visits = reduce(
                DataFrame.unionByName, compacted_dfs, recent_visits
            )
            if n_active <= ACTIVE_SEARCH_FRACTION * n_retained:
                retained_visits = materialize(
                    join_active_searches(retained_visits).select(
                        retained_visits.columns
                    )
                )
                compacted_dfs, compacted_step, n_retained = (
                    [retained_visits],
                    step,
                    n_active,
                )
            visits = append_visits(
                _expand_frontier(join_active_searches(retained_visits), send_messages),
                step + 1,
            )


def _path_interior_pages(visits: DataFrame, meeting_points: DataFrame) -> DataFrame:
    """Return one row per interior `page` of each pair's path. Only the endpoints have no parent."""
    join_keys = ["pair", "forward", "page"]
    forward = col("forward")
    flattened = meeting_points.select("pair", "head", "tail", "met.*")
    checkpoint = write_scratch(flattened, size=total_bytes(flattened))
    meeting_points = checkpoint.rows
    size_bytes = checkpoint.metrics["size"]
    interior_dfs = [meeting_points.dropna().select("page")]
    cursors = meeting_points.select("pair", forward, "parent").union(
        meeting_points.select("pair", ~forward, "other_parent")
    )
    # Skip each side's last step: it holds most of the visits, and none of them is a parent.
    matched_visits = side_join(
        visits, meeting_points.select("pair", "head", "tail"), ["pair"], size=size_bytes
    )
    interior_visits = matched_visits.filter(col("step").between(1, _last_step() - 1))
    parent_pointers = materialize(interior_visits.select(*join_keys, "parent"))
    while True:
        path_visits = side_join(
            parent_pointers,
            cursors.toDF(*join_keys),
            join_keys,
            "left_semi",
            size=size_bytes,
        )
        level = write_scratch(path_visits, size=total_bytes(path_visits))
        if not level.count:
            return reduce(DataFrame.union, interior_dfs)
        interior_dfs.append(level.rows.select("page"))
        cursors = level.rows.drop("page")
        size_bytes = level.metrics["size"]


def required_sample_size(
    epsilon: float, delta: float, n_pages: int, n_heavy: int
) -> int:
    """Return how many paths keep all estimates within `epsilon` with probability 1 - `delta`.

    Half of `delta` covers the `n_heavy` heavy pages (Hoeffding bound). The other half covers all
    light pages (Bernstein bound) and the chance that a heavy page is estimated at less than half
    its true value (Chernoff bound).
    """
    heavy_samples = math.log(4 * max(n_heavy, 1) / delta) / (2 * epsilon**2)
    light_factor = max(
        (2 * HEAVY_PAGE_THRESHOLD + 2 * epsilon / 3) / epsilon**2,
        8 / HEAVY_PAGE_THRESHOLD,
    )
    return math.ceil(max(heavy_samples, light_factor * math.log(4 * n_pages / delta)))


def approx_betweenness(
    graph: LinkGraph, epsilon: float = 0.02, delta: float = 0.001
) -> DataFrame:
    """Estimate each page's betweenness: its mean fraction of shortest paths between other pages.

    The probability that any estimate is off by more than `epsilon` is below `delta`. The required
    sample size grows at most logarithmically with the size of the graph.
    """
    pages = graph.pages.select("page", "out_pages", "in_pages")
    has_out_links = col("out_pages") > 0
    has_in_links = col("in_pages") > 0
    n_sources, n_targets = pages.agg(
        count_if(has_out_links), count_if(has_in_links)
    ).first()
    if graph.n_pages < 3 or not n_sources:
        return pages.select("page", lit(0.0).alias("approx_betweenness"))

    # A path needs a source with out-links and a target with in-links, so sample only those pairs
    # and scale the result down accordingly.
    pair_fraction = n_sources * n_targets / (graph.n_pages * (graph.n_pages - 1))
    page_sides = pages.withColumn("forward", explode(lit([True, False])))
    linked_pages = page_sides.select("page", "forward", _fanout()).filter(
        col("fanout") > 0
    )
    candidates = number_rows(linked_pages, ["page"], ["forward"])
    n_sampled = 0
    n_heavy = EXPECTED_HEAVY_PAGES
    interior_dfs = []
    while pair_ids := range(
        n_sampled,
        required_sample_size(epsilon / pair_fraction, delta, graph.n_pages, n_heavy),
    ):
        endpoints = _sample_endpoints(candidates, n_sources, n_targets, pair_ids)
        interior_dfs.append(
            _path_interior_pages(*_bidirectional_search(graph, endpoints))
        )
        n_sampled = pair_ids.stop
        counts_df = count_by_key(reduce(DataFrame.union, interior_dfs), "page")
        path_counts = write_scratch(
            counts_df,
            heavy=count_if(col("cnt") >= n_sampled * HEAVY_PAGE_THRESHOLD / 2),
        )
        n_heavy = path_counts.metrics["heavy"]

    estimate = least(coalesce("cnt", lit(0)) * (pair_fraction / n_sampled), lit(1.0))
    pages_with_counts = pages.join(path_counts.rows, "page", "left")
    return pages_with_counts.select("page", estimate.alias("approx_betweenness"))
