"""Dominators: the pages on every path from the root (the most linked page) to a given page.

A page's dominators lie on all of its shortest paths, so a breadth-first search first finds the few
pages common to those paths as candidates. A candidate is eliminated if the page has an in-link from
a source that lacks that candidate, and eliminations propagate until convergence. The remaining
candidates are exactly the dominators. The cost scales with the number of (page, candidate) pairs.

In a well-connected graph, most pages are dominated only by the root. These are identified first, so
the search runs only over the links into the remaining pages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    posexplode,
    when,
)

from pageweave.functions.lists import common_prefix_length
from pageweave.graph.blocks import ALONG, Block
from pageweave.graph.link_graph import LinkGraph
from pageweave.graph.messages import own
from pageweave.graph.propagation import PropagationRule, propagate
from pageweave.operators.joins import side_join
from pageweave.operators.links import join_endpoint_labels
from pageweave.operators.statistics import count_by_key
from pageweave.sources.scratch import ScratchTable, materialize, write_scratch

# Depth of each successive search for undominated pages. Affects performance only, not the result.
LABEL_PROPAGATION_STEPS = (7, 3, 2)


class _ReducedGraph(NamedTuple):
    """A smaller graph whose pages have the same dominators as in the full graph."""

    pages: DataFrame
    links: DataFrame
    size: int
    most_linked: int | None


def _find_undominated_pages(graph: LinkGraph) -> tuple[DataFrame, DataFrame]:
    """Return each `page` with a `free` flag, and the links into the unflagged pages.

    A page is `free` if it is known to have no dominator other than the root, as is true of the root
    and its targets. Each free page propagates its label to the pages it reaches first. If two
    labels meet at a page, no single page blocks both paths, so that page is also free.
    """
    int64_max = np.iinfo(np.int64).max

    def init_labels(block: Block) -> None:
        unique_ids = np.arange(len(block["page"])) * block.n_blocks + block.number + 1
        block["owner"] = block["fresh"] = unique_ids * block["free"]

    def send_labels(block: Block) -> None:
        frontier = block["fresh"]
        block.send("greatest", frontier, ALONG, np.maximum)
        block.send("least", (int64_max - frontier) * (frontier > 0), ALONG, np.maximum)

    def update_labels(block: Block) -> None:
        max_label = block.receive("greatest", np.int64, np.maximum)
        min_label = int64_max - block.receive("least", np.int64, np.maximum)
        block["fresh"] = max_label * (block["owner"] == 0)
        label = block["owner"] = block["owner"] + block["fresh"]
        block["free"] |= (max_label > 0) & ((max_label != label) | (min_label != label))

    root = graph.most_linked

    def mark_root_and_targets(block: Block) -> None:
        block["free"] = block.receive("free", bool) | (block["page"] == root)

    with graph.blocks(graph.links, width=2) as blocks:
        blocks.step(
            lambda block: block.send("free", block["page"] == root),
            mark_root_and_targets,
        )
        for n_steps in LABEL_PROPAGATION_STEPS:
            blocks.then(init_labels)
            for _ in range(n_steps):
                blocks.step(send_labels, update_labels, "owner", "free")
        blocks.save("free")
        return (
            blocks.table("free boolean").rows,
            blocks.links("free", lambda _, dst: ~dst).rows,
        )


def _build_reduced_graph(links: DataFrame, root: int | None) -> _ReducedGraph:
    """Combine the links into possibly dominated pages with a root link to each `free` source."""
    root_links = links.filter(col("src_free") == 1).select(
        lit(root).cast("bigint"), "src"
    )
    reduced_links = write_scratch(
        links.select("src", "dst").union(root_links.distinct())
    )
    pages = materialize(
        reduced_links.rows.select(explode(array("src", "dst")).alias("page")).distinct()
    )
    return _ReducedGraph(pages, reduced_links.rows, reduced_links.count, root)


def _shortest_path_dominators(graph: _ReducedGraph) -> DataFrame:
    """Return each reachable `page` with `guards`: the pages on all its shortest paths, root first."""
    message = when(~col("own"), array_append("guards", col("src")))
    aggregations = [
        own("guards").alias("known"),
        F.min(message).alias("low"),
        F.max(message).alias("high"),
    ]
    candidates = coalesce(
        "known", F.slice("low", 1, common_prefix_length(col("low"), col("high")))
    )
    rule = PropagationRule(
        aggregations,
        [candidates.alias("guards"), col("known").isNull().alias("active")],
    )
    initial_state = graph.pages.filter(col("page") == lit(graph.most_linked)).select(
        "page", array().cast("array<bigint>").alias("guards"), lit(True).alias("active")
    )
    return propagate(rule, initial_state, graph.links, graph.pages, graph.size)


def _validate_dominators(graph: _ReducedGraph, candidates: DataFrame) -> ScratchTable:
    """Add `n_upheld`: how many of a page's `guards` every reachable predecessor shares or equals."""
    message = array_append("guards", col("src"))
    joined = side_join(
        graph.links, candidates.withColumnRenamed("page", "src"), ["src"]
    )
    prefix_length = common_prefix_length(F.min(message), F.max(message)).alias(
        "n_upheld"
    )
    valid_counts = joined.groupBy(col("dst").alias("page")).agg(prefix_length)
    return write_scratch(candidates.join(valid_counts.hint("merge"), "page", "left"))


def _non_root_dominators(graph: _ReducedGraph, validated: DataFrame) -> DataFrame:
    """Return each `page` and non-root dominator (`guard`); closer dominators have a higher `rank`."""
    candidates = validated.filter(F.size("guards") > 1)
    pairs = candidates.select(
        "page", "n_upheld", posexplode("guards").alias("rank", "guard")
    )
    is_eliminated = col("rank") >= col("n_upheld")
    initial_state = pairs.filter(col("rank") > 0).select(
        "page",
        "guard",
        when(~is_eliminated, col("rank")).alias("rank"),
        is_eliminated.alias("active"),
    )
    bypassed = col("bypassed")
    aggregations = [own("rank").alias("known"), bool_or(~col("own")).alias("bypassed")]
    updates = [
        when(~bypassed, col("known")).alias("rank"),
        (bypassed & col("known").isNotNull()).alias("active"),
    ]
    links = write_scratch(
        join_endpoint_labels(graph.links, candidates.select("page")).select(
            "src", "dst"
        )
    )
    rule = PropagationRule(aggregations, updates, ["guard"])
    return propagate(rule, initial_state, links.rows, candidates, links.count).dropna(
        subset=["rank"]
    )


def compute_dominators(graph: LinkGraph) -> DataFrame:
    """Return each `page` reachable from the most linked page, with its `gateway` and `n_guarded`.

    A page dominates another if it lies on every path from the root to that page. `n_guarded` is the
    number of pages that would become unreachable without it. `gateway` is the page's immediate
    dominator, or null for the root.
    """
    pages, links = _find_undominated_pages(graph)
    reduced_graph = _build_reduced_graph(links, graph.most_linked)
    validated = _validate_dominators(
        reduced_graph, _shortest_path_dominators(reduced_graph)
    )
    dominators = _non_root_dominators(reduced_graph, validated.rows)
    undominated = pages.filter("free").select("page")
    reachable = write_scratch(
        undominated.union(validated.rows.select("page")).distinct()
    )
    immediate_dominators = dominators.groupBy("page").agg(
        max_by("guard", "rank").alias("nearest")
    )
    dominated_counts = count_by_key(dominators, "guard").withColumnRenamed(
        "guard", "page"
    )
    root = lit(graph.most_linked).cast("bigint")
    is_root = col("page") == root
    n_dominated = when(is_root, reachable.count - 1).otherwise(coalesce("cnt", lit(0)))
    return (
        reachable.rows.join(immediate_dominators.hint("merge"), "page", "left")
        .join(dominated_counts.hint("merge"), "page", "left")
        .select(
            "page",
            when(~is_root, coalesce("nearest", root)).alias("gateway"),
            n_dominated.alias("n_guarded"),
        )
    )
