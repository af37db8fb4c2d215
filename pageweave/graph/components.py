"""Weakly and strongly connected components."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    min_by,
    posexplode,
    when,
    xxhash64,
)

from pageweave.graph.blocks import BOTH, Block
from pageweave.graph.link_graph import LinkGraph, with_reverse_links
from pageweave.graph.messages import (
    IterationCheckpointer,
    own,
    routing,
    with_self_loops,
)
from pageweave.graph.propagation import PropagationRule, propagate
from pageweave.graph.traversal import propagate_reachability
from pageweave.operators.joins import lookup_join, side_join
from pageweave.operators.links import join_endpoint_labels
from pageweave.sources.scratch import materialize, write_scratch

HOPS_PER_CONTRACTION = 4


def _hash_priority(pivot_page: int | None) -> Column:
    """Return a deterministic pseudorandom priority per page, with the minimum at `pivot_page`.

    xxHash permutes the 64-bit integers, so priorities are unique. Random ordering avoids the worst
    case of chains with increasing ids. The most linked page is probably in the giant component, so
    using it as the pivot resolves that component in the first pass.
    """
    offset = xxhash64(lit(pivot_page).cast("bigint")).bitwiseXOR(-(2**63))
    return xxhash64("page").bitwiseXOR(offset)


def _linked_pages(links: DataFrame) -> DataFrame:
    """Return each `page` in `links`, flagged `passable` if it has both in-links and out-links."""
    endpoints = links.select(posexplode(array("src", "dst")).alias("end", "page"))
    return endpoints.groupBy("page").agg(
        (F.min("end") < F.max("end")).alias("passable")
    )


def resolve_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Return each page's final label. Each materialized level may remap the previous one's labels."""
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        joined = side_join(level, resolved.toDF("label", "final"), ["label"], "left")
        resolved = materialize(
            joined.select("page", coalesce("final", "label").alias("label"))
        )
    return resolved


def assign_group_ids(labels: DataFrame, id_column: str) -> DataFrame:
    """Add each `label` group's id (its smallest page) and size to the materialized `labels`."""
    groups = labels.groupBy("label").agg(
        F.min("page").alias(id_column), count("*").alias(f"{id_column}_size")
    )
    return lookup_join(labels, groups, ["label"])


def label_connected_components(
    links: DataFrame,
    size: int,
    pages: DataFrame | None = None,
    pivot_page: int | None = None,
) -> DataFrame:
    """Return each `page` with a `label` that identifies its connected component.

    `links` is a materialized table of about `size` rows; `pages` defaults to its endpoints. Each
    page adopts the label with the minimum priority within a few hops, and pages with the same label
    are contracted. Each pass shrinks the graph by a constant factor, so even a long chain needs
    only a few passes.
    """
    min_label_aggs = min_by("label", "priority").alias("label"), F.min(
        "priority"
    ).alias("priority")
    initial_columns = {"label": col("page"), "priority": _hash_priority(pivot_page)}
    levels, checkpointer = [], IterationCheckpointer()
    while True:
        if pages is None:
            pages = materialize(_linked_pages(links).select("page"))
        with routing(
            with_self_loops(with_reverse_links(links), pages), 2 * size
        ) as send:
            labels = pages.withColumns(initial_columns)
            for _ in range(HOPS_PER_CONTRACTION):
                labels = send(labels).groupBy("page").agg(*min_label_aggs)
            levels.append(materialize(labels.drop("priority")))
        cross_links = join_endpoint_labels(links, levels[-1]).filter(
            col("src_label") != col("dst_label")
        )
        contracted = checkpointer.save(
            cross_links.select("src_label", "dst_label").distinct()
        )
        if not contracted.count:
            return resolve_labels(levels)
        pages = None
        links = contracted.rows.toDF("src", "dst")
        size = contracted.count


def _initial_contraction(graph: LinkGraph) -> tuple[DataFrame, DataFrame]:
    """Return each page's minimum-priority `label` within a few hops, and the links between labels.

    This is a block-based version of the first pass of `label_connected_components`, the only pass
    over the full graph.
    """

    def init_labels(block: Block) -> None:
        # Blocks aggregate unsigned values by maximum, so invert the priority order.
        block["label"] = block["fresh"] = block["priority"].view(np.uint64) ^ np.uint64(
            2**63 - 1
        )

    def send_labels(block: Block) -> None:
        block.send("label", block["fresh"], BOTH, np.maximum)

    def update_labels(block: Block) -> None:
        received = block.receive("label", np.uint64, np.maximum)
        current = block["label"]
        block.update(
            fresh=received * (received > current), label=np.maximum(received, current)
        )

    with graph.blocks(graph.links) as blocks:
        blocks.load(
            graph.pages.select(
                "page", _hash_priority(graph.most_linked).alias("priority")
            )
        )
        blocks.then(init_labels)
        for _ in range(HOPS_PER_CONTRACTION):
            blocks.step(send_labels, update_labels, "label")
        blocks.then(lambda block: block.update(label=block["label"].view(np.int64)))
        blocks.save("label")
        return (
            blocks.table("label bigint").rows,
            blocks.links("label", np.not_equal).rows,
        )


def weak_components(graph: LinkGraph) -> DataFrame:
    """Return each page's weakly connected `component` and its `component_size`."""
    labels, cross_links = _initial_contraction(graph)
    contracted = write_scratch(
        cross_links.select("src_label", "dst_label").toDF("src", "dst").distinct()
    )
    if contracted.count:
        labels = resolve_labels(
            [labels, label_connected_components(contracted.rows, contracted.count)]
        )
    return assign_group_ids(labels, "component").drop("label")


def _min_reachable_priorities(
    pages: DataFrame, links: DataFrame, size: int, pivot_page: int | None
) -> DataFrame:
    """Return the minimum priority among each page's ancestors and among its descendants."""
    ancestor = col("ancestor")
    descendant = col("descendant")
    own_or_forward = col("own") | col("forward")
    own_or_backward = col("own") | ~col("forward")
    aggregations = [
        F.min(when(own_or_forward, ancestor)).alias("ancestor"),
        F.min(when(own_or_backward, descendant)).alias("descendant"),
        own("ancestor").alias("old_ancestor"),
        own("descendant").alias("old_descendant"),
    ]
    changed = (ancestor < col("old_ancestor")) | (descendant < col("old_descendant"))
    priority = _hash_priority(pivot_page)
    initial_state = pages.withColumns(
        {"ancestor": priority, "descendant": priority, "active": lit(True)}
    )
    rule = PropagationRule(
        aggregations, [ancestor, descendant, changed.alias("active")]
    )
    return propagate(rule, initial_state, with_reverse_links(links), pages, 2 * size)


def _split_core_component(graph: LinkGraph) -> tuple[DataFrame, DataFrame]:
    """Return each `page` with an `in_core` flag, and the links not contained in the core.

    The core is the strong component of the most linked page and probably contains most links. A
    forward and a backward search, using one bit each, find it. A link is flagged `may_cycle` only
    if the same searches reach both of its endpoints.
    """
    forward_bit, backward_bit = 1, 2
    core_mask = forward_bit | backward_bit
    with graph.blocks(graph.links) as blocks:
        propagate_reachability(blocks, graph.most_linked, forward_bit, backward_bit)
        pages = blocks.table("marks int").rows
        links = blocks.links("marks", lambda src, dst: (src & dst) != core_mask).rows
    return (
        pages.select("page", (col("marks") == core_mask).alias("in_core")),
        links.select(
            "src", "dst", (col("src_marks") == col("dst_marks")).alias("may_cycle")
        ),
    )


def _label_strong_components(
    pages: DataFrame, pending_links: DataFrame, pivot_page: int | None
) -> DataFrame:
    """Return each page with a `label` that identifies its strongly connected component."""
    is_resolved = col("ancestor") == col("descendant")
    same_labels = (col("src_ancestor") == col("dst_ancestor")) & (
        col("src_descendant") == col("dst_descendant")
    )
    min_priority = lit(-(2**63)).alias("ancestor")
    resolved = [pages.filter("in_core").select("page", min_priority)]
    checkpointer = IterationCheckpointer()
    while True:
        remaining = checkpointer.save(pending_links.select("src", "dst"))
        candidates = write_scratch(
            _linked_pages(remaining.rows).filter("passable").select("page")
        )
        if not candidates.count:
            break
        links = join_endpoint_labels(remaining.rows, candidates.rows)
        priorities = _min_reachable_priorities(
            candidates.rows, links, remaining.count, pivot_page
        )
        resolved.append(priorities.filter(is_resolved).select("page", "ancestor"))
        pending_links = join_endpoint_labels(
            links, priorities.filter(~is_resolved)
        ).filter(same_labels)
    # A page trimmed before it was resolved forms a singleton component.
    label = coalesce("ancestor", _hash_priority(pivot_page)).alias("label")
    labelled = pages.join(
        reduce(DataFrame.union, resolved).hint("merge"), "page", "left"
    )
    return materialize(labelled.select("page", label))


def strong_components(graph: LinkGraph) -> DataFrame:
    """Return each page's strongly connected `component`, its size and its `is_closed` flag.

    If a page's minimum-priority ancestor is also its minimum-priority descendant, the two pages are
    in the same component. A link whose endpoints differ in either value cannot be on a cycle and is
    dropped, which partitions the remaining graph much like quicksort pivots.
    """
    pages, links = _split_core_component(graph)
    labels = _label_strong_components(
        pages, links.filter("may_cycle"), graph.most_linked
    )
    cross_links = join_endpoint_labels(links, labels).filter(
        col("src_label") != col("dst_label")
    )
    open_labels = cross_links.select(
        col("src_label").alias("label"), lit(True).alias("leaves")
    )
    components = assign_group_ids(labels, "component")
    pages = lookup_join(components, open_labels.distinct(), ["label"], "left")
    return pages.select(
        "page", "component", "component_size", col("leaves").isNull().alias("is_closed")
    )
