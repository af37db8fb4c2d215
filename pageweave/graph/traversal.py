"""Breadth-first searches of any depth."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    col,
    explode,
    hll_sketch_estimate,
    lit,
    sequence,
    when,
)

from pageweave.graph.blocks import (
    AGAINST,
    ALONG,
    STEPS_PER_CHECKPOINT,
    Block,
    BlockPipeline,
)
from pageweave.graph.link_graph import LinkGraph
from pageweave.graph.messages import own
from pageweave.graph.parcels import compute_reach_sketches
from pageweave.graph.propagation import PropagationRule, propagate
from pageweave.operators.joins import side_join
from pageweave.operators.leagues import filter_league_pages
from pageweave.operators.ordering import number_rows
from pageweave.sources.scratch import materialize, write_scratch
from pageweave.sources.sizing import scaled_shuffle_partitions

SEARCHES_PER_MASK = 64
# Bit flags for how a page is connected to the root page.
_ATTACHED, _DOWNSTREAM, _UPSTREAM = 1, 2, 4


def _most_linked_page(graph: LinkGraph) -> DataFrame:
    root = graph.pages.filter(col("page") == lit(graph.most_linked))
    return root.select("page", lit(True).alias("active"))


def click_depth(graph: LinkGraph) -> DataFrame:
    """Return each page's BFS `depth` from the most linked page and its predecessor, `via_page`."""
    is_new = col("known").isNull()
    from_neighbor = ~col("own")
    aggregations = [
        own("depth").alias("known"),
        own("via_page").alias("known_via"),
        F.min(when(from_neighbor, col("depth") + 1)).alias("offered"),
        F.min(when(from_neighbor, col("src"))).alias("offered_via"),
    ]
    updates = [
        coalesce("known", "offered").alias("depth"),
        when(is_new, col("offered_via")).otherwise(col("known_via")).alias("via_page"),
        is_new.alias("active"),
    ]
    initial_state = _most_linked_page(graph).withColumns(
        {"depth": lit(0).cast("bigint"), "via_page": lit(None).cast("bigint")}
    )
    reached = propagate(
        PropagationRule(aggregations, updates),
        initial_state,
        graph.links,
        graph.pages,
        graph.size,
    )
    return graph.pages.select("page").join(reached, "page", "left")


def propagate_reachability(
    blocks: BlockPipeline, root: int | None, forward_mask: int, backward_mask: int
) -> None:
    """Save each page's `marks`, a bitmask of the searches from `root` that reach it.

    Searches in `forward_mask` follow out-links, and those in `backward_mask` follow in-links.
    """

    def initialize(block: Block) -> None:
        block["marks"] = block["fresh"] = (block["page"] == root) * np.uint8(
            forward_mask | backward_mask
        )

    def send_messages(block: Block) -> None:
        for direction, mask in (ALONG, forward_mask), (AGAINST, backward_mask):
            block.send("marks", block["fresh"] & mask, direction, np.bitwise_or)

    def receive_messages(block: Block) -> None:
        block["fresh"] = (
            block.receive("marks", np.uint8, np.bitwise_or) & ~block["marks"]
        )
        block["marks"] = block["marks"] | block["fresh"]

    blocks.then(initialize)
    active_flags = [True]
    while any(active_flags):
        for _ in range(STEPS_PER_CHECKPOINT):
            blocks.step(send_messages, receive_messages, "marks")
        active_flags = blocks.save(
            "marks", "fresh", report=lambda block: block["fresh"].any()
        )


def bow_tie_regions(graph: LinkGraph) -> DataFrame:
    """Return each page's `region` around the most linked page: core, in, out, attached or apart.

    The forward, backward and undirected searches run together.
    """
    all_flags = _ATTACHED | _DOWNSTREAM | _UPSTREAM
    with graph.blocks(graph.links) as blocks:
        propagate_reachability(
            blocks, graph.most_linked, _ATTACHED | _DOWNSTREAM, _ATTACHED | _UPSTREAM
        )
        reached = blocks.table("marks int").rows
        flags = col("marks")
    region = (
        when(flags == all_flags, "core")
        .when(flags == _ATTACHED | _UPSTREAM, "in")
        .when(flags == _ATTACHED | _DOWNSTREAM, "out")
        .when(flags == _ATTACHED, "attached")
        .otherwise("apart")
    )
    return reached.select("page", region.alias("region"))


def orphan_cascade(graph: LinkGraph) -> DataFrame:
    """Return the pages removed by repeatedly deleting orphans, with the iteration as `wave`."""
    aggregations = [
        F.sum(when(col("own"), col("sources")).otherwise(-1)).alias("sources"),
        own("wave").alias("known"),
        (F.max("wave") + 1).alias("next_wave"),
    ]
    is_new_orphan = col("known").isNull() & (col("sources") == 0)
    removal_iteration = when(is_new_orphan, col("next_wave")).otherwise(col("known"))
    updates = [
        col("sources"),
        removal_iteration.alias("wave"),
        is_new_orphan.alias("active"),
    ]

    # A self-link counts toward `sources` but carries no message, so its page is never removed.
    is_orphan = col("in_pages") == 0
    initial_state = graph.pages.select(
        "page",
        col("in_pages").alias("sources"),
        when(is_orphan, 1).cast("bigint").alias("wave"),
        is_orphan.alias("active"),
    )
    final_state = propagate(
        PropagationRule(aggregations, updates),
        initial_state,
        graph.links,
        graph.pages,
        graph.size,
    )
    return final_state.filter(col("wave").isNotNull()).select("page", "wave")


def _multi_source_bfs(graph: LinkGraph, members: DataFrame, n_masks: int) -> DataFrame:
    """Return, per member `page` and `mask`, the `bits` of searches that first reach it at `hops`."""

    def record_visits(block: Block) -> None:
        bits = block["fresh"][:, block["members"]].view(np.int64)
        mask_idx, member_idx = np.nonzero(bits)
        page = block["page"][block["members"][member_idx]]
        hops = np.full(len(mask_idx), block["hops"])
        block["history"].append((page, mask_idx, bits[mask_idx, member_idx], hops))

    def initialize(block: Block) -> None:
        member_positions = np.flatnonzero(block["is_member"])
        mask_idx, bit_idx = np.divmod(
            block["search"][member_positions], SEARCHES_PER_MASK
        )
        visited = np.zeros((n_masks, len(block["page"])), np.uint64)
        visited[mask_idx, member_positions] = np.uint64(1) << bit_idx.astype(np.uint64)
        block.update(
            members=member_positions, seen=visited, fresh=visited, hops=0, history=[]
        )
        record_visits(block)

    def send_messages(block: Block) -> None:
        for mask_idx, frontier in enumerate(block["fresh"]):
            block.send(mask_idx, frontier, ALONG, np.bitwise_or)

    def receive_messages(block: Block) -> None:
        received = [
            block.receive(mask_idx, np.uint64, np.bitwise_or)
            for mask_idx in range(n_masks)
        ]
        frontier = np.stack(received) & ~block["seen"]
        block.update(
            fresh=frontier, seen=block["seen"] | frontier, hops=block["hops"] + 1
        )
        if frontier[:, block["members"]].any():
            record_visits(block)

    state_keys = ["members", "seen", "hops", "history"]
    active_flags = [True]
    with graph.blocks(graph.links, width=n_masks) as blocks:
        blocks.load(members.withColumn("is_member", lit(True)))
        blocks.then(initialize)
        while any(active_flags):
            for _ in range(STEPS_PER_CHECKPOINT):
                blocks.step(send_messages, receive_messages, *state_keys)
            active_flags = blocks.save(
                *state_keys, "fresh", report=lambda block: block["fresh"].any()
            )
        return blocks.rows(
            lambda block: [np.concatenate(column) for column in zip(*block["history"])],
            "page bigint, mask bigint, bits bigint, hops bigint",
        ).rows


def league_distances(graph: LinkGraph, league: DataFrame) -> DataFrame:
    """Return the shortest-path `hops` from each member to every other, or null if unreachable.

    Each member's search uses one bit, so 64 searches cost as much as one (Then et al., 2014).
    """
    numbered = number_rows(
        filter_league_pages(graph.pages.select("page"), league), ["page"]
    )
    members = write_scratch(numbered.select("page", (col("pos") - 1).alias("search")))
    max_search_id = max(members.count - 1, 0)

    distances = (
        _multi_source_bfs(graph, members.rows, max_search_id // SEARCHES_PER_MASK + 1)
        .withColumn("bit", explode(sequence(lit(0), lit(SEARCHES_PER_MASK - 1))))
        .filter(bit_get("bits", "bit") == 1)
        .select(
            "page",
            (col("mask") * SEARCHES_PER_MASK + col("bit")).alias("search"),
            "hops",
        )
    )
    all_pairs = members.rows.withColumn(
        "search", explode(sequence(lit(0), lit(max_search_id)))
    )
    pair_distances = all_pairs.join(distances, ["page", "search"], "left")
    return (
        side_join(pair_distances, members.rows.toDF("from_page", "search"), ["search"])
        .filter(col("from_page") != col("page"))
        .select("from_page", col("page").alias("to_page"), "hops")
    )


def approx_page_reach(
    graph: LinkGraph, clicks: int = 3, sketch_bits: int = 9
) -> DataFrame:
    """Estimate how many pages can reach each page within `clicks` hops, including itself.

    Every page merges the HyperLogLog sketches of its in-neighbors once per hop (Boldi, Rosa and
    Vigna, 2011). With 9 bits a sketch takes about 500 bytes and has a standard error of 4.6%.
    """
    endpoints = graph.links_and_loops.select(explode(array("src", "dst")).alias("page"))
    with scaled_shuffle_partitions(endpoints):
        pages = materialize(endpoints.distinct())
    estimate = hll_sketch_estimate("sketch").alias("approx_reach")
    return compute_reach_sketches(
        graph.links, pages, graph.size, clicks, sketch_bits, estimate
    )
