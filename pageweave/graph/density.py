"""Graph density metrics: triangle counts and k-core decomposition. Link direction is ignored."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from pageweave.functions.integers import integer_divide
from pageweave.graph.blocks import (
    BOTH,
    STEPS_PER_CHECKPOINT,
    Block,
    BlockPipeline,
    count_neighbours,
    in_blocks,
    pack_sparse,
    unpack_sparse,
)
from pageweave.graph.link_graph import LinkGraph
from pageweave.graph.messages import IterationCheckpointer
from pageweave.operators.joins import salted_join
from pageweave.operators.links import join_endpoint_labels
from pageweave.operators.statistics import count_by_key
from pageweave.sources.scratch import materialize, write_scratch


def count_page_triangles(graph: LinkGraph) -> DataFrame:
    """Return each page's `n_neighbours`, `triangles` and `clustering` coefficient.

    Adjacency lists include only higher-degree neighbours. With E links, no list is longer than
    sqrt(2E), and the most linked pages have the shortest lists (Suri and Vassilvitskii, 2011).
    """
    src_is_lower = struct(col("src_degree").alias("d"), col("src").alias("p")) < struct(
        col("dst_degree").alias("d"), col("dst").alias("p")
    )
    # Join degrees once per pair, then orient each link towards its higher-degree endpoint.
    src, dst = col("src"), col("dst")
    links = join_endpoint_labels(
        graph.neighbours.filter(src < dst), graph.degrees
    ).select(
        when(src_is_lower, src).otherwise(dst).alias("src"),
        when(src_is_lower, dst).otherwise(src).alias("dst"),
    )
    adjacency = materialize(
        links.groupBy("src").agg(collect_list("dst").alias("above_src"))
    )

    candidate_links = adjacency.filter(F.size("above_src") > 1).withColumn(
        "dst", explode("above_src")
    )
    triangle_pages = (
        salted_join(candidate_links, adjacency.toDF("dst", "above_dst"), ["dst"])
        .select(
            "src",
            "dst",
            explode(array_intersect("above_src", "above_dst")).alias("top"),
        )
        .select(explode(array("src", "dst", "top")).alias("page"))
    )
    degree = col("degree")
    triangles = coalesce("cnt", lit(0))
    clustering = when(
        degree > 1, 2.0 * triangles / (degree * (degree - 1.0))
    ).otherwise(0.0)
    return graph.degrees.join(
        count_by_key(triangle_pages, "page"), "page", "left"
    ).select(
        "page",
        degree.alias("n_neighbours"),
        triangles.alias("triangles"),
        clustering.alias("clustering"),
    )


def _peel_k_cores(blocks: BlockPipeline, tests: int) -> DataFrame:
    """Run k-core peeling at all thresholds `low + j * stride`, for j from 1 to `tests`, at once.

    A page's `level` is the number of thresholds it passes. Its slack at a threshold is how many
    more neighbours it can lose before removal; `spare` is the slack at its own level, or null at
    level 0. Between checkpoints, only the counts of neighbours `lost` since the last checkpoint are
    carried over, and these quickly become sparse.
    """

    def init_slack(block: Block) -> None:
        thresholds = block["low"] + np.arange(1, tests + 1)[:, None] * block["stride"]
        slack = np.maximum(block["support"] - thresholds, -1)
        dtype = np.min_scalar_type(-int(block["support"].max()) - 2)
        block.update(slack=slack.astype(dtype), leaving=slack < 0, lost={})

    def send_removals(block: Block) -> None:
        for threshold_idx, removed in enumerate(block["leaving"]):
            if removed.any():
                block.send(threshold_idx, removed.astype(np.int32), BOTH)

    def receive_removals(block: Block) -> None:
        block["leaving"], lost = np.zeros(block["slack"].shape, bool), block["lost"]
        for threshold_idx in block.subjects():
            slack = block["slack"][threshold_idx]
            before = (
                unpack_sparse(lost[threshold_idx], block.zeros(slack.dtype))
                if threshold_idx in lost
                else 0
            )
            after = np.minimum(
                before + block.receive(threshold_idx, np.int64), slack + 1
            )
            block["leaving"][threshold_idx] = (before <= slack) & (after > slack)
            lost[threshold_idx] = pack_sparse(after.astype(slack.dtype))

    def update_slack(block: Block) -> None:
        for threshold_idx in list(block["lost"]):
            slack = block["slack"][threshold_idx]
            slack -= unpack_sparse(
                block["lost"].pop(threshold_idx), block.zeros(slack.dtype)
            )

    def compute_levels(block: Block) -> None:
        level = block["level"] = np.sum(block["slack"] >= 0, axis=0)
        block["spare"] = block["slack"][level - 1, np.arange(len(level))]

    blocks.then(init_slack)
    blocks.save("slack", "leaving", "lost")
    has_removals = [True]
    while any(has_removals):
        for _ in range(STEPS_PER_CHECKPOINT):
            blocks.step(send_removals, receive_removals, "lost")
        blocks.then(update_slack)
        has_removals = blocks.save(
            "slack", "leaving", "lost", report=lambda block: block["leaving"].any()
        )
    blocks.then(compute_levels)
    result = blocks.table(
        "low bigint, stride bigint, unbounded boolean, level bigint, spare bigint"
    )
    return result.rows.withColumn("spare", when(col("level") > 0, col("spare")))


def _refine_coreness_ranges(levels: DataFrame, tests: int) -> DataFrame:
    """Narrow each page's range to the subrange given by its level; stride 0 means exact.

    If a page passed every threshold of an unbounded range, its stride is increased instead.
    """
    low = col("low") + col("level") * col("stride")
    unbounded = col("unbounded") & (col("level") == tests)
    wider = col("stride") * (tests + 1)
    finer = integer_divide(col("stride"), lit(tests + 1))
    return levels.select(
        "page",
        coalesce(low + col("spare"), "support").alias("support"),
        low.alias("low"),
        when(unbounded, wider).otherwise(finer).alias("stride"),
        unbounded.alias("unbounded"),
    )


def core_numbers(graph: LinkGraph, tests: int = 11) -> DataFrame:
    """Return each page's `core_number`: the largest k for which the page is in the k-core.

    Each page tracks a range containing its core number, and each pass evaluates `tests` thresholds
    per range, so the number of passes is logarithmic in the maximum core number. Later passes need
    only the links within a range, since a neighbour in a higher range always counts as `support`.
    The state is a few counters per page, and messages to high-degree pages are summed before the
    shuffle.
    """
    if tests < 1:
        raise ValueError("tests must be positive")
    initial_range = {
        "low": lit(0),
        "stride": lit(1).cast("bigint"),
        "unbounded": lit(True),
    }
    pages = graph.pages.select("page").withColumns(initial_range)
    links, size = graph.pairs, graph.size
    is_exact = col("stride") == 0
    resolved = []
    checkpointer = IterationCheckpointer()
    while True:
        with in_blocks(links, pages, size, graph.hubs) as blocks:
            if resolved:
                levels = _peel_k_cores(blocks, tests).join(
                    pages.select("page", "support"), "page"
                )
            else:
                count_neighbours(blocks, "support")
                # Only isolated pages fail the first threshold.
                levels = _peel_k_cores(blocks, tests).withColumn("support", lit(0))
        ranges = write_scratch(
            _refine_coreness_ranges(levels, tests), pending=count_if(~is_exact)
        )
        resolved.append(
            ranges.rows.filter(is_exact).select("page", col("low").alias("core_number"))
        )
        if not ranges.metrics["pending"]:
            return reduce(DataFrame.union, resolved)
        pages = ranges.rows.filter(~is_exact)
        labelled_links = join_endpoint_labels(links, pages.select("page", "low"))
        same_range_links = labelled_links.filter(col("src_low") == col("dst_low"))
        checkpoint = checkpointer.save(same_range_links.select("src", "dst"))
        links, size = checkpoint.rows, checkpoint.count
