"""Link prediction: suggest the links that a page is likely to add.

A page tends to link to the same targets as its peers. It belongs to several peer groups (the
`circle` column): all pages, the pages of its site, and for each page it links to, the other pages
that link there. Each group ranks targets by the fraction of its members that link to them, and a
candidate link is scored by its highest rate in any group.

A source's best new links are therefore at the top of its groups' rankings. Each ranking is scanned
only while it can still improve the source's top N (the threshold algorithm of Fagin, Lotem and
Naor, 2003). This is equivalent to scoring every two-hop path, but avoids the cross product of a
hub's in-neighbors and targets.

Sources are partitioned into blocks together with their links. A ranking is shuffled once to each
block that needs it and scanned locally, so the candidate links are never shuffled.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, lit, xxhash64

from pageweave.functions.arrays import (
    combine_by,
    distinct,
    find,
    ranges,
    row_codes,
    runs,
)
from pageweave.graph.exchange import Columns, Exchange, Mailbox
from pageweave.graph.link_graph import LinkGraph
from pageweave.operators.joins import lookup_join, side_join
from pageweave.operators.links import explode_links
from pageweave.operators.ordering import number_rows
from pageweave.operators.ranking import check_top_size
from pageweave.operators.statistics import count_by_key
from pageweave.sources.scratch import materialize, write_scratch

# Added to the size of every peer group, so that a very small group cannot produce a high rate.
PRIOR_PSEUDOCOUNT = 10
# Initial scan depth of a ranking, and the factor by which the depth grows in each round.
FIRST_DEPTH, DEPTH_GROWTH = 2, 8
# Long rankings are joined in parts of this many entries to spread the work across tasks.
_ELEMENTS_PER_PART = 4096
# Approximate number of adjacency list or ranking entries that a task processes at once.
_ELEMENTS_PER_CHUNK = 1_000_000
# Number of received adjacency list entries that use as much memory as one of a block's own links.
_ELEMENTS_PER_LINK = 3


class HitCounts(NamedTuple):
    """Number of model suggestions and of baseline suggestions that appear in a later recrawl."""

    suggestions: int
    baseline: int


def _iter_range_chunks(range_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """Expand the ranges in chunks, yielding the range id and index of every element."""
    for first, count in zip(*runs(np.cumsum(lengths) // _ELEMENTS_PER_CHUNK)):
        chunk = slice(first, first + count)
        yield np.repeat(range_ids[chunk], lengths[chunk]), ranges(
            starts[chunk], lengths[chunk]
        )


class _AdjacencyLists:
    """Adjacency lists in CSR layout: each list's sorted targets are contiguous in `dst`."""

    def __init__(self, lengths: np.ndarray, dst: np.ndarray) -> None:
        self.starts = np.cumsum(lengths) - lengths
        self.lengths = lengths
        self.dst = dst
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        self.targets, self.target = np.unique(dst, return_inverse=True)
        self._keys = self.owner * len(self.targets) + self.target

    def places(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the offsets in `self.dst` of all entries of the given lists."""
        return ranges(self.starts[list_ids], self.lengths[list_ids])

    def find(
        self, list_ids: np.ndarray, dst: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up (list, target) pairs; return each match's input index and `self.dst` offset."""
        known_idx, target_idx = find(self.targets, dst)
        match_idx, offsets = find(
            self._keys, list_ids[known_idx] * len(self.targets) + target_idx
        )
        return known_idx[match_idx], offsets


class _SourceAdjacency(_AdjacencyLists):
    """Adjacency lists for each `page` in a block that has out-links or is in `extra_pages`."""

    def __init__(self, box: Mailbox, *extra_pages: np.ndarray) -> None:
        src, dst = box.read("links", 2)
        self.page = distinct(src, *extra_pages)
        order = np.argsort(row_codes(src, dst))
        ends = np.searchsorted(src[order], self.page, "right")
        super().__init__(np.diff(ends, prepend=0), dst[order])

    def numbers(self, pages: np.ndarray) -> np.ndarray:
        """Return the adjacency list ids of the given pages."""
        return np.searchsorted(self.page, pages)


class _TopNTargets:
    """Running top `n` unlinked targets for each source in a block. Empty slots have rate -1."""

    def __init__(self, sources: _SourceAdjacency, n: int) -> None:
        self._sources = sources
        self._n = n
        shape = (len(sources.page), max(n, 1))
        self._dst = np.zeros(shape, np.int64)
        self._rate = np.full(shape, -1.0)

    def _clears_bar(
        self, source: np.ndarray, dst: np.ndarray, rate: np.ndarray
    ) -> np.ndarray:
        threshold = self._rate[source, -1]
        return (rate > threshold) | (rate == threshold) & (dst > self._dst[source, -1])

    def offer(self, source: np.ndarray, dst: np.ndarray, rate: np.ndarray) -> None:
        """Merge candidates into each source's top `n`, skipping self-links and existing links."""
        keep = self._clears_bar(source, dst, rate) & (dst != self._sources.page[source])
        keep = np.delete(
            np.flatnonzero(keep), self._sources.find(source[keep], dst[keep])[0]
        )
        updated_sources = distinct(source[keep])
        rows, slots = np.nonzero(self._rate[updated_sources] >= 0)
        filled = updated_sources[rows], slots
        keys = np.concatenate([source[keep], filled[0]]), np.concatenate(
            [dst[keep], self._dst[filled]]
        )
        rates = np.concatenate([rate[keep], self._rate[filled]])
        source, dst, rate = combine_by(keys, rates, combine=np.maximum)
        order = np.argsort(row_codes(source, rate, ranges(0, runs(source)[1])))[::-1]
        slots = ranges(0, runs(source[order])[1])
        order = order[slots < self._n]
        slots = slots[slots < self._n]
        self._dst[source[order], slots] = dst[order]
        self._rate[source[order], slots] = rate[order]

    def read(self, source, starts, lengths, dst: np.ndarray, rate: np.ndarray) -> None:
        """Scan each source's ranking, a slice of `dst` and `rate`, while its top `n` can improve."""
        depth = 0
        next_depth = FIRST_DEPTH
        active = np.flatnonzero(lengths)
        while len(active):
            cursor = starts[active] + depth
            active = active[self._clears_bar(source[active], dst[cursor], rate[cursor])]
            sizes = np.minimum(lengths[active], next_depth) - depth
            for source_ids, offsets in _iter_range_chunks(
                source[active], starts[active] + depth, sizes
            ):
                self.offer(source_ids, dst[offsets], rate[offsets])
            active = active[lengths[active] > next_depth]
            depth = next_depth
            next_depth = next_depth * DEPTH_GROWTH

    def read_circles(self, box: Mailbox) -> None:
        """Scan the rankings sent by `_distribute_rankings` for the block's peer group members."""
        members, member_groups = box.read("members", 2)
        _, rank, group, dst, rate = box.read("rankings", 5)
        order = np.argsort(row_codes(group, rank))
        starts, ends = (
            np.searchsorted(group[order], member_groups, side)
            for side in ("left", "right")
        )
        self.read(
            self._sources.numbers(members),
            starts,
            ends - starts,
            dst[order],
            rate[order],
        )

    def columns(self) -> Columns:
        """Return the source, target and 1-based rank of every suggestion."""
        source, slots = np.nonzero(self._rate >= 0)
        return self._sources.page[source], self._dst[source, slots], slots + 1


def _distribute_rankings(
    exchange: Exchange, rates: DataFrame, n: int, links: RDD, members: RDD
) -> RDD:
    """Send each block its peer groups' rankings, truncated to the depth its members could scan.

    A member skips at most itself and its existing targets before it finds `n` new ones.
    """

    def compute_scan_depths(box: Mailbox) -> Columns:
        pages, groups = box.read("members", 2)
        sources = _SourceAdjacency(box, pages)
        depth = sources.lengths[sources.numbers(pages)] + n + 1
        groups, depth = combine_by([groups], depth, combine=np.maximum)
        return np.repeat(sources.page[:1], len(groups)), groups, depth

    schema = "asker bigint, circle bigint, depth bigint"
    requests = write_scratch(
        exchange.table(compute_scan_depths, schema, links, members),
        deepest=F.max("depth"),
    )
    ranked = number_rows(rates, [desc("rate"), desc("dst")], ["circle"], "place")
    truncated = materialize(
        ranked.filter(col("place") <= lit(requests.metrics["deepest"] or 0))
    )
    parts = requests.rows.withColumn(
        "part", expr(f"explode(sequence(0, depth div {_ELEMENTS_PER_PART}))")
    )
    keyed = truncated.withColumn("part", expr(f"place div {_ELEMENTS_PER_PART}"))
    responses = side_join(keyed, parts, ["circle", "part"]).filter(
        col("place") <= col("depth")
    )
    return exchange.deal(
        "rankings", responses.select("asker", "place", "circle", "dst", "rate")
    )


def _materialize_suggestions(
    exchange: Exchange, select_fn, *messages: RDD
) -> DataFrame:
    return materialize(
        exchange.table(select_fn, "src bigint, dst bigint, pos bigint", *messages)
    )


def _select_popular_targets(n: int, box: Mailbox) -> Columns:
    top_n = _TopNTargets(_SourceAdjacency(box, box.read("members", 2)[0]), n)
    top_n.read_circles(box)
    return top_n.columns()


def suggest_popular_links(graph: LinkGraph, n: int = 5) -> DataFrame:
    """Return the baseline: the `n` most linked other pages that each source does not link to."""
    check_top_size(n)
    n = min(n, graph.n_pages)
    global_group = lit(0).cast("bigint").alias("circle")
    exchange = Exchange(graph.links.sparkSession, graph.size + n * graph.n_pages)
    sources = graph.pages.filter(col("n_lines") > 0).select("page", global_group)
    messages = exchange.deal("links", graph.links), exchange.deal("members", sources)
    rates = graph.pages.select(global_group, "page", col("in_links").cast("double"))
    rankings = _distribute_rankings(
        exchange, rates.toDF("circle", "dst", "rate"), n, *messages
    )
    return _materialize_suggestions(
        exchange, partial(_select_popular_targets, n), rankings, *messages
    )


def _request_adjacency_lists(box: Mailbox) -> None:
    box.post("asked", distinct(box.read("links", 2)[1]))


def _send_adjacency_lists(box: Mailbox) -> None:
    sources = _SourceAdjacency(box, box.read("pages", 3)[0])
    for requester, (pages,) in box.letters("asked"):
        list_ids = sources.numbers(pages)
        box.send(
            "lists",
            requester,
            sources.lengths[list_ids],
            sources.dst[sources.places(list_ids)],
        )


def _received_list_indices(box: Mailbox, sources: _SourceAdjacency) -> np.ndarray:
    """Map each link in the block to the index of its target's received adjacency list."""
    return np.argsort(box.order(sources.targets))[sources.target]


def _count_cocitations(box: Mailbox) -> None:
    """For each link in the received lists, reply with the number of local sources citing both ends.

    Each intersection probes the longer list with the shorter one, so a link to a hub costs no more
    than the degree of its other endpoint (Chiba and Nishizeki, 1985).
    """
    sources = _SourceAdjacency(box)
    received = _AdjacencyLists(*box.read("lists", 2))
    src_list_ids = sources.owner
    dst_list_ids = _received_list_indices(box, sources)
    counts = np.zeros(len(received.dst), np.int64)
    is_shorter = sources.lengths[src_list_ids] < received.lengths[dst_list_ids]
    local = src_list_ids[is_shorter]
    remote = dst_list_ids[is_shorter]
    for list_ids, offsets in _iter_range_chunks(
        remote, sources.starts[local], sources.lengths[local]
    ):
        np.add.at(counts, received.find(list_ids, sources.dst[offsets])[1], 1)
    local = src_list_ids[~is_shorter]
    remote = dst_list_ids[~is_shorter]
    for list_ids, offsets in _iter_range_chunks(
        local, received.starts[remote], received.lengths[remote]
    ):
        np.add.at(counts, offsets[sources.find(list_ids, received.dst[offsets])[0]], 1)
    for sender, (_, dst) in box.letters("lists"):
        box.send("shared", sender, counts[: len(dst)])
        counts = counts[len(dst) :]


def _sum_cocitations(box: Mailbox) -> None:
    """Sum the partial co-citation counts and send each requester the totals and page degrees."""
    pages, in_pages, out_pages = box.read("pages", 3)
    sources = _SourceAdjacency(box, pages)
    order = np.argsort(pages)
    requests = {
        requester: sources.numbers(page_ids)
        for requester, (page_ids,) in box.letters("asked")
    }
    totals = np.zeros(len(sources.dst), np.int64)
    for requester, (counts,) in box.letters("shared"):
        totals[sources.places(requests[requester])] += counts
    for requester, list_ids in requests.items():
        rows = order[list_ids]
        box.send(
            "figures",
            requester,
            in_pages[rows],
            out_pages[rows],
            totals[sources.places(list_ids)],
        )


def _cocitation_rankings(box: Mailbox) -> Columns:
    """Rank each received list's targets by co-citation rate; return lengths, targets and rates.

    Counts are smoothed with one extra in-neighbor that picks a target uniformly at random, so every
    link has a nonzero rate.
    """
    lengths, dst = box.read("lists", 2)
    in_pages, out_pages, counts = box.read("figures", 3)
    list_ids = np.repeat(np.arange(len(lengths)), lengths)
    order = np.argsort(row_codes(list_ids, -counts, -ranges(0, lengths)))
    smoothed_counts = counts[order] + 1 / out_pages[list_ids]
    return (
        lengths,
        dst[order],
        smoothed_counts / (in_pages[list_ids] + PRIOR_PSEUDOCOUNT),
    )


def _site_link_rates(
    exchange: Exchange, members: DataFrame, *messages: RDD
) -> DataFrame:
    """Compute the `rate` at which the pages of each site (`circle`) link to each target."""

    def count_local_links(box: Mailbox) -> None:
        pages, groups = box.read("members", 2)
        sources = _SourceAdjacency(box, pages)
        list_ids = sources.numbers(pages)
        keys = (
            np.repeat(groups, sources.lengths[list_ids]),
            sources.dst[sources.places(list_ids)],
        )
        group, dst, counts = combine_by(keys, np.ones_like(keys[0]))
        box.post("listings", dst, group, counts)

    def sum_counts(box: Mailbox) -> Columns:
        *keys, counts = box.read("listings", 3)
        return combine_by(keys, counts)

    schema = "dst bigint, circle bigint, cnt bigint"
    link_counts = exchange.table(
        sum_counts, schema, exchange.step(count_local_links, *messages)
    )
    with_sizes = lookup_join(
        link_counts, count_by_key(members, "circle", name="size"), ["circle"]
    )
    rate = col("cnt") / (col("size") + PRIOR_PSEUDOCOUNT)
    return with_sizes.select("circle", "dst", rate.alias("rate"))


def _select_top_targets(n: int, n_pages: int, box: Mailbox) -> Columns:
    src, dst, in_links = box.read("popular", 3)
    sources = _SourceAdjacency(box, src, box.read("members", 2)[0])
    top_n = _TopNTargets(sources, n)
    top_n.offer(sources.numbers(src), dst, in_links / n_pages)
    top_n.read_circles(box)
    lengths, dst, rate = _cocitation_rankings(box)
    list_ids = _received_list_indices(box, sources)
    top_n.read(
        sources.owner,
        (np.cumsum(lengths) - lengths)[list_ids],
        lengths[list_ids],
        dst,
        rate,
    )
    return top_n.columns()


def _create_adjacency_exchange(graph: LinkGraph, n: int) -> Exchange:
    """Create an exchange with enough blocks to also hold the replicated adjacency lists.

    More blocks mean more replicas, so the block count is recomputed until it stops growing.
    """
    spark = graph.links.sparkSession
    size = graph.size + n * graph.n_pages // _ELEMENTS_PER_LINK
    exchange, n_blocks = Exchange(spark, size), 0
    while exchange.n_blocks > n_blocks:
        n_blocks = exchange.n_blocks
        replicated_entries = F.sum(least("in_pages", lit(n_blocks)) * col("out_pages"))
        n_entries = graph.pages.agg(replicated_entries).first()[0] or 0
        exchange = Exchange(spark, size + n_entries // _ELEMENTS_PER_LINK)
    return exchange


def suggest_links(
    graph: LinkGraph, sites: DataFrame, popular: DataFrame, n: int = 5
) -> DataFrame:
    """Return each source's `n` most likely new links, ranked by `pos`; ties go to the larger id.

    `sites` maps each source `page` to its `site`. `popular` is the output of
    `suggest_popular_links` and supplies the candidates from the peer group of all pages.
    """
    check_top_size(n)
    n = min(n, graph.n_pages)
    exchange = _create_adjacency_exchange(graph, n)
    links = exchange.deal("links", graph.links)
    pages = exchange.deal("pages", graph.pages.select("page", "in_pages", "out_pages"))
    requests = exchange.step(_request_adjacency_lists, links)
    adjacency = exchange.step(_send_adjacency_lists, links, pages, requests)
    partial_counts = exchange.step(_count_cocitations, links, adjacency)
    cocitations = exchange.step(
        _sum_cocitations, links, pages, requests, partial_counts
    )

    in_link_counts = graph.pages.select(col("page").alias("dst"), "in_links")
    target_counts = lookup_join(
        in_link_counts, popular.groupBy("dst").agg(F.max("pos").alias("pos")), ["dst"]
    )
    top_targets = write_scratch(
        target_counts, fewest=F.min("in_links"), last=F.max("pos")
    )
    popular_with_counts = side_join(popular, top_targets.rows.drop("pos"), ["dst"])
    seeds = exchange.deal(
        "popular", popular_with_counts.select("src", "dst", "in_links")
    )
    # With `n` popular targets per source, rates below the lowest of theirs can be pruned safely.
    min_rate = (
        top_targets.metrics["fewest"] / graph.n_pages
        if top_targets.metrics["last"] == n
        else 0
    )

    site_members = materialize(
        sites.dropna().select("page", xxhash64("site")).toDF("src", "circle")
    )
    members = exchange.deal("members", site_members, _sort_by_group)
    rates = _site_link_rates(exchange, site_members, links, members).filter(
        col("rate") >= min_rate
    )
    rankings = _distribute_rankings(exchange, materialize(rates), n, links, members)
    select_fn = partial(_select_top_targets, n, graph.n_pages)
    return _materialize_suggestions(
        exchange, select_fn, links, adjacency, cocitations, seeds, members, rankings
    )


def _sort_by_group(pages: np.ndarray, circles: np.ndarray) -> Columns:
    order = np.argsort(row_codes(circles, pages))
    return pages[order], circles[order]


def count_hits(
    suggestions: DataFrame, baseline: DataFrame, recrawled: DataFrame
) -> HitCounts:
    """Count the model and baseline suggestions found in the adjacency rows of later recrawls."""

    def count_block_hits(box: Mailbox) -> list[int]:
        predictions = [box.read(channel, 2) for channel in HitCounts._fields]
        actual = _SourceAdjacency(box, *(src for src, _ in predictions))
        return [
            len(actual.find(actual.numbers(src), dst)[0]) for src, dst in predictions
        ]

    actual_links = explode_links(recrawled)
    size = suggestions.count() + baseline.count() + actual_links.count()
    exchange = Exchange(actual_links.sparkSession, size)
    tables = zip(
        (*HitCounts._fields, "links"), (suggestions, baseline, actual_links.distinct())
    )
    messages = [
        exchange.deal(channel, df.select("src", "dst").dropna())
        for channel, df in tables
    ]
    return HitCounts(*map(sum, zip(*exchange.report(count_block_hits, *messages))))
