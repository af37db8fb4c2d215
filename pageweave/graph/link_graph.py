"""The link graph, parsed once and materialized for algorithms that read it repeatedly."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from pageweave.graph.blocks import BlockPipeline, in_blocks
from pageweave.operators.links import count_edges_and_lines, page_profile
from pageweave.sources.scratch import ScratchTable, materialize, write_scratch
from pageweave.sources.sizing import estimate_partitions

# A source with a higher out-degree than this would skew the block that stores its links.
HUB_DEGREE_THRESHOLD = 500_000


class LinkGraph:
    """A graph built from an adjacency table. Derived views are computed lazily."""

    def __init__(self, adjacency: DataFrame) -> None:
        self._tally = write_scratch(count_edges_and_lines(adjacency))

    @property
    def size(self) -> int:
        """The total number of sources and edges."""
        return self._tally.count

    @property
    def edges(self) -> DataFrame:
        """The edges as `src`, `dst` and occurrence count `cnt`, including self-loops."""
        return self._tally.rows.filter(col("dst").isNotNull())

    @property
    def links(self) -> DataFrame:
        """The distinct links as `src` and `dst`, excluding self-loops."""
        return self.edges.filter(col("src") != col("dst")).select("src", "dst")

    @property
    def links_and_loops(self) -> DataFrame:
        """The `links` plus one or two self-loops per source, so that every page is an endpoint."""
        return self._tally.rows.select("src", coalesce("dst", "src").alias("dst"))

    @cached_property
    def _profile(self) -> ScratchTable:
        most_linked = max_by("page", struct("in_links", "page"))
        return write_scratch(page_profile(self._tally.rows), most_linked=most_linked)

    @property
    def pages(self) -> DataFrame:
        """Every source and target page, with the statistics from `page_profile`."""
        return self._profile.rows

    @property
    def n_pages(self) -> int:
        """The number of pages."""
        return self._profile.count

    @property
    def most_linked(self) -> int | None:
        """The page with the most in-links, ties broken by larger id; None if the graph is empty."""
        return self._profile.metrics["most_linked"]

    @cached_property
    def hubs(self) -> list[int]:
        """The few sources whose out-degree exceeds `HUB_DEGREE_THRESHOLD`."""
        hubs = self.pages.filter(col("out_pages") > HUB_DEGREE_THRESHOLD).select("page")
        return [page for (page,) in hubs.collect()]

    def blocks(
        self, links: DataFrame, *page_columns: str, width: int = 1
    ) -> AbstractContextManager[BlockPipeline]:
        """Open a block pipeline over `links` and all pages, including the given `page_columns`."""
        return in_blocks(
            links, self.pages.select("page", *page_columns), self.size, self.hubs, width
        )

    @cached_property
    def _pairs(self) -> DataFrame:
        """One row per unordered pair of linked pages, plus a self-loop for every source."""
        rows = self._tally.rows.select("src", "dst")
        src = col("src")
        low = least("src", "dst")
        high = greatest("src", "dst")
        pairs = (
            rows.repartition(estimate_partitions(rows), low, high)
            .groupBy(low.alias("low"), high.alias("high"))
            .agg(F.max(src).alias("src"))
        )
        dst = when(src == col("low"), col("high")).otherwise(col("low"))
        return materialize(pairs.select(src, dst.alias("dst")))

    @property
    def pairs(self) -> DataFrame:
        """One row per pair of distinct linked pages, in a direction that occurs in the input."""
        return self._pairs.filter(col("src") != col("dst"))

    @property
    def neighbours(self) -> DataFrame:
        """Every pair of distinct linked pages, once in each direction."""
        return with_reverse_links(self.pairs).drop("forward")

    @cached_property
    def degrees(self) -> DataFrame:
        """Every `page` with its number of neighbours, `degree`."""
        degree = count_if(col("src") != col("dst"))
        return materialize(
            with_reverse_links(self._pairs)
            .groupBy("src")
            .agg(degree)
            .toDF("page", "degree")
        )


def with_reverse_links(links: DataFrame) -> DataFrame:
    """Return each link twice: unchanged with `forward` true, and reversed with `forward` false."""
    forward = col("forward")
    src = col("src")
    dst = col("dst")
    endpoints = {
        "src": when(forward, src).otherwise(dst),
        "dst": when(forward, dst).otherwise(src),
    }
    return links.withColumn("forward", explode(lit([True, False]))).withColumns(
        endpoints
    )
