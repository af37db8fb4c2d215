"""Approximate aggregations using fixed-size sketches, merged before and after the shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from pageweave.operators.heavy_hitters import find_heavy_hitters
from pageweave.operators.joins import lookup_join
from pageweave.operators.leagues import filter_league_pages
from pageweave.operators.links import explode_page_mentions
from pageweave.operators.titled_pages import titles_with_in_links
from pageweave.operators.vocabulary import with_all_sites_rollup
from pageweave.operators.words import title_words
from pageweave.sources.scratch import materialize

# HyperLogLog with 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_BITS = 14
VOCABULARY_SKETCH_SCHEMA = "site string, n_tokens bigint, sketch binary"


def vocabulary_sketches(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each site's exact token count and a HyperLogLog `sketch` of its distinct words."""
    return (
        title_words(titles.select("site", "line"), stop_words)
        .groupBy("site")
        .agg(
            count("*").alias("n_tokens"),
            hll_sketch_agg("word", HLL_BITS).alias("sketch"),
        )
    )


def merge_vocabulary_sketches(
    sketches: DataFrame, group_cols: Sequence[str] = ("site",)
) -> DataFrame:
    """Merge sketches and token counts per group, as if its titles were sketched in one pass."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("n_tokens").alias("n_tokens"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_vocabulary(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct word count per site and across all sites."""
    merged = merge_vocabulary_sketches(
        with_all_sites_rollup(sketches), ["all_sites", "site"]
    )
    return merged.withColumn("approx_words", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def frequent_words(
    titles: DataFrame, stop_words: DataFrame, support: float = 0.002
) -> DataFrame:
    """Return all words with relative frequency of at least `support`, and none below half of it.

    With 16 / `support` counters the sketch error is less than `support` / 4, so the threshold can
    be set midway between the two bounds.
    """
    words = title_words(titles.select("line"), stop_words)
    candidates = find_heavy_hitters(
        words, col("word"), math.ceil(2 / support), math.ceil(16 / support)
    )
    frequent = candidates.filter(col("count") >= 0.75 * support * col("total"))
    return frequent.toDF("word", "approx_cnt", "n_tokens")


def league_audience(adjacency: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return each league's member count and approximate count of distinct pages linking to it.

    Source pages are sketched once per member and merged per league, which avoids duplicating the
    member's links for every league it belongs to.
    """
    rosters = materialize(rosters)
    mentions = explode_page_mentions(adjacency, col("page").alias("src"))
    source_page = when(col("w") == 1, col("src"))
    sketches = (
        filter_league_pages(mentions, rosters.select("page").distinct())
        .groupBy("page")
        .agg(hll_sketch_agg(source_page, HLL_BITS).alias("sketch"))
    )
    approx_sources = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        lookup_join(rosters, sketches, ["page"])
        .groupBy("league_id")
        .agg(count("*").alias("n_members"), approx_sources.alias("approx_sources"))
    )


def in_degree_quantiles(
    titles: DataFrame,
    adjacency: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate in-degree percentiles per site, with relative rank error at most 1 / `accuracy`."""
    quantiles = percentile_approx("cnt", [pct / 100 for pct in percentiles], accuracy)
    labels = lit(list(percentiles)).cast("array<bigint>")
    return (
        titles_with_in_links(titles, adjacency, "site")
        .groupBy("site")
        .agg(
            count("*").alias("n_pages"),
            map_from_arrays(labels, quantiles).alias("found"),
        )
        .select("site", "n_pages", explode("found").alias("pct", "approx_cnt"))
        .select("site", "pct", "n_pages", "approx_cnt")
    )
