"""Operators on leagues: sets of pages that are ranked against each other.

A league is a table of distinct `page` ids, and rosters are distinct (`league_id`, `page`) pairs.
Only ids that exist as pages in the graph count as members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from pageweave.operators.joins import (
    aggregate_matching_keys,
    lookup_join,
    many_to_many_join,
    side_join,
)
from pageweave.operators.links import (
    repartition_by_source,
    explode_links,
    join_endpoint_labels,
    explode_page_mentions,
    sum_weights,
)
from pageweave.operators.ranking import (
    competition_rank,
    competition_rank_as_written,
    top_n_per_group,
)
from pageweave.operators.statistics import count_by_key
from pageweave.sources.line_formats import parse_league_lines
from pageweave.sources.scratch import materialize
from pageweave.sources.sizing import scaled_shuffle_partitions


def filter_league_pages(df: DataFrame, league: DataFrame) -> DataFrame:
    """Return the rows whose `page` is in the league."""
    return side_join(df, league, ["page"], "left_semi")


def member_in_links(adjacency: DataFrame, league: DataFrame) -> DataFrame:
    """Return each member's in-link count (`cnt`) across the whole graph."""
    return aggregate_matching_keys(
        explode_page_mentions(adjacency), league, "page", F.sum("w").alias("cnt")
    )


def rank_league(members: DataFrame, *, as_written: bool = False) -> DataFrame:
    """Return `page`, `cnt` and `league_rank`, the number of members with strictly fewer in-links.

    Set `as_written` to reproduce the ranks in legacy league files; see
    `competition_rank_as_written`.
    """
    ranked = (
        competition_rank_as_written(members)
        if as_written
        else competition_rank(members)
    )
    return ranked.select("page", "cnt", "league_rank")


def _with_in_links(
    rosters: DataFrame, adjacency: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `cnt` to materialized roster rows. Popular pages are in many leagues, so are hot keys."""
    counts = member_in_links(adjacency, rosters.select("page").distinct())
    return lookup_join(rosters, counts, ["page"], how)


def rank_all_leagues(adjacency: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return every league's members with their in-link count and rank within the league."""
    ranked = competition_rank(
        _with_in_links(materialize(rosters), adjacency), ["league_id"]
    )
    return ranked.select("league_id", "page", "cnt", "league_rank")


def audit_rosters(adjacency: DataFrame, roster_lines: DataFrame) -> DataFrame:
    """Count each league's lines by category: malformed, duplicate, not in the graph, or member."""
    line_counts = count_by_key(
        parse_league_lines(roster_lines), "league_id", "page", name="lines"
    )
    n_lines = col("lines")
    is_valid_id = col("page").isNotNull()
    return (
        _with_in_links(materialize(line_counts), adjacency, "left")
        .groupBy("league_id")
        .agg(
            F.sum(n_lines).alias("n_lines"),
            F.sum(when(is_valid_id, 0).otherwise(n_lines)).alias("n_malformed"),
            F.sum(when(is_valid_id, n_lines - 1).otherwise(0)).alias("n_repeated"),
            count_if(is_valid_id & col("cnt").isNull()).alias("n_absent"),
            count("cnt").alias("n_members"),
            count_distinct("cnt").alias("levels"),
        )
    )


def _count_internal_links(edges: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return `inside_cnt` per league and page. Only valid for members; non-members may also appear.

    Each link is joined to the leagues of whichever endpoint belongs to fewer of them. This avoids
    multiplying a popular page's many in-links by the many leagues that list it.
    """
    labeled_edges = join_endpoint_labels(
        edges, materialize(count_by_key(rosters, "page", name="leagues"))
    )
    join_on_source = col("src_leagues") <= col("dst_leagues")
    join_key = when(join_on_source, col("src")).otherwise(col("dst")).alias("page")
    keyed_edges = materialize(labeled_edges.select("src", "dst", "cnt", join_key))

    candidate_edges = many_to_many_join(keyed_edges, rosters, ["page"])
    source_members = rosters.select("league_id", col("page").alias("src"))
    internal_edges = side_join(
        candidate_edges, source_members, ["league_id", "src"], "left_semi"
    )
    return internal_edges.groupBy("league_id", col("dst").alias("page")).agg(
        F.sum("cnt").alias("inside_cnt")
    )


def rank_by_internal_links(adjacency: DataFrame, rosters: DataFrame) -> DataFrame:
    """Count each member's in-links from inside and outside its league; rank by the inside count."""
    rosters = materialize(rosters)
    mentions = filter_league_pages(
        explode_page_mentions(adjacency, col("page").alias("src")),
        rosters.select("page").distinct(),
    )
    in_link_weights = materialize(
        mentions.groupBy("src", "page").agg(F.sum("w").alias("w"))
    )
    members = lookup_join(rosters, sum_weights(in_link_weights), ["page"])
    edges = in_link_weights.filter(col("w") > 0).toDF("src", "dst", "cnt")

    inside_count = coalesce("inside_cnt", lit(0))
    link_counts = members.join(
        _count_internal_links(edges, rosters), ["league_id", "page"], "left"
    ).select(
        "league_id",
        "page",
        inside_count.alias("inside_cnt"),
        (col("cnt") - inside_count).alias("outside_cnt"),
    )
    return competition_rank(link_counts, ["league_id"], "inside_cnt").drop(
        "count_level"
    )


def related_pages(adjacency: DataFrame, league: DataFrame, n: int = 10) -> DataFrame:
    """Return, for each member, the `n` pages co-cited with it by the most distinct sources.

    Each link is joined only to the members its source links to, which avoids a full self-join of
    the source's links.
    """
    with scaled_shuffle_partitions(adjacency):
        links = materialize(explode_links(repartition_by_source(adjacency)).distinct())
        citations = filter_league_pages(links.toDF("src", "page"), league)
        page_pairs = lookup_join(links.toDF("src", "related_page"), citations, ["src"])
        co_citations = page_pairs.filter(col("page") != col("related_page"))
        counts = count_by_key(co_citations, "page", "related_page", name="n_sources")
        return materialize(
            top_n_per_group(counts, n, ["page"], ["n_sources", "related_page"])
        )
