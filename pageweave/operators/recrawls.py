"""Recrawl processing: a page's latest fetched line replaces all of its lines in the dump.

A fetch table has the columns `page`, `links`, `fetched_at` and `fetch_id`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    flatten,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from pageweave.functions.link_fields import first_parse_error
from pageweave.operators.joins import aggregate_matching_keys, lookup_join, side_join
from pageweave.operators.links import explode_links, explode_page_mentions
from pageweave.operators.ranking import competition_rank
from pageweave.sources.line_formats import parse_link_lines, valid_link_lines
from pageweave.sources.scratch import materialize

FETCH_SCHEMA = "page bigint, links array<bigint>, fetched_at timestamp, fetch_id bigint"


def _recency_key() -> Column:
    return struct("fetched_at", "fetch_id")


def valid_fetches(recrawl_lines: DataFrame) -> DataFrame:
    """Return the fetches that have a valid link line and a non-null timestamp."""
    timestamped = recrawl_lines.filter(col("fetched_at").isNotNull())
    return valid_link_lines(timestamped).select(
        "page", "links", "fetched_at", "fetch_id"
    )


def rejected_fetches(recrawl_lines: DataFrame) -> DataFrame:
    """Return the input rows that are malformed or lack a timestamp, with a rejection `reason`."""
    is_malformed = col("page").isNull()
    reason = when(is_malformed, first_parse_error(col("line"))["reason"]).otherwise(
        "undated"
    )
    rejected = parse_link_lines(recrawl_lines).filter(
        is_malformed | col("fetched_at").isNull()
    )
    return rejected.select(*recrawl_lines.columns, reason.alias("reason"))


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return each page's latest fetch by `fetched_at`, breaking ties by highest `fetch_id`."""
    fetch = struct("links", "fetched_at", "fetch_id")
    latest = fetches.groupBy("page").agg(max_by(fetch, _recency_key()).alias("fetch"))
    return latest.select("page", "fetch.*")


def newer_fetches(fetches: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each page's latest fetch if newer than `existing`, which has at most one row per page."""
    existing_recency = existing.filter(col("fetched_at").isNotNull()).select(
        "page", _recency_key().alias("known")
    )
    joined = latest_fetches(fetches).join(existing_recency, "page", "left")
    return joined.filter(col("known").isNull() | (_recency_key() > col("known"))).drop(
        "known"
    )


def link_lists(adjacency: DataFrame) -> DataFrame:
    """Return one row per source, concatenating the targets of its lines in `line_id` order.

    Lines without targets are not collected, so a page needs no more memory than its result row.
    """
    line = when(size("links") > 0, struct("line_id", "links"))
    lines = sort_array(collect_list(line))
    return adjacency.groupBy("page").agg(flatten(lines["links"]).alias("links"))


def lines_before_and_after(adjacency: DataFrame, fetches: DataFrame) -> DataFrame:
    """Union dump lines and latest fetches, flagging membership in the `before` and `after` graphs."""
    latest = materialize(latest_fetches(fetches))
    dump = side_join(
        adjacency, latest.select("page", "fetch_id"), ["page"], "left"
    ).select(
        "page",
        "links",
        lit(True).alias("before"),
        col("fetch_id").isNull().alias("after"),
    )
    return dump.union(latest.select("page", "links", lit(False), lit(True)))


def link_diff(adjacency: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the links whose count was changed by the recrawls, with their `change_kind`."""
    changed = lines_before_and_after(adjacency, fetches).filter(
        col("before") != col("after")
    )
    old_cnt = col("old_cnt")
    new_cnt = col("new_cnt")
    change_kind = (
        when(old_cnt == 0, "added").when(new_cnt == 0, "removed").otherwise("recounted")
    )
    return (
        explode_links(changed, "before", "after")
        .groupBy("src", "dst")
        .agg(count_if("before").alias("old_cnt"), count_if("after").alias("new_cnt"))
        .filter(old_cnt != new_cnt)
        .withColumn("change_kind", change_kind)
    )


def in_degree_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the pages whose `cnt` differs between two tables, flagging new and former orphans."""
    old_cnt = col("old_cnt")
    new_cnt = col("new_cnt")
    return (
        before.select("page", col("cnt").alias("old_cnt"))
        .join(after.select("page", col("cnt").alias("new_cnt")), "page", "full")
        .filter(~old_cnt.eqNullSafe(new_cnt))
        .withColumn(
            "orphan_change",
            when(new_cnt == 0, "orphaned").when(old_cnt == 0, "adopted"),
        )
    )


def league_rank_movement(
    adjacency: DataFrame, fetches: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Return each league member's rank before and after the recrawls; null if not in that graph."""
    rosters = materialize(rosters)
    mentions = explode_page_mentions(
        lines_before_and_after(adjacency, fetches), "before", "after"
    )
    graphs = ["before", "after"]
    in_link_aggs = [F.sum(when(col(graph), col("w"))).alias(graph) for graph in graphs]
    wide_counts = aggregate_matching_keys(
        mentions, rosters.select("page").distinct(), "page", *in_link_aggs
    )
    counts = wide_counts.unpivot("page", graphs, "graph", "cnt").dropna()
    ranked = competition_rank(
        lookup_join(rosters, counts, ["page"]), ["league_id", "graph"]
    )
    old_rank, new_rank = (
        F.max(when(col("graph") == graph, col("league_rank"))) for graph in graphs
    )
    return ranked.groupBy("league_id", "page").agg(
        old_rank.alias("old_rank"),
        new_rank.alias("new_rank"),
        (new_rank - old_rank).alias("movement"),
    )
