"""Link counts and transformations of the link graph.

An adjacency table has one row per link line: the source `page` and its `links`. A page may have
several rows, and duplicate targets and self-links count as regular links. The pages of a graph
are the union of its sources and targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    when,
)

from pageweave.functions.integers import integer_divide
from pageweave.functions.link_fields import format_link_line
from pageweave.operators.joins import lookup_join, measure_size_bytes, side_join
from pageweave.operators.ordering import number_rows
from pageweave.operators.statistics import count_by_key, inequality_summary
from pageweave.sources.sizing import estimate_partitions


def explode_links(adjacency: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the adjacency table into one (`src`, `dst`) row per link."""
    return adjacency.select(
        *passthrough_cols, col("page").alias("src"), explode("links").alias("dst")
    )


def explode_page_mentions(
    adjacency: DataFrame, *passthrough_cols: str | Column
) -> DataFrame:
    """Return one row per `page` mention in a single scan; `w` is 0 for sources and 1 for targets.

    An unparseable line produces one row in which both columns are null.
    """
    mentions = posexplode_outer(concat(array("page"), "links")).alias("w", "page")
    return adjacency.select(*passthrough_cols, mentions).withColumn(
        "w", (col("w") > 0).cast("bigint")
    )


def sum_weights(mentions: DataFrame) -> DataFrame:
    """Sum the weights from `explode_page_mentions` into an in-link count, `cnt`, per page."""
    return mentions.groupBy("page").agg(F.sum("w").alias("cnt"))


def in_degree(adjacency: DataFrame) -> DataFrame:
    """Return the in-link count, `cnt`, of every `page`, including 0 for sources with no in-links."""
    return sum_weights(explode_page_mentions(adjacency))


def filter_zero_count(counts: DataFrame) -> DataFrame:
    """Return the rows where `cnt` is 0. For in-link counts, these are the orphan pages."""
    return counts.filter(col("cnt") == 0)


def edge_table(adjacency: DataFrame) -> DataFrame:
    """Return the link count, `cnt`, for each (`src`, `dst`) pair."""
    return count_by_key(explode_links(adjacency), "src", "dst")


def join_endpoint_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Join a materialized label table to both endpoints of each link, as `src_...` and `dst_...`.

    Links are dropped if either endpoint has no matching `page` in `labels`.
    """
    labelled = links
    size_bytes = measure_size_bytes(labels)
    for endpoint in ("src", "dst"):
        col_names = [
            endpoint if name == "page" else f"{endpoint}_{name}"
            for name in labels.columns
        ]
        labelled = side_join(
            labelled, labels.toDF(*col_names), [endpoint], size=size_bytes, origin=links
        )
    return labelled


def repartition_by_source(adjacency: DataFrame) -> DataFrame:
    """Repartition the lines by `page` so that aggregating their links needs no further shuffle.

    Lines are smaller to shuffle than exploded links, and no task aggregates a whole input split.
    """
    return adjacency.select("page", "links").repartition(
        estimate_partitions(adjacency), "page"
    )


def count_edges_and_lines(adjacency: DataFrame) -> DataFrame:
    """Return the edge table plus one row per source with a null `dst` and its line count in `cnt`.

    Unlike the edge table, this includes pages without links, so it can be used in place of the dump.
    """
    links_with_sentinel = concat(array(lit(None).cast("bigint")), "links")
    return edge_table(
        repartition_by_source(adjacency).withColumn("links", links_with_sentinel)
    )


def page_profile(edge_counts: DataFrame) -> DataFrame:
    """Return each page's line count and its total and distinct link counts in both directions."""
    endpoints = edge_counts.select(
        "*", posexplode(array("src", "dst")).alias("end", "page")
    )
    is_link = col("dst").isNotNull()
    is_target = col("end") == 1
    is_outgoing = is_link & ~is_target

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("cnt")).otherwise(0))

    return (
        endpoints.filter(col("page").isNotNull())
        .groupBy("page")
        .agg(
            sum_counts_if(~is_link).alias("n_lines"),
            sum_counts_if(is_outgoing).alias("out_links"),
            count_if(is_outgoing).alias("out_pages"),
            sum_counts_if(is_target).alias("in_links"),
            count_if(is_target).alias("in_pages"),
            sum_counts_if(is_target & (col("src") == col("dst"))).alias("self_links"),
        )
    )


def dead_end_pages(adjacency: DataFrame) -> DataFrame:
    """Return the sources that link to no other page, with their in-link counts."""
    links_to_other_page = (size(array_remove("links", col("page"))) > 0).alias("leaves")
    pages = (
        explode_page_mentions(adjacency.select("*", links_to_other_page), "leaves")
        .groupBy("page")
        .agg(
            F.sum("w").alias("cnt"),
            bool_or(when(col("w") == 0, col("leaves"))).alias("leaves"),
        )
    )
    return pages.filter(~col("leaves")).drop("leaves")


def wanted_pages(adjacency: DataFrame) -> DataFrame:
    """Return the targets that never appear as a source, with in-link and distinct source counts.

    These targets are identified first, so that only the links to them are shuffled.
    """
    pages = explode_page_mentions(adjacency).groupBy("page").agg(F.min("w").alias("w"))
    missing_targets = pages.filter(col("w") == 1).select(col("page").alias("dst"))
    links = lookup_join(explode_links(adjacency), missing_targets, ["dst"], "left_semi")
    return links.groupBy(col("dst").alias("page")).agg(
        count("*").alias("cnt"), count_distinct("src").alias("n_sources")
    )


def mutual_links(adjacency: DataFrame) -> DataFrame:
    """Return page pairs that link to each other, smaller id first, with a count per direction."""
    src, dst = col("src"), col("dst")
    return (
        explode_links(adjacency)
        .groupBy(least(src, dst).alias("page_a"), greatest(src, dst).alias("page_b"))
        .agg(count_if(src < dst).alias("cnt_ab"), count_if(src > dst).alias("cnt_ba"))
        .filter((col("cnt_ab") > 0) & (col("cnt_ba") > 0))
    )


def in_degree_summary(adjacency: DataFrame) -> DataFrame:
    """Return a single row of inequality statistics for the in-degree distribution."""
    summary = inequality_summary(in_degree(adjacency))
    return summary.withColumnsRenamed({"n_counts": "n_pages", "sum_cnt": "n_links"})


def backlink_lines(adjacency: DataFrame, sources_per_line: int = 1000) -> DataFrame:
    """Format the reversed graph as link lines of sorted, distinct sources, numbered by `line_no`.

    Sources are numbered across range partitions, so no task holds more than one line of a heavily
    linked page at once.
    """
    if sources_per_line < 1:
        raise ValueError("sources_per_line must be positive")
    # A page's mention as a source gets a null `src`. It sorts last and gives orphans an empty line.
    mentions = explode_page_mentions(adjacency, col("page").alias("src"))
    backlinks = mentions.select("page", when(col("w") == 1, col("src")).alias("src"))
    numbered = number_rows(backlinks.distinct(), [asc_nulls_last("src")], ["page"])
    line_no = integer_divide(col("pos") - 1, lit(sources_per_line)) + 1
    return (
        numbered.filter(col("src").isNotNull() | (col("pos") == 1))
        .groupBy("page", line_no.alias("line_no"))
        .agg(
            format_link_line(col("page"), sort_array(collect_list("src"))).alias("line")
        )
    )
