"""Reports that join page titles with the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lit,
    max_by,
    struct,
)

from pageweave.functions.dates import utc_month_start
from pageweave.operators.joins import lookup_join, side_join
from pageweave.operators.links import (
    explode_links,
    filter_zero_count,
    in_degree,
    explode_page_mentions,
)
from pageweave.operators.ranking import top_n_per_group
from pageweave.operators.statistics import count_by_key
from pageweave.operators.words import distinct_title_words, deduplicate_titles
from pageweave.sources.scratch import materialize
from pageweave.sources.sizing import scaled_shuffle_partitions


def _get_distinct_pages(titles: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_titles(titles, *columns).withColumnRenamed("page_id", "page")


def titles_with_in_links(
    titles: DataFrame, adjacency: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per titled `page` with `columns` and in-degree `cnt` (0 if not in the graph)."""
    return (
        _get_distinct_pages(titles, *columns)
        .join(in_degree(adjacency), "page", "left")
        .fillna(0, ["cnt"])
    )


def title_link_coverage(titles: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return pages from either input that are missing a title or an adjacency row."""
    false_lit = lit(False)
    flag_cols = ["has_title", "has_line", "is_target"]
    title_flags = titles.select(
        "page_id", col("line").isNotNull(), false_lit, false_lit
    )
    link_flags = explode_page_mentions(adjacency).select(
        "page", false_lit, col("w") == 0, col("w") == 1
    )
    return (
        title_flags.toDF("page", *flag_cols)
        .union(link_flags)
        .groupBy("page")
        .agg(*[bool_or(flag).alias(flag) for flag in flag_cols])
        .filter(~col("has_title") | ~col("has_line"))
    )


def top_pages_by_site(
    titles: DataFrame, adjacency: DataFrame, n: int = 10
) -> DataFrame:
    """Return each site's top `n` pages by in-degree, with their titles."""
    pages = titles_with_in_links(titles, adjacency, "site", "line")
    top_pages = top_n_per_group(pages, n, ["site"], ["cnt", "page"])
    return top_pages.select("site", "page", col("line").alias("title"), "cnt", "pos")


def _aggregate_word_links(pages: DataFrame, stop_words: DataFrame) -> DataFrame:
    return (
        distinct_title_words(pages, stop_words)
        .groupBy("word")
        .agg(
            count("*").alias("n_pages"),
            F.sum("cnt").alias("in_links"),
            max_by("page", struct("cnt", "page")).alias("top_page"),
            F.max("cnt").alias("top_cnt"),
        )
    )


def link_weighted_words(
    titles: DataFrame, stop_words: DataFrame, adjacency: DataFrame
) -> DataFrame:
    """Return the page count, total in-links and most linked page for each title word."""
    return _aggregate_word_links(
        titles_with_in_links(titles, adjacency, "line"), stop_words
    )


def orphan_link_suggestions(
    titles: DataFrame, stop_words: DataFrame, adjacency: DataFrame
) -> DataFrame:
    """Suggest a host page for each orphan: the most linked page with its rarest shared title word.

    Candidate hosts are pre-aggregated to one row per word to avoid a many-to-many join.
    """
    pages = materialize(
        in_degree(adjacency).join(_get_distinct_pages(titles, "line"), "page", "left")
    )
    orphans = filter_zero_count(pages).drop("cnt")
    hosts_by_word = _aggregate_word_links(
        pages.filter(col("cnt") > 0), stop_words
    ).drop("in_links")

    candidate = struct(
        "word", col("top_page").alias("host_page"), col("top_cnt").alias("host_cnt")
    )
    suggestions = (
        lookup_join(distinct_title_words(orphans, stop_words), hosts_by_word, ["word"])
        .groupBy("page")
        .agg(max_by(candidate, struct(-col("n_pages"), "word")).alias("offer"))
    )
    return orphans.join(suggestions, "page", "left").select("page", "offer.*")


def orphan_rate_report(titles: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Compute the orphan rate of source pages by site and month, with subtotals and grand total."""
    source_pages = (
        explode_page_mentions(adjacency)
        .groupBy("page")
        .agg((F.min("w") == 0).alias("is_source"), (F.max("w") == 0).alias("is_orphan"))
        .filter("is_source")
    )
    titles_with_month = titles.withColumn(
        "created_month", utc_month_start(col("created_at"))
    )
    grain = get(
        lit(["site_month", "site", "month", "total"]), grouping_id().cast("int")
    )
    return (
        source_pages.join(
            _get_distinct_pages(titles_with_month, "site", "created_month"),
            "page",
            "left",
        )
        .cube("site", "created_month")
        .agg(
            grain.alias("grain"),
            count("*").alias("n_pages"),
            count_if("is_orphan").alias("n_orphans"),
        )
        .select("grain", "site", "created_month", "n_pages", "n_orphans")
        .withColumn("orphan_share", col("n_orphans") / col("n_pages"))
    )


def site_link_matrix(titles: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return the link count, distinct source pages and share of outbound links per site pair.

    After pre-aggregation, each source page has at most one row per destination site. The same
    holds for each source site in the final window.
    """
    with scaled_shuffle_partitions(adjacency):
        page_sites = materialize(_get_distinct_pages(titles, "site"))
        links = explode_links(adjacency)
        links_with_dst_site = side_join(
            links, page_sites.toDF("dst", "dst_site"), ["dst"], "left"
        )
        matrix = materialize(
            count_by_key(links_with_dst_site, "src", "dst_site")
            .join(page_sites.toDF("src", "src_site"), "src", "left")
            .groupBy("src_site", "dst_site")
            .agg(F.sum("cnt").alias("cnt"), count("*").alias("n_sources"))
        )
    outbound_total = F.sum("cnt").over(Window.partitionBy("src_site"))
    return matrix.withColumn("link_share", col("cnt") / outbound_total)
