"""Queries on the link dump."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pageweave.jobs import link_tables
from pageweave.operators import links, similar_lists
from pageweave.operators.ranking import competition_rank
from pageweave.plans.shared_sql import LINKS_CTES, statistics_sql, with_ids_sql
from pageweave.sources.dataset import Dataset
from pageweave.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)


def scan_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw link dump into a typed table of pages and their adjacency lists."""
    output_path = new_scratch_path(spark, "adjacency")
    link_tables.load_adjacency(
        spark, Dataset(spark, data_dir).path("link_lines"), output_path
    )
    return spark.read.parquet(output_path)


SCAN_ADJACENCY_SQL = f"WITH {LINKS_CTES} SELECT line_id, page, links FROM adjacency"


def link_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that fail strict validation, with the reason and the invalid field."""
    data = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "malformed_lines")
    logger.info(
        "%s", link_tables.audit_link_lines(spark, data.path("link_lines"), output_path)
    )
    return spark.read.parquet(output_path).drop("line")


LINK_LINE_AUDIT_SQL = f"""
SELECT line_id, site,
       CASE WHEN line IS NULL THEN 'missing' WHEN rtrim(line, ' ') = '' THEN 'blank'
            WHEN fields[bad] = '' THEN 'empty_field'
            WHEN regexp_full_match(fields[bad], '[+-]?[0-9]+') THEN 'out_of_range'
            ELSE 'not_integer' END AS reason,
       if(rtrim(line, ' ') <> '', bad, NULL)::BIGINT AS field_no
FROM (SELECT *, list_position(list_transform(ids, lambda id: id IS NULL), true) AS bad
      FROM {with_ids_sql("link_lines")})
WHERE line IS NULL OR bad IS NOT NULL"""


def link_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump as a weighted edge table and a page table, and return the edges."""
    output_path = new_scratch_path(spark, "graph")
    link_tables.export_graph(
        spark, Dataset(spark, data_dir).path("link_lines"), output_path
    )
    return spark.read.parquet(f"{output_path}/edges")


LINK_EDGE_TABLE_SQL = f"WITH {LINKS_CTES} SELECT src, dst, cnt FROM edges"


def backlink_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reverse adjacency lists (backlinks) with at most 1,000 source pages per line."""
    output_path = new_scratch_path(spark, "backlinks")
    link_tables.export_backlinks(
        spark, Dataset(spark, data_dir).path("link_lines"), output_path
    )
    return spark.read.parquet(f"{output_path}/table")


BACKLINK_LISTS_SQL = f"""
WITH {LINKS_CTES}
SELECT page, line_no, concat(page, ':', string_agg(' ' || src, '' ORDER BY src)) AS line
FROM (SELECT page, src,
             (row_number() OVER (PARTITION BY page ORDER BY src) - 1) // 1000 + 1 AS line_no
      FROM graph_pages LEFT JOIN edges ON dst = page)
GROUP BY page, line_no"""


def global_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pages by in-degree, treating the whole graph as a single league."""
    return competition_rank(links.in_degree(Dataset(spark, data_dir).adjacency))


GLOBAL_POPULARITY_RANK_SQL = f"""
WITH {LINKS_CTES}
SELECT page, cnt, rank() OVER (ORDER BY cnt) - 1 AS league_rank,
       dense_rank() OVER (ORDER BY cnt) - 1 AS count_level
FROM degrees"""


def page_link_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and distinct inbound and outbound link counts for each page."""
    return links.page_profile(
        links.count_edges_and_lines(Dataset(spark, data_dir).adjacency)
    )


PAGE_LINK_PROFILE_SQL = f"""
WITH {LINKS_CTES}
SELECT page,
       (SELECT count(*) FROM adjacency a WHERE a.page = p.page) AS n_lines,
       (SELECT count(*) FROM links WHERE src = page) AS out_links,
       (SELECT count(*) FROM edges WHERE src = page) AS out_pages,
       (SELECT count(*) FROM links WHERE dst = page) AS in_links,
       (SELECT count(*) FROM edges WHERE dst = page) AS in_pages,
       (SELECT count(*) FROM links WHERE src = page AND dst = src) AS self_links
FROM graph_pages p"""


def dead_end_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that have an adjacency row but link to no other page, with their in-degree."""
    return links.dead_end_pages(Dataset(spark, data_dir).adjacency)


DEAD_END_PAGES_SQL = f"""
WITH {LINKS_CTES}
SELECT page, cnt FROM degrees
WHERE page IN (SELECT page FROM adjacency EXCEPT SELECT src FROM links WHERE src <> dst)"""


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link targets with no adjacency row, with their link and distinct source counts."""
    return links.wanted_pages(Dataset(spark, data_dir).adjacency)


WANTED_PAGES_SQL = f"""
WITH {LINKS_CTES}
SELECT dst AS page, count(*) AS cnt, count(DISTINCT src) AS n_sources
FROM links WHERE dst NOT IN (SELECT page FROM adjacency) GROUP BY dst"""


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of pages that link to each other."""
    return links.mutual_links(Dataset(spark, data_dir).adjacency)


MUTUAL_LINKS_SQL = f"""
WITH {LINKS_CTES}
SELECT a.src AS page_a, a.dst AS page_b, a.cnt AS cnt_ab, b.cnt AS cnt_ba
FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst"""


def in_degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the in-degree distribution: integer statistics, percentiles and Gini index."""
    return links.in_degree_summary(Dataset(spark, data_dir).adjacency)


IN_DEGREE_SUMMARY_SQL = f"""
WITH {LINKS_CTES},
sorted AS (SELECT cnt, row_number() OVER (ORDER BY cnt) AS i, count(*) OVER () AS n FROM degrees),
levels AS (SELECT cnt, count(*) AS n FROM degrees GROUP BY cnt)
SELECT n_counts AS n_pages, coalesce(sum_cnt, 0) AS n_links, max_cnt, mean_cnt, var_cnt,
       (SELECT min(cnt) FROM sorted WHERE 100 * i >= 50 * n) AS p50,
       (SELECT min(cnt) FROM sorted WHERE 100 * i >= 90 * n) AS p90,
       (SELECT min(cnt) FROM sorted WHERE 100 * i >= 99 * n) AS p99,
       (SELECT sum(a.n * b.n * abs(a.cnt - b.cnt)) FROM levels a, levels b)
           / nullif(2 * n_counts * sum_cnt, 0) AS gini
FROM ({statistics_sql("degrees")})"""


def similar_link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all page pairs with near-duplicate link lists, such as copies and link farms."""
    return similar_lists.similar_link_lists(Dataset(spark, data_dir).adjacency)
