"""Queries that join the titles with the link dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageweave.operators import titled_pages
from pageweave.plans.shared_sql import LINKS_CTES, WORDS_CTES, utc_timestamp_sql
from pageweave.sources.dataset import Dataset


def title_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile titles with the link dump and return pages missing a title or an adjacency row."""
    data = Dataset(spark, data_dir)
    return titled_pages.title_link_coverage(data.titles, data.adjacency)


TITLE_LINK_COVERAGE_SQL = f"""
WITH {LINKS_CTES}
SELECT page, page IN (SELECT page_id FROM title_lines WHERE line IS NOT NULL) AS has_title,
       page IN (SELECT page FROM adjacency) AS has_line,
       page IN (SELECT dst FROM links) AS is_target
FROM (SELECT page FROM graph_pages UNION SELECT page_id FROM title_lines)
WHERE NOT (has_title AND has_line)"""


def top_pages_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top 10 pages by in-degree, with their titles."""
    data = Dataset(spark, data_dir)
    return titled_pages.top_pages_by_site(data.titles, data.adjacency)


TOP_PAGES_BY_SITE_SQL = f"""
WITH {WORDS_CTES}, {LINKS_CTES}
SELECT *, row_number() OVER (PARTITION BY site ORDER BY cnt DESC, page DESC) AS pos
FROM (SELECT site, page_id AS page, line AS title, coalesce(cnt, 0) AS cnt
      FROM titles LEFT JOIN degrees ON page = page_id)
QUALIFY pos <= 10"""


def link_weighted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each title word by the total in-degree of its pages and find its most linked page."""
    data = Dataset(spark, data_dir)
    return titled_pages.link_weighted_words(
        data.titles, data.stop_words, data.adjacency
    )


LINK_WEIGHTED_WORDS_SQL = f"""
WITH {WORDS_CTES}, {LINKS_CTES}
SELECT word, count(*) AS n_pages, sum(cnt)::BIGINT AS in_links,
       first(page_id ORDER BY cnt DESC, page_id DESC) AS top_page, max(cnt) AS top_cnt
FROM (SELECT DISTINCT word, page_id, coalesce(cnt, 0) AS cnt
      FROM words LEFT JOIN degrees ON page = page_id)
GROUP BY word"""


def orphan_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orphan rate by site and creation month, with subtotals and a grand total."""
    data = Dataset(spark, data_dir)
    return titled_pages.orphan_rate_report(data.titles, data.adjacency)


ORPHAN_RATE_REPORT_SQL = f"""
WITH {WORDS_CTES}, {LINKS_CTES},
sources AS (
    SELECT site, date_trunc('month', {utc_timestamp_sql("created_at")})::DATE AS created_month, cnt
    FROM degrees SEMI JOIN adjacency USING (page) LEFT JOIN titles ON page_id = page)
SELECT ['site_month', 'site', 'month', 'total'][grouping(site, created_month) + 1] AS grain,
       site, created_month, count(*) AS n_pages, count(*) FILTER (cnt = 0) AS n_orphans,
       n_orphans / n_pages AS orphan_share
FROM sources GROUP BY CUBE (site, created_month) HAVING n_pages > 0"""


def orphan_link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a link source for each orphan: a high in-degree page that shares a title word."""
    data = Dataset(spark, data_dir)
    return titled_pages.orphan_link_suggestions(
        data.titles, data.stop_words, data.adjacency
    )


ORPHAN_LINK_SUGGESTIONS_SQL = f"""
WITH {WORDS_CTES}, {LINKS_CTES},
uses AS (SELECT DISTINCT word, page, cnt FROM words JOIN degrees ON page = page_id),
hosts AS (
    SELECT word, page AS host_page, cnt AS host_cnt, count(*) OVER (PARTITION BY word) AS n_hosts
    FROM uses WHERE cnt > 0
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY cnt DESC, page DESC) = 1),
offers AS (
    SELECT page, word, host_page, host_cnt FROM uses JOIN hosts USING (word)
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY n_hosts, word DESC) = 1)
SELECT page, word, host_page, host_cnt FROM degrees LEFT JOIN offers USING (page) WHERE cnt = 0"""


def site_link_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page links into counts and shares by source and destination site."""
    data = Dataset(spark, data_dir)
    return titled_pages.site_link_matrix(data.titles, data.adjacency)


SITE_LINK_MATRIX_SQL = f"""
WITH {WORDS_CTES}, {LINKS_CTES}
SELECT *, cnt / sum(cnt) OVER (PARTITION BY src_site) AS link_share
FROM (SELECT s.site AS src_site, d.site AS dst_site, count(*) AS cnt,
             count(DISTINCT src) AS n_sources
      FROM links LEFT JOIN titles s ON s.page_id = src LEFT JOIN titles d ON d.page_id = dst
      GROUP BY ALL)"""
