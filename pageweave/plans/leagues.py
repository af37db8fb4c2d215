"""Queries on a single league and on the rosters of all users' leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageweave.jobs.link_tables import rank_all_leagues
from pageweave.operators import leagues
from pageweave.plans.shared_sql import LEAGUE_CTES, LINKS_CTES, ROSTERS_CTES
from pageweave.sources.dataset import Dataset
from pageweave.sources.scratch import new_scratch_path


def league_roster_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit league rosters for malformed lines, duplicates and pages missing from the graph."""
    dataset = Dataset(spark, data_dir)
    return leagues.audit_rosters(dataset.adjacency, dataset.table("league_rosters"))


LEAGUE_ROSTER_AUDIT_SQL = f"""
WITH {LINKS_CTES}, {ROSTERS_CTES}
SELECT league_id, count(*) AS n_lines, count(*) - count(page) AS n_malformed,
       count(page) - count(DISTINCT page) AS n_repeated,
       count(DISTINCT page) FILTER (cnt IS NULL) AS n_absent,
       count(DISTINCT page) FILTER (cnt IS NOT NULL) AS n_members, count(DISTINCT cnt) AS levels
FROM roster_lines LEFT JOIN degrees USING (page) GROUP BY league_id"""


def all_league_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pages of all users' leagues in one run and write the ranks to a single table."""
    dataset = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "league_ranks")
    rank_all_leagues(
        spark, dataset.path("link_lines"), dataset.path("league_rosters"), output_path
    )
    return spark.read.parquet(output_path)


ALL_LEAGUE_RANKS_SQL = f"""
WITH {LINKS_CTES}, {ROSTERS_CTES}
SELECT league_id, page, cnt, rank() OVER (PARTITION BY league_id ORDER BY cnt) - 1 AS league_rank
FROM rosters JOIN degrees USING (page)"""


def league_internal_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank league pages using only in-links from members of the same league."""
    dataset = Dataset(spark, data_dir)
    return leagues.rank_by_internal_links(dataset.adjacency, dataset.rosters)


LEAGUE_INTERNAL_RANKS_SQL = f"""
WITH {LINKS_CTES}, {ROSTERS_CTES},
split AS (
    SELECT m.league_id, m.page, count(s.page) AS inside_cnt,
           count(l.src) - count(s.page) AS outside_cnt
    FROM rosters m SEMI JOIN graph_pages USING (page)
    LEFT JOIN links l ON l.dst = m.page
    LEFT JOIN rosters s ON s.league_id = m.league_id AND s.page = l.src
    GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY league_id ORDER BY inside_cnt) - 1 AS league_rank FROM split"""


def league_related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten related pages for each league page, ranked by co-citation count."""
    dataset = Dataset(spark, data_dir)
    return leagues.related_pages(dataset.adjacency, dataset.league)


LEAGUE_RELATED_PAGES_SQL = f"""
WITH {LINKS_CTES}, {LEAGUE_CTES}
SELECT *, row_number() OVER (PARTITION BY page ORDER BY n_sources DESC, related_page DESC) AS pos
FROM (SELECT page, b.dst AS related_page, count(*) AS n_sources
      FROM league JOIN edges a ON a.dst = page JOIN edges b ON a.src = b.src AND b.dst <> page
      GROUP BY ALL)
QUALIFY pos <= 10"""
