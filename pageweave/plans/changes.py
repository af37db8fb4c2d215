"""Queries on link changes from recrawls and the edit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageweave.jobs import recrawls as recrawl_jobs
from pageweave.jobs.link_tables import export_link_history
from pageweave.operators import edits, recrawls
from pageweave.operators.recrawled_tables import InLinkCounts, link_list_table
from pageweave.plans.shared_sql import (
    EDITS_CTES,
    LEAGUE_CTES,
    LINKS_CTES,
    RECRAWLS_CTES,
    ROSTERS_CTES,
)
from pageweave.sources.dataset import Dataset
from pageweave.sources.scratch import new_scratch_path


def merge_recrawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recrawled pages into the link list table, keeping the latest fetch per page."""
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "link_lists")
    dump_path = dataset.path("link_lines")
    recrawl_path = dataset.path("recrawl_lines")
    recrawl_jobs.merge_recrawls(
        spark, dump_path, recrawl_path, table_path, batch="recrawls"
    )
    return link_list_table(spark, table_path).read().drop("fetched_at")


MERGE_RECRAWLS_SQL = f"""
WITH {LINKS_CTES}, {RECRAWLS_CTES}
SELECT page, links, fetch_id FROM latest
UNION ALL
SELECT page, flatten(list(links ORDER BY line_id)), NULL
FROM adjacency ANTI JOIN latest USING (page) GROUP BY page"""


def recrawl_link_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links added to or removed from recrawled pages since the dump."""
    dataset = Dataset(spark, data_dir)
    return recrawls.link_diff(
        dataset.adjacency, recrawls.valid_fetches(dataset.table("recrawl_lines"))
    )


RECRAWL_LINK_DIFF_SQL = f"""
WITH {LINKS_CTES}, {RECRAWLS_CTES}
SELECT src, dst, coalesce(o.cnt, 0) AS old_cnt, coalesce(n.cnt, 0) AS new_cnt,
       CASE WHEN old_cnt = 0 THEN 'added' WHEN new_cnt = 0 THEN 'removed' ELSE 'recounted' END
           AS change_kind
FROM edges o FULL JOIN (SELECT src, dst, count(*) AS cnt FROM new_links GROUP BY ALL) n
USING (src, dst) WHERE old_cnt <> new_cnt"""


def refresh_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored in-link counts after a recrawl and report the pages that changed."""
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "in_link_counts")
    dump_path = dataset.path("link_lines")
    recrawl_path = dataset.path("recrawl_lines")
    recrawl_jobs.refresh_in_degree(
        spark, dump_path, recrawl_path, table_path, batch="recrawls"
    )
    counts_table = InLinkCounts(spark, table_path)
    return recrawls.in_degree_changes(counts_table.read(version=1), counts_table.read())


REFRESH_IN_DEGREE_SQL = f"""
WITH {LINKS_CTES}, {RECRAWLS_CTES}
SELECT page, o.cnt AS old_cnt, n.cnt AS new_cnt,
       CASE WHEN n.cnt = 0 THEN 'orphaned' WHEN o.cnt = 0 THEN 'adopted' END AS orphan_change
FROM degrees o FULL JOIN new_degrees n USING (page) WHERE o.cnt IS DISTINCT FROM n.cnt"""


def league_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league page's rank change between the dump and the recrawled graph."""
    dataset = Dataset(spark, data_dir)
    fetches = recrawls.valid_fetches(dataset.table("recrawl_lines"))
    return recrawls.league_rank_movement(dataset.adjacency, fetches, dataset.rosters)


LEAGUE_RANK_MOVEMENT_SQL = f"""
WITH {LINKS_CTES}, {RECRAWLS_CTES}, {ROSTERS_CTES}
SELECT league_id, page, old_rank, new_rank, new_rank - old_rank AS movement
FROM (SELECT league_id, page, rank() OVER (PARTITION BY league_id ORDER BY cnt) - 1 AS old_rank
      FROM rosters JOIN degrees USING (page))
FULL JOIN (SELECT league_id, page, rank() OVER (PARTITION BY league_id ORDER BY cnt) - 1 AS new_rank
           FROM rosters JOIN new_degrees USING (page))
USING (league_id, page)"""


def link_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of link validity intervals from the edit feed."""
    output_path = new_scratch_path(spark, "link_history")
    export_link_history(spark, Dataset(spark, data_dir).path("link_edits"), output_path)
    return spark.read.parquet(output_path)


LINK_LIFETIMES_SQL = f"""
WITH {EDITS_CTES},
effective AS (
    SELECT * FROM edits WINDOW history AS (PARTITION BY src, dst ORDER BY edited_at, edit_id)
    QUALIFY is_add <> lag(is_add, 1, false) OVER history)
SELECT edit_id, src, dst, edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY src, dst ORDER BY edited_at, edit_id) AS valid_to
FROM effective QUALIFY is_add"""


def league_weekly_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct end-of-week snapshots of the league standings from the edit feed."""
    dataset = Dataset(spark, data_dir)
    return edits.league_weekly_standings(
        edits.valid_edits(dataset.table("link_edits")), dataset.league
    )


LEAGUE_WEEKLY_STANDINGS_SQL = f"""
WITH {EDITS_CTES}, {LEAGUE_CTES},
weeks AS (SELECT DISTINCT date_trunc('week', edited_at)::DATE AS week_start FROM edits),
deciding AS (
    SELECT week_start, page, is_add
    FROM weeks JOIN edits ON edited_at < week_start + 7 JOIN league ON page = dst
    QUALIFY row_number() OVER (
        PARTITION BY week_start, page, src ORDER BY edited_at DESC, edit_id DESC) = 1),
counts AS (
    SELECT week_start, page, count(*) FILTER (is_add) AS cnt
    FROM (SELECT * FROM weeks, league) LEFT JOIN deciding USING (week_start, page) GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY week_start ORDER BY cnt) - 1 AS league_rank FROM counts"""


def dump_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dump against the edit feed's active links and list the mismatches."""
    dataset = Dataset(spark, data_dir)
    return edits.dump_feed_mismatches(
        dataset.adjacency, edits.valid_edits(dataset.table("link_edits"))
    )


DUMP_FEED_RECONCILIATION_SQL = f"""
WITH {LINKS_CTES}, {EDITS_CTES},
deciding AS (
    FROM edits
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT src, dst,
       CASE is_add WHEN true THEN 'feed_only' WHEN false THEN 'removed_in_feed' ELSE 'dump_only' END
           AS mismatch,
       coalesce(cnt, 0) AS dump_cnt, edit_id, edited_at
FROM edges FULL JOIN deciding USING (src, dst)
WHERE coalesce(is_add, false) <> (cnt IS NOT NULL)"""


def orphan_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the intervals during which each page was an orphan, using the edit feed."""
    dataset = Dataset(spark, data_dir)
    return edits.orphan_periods(
        dataset.titles, edits.valid_edits(dataset.table("link_edits"))
    )
