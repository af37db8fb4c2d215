"""Queries that replay a dataset's tables as streams and return the final live tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageweave.plans import file_jobs
from pageweave.plans.shared_sql import (
    EDITS_CTES,
    LEAGUE_CTES,
    LINKS_CTES,
    RECRAWLS_CTES,
    WORDS_CTES,
    utc_timestamp_sql,
)
from pageweave.sources.dataset import Dataset
from pageweave.sources.scratch import new_scratch_path
from pageweave.streaming.edits import LiveLinks, TrendingPages
from pageweave.streaming.first_links import FirstInLinks
from pageweave.streaming.inputs import replay_lines, replay_table
from pageweave.streaming.links import LeagueStandings, LiveOrphans
from pageweave.streaming.live_table import LiveTable
from pageweave.streaming.sessions import EditSessions
from pageweave.streaming.titles import DailyTopWords, LiveWordCounts, NewWords


def _run_to_completion(
    kind: type[LiveTable], spark: SparkSession, *inputs: DataFrame
) -> DataFrame:
    table = kind(spark, new_scratch_path(spark, kind.__name__))
    table.run(*inputs)
    return table.read()


def stream_title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update word counts as title files arrive."""
    data = Dataset(spark, data_dir)
    return _run_to_completion(
        LiveWordCounts, spark, replay_lines(data.titles), data.stop_words
    )


STREAM_TITLE_COUNT_SQL = file_jobs.TITLE_COUNT_SQL


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the timestamp and page of each word's first occurrence in a title."""
    data = Dataset(spark, data_dir)
    return _run_to_completion(
        NewWords, spark, replay_table(data.titles), data.stop_words
    )


STREAM_NEW_WORDS_SQL = f"""
WITH {WORDS_CTES}
SELECT word, {utc_timestamp_sql("created_at")} AS first_seen, page_id AS first_page
FROM page_words WHERE created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY word ORDER BY created_at, page_id) = 1"""


def stream_daily_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily top 10 words in new titles, excluding late-arriving rows."""
    data = Dataset(spark, data_dir)
    return _run_to_completion(
        DailyTopWords, spark, replay_table(data.titles), data.stop_words
    )


STREAM_DAILY_TOP_TITLES_SQL = f"""
WITH {WORDS_CTES},
on_time AS (
    SELECT page_id FROM title_lines
    WHERE {utc_timestamp_sql("received_at")} <= {utc_timestamp_sql("created_at")} + INTERVAL 24 HOUR)
SELECT *, row_number() OVER (PARTITION BY created_day ORDER BY cnt DESC, word DESC) AS pos
FROM (SELECT {utc_timestamp_sql("created_at")}::DATE AS created_day, word, count(*) AS cnt
      FROM page_words SEMI JOIN on_time USING (page_id) GROUP BY ALL)
QUALIFY pos <= 10"""


def stream_orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the list of orphan pages as link files arrive."""
    return _run_to_completion(
        LiveOrphans, spark, replay_lines(Dataset(spark, data_dir).table("link_lines"))
    )


STREAM_ORPHAN_PAGES_SQL = file_jobs.ORPHAN_PAGES_SQL


def stream_league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update league rankings as recrawls overwrite each page's previous links."""
    data = Dataset(spark, data_dir)
    recrawls = replay_table(data.table("recrawl_lines"))
    return _run_to_completion(
        LeagueStandings, spark, recrawls, data.adjacency, data.league
    )


STREAM_LEAGUE_STANDINGS_SQL = f"""
WITH {LINKS_CTES}, {RECRAWLS_CTES}, {LEAGUE_CTES}
SELECT page, cnt, rank() OVER (ORDER BY cnt) - 1 AS league_rank
FROM new_degrees SEMI JOIN league USING (page)"""


def stream_link_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the table of active links from a stream with duplicate and out-of-order edits."""
    return _run_to_completion(
        LiveLinks, spark, replay_table(Dataset(spark, data_dir).table("link_edits"))
    )


STREAM_LINK_STATE_SQL = f"""
WITH {EDITS_CTES}
SELECT src, dst, edit_id, edited_at FROM edits
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY edited_at DESC, edit_id DESC) = 1
    AND is_add"""


def stream_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pages with a high net link gain over 24-hour sliding windows of the edit stream."""
    return _run_to_completion(
        TrendingPages, spark, replay_table(Dataset(spark, data_dir).table("link_edits"))
    )


STREAM_TRENDING_PAGES_SQL = f"""
WITH {EDITS_CTES}
SELECT time_bucket(INTERVAL 6 HOUR, edited_at) - to_hours(back) AS window_start, dst AS page,
       count(*) FILTER (is_add) AS n_adds, count(*) FILTER (NOT is_add) AS n_removes,
       n_adds - n_removes AS gain
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM edits)
GROUP BY window_start, page HAVING gain >= 5"""


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize link edits per source page to detect bulk link changes."""
    return _run_to_completion(
        EditSessions, spark, replay_table(Dataset(spark, data_dir).table("link_edits"))
    )


STREAM_EDIT_SESSIONS_SQL = f"""
WITH {EDITS_CTES},
marked AS (
    SELECT *, edited_at - lag(edited_at) OVER (PARTITION BY src ORDER BY edited_at)
              > INTERVAL 30 MINUTE AS opens
    FROM edits),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src ORDER BY edited_at) AS session_no
    FROM marked)
SELECT src, min(edited_at) AS started_at, max(edited_at) AS ended_at,
       count(*) FILTER (is_add) AS n_adds, count(*) FILTER (NOT is_add) AS n_removes,
       count(DISTINCT dst) AS n_targets
FROM numbered GROUP BY src, session_no"""


def stream_first_in_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join new pages to their first inbound link, with nulls if there is none within 24 hours."""
    data = Dataset(spark, data_dir)
    titles = replay_table(data.titles)
    edits = replay_table(data.table("link_edits"))
    return _run_to_completion(FirstInLinks, spark, titles, edits)


STREAM_FIRST_IN_LINK_SQL = f"""
WITH {EDITS_CTES}
SELECT page_id, created_at, src AS first_src, edited_at AS linked_at
FROM (SELECT DISTINCT page_id, {utc_timestamp_sql("created_at")} AS created_at
      FROM title_lines WHERE created_at IS NOT NULL)
LEFT JOIN (SELECT * FROM edits WHERE is_add AND src <> dst)
    ON dst = page_id AND edited_at BETWEEN created_at AND created_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY edited_at, edit_id) = 1"""
