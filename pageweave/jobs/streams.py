"""Streaming jobs that watch input directories and maintain a live table under `folder`.

By default a job processes the available files and exits, so it can run on a schedule. Setting
`every` to a trigger interval, such as "1 minute", runs it continuously. `files_per_batch` limits
the micro-batch size. `remember` bounds the ids retained for deduplication; for a given folder it
must be set on every run or on none.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from pageweave.sources.text import read_adjacency, read_league, read_stop_list
from pageweave.streaming.edits import LiveLinks, TrendingPages
from pageweave.streaming.first_links import FirstInLinks
from pageweave.streaming.inputs import stream_lines, stream_table
from pageweave.streaming.links import LeagueStandings, LiveOrphans
from pageweave.streaming.sessions import EditSessions
from pageweave.streaming.titles import DailyTopWords, LiveWordCounts, NewWords

FILES_PER_BATCH = 1000


def follow_title_count(
    spark: SparkSession,
    titles: str,
    folder: str,
    *,
    stop_list: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Maintain word counts from a stream of title text files."""
    lines = stream_lines(spark, titles, files_per_batch)
    LiveWordCounts(spark, folder).run(
        lines, read_stop_list(spark, stop_list), every=every
    )


def follow_new_words(
    spark: SparkSession,
    titles: str,
    folder: str,
    *,
    stop_list: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Track the first occurrence of each word in a Parquet stream of titles."""
    title_stream = stream_table(spark, "title_lines", titles, files_per_batch)
    NewWords(spark, folder).run(
        title_stream, read_stop_list(spark, stop_list), every=every
    )


def follow_daily_top_titles(
    spark: SparkSession,
    titles: str,
    folder: str,
    *,
    stop_list: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    remember: str | None = None,
) -> None:
    """Maintain the top words per day from a Parquet stream of titles."""
    title_stream = stream_table(spark, "title_lines", titles, files_per_batch)
    stop_words = read_stop_list(spark, stop_list)
    DailyTopWords(spark, folder).run(
        title_stream, stop_words, every=every, remember=remember
    )


def follow_orphan_pages(
    spark: SparkSession,
    links: str,
    folder: str,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Maintain the list of orphan pages from a stream of link text files."""
    LiveOrphans(spark, folder).run(
        stream_lines(spark, links, files_per_batch), every=every
    )


def follow_league_standings(
    spark: SparkSession,
    links: str,
    recrawl_lines: str,
    folder: str,
    *,
    league: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Maintain league standings from an initial text dump and a Parquet stream of recrawls."""
    recrawls = stream_table(spark, "recrawl_lines", recrawl_lines, files_per_batch)
    static_inputs = read_adjacency(spark, links), read_league(spark, league)
    LeagueStandings(spark, folder).run(recrawls, *static_inputs, every=every)


def follow_link_state(
    spark: SparkSession,
    link_edits: str,
    folder: str,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Maintain the table of live links from a Parquet stream of edits."""
    edits = stream_table(spark, "link_edits", link_edits, files_per_batch)
    LiveLinks(spark, folder).run(edits, every=every)


def follow_trending_pages(
    spark: SparkSession,
    link_edits: str,
    folder: str,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    remember: str | None = None,
) -> None:
    """Track pages that gain links quickly from a Parquet stream of edits."""
    edits = stream_table(spark, "link_edits", link_edits, files_per_batch)
    TrendingPages(spark, folder).run(edits, every=every, remember=remember)


def follow_edit_sessions(
    spark: SparkSession,
    link_edits: str,
    folder: str,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Maintain each page's edit sessions from a Parquet stream of edits."""
    edits = stream_table(spark, "link_edits", link_edits, files_per_batch)
    EditSessions(spark, folder).run(edits, every=every)


def follow_first_in_links(
    spark: SparkSession,
    titles: str,
    link_edits: str,
    folder: str,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Track each new page's first in-link from Parquet streams of titles and edits."""
    pages = stream_table(spark, "title_lines", titles, files_per_batch)
    edits = stream_table(spark, "link_edits", link_edits, files_per_batch)
    FirstInLinks(spark, folder).run(pages, edits, every=every)
