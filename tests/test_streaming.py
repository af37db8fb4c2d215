"""Tests for streaming tables across restarts. Each job call restarts the query on the available files."""

import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from pageweave.jobs import streams
from pageweave.sources.keyed_table import KeyedTable
from pageweave.streaming.edits import LiveLinks, TrendingPages
from pageweave.streaming.first_links import FirstInLinks
from pageweave.streaming.links import LeagueStandings, LiveOrphans
from pageweave.streaming.sessions import EditSessions
from pageweave.streaming.titles import DailyTopWords, LiveWordCounts, NewWords
from tests.support.compare import assert_rows
from tests.support.datasets import at, write_lines, write_table

MINUTES_PER_DAY = 1440


class StreamInputDirs:
    """Streaming source directories, one per input type, that tests add files to."""

    def __init__(self, folder):
        self._folder, self._numbers = folder, count()
        self.state = str(folder / "state")
        self.stop_list = write_lines(folder / "stop.txt", ["the"])

    def lines(self, *lines):
        """Write a text file atomically so the stream never reads a partial file."""
        staging_path = self._folder / "lines" / "_arriving"
        write_lines(staging_path, lines)
        staging_path.rename(staging_path.with_name(f"{next(self._numbers)}.txt"))
        return str(staging_path.parent)

    def rows(self, kind, rows):
        write_table(self._folder / kind / f"{next(self._numbers)}.parquet", kind, rows)
        return str(self._folder / kind)

    def titles(self, *titles):
        """Write titles given as (id, line, creation time, arrival time) tuples."""
        return self.rows("title_lines", [(page, None, *rest) for page, *rest in titles])

    def edits(self, *edits):
        """Write edits given as (id, source, target, kind, event time) tuples."""
        return self.rows("link_edits", [(*edit, at()) for edit in edits])


@pytest.fixture
def inbox(tmp_path):
    return StreamInputDirs(tmp_path)


@pytest.mark.parametrize(
    "commits", [False, True], ids=["before the commit", "after the commit"]
)
def test_batch_is_applied_exactly_once_after_failure(
    spark, inbox, monkeypatch, commits
):
    def run_stream(titles_dir):
        streams.follow_title_count(
            spark, titles_dir, inbox.state, stop_list=inbox.stop_list
        )

    def failing_upsert(*args, original_upsert=KeyedTable.upsert):
        if commits:
            original_upsert(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        run_stream(inbox.lines("The_Red_Fox", ""))
    run_stream(inbox.lines("red"))
    assert_rows(
        LiveWordCounts(spark, inbox.state).read(), [("red", 2), ("fox", 1), ("", 1)]
    )


def test_late_title_updates_first_occurrence_of_word(spark, inbox):
    for titles in [(5, "red fox", at(9), at()), (6, "owl", None, at())], [
        (7, "Fox", at(1), at())
    ]:
        titles_dir = inbox.titles(*titles)
        streams.follow_new_words(
            spark, titles_dir, inbox.state, stop_list=inbox.stop_list
        )
    assert_rows(
        NewWords(spark, inbox.state).read(), [("red", at(9), 5), ("fox", at(1), 7)]
    )


def test_daily_top_words_deduplicates_and_quarantines_late_rows(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(DailyTopWords, "list_length", 2)
    on_time = (1, "a b c", at(), at(MINUTES_PER_DAY))
    late = (3, "b b b", at(), at(MINUTES_PER_DAY, micros=1))
    undated = (4, "b", None, at())
    for titles in [on_time, late], [on_time, (2, "a", at(5), at(5)), undated]:
        titles_dir = inbox.titles(*titles)
        streams.follow_daily_top_titles(
            spark, titles_dir, inbox.state, stop_list=inbox.stop_list
        )
    table = DailyTopWords(spark, inbox.state)
    assert_rows(table.read(), [(at().date(), "a", 2, 1), (at().date(), "c", 1, 2)])
    assert_rows(
        table.read_set_aside().select("page_id", "reason"),
        [(3, "late"), (4, "undated")],
    )


def test_orphan_is_deleted_when_in_link_arrives(spark, inbox):
    table = LiveOrphans(spark, inbox.state)
    # The last line is intentionally malformed.
    streams.follow_orphan_pages(spark, inbox.lines("1: 3", "2:", "9: 2 x"), inbox.state)
    assert_rows(table.read(), [(1,), (2,)])
    streams.follow_orphan_pages(spark, inbox.lines("3: 1"), inbox.state)
    assert_rows(table.read(), [(2,)])
    assert_rows(table.read_set_aside(), [("9: 2 x", "not_integer", 3)])


def test_running_job_processes_new_files_until_stopped(spark, inbox):
    table = LiveOrphans(spark, inbox.state)

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while (
            table.table.version() < version
            and time.monotonic() < deadline
            and not job.done()
        ):
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        links_dir = inbox.lines("1:", "2:")
        job = pool.submit(
            streams.follow_orphan_pages, spark, links_dir, inbox.state, every="1 second"
        )
        try:
            wait_for_version(1)
            inbox.lines("2: 1")
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
        job.result()
    assert_rows(table.read(), [(2,)])


def test_league_standings_ignore_stale_fetches(spark, inbox, tmp_path):
    links_dir = inbox.lines("1: 2 2 3", "2:")
    league_path = write_lines(tmp_path / "league.txt", "1234")
    table = LeagueStandings(spark, inbox.state)
    for fetches in [(1, "1: 4", at(5), at())], [
        (2, "1: 3", at(1), at()),
        (3, "2: 1", None, at()),
    ]:
        recrawls_dir = inbox.rows("recrawl_lines", fetches)
        streams.follow_league_standings(
            spark, links_dir, recrawls_dir, inbox.state, league=league_path
        )
        assert_rows(table.read(), [(1, 0, 0), (2, 0, 0), (4, 1, 2)])
    assert_rows(table.table.read(version=1), [(1, 0, 0), (3, 1, 1), (2, 2, 2)])
    assert_rows(table.read_set_aside().select("fetch_id", "reason"), [(3, "undated")])


def test_out_of_order_add_does_not_restore_removed_link(spark, inbox):
    for edits in (
        [(1, 1, 2, "add", at(1)), (2, 1, 3, "remove", at(9)), (3, 1, 4, "touch", at())],
        [(4, 1, 2, "remove", at(1)), (5, 1, 3, "add", at(8)), (6, 1, 1, "add", at(2))],
    ):
        streams.follow_link_state(spark, inbox.edits(*edits), inbox.state)
    table = LiveLinks(spark, inbox.state)
    assert_rows(table.read(), [(1, 1, 6, at(2))])
    assert_rows(table.read_set_aside().select("edit_id", "reason"), [(3, "other_kind")])


def test_late_remove_retracts_affected_trending_windows(spark, inbox):
    adds = [(i, i, 7, "add", at(MINUTES_PER_DAY)) for i in range(5)]
    streams.follow_trending_pages(spark, inbox.edits(*adds), inbox.state)
    assert TrendingPages(spark, inbox.state).read().count() == 4
    edits_dir = inbox.edits(adds[0], (9, 1, 7, "remove", at(MINUTES_PER_DAY - 1)))
    streams.follow_trending_pages(spark, edits_dir, inbox.state)
    assert_rows(
        TrendingPages(spark, inbox.state).read(), [(at(MINUTES_PER_DAY), 7, 5, 0, 5)]
    )


def read_dedup_state_ids(spark, folder, key):
    """Return the sorted ids in each deduplication state store of a streaming table."""
    checkpoint = f"{folder}/checkpoints/table"
    operators = spark.read.load(checkpoint, "state-metadata").filter(
        "operatorName = 'dedupe'"
    )
    states = [
        spark.read.load(checkpoint, "statestore", operatorId=operator.operatorId)
        for operator in operators.collect()
    ]
    return [sorted(row.key[key] for row in state.collect()) for state in states]


def test_expired_edit_ids_are_evicted_without_double_counting(spark, inbox):
    expired = [
        (i, i, 7, "add", at(MINUTES_PER_DAY), at(MINUTES_PER_DAY)) for i in range(5)
    ]
    recent = (8, 8, 7, "add", at(MINUTES_PER_DAY), at(9 * MINUTES_PER_DAY))
    out_of_order = (9, 9, 7, "add", at(MINUTES_PER_DAY), at(8 * MINUTES_PER_DAY))
    for edits in [*expired, recent], [expired[0], recent, out_of_order]:
        edits_dir = inbox.rows("link_edits", edits)
        streams.follow_trending_pages(spark, edits_dir, inbox.state, remember="2 days")
    assert_rows(
        TrendingPages(spark, inbox.state).read().select("page", "n_adds"), [(7, 7)] * 4
    )
    assert read_dedup_state_ids(spark, inbox.state, "edit_id") == [[8, 9]] * 2


def test_expired_page_ids_are_evicted_without_double_counting(spark, inbox):
    expired = (1, "fox", at(), at())
    recent = (2, "owl", at(9 * MINUTES_PER_DAY), at(9 * MINUTES_PER_DAY))
    for titles in [expired, recent], [expired]:
        streams.follow_daily_top_titles(
            spark,
            inbox.titles(*titles),
            inbox.state,
            stop_list=inbox.stop_list,
            remember="2 days",
        )
    counts = DailyTopWords(spark, inbox.state).read().select("word", "cnt")
    assert_rows(counts, [("fox", 1), ("owl", 1)])
    assert read_dedup_state_ids(spark, inbox.state, "page_id") == [[2]] * 2


def test_late_edit_merges_two_sessions(spark, inbox):
    table = EditSessions(spark, inbox.state)
    after_gap = at(90, micros=1)
    edits = [
        (1, 1, 2, "add", at(0)),
        (2, 1, 2, "remove", at(60)),
        (3, 1, 2, "add", after_gap),
    ]
    streams.follow_edit_sessions(spark, inbox.edits(*edits), inbox.state)
    assert table.read().count() == 3
    late_edit = (4, 1, 3, "add", at(30))
    streams.follow_edit_sessions(spark, inbox.edits(edits[1], late_edit), inbox.state)
    assert_rows(
        table.read(), [(1, at(0), at(60), 2, 1, 2), (1, after_gap, after_gap, 1, 0, 1)]
    )


def test_sessions_across_midnight_with_duplicates_and_nulls(spark, inbox, no_broadcast):
    def run_stream(*edits):
        streams.follow_edit_sessions(spark, inbox.edits(*edits), inbox.state)

    old_ts = at(-20_000 * MINUTES_PER_DAY)
    isolated_edit = (4, 2, 5, "remove", at(9 * MINUTES_PER_DAY))
    run_stream(
        (1, None, 2, "add", at()), (2, 1, None, "add", at()), (3, 1, 2, None, at())
    )
    run_stream(
        isolated_edit,
        (5, 1, 2, "add", at(MINUTES_PER_DAY - 20)),
        (6, 1, 3, "add", at(MINUTES_PER_DAY + 40)),
    )
    run_stream(
        (7, 1, 2, "remove", at(MINUTES_PER_DAY + 10)),
        *[(8, 3, 3, "add", old_ts)] * 2,
        (9, 3, 3, "add", None),
    )
    # The session that the previous batch merged into another must stay deleted.
    run_stream(
        isolated_edit,
        (10, 1, 4, "add", at(MINUTES_PER_DAY + 70)),
        (11, 2, 5, "remove", at()),
    )
    expected = [
        (1, at(MINUTES_PER_DAY - 20), at(MINUTES_PER_DAY + 70), 3, 1, 3),
        (2, at(), at(), 0, 1, 1),
        (2, at(9 * MINUTES_PER_DAY), at(9 * MINUTES_PER_DAY), 0, 1, 1),
        (3, old_ts, old_ts, 1, 0, 1),
    ]
    assert_rows(EditSessions(spark, inbox.state).read(), expected)


def test_page_and_first_link_can_arrive_in_either_order(spark, inbox):
    def run_stream(pages, edits):
        titles_dir = inbox.titles(*[(page, "x", at(), at()) for page in pages])
        streams.follow_first_in_links(
            spark, titles_dir, inbox.edits(*edits), inbox.state
        )

    out_of_window = (3, 8, 3, "add", at(MINUTES_PER_DAY, micros=1))
    run_stream(
        [1, 3],
        [(1, 8, 1, "add", at(9)), (2, 8, 2, "add", at(MINUTES_PER_DAY)), out_of_window],
    )
    run_stream([2], [(4, 9, 1, "add", at(0)), (5, 3, 3, "add", at(1))])
    expected = [
        (1, at(), 9, at(0)),
        (2, at(), 8, at(MINUTES_PER_DAY)),
        (3, at(), None, None),
    ]
    assert_rows(FirstInLinks(spark, inbox.state).read(), expected)


def test_first_links_across_midnight_with_duplicates_and_nulls(
    spark, inbox, no_broadcast
):
    def run_stream(pages, edits):
        titles_dir = inbox.titles(
            *[(page, None, created_at, at()) for page, created_at in pages]
        )
        streams.follow_first_in_links(
            spark, titles_dir, inbox.edits(*edits), inbox.state
        )

    table = FirstInLinks(spark, inbox.state)
    end_of_day = at(MINUTES_PER_DAY - 1)
    old_ts = at(-20_000 * MINUTES_PER_DAY)
    run_stream(
        [],
        [
            (1, 8, 3, "add", at(9 * MINUTES_PER_DAY)),
            (2, None, 1, "add", end_of_day),
            (3, 8, 1, "add", None),
        ],
    )
    run_stream(
        [(1, end_of_day), (1, end_of_day), (2, old_ts), (4, None)],
        [(4, 8, None, "add", end_of_day)],
    )
    run_stream(
        [(3, at(8 * MINUTES_PER_DAY))],
        [(6, 7, 1, "add", at(2 * MINUTES_PER_DAY - 1)), (7, 7, 2, "add", old_ts)] * 2,
    )
    run_stream(
        [(2, old_ts)],
        [(5, 9, 1, "add", at(2 * MINUTES_PER_DAY - 1)), (8, 9, 1, None, end_of_day)],
    )
    expected = [
        (1, end_of_day, 9, at(2 * MINUTES_PER_DAY - 1)),
        (2, old_ts, 7, old_ts),
        (3, at(8 * MINUTES_PER_DAY), 8, at(9 * MINUTES_PER_DAY)),
    ]
    assert_rows(table.read(), expected)
    assert_rows(table.table.written_by(table.table.version()).select("page_id"), [(1,)])
