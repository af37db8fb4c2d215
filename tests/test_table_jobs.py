"""Tests for the side outputs and rerun behavior of table jobs."""

from collections import Counter

import pytest

from pageweave.errors import MalformedInputError
from pageweave.jobs import link_tables, recrawls, saved_counts, word_tables
from pageweave.operators.links import explode_links
from pageweave.operators.recrawled_tables import InLinkCounts, link_list_table
from pageweave.operators.vocabulary import stop_word_candidates
from pageweave.sources.files import read_quarantine
from pageweave.sources.text import read_adjacency, read_stop_list
from tests.support.brute_force import ReferenceGraph
from tests.support.compare import assert_rows, physical_plan, rows
from tests.support.datasets import (
    at,
    read_rows,
    read_text_files,
    write_lines,
    write_table,
)


def test_adjacency_and_quarantine_counts_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    dump = f"{awkward_dir}/link_lines.parquet"
    output = str(tmp_path / "adjacency")
    with pytest.raises(MalformedInputError):
        link_tables.load_adjacency(spark, dump, output, strict=True)
    assert not list(tmp_path.iterdir())

    counts = link_tables.load_adjacency(spark, dump, output)
    assert counts == (
        spark.read.parquet(output).count(),
        read_quarantine(spark, output).count(),
    )
    assert counts == link_tables.audit_link_lines(spark, dump, str(tmp_path / "audit"))
    raw_rows = Counter(read_rows(awkward_dir, "link_lines"))
    assert sum(counts) == raw_rows.total()
    assert (
        rows(read_quarantine(spark, output).select("line_id", "site", "line"))
        <= raw_rows
    )


def test_page_table_contains_sources_and_targets(spark, awkward_dir, tmp_path):
    link_tables.export_graph(
        spark, f"{awkward_dir}/link_lines.parquet", f"{tmp_path}/graph"
    )
    pages = [(page,) for page in ReferenceGraph.of_dataset(awkward_dir).pages]
    assert_rows(spark.read.parquet(f"{tmp_path}/graph/pages"), pages)


@pytest.mark.usefixtures("many_partitions")
def test_backlink_files_read_back_as_reversed_graph(spark, awkward_dir, tmp_path):
    dump = f"{awkward_dir}/link_lines.parquet"
    output = f"{tmp_path}/backlinks"
    link_tables.export_backlinks(spark, dump, output, sources_per_line=7)
    reversed_links = {
        (dst, src) for src, dst in ReferenceGraph.of_dataset(awkward_dir).listings
    }
    assert_rows(explode_links(read_adjacency(spark, f"{output}/text")), reversed_links)

    hub_rows = (
        spark.read.parquet(f"{output}/table")
        .filter("page = 7")
        .orderBy("line_no")
        .collect()
    )
    sources = sorted(src for dst, src in reversed_links if dst == 7)
    chunks = [sources[start : start + 7] for start in range(0, len(sources), 7)]
    assert [row.line for row in hub_rows] == [
        "7: " + " ".join(map(str, chunk)) for chunk in chunks
    ]


def test_link_history_export_quarantines_invalid_edits(spark, tmp_path):
    edits = [(1, 1, 2, "add", at(), at()), (2, None, 2, "add", at(), at())]
    edits += [(3, 1, 2, "ADD", at(), at()), (4, 1, 2, "remove", None, at())]
    edits_path = write_table(tmp_path / "edits.parquet", "link_edits", edits)
    link_tables.export_link_history(spark, edits_path, f"{tmp_path}/history")
    rejected = read_quarantine(spark, f"{tmp_path}/history").select("edit_id", "reason")
    assert_rows(rejected, [(2, "missing_page"), (3, "other_kind"), (4, "undated")])


def run_on_titles(job, spark, input_dir, output, **options):
    titles = f"{input_dir}/title_lines.parquet"
    stop_words = f"{input_dir}/stop_words.parquet"
    job(spark, titles, str(output), stop_words=stop_words, **options)
    return str(output)


def test_vocabulary_files_are_globally_sorted_by_position(spark, small_dir, tmp_path):
    output = run_on_titles(
        word_tables.publish_vocabulary, spark, small_dir, tmp_path / "words"
    )
    vocabulary_rows = spark.read.parquet(f"{output}/table").orderBy("pos").collect()
    file_contents = read_text_files(f"{output}/text")
    assert len(file_contents) > 1
    assert "".join(file_contents) == "".join(
        f"{row.word}\t{row.cnt}\n" for row in vocabulary_rows
    )


def test_extended_stop_list_leaves_no_candidates(spark, small_dir, tmp_path):
    output = run_on_titles(
        word_tables.extend_stop_list, spark, small_dir, tmp_path / "stop"
    )
    assert not spark.read.parquet(f"{output}/candidates").isEmpty()
    titles = spark.read.parquet(f"{small_dir}/title_lines.parquet")
    assert stop_word_candidates(
        titles, read_stop_list(spark, f"{output}/stop_list")
    ).isEmpty()


def test_word_lookup_uses_partition_pruning(spark, awkward_dir, tmp_path):
    index_path = run_on_titles(
        word_tables.build_word_index, spark, awkward_dir, tmp_path / "index"
    )
    matches = word_tables.read_word_index(spark, index_path, "éclair")
    assert rows(matches) == rows(
        word_tables.read_word_index(spark, index_path).filter("word = 'éclair'")
    )
    assert rows(matches) and "PartitionFilters: [isnotnull(bucket" in physical_plan(
        matches
    )
    word_tables.look_up_word(spark, index_path, "éclair", f"{tmp_path}/found")
    assert rows(spark.read.parquet(f"{tmp_path}/found")) == rows(matches)


def test_malformed_count_lines_are_quarantined_with_run_id(spark, tmp_path):
    # The line without a tab is intentionally malformed.
    write_lines(
        tmp_path / "runs/run_id=4/key_kind=word/part-0", ["\t3", '"fox\t2', "no tab"]
    )
    saved_counts.load_saved_counts(spark, f"{tmp_path}/runs", f"{tmp_path}/table")
    expected = [(4, "word", "", 3), (4, "word", '"fox', 2)]
    assert_rows(spark.read.parquet(f"{tmp_path}/table"), expected)
    assert_rows(
        read_quarantine(spark, f"{tmp_path}/table"), [(4, "word", "no tab", "no_tab")]
    )


def test_merging_counts_is_idempotent(spark, tmp_path):
    lines = [
        (1, "word", "fox\t5"),
        (2, "word", "fox\t-1"),
        (2, "word", "owl\t2"),
        (2, "word", "x"),
    ]
    saved_path = write_table(tmp_path / "saved.parquet", "count_lines", lines)
    write_table(
        tmp_path / "title_lines.parquet",
        "title_lines",
        [(1, None, "Red_Fox", None, at())],
    )
    write_table(tmp_path / "stop_words.parquet", "stop_words", [])
    table_path = f"{tmp_path}/totals"
    for _ in range(2):
        saved_counts.merge_saved_totals(spark, saved_path, table_path, batch="old/runs")
        run_on_titles(
            saved_counts.merge_title_totals, spark, tmp_path, table_path, batch="july"
        )
    totals = saved_counts.word_totals_table(spark, table_path)
    assert totals.version() == 2
    assert_rows(totals.read(), [("fox", 5), ("owl", 2), ("red", 1)])
    assert_rows(
        read_quarantine(spark, table_path).select("line", "batch"), [("x", "old/runs")]
    )


@pytest.fixture
def crawl(tmp_path):
    """Return the paths of a link dump, a batch of newer fetches and a batch of older fetches."""
    dump = [
        (2, None, "1: 3"),
        (1, None, "1: 2 9"),
        (3, None, "2: 3"),
        (4, None, "4: 2"),
    ]
    newer = [(1, "1: 4 4", at(5), at()), (2, "5:", at(5), at()), (3, "4:", None, at())]
    older = [
        (9, "1: 8", at(1), at()),
        (8, "2: 1", at(1), at()),
        (7, "5: 6", at(5), at()),
    ]
    return (
        write_table(tmp_path / "dump.parquet", "link_lines", dump),
        write_table(tmp_path / "newer.parquet", "recrawl_lines", newer),
        write_table(tmp_path / "older.parquet", "recrawl_lines", older),
    )


def test_older_fetch_does_not_overwrite_newer_fetch(spark, crawl, tmp_path):
    dump, newer, older = crawl
    table_path = f"{tmp_path}/lists"
    for i, batch_path in enumerate([newer, older, newer]):
        recrawls.merge_recrawls(
            spark, dump, batch_path, table_path, batch=f"delivery {i}"
        )
    table = link_list_table(spark, table_path)
    assert table.version() == 3
    expected = [(1, [4, 4], 1), (2, [1], 8), (4, [2], None), (5, [6], 7)]
    assert_rows(table.read().drop("fetched_at"), expected)
    assert_rows(
        read_quarantine(spark, table_path).select("reason").distinct(), [("undated",)]
    )


def test_incremental_counts_match_full_recompute_after_failure(
    spark, crawl, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    dump, newer, older = crawl
    table_path = f"{tmp_path}/counts"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(InLinkCounts, "_follow", raise_interrupted)
        recrawls.refresh_in_degree(spark, dump, newer, table_path, batch="newer")
    for _ in range(2):
        recrawls.refresh_in_degree(spark, dump, older, table_path, batch="older")
    counts = InLinkCounts(spark, table_path)
    assert counts.table.version() == 3
    assert_rows(counts.read(), [(1, 1), (2, 1), (4, 2), (5, 0), (6, 1)])
