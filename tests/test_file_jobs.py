"""End-to-end tests of the title and link file jobs against exact, hand-computed text output."""

import os
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from pageweave.errors import MalformedInputError, OutputExistsError
from pageweave.jobs import batch, link_jobs, title_jobs
from pageweave.plans.catalog import catalog
from pageweave.sources.files import read_quarantine
from pageweave.sources.text import read_lines
from tests.support.compare import assert_rows, rows
from tests.support.datasets import at, read_text_files, write_dataset, write_lines

TITLES = ["The_Red_Fox", "Red_Fox_(film)", "red-fox:_a_story", "_RED", "", "..."]
TITLES += ["O'Neil_&_Sons", "Éclair/éclair"]
LINKS = ["1: 2 3 3", "2: 3 9", "3: 2", "4: 4", "5:", "6: 3 9", "7: 2", "10:"]


@pytest.fixture
def paths(tmp_path):
    for name, lines in [("titles", TITLES), ("links", LINKS)]:
        write_lines(tmp_path / name / "a.txt", lines[:3])
        write_lines(tmp_path / name / "b.txt", lines[3:])
    (tmp_path / "results").mkdir()
    return SimpleNamespace(
        titles=str(tmp_path / "titles"),
        links=str(tmp_path / "links"),
        stop_list=write_lines(tmp_path / "stop.txt", ["the", "", "a", "of"]),
        league=write_lines(tmp_path / "league.txt", ["3", "2", "009", "4", "4", "42"]),
        output=str(tmp_path / "results" / "output"),
    )


def test_title_count(spark, paths):
    title_jobs.title_count(spark, paths.titles, paths.output, stop_list=paths.stop_list)
    expected = (
        "\t4\n&\t1\nfilm\t1\nfox\t3\no'neil\t1\nred\t4\nsons\t1\nstory\t1\néclair\t2\n"
    )
    assert read_text_files(paths.output) == [expected]


def test_title_count_with_delimiter_file(spark, paths, tmp_path):
    titles_path = write_lines(tmp_path / "one.txt", ["a_b^C]the"])
    delimiters_path = write_lines(tmp_path / "delimiters.txt", ["^]"])
    title_jobs.title_count(
        spark,
        titles_path,
        paths.output,
        stop_list=paths.stop_list,
        delimiters=delimiters_path,
    )
    assert read_text_files(paths.output) == ["a_b\t1\nc\t1\n"]


@pytest.mark.parametrize(
    ("n", "text"), [(4, "story\t1\néclair\t2\nfox\t3\nred\t4\n"), (0, "")]
)
def test_top_titles(spark, paths, n, text):
    title_jobs.top_titles(
        spark, paths.titles, paths.output, stop_list=paths.stop_list, n=n
    )
    assert read_text_files(paths.output) == [text]


@pytest.mark.parametrize(
    ("n", "values"),
    [
        (4, [2, 10, 1, 4, 1]),
        (7, [1, 13, 1, 4, 2]),
        (10, [1, 14, 1, 4, 1]),
        (0, [""] * 5),
    ],
)
def test_top_title_statistics(spark, paths, n, values):
    title_jobs.top_title_statistics(
        spark, paths.titles, paths.output, stop_list=paths.stop_list, n=n
    )
    expected = "Mean\t{}\nSum\t{}\nMin\t{}\nMax\t{}\nVar\t{}\n".format(*values)
    assert read_text_files(paths.output) == [expected]


def test_orphan_pages_are_sorted_numerically(spark, paths):
    link_jobs.orphan_pages(spark, paths.links, paths.output, strict=True)
    assert read_text_files(paths.output) == ["1\n5\n6\n7\n10\n"]


def test_top_popular_links(spark, paths):
    link_jobs.top_popular_links(spark, paths.links, paths.output, n=5)
    assert read_text_files(paths.output) == ["10\t0\n4\t1\n9\t2\n2\t3\n3\t4\n"]


@pytest.mark.parametrize(("as_written", "second_rank"), [(False, 1), (True, 0)])
def test_popularity_league(spark, paths, as_written, second_rank):
    link_jobs.popularity_league(
        spark, paths.links, paths.output, league=paths.league, as_written=as_written
    )
    assert read_text_files(paths.output) == [f"4\t0\n9\t{second_rank}\n2\t2\n3\t3\n"]


def add_malformed_links(tmp_path):
    # Synthetic lines that are deliberately malformed.
    write_lines(tmp_path / "links" / "c.txt", ["8: 1 x", "8: 1 x", ""])


def test_malformed_lines_are_skipped_entirely_and_quarantined(spark, paths, tmp_path):
    add_malformed_links(tmp_path)
    link_jobs.orphan_pages(spark, paths.links, paths.output)
    assert read_text_files(paths.output) == ["1\n5\n6\n7\n10\n"]
    expected = [("8: 1 x", 2, "not_integer", 3), ("", 1, "blank", None)]
    assert_rows(read_quarantine(spark, paths.output), expected)


def test_strict_mode_fails_without_partial_output(spark, paths, tmp_path):
    add_malformed_links(tmp_path)
    with pytest.raises(MalformedInputError, match="3 malformed"):
        link_jobs.popularity_league(
            spark, paths.links, paths.output, league=paths.league, strict=True
        )
    assert os.listdir(tmp_path / "results") == []


def test_existing_output_raises_and_is_not_overwritten(spark, paths):
    with pytest.raises(OutputExistsError):
        link_jobs.orphan_pages(spark, paths.links, paths.titles)
    assert sorted(os.listdir(paths.titles)) == ["a.txt", "b.txt"]


def test_rejects_negative_n(spark, paths):
    with pytest.raises(ValueError, match="negative"):
        title_jobs.top_titles(
            spark, paths.titles, paths.output, stop_list=paths.stop_list, n=-1
        )
    with pytest.raises(ValueError, match="negative"):
        link_jobs.top_popular_links(spark, paths.links, paths.output, n=-1)


def test_in_degree_overwrites_output_only_on_success(spark, paths, tmp_path):
    link_jobs.in_degree(spark, paths.links, paths.output)
    link_jobs.in_degree(
        spark, write_lines(tmp_path / "new.txt", ["1: 2"]), paths.output
    )
    assert_rows(spark.read.text(paths.output), [("1\t0",), ("2\t1",)])
    unrelated_file = write_lines(
        tmp_path / "results" / "output" / "notes.txt", ["not a count"]
    )
    link_jobs.in_degree(
        spark, write_lines(tmp_path / "newer.txt", ["1: 2 2"]), paths.output
    )
    assert os.path.exists(unrelated_file)
    add_malformed_links(tmp_path)
    with pytest.raises(MalformedInputError):
        link_jobs.in_degree(spark, paths.links, paths.output, strict=True)
    assert_rows(link_jobs.read_in_degree(spark, paths.output), [(1, 0), (2, 2)])


def test_restarted_batch_reruns_only_incomplete_jobs(spark, paths, tmp_path):
    def run_batch(output, league):
        return batch.run_all_jobs(
            spark,
            paths.titles,
            paths.links,
            output,
            stop_list=paths.stop_list,
            league=league,
            n=5,
        )

    with pytest.raises(batch.BatchFailedError) as exc_info:
        run_batch(paths.output, str(tmp_path / "no-such-league.txt"))
    assert list(exc_info.value.report.failed) == ["popularity_league"]
    assert not os.path.exists(f"{paths.output}/popularity_league")

    write_lines(
        tmp_path / "results" / "output" / "popularity_league" / "part-0", ["half a li"]
    )
    report = run_batch(paths.output, paths.league)
    assert report.written == ["popularity_league"]
    assert report.kept == exc_info.value.report.written

    baseline_output = str(tmp_path / "uninterrupted")
    run_batch(baseline_output, paths.league)
    expected = rows(batch.read_batch_output(spark, baseline_output))
    assert rows(batch.read_batch_output(spark, paths.output)) == expected


def test_strict_batch_scans_malformed_dump_once(spark, paths, tmp_path, monkeypatch):
    add_malformed_links(tmp_path)
    monkeypatch.setattr(link_jobs, "scan_dump", Mock(wraps=link_jobs.scan_dump))
    side_inputs = {"stop_list": paths.stop_list, "league": paths.league}
    with pytest.raises(batch.BatchFailedError) as exc_info:
        batch.run_all_jobs(
            spark, paths.titles, paths.links, paths.output, strict=True, **side_inputs
        )
    assert (
        len(exc_info.value.report.failed) == 4 and link_jobs.scan_dump.call_count == 1
    )


def test_strips_bom_only_at_start_of_file(spark, tmp_path):
    path = write_lines(tmp_path / "marked.txt", ["\ufeffa", "\ufeffb"])
    assert_rows(read_lines(spark, path), [("a",), ("\ufeffb",)])


@pytest.mark.parametrize("lines", [["\ufeffRed", "red red"], ["red red", "\ufeffRed"]])
def test_generated_files_preserve_leading_bom_in_words(spark, tmp_path, lines):
    titles = [(page, None, line, None, at()) for page, line in enumerate(lines)]
    folder = write_dataset(tmp_path, title_lines=titles)
    for name in ("title_count", "top_titles", "stream_title_count"):
        assert_rows(catalog()[name].run(spark, folder), [("red", 2), ("\ufeffred", 1)])


def test_saved_counts_preserve_edge_case_kinds_and_keys(spark, tmp_path):
    expected = [(1, "", "a", 1), (1, "007", "\ufeffb", 2), (1, "007", "\ufeffc", 3)]
    lines = [(run, kind, f"{key}\t{count}") for run, kind, key, count in expected]
    folder = write_dataset(tmp_path, count_lines=lines)
    assert_rows(catalog()["scan_key_value"].run(spark, folder), expected)
