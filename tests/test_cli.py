"""Tests for the command-line interface."""

import pytest

from pageweave import cli
from tests.support.compare import assert_rows
from tests.support.datasets import read_text_files, write_lines


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_job_succeeds_then_fails_when_output_exists(tmp_path, capsys):
    links_path = write_lines(tmp_path / "links.txt", ["1: 2 2 3"])
    command = [
        "top-popular-links",
        links_path,
        f"{tmp_path}/top",
        "--n",
        "2",
        "--strict",
    ]
    assert cli.main(command) == 0
    assert read_text_files(tmp_path / "top") == ["3\t1\n2\t2\n"]
    assert cli.main(command) == 1
    assert "already exists" in capsys.readouterr().err


def test_fails_on_missing_input(tmp_path):
    assert cli.main(["orphan-pages", f"{tmp_path}/nowhere", f"{tmp_path}/orphans"]) == 1


def test_exits_on_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["title-count", "titles", "output"])
    assert "--stop-list" in capsys.readouterr().err


def test_lists_and_runs_queries_by_name(spark, small_dir, tmp_path, capsys):
    assert cli.main(["list-queries"]) == 0
    assert "global_popularity_rank" in capsys.readouterr().out
    assert (
        cli.main(["query", "global_popularity_rank", small_dir, f"{tmp_path}/ranks"])
        == 0
    )
    assert "count_level" in spark.read.parquet(f"{tmp_path}/ranks").columns
    assert cli.main(["query", "no_such_query", small_dir, f"{tmp_path}/nothing"]) == 1


def test_exports_live_table_as_plain_parquet(spark, tmp_path):
    write_lines(tmp_path / "arrivals" / "first.txt", ["1: 2", "3:"])
    export_command = ["export-table", f"{tmp_path}/live", f"{tmp_path}/orphans"]
    assert cli.main(export_command) == 1
    assert (
        cli.main(["follow-orphan-pages", f"{tmp_path}/arrivals", f"{tmp_path}/live"])
        == 0
    )
    assert cli.main(export_command) == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/orphans"), [(1,), (3,)])
