"""Tests for keyed tables, staged outputs and scratch tables."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from pageweave.sources import files, scratch
from pageweave.sources.keyed_table import BatchId, KeyedTable
from tests.support.compare import assert_rows, physical_plan
from tests.support.datasets import make_df, read_text_files, write_lines

SCHEMA = "word string, cnt bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["word"], max_changes=2)


def upsert(table, rows, batch=None):
    table.upsert(make_df(table.spark, SCHEMA, rows), batch, deleted=col("cnt").isNull())


def test_upsert_inserts_updates_and_deletes_across_compaction(table):
    assert_rows(table.read(), [])
    expected = {}
    for changes in [
        {"a": 1, "b": 1, None: 1, "never": None},
        {"a": 2, "b": None},
        {"b": 3, None: 3},
        {"a": None, "c": 4},
        {"c": 5},
    ]:
        upsert(table, list(changes.items()))
        expected |= changes
        assert_rows(table.read(), [row for row in expected.items() if row[1]])
    assert_rows(table.read(version=2), [("a", 2), (None, 1)])
    assert_rows(table.written_by(4), [("c", 4)])
    unused_dirs = table.unused_folders()
    assert len(unused_dirs) == 3
    assert not [
        file
        for file in table.read().inputFiles()
        if any(folder in file for folder in unused_dirs)
    ]


def test_small_upserts_do_not_rewrite_large_base(table):
    expected = {str(i): i + 1 for i in range(20_000)}
    upsert(table, list(expected.items()))
    base_files = set(table.read().inputFiles())
    for changes in [{"1": None, "2": 7}, {"2": 8, "3": None}, {"3": 9}, {"new": 1}]:
        upsert(table, list(changes.items()))
        expected |= changes
    assert table.unused_folders() and base_files < set(table.read().inputFiles())
    assert_rows(table.read(), [row for row in expected.items() if row[1]])


def test_lookup_pushes_key_filter_below_merge(spark, table):
    upsert(table, [("a", 1), ("b", 1), ("c", 1), ("d", 1)])
    upsert(table, [("a", 2), ("b", None), ("e", 2)])
    actual = table.lookup(
        make_df(spark, "word string", [("a",), ("a",), ("b",), ("c",)])
    )
    plan = physical_plan(actual)
    assert plan.index("max_by") < plan.index("LeftSemi")
    assert_rows(actual, [("a", 2), ("c", 1)])


def test_unused_folders_excludes_in_progress_commit(table):
    upsert(table, [("a", 1)])
    Path(table.path, "data", f"{2:010d}-being-written").mkdir()
    assert table.unused_folders() == []


def test_upsert_is_idempotent_per_batch(table):
    upsert(table, [("a", 1)], BatchId("feed", 1))
    upsert(table, [("a", 8)], BatchId("feed", 1))
    upsert(table, [("a", 9)], BatchId("feed", 0))
    upsert(table, [("b", 2)], BatchId("other"))
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_manifest_does_not_accumulate_batch_names(table):
    batch_names = [f"batch/{i}" for i in range(4)]
    for i, name in enumerate(batch_names * 2):
        upsert(table, [("a", i)], BatchId(name))
    assert_rows(table.read(), [("a", 3)])
    assert (
        Path(table.path, "manifests", f"{4:010d}.json").read_text().count("batch/") == 1
    )


def test_replace_overwrites_all_rows(spark, table):
    upsert(table, [("a", 1)])
    table.replace(make_df(spark, SCHEMA, [("b", 2)]))
    assert_rows(table.read(), [("b", 2)])


def test_failed_commit_leaves_table_unchanged(spark, table):
    upsert(table, [("a", 1)])
    failing_df = make_df(spark, SCHEMA, [("a", 2)]).withColumn(
        "cnt", raise_error(lit("stop"))
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, BatchId("feed"))
    reopened = KeyedTable(spark, table.path, SCHEMA, ["word"])
    assert not reopened.has_applied(BatchId("feed"))
    assert_rows(reopened.read(), [("a", 1)])


def test_staged_output_does_not_overwrite_concurrent_write(spark, tmp_path):
    target = tmp_path / "output"
    with pytest.raises(FileExistsError), files.staged(
        spark, str(target)
    ) as staging_path:
        write_lines(Path(staging_path) / "part-0", ["second"])
        write_lines(target / "part-0", ["first"])
    assert os.listdir(tmp_path) == ["output"] and os.listdir(target) == ["part-0"]
    assert read_text_files(target) == ["first\n"]


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text_atomic(spark, "first", f"{tmp_path}/note")
    with pytest.raises(FileExistsError):
        files.write_text_atomic(spark, "second", f"{tmp_path}/note")
    assert (tmp_path / "note").read_text() == "first"


def test_scratch_table_is_stored_in_checkpoint_dir_until_scope_exits(spark):
    with scratch.scratch_scope(spark):
        scratch_table = scratch.write_scratch(spark.range(4), total=F.sum("id"))
        assert (scratch_table.count, scratch_table.metrics) == (4, {"total": 6})
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
        assert (
            scratch_table.location.path.startswith(checkpoint_dir)
            and scratch_table.location.exists()
        )
    assert not scratch_table.location.exists()


def test_scratch_table_in_outer_scope_survives_inner_scope_exit(spark):
    with scratch.scratch_scope(spark) as outer_scope:
        inner_table = scratch.write_scratch(spark.range(4))
        with outer_scope():
            outer_table = scratch.write_scratch(inner_table.rows)
    assert not inner_table.location.exists() and outer_table.rows.count() == 4


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "table"
        )


def test_join_does_not_shuffle_bucketed_table(spark):
    bucketed = scratch.write_scratch_bucketed(
        spark.range(50).selectExpr("id", "-id AS value"), "id"
    )
    joined = bucketed.rows.join(spark.range(48, 99).hint("merge"), "id")
    assert (
        physical_plan(joined).count("Exchange") == 1 and not spark.catalog.listTables()
    )
    assert_rows(joined, [(48, -48), (49, -49)])
