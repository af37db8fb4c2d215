"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table cuts the lineage, survives the loss of executors and tells the optimizer its true
size. Each application works in a folder of its own, which is removed when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pageweave.session import get_shuffle_partitions
from pageweave.sources.files import ManagedPath, write_and_read

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@dataclass(frozen=True)
class ScratchTable:
    """A scratch table with its row count and the metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    location: ManagedPath

    def discard(self) -> None:
        """Delete the table's files early. `rows` must not be read afterwards."""
        self.location.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, scratch_root)
    if cache_key not in _application_folders:
        app_dir = ManagedPath(spark, scratch_root, "pageweave")
        app_dir.remove_at_exit()
        _application_folders[cache_key] = app_dir.path
    return _application_folders[cache_key]


def _new_scratch_location(spark: SparkSession, label: str) -> ManagedPath:
    return ManagedPath(
        spark, _scope_folder.get() or _get_application_folder(spark), label
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return _new_scratch_location(spark, label).path


@contextmanager
def _scratch_scope(folder: str | None) -> Iterator[None]:
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[], AbstractContextManager]]:
    """Delete the scratch tables created within the block when it exits.

    Yields a context manager factory that temporarily restores the parent scope. Tables created
    under that context manager outlive the block.
    """
    parent_dir = _scope_folder.get()
    scope_dir = _new_scratch_location(spark, "scope")
    try:
        with _scratch_scope(scope_dir.path):
            yield lambda: _scratch_scope(parent_dir)
    finally:
        scope_dir.remove()


def _write_scratch(
    df: DataFrame,
    write_fn: Callable[[DataFrame, str], DataFrame],
    metrics: dict[str, Column],
) -> ScratchTable:
    location = _new_scratch_location(df.sparkSession, "table")
    observation = Observation()
    metric_cols = [column.alias(name) for name, column in metrics.items()]
    table_df = write_fn(
        df.observe(observation, F.count("*").alias("_rows"), *metric_cols),
        location.path,
    )
    metric_values = observation.get
    return ScratchTable(table_df, metric_values.pop("_rows"), metric_values, location)


def write_scratch(df: DataFrame, **metrics: Column) -> ScratchTable:
    """Write `df` as a scratch table, computing the `metrics` aggregates in the same pass."""
    return _write_scratch(df, write_and_read, metrics)


def write_scratch_bucketed(df: DataFrame, key: str) -> ScratchTable:
    """Write `df` bucketed by `key`, so joins and aggregations on `key` do not shuffle this table.

    The write does not shuffle either: each task writes one file per bucket that it has rows for.
    This suits tables with few, large rows.
    """
    spark = df.sparkSession
    table_name = f"pageweave_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))

    def write_bucketed(observed_df: DataFrame, path: str) -> DataFrame:
        writer = observed_df.write.bucketBy(
            min(get_shuffle_partitions(spark), max_buckets), key
        )
        writer.saveAsTable(table_name, "parquet", path=path)
        # Bucketing metadata comes only from the catalog, but the plan retains it after the drop.
        table_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        return table_df

    return _write_scratch(df, write_bucketed, {})


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate `df` once by writing it to a scratch table and reading it back."""
    return write_scratch(df).rows
