"""A log of edits that later batches may need, kept in shared storage instead of the state store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, unix_micros

from pageweave.functions.dates import MICROS_PER_HOUR
from pageweave.functions.integers import integer_divide
from pageweave.sources.files import HadoopPath, has_success_marker, staged
from pageweave.sources.keyed_table import BatchId
from pageweave.sources.pruning import build_range_filter, read_near, write_sorted

_SCHEMA = (
    "edit_id bigint, src bigint, dst bigint, is_add boolean, micros bigint, day bigint"
)
_MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _epoch_day(micros: Column) -> Column:
    return integer_divide(micros, lit(_MICROS_PER_DAY))


def explode_days(start_micros: Column, end_micros: Column) -> Column:
    """Generate one row per epoch `day` from `start_micros` to `end_micros`, inclusive."""
    return explode(sequence(_epoch_day(start_micros), _epoch_day(end_micros))).alias(
        "day"
    )


def overlaps_period_days(
    periods_df: DataFrame, start_micros: Column, end_micros: Column
) -> Column:
    """Build a predicate for whether the given interval overlaps a day covered by `periods_df`.

    Each period has `first` and `last` time columns. Only distinct days are collected to the driver.
    """
    days_df = periods_df.select(explode_days(col("first"), col("last"))).distinct()
    day_ranges: list[tuple[int, int]] = []
    for (day,) in sorted(days_df.collect()):
        start_day = (
            day_ranges.pop()[0] if day_ranges and day_ranges[-1][1] == day - 1 else day
        )
        day_ranges.append((start_day, day))
    return build_range_filter(
        day_ranges, _epoch_day(start_micros), _epoch_day(end_micros)
    )


class EditLog:
    """An append-only log of valid edits, with one directory per batch and epoch times in `micros`.

    Files are sorted by day and then by `key` ("src" or "dst") to enable data skipping on both.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self._spark = spark
        self._path = path
        self._key = key

    def append(self, edits_df: DataFrame, batch: BatchId) -> DataFrame:
        """Append a batch's edits idempotently and return the rows stored for that batch."""
        batch_dir = self._folder(batch)
        if not has_success_marker(self._spark, batch_dir):
            micros = unix_micros("edited_at")
            log_df = edits_df.select(
                "edit_id",
                "src",
                "dst",
                "is_add",
                micros.alias("micros"),
                _epoch_day(micros).alias("day"),
            )
            with staged(self._spark, batch_dir) as staging_dir:
                write_sorted(log_df, staging_dir, ["day", self._key])
        return self._spark.read.schema(_SCHEMA).parquet(batch_dir)

    def around(
        self, periods_df: DataFrame, without: BatchId | None = None
    ) -> DataFrame:
        """Return a superset of the edits that fall within the given periods.

        `periods_df` should be materialized, with the key column and `first` and `last` times.
        Duplicate rows are retained. Edits from the batch `without` are excluded.
        """
        keys_df = periods_df.select(explode_days(col("first"), col("last")), self._key)
        batch_dirs = [
            f"{self._path}/{name}"
            for name in HadoopPath(self._spark, self._path).names()
        ]
        if without is not None:
            batch_dirs.remove(self._folder(without))
        if not batch_dirs:
            return self._spark.createDataFrame([], _SCHEMA).limit(0).drop("day")
        return read_near(batch_dirs, _SCHEMA, keys_df).drop("day")

    def _folder(self, batch: BatchId) -> str:
        return f"{self._path}/batch={batch.number}"
