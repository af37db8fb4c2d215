"""Jobs that load and merge the count files written by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pageweave.operators.saved_counts import compute_upsert_totals, saved_word_totals
from pageweave.operators.words import count_words
from pageweave.sources.dataset import read_table, read_titles
from pageweave.sources.files import publish_table, quarantine_batch
from pageweave.sources.keyed_table import BatchId, KeyedTable
from pageweave.sources.line_formats import malformed_count_lines, valid_count_lines
from pageweave.sources.scratch import scratch_scope
from pageweave.sources.text import read_run_lines


def load_saved_counts(spark: SparkSession, runs: str, output: str) -> None:
    """Load count files from `run_id=.../key_kind=...` partition directories into a typed table."""
    lines = read_run_lines(spark, runs)
    publish_table(
        valid_count_lines(lines), output, rejected=malformed_count_lines(lines)
    )


def word_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of running totals, keyed by word."""
    return KeyedTable(spark, path, "word string, cnt bigint", ["word"])


def _upsert_counts(totals: KeyedTable, counts: DataFrame, batch: str) -> None:
    if not totals.has_applied(BatchId(batch)):
        with scratch_scope(totals.spark):
            totals.upsert(compute_upsert_totals(totals, counts), BatchId(batch))


def merge_saved_totals(
    spark: SparkSession, count_lines: str, table: str, *, batch: str
) -> None:
    """Idempotently add a named batch of saved word counts to the running totals."""
    lines = read_table(spark, "count_lines", count_lines).filter(
        col("key_kind") == "word"
    )
    quarantine_batch(malformed_count_lines(lines), table, batch)
    _upsert_counts(
        word_totals_table(spark, table),
        saved_word_totals(valid_count_lines(lines)),
        batch,
    )


def merge_title_totals(
    spark: SparkSession, titles: str, table: str, *, stop_words: str, batch: str
) -> None:
    """Idempotently add the word counts of a named batch of titles to the running totals."""
    counts = count_words(*read_titles(spark, titles, stop_words))
    _upsert_counts(word_totals_table(spark, table), counts, batch)


def read_last_merge_changes(spark: SparkSession, table: str) -> DataFrame:
    """Return each word's total before the last merge, the delta it added, and the current total."""
    totals = word_totals_table(spark, table)
    previous_totals = totals.read(max(totals.version() - 1, 0)).withColumnRenamed(
        "cnt", "saved_cnt"
    )
    return (
        totals.read()
        .join(previous_totals, "word", "left")
        .fillna(0, ["saved_cnt"])
        .select(
            "word", "saved_cnt", (col("cnt") - col("saved_cnt")).alias("new_cnt"), "cnt"
        )
    )
