"""Jobs that apply batches of recrawled pages to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pageweave.operators.recrawled_tables import (
    DUMP_BATCH,
    InLinkCounts,
    link_list_table,
    upsert_newer_fetches,
)
from pageweave.operators.recrawls import link_lists, rejected_fetches, valid_fetches
from pageweave.sources.dataset import read_adjacency_table, read_table
from pageweave.sources.files import quarantine_batch
from pageweave.sources.scratch import scratch_scope


def _read_valid_recrawls(
    spark: SparkSession, path: str, table: str, batch: str
) -> DataFrame:
    lines = read_table(spark, "recrawl_lines", path)
    quarantine_batch(rejected_fetches(lines), table, batch)
    return valid_fetches(lines)


def merge_recrawls(
    spark: SparkSession, link_lines: str, recrawl_lines: str, table: str, *, batch: str
) -> None:
    """Upsert a named batch of recrawls into the link list table, initialized from the dump."""
    target_table = link_list_table(spark, table)
    dump = link_lists(read_adjacency_table(spark, link_lines))
    target_table.upsert(
        dump.withColumns({"fetched_at": lit(None), "fetch_id": lit(None)}), DUMP_BATCH
    )
    with scratch_scope(spark):
        upsert_newer_fetches(
            target_table, _read_valid_recrawls(spark, recrawl_lines, table, batch)
        )


def refresh_in_degree(
    spark: SparkSession, link_lines: str, recrawl_lines: str, table: str, *, batch: str
) -> None:
    """Apply a named batch of recrawls to the stored in-link counts, initialized from the dump."""
    counts = InLinkCounts(spark, table)
    counts.load_dump(read_adjacency_table(spark, link_lines))
    counts.apply(_read_valid_recrawls(spark, recrawl_lines, table, batch))
