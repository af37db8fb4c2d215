"""Persistent link lists and in-link counts, updated incrementally from recrawls.

Recrawl batches may arrive out of order and more than once: a fetch is only applied if it is newer
than the stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pageweave.operators.joins import lookup_join
from pageweave.operators.leagues import filter_league_pages
from pageweave.operators.links import explode_page_mentions
from pageweave.operators.recrawls import FETCH_SCHEMA, newer_fetches
from pageweave.operators.saved_counts import compute_upsert_totals
from pageweave.sources.files import has_success_marker, staged
from pageweave.sources.keyed_table import BatchId, KeyedTable
from pageweave.sources.pruning import read_near, write_sorted
from pageweave.sources.scratch import scratch_scope, write_scratch

DUMP_BATCH = BatchId("dump")
_FETCHES = "fetches"
_MENTIONS_SCHEMA = "src bigint, page bigint, w bigint"


def link_list_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of link lists keyed by page, with fetch metadata where available."""
    return KeyedTable(spark, path, FETCH_SCHEMA, ["page"])


def upsert_newer_fetches(table: KeyedTable, fetches: DataFrame) -> None:
    """Upsert fetches newer than their page's stored row; skip the commit if there are none."""
    updates = write_scratch(
        newer_fetches(fetches, table.lookup(fetches.select("page")))
    )
    if updates.count:
        table.upsert(updates.rows)


class InLinkCounts:
    """Persistent in-link counts, updated incrementally and optionally restricted to a `league`.

    The counts table records the last fetch table version applied to it, so if a run fails between
    the two commits, the next run completes the update.
    """

    def __init__(
        self, spark: SparkSession, folder: str, league: DataFrame | None = None
    ) -> None:
        self._spark = spark
        self._league = league
        self._dump_path = f"{folder}/dump"
        self._fetches = link_list_table(spark, f"{folder}/fetches")
        schema = "page bigint, cnt bigint, mentions bigint"
        self.table = KeyedTable(spark, folder, schema, ["page"])

    def read(self, version: int | None = None) -> DataFrame:
        """Read `page` and `cnt` at `version` (default: latest); version 1 holds the dump's counts."""
        return self.table.read(version).drop("mentions")

    def load_dump(self, adjacency: DataFrame) -> None:
        """Initialize the counts from a dump, unless one has already been loaded."""
        if not has_success_marker(self._spark, self._dump_path):
            with staged(self._spark, self._dump_path) as staging_dir:
                write_sorted(self._mentions(adjacency), staging_dir, ["src"])
        self.table.upsert(
            self._totals(self._dump().withColumn("sign", lit(1))), DUMP_BATCH
        )

    def apply(self, fetches: DataFrame) -> None:
        """Apply valid fetches: subtract the links they replace and add the new ones."""
        with scratch_scope(self._spark):
            upsert_newer_fetches(self._fetches, fetches)
            last_applied_version = max(self.table.progress(_FETCHES), 0)
            for version in range(last_applied_version + 1, self._fetches.version() + 1):
                self._follow(version)

    def _mentions(self, adjacency: DataFrame, *passthrough_cols: str) -> DataFrame:
        mentions = explode_page_mentions(
            adjacency, col("page").alias("src"), *passthrough_cols
        )
        return (
            mentions
            if self._league is None
            else filter_league_pages(mentions, self._league)
        )

    def _dump(self) -> DataFrame:
        return self._spark.read.schema(_MENTIONS_SCHEMA).parquet(self._dump_path)

    @staticmethod
    def _totals(signed_mentions: DataFrame) -> DataFrame:
        in_links = F.sum(col("w") * col("sign"))
        return signed_mentions.groupBy("page").agg(
            in_links.alias("cnt"), F.sum("sign").alias("mentions")
        )

    def _follow(self, version: int) -> None:
        """Update the counts with the fetch table's changes from `version - 1` to `version`."""
        new_fetches = self._fetches.written_by(version)
        prev_fetches = self._fetches.lookup(new_fetches.select("page"), version - 1)
        retractions = prev_fetches.withColumn("sign", lit(-1))
        fetch_mentions = self._mentions(
            new_fetches.withColumn("sign", lit(1)).unionByName(retractions), "sign"
        )
        first_fetched = (
            new_fetches.join(prev_fetches, "page", "left_anti")
            .select("page")
            .toDF("src")
        )
        pruned_dump = read_near(
            [self._dump_path], _MENTIONS_SCHEMA, new_fetches.select("page").toDF("src")
        )
        dump_mentions = lookup_join(pruned_dump, first_fetched, ["src"], "left_semi")
        signed_mentions = fetch_mentions.unionByName(
            dump_mentions.withColumn("sign", lit(-1))
        )

        has_changed = (col("cnt") != 0) | (col("mentions") != 0)
        updates = compute_upsert_totals(
            self.table, self._totals(signed_mentions).filter(has_changed)
        )
        self.table.upsert(
            updates, BatchId(_FETCHES, version), deleted=col("mentions") == 0
        )
