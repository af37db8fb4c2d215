"""Streaming join of new pages to their first inbound link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from pageweave.functions.dates import MICROS_PER_HOUR
from pageweave.operators.edits import valid_edits
from pageweave.operators.joins import side_join, total_bytes
from pageweave.sources.keyed_table import BatchId
from pageweave.sources.scratch import materialize, write_scratch
from pageweave.streaming.edit_log import EditLog, overlaps_period_days
from pageweave.streaming.live_table import LiveTable


class FirstInLinks(LiveTable):
    """Each dated page with its first link from another page within `horizon_micros` of creation.

    Either side may arrive first and lateness is unbounded. A stream-stream join would therefore
    keep all adds in state indefinitely, with a popular page's adds skewed into one task. Adds are
    appended to a log instead, which is read only for new pages and the days within their horizon.
    Existing pages are joined only to the current batch's adds. Pages and adds whose date ranges
    cannot overlap are filtered out before the shuffle.
    """

    schema = (
        "page_id bigint, created_at timestamp, first_src bigint, linked_at timestamp, "
        "edit_id bigint"
    )
    keys = ("page_id",)
    horizon_micros = 24 * MICROS_PER_HOUR

    def sinks(self, titles: DataFrame, edits: DataFrame) -> list[DataStreamWriter]:
        """Build the sinks for a stream of title rows and a stream of link edits."""
        pages = titles.select("page_id", "created_at").dropna()
        adds = valid_edits(edits).filter(col("is_add") & (col("src") != col("dst")))
        events = pages.unionByName(adds, allowMissingColumns=True)
        return [self._each_batch(events, self._match_pages)]

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch, without the `edit_id` tie-breaker."""
        return super().read().drop("edit_id")

    def _known_pages(self, batch_pages: DataFrame, adds: DataFrame) -> DataFrame:
        """Look up stored pages that recur in this batch or may have a new add in their horizon."""
        if not self.table.version():
            return self.table.read()
        created = unix_micros("created_at")
        micros = col("micros")
        page_ranges = batch_pages.select(
            "page_id", created.alias("first"), created.alias("last")
        )
        lookup_ranges = page_ranges.union(
            adds.select("dst", micros - self.horizon_micros, micros)
        )
        in_range = overlaps_period_days(lookup_ranges, created, created)
        return self.table.lookup(lookup_ranges.select("page_id"), where=in_range)

    def _match_pages(self, events: DataFrame, batch: BatchId) -> None:
        log = EditLog(self.spark, f"{self.folder}/adds", "dst")
        adds = log.append(events.filter(col("edit_id").isNotNull()), batch)
        page_cols = ["page_id", "created_at"]
        batch_pages = materialize(events.select(page_cols).dropna())
        stored_pages = self._known_pages(batch_pages, adds)

        link = struct("linked_at", "edit_id", "first_src")
        stored_link = F.min(when(col("edit_id").isNotNull(), link)).alias("best")
        flagged_pages = stored_pages.withColumn("is_known", lit(True))
        combined = flagged_pages.unionByName(batch_pages, allowMissingColumns=True)
        affected = combined.groupBy(page_cols).agg(
            stored_link, (count("is_known") == 0).alias("is_new")
        )
        size_bytes = total_bytes(affected.select(page_cols))
        pages = write_scratch(affected, n_new=count_if("is_new"), size=size_bytes)
        if not pages.count:
            return

        created = unix_micros("created_at")
        micros = col("micros")
        deadline = created + self.horizon_micros
        range_cols = (
            col("page_id").alias("dst"),
            created.alias("first"),
            deadline.alias("last"),
        )
        adds = adds.filter(
            overlaps_period_days(pages.rows.select(*range_cols), micros, micros)
        ).drop("day")
        if pages.metrics["n_new"]:
            adds = adds.union(
                log.around(
                    pages.rows.filter("is_new").select(*range_cols), without=batch
                )
            )
        candidates = adds.withColumnsRenamed({"dst": "page_id", "src": "first_src"})
        matches = (
            side_join(
                candidates,
                pages.rows.select(page_cols),
                ["page_id"],
                size=pages.metrics["size"],
            )
            .filter(micros.between(created, deadline))
            .withColumn("linked_at", timestamp_micros("micros"))
            .groupBy("page_id")
            .agg(F.min(link).alias("offered"))
        )
        first_link = least("best", "offered")
        changes = (
            pages.rows.join(matches, "page_id", "left")
            .filter(col("is_new") | ~first_link.eqNullSafe(col("best")))
            .select(*page_cols, first_link.alias("first"))
        )
        self.table.upsert(changes.select(*page_cols, "first.*"), batch)
