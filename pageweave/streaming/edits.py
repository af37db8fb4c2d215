"""Live tables that aggregate the edit stream in Spark's state store: live links, trending pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct
from pyspark.sql.streaming import DataStreamWriter

from pageweave.operators.edits import rejected_edits, valid_edits
from pageweave.streaming.inputs import deduplicate_stream
from pageweave.streaming.live_table import LiveTable


class LiveLinks(LiveTable):
    """Live table of links whose latest edit is an add.

    Removes are also kept in state, so an older add that arrives late cannot restore a deleted link.
    """

    schema = "src bigint, dst bigint, edit_id bigint, edited_at timestamp"
    keys = ("src", "dst")

    def sinks(self, edits: DataFrame) -> list[DataStreamWriter]:
        """Build the sinks for a stream of link edits."""
        latest = F.max(struct("edited_at", "edit_id", "is_add")).alias("latest")
        latest_edits = valid_edits(edits).groupBy("src", "dst").agg(latest)
        upsert = partial(self.table.upsert, deleted=~col("is_add"))
        return [
            self._each_batch(latest_edits.select("src", "dst", "latest.*"), upsert),
            self._set_aside(rejected_edits(edits)),
        ]


class TrendingPages(LiveTable):
    """Pages with a high net link gain per sliding window. Late removes can delete a row."""

    schema = "window_start timestamp, page bigint, n_adds bigint, n_removes bigint, gain bigint"
    keys = ("window_start", "page")
    window_length = "24 hours"
    window_slide = "6 hours"
    min_gain = 5

    def sinks(
        self, edits: DataFrame, remember: str | None = None
    ) -> list[DataStreamWriter]:
        """Build the sinks for a stream of link edits.

        `remember` is the watermark delay passed to `deduplicate_stream`.
        """
        window = F.window("edited_at", self.window_length, self.window_slide)
        is_add = col("is_add")
        window_counts = (
            deduplicate_stream(valid_edits(edits, "received_at"), "edit_id", remember)
            .groupBy(window["start"].alias("window_start"), col("dst").alias("page"))
            .agg(count_if(is_add).alias("n_adds"), count_if(~is_add).alias("n_removes"))
            .withColumn("gain", col("n_adds") - col("n_removes"))
        )
        # A window with fewer than `min_gain` adds was never inserted, so it needs no delete.
        candidates = window_counts.filter(col("n_adds") >= self.min_gain)
        upsert = partial(self.table.upsert, deleted=col("gain") < self.min_gain)
        return [self._each_batch(candidates, upsert)]
