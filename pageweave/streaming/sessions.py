"""Sessionization of edits, where late edits can still extend and merge sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from pageweave.functions.dates import MICROS_PER_MINUTE
from pageweave.operators.edits import valid_edits
from pageweave.operators.joins import side_join
from pageweave.sources.keyed_table import BatchId
from pageweave.sources.scratch import write_scratch
from pageweave.streaming.edit_log import EditLog, overlaps_period_days
from pageweave.streaming.live_table import LiveTable


class EditSessions(LiveTable):
    """Per-page edit sessions, in which consecutive edits are at most `gap_micros` apart.

    Spark's built-in session windows require a watermark, which would drop late edits, and they sort
    all of a page's edits in one task. Instead, time is bucketed into slots as long as the gap. All
    edits in a slot belong to one session, so only slots are sorted, even for a hot page. A batch
    recomputes only the affected sessions, and builds sessions of a single new edit directly.
    """

    schema = (
        "src bigint, started_at timestamp, ended_at timestamp, "
        "n_adds bigint, n_removes bigint, n_targets bigint"
    )
    keys = ("src", "started_at")
    gap_micros = 30 * MICROS_PER_MINUTE

    def sinks(self, edits: DataFrame) -> list[DataStreamWriter]:
        """Build the sinks for a stream of link edits."""
        return [self._each_batch(valid_edits(edits), self._update_sessions)]

    def _slot(self, micros_col: str) -> Column:
        return col(micros_col) - pmod(micros_col, lit(self.gap_micros))

    def _update_sessions(self, edits: DataFrame, batch: BatchId) -> None:
        log = EditLog(self.spark, f"{self.folder}/edits", "src")
        spans = self._touched_spans(log.append(edits, batch))
        is_single_edit = col("lone_is_add").isNotNull()
        affected = write_scratch(spans, n_lone=count_if(is_single_edit))
        if not affected.count:
            return
        sessions = self._lone_sessions(affected.rows.filter(is_single_edit))
        if affected.metrics["n_lone"] < affected.count:
            multi_edit_spans = affected.rows.filter(~is_single_edit)
            sessions = sessions.unionByName(
                self._recount(log.around(multi_edit_spans), multi_edit_spans)
            )
        superseded = affected.rows.filter(
            ~col("is_new") & (col("first") != col("session"))
        )
        tombstones = superseded.select(
            "src", timestamp_micros("first").alias("started_at")
        )
        changes = sessions.unionByName(tombstones, allowMissingColumns=True)
        self.table.upsert(changes, batch, deleted=col("ended_at").isNull())

    def _sessions_near(self, new_edits: DataFrame) -> DataFrame:
        """Look up the edited pages' stored sessions on days within one gap of the new edits.

        Sessions only grow, so the date filter can be applied before row versions are merged.
        """
        start = unix_micros("started_at")
        end = unix_micros("ended_at")
        stored = self.table.read()
        if self.table.version():
            bounds = col("micros") - self.gap_micros, col("micros") + self.gap_micros
            in_range = overlaps_period_days(
                new_edits.select(*bounds).toDF("first", "last"), start, end
            )
            stored = self.table.lookup(new_edits.select("src"), where=in_range)
        return stored.select("src", start.alias("first"), end.alias("last"))

    def _touched_spans(self, new_edits: DataFrame) -> DataFrame:
        """Return new slots and the stored sessions they merge with, with their new `session` start.

        `lone_is_add` is null unless the session consists of a single new edit.
        """
        single_edit_is_add = when(count("*") == 1, bool_or("is_add")).alias(
            "lone_is_add"
        )
        slots = (
            new_edits.groupBy("src", self._slot("micros"))
            .agg(
                F.min("micros").alias("first"),
                F.max("micros").alias("last"),
                single_edit_is_add,
            )
            .select("src", "first", "last", "lone_is_add", lit(True).alias("is_new"))
        )
        stored = self._sessions_near(new_edits).withColumn("is_new", lit(False))
        spans = slots.unionByName(stored, allowMissingColumns=True)
        page_window = Window.partitionBy("src").orderBy("first")
        prev_max_end = F.max("last").over(
            page_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = prev_max_end.isNull() | (
            col("first") - prev_max_end > self.gap_micros
        )
        session_window = Window.partitionBy("src", "session")
        is_affected = bool_or("is_new").over(session_window)
        single_span_is_add = when(
            count("*").over(session_window) == 1, col("lone_is_add")
        )
        return (
            spans.withColumn("session", when(is_session_start, col("first")))
            .withColumn("session", F.max("session").over(page_window))
            .withColumns({"is_touched": is_affected, "lone_is_add": single_span_is_add})
            .filter("is_touched")
            .drop("is_touched")
        )

    def _lone_sessions(self, spans: DataFrame) -> DataFrame:
        edited_at = timestamp_micros("first")
        n_adds = col("lone_is_add").cast("bigint")
        return spans.select(
            "src",
            edited_at.alias("started_at"),
            edited_at.alias("ended_at"),
            n_adds.alias("n_adds"),
            (1 - n_adds).alias("n_removes"),
            lit(1).alias("n_targets"),
        )

    def _recount(self, edits: DataFrame, spans: DataFrame) -> DataFrame:
        slot_starts = sequence(
            self._slot("first"), self._slot("last"), lit(self.gap_micros)
        )
        slots = spans.select("src", "session", explode(slot_starts).alias("slot"))
        # A session's spans may share a slot; `distinct` drops both join fan-out and duplicate edits.
        session_edits = side_join(
            edits.withColumn("slot", self._slot("micros")), slots, ["src", "slot"]
        )
        return (
            session_edits.distinct()
            .groupBy("src", timestamp_micros("session").alias("started_at"))
            .agg(
                timestamp_micros(F.max("micros")).alias("ended_at"),
                count_if("is_add").alias("n_adds"),
                count_if(~col("is_add")).alias("n_removes"),
                count_distinct("dst").alias("n_targets"),
            )
        )
