"""Live tables of title words. Spark's state holds the running aggregates; changes are upserted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from pageweave.functions.dates import MICROS_PER_HOUR, to_utc_date
from pageweave.operators.ranking import top_n_per_group
from pageweave.operators.words import count_words, title_words
from pageweave.sources.keyed_table import BatchId
from pageweave.sources.scratch import materialize
from pageweave.streaming.inputs import deduplicate_stream
from pageweave.streaming.live_table import LiveTable


class LiveWordCounts(LiveTable):
    """Running count of each word, including the empty string. Lines are not deduplicated."""

    schema = "word string, cnt bigint"
    keys = ("word",)

    def sinks(self, lines: DataFrame, stop_words: DataFrame) -> list[DataStreamWriter]:
        """Build the sinks for a stream of title lines."""
        counts = count_words(lines, stop_words, keep_empty=True)
        return [self._each_batch(counts, self.table.upsert)]


class NewWords(LiveTable):
    """The time and page of each word's first occurrence. Late rows can update an entry."""

    schema = "word string, first_seen timestamp, first_page bigint"
    keys = ("word",)

    def sinks(self, titles: DataFrame, stop_words: DataFrame) -> list[DataStreamWriter]:
        """Build the sinks for a stream of title rows."""
        first = F.min(struct("created_at", "page_id"))
        first_occurrences = (
            title_words(titles.filter(col("created_at").isNotNull()), stop_words)
            .groupBy("word")
            .agg(
                first["created_at"].alias("first_seen"),
                first["page_id"].alias("first_page"),
            )
        )
        return [self._each_batch(first_occurrences, self.table.upsert)]


class DailyTopWords(LiveTable):
    """Top words in new titles per day. Undated and late rows go to the dead-letter output.

    Lateness is measured from a row's `created_at` to its `received_at`. A watermark would make the
    result depend on batch boundaries.
    """

    schema = "created_day date, word string, cnt bigint, pos bigint"
    keys = ("created_day", "pos")
    list_length = 10
    allowed_delay_hours = 24

    def sinks(
        self, titles: DataFrame, stop_words: DataFrame, remember: str | None = None
    ) -> list[DataStreamWriter]:
        """Build the sinks for a stream of title rows.

        `remember` is the watermark delay passed to `deduplicate_stream`.
        """
        delay = unix_micros("received_at") - unix_micros("created_at")
        is_late = delay > self.allowed_delay_hours * MICROS_PER_HOUR
        reason = when(is_late, "late").when(col("created_at").isNull(), "undated")

        day = to_utc_date(col("created_at")).alias("created_day")
        valid_titles = titles.filter(reason.isNull()).select(
            "page_id", "line", "received_at", day
        )
        pages = deduplicate_stream(valid_titles, "page_id", remember)
        counts = count_words(pages, stop_words, by=["created_day"])
        return [
            self._each_batch(counts, self._update_lists),
            self._set_aside(
                titles.withColumn("reason", reason).filter(reason.isNotNull())
            ),
        ]

    def _top(self, counts: DataFrame) -> DataFrame:
        return top_n_per_group(
            counts, self.list_length, ["created_day"], ["cnt", "word"]
        )

    def _update_lists(self, updated_counts: DataFrame, batch: BatchId) -> None:
        # Counts only increase, so the new top N comes from the stored top N and the updated counts.
        batch_top = materialize(self._top(updated_counts))
        stored_top = self.table.lookup(batch_top.select("created_day"))
        grouped = batch_top.unionByName(stored_top).groupBy("created_day", "word")
        self.table.upsert(self._top(grouped.agg(F.max("cnt").alias("cnt"))), batch)
