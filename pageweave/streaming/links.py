"""Live tables built from streams of link lines: orphan pages and league standings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from pageweave.operators.leagues import rank_league
from pageweave.operators.links import in_degree
from pageweave.operators.recrawled_tables import DUMP_BATCH, InLinkCounts
from pageweave.operators.recrawls import rejected_fetches, valid_fetches
from pageweave.sources.keyed_table import BatchId
from pageweave.sources.line_formats import malformed_link_lines, valid_link_lines
from pageweave.sources.scratch import materialize
from pageweave.streaming.live_table import LiveTable


class LiveOrphans(LiveTable):
    """Pages with no inbound links. A page is deleted as soon as a link to it arrives."""

    schema = "page bigint"
    keys = ("page",)

    def sinks(self, lines: DataFrame) -> list[DataStreamWriter]:
        """Build the sinks for a stream of link lines."""
        return [
            self._each_batch(in_degree(valid_link_lines(lines)), self._update),
            self._set_aside(malformed_link_lines(lines)),
        ]

    def _update(self, counts: DataFrame, batch: BatchId) -> None:
        """Insert new orphans, and delete linked pages only if they are already in the table."""
        counts = materialize(counts)
        is_linked = col("cnt") > 0
        former_orphans = self.table.lookup(counts.filter(is_linked).select("page"))
        changes = counts.filter(~is_linked).unionByName(
            former_orphans.withColumn("cnt", lit(1))
        )
        self.table.upsert(changes, batch, deleted=is_linked)


class LeagueStandings(LiveTable):
    """League standings, initialized from a dump and overwritten after each batch of recrawls.

    Only the dump's links to league pages are stored, so a batch never rescans the full dump.
    """

    schema = "page bigint, cnt bigint, league_rank bigint"
    keys = ("page",)

    def sinks(
        self, recrawl_lines: DataFrame, adjacency: DataFrame, league: DataFrame
    ) -> list[DataStreamWriter]:
        """Build the sinks for a stream of recrawled lines. The dump and league must not change."""
        counts = InLinkCounts(self.spark, f"{self.folder}/in_links", league)
        counts.load_dump(adjacency)

        def publish_standings(batch: BatchId) -> None:
            self.table.replace(rank_league(counts.read()), batch)

        def process_batch(fetches: DataFrame, batch: BatchId) -> None:
            counts.apply(fetches)
            publish_standings(batch)

        if not self.table.version():
            publish_standings(DUMP_BATCH)
        return [
            self._each_batch(valid_fetches(recrawl_lines), process_batch),
            self._set_aside(rejected_fetches(recrawl_lines)),
        ]
