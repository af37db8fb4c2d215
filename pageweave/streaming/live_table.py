"""Base class for streaming jobs: storage layout, checkpoints and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pageweave.session import (
    session_settings,
    get_shuffle_partitions,
    filter_unset_settings,
)
from pageweave.sources.keyed_table import BatchId, KeyedTable
from pageweave.sources.scratch import scratch_scope

# Keep state on disk, as it is unbounded without a watermark. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable(ABC):
    """A table updated from one or more streams, with all data and checkpoints under `folder`.

    Spark replays an interrupted batch from its checkpoint, and table writes are idempotent per
    batch, so a restart neither loses nor double-counts input.
    """

    schema: ClassVar[str]
    keys: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table = KeyedTable(spark, folder, self.schema, self.keys)

    @abstractmethod
    def sinks(self, *inputs: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writers for the table and its dead-letter output."""

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""
        return self.table.read()

    def read_set_aside(self) -> DataFrame:
        """Return the rejected input rows, each with its `reason`."""
        return self.spark.read.parquet(f"{self.folder}/set_aside")

    def run(
        self, *inputs: DataFrame, every: str | None = None, **options: object
    ) -> None:
        """Process all available files and return.

        If `every` is a trigger interval, such as "1 minute", poll for files until a query fails.
        `inputs` and `options` are passed to `sinks`.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = filter_unset_settings(self.spark, STATE_SETTINGS)
        settings["spark.sql.shuffle.partitions"] = str(
            get_shuffle_partitions(self.spark)
        )
        sinks = self.sinks(*inputs, **options)
        with ExitStack() as stack:
            queries = []
            with session_settings(self.spark, settings):
                for sink in sinks:
                    queries.append(sink.trigger(**trigger).start())
                    stack.callback(queries[-1].stop)
            _await_all(queries)

    def _each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, BatchId], None]
    ) -> DataStreamWriter:
        """Build a sink that passes each batch's new or updated rows to `process_batch` once."""

        def on_batch(batch_df: DataFrame, batch_number: int) -> None:
            batch = BatchId("stream", batch_number)
            if self.table.has_applied(batch):
                # Already applied to the table, but the batch must run for Spark to commit its state.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(self.spark):
                process_batch(batch_df, batch)

        writer = stream.writeStream.outputMode("update").foreachBatch(on_batch)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoints/table")

    def _set_aside(self, rejected: DataFrame) -> DataStreamWriter:
        """Build a sink that appends rejected rows to the dead-letter output."""
        return rejected.writeStream.format("parquet").options(
            path=f"{self.folder}/set_aside",
            checkpointLocation=f"{self.folder}/checkpoints/set_aside",
        )


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as any of them fails."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]
