"""Iterative message passing that sends page state along graph edges."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pageweave.operators.joins import hot_key_salt_counts, replicate_for_salts, add_salt
from pageweave.session import session_settings
from pageweave.sources.scratch import ScratchTable, write_scratch

# Below the minimum, task overhead dominates; above the maximum, the sort tends to spill.
MIN_ROUTES_PER_PARTITION = 40_000
MAX_ROUTES_PER_PARTITION = 2_000_000

_ITERATION_SETTINGS = {
    # Messages must stay co-partitioned with the cached edges.
    "spark.sql.adaptive.enabled": "false",
    # Identical steps share one generated class, which is then compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # These rules have no effect on chained steps and slow down planning of long chains.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.analyzer.failAmbiguousSelfJoin": "false",
}

Step = Callable[[DataFrame], DataFrame]


def with_self_loops(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Add a self-loop for each page, flagged as `own`, with nulls in any other columns.

    A page's state then reaches the next step through the same join as its messages. A step reads
    the state once, so several steps can be chained in one plan without it growing exponentially.
    """
    self_loops = pages.select(col("page").alias("src"), col("page").alias("dst"))
    return links.withColumn("own", lit(False)).unionByName(
        self_loops.withColumn("own", lit(True)), allowMissingColumns=True
    )


def own(name: str) -> Column:
    """Return an aggregate that extracts column `name` from a page's self-loop message."""
    return F.max(when(col("own"), col(name)))


@contextmanager
def iterating(spark: SparkSession, size: int, most_per_partition: int) -> Iterator[int]:
    """Yield a shuffle partition count for `size` edges and keep it fixed within the context."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(size / MIN_ROUTES_PER_PARTITION),
    )
    num_partitions = max(2, parallelism, size // most_per_partition)
    settings = {
        **_ITERATION_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with session_settings(spark, settings):
        yield num_partitions


def skewed_source_slices(
    routes: DataFrame, keys: Sequence[str], size: int
) -> Column | None:
    """Return `hot_key_salt_counts` for sources with more edges than a partition should hold."""
    # Salting adds a second shuffle to every step, so it only pays off for severe skew.
    return (
        None
        if size < MIN_ROUTES_PER_PARTITION
        else hot_key_salt_counts(routes, keys, max_load=1)
    )


@contextmanager
def routing(routes: DataFrame, size: int, match: Sequence[str] = ()) -> Iterator[Step]:
    """Yield a `send` function that joins each `page` of a state to its outgoing edges.

    `routes` holds about `size` edges from `src` to `dst`. They are shuffled, sorted and cached
    once, so a step shuffles only pre-aggregated messages. Skewed sources are salted across several
    partitions. `match` lists additional join keys. In the result, `page` is the receiver.

    Adaptive query execution is disabled within the context to preserve this partitioning.
    """
    with iterating(
        routes.sparkSession, size, MAX_ROUTES_PER_PARTITION
    ) as num_partitions:
        join_keys = ["src", *match]
        salt_counts = skewed_source_slices(routes, join_keys, size)
        if salt_counts is not None:
            routes, join_keys = add_salt(routes, salt_counts, "_salt"), [
                *join_keys,
                "_salt",
            ]
        partitioned = routes.withColumnRenamed("dst", "page").repartition(
            num_partitions, *join_keys
        )
        cached_edges = partitioned.sortWithinPartitions(*join_keys).persist()

        def send(state: DataFrame) -> DataFrame:
            senders = state.withColumnRenamed("page", "src")
            if salt_counts is not None:
                senders = replicate_for_salts(senders, salt_counts, "_salt")
            return cached_edges.join(senders.hint("merge"), join_keys)

        try:
            yield send
        finally:
            cached_edges.unpersist()


def repeat(step: Step, state: DataFrame, num_steps: int) -> DataFrame:
    """Chain `num_steps` applications of `step` to `state` in a single query plan."""
    for _ in range(num_steps):
        state = step(state)
    return state


class IterationCheckpointer:
    """Checkpoints iteration state, deleting each checkpoint once the next one is written."""

    def __init__(self) -> None:
        self._last: ScratchTable | None = None

    def save(self, state: DataFrame, **metrics: Column) -> ScratchTable:
        """Checkpoint `state`, which may depend on the previous checkpoint but on no older one."""
        checkpoint = write_scratch(state, **metrics)
        if self._last:
            self._last.discard()
        self._last = checkpoint
        return checkpoint
