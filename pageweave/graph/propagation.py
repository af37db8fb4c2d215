"""Message propagation until convergence, at a cost that scales with the frontier size.

A full edge scan (dense step) is the cheapest way to advance a large frontier, and several scans fit
into one job. Once the frontier is a small fraction of a large graph, the edges and the state are
stored sorted by page instead. A sparse step then reads only the frontier's edges and its receivers'
rows, and upserts only those rows (see Beamer et al., 2012). Both modes give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from pageweave.graph.messages import (
    IterationCheckpointer,
    Step,
    repeat,
    routing,
    with_self_loops,
)
from pageweave.operators.joins import side_join
from pageweave.sources.keyed_table import KeyedTable
from pageweave.sources.pruning import read_near, write_sorted
from pageweave.sources.scratch import materialize, new_scratch_path, scratch_scope

# With fewer edges, a full scan is faster than the multiple jobs of a sparse step.
MIN_SPARSE_ROUTES = 5_000_000
# A frontier is sparse below this fraction of the edge count, and dense again above twice that.
SPARSE_SHARE = 1 / 1000


class PropagationRule(NamedTuple):
    """A vertex program: `received` aggregates a page's messages and `updated` computes its state.

    The messages are the states of the page's `active` in-neighbors, identified by `src`, and its
    own state, flagged as `own`. The state has one row per page and value of `keys` reached so far.
    An inactive row that receives only its own message must remain unchanged.
    """

    received: Sequence[Column]
    updated: Sequence[Column]
    keys: Sequence[str] = ()

    def apply(self, messages: DataFrame) -> DataFrame:
        """Return the new state of every `page` that receives a message."""
        aggregated = messages.groupBy("page", *self.keys).agg(*self.received)
        return aggregated.select("page", *self.keys, *self.updated)


def _run_dense_steps(
    rule: PropagationRule,
    state: DataFrame,
    edges: DataFrame,
    size: int,
    steps_per_check: int,
    threshold: float,
) -> tuple[DataFrame, int]:
    """Scan all edges until at most `threshold` rows are active; return state and active count."""
    should_send = col("own") | col("active")
    checkpointer = IterationCheckpointer()
    with routing(edges, size) as send:
        while True:
            state = repeat(
                lambda df: rule.apply(send(df).filter(should_send)),
                state,
                steps_per_check,
            )
            checkpoint = checkpointer.save(state, active=count_if("active"))
            state = checkpoint.rows
            if checkpoint.metrics["active"] <= threshold:
                return state, checkpoint.metrics["active"]


def _sparse_step(
    rule: PropagationRule, table: KeyedTable, frontier: DataFrame, links_of: Step
) -> None:
    senders = frontier.withColumnRenamed("page", "src")
    sent = side_join(links_of(senders.select("src")), senders, ["src"])
    messages = materialize(
        sent.withColumnRenamed("dst", "page").withColumn("own", lit(False))
    )
    affected_keys = messages.select(table.keys).union(frontier.select(table.keys))
    own_state = table.lookup(affected_keys).withColumns(
        {"own": lit(True), "src": col("page")}
    )
    table.upsert(rule.apply(messages.unionByName(own_state, allowMissingColumns=True)))


def _run_sparse_steps(
    rule: PropagationRule, state: DataFrame, links_of: Step, threshold: float
) -> tuple[DataFrame, int]:
    """Advance only the frontier until it is empty or has more than `threshold` rows."""
    spark = state.sparkSession
    path = new_scratch_path(spark, "state")
    table = KeyedTable(
        spark, path, ", ".join(map(" ".join, state.dtypes)), ["page", *rule.keys]
    )
    table.replace(state.repartitionByRange(*table.keys))
    frontier = materialize(state.filter("active"))
    while 0 < (active_count := frontier.count()) <= threshold:
        with scratch_scope(spark):
            _sparse_step(rule, table, frontier, links_of)
        frontier = table.written_by(table.version()).filter("active")
    return materialize(table.read()), active_count


def _build_source_lookup(links: DataFrame) -> Step:
    """Write the links sorted by source and return a lookup, which may also read extra links."""
    path = new_scratch_path(links.sparkSession, "routes")
    write_sorted(links.repartitionByRange("src", "dst"), path, ["src"])
    return partial(read_near, [path], links.schema)


def propagate(
    rule: PropagationRule,
    start: DataFrame,
    links: DataFrame,
    pages: DataFrame,
    size: int,
    steps_per_check: int = 5,
) -> DataFrame:
    """Apply `rule` until no page is `active`, with no iteration limit, and return the final state.

    `links` holds about `size` edges from `src` to `dst`, with both endpoints in `pages`.
    """
    sparse_threshold = size * SPARSE_SHARE if size >= MIN_SPARSE_ROUTES else 0
    state = start
    edges = with_self_loops(links, pages)
    link_lookup = None
    while True:
        state, active_count = _run_dense_steps(
            rule, state, edges, size, steps_per_check, sparse_threshold
        )
        if active_count:
            link_lookup = (
                _build_source_lookup(links) if link_lookup is None else link_lookup
            )
            state, active_count = _run_sparse_steps(
                rule, state, link_lookup, 2 * sparse_threshold
            )
        if not active_count:
            return state.drop("active")
