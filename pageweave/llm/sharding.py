"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A row maps to the first node at or after the hash
of its key; if that node's shard is full, it overflows clockwise to the first shard with capacity.
All rows in an arc follow the same probe sequence, so overflow is resolved from per-arc counts, and
a row's rank within its arc determines its shard. Rows are shuffled once, using only built-in
functions.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    length,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from pageweave.functions.names import quoted
from pageweave.operators.ordering import number_rows
from pageweave.sources.scratch import materialize

VIRTUAL_NODES = 256
# The ring is broadcast. Its size depends only on the parameters, not on the data.
MAX_RING_NODES = 2**20
# Random variation makes an arc at most about ln(nodes) times the average size, so an arc above
# this factor indicates a hot key.
HOT_ARC_FACTOR = 32
MIN_HOT_ARC_ROWS = 1000
_RING_BITS = 62


class RingNode(NamedTuple):
    """A shard's virtual node. Its ring position is independent of the number of shards."""

    position: int
    replica: int
    shard: int


class SlotAllocation(NamedTuple):
    """Maps an arc's ranks in [`first_rank`, `end_rank`) to shard slots starting at `first_slot`."""

    arc: int
    first_rank: int
    end_rank: int
    shard: int
    first_slot: int


def build_ring_nodes(n_shards: int, virtual_nodes: int) -> list[RingNode]:
    """Return the nodes in clockwise order. Arc i is the hash range that ends at node i."""

    def hash_position(shard: int, replica: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") >> (64 - _RING_BITS)

    pairs = (
        (shard, replica)
        for shard in range(n_shards)
        for replica in range(virtual_nodes)
    )
    return sorted(
        RingNode(hash_position(shard, replica), replica, shard)
        for shard, replica in pairs
    )


def _allocate_slots(
    nodes: Sequence[RingNode], counts: Mapping[int, int], capacities: Sequence[int]
) -> list[SlotAllocation]:
    """Allocate slots, advancing each arc one node per round so a shard's own rows take priority."""
    loads = [0] * len(capacities)
    assigned = dict.fromkeys(counts, 0)
    allocations = []
    pending, distance = (
        sorted(counts, key=lambda arc: (nodes[arc].replica, nodes[arc].shard)),
        0,
    )
    while pending:
        for arc in pending:
            shard = nodes[(arc + distance) % len(nodes)].shard
            if n_rows := min(
                counts[arc] - assigned[arc], capacities[shard] - loads[shard]
            ):
                first_rank = assigned[arc]
                allocations.append(
                    SlotAllocation(
                        arc, first_rank, first_rank + n_rows, shard, loads[shard]
                    )
                )
                assigned[arc] += n_rows
                loads[shard] += n_rows
        pending, distance = [
            arc for arc in pending if assigned[arc] < counts[arc]
        ], distance + 1
    return allocations


def _create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]
) -> DataFrame:
    """Build a small DataFrame from a single plan literal, avoiding Python workers on executors."""
    values = explode(from_json(lit(json.dumps(rows)), "array<array<bigint>>"))
    df = spark.range(1, numPartitions=1).select(values.alias("values"))
    return df.select(*[col("values")[i].alias(name) for i, name in enumerate(columns)])


def _with_arcs(df: DataFrame, nodes: Sequence[RingNode]) -> DataFrame:
    """Add the `arc` of each `position` using a binned range join, with about one cell per arc."""
    ends = [-1, *(node.position for node in nodes), 2**_RING_BITS - 1]
    bounds = [(i % len(nodes), ends[i] + 1, ends[i + 1]) for i in range(len(nodes) + 1)]
    arcs_df = _create_literal_table(df.sparkSession, bounds, ["arc", "low", "high"])
    shift = _RING_BITS - len(nodes).bit_length()
    cells = explode(sequence(shiftright("low", shift), shiftright("high", shift)))
    return (
        df.withColumn("cell", shiftright("position", shift))
        .join(broadcast(arcs_df.withColumn("cell", cells)), "cell")
        .filter(col("position").between(col("low"), col("high")))
        .select(*df.columns, "arc")
    )


def _rank_in_arcs(df: DataFrame, hot_arcs: Sequence[int]) -> DataFrame:
    """Rank each arc's rows from 0. Hot arcs are range-partitioned, even between duplicate rows."""
    order_cols = ["position", "content"]
    is_hot = col("arc").isin(*hot_arcs)
    row_number = F.row_number().over(Window.partitionBy("arc").orderBy(*order_cols))
    ranked_df = df.filter(~is_hot).withColumn("pos", row_number.cast("bigint"))
    if hot_arcs:
        hot_df = df.filter(is_hot).withColumn("origin", spark_partition_id())
        ranked_df = ranked_df.unionByName(
            number_rows(hot_df, [*order_cols, "origin"], ["arc"]).drop("origin")
        )
    return ranked_df.withColumn("rank", col("pos") - 1)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a zero-based `slot` within that shard.

    Shard capacity is `1 + slack` times the average row count. With no slack, shard sizes differ by
    at most one; with more slack, fewer rows move when a shard is added. `df` is scanned twice,
    first for its keys only, and must return the same rows both times.

    Both columns overwrite input columns of the same name; all others pass through, regardless of
    type. Null is a valid key. Rows with equal keys are ordered by a hash of their atomic columns,
    and each gets its own slot. Empty input produces empty output.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"the ring needs 1 to {MAX_RING_NODES} nodes and a slack of at least 0"
        )
    atomic_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    hashed_df = df.select(
        struct(*map(quoted, df.drop("shard", "slot").columns)).alias("row"),
        shiftrightunsigned(xxhash64(key), 64 - _RING_BITS).alias("position"),
        xxhash64(key, *atomic_cols).alias("content"),
    )
    nodes = build_ring_nodes(n_shards, virtual_nodes)
    with_arcs_df = _with_arcs(hashed_df, nodes)

    counts = dict(with_arcs_df.groupBy("arc").count().collect())
    total = sum(counts.values())
    base_capacity, remainder = divmod(total + math.ceil(slack * total), n_shards)
    allocations = _allocate_slots(
        nodes,
        counts,
        [base_capacity + (shard < remainder) for shard in range(n_shards)],
    )
    hot_threshold = max(MIN_HOT_ARC_ROWS, HOT_ARC_FACTOR * total / len(nodes))

    rank = col("rank")
    return (
        _rank_in_arcs(
            with_arcs_df,
            [arc for arc, count in counts.items() if count > hot_threshold],
        )
        .join(
            broadcast(
                _create_literal_table(
                    df.sparkSession, allocations, SlotAllocation._fields
                )
            ),
            "arc",
        )
        .filter((col("first_rank") <= rank) & (rank < col("end_rank")))
        .select(
            "row.*",
            col("shard").cast("int"),
            (col("first_slot") + rank - col("first_rank")).alias("slot"),
        )
    )


def _with_input_positions(df: DataFrame, key: str) -> DataFrame:
    """Return each `row` as a struct, with its `key` and its position in the source files (`place`).

    Input without file metadata is materialized first.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return _with_input_positions(materialize(df), key)
    # Sort by path length first, since part numbers in file names gain a digit after 99,999.
    path = metadata["file_path"].alias("path")
    row_index = metadata["row_index"].alias("number")
    return df.select(
        struct(*map(quoted, df.drop("shard", "slot").columns)).alias("row"),
        quoted(key).alias("key"),
        struct(length(path).alias("length"), path, row_index).alias("place"),
    )


def shard_in_order(df: DataFrame, n_shards: int, *, key: str = "doc_id") -> DataFrame:
    """Like `assign_shards`, but preserve the input order within each shard.

    For a Parquet table, input order is by file name, then by row index, so every shard of a mix
    follows the mix's schedule. Shards are assigned using keys only; full rows are shuffled once.
    """
    positioned_df = _with_input_positions(df, key)
    numbered_df = materialize(
        number_rows(positioned_df.drop("row"), ["place"], name="number")
    )
    ranked_df = number_rows(
        assign_shards(numbered_df, n_shards, key="key"), ["number"], ["shard"]
    )
    slots_df = ranked_df.select("place", "shard", (col("pos") - 1).alias("slot"))
    return positioned_df.join(slots_df.hint("merge"), "place").select(
        "row.*", "shard", "slot"
    )
