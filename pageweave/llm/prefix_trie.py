"""Build a prefix trie of conversations to measure how much content need only be processed once.

Most conversations share a system prompt or opening turns and then diverge. Their unique tails make
up most of the trie and are never aggregated:

1. Turns are hashed within their partitions, so no text is shuffled. Each conversation's hashes are
   chained to produce one digest per prefix.
2. A count-min sketch counts all digests. An estimate of one proves that a prefix, and every longer
   one, is unique to a single conversation, so those nodes are emitted directly. If the sketch is
   too large to broadcast, only its few estimates above one are shuffled to the conversations.
3. Only potentially shared prefixes are shuffled and grouped exactly by digest.

A subtree sum is computed over the conversations passing through the subtree's root, each adding its
own contribution further down. No step traverses the tree, regardless of its depth. All groups are
pre-aggregated, hot keys are salted, and long conversations are split into chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from pageweave.llm.arrays import lengths_to_offsets, runs
from pageweave.llm.count_min import DIGEST_BYTES, CountMinSketch, is_estimated_unique
from pageweave.llm.tables import (
    digest,
    shuffle_cleanup,
    materialize_phase,
    text_or_empty,
)
from pageweave.operators.joins import lookup_join, side_join
from pageweave.operators.ordering import number_rows
from pageweave.sources.scratch import ScratchTable, materialize, write_scratch_bucketed

TURNS_PER_CHUNK = 1024
MAX_BROADCAST_BYTES = 64 * 2**20
# Conversations are hashed into buckets (the `sheaf` column). With a large sketch, each bucket looks
# up all of its prefixes in one batch.
MIN_BUCKETS = 1024
TURNS_PER_BUCKET = 2**18
_NODES_PER_BATCH = 10_000
_PREFIXES_TYPE = pa.list_(
    pa.struct(
        {
            "depth": pa.int64(),
            "digest": pa.binary(),
            "n_bytes": pa.int64(),
            "total": pa.int64(),
        }
    )
)


class Trie(NamedTuple):
    """The DataFrames of a trie. Nodes are keyed by `conv_id` (their smallest member) and `depth`.

    - `nodes`: one row per node, with `parent_conv_id` (null for the root), the member count
      `n_convs`, `n_children`, and `n_bytes`, the size of its last turn's text. Over the node's
      subtree, including the node itself, `n_leaves` counts leaves and `saved_bytes` sums
      `(n_convs - 1) * n_bytes`. `n_ends` counts the members that end at the node, and `first_end`
      is the smallest of their IDs.
    - `ends`: one row per conversation (`member`), with its terminal node and that node's `n_ends`.
    - `branches`: one row per `conv_id` except the smallest, with the length `fork_depth` of the
      longest prefix shared with an earlier conversation, that node's `fork_conv_id`, and the size
      of the shared turns in `reused_bytes`.
    """

    nodes: DataFrame
    ends: DataFrame
    branches: DataFrame


def _chunk_long_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split long conversations into chunks, each with a `seed` derived from all preceding chunks."""
    numbered = number_rows(turns.where(col("turn").isNotNull()), ["turn"], ["conv_id"])
    chunk_offset = col("pos") - 1 - (col("pos") - 1) % part_turns
    chunks = materialize(
        numbered.groupBy("conv_id", "n_turns", chunk_offset.alias("depth")).agg(
            sort_array(collect_list("turn")).alias("turns"),
            F.sum("turn.n_bytes").alias("size"),
        )
    )
    chunk_hash = sha2(concat_ws(":", "depth", transform("turns.content", F.hex)), 256)
    # Sum the hashes because, unlike a hash chain, a sum can be computed with a window function.
    hash_lanes = [conv(substring("name", 1 + 16 * n, 16), 16, 10) for n in range(4)]
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lane_sums = [
        F.sum(lane.cast("decimal(20, 0)")).over(preceding_window) for lane in hash_lanes
    ]
    seeds = chunks.select("conv_id", "depth", "size", chunk_hash.alias("name")).select(
        "conv_id",
        "depth",
        concat_ws(":", *lane_sums).alias("seed"),
        coalesce(F.sum("size").over(preceding_window), lit(0)).alias("total"),
    )
    return chunks.drop("size").join(seeds.hint("merge"), ["conv_id", "depth"])


def _hash_turns(turns: DataFrame, conversations: DataFrame | None) -> ScratchTable:
    """Replace each turn's role and text with a digest. The `n_convs` metric is approximate."""
    role = text_or_empty("role")
    text = text_or_empty()
    content_hash = digest(concat_ws(":", octet_length(role), role, text))
    turn = struct(
        "turn", content_hash.alias("content"), octet_length(text).alias("n_bytes")
    )
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        conv_ids = conversations.select("conv_id").distinct()
        rows = rows.unionByName(conv_ids, allowMissingColumns=True)
    valid_rows = rows.where(col("conv_id").isNotNull())
    return materialize_phase(valid_rows, n_convs=approx_count_distinct("conv_id"))


def _chunk_conversations(hashed_turns: ScratchTable, part_turns: int) -> DataFrame:
    """Group hashed `turns` into chunks, each starting after `depth` turns and `total` bytes."""
    n_buckets = max(MIN_BUCKETS, hashed_turns.count // TURNS_PER_BUCKET)

    def repartition_by_bucket(df: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64("conv_id", "depth"), n_buckets)
        return df.withColumn("sheaf", bucket).repartition("sheaf")

    rows = hashed_turns.rows
    n_turns = count("turn").alias("n_turns")
    long_convs = materialize_phase(
        rows.groupBy("conv_id").agg(n_turns).where(col("n_turns") > part_turns)
    )
    short_conv_rows = (
        side_join(rows, long_convs.rows, ["conv_id"], "left_anti")
        if long_convs.count
        else rows
    )
    short_chunks = (
        repartition_by_bucket(short_conv_rows.withColumn("depth", lit(0)))
        .groupBy("sheaf", "conv_id")
        .agg(n_turns, sort_array(collect_list("turn")).alias("turns"))
        .withColumns({"depth": lit(0), "seed": lit(""), "total": lit(0)})
    )
    if not long_convs.count:
        return short_chunks
    long_chunks = _chunk_long_conversations(
        side_join(rows, long_convs.rows, ["conv_id"]), part_turns
    )
    return short_chunks.unionByName(repartition_by_bucket(long_chunks))


def _chain_prefix_hashes(
    turns: list[dict], depth: int, seed: str, total: int
) -> list[tuple]:
    """Hash each prefix that ends in one chunk. The first chunk also includes the empty prefix."""
    chain_hash = hashlib.sha256(seed.encode()).digest()
    prefixes = [] if depth else [(0, chain_hash[:DIGEST_BYTES], 0, 0)]
    for turn in turns:
        chain_hash = hashlib.sha256(chain_hash + turn["content"]).digest()
        depth, total = depth + 1, total + turn["n_bytes"]
        prefixes.append((depth, chain_hash[:DIGEST_BYTES], turn["n_bytes"], total))
    return prefixes


def _paths(chunks: DataFrame) -> DataFrame:
    """Compute the `prefixes` that end in each chunk."""

    @arrow_udf(from_arrow_type(_PREFIXES_TYPE))
    def chain_digests(rows: pa.Array) -> pa.Array:
        return pa.array(
            [_chain_prefix_hashes(**row) for row in rows.to_pylist()], _PREFIXES_TYPE
        )

    prefixes = chain_digests(struct("turns", "depth", "seed", "total"))
    return chunks.select("sheaf", "conv_id", "n_turns", prefixes.alias("prefixes"))


def _count_candidate_prefixes(
    prefix_lists: pa.Array, is_unique: np.ndarray
) -> pa.Array:
    """Count the prefixes in each list that precede its first unique prefix."""
    offsets = lengths_to_offsets(prefix_lists.value_lengths().to_numpy())
    unique_indices = np.append(np.flatnonzero(is_unique), offsets[-1])
    first_unique = np.minimum(
        unique_indices[np.searchsorted(unique_indices, offsets[:-1])], offsets[1:]
    )
    return pa.array(first_unique - offsets[:-1], pa.int32())


def _split_shared_and_tail(paths: DataFrame) -> DataFrame:
    """Materialize each chunk's first `n_unproved` prefixes as `shared` and the rest as `tail`."""
    n_candidates = col("n_unproved")
    tail = F.slice("prefixes", n_candidates + 1, size("prefixes") - n_candidates)
    split_paths = paths.select(
        "conv_id",
        "n_turns",
        F.slice("prefixes", 1, n_candidates).alias("shared"),
        transform(tail, lambda prefix: prefix.dropFields("digest", "total")).alias(
            "tail"
        ),
    )
    return materialize_phase(split_paths).rows


def _select_digests(paths: ScratchTable) -> DataFrame:
    return paths.rows.select("sheaf", col("prefixes.digest").alias("digests"))


def _split_by_broadcast(paths: ScratchTable, sketch: CountMinSketch) -> DataFrame:
    broadcast_bits = paths.rows.sparkSession.sparkContext.broadcast(
        sketch.gather(_select_digests(paths))
    )

    @arrow_udf("int")
    def count_candidates(digests: pa.Array) -> pa.Array:
        return _count_candidate_prefixes(
            digests, sketch.proves_single(broadcast_bits.value, digests.flatten())
        )

    split_paths = _split_shared_and_tail(
        paths.rows.withColumn("n_unproved", count_candidates("prefixes.digest"))
    )
    broadcast_bits.unpersist()
    return split_paths


def _with_candidate_counts(paths: ScratchTable, sketch: CountMinSketch) -> DataFrame:
    """Add `n_unproved` to paths bucketed by `sheaf`, shuffling the estimates but not the paths."""

    def count_candidates(bucket: pa.Table, estimates: pa.Table) -> pa.Table:
        prefixes = bucket["prefixes"].combine_chunks()
        is_unique = is_estimated_unique(estimates, prefixes.flatten().field("digest"))
        return bucket.append_column(
            "n_unproved", _count_candidate_prefixes(prefixes, is_unique)
        )

    cogrouped = paths.rows.groupBy("sheaf").cogroup(
        sketch.answers(_select_digests(paths)).groupBy("sheaf")
    )
    schema = paths.rows.withColumn("n_unproved", lit(None).cast("int")).schema
    return cogrouped.applyInArrow(count_candidates, schema)


def _prefilter_prefixes(
    hashed_turns: ScratchTable, part_turns: int, max_broadcast_bytes: int
) -> DataFrame:
    """Split each chunk into potentially `shared` leading prefixes and a provably unique `tail`."""
    sketch = CountMinSketch.sized_for(
        hashed_turns.count + hashed_turns.metrics["n_convs"]
    )
    paths_df = _paths(_chunk_conversations(hashed_turns, part_turns))
    if sketch.n_bytes <= max_broadcast_bytes:
        paths = materialize_phase(paths_df)
        split_paths = _split_by_broadcast(paths, sketch)
    else:
        with shuffle_cleanup(paths_df.sparkSession):
            paths = write_scratch_bucketed(paths_df, "sheaf")
        split_paths = _split_shared_and_tail(_with_candidate_counts(paths, sketch))
    hashed_turns.discard()
    paths.discard()
    return split_paths


def _is_conversation_end() -> Column:
    return col("depth") == col("n_turns")


def _parent_conv_id() -> Column:
    """Return the parent's `conv_id` for a node keyed by this row's conversation."""
    depth = col("depth")
    fork_parent = when(depth - 1 == col("fork_depth"), col("fork_conv_id"))
    return fork_parent.when(depth > 0, col("conv_id"))


def _group_shared_prefixes(split_paths: DataFrame) -> DataFrame:
    """Annotate each potentially shared prefix with its node's `owner`, `n_convs` and `n_ends`."""
    members = split_paths.select("conv_id", "n_turns", inline("shared"))
    nodes = members.groupBy("digest").agg(
        F.min("conv_id").alias("owner"),
        count("*").alias("n_convs"),
        count_if(_is_conversation_end()).alias("n_ends"),
    )
    return materialize_phase(
        lookup_join(members, nodes, ["digest"]).drop("digest")
    ).rows


def _find_branch_points(members: DataFrame) -> DataFrame:
    """Find where each conversation diverges from earlier ones, and flag those that own no leaf."""
    is_non_owner = col("owner") != col("conv_id")
    has_children = col("n_ends") < col("n_convs")
    forks = members.groupBy("conv_id").agg(
        F.max(when(is_non_owner, struct("depth", "owner", "total"))).alias("fork"),
        bool_or(_is_conversation_end() & (is_non_owner | has_children)).alias(
            "is_leafless"
        ),
    )
    output_cols = [
        "conv_id",
        "fork_depth",
        "fork_conv_id",
        "reused_bytes",
        "is_leafless",
    ]
    return materialize_phase(
        forks.select("conv_id", "fork.*", "is_leafless").toDF(*output_cols)
    ).rows


def _build_shared_nodes(members: DataFrame, forks: DataFrame) -> DataFrame:
    depth = col("depth")
    fork_depth = col("fork_depth")
    is_owner = col("conv_id") == col("owner")
    subtree_reused_bytes = col("reused_bytes") - col("total") + col("n_bytes")
    nodes = (
        side_join(members, forks, ["conv_id"])
        .groupBy("owner", "depth", "n_convs", "n_bytes", "n_ends")
        .agg(
            F.max(when(is_owner, _parent_conv_id())).alias("parent_conv_id"),
            count_if(
                ~_is_conversation_end() & (is_owner | (depth == fork_depth))
            ).alias("n_children"),
            count_if(~col("is_leafless")).alias("n_leaves"),
            F.sum(when(depth <= fork_depth, subtree_reused_bytes).otherwise(0)).alias(
                "saved_bytes"
            ),
            F.min(when(_is_conversation_end(), col("conv_id"))).alias("first_end"),
        )
    )
    return materialize_phase(nodes.withColumnRenamed("owner", "conv_id")).rows


def _build_tail_nodes(split_paths: DataFrame, forks: DataFrame) -> DataFrame:
    """Build the single-member nodes. Only a tail's first node needs a join to find its parent."""
    tails = split_paths.where(size("tail") > 0)
    first_nodes = tails.select("conv_id", "n_turns", inline(F.slice("tail", 1, 1)))
    remaining_nodes = tails.select(
        "conv_id", "n_turns", inline(F.slice("tail", 2, size("tail")))
    )
    first_with_forks = side_join(first_nodes, forks, ["conv_id"], "left")
    one = lit(1).cast("bigint")
    return first_with_forks.unionByName(
        remaining_nodes, allowMissingColumns=True
    ).select(
        "conv_id",
        "depth",
        _parent_conv_id().alias("parent_conv_id"),
        one.alias("n_convs"),
        (~_is_conversation_end()).cast("bigint").alias("n_children"),
        one.alias("n_leaves"),
        lit(0).cast("bigint").alias("saved_bytes"),
        "n_bytes",
        _is_conversation_end().cast("bigint").alias("n_ends"),
        when(_is_conversation_end(), col("conv_id")).alias("first_end"),
    )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    part_turns: int = TURNS_PER_CHUNK,
) -> Trie:
    """Build the prefix trie of the conversations in `turns` (`conv_id`, `turn`, `role`, `text`).

    Each distinct prefix of turns is a node. Prefixes are compared by a 128-bit digest of all roles
    and full texts. The root has no text. `conversations` may supply additional `conv_id` values,
    which end at the root if they have no turns. Neither `max_broadcast_bytes` nor `part_turns`
    affects the result: a sketch larger than `max_broadcast_bytes` identifies the same unique tails
    without being collected to the driver.

    Turns are ordered by `turn`, nulls first, with ties broken by digest; duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null `conv_id` are
    dropped. Other columns are ignored. Empty input produces no nodes, not even a root.
    """
    if min(max_broadcast_bytes, part_turns) < 1:
        raise ValueError("max_broadcast_bytes and part_turns must be positive")
    split_paths = _prefilter_prefixes(
        _hash_turns(turns, conversations), part_turns, max_broadcast_bytes
    )
    members = _group_shared_prefixes(split_paths)
    forks = _find_branch_points(members)

    shared_ends = members.where(_is_conversation_end()).select(
        "owner", "depth", "conv_id", "n_ends"
    )
    tail_ends = split_paths.where(array_max("tail.depth") == col("n_turns"))
    ends = shared_ends.union(tail_ends.select("conv_id", "n_turns", "conv_id", lit(1)))
    return Trie(
        _build_tail_nodes(split_paths, forks).unionByName(
            _build_shared_nodes(members, forks)
        ),
        ends.toDF("conv_id", "depth", "member", "n_ends"),
        forks.where(col("fork_depth").isNotNull()).drop("is_leafless"),
    )


def _serialize_member_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each node's first row per sorted batch, with comma-separated member IDs in `listed`."""
    for batch in batches:
        node_keys = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("conv_id", "depth")
        )
        group_starts, group_sizes = runs(*node_keys)
        members = pa.ListArray.from_arrays(
            lengths_to_offsets(group_sizes), batch["member"].cast(pa.string())
        )
        yield batch.take(group_starts).append_column(
            "listed", pc.binary_join(members, ",")
        )


def _hash_member_lists(fragments: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, depth), node_fragments in groupby(
        fragments, itemgetter("conv_id", "depth")
    ):
        hasher = hashlib.sha256(next(node_fragments)["listed"].encode())
        for fragment in node_fragments:
            hasher.update(f",{fragment['listed']}".encode())
        yield {"conv_id": conv_id, "depth": depth, "ends_sha256": hasher.hexdigest()}


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the hash of the sorted, comma-separated IDs ending there.

    The IDs of a large group of duplicates are sorted and serialized across many tasks. Hashing is
    sequential, so each node's fragments are then streamed through a single task.
    """
    nodes = trie.nodes.withColumn("ends_sha256", sha2(concat_ws("", "first_end"), 256))
    schema = nodes.select("conv_id", "depth", "ends_sha256").schema
    arrow_schema = to_arrow_schema(schema)

    def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest_rows = _hash_member_lists(
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        while rows := list(islice(digest_rows, _NODES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    has_multiple_ends = col("n_ends") > 1
    sort_cols = ["conv_id", "depth", "member"]
    members = trie.ends.where(has_multiple_ends).select(sort_cols)
    sorted_members = members.repartitionByRange(*sort_cols).sortWithinPartitions(
        sort_cols
    )
    fragments = sorted_members.mapInArrow(
        _serialize_member_ids, members.withColumn("listed", lit("")).schema
    )
    fragments_by_node = fragments.repartition("conv_id", "depth").sortWithinPartitions(
        sort_cols
    )
    digests = fragments_by_node.mapInArrow(hash_lists, schema).hint("merge")
    multi_end_nodes = (
        nodes.where(has_multiple_ends)
        .drop("ends_sha256")
        .join(digests, ["conv_id", "depth"])
    )
    return nodes.where(~has_multiple_ends).unionByName(multi_end_nodes)
