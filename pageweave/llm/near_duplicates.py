"""Cluster near-duplicate texts using weighted MinHash over TF-IDF shingles.

1. Remove exact duplicates and store the distinct texts in blocks.
2. Shuffle each block's shingle counts as packed arrays to compute exact document frequencies. Only
   frequencies above one are sent back to the blocks.
3. Keep the texts with enough shared shingles to have a match. Discount the document frequency
   contribution of texts with near duplicates, so that a text is not downweighted by its own cluster.
4. For each block, compute the weights, draw consistent weighted samples and split them into bands.
5. Verify the members of each LSH bucket against the bucket's leader.
6. Verify the members that fail against the rest of their buckets, in tiles of bounded size.
7. Compute the connected components of the verified edges.

The clusters are the same as if every pair in every bucket were verified, but those pairs are never
enumerated: a group of near duplicates takes time linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from pageweave.graph.components import label_connected_components
from pageweave.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    pack_binary,
    runs,
    sum_over_key,
    unpack_binary,
)
from pageweave.llm.tables import (
    digest,
    deduplicate_texts,
    materialize_phase,
    text_or_empty,
    unique_column_name,
)
from pageweave.llm.weighted_sets import (
    SetIndex,
    WeightedSampler,
    WeightedSet,
    band_keys,
    estimate_cluster_sizes,
    compute_shingles,
    tf_idf,
    weighted_jaccard,
)
from pageweave.llm.words import iter_slices
from pageweave.operators.joins import lookup_join, salted_join, side_join
from pageweave.operators.ordering import running_total
from pageweave.sources.scratch import ScratchTable, materialize

BLOCK_BYTES = 4 * 2**20
TILE_SHINGLES = 2**17
# Floating-point tolerance: sums of weights vary slightly with summation order.
_ROUNDING = 1e-9
# Fixed-point scale for fractional document frequencies, as integer sums are order-independent.
_WHOLE_VOTE = 2**28
_PACKED = "hashes binary, counts binary"
_CANDIDATE = f"block long, text_id long, {_PACKED}, frequency binary"
_VECTOR = ("members", "weights", "total")
_SAMPLED = pa.struct(
    {
        "text_id": pa.int64(),
        "members": pa.binary(),
        "weights": pa.binary(),
        "total": pa.float64(),
        "shared": pa.float64(),
        "bands": pa.list_(pa.int64()),
    }
)


class SimilarityConfig(NamedTuple):
    """Settings for matching texts whose weighted Jaccard similarity is at least `threshold`.

    A shingle's weight is its count in the text times its IDF, `1 + ln((1 + N) / (1 + n))`, where n
    of the N distinct texts contain it. With `families_once`, each of m near duplicates contributes
    1/m to n, which is clamped to at least 1. Otherwise n is the raw document frequency, which can
    cause very large clusters to split.

    With the default bands, a pair with similarity exactly 0.8 shares no band with probability
    0.00007. Changing one word changes five shingles, so a threshold of 0.8 tolerates about one
    changed word in 45, and 0.5 about one in 13.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5
    families_once: bool = True

    def at(self, threshold: float, miss_rate: float = 1e-4) -> SimilarityConfig:
        """Return a copy with bands tuned to miss at most `miss_rate` of pairs at `threshold`."""
        if not (0 < threshold <= 1 and 0 < miss_rate < 1):
            raise ValueError(
                "the threshold must be above 0 and up to 1, and so the miss below 1"
            )
        rows_per_band = 1 + sum(
            threshold**n > 0.1 for n in range(2, self.samples_per_band + 1)
        )
        bands = math.ceil(
            math.log(miss_rate) / math.log(max(miss_rate, 1 - threshold**rows_per_band))
        )
        return self._replace(
            threshold=threshold, bands=bands, samples_per_band=rows_per_band
        )


def _pack_shingles_by_key(
    key: str, keys: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> dict:
    """Pack shingle `hashes` and their `counts` into one row per run of equal `keys`."""
    run_starts, sizes = runs(keys)
    packed = {
        "hashes": pack_binary(hashes, sizes),
        "counts": pack_binary(counts.astype(np.int64), sizes),
    }
    return {key: keys[run_starts].astype(np.int64), **packed}


def _aggregate_shingle_counts(
    blocks: DataFrame, count_fn: Callable[[pa.RecordBatch], tuple], n_ranges: int
) -> ScratchTable:
    """Sum shingle counts across blocks, given sorted hashes and counts per `block` from `count_fn`.

    Returns each block's shingles with their global totals, keeping only totals above one. Counts
    are pre-aggregated per block before the shuffle, so frequent shingles do not become hot keys.
    """
    range_width = np.uint64(2**64 // max(2, n_ranges))

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, size in zip(*runs(batch["block"].to_numpy())):
                hashes, counts = count_fn(batch[start : start + size])
                rows = _pack_shingles_by_key(
                    "range", hashes // range_width, hashes, counts
                )
                block = pa.repeat(batch["block"][start], len(rows["range"]))
                yield pa.record_batch({"block": block, **rows})

    def merge_counts(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        hashes, sizes = unpack_binary(rows["hashes"], np.uint64)
        totals = sum_over_key(hashes, unpack_binary(rows["counts"], np.int64)[0])
        shared = np.flatnonzero(totals > 1)
        block_ids = np.repeat(rows["block"].to_numpy(), sizes)[shared]
        return pa.table(
            _pack_shingles_by_key("block", block_ids, hashes[shared], totals[shared])
        )

    partial_counts = blocks.mapInArrow(
        emit_partial_counts, f"block long, range long, {_PACKED}"
    )
    return materialize_phase(
        partial_counts.groupBy("range").applyInArrow(
            merge_counts, f"block long, {_PACKED}"
        )
    )


def _unpack_shingle_totals(totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack one block's `_aggregate_shingle_counts` rows into sorted hashes and their counts."""
    hashes = unpack_binary(totals["hashes"], np.uint64)[0]
    order = np.argsort(hashes)
    return hashes[order], unpack_binary(totals["counts"], np.int64)[0][order]


def _find_candidates(
    texts: ScratchTable, config: SimilarityConfig, block_bytes: int
) -> ScratchTable:
    """Return the shingle `hashes`, `counts` and `frequency` of texts that could have a match.

    A text's similarity to any other is bounded by the fraction of its weight on shared shingles.
    Shared shingles have no higher IDF than unique ones, so their fraction of the counts is also an
    upper bound.
    """

    def count_doc_frequencies(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        chunks = (rows["text"][text_slice] for text_slice in iter_slices(rows["text"]))
        chunk_hashes = [
            compute_shingles(chunk, config.shingle_words).hashes for chunk in chunks
        ]
        run_starts, counts = runs(hashes := np.sort(np.concatenate(chunk_hashes)))
        return hashes[run_starts], counts

    def filter_candidates(rows: pa.Table, totals: pa.Table) -> pa.Table:
        frequency_lookup = _unpack_shingle_totals(totals)
        text_column = rows["text"].combine_chunks()
        results = []
        for text_slice in iter_slices(text_column):
            hashes, counts, text_indices = compute_shingles(
                text_column[text_slice], config.shingle_words
            )
            frequency = lookup_sorted(*frequency_lookup, hashes, 1)
            min_shared = (config.threshold - _ROUNDING) * np.bincount(
                text_indices, counts
            )
            is_candidate = (
                np.bincount(text_indices, counts * (frequency > 1)) > min_shared
            )
            sizes = np.bincount(text_indices)[is_candidate]
            shingle_mask = is_candidate[text_indices]
            table = rows.select(["block", "text_id"])[text_slice].take(
                np.flatnonzero(is_candidate)
            )
            for name, values in dict(
                hashes=hashes, counts=counts, frequency=frequency
            ).items():
                table = table.append_column(
                    name, pack_binary(values[shingle_mask], sizes)
                )
            results.append(table)
        return pa.concat_tables(results)

    n_blocks = max(1, math.ceil(texts.metrics["bytes"] / block_bytes))
    block = expr(f"text_id div {max(1, texts.count // n_blocks)}")
    blocks = texts.rows.select(block.alias("block"), "text_id", "text")
    frequencies = _aggregate_shingle_counts(
        blocks.drop("text_id"), count_doc_frequencies, n_blocks
    )
    cogrouped = blocks.groupBy("block").cogroup(frequencies.rows.groupBy("block"))
    filtered = cogrouped.applyInArrow(filter_candidates, _CANDIDATE)
    candidates = materialize_phase(filtered, bytes=F.sum(octet_length("hashes")))
    frequencies.discard()
    return candidates


def _estimate_frequency_overcounts(
    candidates: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's shared shingles and how much near duplicates inflate their frequencies."""
    hashes, sizes = unpack_binary(candidates["hashes"], np.uint64)
    frequency = unpack_binary(candidates["frequency"], np.int64)[0]
    overcounts = np.repeat(
        _WHOLE_VOTE - _WHOLE_VOTE // estimate_cluster_sizes(frequency, sizes), sizes
    )
    shared_hashes, inverse = np.unique(hashes[frequency > 1], return_inverse=True)
    return shared_hashes, np.bincount(inverse, overcounts[frequency > 1])


def _vectorize_block(
    candidates: pa.Table, overcounts: pa.Table, n_texts: int, config: SimilarityConfig
) -> Iterator[tuple]:
    """Compute TF-IDF weights and LSH band keys for the candidates in one block."""
    hashes, sizes = unpack_binary(candidates["hashes"], np.uint64)
    counts, frequency = (
        unpack_binary(candidates[name], np.int64)[0] for name in ("counts", "frequency")
    )
    adjusted_frequency = (
        frequency
        - lookup_sorted(*_unpack_shingle_totals(overcounts), hashes, 0) / _WHOLE_VOTE
    )
    weights = tf_idf(counts, np.maximum(adjusted_frequency, 1), n_texts)
    is_shared = frequency > 1
    sampler = WeightedSampler(config.bands * config.samples_per_band)
    for text_id, bounds in zip(
        candidates["text_id"].to_pylist(), pairwise(lengths_to_offsets(sizes))
    ):
        span = slice(*bounds)
        keys = band_keys(sampler.samples(hashes[span], weights[span]), config.bands)
        shared_hashes, shared_weights = (
            values[span][is_shared[span]] for values in (hashes, weights)
        )
        total = weights[span].sum()
        yield text_id, shared_hashes.tobytes(), shared_weights.tobytes(), total, shared_weights.sum() / total, keys


def _build_vectors(
    texts: ScratchTable, config: SimilarityConfig, block_bytes: int
) -> ScratchTable:
    """Build each candidate's packed weighted set, `shared` weight fraction and LSH `bands`."""
    n_texts = texts.count
    candidates = _find_candidates(texts, config, block_bytes)
    n_ranges = math.ceil((candidates.metrics["bytes"] or 0) / block_bytes)
    to_discount = candidates.rows.where(lit(config.families_once)).drop("counts")
    overcounts = _aggregate_shingle_counts(
        to_discount, _estimate_frequency_overcounts, n_ranges
    )

    def vectorize(block_candidates: pa.Table, block_overcounts: pa.Table) -> pa.Table:
        rows = _vectorize_block(block_candidates, block_overcounts, n_texts, config)
        return pa.Table.from_struct_array(pa.array(list(rows), _SAMPLED))

    cogrouped = candidates.rows.groupBy("block").cogroup(
        overcounts.rows.groupBy("block")
    )
    vectors = materialize_phase(
        cogrouped.applyInArrow(vectorize, from_arrow_type(_SAMPLED))
    )
    candidates.discard()
    overcounts.discard()
    return vectors


def _to_weighted_set(vector: dict) -> WeightedSet:
    members = np.frombuffer(vector["members"], np.uint64)
    return WeightedSet(
        members, np.frombuffer(vector["weights"], np.float64), vector["total"]
    )


def _assign_bucket_leaders(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the followers that could match within each `bucket`, with its `leader` and `size`.

    The leader is the member with the highest shared weight fraction, which in a group of edited
    copies is the one closest to the original. Two texts with shared fractions a and b have a
    similarity of at most `1 / (1/a + 1/b - 1)`. Members whose bound is below the threshold even
    against the leader need no verification, which prunes many filled-in copies of the same form in
    a single pass.
    """
    banded = vectors.select("text_id", "shared", explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        max_by("text_id", "shared").alias("leader"),
        F.max("shared").alias("most_shared"),
        count("*").alias("size"),
    )
    members = lookup_join(banded, buckets.where(col("size") > 1), ["bucket"])
    can_match = 1 / col("shared") + 1 / col("most_shared") - 1 <= 1 / threshold
    followers = members.where(can_match & (col("text_id") != col("leader")))
    return materialize(followers.drop("shared", "most_shared"))


def _verify_with_leaders(
    followers: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return each distinct (`text_id`, `leader`) pair, with `is_link` true if the two match."""

    @arrow_udf("boolean")
    def are_similar(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        pairs = (
            (_to_weighted_set(a.as_py()), _to_weighted_set(b.as_py()))
            for a, b in zip(left_vectors, right_vectors)
        )
        return pa.array(
            [weighted_jaccard(*pair) >= threshold for pair in pairs], pa.bool_()
        )

    weighted_sets = vectors.select("text_id", struct(*_VECTOR))
    pairs = followers.select("text_id", "leader").distinct()
    with_follower_set = pairs.join(
        weighted_sets.toDF("text_id", "own").hint("merge"), "text_id"
    )
    with_both_sets = salted_join(
        with_follower_set,
        weighted_sets.toDF("leader", "other"),
        ["leader"],
        origin=followers,
    )
    scored_pairs = with_both_sets.select(
        "text_id", "leader", are_similar("own", "other").alias("is_link")
    )
    return materialize_phase(scored_pairs).rows


def _tile_spanning_forest(
    build_rows: pa.Table, probe_rows: pa.Table, threshold: float
) -> pa.Table:
    """Return a spanning forest of the matches between probe and build rows that share a band."""
    edges = []
    if build_rows.num_rows and probe_rows.num_rows:
        index = SetIndex(
            [_to_weighted_set(row) for row in build_rows.select(_VECTOR).to_pylist()]
        )
        ids = build_rows["text_id"].to_numpy()
        roots = np.arange(build_rows.num_rows)
        bands = (
            build_rows["bands"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(build_rows.num_rows, -1)
        )
        for probe in probe_rows.to_pylist():
            similar = np.flatnonzero(
                index.similarities(_to_weighted_set(probe)) >= threshold
            )
            matches = similar[(bands[similar] == probe["bands"]).any(axis=1)]
            matched_roots = np.unique(roots[matches])
            edges += [
                (probe["text_id"], root)
                for root in ids[matched_roots]
                if root != probe["text_id"]
            ]
            if len(matched_roots) > 1:
                roots[np.isin(roots, matched_roots)] = matched_roots[0]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"])


def _verify_remaining_pairs(
    followers: DataFrame,
    failed_pairs: DataFrame,
    vectors: DataFrame,
    threshold: float,
    tile_shingles: int,
) -> DataFrame | None:
    """Return edges for members that did not match their leader, or None if none need checking.

    The followers in the affected buckets are split into chunks, with related texts colocated. Each
    unmatched member probes the chunks that overlap its buckets. A chunk with many probes is salted:
    it is replicated across several lanes, and its probes are hash-partitioned among them.
    """
    eligible = followers.where(col("size") > 2)
    unmatched = materialize_phase(
        eligible.join(failed_pairs.hint("merge"), ["text_id", "leader"], "left_semi")
    )
    if not unmatched.count:
        return None
    n_shingles = (octet_length("members") / 8).alias("shingles")
    vector_sizes = vectors.select("text_id", n_shingles).hint("merge")
    unresolved_buckets = unmatched.rows.select("bucket").distinct()
    bucket_members = lookup_join(eligible, unresolved_buckets, ["bucket"])
    locality_keys = bucket_members.groupBy("text_id").agg(
        max_by("leader", "size").alias("near")
    )
    cumulative = running_total(
        locality_keys.join(vector_sizes, "text_id"),
        col("shingles"),
        ["near", "text_id"],
    )
    chunks = materialize(
        cumulative.select("text_id", floor(col("total") / tile_shingles).alias("chunk"))
    )

    bucket_chunks = (
        bucket_members.join(chunks.hint("merge"), "text_id")
        .select("bucket", "chunk")
        .distinct()
    )
    unmatched_chunks = lookup_join(
        unmatched.rows.select("text_id", "bucket"), bucket_chunks, ["bucket"]
    )
    probes = materialize(unmatched_chunks.select("text_id", "chunk").distinct())
    n_lanes = ceil(F.sum("shingles") / tile_shingles).alias("n_lanes")
    lane_counts = materialize(
        probes.join(vector_sizes, "text_id").groupBy("chunk").agg(n_lanes)
    )

    def group_by_tile(df: DataFrame, lane: Column) -> GroupedData:
        salted = side_join(df, lane_counts, ["chunk"]).withColumn("lane", lane)
        with_vectors = salted.join(vectors.hint("merge"), "text_id")
        columns = ["chunk", "lane", "text_id", "bands", *_VECTOR]
        return with_vectors.select([col(name).alias(name) for name in columns]).groupBy(
            "chunk", "lane"
        )

    build_side = group_by_tile(chunks, explode(sequence(lit(0), col("n_lanes") - 1)))
    probe_side = group_by_tile(probes, pmod(xxhash64("text_id"), col("n_lanes")))
    return build_side.cogroup(probe_side).applyInArrow(
        lambda build_rows, probe_rows: _tile_spanning_forest(
            build_rows, probe_rows, threshold
        ),
        "src long, dst long",
    )


def _cluster_distinct_texts(
    docs: DataFrame, config: SimilarityConfig, block_bytes: int, tile_shingles: int
) -> DataFrame:
    """Map each distinct text's `digest` to its cluster's size and representative id and digest."""
    if not 0 < config.threshold <= 1 or min(config[1:4]) < 1:
        raise ValueError(
            "the threshold must be above 0 and up to 1, and all sizes positive"
        )
    texts = deduplicate_texts(
        docs, F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    vectors = _build_vectors(texts, config, block_bytes)
    threshold = config.threshold * (1 - _ROUNDING)
    followers = _assign_bucket_leaders(vectors.rows, threshold)
    scored_pairs = _verify_with_leaders(followers, vectors.rows, threshold)
    leader_edges = (
        scored_pairs.where("is_link").select("text_id", "leader").toDF("src", "dst")
    )
    failed_pairs = scored_pairs.where(~col("is_link"))
    remaining_edges = _verify_remaining_pairs(
        followers, failed_pairs, vectors.rows, threshold, tile_shingles
    )
    edges = materialize_phase(
        leader_edges if remaining_edges is None else leader_edges.union(remaining_edges)
    )
    vectors.discard()

    labels = label_connected_components(edges.rows, edges.count).toDF(
        "text_id", "label"
    )
    labelled = texts.rows.drop("text").join(labels.hint("merge"), "text_id", "left")
    members = materialize(labelled.withColumn("label", coalesce("label", "text_id")))
    texts.discard()
    sort_key = struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "digest")
    clusters = members.groupBy("label").agg(
        F.min(sort_key).alias("first"), F.sum("copies").alias("size")
    )
    representatives = clusters.select("label", "first.doc_id", "first.digest", "size")
    return lookup_join(
        members.select("label", "digest"),
        representatives.toDF("label", "class_id", "class_digest", "class_size"),
        ["label"],
    )


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster `docs` by `text`, returning each `doc_id` with its `class_id` and `class_size`.

    A cluster contains texts that are identical or transitively matched (see `SimilarityConfig`).
    Its `class_id` is the smallest `doc_id` in it.

    Texts are shingled in full. Null text is treated as empty, and a text without words clusters
    only with its exact duplicates. Duplicate rows each produce an output row, and a cluster whose
    ids are all null has a null id. Other columns are ignored, and empty input produces no rows.
    `block_bytes` and `tile_shingles` do not affect the result.
    """
    clusters = _cluster_distinct_texts(docs, config, block_bytes, tile_shingles)
    doc_digests = materialize(
        docs.select("doc_id", digest(text_or_empty()).alias("digest"))
    )
    return salted_join(doc_digests, clusters, ["digest"]).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster found by `cluster_near_duplicates`.

    Null and empty texts form one cluster, and duplicate rows are reduced to one. A row with a null
    id is kept only if every id in its cluster is null. Other columns pass through, regardless of
    name, and empty input produces no rows.
    """
    clusters = _cluster_distinct_texts(docs, config, BLOCK_BYTES, TILE_SHINGLES)
    key = unique_column_name(docs, "row_key")
    representatives = clusters.where(col("digest") == col("class_digest"))
    keys_to_keep = representatives.select(
        struct(col("class_id").alias("doc_id"), "digest").alias(key)
    )
    keyed = docs.withColumn(
        key, struct("doc_id", digest(text_or_empty()).alias("digest"))
    )
    return (
        keyed.join(keys_to_keep.hint("merge"), key, "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )
