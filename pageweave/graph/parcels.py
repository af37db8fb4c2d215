"""HyperLogLog sketch merging along links, with sketches compressed for the shuffle.

A serialized low-cardinality sketch is mostly header and empty slots, which Spark's shuffle codec
compresses poorly. All sketches that one task sends to another are therefore sparse-encoded into one
binary payload (the `parcel` column). The encoding is lossless: Spark merges the same bytes, in the
same order, as it would without it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    hll_sketch_agg,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    reduce,
)

from pageweave.functions.arrays import runs
from pageweave.graph.blocks import pack_sparse, unpack_sparse
from pageweave.graph.exchange import compress, decompress
from pageweave.graph.messages import skewed_source_slices, iterating, with_self_loops
from pageweave.operators.joins import replicate_for_salts, add_salt
from pageweave.session import session_settings
from pageweave.sources.scratch import materialize

# A task sorts one sketch per edge. Above this limit, the sort tends to spill.
MAX_SKETCHES_PER_PARTITION = 750_000
_MAX_BATCH_BYTES = 64 * 2**20
_SPARK_CONF = {
    # Edges and sketches are co-partitioned by `block`, which is only one of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # A batch of payloads decompresses to several times its size.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
}


def _compress_sketches(data: np.ndarray, count: int) -> tuple:
    """Compress equal-length sketches in column-major order, dropping zero 32-bit words or bytes."""
    rows = data.reshape(count, -1)
    if rows.shape[1] % 4 == 0:
        words = rows.view(np.uint32)
        rows = words if np.count_nonzero(rows) > 3 * np.count_nonzero(words) else rows
    bitmap, values = pack_sparse(rows.T.ravel())
    planes = bitmap, *values.view(np.uint8).reshape(-1, values.itemsize).T
    return len(values), *(
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
    )


def _decompress_sketches(compressed: tuple, length: int, count: int) -> np.ndarray:
    def decompress_plane(data: bytes, size: int) -> np.ndarray:
        return np.frombuffer(pa.decompress(data, size, "zstd"), np.uint8)

    n_values, bitmap, *planes = compressed
    slots = np.zeros(count * length // len(planes), f"u{len(planes)}")
    values = (
        np.stack([decompress_plane(data, n_values) for data in planes], axis=1)
        .ravel()
        .view(slots.dtype)
    )
    unpack_sparse((decompress_plane(bitmap, (len(slots) + 7) // 8), values), slots)
    return slots.reshape(-1, count).T.ravel().view(np.uint8)


def _serialize_by_block(table: pa.Table) -> pa.RecordBatch:
    """Serialize the `page` and `sketch` columns into one payload per `block`."""
    blocks = table["block"].to_numpy()
    pages = table["page"].to_numpy()
    lengths = pc.binary_length(table["sketch"]).to_numpy()
    by_length = table["sketch"].take(np.lexsort((lengths, blocks))).combine_chunks()
    data = np.frombuffer(by_length.buffers()[2], np.uint8)
    payloads = []
    order = np.argsort(blocks, kind="stable")
    starts, _ = runs(blocks[order])
    for indices in np.split(order, starts[1:]):
        sizes, group_ids, counts = np.unique(
            lengths[indices], return_inverse=True, return_counts=True
        )
        groups = []
        for size, count in zip(sizes.tolist(), counts.tolist()):
            groups.append(
                (_compress_sketches(data[: size * count], count), size, count)
            )
            data = data[size * count :]
        payloads.append(
            pickle.dumps((compress(pages[indices]), compress(group_ids), groups))
        )
    return pa.record_batch({"block": blocks[order[starts]], "parcel": payloads})


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _MAX_BATCH_BYTES:
            yield _serialize_by_block(pa.Table.from_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _serialize_by_block(pa.Table.from_batches(buffer))


def _deserialize_payload(payload: bytes) -> dict:
    pages, group_ids, groups = pickle.loads(payload)
    _, sizes, counts = zip(*groups)
    offsets = np.append(0, np.cumsum(np.repeat(sizes, counts))).astype(np.int32)
    buffers = offsets, np.concatenate(
        [_decompress_sketches(*group) for group in groups]
    )
    by_length = pa.Array.from_buffers(
        pa.binary(), sum(counts), [None, *map(pa.py_buffer, buffers)]
    )
    sketches = by_length.take(
        np.argsort(np.argsort(decompress(group_ids), kind="stable"))
    )
    return {
        "page": decompress(pages),
        "sketch": sketches.to_numpy(zero_copy_only=False).tolist(),
    }


def _deserialize_batch(parcels: pa.Array) -> list:
    return [_deserialize_payload(payload) for payload in parcels.to_pylist()]


def _shuffle_sketches(df: DataFrame, num_partitions: int) -> DataFrame:
    """Shuffle each `page` and its `sketch` to the partition whose id is `block`."""
    schema = "array<struct<page: array<bigint>, sketch: array<binary>>>"
    payloads = df.mapInArrow(_serialize_batches, "block int, parcel binary")
    # Spark preserves partitioning through an aggregate UDF, unlike other Python functions.
    return (
        payloads.withColumn("number", monotonically_increasing_id())
        .repartitionById(num_partitions, "block")
        .groupBy("number", "block")
        .agg(arrow_udf(_deserialize_batch, schema)("parcel")[0].alias("rows"))
        .select("block", inline(arrays_zip("rows.page", "rows.sketch")))
        .toDF("block", "page", "sketch")
    )


def compute_reach_sketches(
    links: DataFrame,
    pages: DataFrame,
    size: int,
    max_hops: int,
    sketch_bits: int,
    result_col: Column,
) -> DataFrame:
    """Sketch the pages that reach each page within `max_hops`, and materialize `result_col`.

    `result_col` is an expression over the `sketch` column, `size` is the approximate number of
    `links`, and each sketch has `2 ** sketch_bits` registers.
    """
    links = links.select(*(col(endpoint).cast("bigint") for endpoint in ("src", "dst")))
    pages = pages.select(col("page").cast("bigint"))
    spark = links.sparkSession
    edges = with_self_loops(links, pages)
    join_keys = ["src"]
    init_agg = hll_sketch_agg("page", sketch_bits)
    union_agg = hll_union_agg("sketch")
    # A page receives at most one sketch per task. `hll_union_agg` would change the internal layout
    # of the first one, which slightly affects the estimates.
    partials = col("sketch")
    merged = reduce(
        F.slice(partials, 2, F.size(partials)),
        partials[0],
        lambda acc, x: hll_union(acc, x),
    )
    settings = session_settings(spark, _SPARK_CONF)
    with iterating(spark, size, MAX_SKETCHES_PER_PARTITION) as num_partitions, settings:

        def with_block(df: DataFrame, *cols: str) -> DataFrame:
            return df.withColumn("block", pmod(F.hash(*cols), lit(num_partitions)))

        def hash_partition(df: DataFrame, *cols: str) -> DataFrame:
            return with_block(df, *cols).repartitionById(num_partitions, "block")

        def aggregate_in_block(df: DataFrame, sketch_agg: Column) -> DataFrame:
            return df.groupBy("page", "block").agg(sketch_agg.alias("sketch"))

        if (salt_counts := skewed_source_slices(edges, join_keys, size)) is not None:
            edges, join_keys = add_salt(edges, salt_counts, "_salt"), [
                *join_keys,
                "_salt",
            ]
        partitioned = hash_partition(
            edges.drop("own").withColumnRenamed("dst", "page"), *join_keys
        )
        cached_edges = partitioned.sortWithinPartitions(*join_keys, "block").persist()
        try:
            state = aggregate_in_block(hash_partition(pages, "page"), init_agg)
            for _ in range(max_hops):
                senders = state.withColumnRenamed("page", "src")
                if salt_counts is not None:
                    senders = hash_partition(
                        replicate_for_salts(senders, salt_counts, "_salt"), *join_keys
                    )
                sent = aggregate_in_block(
                    cached_edges.join(senders.hint("merge"), [*join_keys, "block"]),
                    union_agg,
                )
                received = _shuffle_sketches(with_block(sent, "page"), num_partitions)
                state = aggregate_in_block(received, collect_list(partials)).withColumn(
                    "sketch", merged
                )
            return materialize(state.select("page", result_col))
        finally:
            cached_edges.unpersist()
