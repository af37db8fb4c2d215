"""Exact substring deduplication, using a suffix array that is built one bucket at a time.

Two suffixes match only if their first `length` bytes, called their window, are equal. A suffix is
bucketed by its minimizer, the minimum hash of the long substrings in its window. Matching suffixes
therefore always share a bucket, and consecutive suffixes usually do, so a run of them is shuffled
as a single text segment. A suffix that is alone in its bucket needs no sorting, and its text is not
shuffled. The other buckets are sorted blockwise, breaking long ties with the ranks of a
difference-cover sample. Adjacent suffix array entries with equal windows are the repeats.

Hashes are only used to partition suffixes. Every match is found by comparing bytes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    floor,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from pageweave.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    runs,
    to_struct_array,
    unpack_binary,
    sliding_byte_windows,
)
from pageweave.llm.suffixes import BlockwiseSorter
from pageweave.llm.tables import (
    remove_byte_ranges,
    digest,
    deduplicate_texts,
    materialize_phase,
    text_or_empty,
    unique_column_name,
)
from pageweave.llm.words import Words, map_slices
from pageweave.operators.joins import lookup_join, salted_join
from pageweave.sources.scratch import scratch_scope

MIN_REPEAT_BYTES = 400
# Approximate amount of text a task sorts at once. Larger buckets are split using longer substrings.
GROUP_BYTES = 2 * 2**20
# Number of windows hashed at a time, chosen to fit the CPU cache. Also bounds the segment size.
_TILE_SIZE = 2**15
_COMPARE_BATCH_SIZE = 2**13
_WORD_CODE_BYTES = 3
_RUNS_SCHEMA = "array<struct<bucket: bigint, start: int, count: int, recurs: boolean>>"
_RANGES_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of `size` bytes, using prefix doubling."""
    span = 8 if size >= 8 else 1
    hashes = (
        sliding_byte_windows(data, f"<u{span}")[: len(data) - span + 1] * GOLDEN_GAMMA
    )
    hashes ^= hashes >> 29
    while span < size:
        step = min(span, size - span)
        hashes = (
            hashes[:-step] * (mix64(np.array([span], np.uint64)) | 1) + hashes[step:]
        )
        span += step
    return hashes


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _compute_bucket_runs(texts: pa.Array, length: int, n_hashes: int) -> pa.ListArray:
    """Return each text's runs of windows that share a bucket (the minimum of `n_hashes` hashes).

    `recurs` is true if the run's minimizer occurs more than once in its tile. Only such a run can
    contain a repeat within itself.
    """
    data, sizes = unpack_binary(texts)
    offsets = lengths_to_offsets(sizes)
    tile_runs = [
        (np.empty(0, np.uint64), *np.empty((2, 0), np.int64), np.empty(0, bool))
    ]
    for tile_start in range(0, len(data) - length + 1, _TILE_SIZE):
        hashes = _substring_hashes(
            data[tile_start : tile_start + _TILE_SIZE + length - 1],
            length - n_hashes + 1,
        )
        buckets = _sliding_minimum(hashes, n_hashes)
        first_text, end_text = np.searchsorted(
            offsets, [tile_start, tile_start + len(buckets)]
        )
        starts = np.union1d(runs(buckets)[0], offsets[first_text:end_text] - tile_start)
        counts = np.diff(starts, append=len(buckets))
        buckets = buckets[starts]
        low_hashes = np.sort(np.compress(hashes <= buckets.max(), hashes))
        recurs = (
            np.searchsorted(low_hashes, buckets, "right")
            - np.searchsorted(low_hashes, buckets)
            > 1
        )
        tile_runs.append((buckets, tile_start + starts, counts, recurs))
    buckets, starts, counts, recurs = map(np.concatenate, zip(*tile_runs))

    text_indices = np.searchsorted(offsets, starts, "right") - 1
    counts = np.minimum(counts, offsets[text_indices + 1] - length + 1 - starts)
    run_structs = to_struct_array(
        bucket=buckets.view(np.int64),
        start=(starts - offsets[text_indices]).astype(np.int32),
        count=counts.astype(np.int32),
        recurs=recurs,
    )
    return to_list_array(
        text_indices[counts > 0], len(texts), run_structs.filter(counts > 0)
    )


def _extract_candidate_segments(
    texts: DataFrame, length: int, n_hashes: int, group_bytes: int
) -> DataFrame:
    """Return the text of each run in a shared `bucket`, flagging oversized buckets `is_too_large`."""

    @arrow_udf(_RUNS_SCHEMA)
    def bucket_runs(column: pa.Array) -> pa.Array:
        return map_slices(
            lambda chunk: _compute_bucket_runs(chunk, length, n_hashes), column
        )

    eligible_df = texts.filter(octet_length("data") >= length)
    run_columns = inline(bucket_runs.asNondeterministic()("data"))
    runs_df = materialize_phase(eligible_df.select("id", "copies", run_columns)).rows
    size = col("count") + (length - 1)
    buckets_df = runs_df.groupBy("bucket").agg(
        (F.sum(col("copies") + col("recurs").cast("int")) > 1).alias("is_shared"),
        ((F.sum(size) > group_bytes) & lit(n_hashes > 1)).alias("is_too_large"),
    )
    shared_runs_df = lookup_join(
        runs_df, buckets_df.filter("is_shared").drop("is_shared"), ["bucket"]
    )
    run = struct("bucket", "is_too_large", "start", size.alias("size"))
    runs_by_text_df = shared_runs_df.groupBy("id").agg(collect_list(run).alias("runs"))
    exploded_df = eligible_df.join(runs_by_text_df.hint("merge"), "id").select(
        *texts.columns, inline("runs")
    )
    return exploded_df.withColumn(
        "data", expr("substring(data, start + 1, size)")
    ).drop("size")


def _find_repeats_in_group(segments: pa.Table, length: int) -> pa.Table:
    """Sort the suffixes of distinct segments and return the ranges covered by repeated windows."""
    data, sizes = unpack_binary(segments["data"])
    offsets = lengths_to_offsets(sizes)
    counts = sizes - length + 1
    starts = concat_ranges(offsets[:-1], counts)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[starts] = np.repeat(segments["copies"].to_numpy() > 1, counts)

    windows = sliding_byte_windows(data, f"S{length}")
    for bucket in BlockwiseSorter(data).sorted_buckets(starts, together=length):
        for batch_start in range(0, len(bucket) - 1, _COMPARE_BATCH_SIZE):
            batch = bucket[batch_start : batch_start + _COMPARE_BATCH_SIZE + 1]
            batch_windows = windows[batch].view(np.uint8).reshape(-1, length)
            matches = np.flatnonzero(
                (batch_windows[1:] == batch_windows[:-1]).all(axis=1)
            )
            is_repeated[batch[matches]] = is_repeated[batch[matches + 1]] = True

    repeat_starts = np.flatnonzero(is_repeated)
    run_starts, run_ends = merge_intervals(repeat_starts, repeat_starts + 1)
    segment_indices = np.searchsorted(offsets, run_starts, "right") - 1
    ranges = to_struct_array(
        start=run_starts - offsets[segment_indices],
        end=run_ends - offsets[segment_indices] + length - 1,
    )
    result = pa.table(
        {
            "segment": segments["id"],
            "ranges": to_list_array(segment_indices, len(sizes), ranges),
        }
    )
    return result.take(np.unique(segment_indices))


def _find_repeated_ranges(
    texts: DataFrame, length: int, n_hashes: int, group_bytes: int
) -> DataFrame:
    """Return the `ranges` covered by repeated windows in distinct texts (`id`, `data`, `copies`).

    Identical segments are deduplicated before the shuffle. Distinct segments in buckets that are
    still too large are processed recursively, with fewer hashes per window and so longer substrings.
    """
    candidates_df = _extract_candidate_segments(
        texts, length, n_hashes, group_bytes
    ).withColumn("segment", digest(col("data")))
    segments = materialize_phase(
        candidates_df,
        size=F.sum(octet_length("data")),
        too_large=count_if("is_too_large"),
    )
    dedup_keys = [col("segment").alias("id"), "bucket", "is_too_large", "data"]
    distinct_df = segments.rows.groupBy(dedup_keys).agg(F.sum("copies").alias("copies"))
    n_groups = max(1, math.ceil((segments.metrics["size"] or 0) / group_bytes))
    repeats_df = (
        distinct_df.filter(~col("is_too_large"))
        .select(
            pmod(xxhash64("bucket"), n_groups).alias("group"), "id", "data", "copies"
        )
        .groupBy("group")
        .applyInArrow(
            lambda group: _find_repeats_in_group(group, length),
            f"segment binary, ranges {_RANGES_SCHEMA}",
        )
    )
    if segments.metrics["too_large"]:
        oversized_df = materialize_phase(
            distinct_df.filter("is_too_large").select("id", "data", "copies")
        ).rows
        repeats_df = repeats_df.union(
            _find_repeated_ranges(
                oversized_df, length, max(1, n_hashes // 4), group_bytes
            )
        )

    occurrences_df = salted_join(
        segments.rows.select("segment", "id", "start"), repeats_df, ["segment"]
    )
    offset = col("start")
    shifted_ranges = transform(
        "ranges",
        lambda r: struct(
            (r["start"] + offset).alias("start"), (r["end"] + offset).alias("end")
        ),
    )
    ranges_df = occurrences_df.groupBy("id").agg(
        flatten(collect_list(shifted_ranges)).alias("ranges")
    )
    merged_df = materialize_phase(_merge_ranges(ranges_df)).rows
    segments.discard()
    return merged_df


def _merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge each row's `ranges`. Sorting starts and ends independently preserves every gap."""
    bounds_df = ranges_df.select(
        "id",
        sort_array("ranges.start").alias("starts"),
        sort_array("ranges.end").alias("ends"),
    )
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > get("ends", i - 1))
    )
    ends = F.filter(
        "ends", lambda end, i: end < coalesce(get("starts", i + 1), end + 1)
    )
    return bounds_df.select(
        "id", arrays_zip(starts, ends).cast(_RANGES_SCHEMA).alias("ranges")
    )


def _ranges_by_digest(
    texts: DataFrame, length: int, group_bytes: int, output_col: str
) -> DataFrame:
    """Return the `digest` of each distinct text with repeats, and its ranges in `output_col`."""
    binary_df = texts.select("text_id", col("text").cast("binary"), "copies")
    digests_df = texts.select(col("text_id").alias("id"), "digest").hint("merge")
    # Substrings one third of the window long rarely repeat by chance, but still produce long runs.
    params = length, length - length // 3, group_bytes
    with scratch_scope(texts.sparkSession) as outer_scope:
        ranges_df = _find_repeated_ranges(
            binary_df.toDF("id", "data", "copies"), *params
        )
        with outer_scope():
            result_df = ranges_df.join(digests_df, "id").select(
                "digest", col("ranges").alias(output_col)
            )
            return materialize_phase(result_df).rows


def _encode_words(texts: pa.Array) -> pa.Array:
    """Encode each word as a fixed-width code, so that a window spans a fixed number of words."""
    words = Words(texts)
    codes = words.hashes().view(np.uint8).reshape(-1, 8)[:, :_WORD_CODE_BYTES]
    return pack_binary(codes.ravel(), _WORD_CODE_BYTES * words.counts)


def _to_word_range(codes: Column) -> Column:
    start = ceil(codes["start"] / _WORD_CODE_BYTES)
    end = floor(codes["end"] / _WORD_CODE_BYTES)
    return struct(start.alias("start"), end.alias("end"))


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    group_bytes: int = GROUP_BYTES,
    *,
    words: int | None = None,
) -> DataFrame:
    """Remove from each `text` every UTF-8 byte covered by a repeated substring of `length` bytes.

    The other occurrence may be in any text, even overlapping in the same one, but substrings never
    cross text boundaries. Repeats are detected on the original input, and all occurrences are
    removed. Adds `spans`, the maximal removed byte ranges, and `kept`, the remaining bytes. `kept`
    is binary because a removal can split a multi-byte character.

    A passage of many short words can still be under `length` bytes. If `words` is set, the suffixes
    of the texts' 24-bit word codes are sorted as well, and `passages` holds the word ranges covered
    by repeats of that many words, ignoring case and punctuation. These are reported, not removed.

    The new columns overwrite input columns of the same name; others pass through. Null is treated
    as empty text, and texts shorter than `length` are unchanged. Duplicate rows count as repeats,
    so each has its entire text removed. Empty input produces empty output. `group_bytes` does not
    affect the result.
    """
    if length < 2 or (words is not None and words < 1):
        raise ValueError("a repeat needs at least two bytes, and a passage one word")

    @arrow_udf("binary")
    def word_codes(column: pa.Array) -> pa.Array:
        return map_slices(_encode_words, column)

    texts = deduplicate_texts(docs, count("*").alias("copies"))
    repeats_df = _ranges_by_digest(texts.rows, length, group_bytes, "spans")
    if words:
        raw_texts = texts
        texts = materialize_phase(texts.rows.withColumn("text", word_codes("text")))
        raw_texts.discard()
        code_ranges_df = _ranges_by_digest(
            texts.rows, words * _WORD_CODE_BYTES, group_bytes, "passages"
        )
        passages_df = code_ranges_df.withColumn(
            "passages", transform("passages", _to_word_range)
        )
        repeats_df = repeats_df.join(passages_df.hint("merge"), "digest", "full")
    texts.discard()

    join_key = unique_column_name(docs, "digest")
    range_cols = repeats_df.columns[1:]
    text_bytes = text_or_empty().cast("binary")
    keyed_df = docs.drop(*range_cols).withColumn(join_key, digest(text_bytes))
    joined_df = salted_join(
        keyed_df, repeats_df.toDF(join_key, *range_cols), [join_key], "left"
    ).drop(join_key)
    filled_df = joined_df.withColumns(
        {name: coalesce(name, array().cast(_RANGES_SCHEMA)) for name in range_cols}
    )
    return filled_df.withColumn(
        "kept", remove_byte_ranges(text_bytes, col("spans.start"), col("spans.end"))
    )
