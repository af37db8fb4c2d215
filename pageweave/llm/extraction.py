"""Extract the main text of web pages using a suffix array over each host's pages.

Boilerplate is the content that a site's pages have in common. The token streams of a host's pages
are concatenated and their suffixes sorted; suffixes from different pages that share a long prefix
indicate a repeat. Blocks covered by repeats are removed, and unique text is kept.

Repeats also help locate a page's unique text, and therefore the element holding its main content.
Markup heuristics only classify the remaining unique text, such as comments; see `story`.

No task loads an entire host, and pages and indexes are never shuffled:

1. Parse the pages within their input partitions, one slice at a time. Each slice sorts its suffixes
   per host and is stored with the resulting runs of equal prefixes. The table is bucketed by slice,
   so later stages only shuffle the counts.
2. Choose one canonical page from each group of duplicates.
3. Merge the runs of all slices by prefix fingerprint to get the host-wide page count of each run.
4. Recount, per section, the runs that appear on several pages but not on most.
5. In each slice, drop the blocks covered by those runs.

The result is equivalent to one suffix array per host, regardless of how the pages are sliced.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    struct,
    trim,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from pageweave.llm.arrays import (
    pack_binary,
    runs,
    to_struct_array,
    sum_over_key,
    unpack_binary,
)
from pageweave.llm.markup import Page, parse_page
from pageweave.llm.page_index import PageIndex, build_index
from pageweave.llm.sections import SectionRepeats, min_section_pages, url_section_hashes
from pageweave.llm.story import (
    KEPT,
    MISPLACED,
    REPEATED,
    MarkupHints,
    RepeatRule,
    classify_blocks,
)
from pageweave.llm.tables import materialize_phase, text_or_empty
from pageweave.llm.words import iter_slices
from pageweave.session import session_settings
from pageweave.sources.scratch import ScratchTable, write_scratch_bucketed

SLICE_BYTES = 4 * 2**20
# Fingerprints are three times the size of the stored slices, so each pass merges a third of them.
MERGE_PASSES = 3
_SLICE_SCHEMA = "index array<binary>, versions array<struct<host: long, content: binary, html: long>>"
_COUNTS_SCHEMA = "slice long, range long, counts binary"
_PARTIAL_COUNTS_SCHEMA = f"{_COUNTS_SCHEMA}, fingerprints binary"
_EXTRACTED_SCHEMA = (
    "text string, n_blocks long, n_repeated_blocks long, n_misplaced_blocks long"
)


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading `www.`, or an empty string if absent."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return regexp_extract(lower(trim(coalesce(url, lit("")))), pattern, 1)


def _content_digest(page: Page) -> bytes:
    """Hash the page's text, ignoring blocks that the markup rules out as main content."""
    trust = MarkupHints(page).trust
    content = "\n".join(block.text for block in page.blocks if trust[block.node])
    return hashlib.blake2b(content.encode(), digest_size=16).digest()


def _build_slice_indexes(
    pages: DataFrame, depth: int, slice_bytes: int
) -> ScratchTable:
    """Write one row per `slice` with its `index` and its pages' `names`, `versions`, `sections`."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in iter_slices(batch["html"], slice_bytes)
            ):
                parsed_pages = [parse_page(page.as_py()) for page in rows["html"]]
                digests = pa.array(map(_content_digest, parsed_pages))
                columns = {
                    "index": pa.array(
                        build_index(parsed_pages, rows["host"].to_numpy(), depth)
                    ),
                    "versions": to_struct_array(
                        host=rows["host"], content=digests, html=rows["hash"]
                    ),
                    "names": rows["name"],
                }
                yield pa.record_batch(
                    {
                        name: pa.ListArray.from_arrays([0, len(v)], v)
                        for name, v in columns.items()
                    }
                )

    input_df = pages.select(
        struct("page_id", "url").alias("name"),
        xxhash64(extract_host(col("url"))).alias("host"),
        xxhash64("html").alias("hash"),
        text_or_empty("html").alias("html"),
    )
    schema = StructType.fromDDL(_SLICE_SCHEMA).add(
        "names", ArrayType(input_df.schema["name"].dataType)
    )
    indexed_df = input_df.sortWithinPartitions("host").mapInArrow(index_batches, schema)
    sections = zip_with(
        "names", "versions", lambda name, page: url_section_hashes(name.url, page.host)
    )
    slices_df = indexed_df.withColumns(
        {"slice": monotonically_increasing_id(), "sections": sections}
    )
    return write_scratch_bucketed(slices_df, "slice")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _with_canonical_pages(slices_df: DataFrame) -> DataFrame:
    """Add `originals`: the positions of each slice's canonical pages, one per duplicate group.

    Each position is paired with the section level at which the page is canonical, or -1 for the
    whole host.
    """
    zipped = arrays_zip("versions", "sections")
    pages = slices_df.select("slice", posexplode(zipped).alias("place", "page"))
    scopes = posexplode(array_prepend("page.sections", col("page.versions.host")))
    scoped_df = pages.select(
        "slice", "place", "page.versions", scopes.alias("level", "scope")
    )
    first_page = F.min(struct("versions.html", "slice", "place", "level")).alias(
        "first"
    )
    canonical_df = (
        scoped_df.groupBy("scope", "versions.content").agg(first_page).select("first.*")
    )
    positions = collect_list(array("place", col("level") - 1)).alias("originals")
    originals_df = materialize_phase(canonical_df.groupBy("slice").agg(positions)).rows
    return slices_df.join(originals_df.hint("merge"), "slice", "left")


def _get_canonical_pages(originals: list | None, of_sections: bool) -> np.ndarray:
    """Return the positions and levels of a slice's canonical pages, at section or host scope."""
    pairs = np.array(originals or [], np.int64).reshape(-1, 2)
    return pairs[(pairs[:, 1] >= 0) == of_sections].T


def _fingerprint_range_ids(fingerprints: np.ndarray, n_ranges: int) -> np.ndarray:
    """Assign each fingerprint to a merge range, using the smallest dtype for faster sorting."""
    return (fingerprints % n_ranges).astype(np.min_scalar_type(n_ranges))


def _partition_counts_by_range(
    slice_id: int | None,
    fingerprints: np.ndarray,
    counts: np.ndarray,
    n_ranges: int,
    target_ranges: range,
) -> pa.RecordBatch:
    """Pack a slice's fingerprints and counts into one row per non-empty target range."""
    range_ids = _fingerprint_range_ids(fingerprints, n_ranges)
    selected = np.flatnonzero(
        (range_ids >= target_ranges.start) & (range_ids < target_ranges.stop)
    )
    selected = selected[np.argsort(range_ids[selected], kind="stable")]
    run_starts, sizes = runs(range_ids[selected])
    return pa.record_batch(
        {
            "slice": pa.repeat(pa.scalar(slice_id, pa.int64()), len(run_starts)),
            "range": range_ids[selected[run_starts]].astype(np.int64),
            "counts": pack_binary(counts[selected].astype(np.int32), sizes),
            "fingerprints": pack_binary(fingerprints[selected], sizes),
        }
    )


def _sum_partial_counts(partial_counts_df: DataFrame) -> DataFrame:
    """Replace the `counts` from `_partition_counts_by_range` with their totals across slices."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        fingerprints, sizes = unpack_binary(rows["fingerprints"], np.uint64)
        totals = sum_over_key(fingerprints, unpack_binary(rows["counts"], np.int32)[0])
        return rows.select(["slice", "range"]).append_column(
            "counts", pack_binary(totals, sizes)
        )

    totals_df = partial_counts_df.groupBy("range").applyInArrow(
        sum_counts, _COUNTS_SCHEMA
    )
    # Use zstd: nearly all counts are 1, and the default codec compresses long runs poorly.
    with session_settings(
        partial_counts_df.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        return materialize_phase(totals_df.filter(col("slice").isNotNull())).rows


def _totals(
    fingerprints: np.ndarray, merged_counts: pa.Table, n_ranges: int
) -> np.ndarray:
    """Return each fingerprint's total count, given the slice's rows from `_sum_partial_counts`."""
    order = np.argsort(_fingerprint_range_ids(fingerprints, n_ranges), kind="stable")
    counts = np.empty(len(order), np.int64)
    counts[order] = unpack_binary(merged_counts.sort_by("range")["counts"], np.int64)[0]
    return counts


def _merge_host_counts(
    slices_df: DataFrame, depth: int, n_ranges: int, target_ranges: range
) -> DataFrame:
    """Return the host-wide page `counts` of the prefixes in each `slice` and target range.

    Counts are pre-aggregated per slice, so a site-wide menu does not become a hot key. The totals
    preserve the input order, so the output can omit the fingerprints.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            index = PageIndex(row["index"], depth)
            counts = index.page_counts(
                _get_canonical_pages(row["originals"], of_sections=False)[0]
            )
            yield _partition_counts_by_range(
                row["slice"], index.fingerprints(), counts, n_ranges, target_ranges
            )

    return _sum_partial_counts(
        slices_df.select("slice", "index", "originals").mapInArrow(
            emit_partial_counts, _PARTIAL_COUNTS_SCHEMA
        )
    )


def _load_slice(
    row: pa.Table, host_counts: pa.Table, rule: RepeatRule, n_ranges: int
) -> tuple[PageIndex, np.ndarray, np.ndarray, SectionRepeats]:
    """Return a slice's index, host counts, and section-level repeat starts and occurrences."""
    index = PageIndex(row["index"][0].as_py(), rule.tokens)
    fingerprints = index.fingerprints()
    counts = _totals(fingerprints, host_counts, n_ranges)
    min_pages = max(rule.pages, min_section_pages(rule.story_share))
    starts, pages, prefixes = index.partial_repeats(counts, min_pages, rule.story_share)
    repeats = SectionRepeats(row["sections"][0].values, pages, fingerprints[prefixes])
    return index, counts, starts, repeats


def _merge_section_counts(
    slices_df: DataFrame, host_counts_df: DataFrame, rule: RepeatRule, n_ranges: int
) -> DataFrame:
    """Like `_merge_host_counts`, but per section. Duplicate pages count once in each section."""

    def emit_partial_counts(row: pa.Table, host_counts: pa.Table) -> pa.Table:
        *_, repeats = _load_slice(row, host_counts, rule, n_ranges)
        canonical_pages = _get_canonical_pages(
            row["originals"][0].as_py(), of_sections=True
        )
        counts = repeats.page_counts(*canonical_pages)
        slice_id = row["slice"][0].as_py()
        return pa.table(
            _partition_counts_by_range(
                slice_id, repeats.fingerprints, counts, n_ranges, range(n_ranges)
            )
        )

    projected_df = slices_df.select("slice", "index", "sections", "originals")
    cogrouped = projected_df.groupBy("slice").cogroup(host_counts_df.groupBy("slice"))
    return _sum_partial_counts(
        cogrouped.applyInArrow(emit_partial_counts, _PARTIAL_COUNTS_SCHEMA)
    )


def _extract_slice(
    row: pa.Table, merged_counts: pa.Table, rule: RepeatRule, n_ranges: int
) -> pa.Table:
    """Extract the main text and block counts of each page in a slice, using `merged_counts`."""
    by_section = merged_counts["by_section"].to_numpy()
    index, counts, starts, repeats = _load_slice(
        row, merged_counts.filter(~by_section), rule, n_ranges
    )
    section_counts = _totals(
        repeats.fingerprints, merged_counts.filter(by_section), n_ranges
    )
    widespread = repeats.widespread(section_counts, rule.story_share)
    pages = index.pages()
    spreads = index.block_spreads(counts, rule.coverage, starts[widespread])
    page_features = zip(
        pages, spreads, index.edge_spreads(counts), index.host_sizes(counts)
    )
    labels_by_page = [classify_blocks(*features, rule) for features in page_features]
    page_ids, urls = row["names"][0].values.flatten()
    return pa.table(
        {
            "page_id": page_ids,
            "url": urls,
            "text": [
                " ".join(
                    block.text
                    for block, label in zip(page.blocks, labels)
                    if label == KEPT
                )
                for page, labels in zip(pages, labels_by_page)
            ],
            "n_blocks": list(map(len, labels_by_page)),
            "n_repeated_blocks": [labels.count(REPEATED) for labels in labels_by_page],
            "n_misplaced_blocks": [
                labels.count(MISPLACED) for labels in labels_by_page
            ],
        }
    )


def extract_main_text(
    pages: DataFrame,
    rule: RepeatRule = RepeatRule(),
    *,
    slice_bytes: int = SLICE_BYTES,
    passes: int = MERGE_PASSES,
) -> DataFrame:
    """Extract the main `text` of each (`page_id`, `url`, `html`) row.

    The text is the page's retained blocks, joined by spaces. Out of `n_blocks` in total,
    `n_repeated_blocks` were removed as repeats, and `n_misplaced_blocks` were unique but outside
    the main content.

    Pages are read and parsed once, `slice_bytes` at a time, and each is compared with all other
    pages of its host. `passes` sets the number of merge passes; fewer passes are faster but need
    more scratch space. Neither setting affects the result.

    Null, empty and textless pages yield an empty string, and long pages are not truncated. Pages
    without a host are grouped as one host. Duplicate pages, including duplicate rows, count as one
    page and all keep their text. If two main content candidates separated by other text have equal
    weight, the first is chosen. Other columns are ignored; empty input returns no rows.
    """
    if rule.tokens < 2 or not 0 < rule.coverage <= 1:
        raise ValueError(
            "a repeat needs at least two tokens, and a coverage above 0 and up to 1"
        )
    if not 0 < rule.story_share < 1 or min(rule.pages - 1, slice_bytes, passes) < 1:
        raise ValueError(
            "a repeat needs two pages, a share between 0 and 1, and positive sizes"
        )
    slice_table = _build_slice_indexes(pages, rule.tokens, slice_bytes)
    slices_df = _with_canonical_pages(slice_table.rows)
    ranges_per_pass = max(1, math.ceil(slice_table.count / passes))
    n_ranges = passes * ranges_per_pass
    pass_dfs = [
        _merge_host_counts(
            slices_df, rule.tokens, n_ranges, range(start, start + ranges_per_pass)
        )
        for start in range(0, n_ranges, ranges_per_pass)
    ]
    host_counts_df = reduce(DataFrame.union, pass_dfs)
    counts_df = host_counts_df.withColumn("by_section", lit(False)).union(
        _merge_section_counts(slices_df, host_counts_df, rule, n_ranges).withColumn(
            "by_section", lit(True)
        )
    )
    cogrouped = (
        slice_table.rows.drop("versions")
        .groupBy("slice")
        .cogroup(counts_df.groupBy("slice"))
    )
    schema = StructType(
        [*pages.select("page_id", "url").schema, *StructType.fromDDL(_EXTRACTED_SCHEMA)]
    )
    return cogrouped.applyInArrow(
        lambda row, slice_counts: _extract_slice(row, slice_counts, rule, n_ranges),
        schema,
    )
