"""Find benchmark passages in training documents using one FM-index per shard.

Documents are never shuffled. Each task splits its input into shards of whole documents, indexes
every word in a shard, and searches the index for all benchmark n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from pageweave.llm.arrays import (
    to_list_array,
    merge_intervals,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
    to_struct_array,
)
from pageweave.llm.fm_index import FMIndex
from pageweave.llm.tables import remove_byte_ranges, text_or_empty, with_struct_fields
from pageweave.llm.words import Words, map_slices
from pageweave.sources.scratch import write_scratch

WINDOW_WORDS = 13
# A document is contaminated if the fraction of matched words is at least 1 / WORDS_PER_HIT.
WORDS_PER_HIT = 20
SHARD_BYTES = 3 * 2**20
BENCHMARK_BLOCK_BYTES = 16 * 2**20

_SEPARATOR, _FIRST_WORD_SYMBOL = 1, 2
_SPANS_TYPE = "array<struct<first_word: bigint, end_word: bigint, first_byte: bigint, end_byte: bigint>>"
_MATCHES_SCHEMA = f"n_words bigint, item_ids array<string>, spans {_SPANS_TYPE}"


class _BenchmarkNgrams:
    """The n-grams of a block of benchmark items, stored as ranges over the items' words."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words(items["text"])
        self._words = words.strings().dictionary_encode()
        ngram_counts = np.where(
            words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
        )
        self.item_ids = items["item_id"].combine_chunks()
        self.items = lengths_to_segment_ids(ngram_counts)
        self.starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], ngram_counts)
        self.lengths = np.minimum(words.counts, window)[self.items]

    def symbols(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode the items' words with a shard's vocabulary. Out-of-vocabulary words map to zero."""
        symbol_ids = pc.add(
            pc.index_in(self._words.dictionary, vocabulary), _FIRST_WORD_SYMBOL
        )
        return symbol_ids.fill_null(0).to_numpy()[self._words.indices.to_numpy()]


def _search_shard(texts: pa.Array, ngrams: _BenchmarkNgrams) -> pa.StructArray:
    """Index the words of `texts`, with a separator after each text, and search for `ngrams`."""
    words = Words(texts)
    encoded = words.strings().dictionary_encode()
    word_symbols = encoded.indices.to_numpy() + _FIRST_WORD_SYMBOL
    index = FMIndex(np.insert(word_symbols, np.cumsum(words.counts), _SEPARATOR))
    doc_offsets = lengths_to_offsets(words.counts + 1)

    symbols = ngrams.symbols(encoded.dictionary)
    oov_cumsum = lengths_to_offsets(symbols == 0)
    queries = np.flatnonzero(
        oov_cumsum[ngrams.starts] == oov_cumsum[ngrams.starts + ngrams.lengths]
    )
    rows, counts = index.search(
        symbols, ngrams.starts[queries], ngrams.lengths[queries]
    )

    # Duplicate n-grams across items have the same index rows and length, so locate each only once.
    matched = np.flatnonzero(counts)
    matched = matched[np.lexsort((ngrams.lengths[queries[matched]], rows[matched]))]
    queries = queries[matched]
    rows = rows[matched]
    counts = counts[matched]
    distinct, n_queries = runs(rows, ngrams.lengths[queries])
    positions = index.locate(concat_ranges(rows[distinct], counts[distinct]))
    ngram_ids = lengths_to_segment_ids(counts[distinct])

    hit_docs = np.searchsorted(doc_offsets, positions, "right") - 1
    hit_docs, hit_ngrams = np.unique(np.stack((hit_docs, ngram_ids)), axis=1)
    hit_items = ngrams.items[
        queries[concat_ranges(distinct[hit_ngrams], n_queries[hit_ngrams])]
    ]
    hit_docs, hit_items = np.unique(
        np.stack((np.repeat(hit_docs, n_queries[hit_ngrams]), hit_items)), axis=1
    )

    starts, ends = merge_intervals(
        positions, positions + ngrams.lengths[queries[distinct]][ngram_ids]
    )
    span_docs = np.searchsorted(doc_offsets, starts, "right") - 1
    last_words = ends - span_docs - 1
    spans = to_struct_array(
        first_word=starts - doc_offsets[span_docs],
        end_word=ends - doc_offsets[span_docs],
        first_byte=words.starts[starts - span_docs] - words.text_starts[span_docs],
        end_byte=words.starts[last_words]
        + words.lengths[last_words]
        - words.text_starts[span_docs],
    )
    return to_struct_array(
        n_words=words.counts,
        item_ids=to_list_array(hit_docs, len(texts), ngrams.item_ids.take(hit_items)),
        spans=to_list_array(span_docs, len(texts), spans),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark in hash-partitioned blocks of whole items, sized for broadcasting."""
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    n_bytes = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = max(1, math.ceil((n_bytes or 0) / block_bytes))
    for block in range(n_blocks):
        in_block = pmod(xxhash64("item_id", "text"), n_blocks) == block
        yield items_df.filter(in_block).distinct().toArrow()


def _search_benchmark_block(
    docs: DataFrame, items: pa.Table, window: int, shard_bytes: int
) -> Column:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items)

    @arrow_udf(_MATCHES_SCHEMA)
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ngrams = _BenchmarkNgrams(broadcast_items.value, window)
        for texts in batches:
            yield map_slices(
                lambda shard: _search_shard(shard, ngrams), texts, shard_bytes
            )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in a downstream filter.
    return search_shards.asNondeterministic()("text")


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent word spans from multiple searches."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged_span = last
        for field in ("end_word", "end_byte"):
            merged_span = merged_span.withField(
                field, greatest(last[field], span[field])
            )
        extended = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        can_merge = span["first_word"] <= last["end_word"]
        return when(can_merge, extended).otherwise(array_append(acc, span))

    return aggregate(sort_array(spans), array().cast(_SPANS_TYPE), merge_span)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find the words in each `text` that match an n-gram of a benchmark item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
    is `window` consecutive words of an item, or the whole item if it is shorter. Every row gets:

    - `n_words`, and `n_hit`, the number of words covered by any matching n-gram;
    - `spans`, the maximal runs of matched words, as half-open word and UTF-8 byte ranges;
    - `item_ids`, the distinct ids of the matched items, as strings in ascending order;
    - `contaminated`, true if `n_hit` is positive and at least `n_words / words_per_hit`.

    These overwrite input columns with the same names; other columns and duplicate rows pass
    through. Null and empty texts have no words, in both documents and items. An item with a null id
    still matches but is omitted from `item_ids`. A text longer than `shard_bytes` is indexed whole.
    A benchmark larger than `block_bytes` takes one pass per block, and an empty one matches
    nothing. Neither size setting affects the results.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    annotated_df = with_struct_fields(
        docs, _search_benchmark_block(docs, next(blocks), window, shard_bytes)
    )
    checkpoint = None
    for items in blocks:
        prev_checkpoint = checkpoint
        checkpoint = write_scratch(annotated_df)
        if prev_checkpoint:
            prev_checkpoint.discard()
        matches = _search_benchmark_block(docs, items, window, shard_bytes)
        combined_df = checkpoint.rows.withColumn(
            "spans", struct(col("spans").alias("old"), matches.alias("new"))
        )
        annotated_df = combined_df.withColumns(
            {
                "item_ids": concat("item_ids", "spans.new.item_ids"),
                "spans": _merged(concat("spans.old", "spans.new.spans")),
            }
        )
    zero = lit(0).cast("bigint")
    n_hit = aggregate(
        "spans", zero, lambda acc, span: acc + span["end_word"] - span["first_word"]
    )
    return annotated_df.withColumns(
        {
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "n_hit": n_hit,
            "contaminated": (n_hit > 0) & (words_per_hit * n_hit >= col("n_words")),
        }
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the `spans` returned by `find_contamination` from `text`, preserving nulls."""
    cleaned = remove_byte_ranges(
        text.cast("binary"), spans["first_byte"], spans["end_byte"]
    )
    return when(text.isNotNull(), cleaned.cast("string"))
