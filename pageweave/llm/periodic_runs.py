"""Detect and collapse periodic runs: spans of text that repeat the same word sequence.

1. Compress each text's word IDs into a binary grammar with Re-Pair.
2. Every run is contained in a unique lowest node of the derivation tree and crosses the boundary
   between that node's children. Search each nonterminal once for periodic spans at its boundary.
3. Map each nonterminal's spans to all of its occurrences in the derivation.
4. Merge overlapping spans with the same period into maximal runs.

Texts are processed within their partitions, without a shuffle. Long spans are compared by
fingerprint, and every run is then verified word by word, so the result is exact.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from pageweave.llm.arrays import (
    to_list_array,
    merge_intervals,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_binary,
    concat_ranges,
    run_start_mask,
    runs,
    to_struct_array,
    unpack_binary,
)
from pageweave.llm.grammar import Derivation, re_pair
from pageweave.llm.tables import with_struct_fields
from pageweave.llm.words import map_slices

# The largest prime below 2**32, so the product of two residues fits in 64 bits.
MODULUS = 2**32 - 5
# Number of (nonterminal, period) pairs tested per batch.
_TILE = 2**16
_RUNS = "array<struct<start: long, length: long, period: long>>"


class RunThresholds(NamedTuple):
    """Minimum size of a run: at least `words` words and at least `repeats` full periods."""

    words: int = 24
    repeats: int = 3

    def least_length(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum run length for each of the `periods`."""
        return np.maximum(self.words, self.repeats * periods)


class _Fingerprints:
    """Rolling hashes for comparing word spans in constant time (Karp and Rabin, 1987).

    Equal spans always match. Hash collisions are rare and depend on `seed`.
    """

    def __init__(self, words: np.ndarray, seed: int) -> None:
        base = random.Random(seed).randrange(2, MODULUS)
        powers = np.ones(1, np.uint64)
        while len(powers) < len(words):
            powers = np.append(
                powers, powers * pow(base, len(powers), MODULUS) % MODULUS
            )
        terms = words.astype(np.uint64) * powers[: len(words)] % MODULUS
        self._powers = powers
        self._sums = np.append(np.uint64(0), np.cumsum(terms))

    def recur(
        self, starts: np.ndarray, ends: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        """Return whether each span's fingerprint matches that of the span `shifts` words later."""
        span_hash = (self._sums[ends] - self._sums[starts]) % MODULUS
        shifted_hash = (
            self._sums[ends + shifts] - self._sums[starts + shifts]
        ) % MODULUS
        return span_hash * self._powers[shifts] % MODULUS == shifted_hash


def _bisect_max(
    predicate: Callable[[np.ndarray], np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Binary search, element-wise, for the largest value in [0, limit] satisfying `predicate`."""
    best = np.zeros_like(limits)
    for bit in reversed(range(int(limits.max(initial=0)).bit_length())):
        candidate = np.minimum(best + 2**bit, limits)
        best = np.where(predicate(candidate), candidate, best)
    return best


def _seeds(
    words: np.ndarray,
    nonterminals: Derivation,
    prints: _Fingerprints,
    rule: RunThresholds,
) -> Iterator[np.ndarray]:
    """Yield batches of candidate runs as (nonterminal, period, anchor).

    The anchor is the position of a word that repeats one period later. If a run contains the
    boundary word, more than half of it lies on one side of the boundary. That half is longer than
    the period, so it is sufficient to test.
    """
    _, starts, splits, ends = nonterminals
    offsets = lengths_to_offsets((ends - starts) // rule.repeats)
    for batch_start in range(0, offsets[-1], _TILE):
        all_nodes = lengths_to_segment_ids(
            np.diff(np.clip(offsets, batch_start, batch_start + _TILE))
        )
        all_periods = (
            np.arange(batch_start + 1, batch_start + 1 + len(all_nodes))
            - offsets[all_nodes]
        )
        boundaries, candidates = splits[all_nodes], []
        for direction in (1, -1):
            shifted_words = words.take(
                boundaries + direction * all_periods, mode="clip"
            )
            match_indices = np.flatnonzero(shifted_words == words[boundaries])
            nodes = all_nodes[match_indices]
            periods = all_periods[match_indices]
            half_lengths = rule.least_length(periods) // 2 + 1
            anchors = (
                splits[nodes] if direction > 0 else splits[nodes] + 1 - half_lengths
            )
            in_bounds = (anchors >= starts[nodes]) & (
                anchors + half_lengths <= ends[nodes]
            )
            nodes, periods, anchors, half_lengths = np.stack(
                (nodes, periods, anchors, half_lengths)
            )[:, in_bounds]
            is_periodic = prints.recur(
                anchors, anchors + half_lengths - periods, periods
            )
            candidates.append(np.stack((nodes, periods, anchors))[:, is_periodic])
        yield np.hstack(candidates)


def _find_boundary_runs(
    words: np.ndarray,
    nonterminals: Derivation,
    prints: _Fingerprints,
    rule: RunThresholds,
) -> np.ndarray:
    """Return (nonterminal, start, end, period) of each boundary run, relative to its node's start."""
    result = np.empty((4, 0), np.int64)
    for nodes, periods, anchors in _seeds(words, nonterminals, prints, rule):
        starts = nonterminals.starts[nodes]
        ends = nonterminals.ends[nodes]
        left = _bisect_max(
            lambda n: prints.recur(anchors - n, anchors, periods), anchors - starts
        )
        max_extension = ends - anchors - periods
        right = periods + _bisect_max(
            lambda n: prints.recur(anchors, anchors + n, periods), max_extension
        )
        spans = np.stack(
            (nodes, anchors - starts - left, anchors - starts + right, periods)
        )
        result = np.hstack(
            (result, spans[:, left + right >= rule.least_length(periods)])
        )
        # Deduplicate: multiples of a span's smallest period produce the same span.
        result = result[:, np.lexsort(result[::-1])]
        result = result[:, run_start_mask(*result[:3])]
    return result


def _find_maximal_runs(
    words: np.ndarray, counts: np.ndarray, rule: RunThresholds
) -> np.ndarray:
    """Return (start, end, period) of all runs in concatenated texts, sorted by start and period."""
    nodes = re_pair(words, counts, max(rule))
    nodes = nodes.select(np.argsort(nodes.rules))
    first_uses, n_uses = runs(nodes.rules)
    for seed in count():
        boundary_runs = _find_boundary_runs(
            words, nodes.select(first_uses), _Fingerprints(words, seed), rule
        )
        offsets = nodes.starts[
            concat_ranges(first_uses[boundary_runs[0]], n_uses[boundary_runs[0]])
        ]
        _, starts, ends, periods = np.repeat(
            boundary_runs, n_uses[boundary_runs[0]], axis=1
        )

        # With the last period trimmed, intervals overlap or touch only within the same run.
        offsets += periods * (len(words) + 1)
        merged = merge_intervals(offsets + starts, offsets + ends - periods)
        (periods, _), (starts, ends) = np.divmod(merged, len(words) + 1)
        candidates = zip(starts.tolist(), ends.tolist(), periods.tolist())
        if all(
            np.array_equal(words[a:b], words[a + p : b + p]) for a, b, p in candidates
        ):
            return np.stack((starts, ends + periods, periods))[
                :, np.lexsort((periods, starts))
            ]


def _find_runs_in_batch(texts: pa.Array, rule: RunThresholds) -> pa.StructArray:
    data, sizes = unpack_binary(texts)
    text_starts = lengths_to_offsets(sizes)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.concatenate(([False], in_word[:-1] & in_word[1:], [False]))[
        : len(data) + 1
    ]
    continues_word[text_starts] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = (
        pack_binary(data[in_word], word_ends - word_starts)
        .dictionary_encode()
        .indices.to_numpy()
    )
    word_offsets = np.searchsorted(word_starts, text_starts)

    starts, ends, periods = _find_maximal_runs(words, np.diff(word_offsets), rule)
    text_ids = np.searchsorted(word_offsets, starts, "right") - 1
    run_structs = to_struct_array(
        start=starts - word_offsets[text_ids], length=ends - starts, period=periods
    )
    drop_starts, drop_ends = word_ends[
        np.array(merge_intervals(starts + periods, ends)) - 1
    ]
    drop_indices = concat_ranges(drop_starts, drop_ends - drop_starts)
    collapsed = pack_binary(
        np.delete(data, drop_indices),
        sizes - np.diff(np.searchsorted(drop_indices, text_starts)),
    )
    return to_struct_array(
        n_words=np.diff(word_offsets),
        runs=to_list_array(text_ids, len(texts), run_structs),
        collapsed=collapsed.view(pa.string()),
    )


def find_runs(docs: DataFrame, rule: RunThresholds = RunThresholds()) -> DataFrame:
    """Find periodic runs of words in each `text`, split on ASCII whitespace and never truncated.

    A run is a span that meets the `rule` thresholds for its smallest period and cannot be extended
    in either direction with that period. Runs with different periods may overlap. Adds the columns:

    - `n_words`, and `runs`: the `start`, `length` and `period` of each run in words, in text order;
    - `collapsed`: the text with all words after the first period of any run removed, along with
      their leading whitespace.

    Input columns with these names are overwritten; other columns and duplicate rows are preserved.
    Null text is treated as an empty string, which has no runs. Empty input yields empty output.
    """
    if rule.repeats < 2:
        raise ValueError("a run needs at least two repeats")

    @arrow_udf(f"n_words long, runs {_RUNS}, collapsed string")
    def search_runs(texts: pa.Array) -> pa.Array:
        return map_slices(lambda batch: _find_runs_in_batch(batch, rule), texts)

    return with_struct_fields(docs, search_runs.asNondeterministic()("text"))


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each row of `find_runs` output, for comparing two executions over a corpus.

    Returns `doc_id`, `n_runs`, the `start`, `length`, `period` and `exponent_milli` of the first
    run with the most repeats (null if there are no runs), and SHA-256 hashes of all runs and of
    the collapsed text's words.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    def serialize_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    normalized_text = regexp_replace("collapsed", r"[\x20\x09-\x0D]+", " ")
    top_run = aggregate("runs", get("runs", 0), max_by_repeats)
    return runs_df.select("doc_id", "runs", "collapsed", top_run.alias("top")).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", serialize_run), ""), 256).alias(
            "runs_sha256"
        ),
        sha2(trim(normalized_text), 256).alias("collapsed_sha256"),
    )
