"""Suffix sorting within one task: by prefix doubling, and blockwise with a difference cover."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from pageweave.llm.arrays import (
    concat_ranges,
    run_start_mask,
    runs,
    sliding_byte_windows,
)

# A difference cover: every residue modulo the period is the difference of two of its members.
COVER_PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
SUFFIXES_PER_BUCKET = 2**14
_SAMPLES_PER_BUCKET = 16


def sort_suffixes(
    symbols: np.ndarray, depth: float = math.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and suffix ranks of non-negative `symbols`, using prefix doubling.

    Suffixes are compared on their first `depth` symbols (at least two) and share a rank if those
    are equal. Each round sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    rank = np.append(symbols.astype(np.int64) + 1, 0)
    base = max(size, int(rank.max())) + 1
    suffix_array = np.arange(size)
    tied_indices = np.arange(size)
    prefix_length = 1
    while len(tied_indices) and prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        suffixes = suffix_array[tied_indices]
        keys = rank[suffixes] * base + rank[np.minimum(suffixes + step, size)]
        key_order = np.argsort(keys)
        suffix_array[tied_indices] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied_indices * is_run_start) + 1
        tied_indices = np.compress(
            ~(is_run_start & np.append(is_run_start[1:], True)), tied_indices
        )
        prefix_length += step
    return suffix_array, rank[:-1]


def _compute_cover_shifts() -> np.ndarray:
    """Return, for each pair of residues, the smallest shift that moves both into the cover."""
    in_cover = np.isin(
        np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD,
        DIFFERENCE_COVER,
    )
    return np.argmax(in_cover[:, None, :] & in_cover[None, :, :], axis=2)


class BlockwiseSorter:
    """Sorts the suffixes of a byte string one bucket at a time (Kärkkäinen, 2007).

    Suffixes that start in the difference cover are ranked first. For any two suffixes, a common
    shift of less than `COVER_PERIOD` bytes moves both into the cover, so those bytes and one pair
    of ranks determine their order, however long their common prefix is. No array over all suffixes
    is ever materialized.
    """

    def __init__(self, data: np.ndarray) -> None:
        # Each residue's samples end in a block of padding, so comparisons stop at that block.
        self._periods = len(data) // COVER_PERIOD + 2
        padding = np.zeros(self._periods * COVER_PERIOD - len(data), np.uint8)
        self._blocks = sliding_byte_windows(
            np.concatenate((data, padding)), f"S{COVER_PERIOD}"
        )
        self._shifts = _compute_cover_shifts()
        self._row_of_remainder = np.searchsorted(
            DIFFERENCE_COVER, np.arange(COVER_PERIOD)
        )

        sample_positions = np.add.outer(
            DIFFERENCE_COVER, COVER_PERIOD * np.arange(self._periods)
        ).ravel()
        block_ranks = np.unique(self._blocks[sample_positions], return_inverse=True)[1]
        # If two blocks are equal only because of padding, the shorter suffix sorts first.
        length_keys = (
            np.minimum(len(data) - sample_positions, COVER_PERIOD) + 2 * COVER_PERIOD
        )
        self._ranks = sort_suffixes(block_ranks * (3 * COVER_PERIOD + 1) + length_keys)[
            1
        ]

    def sorted_buckets(
        self,
        starts: np.ndarray,
        together: int = COVER_PERIOD,
        size: int = SUFFIXES_PER_BUCKET,
    ) -> Iterator[np.ndarray]:
        """Yield the suffixes that begin at `starts` in ascending order, in buckets of about `size`.

        Suffixes that share their first `together` bytes go to the same bucket.
        """
        for bucket in self._buckets(starts, f"S{min(together, COVER_PERIOD)}", size):
            blocks = self._blocks[bucket]
            block_order = np.argsort(blocks, kind="stable")
            yield self._break_ties(bucket[block_order], *runs(blocks[block_order]))

    def _buckets(
        self, starts: np.ndarray, prefix_dtype: str, size: int
    ) -> list[np.ndarray]:
        """Range-partition suffixes into ascending buckets using sampled splitters."""
        if len(starts) <= size:
            return [starts]
        sample = np.sort(self._blocks[starts[:: max(1, size // _SAMPLES_PER_BUCKET)]])
        splitters = sample[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET].astype(
            prefix_dtype
        )
        bucket_ids = np.empty(len(starts), np.min_scalar_type(len(splitters)))
        for offset in range(0, len(starts), size):
            prefixes = self._blocks[starts[offset : offset + size]].astype(
                prefix_dtype, copy=False
            )
            bucket_ids[offset : offset + size] = splitters.searchsorted(prefixes)
        bucketed_starts = starts[np.argsort(bucket_ids, kind="stable")]
        return np.split(bucketed_starts, np.cumsum(np.bincount(bucket_ids))[:-1])

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        period, remainder = np.divmod(positions, COVER_PERIOD)
        return self._ranks[self._row_of_remainder[remainder] * self._periods + period]

    def _break_ties(
        self, suffixes: np.ndarray, group_starts: np.ndarray, group_sizes: np.ndarray
    ) -> np.ndarray:
        """Sort each group of suffixes with the same first block, using vectorized quicksort on cover ranks."""
        rng = np.random.default_rng(0)
        while (is_tied := group_sizes > 1).any():
            group_starts = group_starts[is_tied]
            group_sizes = group_sizes[is_tied]
            tied_indices = concat_ranges(group_starts, group_sizes)
            tied_suffixes = suffixes[tied_indices]
            pivots = np.repeat(
                suffixes[group_starts + rng.integers(group_sizes)], group_sizes
            )
            shifts = self._shifts[tied_suffixes % COVER_PERIOD, pivots % COVER_PERIOD]
            comparisons = np.sign(
                self._rank(tied_suffixes + shifts) - self._rank(pivots + shifts)
            )
            group_keys = 3 * np.repeat(group_starts, group_sizes) + comparisons
            group_order = np.argsort(group_keys, kind="stable")
            suffixes[tied_indices] = tied_suffixes[group_order]
            run_starts, group_sizes = runs(group_keys[group_order])
            group_starts = tied_indices[run_starts]
        return suffixes
