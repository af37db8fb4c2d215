"""An FM-index over the integer symbols of one shard, with batched phrase search."""

from __future__ import annotations

import numpy as np

from pageweave.llm.arrays import lengths_to_offsets, runs
from pageweave.llm.suffixes import sort_suffixes

# Suffix array sampling interval; locating a suffix takes fewer than this many steps.
SAMPLE_RATE = 8


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet tree level, following the child selected by `bits`."""
        ranks = self.ones_before(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols in a wavelet tree, with sampled suffixes.

    See Ferragina and Manzini (2000). The tree uses the wavelet matrix layout: one bit vector per
    level, with all left children before all right children (Claude and Navarro, 2012). Neither the
    text nor the full suffix array is stored.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = sort_suffixes(symbols)[0]
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._size = len(symbols)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = np.compress(is_sampled, suffix_array)

        self._levels = []
        bwt = symbols[suffix_array - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            bwt = np.concatenate((np.compress(~bits, bwt), np.compress(bits, bwt)))
        # Per-symbol offset from a leaf position to the row of the suffix starting at that occurrence.
        leaf_starts = runs(bwt)[0]
        self._leaf_to_row = lengths_to_offsets(np.bincount(symbols))
        self._leaf_to_row[bwt[leaf_starts]] -= leaf_starts

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and match count of each phrase, by backward search.

        Each phrase is a range of `symbols`, all of which must be in the indexed text's alphabet.
        """
        bounds = np.tile([[0], [self._size]], len(starts))
        active, n_matched = np.arange(len(starts)), 0
        while len(active):
            n_matched += 1
            symbol = symbols[starts[active] + lengths[active] - n_matched]
            rows = bounds[:, active]
            for level, bit_vector in enumerate(self._levels):
                rows = bit_vector.descend(rows, symbol & (1 << level))
            bounds[:, active] = rows + self._leaf_to_row[symbol]
            active = active[(rows[0] < rows[1]) & (lengths[active] > n_matched)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array rows by LF-mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled.at(rows)
            sample_positions = self._samples[
                self._sampled.ones_before(rows[is_sampled])
            ]
            positions[pending[is_sampled]] = sample_positions + steps
            pending = pending[~is_sampled]
            rows = self._step_back(rows[~is_sampled])
        return positions

    def _step_back(self, rows: np.ndarray) -> np.ndarray:
        symbol = np.zeros(len(rows), np.int64)
        for level, bit_vector in enumerate(self._levels):
            bit = bit_vector.at(rows)
            symbol += bit * (1 << level)
            rows = bit_vector.descend(rows, bit)
        return rows + self._leaf_to_row[symbol]
