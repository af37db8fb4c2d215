"""Texts as weighted sets of shingles: building, sampling and comparing them within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pageweave.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
)
from pageweave.llm.words import Words, normalize_texts

# So many shingles are sampled at a time, which keeps their random numbers in the CPU cache.
_TILE_SIZE = 256


class Shingles(NamedTuple):
    """The distinct shingle `hashes` of each text, ascending, their `counts` and their texts."""

    hashes: np.ndarray
    counts: np.ndarray
    owners: np.ndarray


def compute_shingles(texts: pa.Array, size: int) -> Shingles:
    """The runs of `size` words, without case and punctuation. A shorter text is one shingle."""
    words = Words(normalize_texts(texts))
    gap = size - 1
    padded = np.zeros(len(words.starts) + gap * (len(texts) + 1), np.uint64)
    firsts = lengths_to_offsets(words.counts + gap)[:-1]
    padded[concat_ranges(firsts, words.counts)] = words.hashes()
    rolled = np.zeros(len(padded) - gap, np.uint64)
    for ahead in range(size):
        rolled = rolled * GOLDEN_GAMMA + padded[ahead : ahead + len(rolled)]

    per_text = np.where(words.counts > 0, np.maximum(words.counts - gap, 1), 0)
    hashes = mix64(rolled[concat_ranges(firsts, per_text)])
    owners = lengths_to_segment_ids(per_text)
    for of_text in np.split(hashes, np.cumsum(per_text)[:-1]):
        of_text.sort()
    heads, counts = runs(hashes, owners)
    return Shingles(hashes[heads], counts, owners[heads])


def estimate_cluster_sizes(frequency: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For texts of `sizes` shingles, about how many texts are like each: its median `frequency`."""
    base = frequency.max(initial=0) + 1
    ascending = np.sort(lengths_to_segment_ids(sizes) * base + frequency) % base
    return ascending[lengths_to_offsets(sizes)[:-1] + (sizes - 1) // 2]


def tf_idf(counts: np.ndarray, frequency: np.ndarray, n_texts: int) -> np.ndarray:
    """Each shingle's count times its smoothed IDF, where `frequency` of `n_texts` have it."""
    return counts * (1 + np.log((1 + n_texts) / (1 + frequency)))


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two weighted sets agree in each sample with a probability equal to their weighted Jaccard
    similarity. A member's random numbers are hashes of the member, so they are the same everywhere.
    """

    def __init__(self, n_samples: int) -> None:
        seeds = mix64(
            np.arange(1, 10 * n_samples + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).astype(np.uint32)
        self._multipliers = (seeds | 1).reshape(2, 5, n_samples, 1)
        self._each = np.arange(n_samples)

    def samples(self, members: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """A hash of the sampled member and its level, for each sample of a non-empty set."""
        least = np.full(len(self._each), np.inf, np.float32)
        samples = np.zeros(len(self._each), np.uint64)
        log_weights = np.log(weights).astype(np.float32)
        for at in range(0, len(members), _TILE_SIZE):
            tile = members[at : at + _TILE_SIZE]
            r1, r2, c1, c2, beta = self._uniforms(tile)
            r, c = -np.log(r1 * r2), -np.log(c1 * c2)
            level = np.floor(log_weights[at : at + _TILE_SIZE] / r + beta)
            log_a = np.log(c) - r * (level - beta + 1)
            best = self._each, log_a.argmin(axis=1)
            sampled = (
                tile[best[1]]
                + level[best].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
            )
            samples = np.where(log_a[best] < least, sampled, samples)
            least = np.minimum(least, log_a[best])
        return samples

    def _uniforms(self, members: np.ndarray) -> np.ndarray:
        """Five numbers strictly between 0 and 1 for each sample and member."""
        bits = self._multipliers[0] * members.astype(np.uint32)
        bits ^= self._multipliers[1] * (members >> 32).astype(np.uint32)
        bits >>= 8
        bits |= 1
        return bits.view(np.int32).astype(np.float32) * np.float32(2**-24)


def band_keys(samples: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each of `bands` equal groups of samples."""
    placed = mix64(mix64(samples) + np.arange(len(samples), dtype=np.uint64))
    return placed.reshape(bands, -1).sum(axis=1).view(np.int64)


class WeightedSet(NamedTuple):
    """Ascending `members` with their `weights`, and the `total` weight.

    The total includes members that were left out because no other set has them.
    """

    members: np.ndarray
    weights: np.ndarray
    total: float


def weighted_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """The sum of the members' smaller weights over the sum of their larger weights."""
    places = np.searchsorted(right.members, left.members) % len(right.members)
    is_common = right.members[places] == left.members
    common = np.minimum(left.weights, right.weights[places]) @ is_common
    return common / (left.total + right.total - common)


class SetIndex:
    """An inverted index of weighted sets, for comparing another set with all of them at once."""

    def __init__(self, sets: list[WeightedSet]) -> None:
        members, weights, totals = zip(*sets)
        owners = lengths_to_segment_ids(np.array(list(map(len, members))))
        members = np.concatenate(members)
        order = np.argsort(members, kind="stable")
        self._members = members[order]
        self._owners = owners[order]
        self._weights = np.concatenate(weights)[order]
        self._totals = np.array(totals)

    def similarities(self, probe: WeightedSet) -> np.ndarray:
        """The weighted Jaccard similarity of `probe` to each indexed set."""
        firsts = np.searchsorted(self._members, probe.members)
        counts = np.searchsorted(self._members, probe.members, "right") - firsts
        entries = concat_ranges(firsts, counts)
        smaller = np.minimum(self._weights[entries], np.repeat(probe.weights, counts))
        common = np.bincount(self._owners[entries], smaller, len(self._totals))
        return common / (self._totals + probe.total - common)
