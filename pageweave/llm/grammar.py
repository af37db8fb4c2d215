"""Build Re-Pair grammars for a batch of texts within one task (Larsson and Moffat, 2000).

Re-Pair repeatedly replaces a text's most frequent pair of adjacent symbols with a new symbol, until
no pair occurs twice. A pair that never overlaps a more frequent one is unaffected by earlier
replacements, so each round replaces all such pairs across all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pageweave.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)

# 2**32 divided by the golden ratio. Fibonacci hashing breaks ties between equally frequent pairs.
_HASH_MULTIPLIER = 0x9E3779B9


class Derivation(NamedTuple):
    """The internal nodes of derivation trees, stored as parallel arrays.

    Node `i` has nonterminal `rules[i]` and spans the words from `starts[i]` up to `ends[i]`; its
    right child begins at `splits[i]`. Nodes of the same rule have identical words and splits.
    """

    rules: np.ndarray
    starts: np.ndarray
    splits: np.ndarray
    ends: np.ndarray

    def select(self, nodes: np.ndarray) -> Derivation:
        """Return the nodes selected by an index array or boolean mask."""
        return Derivation(*(field[nodes] for field in self))


class _LinkedSequences:
    """A doubly linked list of the texts' current symbols, indexed by first word position."""

    def __init__(self, words: np.ndarray, counts: np.ndarray) -> None:
        self._size = len(words)
        # Give each text distinct terminal IDs so that the grammars stay independent.
        encoded = pa.array(
            lengths_to_segment_ids(counts) * self._size + words
        ).dictionary_encode()
        self.symbols = encoded.indices.to_numpy().astype(np.int64)
        self._following, self._preceding = np.arange(1, self._size + 1), np.arange(
            -1, self._size
        )
        self._opens_text = np.zeros(self._size + 1, bool)
        self._opens_text[lengths_to_offsets(counts)] = True
        self.n_rules = 0

    def replace_pairs(self) -> Iterator[Derivation]:
        """Create rules until no pair repeats, yielding the new nodes from each round."""
        is_repeated = np.bincount(self.symbols)[self.symbols] > 1
        lefts = np.flatnonzero(
            is_repeated[:-1] & is_repeated[1:] & ~self._opens_text[1:-1]
        )
        while len(lefts):
            rights = self._following[lefts]
            keys = self.symbols[lefts] * (2 * self._size) + self.symbols[rights]
            pair_ids = np.unique(keys, return_inverse=True)[1]
            is_repeated, is_selected = _select_pairs_to_replace(
                pair_ids, np.append(False, rights[:-1] == lefts[1:])
            )
            nodes = self._join(lefts[is_selected], pair_ids[is_selected])
            yield nodes

            # A unique pair can only become repeated if one of its symbols is replaced.
            predecessors = self._preceding[
                nodes.starts[~self._opens_text[nodes.starts]]
            ]
            lefts = np.sort(np.append(lefts[is_repeated], predecessors))
            starts_pair = (self.symbols[lefts] >= 0) & ~self._opens_text[
                self._following[lefts]
            ]
            lefts = lefts[starts_pair & run_start_mask(lefts)]

    def _join(self, starts: np.ndarray, pair_ids: np.ndarray) -> Derivation:
        distinct_pairs, rule_offsets = np.unique(pair_ids, return_inverse=True)
        splits = self._following[starts]
        nodes = Derivation(
            self.n_rules + rule_offsets, starts, splits, self._following[splits]
        )
        self.symbols[starts], self.symbols[splits] = self._size + nodes.rules, -1
        self._following[starts], self._preceding[nodes.ends] = nodes.ends, starts
        self.n_rules += len(distinct_pairs)
        return nodes


def _select_pairs_to_replace(
    pair_ids: np.ndarray, overlaps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the occurrences of repeated pairs, and of those to replace in this round.

    `overlaps` marks occurrences that share a symbol with the previous one. Within a run of the same
    symbol, only every other occurrence is counted.
    """
    in_run = overlaps & ~run_start_mask(pair_ids)
    positions = np.arange(len(pair_ids))
    is_counted = (positions - np.maximum.accumulate(positions * ~in_run)) & 1 == 0
    frequencies = np.bincount(pair_ids[is_counted])
    priorities = frequencies[pair_ids] << 32 | pair_ids * _HASH_MULTIPLIER & (2**32 - 1)
    conflicts = np.flatnonzero(overlaps & ~in_run)
    is_selected = frequencies > 1
    is_selected[
        pair_ids[conflicts - (priorities[conflicts] > priorities[conflicts - 1])]
    ] = False
    return frequencies[pair_ids] > 1, is_selected[pair_ids] & is_counted


def _build_balanced_trees(
    positions: np.ndarray, bounds: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the starts, splits and ends of balanced trees over the symbols between `bounds`."""
    lows = bounds[:-1]
    highs = bounds[1:]
    levels = [np.empty((3, 0), np.int64)]
    while len(lows):
        should_split = (highs - lows > 1) & (
            positions[highs] - positions[lows] >= min_words
        )
        lows = lows[should_split]
        highs = highs[should_split]
        midpoints = (lows + highs) // 2
        levels.append(positions[np.stack((lows, midpoints, highs))])
        lows = np.append(lows, midpoints)
        highs = np.append(midpoints, highs)
    return np.hstack(levels)


def re_pair(words: np.ndarray, counts: np.ndarray, min_words: int = 2) -> Derivation:
    """Run Re-Pair on concatenated texts and return the nodes spanning at least `min_words` words.

    `words` holds zero-based word IDs, and `counts` the number of words in each text. The sequence
    remaining after Re-Pair is recursively bisected so that each text forms a single binary tree.
    """
    sequences = _LinkedSequences(words, counts)
    rounds = [
        n.select(n.ends - n.starts >= min_words) for n in sequences.replace_pairs()
    ]
    positions = np.append(np.flatnonzero(sequences.symbols >= 0), len(words))
    top_nodes = _build_balanced_trees(
        positions, np.searchsorted(positions, lengths_to_offsets(counts)), min_words
    )
    rounds.append(
        Derivation(sequences.n_rules + np.arange(top_nodes.shape[1]), *top_nodes)
    )
    return Derivation(*map(np.concatenate, zip(*rounds)))
