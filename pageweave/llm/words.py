"""Vectorized tokenization of Arrow text columns, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pageweave.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    runs,
    unpack_binary,
    sliding_byte_windows,
)

# Approximate bytes of text a task processes at a time. Bounds memory use and is cache-friendly.
SLICE_BYTES = 2**20

# Translation table that lowercases A-Z, keeps a-z, digits and non-ASCII bytes, and zeroes the rest.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
# Whitespace and punctuation in the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}\x{FF01}\x{FF0C}\x{FF1F}]"
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each exceeding `size` bytes by at most one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, count in zip(*runs(lengths_to_offsets(lengths)[:-1] // size)):
        yield slice(start, start + count)


def map_slices(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, size: int = SLICE_BYTES
) -> pa.Array:
    """Apply `func`, which returns one value per text, to each slice and concatenate the results."""
    return pa.concat_arrays(
        [func(texts[text_slice]) for text_slice in iter_slices(texts, size)]
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Apply Unicode lowercasing and replace common non-ASCII punctuation with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")


class Words:
    """A tokenized text column. Words are runs of ASCII letters, digits and non-ASCII characters.

    A-Z is lowercased, and a null text has no words. `counts` holds the word count of each text.
    `starts` and `lengths` locate each word in the concatenated byte buffer, and `text_starts` holds
    the offset of each text in that buffer.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, sizes = unpack_binary(texts)
        # Insert a zero byte before each text and after the last so that words cannot span texts.
        delimited = np.insert(data, lengths_to_offsets(sizes), 0)
        self._data = np.frombuffer(
            delimited.tobytes().translate(_WORD_BYTE_TABLE), np.uint8
        )
        is_word_byte = self._data != 0
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.text_starts = lengths_to_offsets(sizes + 1) + 1
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))

    def strings(self) -> pa.Array:
        """Return the words as byte strings."""
        return pack_binary(self._data[self._data != 0], self.lengths)

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most eight) of each word, packed into an integer."""
        return (
            sliding_byte_windows(self._data, "<u8")[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, size)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte blocks."""
        hashes = mix64(self.prefixes(8))
        long_word_ids = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = sliding_byte_windows(self._data, "<u8")[
            self.starts[word_ids] + byte_offsets
        ]
        blocks &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word_ids] - byte_offsets, 8)]
        np.add.at(
            hashes,
            word_ids,
            mix64(blocks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes
