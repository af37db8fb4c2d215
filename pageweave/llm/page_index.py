"""Task-local index of page token streams and per-host suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pageweave.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    runs,
    unpack_binary,
)
from pageweave.llm.markup import Block, Node, Page
from pageweave.llm.suffixes import sort_suffixes

# Fields stored per block: page index, token count, node and `is_link`.
_BLOCK_FIELDS = 4
_ZSTD_LEVEL = 5


def _compress(values: np.ndarray) -> bytes:
    """Compress integers with zstd after a byte shuffle, which greatly improves the ratio."""
    byte_planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    return pa.Codec("zstd", _ZSTD_LEVEL).compress(byte_planes.tobytes(), asbytes=True)


def _decompress(data: bytes, dtype) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.CompressedInputStream(pa.BufferReader(data), "zstd").read(), np.uint8
    )
    return (
        np.stack(byte_planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        .view(dtype)
        .ravel()
    )


def _prefix_match_offsets(
    tokens: np.ndarray, page_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the distance from each suffix back to the host's first suffix with the same prefix."""
    # Terminate each page with a unique sentinel so that repeats cannot span pages.
    sentinels = np.arange(len(page_sizes))
    page_ends = np.cumsum(page_sizes)
    ranks = sort_suffixes(
        np.insert(tokens + len(sentinels), page_ends, sentinels), depth
    )[1]
    first_positions = np.full(len(ranks) + 1, len(tokens))
    positions = np.arange(len(tokens))
    ranks = np.delete(ranks, page_ends + sentinels)
    np.minimum.at(first_positions, ranks, positions)
    return positions - first_positions[ranks]


def _iter_tagged_blocks(blocks: Sequence[Block]) -> Iterator[str]:
    """Yield each block's text between two tag tokens encoding its element and node boundaries."""
    nodes = [None, *(block.node for block in blocks), None]
    for prev_node, (text, element, node, _), next_node in zip(nodes, blocks, nodes[2:]):
        yield f"{'<['[node != prev_node]}{element}\n {text} {element}{'>]'[node != next_node]}\n"


def build_index(
    pages: Sequence[Page], host_hashes: np.ndarray, depth: int
) -> list[bytes]:
    """Build the compressed parts of a `PageIndex`. Pages with the same host must be contiguous.

    Each host's token streams are concatenated, and the suffixes sorted by their first `depth` tokens.
    """
    blocks = [block for page in pages for block in page.blocks]
    tagged_texts = [text for page in pages for text in _iter_tagged_blocks(page.blocks)]
    token_lists = pc.split_pattern(pa.array(tagged_texts, pa.large_string()), " ")
    encoded = token_lists.flatten().dictionary_encode()
    block_sizes = pc.list_value_length(token_lists).to_numpy()
    tokens = encoded.indices.to_numpy()
    n_blocks = np.array([len(page.blocks) for page in pages])
    page_offsets = lengths_to_offsets(block_sizes)[lengths_to_offsets(n_blocks)]
    offsets_by_host = (
        page_offsets[start : start + count + 1]
        for start, count in zip(*runs(host_hashes))
    )
    match_offsets = np.concatenate(
        [
            _prefix_match_offsets(
                tokens[bounds[0] : bounds[-1]], np.diff(bounds), depth
            )
            for bounds in offsets_by_host
        ]
    )

    markup = np.array([block[2:] for block in blocks]).reshape(-1, _BLOCK_FIELDS - 2)
    block_fields = np.vstack((lengths_to_segment_ids(n_blocks), block_sizes, markup.T))
    vocab_bytes, word_sizes = unpack_binary(encoded.dictionary)
    # Token ids are assigned in order of appearance, so a first occurrence can be encoded as zero.
    is_new = np.diff(np.maximum.accumulate(tokens), prepend=-1) > 0
    codes = np.where(is_new, 0, tokens + 1)
    nodes = np.array([node for page in pages for node in page.nodes]).T
    int_arrays = (
        word_sizes,
        codes,
        match_offsets,
        block_fields,
        nodes,
        np.array([len(page.nodes) for page in pages]),
    )
    return list(
        map(
            _compress,
            (
                host_hashes,
                vocab_bytes,
                *(values.astype(np.int32) for values in int_arrays),
            ),
        )
    )


class PageIndex:
    """An index of pages with suffixes grouped by prefix, loaded from `build_index` output.

    A prefix is `depth` tokens long, lies within one page and is scoped to one host. Per-prefix
    arrays end with one extra entry per host for the empty prefix, which matches all of its pages.
    """

    def __init__(self, parts: Sequence[bytes], depth: int) -> None:
        host_hashes, vocab_bytes, *int_parts = parts
        word_sizes, codes, match_offsets, block_fields, *self._outlines = (
            _decompress(part, np.int32) for part in int_parts
        )
        self._tokens = np.where(codes == 0, np.cumsum(codes == 0), codes) - 1
        self._letters = _decompress(vocab_bytes, np.uint8)
        self._word_sizes = word_sizes
        self._block_pages, self._block_sizes, *self._markup = block_fields.reshape(
            _BLOCK_FIELDS, -1
        )
        self.hosts = _decompress(host_hashes, np.uint64)
        self._distinct_hosts, self._host_of = np.unique(self.hosts, return_inverse=True)

        self._depth, self._page_of = depth, np.repeat(
            self._block_pages, self._block_sizes
        )
        self._starts = np.flatnonzero(
            self._page_of[: 1 - depth] == self._page_of[depth - 1 :]
        )
        distances = match_offsets[self._starts]
        self._firsts = self._starts[distances == 0]
        prefix_ids = np.empty(len(match_offsets), np.int64)
        prefix_ids[self._firsts] = np.arange(len(self._firsts))
        self._prefixes = prefix_ids[self._starts - distances]

    def page_counts(self, page_indices: np.ndarray) -> np.ndarray:
        """Count how many of the pages at `page_indices` contain each prefix."""
        n_pages = len(self.hosts)
        occurrence_pages = self._page_of[self._starts]
        pair_keys = np.sort(
            (self._prefixes * n_pages + occurrence_pages)[
                np.isin(occurrence_pages, page_indices, kind="table")
            ]
        )
        prefix_counts = np.bincount(
            pair_keys[run_start_mask(pair_keys)] // n_pages, minlength=len(self._firsts)
        )
        host_counts = np.bincount(
            self._host_of[page_indices], minlength=len(self._distinct_hosts)
        )
        return np.append(prefix_counts, host_counts)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each prefix's host and tokens that is stable across indexes."""
        byte_hashes = mix64(
            concat_ranges(1, self._word_sizes).view(np.uint64) << 8 | self._letters
        )
        token_hashes = mix64(
            np.add.reduceat(byte_hashes, lengths_to_offsets(self._word_sizes)[:-1])
        )[self._tokens]
        rolling_hashes = self.hosts[self._page_of[: 1 - self._depth]]
        for shift in range(self._depth):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += token_hashes[shift : shift + len(rolling_hashes)]
        return mix64(np.append(rolling_hashes[self._firsts], self._distinct_hosts))

    def host_sizes(self, page_counts: np.ndarray) -> list[int]:
        """Return, for each page, the number of counted pages on its host."""
        return page_counts[len(self._firsts) + self._host_of].tolist()

    def partial_repeats(
        self, page_counts: np.ndarray, min_pages: float, max_fraction: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, page and prefix of each occurrence of a partial repeat.

        A partial repeat is on at least `min_pages` pages but under `max_fraction` of its host's pages.
        """
        occurrences = np.flatnonzero((page_counts >= min_pages)[self._prefixes])
        starts = self._starts[occurrences]
        prefixes = self._prefixes[occurrences]
        pages = self._page_of[starts]
        is_partial = (
            page_counts[prefixes]
            < max_fraction * np.array(self.host_sizes(page_counts))[pages]
        )
        return starts[is_partial], pages[is_partial], prefixes[is_partial]

    def block_spreads(
        self,
        page_counts: np.ndarray,
        coverage: float,
        host_wide_starts: np.ndarray | None = None,
    ) -> list[list[int]]:
        """Return the spread of each block, grouped by page.

        The spread is the largest n such that repeats found on at least n pages cover a `coverage`
        fraction of the block's words. It is at least 1, even on a page that was not counted.
        Repeats starting at `host_wide_starts` are treated as occurring on every page of their host.
        """
        frequencies = self._found_on(page_counts)
        if host_wide_starts is not None:
            frequencies[host_wide_starts] = np.array(self.host_sizes(page_counts))[
                self._page_of[host_wide_starts]
            ]
        rolling_max = frequencies.copy()
        for shift in range(1, self._depth):
            np.maximum(
                rolling_max[shift:], frequencies[:-shift], out=rolling_max[shift:]
            )

        # Zero the two tag tokens so they sort first; a block's spread is then a quantile of its counts.
        sizes = self._block_sizes
        offsets = lengths_to_offsets(sizes)
        base = rolling_max.max(initial=0) + 1
        rolling_max[offsets[:-1]] = rolling_max[offsets[1:] - 1] = 0
        sorted_keys = np.sort(lengths_to_segment_ids(sizes) * base + rolling_max)
        spreads = (
            sorted_keys[offsets[1:] - np.ceil(coverage * (sizes - 2)).astype(int)]
            % base
        )
        return self._by_page(spreads.tolist())

    def edge_spreads(self, page_counts: np.ndarray) -> list[list[int]]:
        """For each page's blocks, count the pages where the same words also start or end a node."""
        frequencies = self._found_on(page_counts)
        offsets = lengths_to_offsets(self._block_sizes)
        is_node_start = run_start_mask(self._block_pages, self._markup[0])
        end_counts = frequencies.take(offsets[1:] - self._depth, mode="clip") * np.roll(
            is_node_start, -1
        )
        return self._by_page(
            np.maximum(frequencies[offsets[:-1]] * is_node_start, end_counts).tolist()
        )

    def pages(self) -> list[Page]:
        """Reconstruct the original pages."""
        buffers = map(
            pa.py_buffer, (lengths_to_offsets(self._word_sizes), self._letters)
        )
        words = pa.LargeStringArray.from_buffers(len(self._word_sizes), *buffers).take(
            self._tokens
        )
        token_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(self._block_sizes), words
        )
        tagged_texts = pc.binary_join(
            token_lists, pa.scalar(" ", pa.large_string())
        ).to_pylist()
        blocks = []
        for text, *markup in zip(
            tagged_texts, *(field.tolist() for field in self._markup)
        ):
            tag_end = text.index("\n")
            blocks.append(
                Block(text[tag_end + 2 : -tag_end - 2], text[1:tag_end], *markup)
            )
        node_fields, n_nodes = self._outlines
        nodes = map(Node._make, node_fields.reshape(len(Node._fields), -1).T.tolist())
        return [
            Page(page_blocks, list(islice(nodes, n)))
            for page_blocks, n in zip(self._by_page(blocks), n_nodes)
        ]

    def _found_on(self, page_counts: np.ndarray) -> np.ndarray:
        """Return, for each token, the number of pages containing the prefix that starts there."""
        frequencies = np.ones(len(self._tokens), np.int64)
        frequencies[self._starts] = np.maximum(page_counts[self._prefixes], 1)
        return frequencies

    def _by_page(self, block_values: list) -> list[list]:
        bounds = np.searchsorted(self._block_pages, np.arange(len(self.hosts) + 1))
        return [block_values[start:end] for start, end in pairwise(bounds.tolist())]
