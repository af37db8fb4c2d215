"""Test word splitting, suffix sorting and the FM-index against pure Python references."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pageweave.llm.arrays import merge_intervals, concat_ranges
from pageweave.llm.fm_index import FMIndex
from pageweave.llm.suffixes import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    BlockwiseSorter,
    sort_suffixes,
)
from pageweave.llm.words import Words, iter_slices

no_deadline = settings(deadline=None)
symbol_lists = st.lists(st.integers(1, 3), max_size=80)


@no_deadline
@given(st.lists(st.none() | st.text("aBé9 _\n\x00😀", max_size=40), max_size=6))
def test_splits_and_hashes_whole_words(texts):
    expected = [re.findall("[abé9😀]+", (text or "").lower()) for text in texts]
    flat_words = [word.encode() for words in expected for word in words]
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flat_words
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_slices_cover_column_without_splitting_texts():
    texts = pa.array(["abc", None, "", "d" * 50, "ef", "g"])
    assert [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 10)] == [
        ["abc", None, "", "d" * 50],
        ["ef", "g"],
    ]


def test_merges_adjacent_and_nested_intervals():
    starts, ends = merge_intervals(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])


@no_deadline
@given(symbol_lists, st.integers(2, 9))
def test_prefix_doubling_sorts_to_any_depth(symbols, depth):
    suffix_array = sort_suffixes(np.array(symbols, int))[0]
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    prefixes = [tuple(symbols[i : i + depth]) for i in range(len(symbols))]
    ranks = sort_suffixes(np.array(symbols, int), depth)[1].tolist()
    assert ranks == [
        1 + sum(other < prefix for other in prefixes) for prefix in prefixes
    ]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


def test_blockwise_sort_orders_suffixes_with_long_common_prefixes():
    rng = random.Random(1)
    passage = bytes(rng.choices(b"ab", k=300))
    for data in (
        b"a" * 500,
        b"\0" * 200,
        b"ab\0" * 150,
        passage * 3 + b"\xff" + passage,
        b"x",
    ):
        sorter = BlockwiseSorter(np.frombuffer(data, np.uint8))
        suffix_array = np.concatenate(
            list(sorter.sorted_buckets(np.arange(len(data)), size=64))
        )
        assert suffix_array.tolist() == sorted(range(len(data)), key=lambda i: data[i:])


@no_deadline
@given(symbol_lists.filter(len), st.integers(1, 4))
def test_fm_index_locates_every_occurrence(text, length):
    query = np.array(text[::-1] * length)
    index = FMIndex(np.array(text))
    rows, counts = index.search(
        query, np.arange(len(text))[:10], np.full(len(text), length)[:10]
    )
    for start in range(len(rows)):
        pattern = query[start : start + length].tolist()
        positions = index.locate(
            concat_ranges(rows[start : start + 1], counts[start : start + 1])
        )
        assert sorted(positions) == [
            i for i in range(len(text)) if text[i : i + length] == pattern
        ]
