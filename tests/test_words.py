"""Tests for tokenization, lowercasing and stop word filtering."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pageweave.functions.tokens import DEFAULT_DELIMITERS
from pageweave.operators import phrases, words
from tests.support.compare import assert_rows
from tests.support.datasets import make_df, make_lines_df


def stop_list(spark, *entries):
    return make_df(spark, "word string", [(entry,) for entry in entries])


@pytest.mark.parametrize(
    ("line", "tokens"),
    [
        ("Red_Fox_(film)", ["Red", "Fox", "", "film"]),
        ("_RED", ["", "RED"]),
        ("", [""]),
        ("...", []),
        (None, []),
        ('O\'Neil_&_"Sons"\xa0#1', ["O'Neil", "&", '"Sons"\xa0#1']),
    ],
)
def test_tokenize_drops_only_trailing_empty_tokens(spark, line, tokens):
    assert [
        row.token for row in words.tokenize(make_lines_df(spark, [line])).collect()
    ] == tokens


def test_tokenize_splits_on_every_default_delimiter(spark):
    lines = make_lines_df(spark, [f"a{delimiter}b" for delimiter in DEFAULT_DELIMITERS])
    assert_rows(words.tokenize(lines), [("a",), ("b",)] * 19)


SPECIAL_CHARS = "ab ^]\\-[&$.|é🌼🌴"


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(st.text(SPECIAL_CHARS, max_size=8), min_size=20),
    st.text(SPECIAL_CHARS, max_size=5),
)
def test_delimiters_are_matched_literally(spark, lines, delimiters):
    pattern = "|".join(map(re.escape, delimiters)) or "\n"
    stripped_lines = [
        line.rstrip(delimiters) for line in lines if not line or line.rstrip(delimiters)
    ]
    expected = [
        (token,) for line in stripped_lines for token in re.split(pattern, line)
    ]
    lines_df = make_lines_df(spark, lines)
    assert_rows(words.tokenize(lines_df, delimiters), expected)
    assert_rows(
        words.tokenize(lines_df, delimiters, keep_empty=False),
        [t for t in expected if t[0]],
    )


def test_tokens_are_lowercased_individually_using_unicode_rules(spark):
    lines = make_lines_df(spark, ["ΟΔΟΣ.Α İ I É É"])
    expected = ["οδος", "α", "i̇", "i", "é", "é"]
    for extract_words in (words.title_words, words.distinct_title_words):
        assert_rows(
            extract_words(lines, stop_list(spark)), [(word,) for word in expected]
        )


def test_stop_words_are_matched_without_normalization(spark):
    stop_words = stop_list(spark, "the", "the", "FOX", "red ", "", None)
    lines = make_lines_df(spark, ["The_Red__Fox"] * 2)
    counts = words.count_words(lines, stop_words, keep_empty=True)
    assert_rows(counts, [("red", 2), ("", 2), ("fox", 2)])


def test_word_counts_support_many_delimiter_sets(spark):
    delimiter_sets = [(str(i), "ab"[i % 2]) for i in range(1001)]
    sets_df = make_df(spark, "set_name string, delimiters string", delimiter_sets)
    counts = words.count_words_by_delimiter_set(
        make_lines_df(spark, ["ab"]), stop_list(spark), sets_df
    )
    assert_rows(
        counts,
        [(name, "ab".replace(delimiter, ""), 1) for name, delimiter in delimiter_sets],
    )


def test_frequent_word_sets_handles_title_with_thousands_of_frequent_words(spark):
    vocabulary = [f"w{i}" for i in range(2500)]
    lines = [" ".join(vocabulary), *vocabulary * 2, *["w1 w700 w2499", "w64 w65"] * 2]
    titles = make_df(spark, "page_id bigint, line string", list(enumerate(lines)))
    pairs = [(pair, 2, 3) for pair in ("w1 w700", "w1 w2499", "w2499 w700", "w64 w65")]
    actual = phrases.frequent_word_sets(titles, stop_list(spark))
    assert_rows(actual, [*pairs, ("w1 w2499 w700", 3, 3)])
