"""Test parsing and validation of link lines, saved count lines and league lines."""

from hypothesis import given, settings
from hypothesis import strategies as st

from pageweave.sources import line_formats
from tests.support.brute_force import parse_link_line
from tests.support.compare import assert_rows
from tests.support.datasets import (
    MALFORMED_LINKS,
    MAX_ID,
    MIN_ID,
    make_df,
    make_lines_df,
)


def test_valid_link_lines(spark):
    cases = {
        "1 2": (1, [2]),
        "1: 2 2  ": (1, [2, 2]),
        "1:2 3": (12, [3]),
        "+7:: 007 -1": (7, [7, -1]),
        ":-:5": (-5, []),
        f"{MIN_ID}: {MAX_ID} {-(2**62)} {'0' * 30}1": (MIN_ID, [MAX_ID, -(2**62), 1]),
    }
    lines_df = make_lines_df(
        spark, [*cases, *MALFORMED_LINKS, f"{-(2**62)}: {MAX_ID + 1}"]
    )
    assert_rows(line_formats.valid_link_lines(lines_df), cases.values())


def test_long_link_line_is_not_truncated(spark):
    targets = list(range(200_000))
    lines_df = make_lines_df(spark, ["1: " + " ".join(map(str, targets))])
    assert_rows(line_formats.valid_link_lines(lines_df), [(1, targets)])


def test_malformed_link_lines_report_first_error(spark):
    # Synthetic malformed lines.
    expected = [
        (None, "missing", None),
        ("", "blank", None),
        ("  ", "blank", None),
        ("\t", "not_integer", 1),
        (": 3", "empty_field", 1),
        ("1: 2  x", "empty_field", 3),
        ("1: 2 3: 4", "not_integer", 3),
        (f"1: {MAX_ID + 1} x", "out_of_range", 2),
    ]
    lines_df = make_lines_df(spark, ["1: 2", *[line for line, _, _ in expected]])
    assert_rows(line_formats.malformed_link_lines(lines_df), expected)


PIECES = st.sampled_from(
    ["1", "0", "42", " ", " ", ":", "+", "-", "\t", ".", str(MAX_ID)]
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(PIECES, max_size=6).map("".join), min_size=100))
def test_every_link_line_is_either_valid_or_malformed(spark, lines):
    lines_df = make_lines_df(spark, lines)
    assert_rows(
        line_formats.valid_link_lines(lines_df),
        filter(None, map(parse_link_line, lines)),
    )
    malformed = [(line,) for line in lines if not parse_link_line(line)]
    assert_rows(line_formats.malformed_link_lines(lines_df).select("line"), malformed)


def test_count_lines_accept_unusual_keys_and_report_rejection_reasons(spark):
    valid = {
        ("word", "\t4"): ("", 4),
        ("word", '"Q\t-007'): ('"Q', -7),
        ("page", "+07\t1"): ("7", 1),
    }
    # Synthetic malformed lines.
    rejected = {
        ("word", None): "missing",
        ("word", "fox 3"): "no_tab",
        ("word", "fox\t3\t4"): "bad_count",
        ("page", "fox\t3"): "bad_page",
    }
    lines_df = make_df(spark, "key_kind string, line string", [*valid, *rejected])
    assert_rows(
        line_formats.valid_count_lines(lines_df).drop("key_kind"), valid.values()
    )
    expected_rejections = [(*row, reason) for row, reason in rejected.items()]
    assert_rows(line_formats.malformed_count_lines(lines_df), expected_rejections)


def test_league_lines_are_deduplicated_numerically_and_not_trimmed(spark):
    lines_df = make_lines_df(
        spark, ["7", "007", "+8", "9 ", "# note", "1.0", "", None, str(MAX_ID + 1)]
    )
    assert_rows(line_formats.parse_league_pages(lines_df), [(7,), (8,)])
