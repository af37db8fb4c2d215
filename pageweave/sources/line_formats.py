"""Parsers for raw link lines, saved counts, stop word lists and leagues.

Each parser takes a batch or streaming DataFrame with a `line` column and keeps its other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    inline,
    size,
    split,
    struct,
    when,
)

from pageweave.functions.integers import parse_integer
from pageweave.functions.link_fields import (
    all_ids_in_range,
    parse_link_ids,
    first_parse_error,
)


def parse_link_lines(lines_df: DataFrame) -> DataFrame:
    """Add the source `page` and its `links` in input order. Both are null for malformed lines."""
    # The generator blocks predicate pushdown, so downstream filters never re-parse a line.
    parsed_df = lines_df.withColumn("_ids", explode(array(parse_link_ids(col("line")))))
    ids = col("_ids")
    is_valid = all_ids_in_range(ids)
    columns = {
        "page": when(is_valid, ids[0]),
        "links": when(is_valid, F.slice(ids, 2, size(ids))),
    }
    return parsed_df.withColumns(columns).drop("_ids")


def valid_link_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the valid lines into adjacency rows with `page` and `links`."""
    return parse_link_lines(lines_df).filter(col("page").isNotNull()).drop("line")


def add_error_details(malformed_df: DataFrame) -> DataFrame:
    """Add `reason` and `field_no` to link lines that are known to be malformed."""
    return malformed_df.select("*", inline(array(first_parse_error(col("line")))))


def malformed_link_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, with the error `reason` and offending `field_no`."""
    return add_error_details(
        parse_link_lines(lines_df).filter(col("page").isNull()).drop("page", "links")
    )


def split_key_value(line: Column) -> tuple[Column, Column]:
    """Split a line at the first tab into a string key and an integer value (null if invalid)."""
    parts = split(line, "\t", 2)
    return parts[0], parse_integer(get(parts, 1))


def _parse_count_lines(lines_df: DataFrame) -> DataFrame:
    key, count = split_key_value(col("line"))
    item = when(col("key_kind") == "page", parse_integer(key).cast("string")).otherwise(
        key
    )
    return lines_df.select(
        "*", inline(array(struct(item.alias("item"), count.alias("cnt"))))
    )


def valid_count_lines(lines_df: DataFrame) -> DataFrame:
    """Parse valid `key<TAB>count` lines into `item` and `cnt`.

    When `key_kind` is "page", the key must be an integer and is normalized to a decimal string.
    Other keys are preserved verbatim, even if they are empty or start with a quote.
    """
    return _parse_count_lines(lines_df).dropna(subset=["item", "cnt"]).drop("line")


def malformed_count_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed count lines unchanged, with the error `reason`."""
    reason = (
        when(col("line").isNull(), "missing")
        .when(~col("line").contains("\t"), "no_tab")
        .when(col("cnt").isNull(), "bad_count")
        .when(col("item").isNull(), "bad_page")
    )
    validated_df = _parse_count_lines(lines_df).withColumn("reason", reason)
    return validated_df.filter(col("reason").isNotNull()).drop("item", "cnt")


def valid_stop_words(stop_words_df: DataFrame) -> DataFrame:
    """Return the non-null, non-empty `word` values of a stop word list, without normalization."""
    return stop_words_df.filter(col("word") != "").select("word")


def parse_league_lines(lines_df: DataFrame) -> DataFrame:
    """Replace `line` with the parsed `page` id, which is null if the line is not an integer."""
    return lines_df.withColumn("page", parse_integer(col("line"))).drop("line")


def parse_league_pages(lines_df: DataFrame) -> DataFrame:
    """Parse league lines into distinct pages, ignoring lines that are not integers."""
    return parse_league_lines(lines_df).filter(col("page").isNotNull()).distinct()
