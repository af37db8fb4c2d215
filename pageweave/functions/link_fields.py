"""Parsing and formatting of link lines: `source: target target ...`.

Fields are separated by single spaces, and trailing spaces are allowed. Colons anywhere in the first
field are ignored. A line is valid if every field then parses as a 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    concat,
    concat_ws,
    get,
    lit,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pageweave.functions.integers import is_integer_string, parse_integer

# Possessive quantifiers avoid a regex stack overflow on lines with very many targets.
_LINK_LINE_PATTERN = r"\A:*+[+-]?+:*+[0-9][0-9:]*+(?: [+-]?+[0-9]++)*+ *+\z"
_SENTINEL_ID = -(2**62)


def parse_link_ids(line: Column) -> Column:
    """Parse a line into an array of ids, source first.

    Returns null for a malformed line. An id outside the 64-bit range becomes a null element.
    """
    fields = split(rtrim(replace(line, lit(":"))), " ")
    return when(line.rlike(_LINK_LINE_PATTERN), fields.try_cast("array<bigint>"))


def all_ids_in_range(ids: Column) -> Column:
    """Check that an array from `parse_link_ids` contains no nulls.

    Unlike `forall`, this supports whole-stage codegen. `array_contains` returns false only if the
    array has no nulls. The remaining arrays are checked by sorting, which puts nulls first.
    """
    return (
        array_contains(ids, _SENTINEL_ID).eqNullSafe(False)
        | sort_array(ids)[0].isNotNull()
    )


def first_parse_error(line: Column) -> Column:
    """Return a malformed line's first error as a struct of `reason` and 1-based `field_no`."""
    fields = transform(
        split(rtrim(line), " "),
        lambda field, index: when(index == 0, replace(field, lit(":"))).otherwise(
            field
        ),
    )
    field_no = array_position(
        transform(fields, lambda f: parse_integer(f).isNull()), True
    )
    invalid_field = get(fields, (field_no - 1).cast("int"))
    reason = (
        when(line.isNull(), "missing")
        .when(rtrim(line) == "", "blank")
        .when(invalid_field == "", "empty_field")
        .when(is_integer_string(invalid_field), "out_of_range")
        .otherwise("not_integer")
    )
    return struct(
        reason.alias("reason"), when(rtrim(line) != "", field_no).alias("field_no")
    )


def format_link_line(page: Column, links: Column) -> Column:
    """Format `page` and its `links` as a link line."""
    return concat_ws(
        " ", concat(page.cast("string"), lit(":")), links.cast("array<string>")
    )
