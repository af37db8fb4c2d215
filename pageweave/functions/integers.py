"""Strict integer parsing and exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when


def is_integer_string(text: Column) -> Column:
    """Check that `text` is an optional sign followed by one or more ASCII digits, with no spaces."""
    return text.rlike(r"\A[+-]?[0-9]+\z")


def parse_integer(text: Column) -> Column:
    """Parse `text` as a 64-bit integer, returning null if it is invalid or out of range."""
    return when(is_integer_string(text), text.try_cast("bigint"))


def to_wide_decimal(value: Column) -> Column:
    """Cast `value` to a 38-digit decimal so that products and their sums stay exact."""
    return value.cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", dividend, divisor)


def overflow_safe_sum(value: Column) -> Column:
    """Aggregate to a 64-bit sum with no intermediate overflow, regardless of row order."""
    return F.sum(to_wide_decimal(value)).cast("bigint")


def integer_mean(value: Column, weight: Column | int = 1) -> Column:
    """Aggregate to the truncated mean, counting each row `weight` times."""
    return integer_divide(F.sum(to_wide_decimal(value) * weight), F.sum(lit(weight)))


def integer_variance(value: Column, weight: Column | int = 1) -> Column:
    """Aggregate to the truncated mean of the squared deviations from the truncated mean.

    The square is expanded algebraically, so a single pass with partial aggregation is enough.
    """
    n = F.sum(lit(weight))
    total = F.sum(to_wide_decimal(value) * weight)
    sum_of_squares = F.sum(to_wide_decimal(value) * value * weight)
    mean = to_wide_decimal(integer_mean(value, weight))
    return integer_divide(sum_of_squares - 2 * mean * total + n * mean * mean, n)
