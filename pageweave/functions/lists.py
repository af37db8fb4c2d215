"""Array comparison helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_append, array_position, zip_with


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays, or null if either is null.

    Applied to the min and max of a group of arrays, this gives the whole group's prefix length.
    """
    matches = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(matches, False), False) - 1).cast("int")
