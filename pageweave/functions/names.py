"""Quoting for user-supplied column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
