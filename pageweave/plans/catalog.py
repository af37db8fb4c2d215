"""Registry of named queries, used by the CLI and by tools that iterate over them."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pageweave.plans import (
    changes,
    estimates,
    file_jobs,
    graph,
    leagues,
    links,
    models,
    saved_counts,
    search,
    steps,
    streams,
    titled_pages,
    titles,
)

QUERY_MODULES = (
    file_jobs,
    steps,
    titles,
    search,
    links,
    leagues,
    titled_pages,
    saved_counts,
    changes,
    streams,
    graph,
    estimates,
    models,
)


class Query(NamedTuple):
    """A query function with its one-line description and equivalent SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def catalog() -> dict[str, Query]:
    """Return a `Query` for each public function in the query modules, keyed by name."""
    return {
        name: Query(
            function,
            inspect.getdoc(function).splitlines()[0],
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
