"""Autocomplete suggestions for page title prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    lead,
    least,
    left,
    length,
    lit,
    sequence,
    split,
)

from pageweave.functions.integers import integer_divide
from pageweave.functions.lists import common_prefix_length
from pageweave.functions.tokens import tokenize_lowercase
from pageweave.operators.links import in_degree
from pageweave.operators.ordering import number_rows
from pageweave.operators.ranking import top_n_per_group
from pageweave.sources.scratch import materialize

COMPLETIONS_SCHEMA = "typed string, page_id bigint, cnt bigint, pos bigint"
# Number of titles per block when comparing sorted titles with their neighbours.
BLOCK_TITLES = 4096


def _with_common_prefix_length(pages: DataFrame, n: int) -> DataFrame:
    """Add `crowded`, the length of the longest prefix of `text` shared by more than `n` pages.

    Pages that share a prefix are adjacent in sort order, so each text is compared with the one `n`
    rows ahead. This avoids generating every prefix just to count it.
    """
    position = col("place")
    block_size = lit(BLOCK_TITLES)
    nearby_blocks = explode(
        sequence(
            integer_divide(position - n, block_size),
            integer_divide(position + n, block_size),
        )
    )
    block_window = Window.partitionBy("block").orderBy("place")
    prefix_length = common_prefix_length(split("text", ""), split("ahead", ""))
    return (
        number_rows(pages, ["text", "page_id"], name="place")
        .withColumn("block", nearby_blocks)
        .withColumn("ahead", lead("text", n).over(block_window))
        .withColumn("common", coalesce(prefix_length, lit(0)))
        .withColumn("crowded", F.max("common").over(block_window.rowsBetween(-n, 0)))
        .filter(col("block") == integer_divide(position, block_size))
    )


def title_completions(
    titles: DataFrame, adjacency: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` pages by in-degree for each title prefix (`typed`), ranked by `pos`.

    Titles are normalized to lowercase words separated by single spaces, and ties go to the larger
    page id. A prefix is emitted only if it is one character long, or if more than `n` pages match
    it without its last character. For any other prefix, a shorter one already lists all matches.
    """
    text = array_join(tokenize_lowercase(col("line")), " ").alias("text")
    normalized_titles = (
        titles.select("page_id", text).filter(col("text") != "").distinct()
    )
    in_degrees = in_degree(adjacency).withColumnRenamed("page", "page_id").hint("merge")
    title_degrees = normalized_titles.join(in_degrees, "page_id", "left").fillna(
        0, ["cnt"]
    )
    # Keep n + 1 pages per title: n to suggest, plus one to detect that more than n match.
    candidates = materialize(
        top_n_per_group(title_degrees, n + 1, ["text"], ["cnt", "page_id"]).drop("pos")
    )
    prefix_lengths = sequence(
        lit(1), least(length("text"), col("crowded") + 1).cast("int")
    )
    exploded = _with_common_prefix_length(candidates, n).withColumn(
        "length", explode(prefix_lengths)
    )
    prefixes = exploded.select(left("text", "length").alias("typed"), "page_id", "cnt")
    return top_n_per_group(prefixes, n, ["typed"], ["cnt", "page_id"])
