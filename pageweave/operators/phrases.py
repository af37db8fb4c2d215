"""Positional indexing and word co-occurrence in titles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    explode,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from pageweave.operators.joins import lookup_join, side_join, total_bytes
from pageweave.operators.ordering import number_rows
from pageweave.operators.statistics import count_by_key
from pageweave.operators.words import (
    distinct_title_words,
    deduplicate_titles,
    words_with_positions,
)
from pageweave.session import get_shuffle_partitions
from pageweave.sources.scratch import ScratchTable, materialize, write_scratch

WORDS_PER_TASK = 64


def word_index(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build an inverted index: `positions` per (`word`, `page_id`), plus each word's `n_pages`."""
    postings = materialize(
        words_with_positions(titles, stop_words)
        .groupBy("word", "page_id")
        .agg(sort_array(collect_list("position")).alias("positions"))
    )
    return lookup_join(
        postings, count_by_key(postings, "word", name="n_pages"), ["word"]
    )


def collocations(
    titles: DataFrame, stop_words: DataFrame, min_count: int = 5
) -> DataFrame:
    """Return frequent bigrams with their `lift`: observed count over count expected by chance."""
    next_word = lead("word").over(Window.partitionBy("page_id").orderBy("position"))
    bigrams = words_with_positions(titles, stop_words).select(
        col("word").alias("first_word"), next_word.alias("second_word")
    )
    word_cols = bigrams.columns
    bigram_counts = write_scratch(
        count_by_key(bigrams.dropna(), *word_cols), total=F.sum("cnt")
    )

    frequent = bigram_counts.rows.filter(col("cnt") >= min_count)
    for word_col in word_cols:
        totals = bigram_counts.rows.groupBy(word_col).agg(
            F.sum("cnt").alias(f"{word_col}_cnt")
        )
        frequent = lookup_join(
            frequent, totals.filter(col(f"{word_col}_cnt") >= min_count), [word_col]
        )
    observed = col("cnt") * float(bigram_counts.metrics["total"] or 0)
    expected = col("first_word_cnt").cast("double") * col("second_word_cnt")
    return frequent.select(*word_cols, "cnt", (observed / expected).alias("lift"))


def _explode_first_words(words: DataFrame, word_ids: DataFrame) -> DataFrame:
    """Return one row per title and frequent word, `id_0`, with the remaining word ids in `later`.

    Long titles are split across tasks, each of which handles a chunk of the possible first words.
    """
    baskets = side_join(words, word_ids.drop("cnt"), ["word"]).groupBy("page_id")
    basket_size = size("ids")
    chunks = (
        baskets.agg(sort_array(collect_list("id")).alias("ids"))
        .filter(basket_size > 1)
        .select(
            "*",
            explode(sequence(lit(1), basket_size - 1, lit(WORDS_PER_TASK))).alias(
                "lane"
            ),
        )
        .select(
            "page_id", "lane", F.slice("ids", col("lane"), basket_size).alias("later")
        )
    )
    num_partitions = get_shuffle_partitions(words.sparkSession)
    repartitioned = materialize(chunks.repartition(num_partitions, "page_id", "lane"))
    return _extend_word_sets(repartitioned, [], F.slice("later", 1, WORDS_PER_TASK))


def _extend_word_sets(
    itemsets: DataFrame, id_cols: list[str], candidate_ids: Column
) -> DataFrame:
    """Extend each itemset with each id in `candidate_ids`, which must be a prefix of `later`."""
    new_id_col = f"id_{len(id_cols)}"
    extended = itemsets.select(
        *id_cols, "later", posexplode(candidate_ids).alias("index", new_id_col)
    )
    remaining_ids = F.slice("later", col("index") + 2, size("later"))
    return extended.select(*id_cols, new_id_col, remaining_ids.alias("later"))


def frequent_word_sets(
    titles: DataFrame,
    stop_words: DataFrame,
    max_size: int = 3,
    min_pages: int = 3,
    support_denominator: int = 5000,
) -> DataFrame:
    """Find frequent itemsets of two to `max_size` words in titles.

    An itemset is frequent if it occurs in at least `min_pages` titles and its support is at least
    1 / `support_denominator`. Itemsets grow one word at a time and are only counted if all their
    subsets are frequent (Apriori; Agrawal and Srikant, 1994). Words are encoded as integers, rarest
    first, so that a frequent itemset has few candidate extensions. A title's itemsets are never
    materialized or shuffled; they are pipelined into partial aggregation.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    pages = write_scratch(deduplicate_titles(titles, "line"))
    is_frequent = (col("cnt") >= min_pages) & (
        col("cnt") * support_denominator >= pages.count
    )
    words = distinct_title_words(pages.rows, stop_words)
    frequent_words = count_by_key(words, "word").filter(is_frequent)
    word_ids = materialize(number_rows(frequent_words, ["cnt", "word"], name="id"))

    itemsets, id_cols, levels = _explode_first_words(words, word_ids), ["id_0"], []
    while len(id_cols) < max_size:
        prev_level = levels[-1] if levels else None
        itemsets = _extend_word_sets(
            _filter_frequent_sets(itemsets, id_cols, prev_level), id_cols, col("later")
        )
        id_cols = itemsets.columns[:-1]
        for excluded_col in id_cols[:-1]:
            itemsets = _filter_frequent_sets(
                itemsets, [name for name in id_cols if name != excluded_col], prev_level
            )
        frequent = count_by_key(itemsets, *id_cols).filter(is_frequent)
        levels.append(write_scratch(frequent, size=total_bytes(frequent)))

    level_dfs = [
        level.rows.select(array(level.rows.columns[:-1]), "cnt") for level in levels
    ]
    frequent_itemsets = reduce(DataFrame.union, level_dfs).toDF("ids", "n_pages")
    return (
        side_join(
            frequent_itemsets.withColumn("id", explode("ids")),
            word_ids.drop("cnt"),
            ["id"],
        )
        .groupBy("ids", "n_pages")
        .agg(array_join(sort_array(collect_list("word")), " ").alias("word_set"))
        .select("word_set", size("ids").cast("bigint").alias("set_size"), "n_pages")
    )


def _filter_frequent_sets(
    itemsets: DataFrame, id_cols: list[str], frequent: ScratchTable | None
) -> DataFrame:
    """Keep the rows whose `id_cols` form a `frequent` itemset; pass None for single words to keep all."""
    if frequent is None:
        return itemsets
    frequent_keys = frequent.rows.drop("cnt").toDF(*id_cols)
    return side_join(
        itemsets, frequent_keys, id_cols, "left_semi", size=frequent.metrics["size"]
    )
