"""Title tokenization and word counts. Tokenization passes through columns other than `line`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    posexplode,
    regexp_extract_all,
)

from pageweave.functions.tokens import (
    DEFAULT_DELIMITERS,
    all_tokens,
    lowercase,
    tokenize_lowercase,
    nonempty_tokens,
    token_pattern,
)
from pageweave.operators.joins import fits_broadcast, side_join
from pageweave.operators.ranking import top_n
from pageweave.operators.statistics import count_by_key
from pageweave.sources.line_formats import valid_stop_words


def deduplicate_titles(titles: DataFrame, *columns: str) -> DataFrame:
    """Select `page_id` and `columns`, deduplicated by id. Rows sharing an id are assumed identical.

    The result is partitioned by page, so joins and windows on that key need no further shuffle.
    """
    return titles.select("page_id", *columns).dropDuplicates(["page_id"])


def tokenize(
    lines: DataFrame, delimiters: str = DEFAULT_DELIMITERS, *, keep_empty: bool = True
) -> DataFrame:
    """Explode `line` into `token` rows. With `keep_empty`, consecutive delimiters are not merged."""
    tokens = (all_tokens if keep_empty else nonempty_tokens)(col("line"), delimiters)
    return lines.withColumn("token", explode(tokens)).drop("line")


def lowercase_tokens(tokens: DataFrame) -> DataFrame:
    """Replace the `token` column with a lowercase `word` column."""
    return tokens.withColumn("word", lowercase(col("token"))).drop("token")


def drop_empty_tokens(words: DataFrame) -> DataFrame:
    """Filter out rows whose `word` is the empty string."""
    return words.filter(col("word") != "")


def remove_stop_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Filter out words that exactly match a stop list entry. Entries are not normalized."""
    return side_join(words, valid_stop_words(stop_words), ["word"], "left_anti")


def title_words(
    titles: DataFrame,
    stop_words: DataFrame,
    delimiters: str = DEFAULT_DELIMITERS,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per `word` occurrence, excluding stop words."""
    tokens = tokenize(titles, delimiters, keep_empty=keep_empty)
    return remove_stop_words(lowercase_tokens(tokens), stop_words)


def distinct_title_words(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return one row per distinct `word` in each title row, excluding stop words."""
    words = array_distinct(tokenize_lowercase(col("line")))
    return remove_stop_words(
        titles.withColumn("word", explode(words)).drop("line"), stop_words
    )


def words_with_positions(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return `page_id`, `word` and 1-based `position` for deduplicated titles.

    Stop words are removed after positions are assigned, so positions may have gaps.
    """
    indexed_words = posexplode(tokenize_lowercase(col("line"))).alias(
        "position", "word"
    )
    words = deduplicate_titles(titles, "line").select("page_id", indexed_words)
    one_based_position = col("position").cast("bigint") + 1
    return remove_stop_words(words, stop_words).withColumn(
        "position", one_based_position
    )


def count_words(
    titles: DataFrame,
    stop_words: DataFrame,
    delimiters: str = DEFAULT_DELIMITERS,
    *,
    by: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Count each `word` as `cnt`, grouped by the `by` columns. Input rows are not deduplicated."""
    words = title_words(
        titles.select(*by, "line"), stop_words, delimiters, keep_empty=keep_empty
    )
    return count_by_key(words, *by, "word")


def count_words_by_delimiter_set(
    titles: DataFrame, stop_words: DataFrame, delimiter_sets: DataFrame
) -> DataFrame:
    """Count words per `set_name`, cross joining titles with each set's `delimiters`."""
    pattern = token_pattern(col("delimiters")).alias("pattern")
    patterns = delimiter_sets.select("set_name", pattern)
    join_hint = "broadcast" if fits_broadcast(patterns) else "shuffle_replicate_nl"
    token = explode(regexp_extract_all("line", col("pattern"), 0)).alias("token")
    tokens = (
        titles.select("line")
        .crossJoin(patterns.hint(join_hint))
        .select("set_name", token)
    )
    return count_by_key(
        remove_stop_words(lowercase_tokens(tokens), stop_words), "set_name", "word"
    )


def top_words(counts: DataFrame, n: int) -> DataFrame:
    """Return the `n` most frequent words, excluding the empty string."""
    return top_n(drop_empty_tokens(counts), n, "word")
