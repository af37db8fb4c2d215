"""Jobs that count the words in text files of titles, one title per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageweave.functions.tokens import DEFAULT_DELIMITERS
from pageweave.operators.ranking import check_top_size
from pageweave.operators.statistics import count_statistics, unpivot_statistics
from pageweave.operators.words import count_words, top_words
from pageweave.sources.files import staged
from pageweave.sources.text import (
    read_delimiters,
    read_lines,
    read_stop_list,
    write_key_value,
)


def read_word_counts(
    spark: SparkSession,
    titles: str,
    stop_list: str,
    delimiters: str | None = None,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Count the words in title files. The `delimiters` file overrides the default delimiters."""
    delimiter_chars = (
        read_delimiters(spark, delimiters) if delimiters else DEFAULT_DELIMITERS
    )
    lines = read_lines(spark, titles)
    stop_words = read_stop_list(spark, stop_list)
    return count_words(lines, stop_words, delimiter_chars, keep_empty=keep_empty)


def write_title_count(counts: DataFrame, output_dir: str) -> None:
    """Write `word<TAB>cnt` files, each sorted by word."""
    write_key_value(counts, output_dir, "word", order=["word"])


def write_top_titles(counts: DataFrame, output_dir: str, n: int) -> None:
    """Write one `word<TAB>cnt` file of the top words, ascending by count, then word."""
    write_key_value(
        top_words(counts, n),
        output_dir,
        "word",
        order=["cnt", "word"],
        single_file=True,
    )


def write_top_title_statistics(counts: DataFrame, output_dir: str, n: int) -> None:
    """Write one `stat<TAB>val` file of summary statistics for the top word counts."""
    statistics = unpivot_statistics(count_statistics(top_words(counts, n)))
    write_key_value(
        statistics, output_dir, "stat", "val", order=["pos"], single_file=True
    )


def title_count(
    spark: SparkSession,
    titles: str,
    output: str,
    *,
    stop_list: str,
    delimiters: str | None = None,
) -> None:
    """Count every title word that is not a stop word, including the empty token."""
    with staged(spark, output) as staging_dir:
        counts = read_word_counts(spark, titles, stop_list, delimiters, keep_empty=True)
        write_title_count(counts, staging_dir)


def top_titles(
    spark: SparkSession,
    titles: str,
    output: str,
    *,
    stop_list: str,
    delimiters: str | None = None,
    n: int = 10,
) -> None:
    """Write the N most frequent title words in ascending order of count."""
    check_top_size(n)
    with staged(spark, output) as staging_dir:
        write_top_titles(
            read_word_counts(spark, titles, stop_list, delimiters), staging_dir, n
        )


def top_title_statistics(
    spark: SparkSession,
    titles: str,
    output: str,
    *,
    stop_list: str,
    delimiters: str | None = None,
    n: int = 10,
) -> None:
    """Write the integer mean, sum, minimum, maximum and variance of the top N word counts."""
    check_top_size(n)
    with staged(spark, output) as staging_dir:
        counts = read_word_counts(spark, titles, stop_list, delimiters)
        write_top_title_statistics(counts, staging_dir, n)
