"""Jobs that publish the vocabulary of a Parquet table of titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from pageweave.operators import sketches
from pageweave.operators.completions import COMPLETIONS_SCHEMA, title_completions
from pageweave.operators.ordering import number_rows
from pageweave.operators.phrases import word_index
from pageweave.operators.search import search_index
from pageweave.operators.vocabulary import stop_word_candidates
from pageweave.operators.words import count_words
from pageweave.session import get_shuffle_partitions
from pageweave.sources.dataset import read_adjacency_table, read_table, read_titles
from pageweave.sources.files import HadoopPath, publish_table, staged, write_and_read
from pageweave.sources.keyed_table import BatchId, KeyedTable
from pageweave.sources.line_formats import valid_stop_words
from pageweave.sources.pruning import read_near, write_sorted
from pageweave.sources.scratch import scratch_scope
from pageweave.sources.text import write_key_value, write_keys

# Spark pads part file numbers to five digits; beyond that, file name order differs from row order.
MAX_NUMBERED_FILES = 100_000
INDEX_SCHEMA = (
    "word string, page_id bigint, positions array<bigint>, n_pages bigint, bucket int"
)
_BUCKET_COUNT_FILE = "_buckets"


def publish_vocabulary(
    spark: SparkSession, titles: str, output: str, *, stop_words: str
) -> None:
    """Publish all words by ascending count as a row-numbered `table` and sorted `text` files."""
    with staged(spark, output) as staging_dir, scratch_scope(spark):
        counts = count_words(*read_titles(spark, titles, stop_words))
        numbered = write_and_read(
            number_rows(counts, ["cnt", "word"]), f"{staging_dir}/table"
        )
        n_files = min(get_shuffle_partitions(spark), MAX_NUMBERED_FILES)
        range_partitioned = numbered.repartitionByRange(n_files, "pos")
        write_key_value(range_partitioned, f"{staging_dir}/text", "word", order=["pos"])


def extend_stop_list(
    spark: SparkSession,
    titles: str,
    output: str,
    *,
    stop_words: str,
    min_percent: float = 1.0,
) -> None:
    """Write words with high document frequency as `candidates`, plus an extended `stop_list`."""
    with staged(spark, output) as staging_dir, scratch_scope(spark):
        titles_df, stop_list = read_titles(spark, titles, stop_words)
        frequent_words = stop_word_candidates(titles_df, stop_list, min_percent)
        candidates = write_and_read(frequent_words, f"{staging_dir}/candidates")
        extended = (
            valid_stop_words(stop_list).union(candidates.select("word")).distinct()
        )
        write_keys(extended, f"{staging_dir}/stop_list", "word", single_file=True)


def _word_bucket(word: Column, buckets: int) -> Column:
    return pmod(F.hash(word), lit(buckets))


def build_word_index(
    spark: SparkSession, titles: str, output: str, *, stop_words: str, buckets: int = 16
) -> None:
    """Write a positional inverted index from words to pages, optimized for single-word lookups.

    The index is partitioned by word hash, and files are sorted by word so that a lookup skips most
    row groups. Rebalancing splits the skewed partition of a very common word across writers.
    """
    if buckets < 1:
        raise ValueError("buckets must be positive")
    with staged(spark, output) as staging_dir, scratch_scope(spark):
        (
            word_index(*read_titles(spark, titles, stop_words))
            .withColumn("bucket", _word_bucket(col("word"), buckets))
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", "word", "page_id")
            .write.partitionBy("bucket")
            .parquet(staging_dir)
        )
        HadoopPath(spark, f"{staging_dir}/{_BUCKET_COUNT_FILE}").write_text(
            str(buckets)
        )


def read_word_index(
    spark: SparkSession, index: str, word: str | None = None
) -> DataFrame:
    """Read the whole index, or only the entries for one lowercase `word`."""
    entries = spark.read.schema(INDEX_SCHEMA).parquet(index)
    if word is not None:
        buckets = int(HadoopPath(spark, f"{index}/{_BUCKET_COUNT_FILE}").read_text())
        in_bucket = col("bucket") == _word_bucket(lit(word), buckets)
        entries = entries.filter(in_bucket & (col("word") == word))
    return entries.drop("bucket")


def look_up_word(spark: SparkSession, index: str, word: str, output: str) -> None:
    """Write the pages whose title contains a lowercase word, with the word's positions."""
    publish_table(read_word_index(spark, index, word), output)


def search_titles(
    spark: SparkSession, index: str, requests: str, output: str, *, stop_words: str
) -> None:
    """Run a table of search requests against a stored index, without scanning the titles."""
    with staged(spark, output) as staging_dir, scratch_scope(spark):
        requests_df = read_table(spark, "search_requests", requests)
        stop_list = read_table(spark, "stop_words", stop_words)
        search_index(
            requests_df, read_word_index(spark, index), stop_list
        ).write.parquet(staging_dir)


def build_completions(
    spark: SparkSession, titles: str, link_lines: str, output: str, *, n: int = 10
) -> None:
    """Write the autocomplete table, which holds the most linked pages for each title prefix."""
    with staged(spark, output) as staging_dir, scratch_scope(spark):
        inputs = read_table(spark, "title_lines", titles), read_adjacency_table(
            spark, link_lines
        )
        write_sorted(title_completions(*inputs, n), staging_dir, ["typed", "pos"])


def read_completions(spark: SparkSession, completions: str, typed: str) -> DataFrame:
    """Read the rows for the prefix `typed`, scanning only a Parquet page or two of its bucket."""
    lookup_keys = spark.range(1).select(lit(typed).alias("typed"))
    return read_near([completions], COMPLETIONS_SCHEMA, lookup_keys).filter(
        col("typed") == typed
    )


def look_up_completions(
    spark: SparkSession, completions: str, typed: str, output: str
) -> None:
    """Write the autocomplete suggestions for the prefix `typed`."""
    publish_table(read_completions(spark, completions, typed), output)


def vocabulary_sketch_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of vocabulary sketches, keyed by site."""
    return KeyedTable(spark, path, sketches.VOCABULARY_SKETCH_SCHEMA, ["site"])


def sketch_vocabulary(
    spark: SparkSession, titles: str, table: str, *, stop_words: str, batch: str
) -> None:
    """Idempotently merge a named batch of titles into each site's stored vocabulary sketch."""
    sketch_table = vocabulary_sketch_table(spark, table)
    batch_sketches = sketches.vocabulary_sketches(
        *read_titles(spark, titles, stop_words)
    )
    merged = sketches.merge_vocabulary_sketches(
        batch_sketches.unionByName(sketch_table.read())
    )
    sketch_table.upsert(merged, BatchId(batch))
