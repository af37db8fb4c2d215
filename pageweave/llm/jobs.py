"""Chainable jobs that run each operator from one Parquet table to another.

Cleaning jobs preserve the input columns. Filtering jobs record the dropped documents and the
reasons in a `_quarantine` table inside the output. Outputs are published only once complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, when

from pageweave.llm.chat import CHATML_TEMPLATE, format_conversations
from pageweave.llm.decontamination import WINDOW_WORDS, find_contamination, remove_spans
from pageweave.llm.extraction import extract_main_text, extract_host
from pageweave.llm.mixing import BLOCK_WORDS, mix_sources, build_mixed_blocks
from pageweave.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from pageweave.llm.periodic_runs import RunThresholds, find_runs
from pageweave.llm.prefix_trie import build_trie
from pageweave.llm.pseudonyms import pseudonymize, restore
from pageweave.llm.quality import apply_cascade
from pageweave.llm.repeats import MIN_REPEAT_BYTES, remove_repeats
from pageweave.llm.sharding import assign_shards
from pageweave.llm.tables import pack_rows, materialize_phase
from pageweave.llm.token_files import TokenFileLayout, TokenFiles, write_token_files
from pageweave.llm.toxicity import SIGNIFICANCE, fit_toxicity, score_toxicity
from pageweave.sources.files import HadoopPath, staged, write_quarantine
from pageweave.sources.scratch import scratch_scope


@contextmanager
def _staged_output(spark: SparkSession, output: str) -> Iterator[str]:
    with staged(spark, output) as staging_dir, scratch_scope(spark):
        yield staging_dir


def _with_text(df: DataFrame, text: Column) -> DataFrame:
    return df.withColumn("row", col("row").withField("text", text))


def _write_with_quarantine(
    df: DataFrame, is_kept: Column, reason_cols: list[str], path: str
) -> None:
    """Evaluate rows once, write the kept ones, and quarantine the others' IDs and `reason_cols`."""
    row = when(is_kept, col("row")).alias("row")
    flagged_df = materialize_phase(
        df.select(is_kept.alias("kept"), row, "row.doc_id", *reason_cols)
    ).rows
    flagged_df.filter("kept").select("row.*").write.parquet(path)
    write_quarantine(flagged_df.filter("not kept").select("doc_id", *reason_cols), path)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard`, with each file holding a sorted range of `slot`."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def extract_text(spark: SparkSession, pages: str, output: str) -> None:
    """Extract the main text of web pages as documents, using the host as the source."""
    with _staged_output(spark, output) as staging_dir:
        extracted_df = extract_main_text(spark.read.parquet(pages))
        doc_id = col("page_id").alias("doc_id")
        source = extract_host(col("url")).alias("source")
        extracted_df.select(doc_id, "text", source, "url").write.parquet(staging_dir)


def filter_quality(spark: SparkSession, documents: str, output: str) -> None:
    """Drop documents that fail a quality rule."""
    with _staged_output(spark, output) as staging_dir:
        flagged_df = apply_cascade(
            pack_rows(spark.read.parquet(documents), "doc_id", "text")
        )
        _write_with_quarantine(flagged_df, col("kept"), ["rejected_by"], staging_dir)


def filter_toxicity(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    labels: str,
    significance: float = SIGNIFICANCE,
) -> None:
    """Fit a toxicity model on the labelled documents and drop all documents with toxic passages."""
    with _staged_output(spark, output) as staging_dir:
        docs_df = spark.read.parquet(documents)
        model = fit_toxicity(docs_df, spark.read.parquet(labels))
        scored_df = score_toxicity(pack_rows(docs_df, "text"), model, significance)
        _write_with_quarantine(
            scored_df, col("predicted") == 0, ["score", "passages"], staging_dir
        )


def replace_personal_data(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    key_file: str,
    undo: bool = False,
) -> None:
    """Replace card, account and phone numbers, addresses, dates and secrets with keyed pseudonyms."""
    key = HadoopPath(spark, key_file).read_text().strip().encode()
    transform = restore if undo else pseudonymize
    with _staged_output(spark, output) as staging_dir:
        transformed_df = transform(
            pack_rows(spark.read.parquet(documents), "text"), key
        )
        _with_text(transformed_df, col("text")).select("row.*").write.parquet(
            staging_dir
        )


def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    threshold: float = SimilarityConfig().threshold,
) -> None:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    with _staged_output(spark, output) as staging_dir:
        deduped_df = drop_near_duplicates(
            spark.read.parquet(documents), SimilarityConfig().at(threshold)
        )
        deduped_df.write.parquet(staging_dir)


def cut_repeats(
    spark: SparkSession, documents: str, output: str, *, length: int = MIN_REPEAT_BYTES
) -> None:
    """Remove every occurrence of long passages that appear more than once.

    Deduplicate first, or every copy of a duplicated document loses all its text. Partially removed
    UTF-8 characters become U+FFFD, and null text becomes an empty string.
    """
    with _staged_output(spark, output) as staging_dir:
        cleaned_df = remove_repeats(
            pack_rows(spark.read.parquet(documents), "text"), length
        )
        text = make_valid_utf8(col("kept").cast("string"))
        _with_text(cleaned_df, text).select("row.*").write.parquet(staging_dir)


def collapse_runs(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    min_words: int = RunThresholds().words,
    min_repeats: int = RunThresholds().repeats,
) -> None:
    """Collapse each run of consecutively repeated words to its first occurrence."""
    with _staged_output(spark, output) as staging_dir:
        docs_df = pack_rows(spark.read.parquet(documents), "text")
        runs_df = find_runs(docs_df, RunThresholds(min_words, min_repeats))
        _with_text(runs_df, col("collapsed")).select("row.*").write.parquet(staging_dir)


def decontaminate(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    benchmark: str,
    window: int = WINDOW_WORDS,
) -> None:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    with _staged_output(spark, output) as staging_dir:
        docs_df = pack_rows(spark.read.parquet(documents), "text")
        flagged_df = find_contamination(
            docs_df, spark.read.parquet(benchmark), window=window
        )
        cleaned_df = _with_text(flagged_df, remove_spans(col("text"), col("spans")))
        _write_with_quarantine(
            cleaned_df,
            ~col("contaminated"),
            ["n_words", "n_hit", "item_ids"],
            staging_dir,
        )


def mix(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    weights: str,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> None:
    """Mix sources by weight into equal-sized text blocks, to be read in slot order."""
    settings = {"volume": volume, "max_epochs": max_epochs, "block_words": block_words}
    with _staged_output(spark, output) as staging_dir:
        docs_df = spark.read.parquet(documents)
        plan = mix_sources(docs_df, spark.read.parquet(weights), seed=seed, **settings)
        build_mixed_blocks(docs_df, plan).write.parquet(staging_dir)


def shard(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    shards: int = 24,
    slack: float = 0.0,
) -> None:
    """Partition documents by ID into balanced shards, with one directory per shard."""
    with _staged_output(spark, output) as staging_dir:
        sharded_df = assign_shards(spark.read.parquet(documents), shards, slack=slack)
        write_shards(materialize_phase(sharded_df).rows, staging_dir)


def format_chats(
    spark: SparkSession,
    conversations: str,
    output: str,
    *,
    template_file: str | None = None,
) -> None:
    """Render conversations as training text, with the spans used to compute the loss."""
    template = (
        HadoopPath(spark, template_file).read_text()
        if template_file
        else CHATML_TEMPLATE
    )
    with _staged_output(spark, output) as staging_dir:
        format_conversations(spark.read.parquet(conversations), template).write.parquet(
            staging_dir
        )


def share_prefixes(spark: SparkSession, conversations: str, output: str) -> None:
    """Write the prefix trie of conversation turns as `nodes`, `ends` and `branches` tables."""
    with _staged_output(spark, output) as staging_dir:
        for name, table in (
            build_trie(spark.read.parquet(conversations))._asdict().items()
        ):
            table.write.parquet(f"{staging_dir}/{name}")


def write_tokens(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    tokenizer_file: str,
    end_id: int = 1,
    encoding: str = TokenFileLayout().encoding,
) -> None:
    """Tokenize documents into token files, storing all other columns as metadata."""
    docs_df = spark.read.parquet(documents)
    metadata_cols = docs_df.drop("doc_id", "text").columns
    layout = TokenFileLayout(encoding)
    write_token_files(
        docs_df, output, tokenizer_file, end_id, metadata=metadata_cols, layout=layout
    )


def read_tokens(
    spark: SparkSession, tokens: str, output: str, *, start: int = 0, count: int = 2**20
) -> None:
    """Export a range of tokens from token files, e.g. to inspect the batch behind a loss spike."""
    with _staged_output(spark, output) as staging_dir:
        TokenFiles(spark, tokens).tokens(start, start + count).write.parquet(
            staging_dir
        )
