"""Report queries that run each operator with standard settings on a dataset folder's tables."""

from __future__ import annotations

import logging
import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    size,
)

from pageweave.llm.decontamination import find_contamination
from pageweave.llm.extraction import extract_main_text
from pageweave.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from pageweave.llm.near_duplicates import cluster_near_duplicates
from pageweave.llm.pseudonyms import pseudonymize
from pageweave.llm.quality import apply_cascade, standard_rules, text_metrics
from pageweave.llm.repeats import remove_repeats
from pageweave.llm.sharding import assign_shards
from pageweave.llm.tables import read_corpus_table, read_repartitioned, text_or_empty
from pageweave.llm.token_files import write_token_files
from pageweave.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pageweave.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE_FACTOR = 1.5
MAX_EPOCHS = 2
NUM_SHARDS = 24
PASSAGE_WORDS = 51
# Per-document storage overhead in a shard, in addition to the text.
RECORD_HEADER_BYTES = 8
# Spark redacts config keys containing "secret" from its logs.
PSEUDONYM_KEY_SETTING = "spark.pageweave.pseudonyms.secret"
# For demos only: this key is public, so anyone can reverse pseudonyms generated with it.
DEMONSTRATION_KEY = "a public key for demonstrations"
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

logger = logging.getLogger(__name__)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_repartitioned(spark, folder, "documents", "doc_id").select(
        "doc_id", "text"
    )


def is_held_out() -> Column:
    """Check whether `doc_id` is in the 20% holdout split, whose labels must not be trained on."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_standard_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Fit a toxicity model on `docs` using the dataset's labels, excluding the holdout split."""
    labels = read_corpus_table(docs.sparkSession, folder, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the total word count, with cyclic weights 5, 2, 1 and at most 2 epochs."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(docs, weights, volume=MIX_SIZE_FACTOR, max_epochs=MAX_EPOCHS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, and count its toxic passages."""
    docs = _read_texts(spark, folder)
    return score_toxicity(docs, fit_standard_toxicity_model(docs, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        size("passages").alias("n_passages"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, and their slot range."""
    mix = build_standard_mix(read_repartitioned(spark, folder, "documents", "doc_id"))
    return mix.documents.select(
        *["doc_id", "size", "source_size", "target", "taken", "source"],
        array_min("pieces.slot").alias("first_slot"),
        array_max("pieces.slot").alias("last_slot"),
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 24 shards whose row counts differ by at most one."""
    records = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the standard rule cascade."""
    metrics = text_metrics(col("text"))
    metrics_df = _read_texts(spark, folder).withColumns(
        {name: metrics[name] for name in REPORTED_METRICS}
    )
    rules = standard_rules(
        {**metrics, **{name: col(name) for name in REPORTED_METRICS}}
    )
    base_failed = rules["too_short"] | rules["repeated_words"]
    return apply_cascade(metrics_df, rules).select(
        "doc_id", *REPORTED_METRICS, base_failed.alias("base_failed"), "kept"
    )


def pseudonymous_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key configured in `PSEUDONYM_KEY_SETTING`."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMONSTRATION_KEY)
    if key == DEMONSTRATION_KEY:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    pseudonymized_df = pseudonymize(_read_texts(spark, folder), key.encode())
    return pseudonymized_df.withColumn("n_findings", size("findings").cast("bigint"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items matched."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(_read_texts(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page."""
    extracted_df = extract_main_text(
        read_repartitioned(spark, folder, "pages", "page_id")
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, *extracted_df.columns[3:]
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report what remains of each document after removing repeated 400-byte substrings.

    `n_passage_words` counts words in repeated passages of over 50 words, which may be shorter than
    400 bytes. In the output `text`, characters split by a removal are replaced with U+FFFD.
    """
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    zero = lit(0).cast("bigint")
    n_passage_words = aggregate(
        "passages", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeats(docs, words=PASSAGE_WORDS).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_passage_words.alias("n_passage_words"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def stored_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and report each document's offset and token checksum.

    `tokenizer_dir` is the local directory with the tokenizer file, by default `$TOKENIZER_DIR`.
    """

    @arrow_udf("bigint")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64()
        )

    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).resolve()
    docs = read_corpus_table(spark, folder, "documents")
    output_path = new_scratch_path(spark, "tokens")
    tokens_df = write_token_files(
        docs, output_path, f"file://{tokenizer_path}", EOS_TOKEN_ID
    ).documents()
    return tokens_df.select(
        "doc_id", "start", "n_tokens", compute_checksums("ids").alias("ids_crc32")
    )
