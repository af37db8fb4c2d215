"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --py-files pageweave.zip corpus_pipeline.py dataset/ out/

The dataset directory contains the `documents`, `labels` and `benchmark` tables. Each stage's output
is written as Parquet to the shared checkpoint directory and read back by the next stage.

Every stage processes texts of any length without truncation and returns an empty DataFrame for
empty input. Extra columns pass through unchanged, even if their names collide with an operator's.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pageweave.llm.decontamination import find_contamination
from pageweave.llm.jobs import write_shards
from pageweave.llm.mixing import build_mixed_documents
from pageweave.llm.near_duplicates import drop_near_duplicates
from pageweave.llm.queries import (
    NUM_SHARDS,
    build_standard_mix,
    fit_standard_toxicity_model,
)
from pageweave.llm.sharding import shard_in_order
from pageweave.llm.tables import (
    pack_rows,
    read_corpus_table,
    read_repartitioned,
    materialize_phase,
    unique_column_name,
)
from pageweave.llm.toxicity import score_toxicity
from pageweave.session import build_session
from pageweave.sources.files import staged
from pageweave.sources.scratch import scratch_scope


def _filter_and_unwrap_rows(packed_df: DataFrame, condition: Column) -> DataFrame:
    return packed_df.filter(condition).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a significant toxic passage anywhere in their full text.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. All columns pass
    through regardless of name, and empty input produces empty output.
    """
    scored_df = score_toxicity(
        pack_rows(docs, "text"), fit_standard_toxicity_model(docs, sf_dir)
    )
    return _filter_and_unwrap_rows(scored_df, col("predicted") == 0)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, comparing full texts.

    Null and empty texts form a single cluster, and duplicate rows are reduced to one. All columns
    pass through regardless of name, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of any length in which at least 5% of the text overlaps the benchmark.

    All other rows are kept unchanged, including null or empty texts and duplicate rows. All columns
    pass through regardless of name, and empty input produces empty output.
    """
    flagged_df = find_contamination(
        pack_rows(docs, "text"), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _filter_and_unwrap_rows(flagged_df, ~col("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to the data mix, in schedule order.

    Long texts stay intact, null and empty texts are never sampled, and a null source is treated as
    a separate source. All columns pass through regardless of name, and empty input produces empty
    output.
    """
    return build_mixed_documents(docs, build_standard_mix(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot`. Shards are evenly sized and preserve row order.

    Null texts, long texts and duplicate rows get no special handling. Input columns named `shard`
    or `slot` are prefixed with an underscore, and empty input produces empty output.
    """
    column_renames = {
        name: unique_column_name(docs, name) for name in ("shard", "slot")
    }
    return shard_in_order(docs.withColumnsRenamed(column_renames), NUM_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Extra columns pass through; empty input yields no rows."""
    docs = read_repartitioned(spark, sf_dir, "documents", "doc_id")
    previous_checkpoint = None
    for _, stage in STAGES:
        with scratch_scope(spark) as outer_scope:
            result_df = stage(spark, docs, sf_dir)
            with outer_scope():
                checkpoint = materialize_phase(result_df)
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("dataset", help="the folder of the input tables")
    parser.add_argument("output", help="the folder to create")
    args = parser.parse_args()
    spark = build_session()
    with staged(spark, args.output) as staging_dir:
        write_shards(run(spark, args.dataset), staging_dir)


if __name__ == "__main__":
    main()
