"""Store token ids as Parquet list columns, laid out for selective reads.

A folder holds one token stream: documents in ascending `doc_id` order, each terminated by an end id.

| Path | Contents |
|---|---|
| `part-*.parquet` | one row per document: `part`, `doc_id`, `start`, `end`, `ids`, `metadata` |
| `_index/` | one row per file: its `part`, its `doc_id` range and its `base` offset in the stream |
| `_manifest.json` | the tokenizer digest, the end id, the layout and the totals |

A row's `start` and `end` are offsets within its own file. Texts are therefore shuffled once and
tokenized once, and token ids are never shuffled or rewritten. Reads are pruned at three levels:
files by the index, row groups by column statistics, and pages by the page indexes. A read that
does not select `ids` skips that column entirely.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from pageweave.functions.names import quoted
from pageweave.llm.arrays import lengths_to_offsets
from pageweave.llm.encoding import CachingEncoder
from pageweave.llm.tables import shuffle_cleanup, text_or_empty
from pageweave.llm.words import iter_slices
from pageweave.operators.joins import side_join
from pageweave.operators.ordering import running_total
from pageweave.sources.files import HadoopPath, staged, write_and_read
from pageweave.sources.scratch import materialize, scratch_scope

INDEX, MANIFEST = "_index", "_manifest.json"
ENCODINGS = ("dictionary", "delta")
# Larger slices have a lower proportion of distinct words to encode.
_SLICE_BYTES = 4 * 2**20
_ENCODED_SCHEMA = "start long, end long, ids array<int>"


class TokenFileLayout(NamedTuple):
    """Parquet layout settings for token files.

    With the "dictionary" `encoding`, each id uses as many bits as its row group's vocabulary needs.
    "delta" stores differences, so reading a few documents does not require loading a dictionary;
    Parquet also falls back to it when a dictionary does not shrink a row group's first page. A
    page, the smallest readable unit, ends when it reaches `page_bytes` or `page_documents`.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 2**18
    page_documents: int = 256
    compression: str = "zstd"

    def writer_options(self, vocab_size: int) -> dict[str, object]:
        """Return the Parquet writer options for a vocabulary of `vocab_size` ids."""
        if self.encoding not in ENCODINGS or min(self[1:4]) < 1:
            raise ValueError(
                f"the encoding must be one of {ENCODINGS}, and all sizes positive"
            )
        return {
            "compression": self.compression,
            "maxRecordsPerFile": 0,
            # The v2 writer delta-encodes all integers that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": max(2**20, 4 * vocab_size),
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # Check the size after every row: document lengths vary too much for periodic checks.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 1,
        }


def _range_partition_docs(
    docs: DataFrame, metadata: Sequence[str], n_files: int | None
) -> DataFrame:
    """Range-partition and sort documents, one `part` per file. Duplicate rows may span partitions."""
    metadata_cols = (
        [struct(*map(quoted, metadata)).alias("metadata")] if metadata else []
    )
    selected_df = docs.select("doc_id", *metadata_cols, text_or_empty().alias("text"))
    keyed_df = selected_df.withColumns(
        {"content": xxhash64("text"), "origin": spark_partition_id()}
    )
    num_partitions_args = [] if n_files is None else [n_files]
    partitioned_df = keyed_df.repartitionByRange(
        *num_partitions_args, "doc_id", "content", "origin"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "content")
    return sorted_df.select(spark_partition_id().alias("part"), *selected_df.columns)


def _tokenize_docs(sorted_df: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Replace `text` with its token `ids` and their `start` and `end` offsets in the partition."""
    broadcast_state = sorted_df.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        tokens_written = 0
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
            ):
                ids, token_counts = encoder.encode(chunk["text"])
                terminated_ids = np.insert(ids, np.cumsum(token_counts), end_id)
                offsets = lengths_to_offsets(token_counts + 1)
                yield (
                    chunk.drop_columns("text")
                    .append_column("start", pa.array(tokens_written + offsets[:-1]))
                    .append_column("end", pa.array(tokens_written + offsets[1:]))
                    .append_column(
                        "ids", pa.ListArray.from_arrays(offsets, terminated_ids)
                    )
                )
                tokens_written += offsets[-1]
        pa.default_memory_pool().release_unused()

    schema = StructType(
        [*sorted_df.drop("text").schema, *StructType.fromDDL(_ENCODED_SCHEMA)]
    )
    return sorted_df.mapInArrow(encode_batches, schema)


def _build_index(tokenized_df: DataFrame) -> DataFrame:
    file_stats_df = tokenized_df.groupBy(
        "part", col("_metadata.file_name").alias("file")
    ).agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.max("end").alias("n_tokens"),
    )
    cumulative_df = running_total(materialize(file_stats_df), col("n_tokens"), ["part"])
    return cumulative_df.withColumn("base", col("total") - col("n_tokens")).drop(
        "total"
    )


class TokenFiles:
    """Reader for a folder written by `write_token_files`. `manifest` holds its settings and totals."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.manifest = json.loads(
            HadoopPath(spark, f"{folder}/{MANIFEST}").read_text()
        )
        self.index = spark.read.parquet(f"{folder}/{INDEX}")
        self._reader = spark.read.schema(StructType.fromJson(self.manifest["schema"]))
        self._folder = folder

    def documents(self, first: object = None, last: object = None) -> DataFrame:
        """Return the documents with `doc_id` from `first` to `last` inclusive (all by default).

        Each row has its global `start` offset in the stream, `n_tokens`, `ids` and any `metadata`.
        """

        def overlaps_range(min_col: str, max_col: str) -> Column:
            meets_lower_bound = lit(first is None or col(max_col) >= first)
            return meets_lower_bound & lit(last is None or col(min_col) <= last)

        files_df = self.index.filter(overlaps_range("first_doc_id", "last_doc_id"))
        paths = [self._folder] if first is last is None else self._paths(files_df)
        return self._placed(
            self._reader.parquet(*paths).filter(overlaps_range("doc_id", "doc_id")),
            files_df,
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the documents that overlap the token range [`start`, `end`), trimmed to that range."""
        file_end = col("base") + col("n_tokens")
        files_df = self.index.filter(
            greatest("base", lit(start)) < least(file_end, lit(end))
        )
        # Only the first and last files are read partially, using predicates that can be pushed down.
        bounds_df = files_df.agg(
            F.min("part"), F.min("base"), F.max("part"), F.max("base")
        )
        first_part, first_base, last_part, last_base = bounds_df.fillna(0).first()
        meets_lower_bound = (col("part") > first_part) | (
            col("end") > start - first_base
        )
        meets_upper_bound = (col("part") < last_part) | (col("start") < end - last_base)
        tokenized_df = self._reader.parquet(*self._paths(files_df)).filter(
            meets_lower_bound & meets_upper_bound
        )
        slice_start = greatest("start", lit(start))
        slice_length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        ids = F.slice(
            "ids",
            (slice_start - col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return self._placed(tokenized_df, files_df).withColumns(
            dict(start=slice_start, n_tokens=slice_length, ids=ids)
        )

    def _paths(self, files_df: DataFrame) -> list[str]:
        return [
            f"{self._folder}/{name}" for (name,) in files_df.select("file").collect()
        ]

    @staticmethod
    def _placed(tokenized_df: DataFrame, files_df: DataFrame) -> DataFrame:
        return side_join(
            tokenized_df, files_df.select("part", "base"), ["part"]
        ).select(
            "doc_id",
            (col("base") + col("start")).alias("start"),
            (col("end") - col("start")).alias("n_tokens"),
            *[name for name in ("ids", "metadata") if name in tokenized_df.columns],
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    metadata: Sequence[str] = (),
    layout: TokenFileLayout = TokenFileLayout(),
    n_files: int | None = None,
) -> TokenFiles:
    """Tokenize each `text` in full, append `end_id` and write the ids in ascending `doc_id` order.

    `tokenizer_file` is a JSON file for the `tokenizers` library, at most 16 MiB, on any file system
    that Spark can access. No special tokens are added, but one that appears literally in a text is
    mapped to its id. If `n_files` is omitted, the session's shuffle settings determine the file
    count. Output is staged, so the folder appears only once it is complete.

    A null or empty text produces only the end id, and a long text is never split across rows. Null
    `doc_id` values sort first, ties are broken by a hash of the text, and duplicate rows are all
    written. The columns named in `metadata` are stored in one struct to avoid name collisions;
    other columns are ignored. An empty input produces an empty stream.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("the end id must be a non-negative 32-bit integer")
    spark = docs.sparkSession
    tokenizer_json = HadoopPath(spark, tokenizer_file).read_text()
    options = layout.writer_options(
        Tokenizer.from_str(tokenizer_json).get_vocab_size() + 1
    )
    tokenized_df = _tokenize_docs(
        _range_partition_docs(docs, metadata, n_files), tokenizer_json, end_id
    )
    with staged(spark, folder) as staging_dir, scratch_scope(spark):
        with shuffle_cleanup(spark):
            tokenized_df.write.options(**options).parquet(staging_dir)
        written_df = spark.read.schema(tokenized_df.schema).parquet(staging_dir)
        index_df = write_and_read(_build_index(written_df), f"{staging_dir}/{INDEX}")
        n_documents, n_tokens = index_df.agg(
            F.sum("n_documents"), F.sum("n_tokens")
        ).first()
        manifest = {
            "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
            "end_id": end_id,
            "n_documents": n_documents or 0,
            "n_tokens": n_tokens or 0,
            "layout": layout._asdict(),
            "schema": tokenized_df.schema.jsonValue(),
        }
        HadoopPath(spark, f"{staging_dir}/{MANIFEST}").write_text(
            json.dumps(manifest, indent=1)
        )
    return TokenFiles(spark, folder)
