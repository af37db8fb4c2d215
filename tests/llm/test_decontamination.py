"""Tests that compare contamination hits with a brute-force n-gram search."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from pageweave.llm.decontamination import find_contamination, remove_spans
from pageweave.llm.queries import benchmark_contamination
from tests.llm.support import documents, random_text, collect_sorted, read_table_rows

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def expected_hits(text, items, window):
    """Return the word count, the matched word positions and the ids of the matching items."""
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in items:
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(words) if size else 0):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}])
def test_spans_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(0)

    def make_text(max_words):
        return "".join(
            rng.choices(
                ["a ", "A,", "b_", "É ", "é\n", "c "], k=rng.randint(3, max_words)
            )
        )

    items = [(i, make_text(12)) for i in range(14)] + [
        (20, None),
        (21, "?"),
        (None, "c c"),
        (3, "zz a"),
    ]
    items.append((100, items[0][1]))
    texts = [make_text(60) for _ in range(60)] + [None, "", "c", "c", "c " * 2000]
    docs = documents(spark, texts).withColumn("spans", lit("clash"))
    result = find_contamination(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), window=4, **sizes
    )
    tokenized_items = [(item_id, split_words(item)) for item_id, item in items]
    for row in collect_sorted(result):
        spans = [(span["first_word"], span["end_word"]) for span in row["spans"]]
        hit_positions = [position for span in spans for position in range(*span)]
        assert (row["n_words"], hit_positions, row["item_ids"]) == expected_hits(
            row["text"], tokenized_items, 4
        )
        assert row["n_hit"] == len(hit_positions) and all(
            a[1] < b[0] for a, b in zip(spans, spans[1:])
        )


def test_flags_five_percent_overlap_and_removes_spans(spark):
    benchmark = spark.createDataFrame([(1, "Secret question")], ITEMS_SCHEMA)
    texts = [f"é: SECRET, question! {random_text(n, 0)}" for n in (37, 38)] + [None]
    result = find_contamination(documents(spark, texts), benchmark)
    cleaned = collect_sorted(
        result.withColumn("text", remove_spans(col("text"), col("spans")))
    )
    assert [row["contaminated"] for row in cleaned] == [True, False, False]
    assert (cleaned[0]["text"], cleaned[2]["text"]) == (
        f"é: ! {random_text(37, 0)}",
        None,
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, ["a b"])
    benchmark = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert collect_sorted(find_contamination(docs, benchmark.limit(0)))[0]["n_hit"] == 0
    assert find_contamination(docs.limit(0), benchmark).count() == 0


def test_report_matches_brute_force(spark, small_dir):
    items = [
        (item["item_id"], split_words(item["text"]))
        for item in read_table_rows(small_dir, "benchmark")
    ]
    expected = []
    for doc in read_table_rows(small_dir, "documents"):
        n_words, hit_positions, item_ids = expected_hits(doc["text"], items, 13)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        expected.append(
            (
                doc["doc_id"],
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                is_contaminated,
            )
        )
    actual = [
        tuple(row.values())
        for row in collect_sorted(benchmark_contamination(spark, small_dir))
    ]
    assert actual == sorted(expected) and any(row[2] for row in actual)
