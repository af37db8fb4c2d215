"""Test repeated-substring removal against a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from pageweave.llm.queries import repeated_passages
from pageweave.llm.repeats import remove_repeats
from tests.llm.support import documents, random_text, collect_sorted, read_table_rows


def expected_cuts(texts, length):
    """Yield the removed byte ranges and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        d[i : i + length] for d in encoded for i in range(len(d) - length + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def expected_passage_words(texts, length):
    """Yield the number of words in each text covered by a repeated n-gram of `length` words."""
    tokenized = [
        re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    ngrams_per_text = [
        list(zip(*(words[i:] for i in range(length)))) for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    for ngrams in ngrams_per_text:
        yield len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for n in range(length)
            }
        )


def assert_cuts(docs_df, texts, length, **options):
    result_rows = collect_sorted(remove_repeats(docs_df, length, **options))
    actual = [
        ([(span["start"], span["end"]) for span in row["spans"]], row["kept"])
        for row in result_rows
    ]
    assert actual == list(expected_cuts(texts, length))


def test_handles_boundaries_and_edge_case_rows(spark):
    passage = random_text(200, "passage")
    other = random_text(200, "other")
    texts = [
        None,
        "",
        "short",
        "short",
        "x" * 400,
        "y" * 401,
        "ab" * 40_000,
        "z" * 400,
        "z" * 400,
    ]
    texts += [
        f"1{passage[:400]}2",
        f"3{passage[:400]}4",
        f"1{other[:399]}2",
        f"3{other[:399]}4",
    ]
    texts += [
        other[500:800],
        other[800:1100],
        other[500:1100],
        f"{passage[600:]}|{passage[600:]}",
    ]
    texts += [
        f"é{random_text(70, 1)}é",
        f"ĩ{random_text(70, 1)}è",
        random_text(20_000, 2) + random_text(70, 1),
    ]
    docs_df = documents(spark, texts).withColumns(
        {name: lit(0) for name in ("spans", "digest")}
    )
    assert_cuts(docs_df, texts, 400)


def test_splits_skewed_bucket_shared_by_many_distinct_texts(spark, no_broadcast):
    rng = random.Random(0)
    make_noise = lambda: "".join(rng.choices("ab", k=rng.randint(0, 30)))
    texts = [f"{make_noise()} all rights reserved {make_noise()}" for _ in range(300)]
    assert_cuts(documents(spark, texts), texts, 30, group_bytes=2000)


@pytest.mark.parametrize("texts", [[], ["nothing repeats"]])
def test_removes_nothing_without_repeats(spark, texts):
    assert_cuts(documents(spark, texts), texts, 400)


def test_report_matches_brute_force(spark, small_dir):
    docs = sorted(
        read_table_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    texts = [doc["text"] for doc in docs]
    expected = []
    reference_results = zip(
        docs, expected_cuts(texts, 400), expected_passage_words(texts, 51)
    )
    for doc, (spans, kept_bytes), n_words in reference_results:
        size = len(doc["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        text = kept_bytes.decode(errors="replace")
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                digest,
                n_words,
                text,
            )
        )
    assert [
        tuple(row.values())
        for row in collect_sorted(repeated_passages(spark, small_dir))
    ] == expected


def test_passage_of_many_short_words_is_reported_but_not_removed(spark):
    long_passage = " ".join(f"a{i}" for i in range(51))
    short_passage = " ".join(f"b{i}" for i in range(50))
    texts = [
        f"x y {long_passage} z",
        f"{long_passage.upper()}!",
        f"x {short_passage} y",
        f"y {short_passage} x",
        None,
        "",
    ]
    docs_df = documents(spark, texts).withColumn("passages", lit("mine"))
    result_rows = collect_sorted(remove_repeats(docs_df, words=51))
    word_ranges = [
        [(passage["start"], passage["end"]) for passage in row["passages"]]
        for row in result_rows
    ]
    assert word_ranges == [[(2, 53)], [(0, 51)], [], [], [], []]
    assert not any(row["spans"] for row in result_rows)
