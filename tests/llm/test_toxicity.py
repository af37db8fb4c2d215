"""Test segment search against brute force, and the toxicity model against held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pageweave.llm.queries import toxicity_scores
from pageweave.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from tests.llm.support import (
    WORDS,
    documents,
    random_text,
    collect_sorted,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
TOXIC_TEXT = "Zorgling blixfaced grumpnik"


def brute_force_segments(scores, offset=0):
    """Return maximal segments by taking the shortest top-scoring one and recursing on each side."""
    spans = [(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    if not spans or max(scores) <= 0:
        return []
    i, j = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    best_segment = (offset + i, offset + j, sum(scores[i:j]))
    left_segments = brute_force_segments(scores[:i], offset)
    return [*left_segments, best_segment, *brute_force_segments(scores[j:], offset + j)]


@given(st.lists(st.integers(-5, 4), max_size=25))
def test_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == brute_force_segments(
        scores
    )


@pytest.fixture(scope="module")
def model(spark):
    def make_text(i):
        insults = TOXIC_TEXT.split() if i % 5 == 0 else [""] * 3
        return " ".join(
            f"{random_text(30, f'{i} {k}')} {word}" for k, word in enumerate(insults)
        )

    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (1, None),
        (None, 1),
        (5, 0),
        (300, 1),
    ]
    docs_df = documents(spark, [*map(make_text, range(300)), None])
    return fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_finds_toxic_passages_anywhere_in_long_text(spark, model):
    long_text = random_text(100_000, "long")
    texts = [
        long_text,
        f"{TOXIC_TEXT} {long_text} «{TOXIC_TEXT.upper()}»",
        f"{random_text(20, 1)} zorglings blixfaces",
    ]
    clean, toxic, inflected = collect_sorted(
        score_toxicity(documents(spark, texts), model)
    )
    assert (clean["predicted"], toxic["predicted"], inflected["predicted"]) == (0, 1, 1)
    word_ranges = [
        (passage["first_word"], passage["end_word"]) for passage in toxic["passages"]
    ]
    assert word_ranges == [(0, 3), (100_003, 100_006)]


def test_edge_case_rows_have_defined_scores(spark, model):
    rows = [
        (1, None, "x", 7),
        (2, "", "x", 7),
        (3, TOXIC_TEXT, None, 7),
        (3, TOXIC_TEXT, None, 7),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, score string, fields int"
    )
    scored_rows = collect_sorted(score_toxicity(docs_df, model))
    assert [(row["predicted"], row["fields"]) for row in scored_rows] == [
        (0, 7),
        (0, 7),
        (1, 7),
        (1, 7),
    ]
    assert (
        scored_rows[0]["score"] == scored_rows[1]["score"] == 0
        and 0.5 < scored_rows[2]["score"] <= 1
    )
    assert score_toxicity(docs_df.limit(0), model).count() == 0


def test_scores_match_reference_implementation(spark):
    # Each synthetic word has a unique stem and enough distinct contexts that all occurrences count.
    insults = ["zorg", "blix"]
    neutral_words = sorted({word[:3] for word in WORDS})[:40]
    rng = np.random.default_rng(0)

    def sample_words(n_words, insult_rate):
        is_insult = rng.random(n_words) < insult_rate
        return np.where(
            is_insult, rng.choice(insults, n_words), rng.choice(neutral_words, n_words)
        )

    train_texts = [sample_words(80, 0.25 if i % 2 else 0).tolist() for i in range(3000)]
    test_texts = [
        ["zorg"],
        ["zorg"] * 9,
        *(sample_words(n, 0.02).tolist() for n in (5, 30, 30, 60, 249, 251)),
    ]
    docs_df = documents(spark, map(" ".join, train_texts))
    labels_df = docs_df.select("doc_id", (col("doc_id") % 2).alias("toxic"))
    model = fit_toxicity(docs_df, labels_df)
    calibration_ids = {
        row.doc_id
        for row in labels_df.filter("toxic + pmod(xxhash64(doc_id), 4) = 0").collect()
    }

    word_counts = Counter(
        (word, i % 2)
        for i, text in enumerate(train_texts)
        if i not in calibration_ids
        for word in text
    )
    toxic_fraction = (
        sum(n for (_, toxic), n in word_counts.items() if toxic) / word_counts.total()
    )

    def log_odds(pooled_words):
        n_clean, n_toxic = (
            sum(word_counts[word, label] for word in pooled_words) for label in (0, 1)
        )
        return math.log(
            (n_toxic / toxic_fraction + 2) / (n_clean / (1 - toxic_fraction) + 2)
        )

    # All neutral words are pooled, each with its two stems. No calibration text has a segment.
    word_scores = dict.fromkeys(neutral_words, log_odds(neutral_words * 3))
    word_scores |= {word: log_odds([word]) for word in insults}
    background_rate = 1 / (80 * len(calibration_ids) + 1)
    expected = []
    for text in test_texts:
        position_scores = [
            word_scores[word] * (word != prev) - 0.02
            for word, prev in zip(text, [None, *text])
        ]
        segments = brute_force_segments(position_scores)
        normalized_scores = {
            round(s - math.log(background_rate * (len(text) - (b - a) + 1)), 6)
            for a, b, s in segments
        }
        expected.append(
            0.5 ** (math.exp(-sum(normalized_scores)) / 1e-7)
            if normalized_scores
            else 0
        )
    scored_rows = collect_sorted(
        score_toxicity(documents(spark, map(" ".join, test_texts)), model, 1e-7)
    )
    assert [row["score"] for row in scored_rows] == pytest.approx(expected)
    assert 0 < expected[1] < expected[0] < 1


def test_model_fitted_without_labels_scores_zero(spark):
    docs_df = documents(spark, [TOXIC_TEXT])
    empty_model = fit_toxicity(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_sorted(score_toxicity(docs_df, empty_model))[0]["score"] == 0


def test_predicts_held_out_labels(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    held_out_rows = collect_sorted(
        toxicity_scores(spark, large_dir).filter(col("held_out"))
    )
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in held_out_rows
        if row["doc_id"] in labels
    ]
    # About 1 in 16 texts labeled toxic has no abusive word, so no model can detect it.
    assert pairs.count((1, 1)) >= 12 * pairs.count((1, 0)) and pairs.count((1, 1)) > 50
    assert pairs.count((0, 1)) <= 0.01 * len(pairs)
