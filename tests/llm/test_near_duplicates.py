"""Test near-duplicate clustering against all-pairs weighted Jaccard similarity."""

import math
import random
import re
from collections import Counter
from itertools import combinations
from statistics import median_low

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from pageweave.llm import near_duplicates
from pageweave.llm.arrays import mix64
from pageweave.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from pageweave.llm.queries import duplicate_classes
from pageweave.llm.tables import deduplicate_texts
from pageweave.llm.weighted_sets import WeightedSampler
from tests.llm.support import (
    WORDS,
    documents,
    random_text,
    collect_sorted,
    read_table_rows,
)
from tests.support.compare import assert_rows


def shingle_counts(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4) if words else 0)
    )


def expected_clusters(texts, count_families_once):
    """Return the smallest index in each text's connected component."""
    counts = {text: shingle_counts(text) for text in texts}
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    adjusted_freq = Counter()
    for shingles in filter(None, counts.values()):
        is_candidate = (
            5 * sum(n for s, n in shingles.items() if doc_freq[s] > 1)
            >= 4 * shingles.total()
        )
        family_size = (
            median_low(doc_freq[s] for s in shingles)
            if count_families_once and is_candidate
            else 1
        )
        adjusted_freq.update(dict.fromkeys(shingles, 1 / family_size))
    idf = {
        s: 1 + math.log((1 + len(counts)) / (1 + max(1, n)))
        for s, n in adjusted_freq.items()
    }
    weights = {
        text: {s: n * idf[s] for s, n in shingles.items()}
        for text, shingles in counts.items()
    }
    totals = {text: sum(vector.values()) for text, vector in weights.items()}
    cluster_ids = {text: texts.index(text) for text in counts}
    for a, b in combinations(counts, 2):
        intersection = sum(
            min(weights[a][s], weights[b][s]) for s in counts[a].keys() & counts[b]
        )
        if (
            intersection
            and intersection / (totals[a] + totals[b] - intersection) >= 0.8
        ):
            merged_ids = {cluster_ids[a], cluster_ids[b]}
            cluster_ids = {
                text: min(merged_ids) if i in merged_ids else i
                for text, i in cluster_ids.items()
            }
    return [cluster_ids[text] for text in texts]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


@pytest.mark.parametrize("size", [3, 700])
def test_sample_collision_rate_approximates_weighted_jaccard(size):
    elements = mix64(np.arange(1, size + 1, dtype=np.uint64))
    sampler = WeightedSampler(4000)
    left, right = np.random.default_rng(size).uniform(0.5, 30, (2, size))
    collision_rate = np.mean(
        sampler.samples(elements, left) == sampler.samples(elements, right)
    )
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert collision_rate == pytest.approx(similarity, abs=0.03)


def test_idf_downweights_boilerplate_without_upweighting_edits(spark):
    variants = [f"notice {random_text(20, 0)} edit{i}" for i in range(10)]
    unrelated_texts = [f"notice of{i} other{i} text{i}" for i in range(989)]
    texts = deduplicate_texts(
        documents(spark, variants + unrelated_texts), count("*").alias("copies")
    )
    vectors = near_duplicates._build_vectors(
        texts, SimilarityConfig(shingle_words=1), 4000
    ).rows.collect()
    common_idf = 1 + math.log(1000 / 991)
    rare_idf = 1 + math.log(500)
    assert [vector.total for vector in vectors] == pytest.approx(
        [common_idf + 21 * rare_idf] * 10
    )
    for vector in vectors:
        assert sorted(np.frombuffer(vector.weights)) == pytest.approx(
            [common_idf, *[rare_idf] * 20]
        )


@pytest.mark.parametrize("once", [True, False])
def test_clusters_match_brute_force_across_blocks_and_tiles(
    spark, small_dir, no_broadcast, once
):
    rng = random.Random(0)
    texts = [doc["text"] for doc in read_table_rows(small_dir, "documents")]
    # Edit earlier variants repeatedly so that many pairs fall just above or below the threshold.
    for seed in range(4):
        variants = [random_text(200, seed)]
        for _ in range(40):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(1, 5), rng)
            )
        texts += variants
    texts += ["la la " * 50, "la la " * 55, "la la " * 200]
    docs = documents(spark, texts)
    config = SimilarityConfig(families_once=once)
    result = cluster_near_duplicates(
        docs, config, block_bytes=50_000, tile_shingles=3000
    )
    actual = collect_sorted(result)
    expected = expected_clusters(texts, once)
    assert [row["class_id"] for row in actual] == expected
    assert [row["class_size"] for row in actual] == [
        expected.count(cluster_id) for cluster_id in expected
    ]
    assert 4 < len(set(expected[-163:])) < 100


def test_recall_on_injected_near_duplicates(spark, medium_dir, tmp_path):
    def jaccard(a, b):
        a, b = shingle_counts(a), shingle_counts(b)
        return (a & b).total() / (a | b).total()

    rng, texts = random.Random(0), [
        doc["text"] for doc in read_table_rows(medium_dir, "documents")
    ]
    pairs = []
    for i, text in enumerate(texts[:400]):
        if (n_words := len(text.split())) >= 100:
            pairs.append((i, len(texts)))
            texts.append(
                apply_random_edits(text, round(n_words * rng.uniform(0.006, 0.05)), rng)
            )
    non_duplicate_ids = range(len(texts), len(texts) + 50)
    texts += [
        f"{random_text(150, i)} {random_text(50, 'shared')}" for i in non_duplicate_ids
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")

    def recall(result, expected_pairs):
        clusters = collect_sorted(result)
        assert {clusters[i]["class_size"] for i in non_duplicate_ids} == {1}
        return np.mean(
            [
                clusters[a]["class_id"] == clusters[b]["class_id"]
                for a, b in expected_pairs
            ]
        )

    similar_pairs = [(a, b) for a, b in pairs if jaccard(texts[a], texts[b]) >= 0.8]
    assert (
        len(similar_pairs) > 100
        and recall(duplicate_classes(spark, str(tmp_path)), similar_pairs) >= 0.95
    )
    # A lower threshold also finds near-duplicates with up to 5% of their words changed.
    low_threshold_result = cluster_near_duplicates(
        spark.createDataFrame(table), SimilarityConfig().at(0.5)
    )
    assert (
        recall(low_threshold_result, pairs) >= 0.99
        and SimilarityConfig().at(0.8) == SimilarityConfig()
    )


def fill_template(template, positions, suffix):
    """Append `suffix` to the template words at `positions`, making them unique to this text."""
    return " ".join(
        f"{w}{suffix}" if i in positions else w for i, w in enumerate(template.split())
    )


def test_finds_cluster_spanning_a_third_of_the_corpus(spark):
    variants = [
        fill_template(random_text(150, "original"), {40, 100}, i) for i in range(300)
    ]
    unrelated_texts = [random_text(20, i) for i in range(600)]
    actual = collect_sorted(
        cluster_near_duplicates(documents(spark, variants + unrelated_texts))
    )
    assert [row["class_id"] for row in actual] == [0] * 300 + list(range(300, 900))


def test_skips_pairwise_comparison_for_templated_documents(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a pair was compared")

    monkeypatch.setattr(near_duplicates, "weighted_jaccard", fail_if_called)
    # Every pair shares 126 of its 166 distinct shingles and so collides in several LSH bands.
    templated_texts = [
        fill_template(random_text(150, "form"), {30, 60, 90, 120}, i)
        for i in range(300)
    ]
    actual = collect_sorted(cluster_near_duplicates(documents(spark, templated_texts)))
    assert [row["class_id"] for row in actual] == list(range(300))


def test_handles_edge_case_rows(spark):
    long_text = random_text(100_000, 0)
    data = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Two words"),
        (5, "two, WORDS!"),
        (6, "two others"),
    ]
    data += [
        (7, long_text),
        (8, f"{long_text} more"),
        (9, "twice"),
        (9, "twice"),
        (None, "no id"),
        (None, "?!"),
    ]
    docs = spark.createDataFrame(
        [(*row, 0) for row in data], "doc_id long, text string, digest int"
    )
    clusters = [
        (1, 2),
        (1, 2),
        (3, 2),
        (4, 2),
        (4, 2),
        (6, 1),
        (7, 2),
        (7, 2),
        (9, 2),
        (9, 2),
    ]
    expected = zip(data, [*clusters, (None, 1), (3, 2)])
    assert_rows(
        cluster_near_duplicates(docs), [(row[0], *cluster) for row, cluster in expected]
    )
    assert_rows(
        drop_near_duplicates(docs), [(*data[i], 0) for i in (0, 2, 3, 5, 6, 8, 10)]
    )
    assert cluster_near_duplicates(docs.limit(0)).count() == 0
