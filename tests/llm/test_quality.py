"""Test text metrics against plain Python, and the cascade's rule ordering and short-circuiting."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from pageweave.llm.quality import apply_cascade, order_rules, plan_cascade, text_metrics
from pageweave.llm.queries import REPORTED_METRICS, quality_verdicts
from tests.llm.support import documents, random_text, collect_sorted, read_table_rows
from tests.support.compare import physical_plan


def expected_measures(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_metrics_match_plain_python(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a", "\n", "\r\n", "\t", "\x0b", "\xa0", "😀", "#"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", " \n \n ", "a a a", "a a a a", "ab c d a bc d", "la " * 100_000]
    result_rows = collect_sorted(
        documents(spark, texts).withColumns(text_metrics(col("text")))
    )
    actual = [[row[name] for name in REPORTED_METRICS] for row in result_rows]
    assert actual == list(map(expected_measures, texts))


def test_each_rule_rejects_its_low_quality_text(spark):
    # Each text except the clean one is built to trigger the rule it is keyed by.
    clean_text = random_text(100, 1)
    cases = {
        None: clean_text,
        "too_short": None,
        "repeated_words": f"{clean_text} {clean_text}",
        "symbols": clean_text.replace(" ", "$$ "),
        "shouting": clean_text.upper(),
        "duplicate_lines": f"{clean_text}\nhome page\nx\nhome page\ny\nhome page",
        "few_letters": f"{clean_text} {' '.join(map(str, range(100, 140)))}",
        "odd_word_length": clean_text.replace(" ", "abcdefghijklmno "),
        "cut_off_lines": f"{clean_text}...",
        "placeholder": f"Lorem ipsum {clean_text}",
    }
    docs_df = documents(spark, cases.values()).withColumn("kept", lit("clash"))
    result_rows = collect_sorted(apply_cascade(docs_df.union(docs_df)))[::2]
    assert [(row["rejected_by"], row["kept"]) for row in result_rows] == [
        (r, r is None) for r in cases
    ]
    assert apply_cascade(docs_df.limit(0)).count() == 0


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"cheap": 1, "overlapping": 2, "dear": 10, "idle": 0.5}
    verdict_counts = {
        frozenset({"cheap", "overlapping"}): 40,
        frozenset({"dear"}): 30,
        frozenset(): 30,
    }
    assert order_rules(costs, verdict_counts) == [
        ("cheap", 1, 0.4),
        ("dear", 10, 0.5),
        ("idle", 0.5, 0),
        ("overlapping", 2, 0),
    ]


def test_sampling_orders_cheap_rule_before_expensive_rule(spark):
    docs_df = documents(spark, [random_text(5000, i) for i in range(100)])
    expensive_rule = text_metrics(col("text"))["n_repeat_words"] >= 0
    cheap, expensive = plan_cascade(
        docs_df, {"a_costly": expensive_rule, "cheap": col("doc_id") < 50}
    )
    assert (cheap.name, cheap.rejection, expensive.rejection) == ("cheap", 0.5, 1)


def test_cascade_short_circuits_on_rejected_rows(spark):
    rules = {"zero": col("doc_id") == 0, "divides": 1 / col("doc_id") > 5}
    docs_df = documents(spark, ["a", "b"])
    verdicts = collect_sorted(apply_cascade(docs_df, rules, ["zero", "divides"]))
    assert [row["kept"] for row in verdicts] == [False, True]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        apply_cascade(docs_df, rules, ["divides", "zero"]).collect()


def test_report_keeps_high_quality_and_rejects_low_quality_documents(spark, medium_dir):
    result_df = quality_verdicts(spark, medium_dir)
    assert not any(
        keyword in physical_plan(result_df) for keyword in ("Python", "Arrow", "RDD")
    )
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_dir, "documents")
    }
    verdict_counts = Counter()
    for row in collect_sorted(result_df):
        n_words, *_, n_repeated = expected = expected_measures(texts[row["doc_id"]])
        assert [row[name] for name in REPORTED_METRICS] == expected
        assert row["base_failed"] == (n_words < 50 or 2 * n_repeated > n_words)
        verdict_counts[
            quality_labels.get(row["doc_id"]), row["base_failed"], row["kept"]
        ] += 1
    assert not any(failed and kept for _, failed, kept in verdict_counts)
    assert verdict_counts[1, False, False] <= 0.02 * verdict_counts[1, False, True]
    assert verdict_counts[0, False, True] <= 0.2 * verdict_counts[0, False, False]
