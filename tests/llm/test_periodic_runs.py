"""Test grammars against the Re-Pair definition and periodic runs against a brute-force scan."""

import hashlib
from collections import Counter, defaultdict
from fractions import Fraction
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pageweave.llm import periodic_runs
from pageweave.llm.grammar import re_pair
from pageweave.llm.periodic_runs import RunThresholds, find_runs, summarize_runs
from tests.llm.support import documents, random_text, collect_sorted, read_table_rows
from tests.support.compare import physical_plan

# Strings with nested repeats over a small alphabet.
NESTED_REPEATS = st.recursive(
    st.text("abc", max_size=4),
    lambda inner: st.lists(st.builds(mul, inner, st.integers(1, 4)), max_size=3).map(
        "".join
    ),
    max_leaves=8,
).filter(lambda text: len(text) < 400)


def brute_force_runs(words, thresholds=RunThresholds()):
    """Return (start, length, period) for each run, sorted by start and period."""
    period_by_span = {}
    for period in range(1, len(words) // thresholds.repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if (length := i + period - start) >= max(
                    thresholds.words, thresholds.repeats * period
                ):
                    period_by_span.setdefault((start, length), period)
                start = i + 1
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def remove_runs(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def brute_force_summary(words):
    """Return the expected `summarize_runs` row, without the ID, for words given as bytes."""
    runs = brute_force_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join("%d,%d,%d\n" % run for run in runs).encode()
    digests = (
        hashlib.sha256(b).hexdigest()
        for b in (serialized_runs, b" ".join(remove_runs(words, runs)))
    )
    return (
        len(runs),
        *([*top_run, 1000 * top_run[1] // top_run[2]] if top_run else [None] * 4),
        *digests,
    )


def assert_matches_brute_force(texts, thresholds):
    actual = periodic_runs._find_runs_in_batch(
        pa.array(map(" ".join, texts), pa.string()), thresholds
    ).to_pylist()
    for words, row in zip(texts, actual, strict=True):
        runs = brute_force_runs(words, thresholds)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert row["collapsed"] == " ".join(remove_runs(words, runs))


def pair_counts(symbols):
    """Count the non-overlapping occurrences of each adjacent symbol pair."""
    counts, ends = Counter(), {}
    for i, pair in enumerate(zip(symbols, symbols[1:])):
        if ends.get(pair) != i:
            counts[pair], ends[pair] = counts[pair] + 1, i + 1
    return counts


@settings(deadline=None)
@given(NESTED_REPEATS.filter(lambda text: len(text) > 1))
def test_grammar_derives_input_and_leaves_no_repeated_pairs(text):
    words = np.unique(list(text), return_inverse=True)[1]
    nodes = list(
        zip(*(field.tolist() for field in re_pair(words, np.array([len(words)]))))
    )
    occurrences = defaultdict(list)
    symbols = {(i, i + 1): char for i, char in enumerate(text)}
    for rule, start, split, end in nodes:
        occurrences[rule].append((start, split, end))
    repeated_rules = [
        rule for rule in sorted(occurrences) if len(occurrences[rule]) > 1
    ]
    assert max(map(len, occurrences.values())) == max(pair_counts(text).values())
    for rule in repeated_rules:
        assert (
            len(
                {
                    (symbols.pop((a, b)), symbols.pop((b, c)))
                    for a, b, c in occurrences[rule]
                }
            )
            == 1
        )
        symbols.update({(start, end): rule for start, _, end in occurrences[rule]})
    assert set(pair_counts([symbols[span] for span in sorted(symbols)]).values()) == {1}
    assert len(nodes) == len(text) - 1


@settings(deadline=None, max_examples=300)
@given(st.lists(NESTED_REPEATS, max_size=3), st.integers(1, 25), st.integers(2, 4))
def test_runs_match_brute_force(texts, min_words, min_repeats):
    assert_matches_brute_force(texts, RunThresholds(min_words, min_repeats))


def test_handles_run_dense_and_hash_adversarial_inputs():
    fibonacci = "a"
    thue_morse = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    for _ in range(14):
        fibonacci = fibonacci.replace("a", "aB").replace("b", "a").lower()
    for thresholds in (RunThresholds(), RunThresholds(2, 2)):
        assert_matches_brute_force(
            [fibonacci, thue_morse, ("a" * 30 + "b") * 9], thresholds
        )


def test_fingerprint_collisions_do_not_change_result(monkeypatch):
    seeds = []
    original_fingerprints = periodic_runs._Fingerprints

    def collide_on_first_seed(words, seed):
        seeds.append(seed)
        return original_fingerprints(words if seed else words * 0, seed)

    monkeypatch.setattr(periodic_runs, "_Fingerprints", collide_on_first_seed)
    assert_matches_brute_force(["cb" + "ab" * 20 + "bc"], RunThresholds())
    assert seeds == [0, 1]


def test_repeated_nonterminal_is_searched_once(monkeypatch):
    rule_counts = []
    original_seeds = periodic_runs._seeds

    def seeds_spy(words, nonterminals, *args):
        rule_counts.append(len(nonterminals.rules))
        return original_seeds(words, nonterminals, *args)

    monkeypatch.setattr(periodic_runs, "_seeds", seeds_spy)
    [row] = periodic_runs._find_runs_in_batch(
        pa.array([("la " * 40 + "end ") * 1000]), RunThresholds()
    ).to_pylist()
    assert (
        len(row["runs"]) == 1001
        and row["collapsed"] == "la end "
        and rule_counts[0] < 30
    )


def test_handles_edge_case_rows(spark):
    long_unit = random_text(50_000, 0)
    repetitive_text = "\tso\xa0 " + "no\n\nway " * 12 + "\x0bok "
    texts = [
        None,
        "",
        " \n",
        repetitive_text,
        repetitive_text,
        f"{long_unit} " * 4,
        "é " * 200_000,
    ]
    rows = [(i, text, "mine", 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, runs string, fields int"
    )
    result = find_runs(docs)
    actual = collect_sorted(result)
    assert [[tuple(run.values()) for run in row["runs"]] for row in actual] == [
        *[[]] * 3,
        *[[(1, 24, 2)]] * 2,
        [(0, 200_000, 50_000)],
        [(0, 200_000, 1)],
    ]
    collapsed = [
        "",
        "",
        " \n",
        *["\tso\xa0 no\n\nway \x0bok "] * 2,
        f"{long_unit} ",
        "é ",
    ]
    assert [(row["collapsed"], row["fields"]) for row in actual] == [
        (text, 7) for text in collapsed
    ]
    assert "Exchange" not in physical_plan(result)
    assert summarize_runs(find_runs(docs.limit(0))).count() == 0


def test_summaries_match_brute_force_on_dataset_and_tied_runs(spark, small_dir):
    texts = [doc["text"] for doc in read_table_rows(small_dir, "documents")]
    texts += [
        None,
        "x " + "a b " * 12 + "y " + "c d e " * 12,
        " p\t" * 24 + "q r " * 25,
    ]
    actual = collect_sorted(summarize_runs(find_runs(documents(spark, texts))))
    expected = [brute_force_summary((text or "").encode().split()) for text in texts]
    assert [tuple(row.values())[1:] for row in actual] == expected


def test_rejects_repeat_threshold_of_one(spark):
    with pytest.raises(ValueError):
        find_runs(documents(spark, ["a"]), RunThresholds(repeats=1))
