"""Quality filters, applied as a cascade ordered by rejection rate per unit of cost.

Metrics, rules and rule timing all use built-in expressions. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    get,
    java_method,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pageweave.llm.tables import WORD_PATTERN, let, word_count
from pageweave.sources.scratch import write_scratch

SAMPLE_ROWS = 2000
REPEAT_WINDOW = 3


class RuleEstimate(NamedTuple):
    """A rule's cost in nanoseconds per document and rejection rate on documents that reach it."""

    name: str
    cost: float
    rejection: float


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(text: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting the hashes keeps this O(n log n)."""

    def build_sorted_ngrams(words: Column) -> Column:
        def hash_ngram(start: Column) -> Column:
            ngram_hash = xxhash64(
                *[get(words, start + i) for i in range(REPEAT_WINDOW)]
            )
            return struct(ngram_hash.alias("hash"), start.alias("start"))

        last = size(words) - REPEAT_WINDOW
        return when(
            last >= 0, sort_array(transform(sequence(lit(0), last), hash_ngram))
        )

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash = get(ngrams, i - 1)["hash"]
            next_hash = get(ngrams, i + 1)["hash"]
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), width)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return coalesce(
        let(let(let(words, build_sorted_ngrams), find_repeat_starts), count_covered),
        lit(0),
    )


def text_metrics(text: Column) -> dict[str, Column]:
    """Return quality metrics for a text, splitting words on ASCII whitespace. All are 0 for null.

    - `n_words` and `word_chars`: the number of words and of code points in them;
    - `n_symbols`: occurrences of the characters `#*$%&|<>`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier one, out of `n_lines` non-blank lines;
    - `n_repeat_words`: words covered by a trigram that occurs more than once;
    - `n_shouted_words`: words that start with two uppercase letters and have no lowercase ones;
    - `n_letterless_words`, `n_ellipses` (at line ends) and `n_placeholders` (lorem ipsum).
    """
    text = coalesce(text, lit(""))
    metrics = {
        "n_words": word_count(text),
        "word_chars": F.length(regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
        "n_symbols": _count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(text),
        "n_lines": _count_matches(text, r"\S[^\n]*"),
        "n_shouted_words": _count_matches(text, r"(?<!\S)\p{Lu}{2}[^\s\p{Ll}]*+(?!\S)"),
        "n_letterless_words": _count_matches(text, r"(?<!\S)[^\s\p{L}]++(?!\S)"),
        "n_ellipses": _count_matches(text, r"(?m)(?:\.\.\.|…)$"),
        "n_placeholders": _count_matches(text, "(?i)lorem ipsum"),
    }
    return {name: metric.cast("bigint") for name, metric in metrics.items()}


def standard_rules(metrics: Mapping[str, Column]) -> dict[str, Column]:
    """Return rejection predicates keyed by rule name, mostly based on Rae et al. (2021).

    `metrics` holds the expressions from `text_metrics`, or equivalent precomputed columns.
    """
    n_words = metrics["n_words"]
    n_lines = metrics["n_lines"]
    mean_word_length = try_divide(metrics["word_chars"], n_words)
    return {
        "too_short": n_words < 50,
        "repeated_words": 2 * metrics["n_repeat_words"] > n_words,
        "odd_word_length": let(mean_word_length, lambda length: ~length.between(2, 15)),
        "symbols": _exceeds_percent(metrics["n_symbols"], 10, n_words),
        "duplicate_lines": _exceeds_percent(metrics["n_dup_lines"], 30, n_lines),
        "shouting": _exceeds_percent(metrics["n_shouted_words"], 50, n_words),
        "few_letters": _exceeds_percent(metrics["n_letterless_words"], 20, n_words),
        "cut_off_lines": _exceeds_percent(metrics["n_ellipses"], 30, n_lines),
        "placeholder": metrics["n_placeholders"] > 0,
    }


def _exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    """Check whether `count` exceeds `percent` of `total`, short-circuiting if `count` is zero."""
    return let(count, lambda count: (count > 0) & (100 * count > percent * total))


def order_rules(
    costs: Mapping[str, float], rejection_counts: Mapping[frozenset[str], int]
) -> list[RuleEstimate]:
    """Order rules greedily by their rejection rate on the remaining documents per unit of cost.

    `rejection_counts` maps each set of failed rules to its document count, so a rule gets no credit
    for documents that an earlier rule rejected. Ties are broken by lower cost, then by name.
    """
    ordered, remaining = [], set(costs)
    while remaining:
        n_docs = max(1, sum(rejection_counts.values()))
        estimates = [
            RuleEstimate(
                name,
                costs[name],
                sum(n for failed, n in rejection_counts.items() if name in failed)
                / n_docs,
            )
            for name in remaining
        ]
        best = min(
            estimates,
            key=lambda rule: (-rule.rejection / rule.cost, rule.cost, rule.name),
        )
        ordered.append(best)
        remaining.remove(best.name)
        rejection_counts = {
            failed: n
            for failed, n in rejection_counts.items()
            if best.name not in failed
        }
    return ordered


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Profile every rule on about `sample_rows` documents and return them in evaluation order.

    The sample only affects the cascade's performance, never which documents it keeps.
    """
    modulus = max(1, math.ceil(docs.count() / sample_rows))
    sample = write_scratch(docs.filter(pmod(xxhash64("doc_id"), modulus) == 0))
    clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    def profile_rule(rule: Column) -> Column:
        return let(
            clock, lambda t: struct(rule.alias("rejects"), (clock - t).alias("nanos"))
        )

    trials_df = sample.rows.select(
        array(*map(profile_rule, rules.values())).alias("trials")
    )
    total_nanos = array(*[F.sum(col("trials")[i]["nanos"]) for i in range(len(rules))])
    outcomes = (
        trials_df.groupBy("trials.rejects").agg(F.count("*"), total_nanos).collect()
    )
    sample.discard()
    costs = {
        name: max(1, sum(elapsed[i] for _, _, elapsed in outcomes))
        / max(1, sample.count)
        for i, name in enumerate(rules)
    }
    rejection_counts: dict[frozenset[str], int] = {}
    for reject_flags, count, _ in outcomes:
        failed = frozenset(
            name for name, rejected in zip(rules, reject_flags) if rejected
        )
        rejection_counts[failed] = rejection_counts.get(failed, 0) + count
    return order_rules(costs, rejection_counts)


def apply_cascade(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Add `rejected_by`, the first rule that rejects the row, and `kept`, true if none does.

    Evaluation short-circuits at the first rejection. `rules` defaults to the standard rules on
    `text`, and `order` to the result of `plan_cascade`. That order depends on timings, so pass one
    explicitly if `rejected_by` must be reproducible; `kept` is always deterministic.

    Both columns overwrite input columns of the same name; other columns and duplicate rows pass
    through. A rule that evaluates to null does not reject. Null and empty texts are rejected as too
    short, long texts are not truncated, and empty input produces empty output.
    """
    rules = rules or standard_rules(text_metrics(col("text")))
    order = order or [rule.name for rule in plan_cascade(docs, rules)]
    if sorted(order) != sorted(rules):
        raise ValueError("the order must name every rule once")
    rejected_by = coalesce(*[when(rules[name], name) for name in order])
    return docs.withColumn("rejected_by", rejected_by).withColumn(
        "kept", col("rejected_by").isNull()
    )
