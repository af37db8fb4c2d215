"""Detect toxic passages as maximal-scoring segments of token log-odds.

A passage is scored by how rarely an equally strong segment occurs in clean text of the same length
as the document. A short toxic passage is therefore not diluted by a long document, and document
length alone does not raise the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    arrow_udf,
    bit_count,
    bit_or,
    broadcast,
    col,
    exp,
    least,
    lit,
    log,
    pmod,
    transform,
    when,
    xxhash64,
)

from pageweave.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
    runs,
    to_struct_array,
)
from pageweave.llm.tables import materialize_phase, with_struct_fields
from pageweave.llm.words import Words, map_slices, normalize_texts, iter_slices

MAX_EXAMPLES = 50_000
SIGNIFICANCE = 0.001
# Maximum E-value of a passage: the expected number of equally strong segments in clean text of the
# same length.
PASSAGE_EXPECTATION = 0.1
# Per-term pseudocount of the Dirichlet priors, split between the classes in proportion to size.
PRIOR_COUNT = 2.0
# Per-word score penalty, so that a passage ends where the toxic content does.
WORD_COST = 0.02
# Stem lengths in bytes. Rare words back off to these prefixes, which inflected forms share.
STEM_BYTES = (4, 5)
# Terms with weaker log-odds indicate a topic or language rather than toxicity.
MIN_LOG_ODDS = 1.0
# Bounds the size of the broadcast model, which takes 16 bytes per term.
MAX_MODEL_TERMS = 2**22

_CONTEXT_BITS = 64
_SEGMENTS_SCHEMA = (
    "array<struct<first_word: bigint, end_word: bigint, log_odds: double>>"
)


class ToxicityModel(NamedTuple):
    """Log-odds of the discriminative `terms` (sorted by hash), with `other` as the default.

    Clean text has `rate * exp(-decay * s)` segments per word that score at least `s`, so its
    maximum score follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    terms: np.ndarray
    log_odds: np.ndarray
    other: float
    rate: float = 1.0
    decay: float = 1.0


def _hash_terms(words: Words) -> list[np.ndarray]:
    """Return one array of hashes per term level, from the shortest stem to the whole word."""
    stems = [
        mix64(mix64(words.prefixes(size)) + np.uint64(size)) for size in STEM_BYTES
    ]
    return [hashes.view(np.int64) for hashes in (*stems, words.hashes())]


def _to_bitmaps(hashes: np.ndarray) -> np.ndarray:
    return (np.uint64(1) << hashes % _CONTEXT_BITS).view(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts by class, with bitmaps of contexts and, for stems, word forms."""
    for batch in batches:
        for toxic in (False, True):
            texts = batch["text"].filter(np.asarray(batch["toxic"]) == toxic)
            for text_slice in iter_slices(texts):
                words = Words(normalize_texts(texts[text_slice]))
                term_levels = _hash_terms(words)
                word_hashes = term_levels[-1].view(np.uint64)
                context_hashes = mix64(
                    np.roll(word_hashes, 1) * GOLDEN_GAMMA + np.roll(word_hashes, -1)
                )
                contexts = _to_bitmaps(context_hashes)
                forms = _to_bitmaps(word_hashes)
                for terms in term_levels:
                    is_stem = terms is not term_levels[-1]
                    order = np.argsort(terms, kind="stable")
                    terms = terms[order]
                    run_starts, term_counts = runs(terms)
                    yield pa.record_batch(
                        {
                            "term": terms[run_starts],
                            "toxic": np.full(len(run_starts), toxic),
                            "uses": term_counts,
                            "contexts": np.bitwise_or.reduceat(
                                contexts[order], run_starts
                            ),
                            "forms": np.bitwise_or.reduceat(forms[order], run_starts)
                            * is_stem,
                        }
                    )


def _capped_term_count(in_class: Column) -> Column:
    """Return an aggregate for a term's count in a class, capped at its distinct context count.

    The cap makes duplicate documents count roughly once. Distinct contexts are estimated with
    linear counting.
    """
    unset_bits = _CONTEXT_BITS - bit_count(bit_or(when(in_class, col("contexts"))))
    distinct_contexts = -_CONTEXT_BITS * log(unset_bits / _CONTEXT_BITS)
    return least(F.sum(when(in_class, col("uses")).otherwise(0)), distinct_contexts)


def _fit_log_odds(examples: DataFrame) -> ToxicityModel:
    """Fit log-odds for terms whose likelihood ratio exceeds the vocabulary size; pool the rest."""
    partial_counts = examples.mapInArrow(
        _count_terms, "term long, toxic boolean, uses long, contexts long, forms long"
    )
    toxic, clean = col("toxic"), col("clean")
    toxic_forms, clean_forms = (
        bit_count(bit_or(when(in_class, col("forms")).otherwise(0)))
        for in_class in (toxic, ~toxic)
    )
    term_counts = partial_counts.groupBy("term").agg(
        _capped_term_count(toxic).alias("toxic"),
        _capped_term_count(~toxic).alias("clean"),
        # One frequent toxic word must not flag a stem shared by a larger number of clean words.
        (toxic_forms >= clean_forms).alias("generalizes"),
    )
    counts = materialize_phase(term_counts, toxic=F.sum(toxic), clean=F.sum(clean))
    n_toxic = counts.metrics["toxic"]
    n_clean = counts.metrics["clean"]
    if not n_toxic or not n_clean:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)

    toxic_share = n_toxic / (n_toxic + n_clean)
    log_likelihood_ratio = sum(
        when(count > 0, count * log(count / (class_share * (toxic + clean)))).otherwise(
            0
        )
        for count, class_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    log_odds = log(
        (toxic / toxic_share + PRIOR_COUNT) / (clean / (1 - toxic_share) + PRIOR_COUNT)
    )
    is_significant = log_likelihood_ratio > math.log(counts.count)
    is_discriminative = is_significant & (F.abs(log_odds) > MIN_LOG_ODDS)
    selected_terms = counts.rows.filter(is_discriminative & col("generalizes"))
    if counts.count > MAX_MODEL_TERMS and selected_terms.count() > MAX_MODEL_TERMS:
        raise ValueError(
            f"over {MAX_MODEL_TERMS} terms are telling; use fewer examples"
        )
    term_table = selected_terms.select("term", toxic, clean, log_odds).toArrow()
    counts.discard()
    terms, toxic_counts, clean_counts, scores = map(
        np.asarray, term_table.sort_by("term").columns
    )
    other_toxic = (n_toxic - toxic_counts.sum()) / toxic_share + PRIOR_COUNT
    other_clean = (n_clean - clean_counts.sum()) / (1 - toxic_share) + PRIOR_COUNT
    return ToxicityModel(terms, scores, min(0.0, math.log(other_toxic / other_clean)))


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, end and score of every maximal-scoring segment (Ruzzo and Tompa, 1999).

    Each candidate stores the index of the nearest earlier candidate that starts at a lower prefix
    sum, which keeps the scan linear.
    """
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores)))
    positions = np.flatnonzero(scores > 0)
    candidates: list[tuple[int, int, float, float, int]] = []
    lows = prefix_sums[positions].tolist()
    highs = prefix_sums[positions + 1].tolist()
    for position, low, high in zip(positions.tolist(), lows, highs):
        start, prev_index = position, len(candidates) - 1
        while prev_index >= 0:
            prev_start, _, prev_low, prev_high, back_pointer = candidates[prev_index]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del candidates[prev_index:]
            prev_index = back_pointer
        candidates.append((start, position + 1, low, high, prev_index))
    return [(start, end, high - low) for start, end, low, high, _ in candidates]


def _scan(texts: pa.Array, model: ToxicityModel) -> pa.StructArray:
    words = Words(normalize_texts(texts))
    scores = model.other
    for terms in _hash_terms(words):
        term_scores = lookup_sorted(model.terms, model.log_odds, terms, scores)
        # A longer, clean term overrides its stem. If both are toxic, keep the higher score: a lower
        # score for the longer term only reflects stronger shrinkage by the prior.
        scores = np.where(term_scores > 0, np.maximum(term_scores, scores), term_scores)
    # `terms` now holds the whole-word hashes. Consecutive repeats of a word add no evidence.
    scores = (
        scores * run_start_mask(terms, lengths_to_segment_ids(words.counts)) - WORD_COST
    )
    offsets = lengths_to_offsets(words.counts)
    candidate_text_ids = np.unique(
        np.searchsorted(offsets, np.flatnonzero(scores > 0), "right") - 1
    )
    segment_rows = [
        (text_id, *segment)
        for text_id in candidate_text_ids
        for segment in find_maximal_segments(
            scores[offsets[text_id] : offsets[text_id + 1]]
        )
    ]
    text_ids, starts, ends, log_odds = np.array(segment_rows).reshape(-1, 4).T
    segments = to_struct_array(
        first_word=starts.astype(int), end_word=ends.astype(int), log_odds=log_odds
    )
    return to_struct_array(
        n_words=words.counts, passages=to_list_array(text_ids, len(texts), segments)
    )


def _with_segments(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf(f"n_words bigint, passages {_SEGMENTS_SCHEMA}")
    def scan_segments(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda chunk: _scan(chunk, ToxicityModel(*broadcast_model.value)), texts
        )

    return with_struct_fields(docs, scan_segments.asNondeterministic()("text"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _calibrate(model: ToxicityModel, clean_docs: DataFrame) -> ToxicityModel:
    """Fit a shifted exponential tail to the segment scores of `clean_docs`.

    True log-odds have a decay of 1, so the prior is one pseudo-segment with mean and variance 1.
    """
    scores = col("passages.log_odds")
    moments = [
        F.size(scores),
        _array_sum(scores),
        _array_sum(transform(scores, lambda s: s * s)),
    ]
    sums = (
        _with_segments(clean_docs, model)
        .agg(F.sum("n_words"), *map(F.sum, moments))
        .first()
    )
    n_words, count, total, sum_squares = (
        (n or 0) + prior for n, prior in zip(sums, (1, 1, 1, 2))
    )
    mean = total / count
    decay = 1 / max(1.0, math.sqrt(sum_squares / count - mean**2))
    return model._replace(
        rate=count * math.exp(decay * mean - 1) / n_words, decay=decay
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on the `text` of the documents in `labels` (`doc_id`, `toxic` as 0 or 1).

    To bound broadcast sizes, at most `max_examples` labels are sampled by id hash, and a model with
    more than `MAX_MODEL_TERMS` terms raises `ValueError`. A quarter of the clean examples is held
    out from the log-odds fit; the moments of their segment scores calibrate the extreme-value
    distribution.

    Labels containing nulls are ignored, and conflicting labels resolve to toxic. If either class
    has no words, the model detects nothing.
    """
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    is_holdout = ~col("toxic") & (pmod(xxhash64("doc_id"), 4) == 0)
    model = _fit_log_odds(examples.filter(~is_holdout).select("text", "toxic"))
    return _calibrate(model, examples.filter(is_holdout))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Score each full `text`, of any length, in a single pass without a shuffle. Adds the columns:

    - `n_words`, and `passages`: the word ranges and log-odds of all segments that are rare in clean
      texts of the same length;
    - `score`: a Gumbel probability. It is 0.5 when the chance of a clean text containing all these
      passages (or the best segment, if there are none) equals `significance`. Equally strong
      passages count once;
    - `predicted`: 1 if the score is at least 0.5, else 0.

    A text of n words has `n - m + 1` start positions for a segment of m words, and the expected
    segment count in clean text is proportional to that (the edge correction of Altschul and Gish,
    1996).

    Input columns with the same names are overwritten; other columns and duplicate rows are
    preserved. Texts that are null, empty or have no positive-scoring word score 0. Empty input
    yields empty output.
    """

    def neg_log_evalue(passage: Column) -> Column:
        """Return the negative log of the expected number of such segments in a clean text."""
        n_positions = col("n_words") - (passage["end_word"] - passage["first_word"]) + 1
        return model.decay * passage["log_odds"] - log(model.rate * n_positions)

    threshold = -math.log(PASSAGE_EXPECTATION)
    significant = F.filter(
        "passages", lambda passage: neg_log_evalue(passage) >= threshold
    )
    passage_scores = transform(
        significant, lambda passage: F.round(neg_log_evalue(passage), 6)
    )
    best = array_max(transform("passages", neg_log_evalue))
    evidence = when(best < threshold, best).otherwise(
        _array_sum(array_distinct(passage_scores))
    )
    gumbel = F.pow(0.5, exp(-evidence) / significance)
    score = when(F.size("passages") > 0, gumbel).otherwise(0.0)
    scored = _with_segments(docs, model).withColumns(
        {"score": score, "passages": significant}
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
