"""Batch search over the title index, and spelling suggestions for unmatched words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    bit_or,
    call_function,
    col,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    substring,
    transform,
    when,
)

from pageweave.operators.joins import lookup_join, many_to_many_join, side_join
from pageweave.operators.statistics import count_by_key
from pageweave.operators.words import (
    distinct_title_words,
    deduplicate_titles,
    words_with_positions,
)
from pageweave.sources.scratch import materialize

MATCH_KINDS = ("words", "phrase")
# Spelling candidates are generated from prefixes of this length and verified on whole words. Words
# within k edits have prefixes that match after k deletions, so the length does not affect recall.
SPELLING_PREFIX_LENGTH = 10


def _bloom_signature(group_col: str) -> Column:
    """Build a 64-bit Bloom filter per group, two bits per `word`. A match has all its request's bits."""
    one = lit(1).cast("bigint")
    bits = [
        call_function("shiftleft", one, F.hash("word", lit(seed))) for seed in (0, 1)
    ]
    return bit_or(bits[0].bitwiseOR(bits[1])).over(Window.partitionBy(group_col))


def _get_query_terms(
    requests: DataFrame, index: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return query terms with per-request metadata, dropping requests with any unindexed term."""
    as_titles = requests.select(col("request_id").alias("page_id"), "line")
    words = words_with_positions(as_titles, stop_words).withColumnRenamed(
        "page_id", "request_id"
    )
    doc_freqs = index.groupBy("word").agg(F.max("n_pages").alias("n_pages"))
    words_with_freqs = lookup_join(words, doc_freqs, ["word"], "left").fillna(
        0, ["n_pages"]
    )
    request_window = Window.partitionBy("request_id")
    position = col("position")
    rarest_term = F.min(struct("n_pages", "position")).over(request_window)
    terms = words_with_freqs.select(
        "request_id",
        "word",
        (position - F.min(position).over(request_window)).alias("offset"),
        (position == rarest_term["position"]).alias("is_rarest"),
        (rarest_term["n_pages"] > 0).alias("can_match"),
        count("*").over(request_window).alias("n_terms"),
        _bloom_signature("request_id").alias("wanted"),
    )
    phrase_flags = requests.select(
        "request_id", (col("match_kind") == "phrase").alias("is_phrase")
    )
    return materialize(
        terms.filter("can_match").drop("can_match").join(phrase_flags, "request_id")
    )


def search_index(
    requests: DataFrame, index: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return each matching `page_id` per `request_id`, with `first_pos` of the request's first term.

    A `match_kind` of "words" requires all terms in the title; "phrase" also requires the same
    relative positions, counting stop words. `index` is the output of `word_index`. Duplicate
    requests are evaluated once, and only pages containing a request's rarest term are checked for
    its other terms. A Bloom filter prunes most non-matching pages before the shuffle. Single-term
    requests need no verification.
    """
    valid_requests = materialize(
        requests.filter(col("match_kind").isin(*MATCH_KINDS)).dropna().distinct()
    )
    dedup_cols = ["match_kind", "line"]
    distinct_requests = materialize(
        valid_requests.groupBy(dedup_cols).agg(F.min("request_id").alias("request_id"))
    )
    terms = _get_query_terms(distinct_requests, index, stop_words)
    postings = materialize(
        lookup_join(
            index.drop("n_pages"),
            terms.select("word").distinct(),
            ["word"],
            "left_semi",
        )
    )
    multi_terms = terms.filter(col("n_terms") > 1)
    rarest_terms = multi_terms.filter("is_rarest").select(
        "request_id", "word", "wanted"
    )
    page_signatures = materialize(
        postings.select("word", "page_id", _bloom_signature("page_id").alias("held"))
    )
    candidates = (
        many_to_many_join(page_signatures, rarest_terms, ["word"])
        .filter(col("held").bitwiseAND(col("wanted")) == col("wanted"))
        .select("request_id", "page_id")
    )
    candidate_terms = side_join(
        materialize(candidates), multi_terms.drop("is_rarest", "wanted"), ["request_id"]
    )

    start_pos = col("position") - col("offset")
    matches = (
        candidate_terms.join(postings, ["word", "page_id"])
        .withColumn("position", explode("positions"))
        .groupBy("request_id", "page_id", "n_terms", when(col("is_phrase"), start_pos))
        .agg(
            count_distinct("offset").alias("n_found"),
            F.min(when(col("offset") == 0, start_pos)).alias("start"),
        )
        .filter(col("n_found") == col("n_terms"))
        .groupBy(col("request_id").alias("answered"), "page_id")
        .agg(F.min("start").alias("first_pos"))
    )
    canonical_requests = distinct_requests.withColumnRenamed("request_id", "answered")
    request_mapping = materialize(
        side_join(valid_requests, canonical_requests, dedup_cols).drop(*dedup_cols)
    )
    single_terms = terms.filter(col("n_terms") == 1).select(
        col("request_id").alias("answered"), "word"
    )
    first_positions = postings.select(
        "word", "page_id", array_min("positions").alias("first_pos")
    )
    single_term_requests = materialize(
        side_join(request_mapping, single_terms, ["answered"])
    )
    single_term_hits = many_to_many_join(
        first_positions, single_term_requests, ["word"]
    )
    multi_term_hits = many_to_many_join(
        request_mapping, materialize(matches), ["answered"]
    )
    return multi_term_hits.unionByName(single_term_hits.drop("word")).select(
        "request_id", "page_id", "first_pos"
    )


def _deletion_variants(word: Column, max_deletions: int) -> Column:
    """Generate each distinct `variant` of a word's prefix with up to `max_deletions` deletions."""

    def generate_deletions(text: Column) -> Column:
        def delete_char_at(index: Column) -> Column:
            return concat(substr(text, lit(1), index), substr(text, index + 2))

        return transform(sequence(lit(0), length(text)), delete_char_at)

    variants = array(substring(word, 1, SPELLING_PREFIX_LENGTH))
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, generate_deletions)))
    return explode(variants).alias("variant")


def spelling_suggestions(
    requests: DataFrame, titles: DataFrame, stop_words: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest title word within `max_distance` for each query `word` not in any title.

    Uses Levenshtein distance over code points, breaking ties by highest page count, then by
    descending word. Only words that match after up to `max_distance` deletions from each are
    compared (symmetric delete).
    """

    def count_words(lines: DataFrame, count_col: str) -> DataFrame:
        words = distinct_title_words(deduplicate_titles(lines, "line"), stop_words)
        return count_by_key(words, "word", name=count_col)

    vocabulary = materialize(count_words(titles, "n_pages"))
    query_words = count_words(
        requests.withColumnRenamed("request_id", "page_id"), "n_requests"
    )
    unknown_words = materialize(query_words.join(vocabulary, "word", "left_anti"))

    variants = _deletion_variants(col("word"), max_distance)
    query_variants = materialize(unknown_words.select("word", variants))
    vocab_variants = materialize(
        vocabulary.select(col("word").alias("suggestion"), "n_pages", variants)
    )
    # The distance between short words with no common characters is the longer word's length, so
    # for words that only match on the empty variant, the best candidate per length is enough.
    is_empty = col("variant") == ""
    best_candidate = F.max(struct("n_pages", "suggestion")).alias("best")
    best_per_length = (
        vocab_variants.filter(is_empty)
        .groupBy("variant", length("suggestion"))
        .agg(best_candidate)
    )
    candidates = vocab_variants.filter(~is_empty).unionByName(
        best_per_length.select("variant", "best.*")
    )

    distance = levenshtein("word", "suggestion", max_distance).cast("bigint")
    best_matches = (
        many_to_many_join(candidates, query_variants, ["variant"])
        .withColumn("nearness", -distance)
        .filter(col("nearness") < 0)
        .groupBy("word")
        .agg(F.max(struct("nearness", "n_pages", "suggestion")).alias("best"))
    )
    return unknown_words.join(best_matches, "word", "left").selectExpr(
        "word",
        "n_requests",
        "best.suggestion",
        "-best.nearness AS distance",
        "best.n_pages",
    )
