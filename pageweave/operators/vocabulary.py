"""Title vocabulary reports: per-site statistics, weekly trends and frequency distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from pageweave.functions.dates import utc_week_start
from pageweave.functions.integers import to_wide_decimal
from pageweave.operators.joins import lookup_join, side_join
from pageweave.operators.ordering import number_rows
from pageweave.operators.ranking import top_n_per_group
from pageweave.operators.statistics import (
    count_by_key,
    count_statistics,
    cumulative_histogram,
)
from pageweave.operators.words import (
    count_words,
    distinct_title_words,
    deduplicate_titles,
    lowercase_tokens,
    tokenize,
)
from pageweave.sources.line_formats import valid_stop_words
from pageweave.sources.scratch import write_scratch


def with_all_sites_rollup(df: DataFrame) -> DataFrame:
    """Emit each row twice: with its own `site`, and as a rollup row (`all_sites`, null `site`)."""
    exploded = df.withColumn("all_sites", explode(lit([False, True])))
    return exploded.withColumn("site", when(~col("all_sites"), col("site")))


def top_words_by_site(
    titles: DataFrame, stop_words: DataFrame, n: int = 10
) -> DataFrame:
    """Return the `n` most frequent words per site. Rows with a null site form their own group."""
    counts = count_words(titles, stop_words, by=["site"])
    return top_n_per_group(counts, n, ["site"], ["cnt", "word"])


def word_statistics_by_site(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute integer summary statistics of word counts, per site and across all sites."""
    site_counts = count_words(titles, stop_words, by=["site"])
    group_cols = ["all_sites", "site"]
    counts = (
        with_all_sites_rollup(site_counts)
        .groupBy(*group_cols, "word")
        .agg(F.sum("cnt").alias("cnt"))
    )
    return count_statistics(counts, group_cols).withColumnRenamed("n_counts", "n_words")


def distinctive_words_by_site(
    titles: DataFrame, stop_words: DataFrame, min_count: int = 5, min_lift: int = 3
) -> DataFrame:
    """Return words whose relative frequency in a site is at least `min_lift` times the overall."""
    pages = deduplicate_titles(titles.filter(col("site").isNotNull()), "site", "line")
    counts = write_scratch(
        count_words(pages, stop_words, by=["site"]), total=F.sum("cnt")
    )
    site_totals = counts.rows.groupBy("site").agg(F.sum("cnt").alias("site_cnt"))
    word_totals = counts.rows.groupBy("word").agg(
        F.sum("cnt").alias("word_cnt"), count("*").alias("n_sites")
    )
    frequent = lookup_join(
        counts.rows.filter(col("cnt") >= min_count), site_totals, ["site"]
    )
    frequent = lookup_join(
        frequent, word_totals.filter(col("word_cnt") >= min_count), ["word"]
    )

    observed = to_wide_decimal(col("cnt")) * (counts.metrics["total"] or 0)
    expected = to_wide_decimal(col("site_cnt")) * col("word_cnt")
    lift = observed.cast("double") / expected.cast("double")
    distinctive = frequent.filter(observed >= min_lift * expected)
    return distinctive.select("site", "word", "cnt", lift.alias("lift"), "n_sites")


def rising_words_weekly(
    titles: DataFrame, stop_words: DataFrame, n: int = 10
) -> DataFrame:
    """Return each week's top `n` words by week-over-week count increase in new titles."""
    pages = deduplicate_titles(
        titles.filter(col("created_at").isNotNull()), "created_at", "line"
    )
    pages_with_week = pages.withColumn("week", utc_week_start(col("created_at")))
    # Emit each count twice: as `cnt` for its own week and as `prev_cnt` for the following week.
    counts = count_words(pages_with_week, stop_words, by=["week"]).withColumn(
        "days", explode(lit([0, 7]))
    )
    is_current = col("days") == 0
    weekly_counts = counts.groupBy(
        date_add("week", "days").alias("week_start"), "word"
    ).agg(
        F.sum(when(is_current, col("cnt")).otherwise(0)).alias("cnt"),
        F.sum(when(is_current, 0).otherwise(col("cnt"))).alias("prev_cnt"),
    )
    delta = col("cnt") - col("prev_cnt")
    return top_n_per_group(
        weekly_counts.filter(delta > 0), n, ["week_start"], [delta, "word"]
    )


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Return the number of words with exactly and at least each count, and cumulative coverage."""
    n = col("n")
    cnt = col("cnt")
    total = col("sum_total")
    return cumulative_histogram(counts).select(
        cnt,
        n.alias("n_words"),
        (col("n_total") - col("n_up_to") + n).alias("words_at_least"),
        ((total - col("sum_up_to") + cnt * n) / total).alias("coverage"),
    )


def zipf_fit(counts: DataFrame) -> DataFrame:
    """Fit ln(count) = intercept - exponent * ln(rank) over all words by least squares."""
    ranked = number_rows(counts, [desc("cnt"), "word"])
    y, x = log("cnt"), log("pos")
    has_variance = F.max("cnt") > F.min("cnt")
    return ranked.agg(
        count("*").alias("n_words"),
        when(has_variance, -regr_slope(y, x)).alias("exponent"),
        when(has_variance, regr_intercept(y, x)).alias("intercept"),
        when(has_variance, regr_r2(y, x)).alias("r_squared"),
    )


def audit_stop_list(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the stop list entries, matching tokens and matching pages for each stop word."""
    entries = valid_stop_words(stop_words)
    words = lowercase_tokens(
        tokenize(titles.select("page_id", "line"), keep_empty=False)
    )
    matches = (
        side_join(words, entries, ["word"], "left_semi")
        .groupBy("word")
        .agg(count("*").alias("cnt"), count_distinct("page_id").alias("n_pages"))
    )
    return (
        count_by_key(entries, "word", name="n_entries")
        .join(matches, "word", "left")
        .fillna(0)
    )


def stop_word_candidates(
    titles: DataFrame, stop_words: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Return words not in the stop list that occur in at least `min_percent` percent of pages."""
    pages = write_scratch(deduplicate_titles(titles, "site", "line"))
    return (
        distinct_title_words(pages.rows, stop_words)
        .groupBy("word")
        .agg(count("*").alias("n_pages"), count_distinct("site").alias("n_sites"))
        .filter(100 * col("n_pages") >= min_percent * pages.count)
        .withColumn("page_share", try_divide("n_pages", lit(pages.count)))
    )
