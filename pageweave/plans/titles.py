"""Queries on title words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageweave.jobs import word_tables
from pageweave.operators import phrases, vocabulary
from pageweave.operators.words import count_words, count_words_by_delimiter_set
from pageweave.plans.shared_sql import WORDS_CTES, statistics_sql, utc_timestamp_sql
from pageweave.sources.dataset import Dataset
from pageweave.sources.scratch import new_scratch_path


def title_count_custom_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count title words for each delimiter set defined in the dataset."""
    data = Dataset(spark, data_dir)
    return count_words_by_delimiter_set(
        data.titles, data.stop_words, data.table("delimiter_sets")
    )


TITLE_COUNT_CUSTOM_DELIMITERS_SQL = f"""
WITH {WORDS_CTES},
split AS (
    SELECT set_name, lower(unnest(string_split(
        translate(line, delimiters, repeat(chr(10), length(delimiters))), chr(10)))) AS word
    FROM title_lines, delimiter_sets)
SELECT set_name, word, count(*) AS cnt FROM split ANTI JOIN stop_list USING (word)
WHERE word <> '' GROUP BY ALL"""


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the vocabulary by ascending count and publish it as sorted files."""
    data = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "vocabulary")
    titles_path = data.path("title_lines")
    stop_words_path = data.path("stop_words")
    word_tables.publish_vocabulary(
        spark, titles_path, output_path, stop_words=stop_words_path
    )
    return spark.read.parquet(f"{output_path}/table")


SORT_BY_COUNT_SQL = f"""
WITH {WORDS_CTES} SELECT word, cnt, row_number() OVER (ORDER BY cnt, word) AS pos FROM word_counts"""


def stop_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed by each stop word, including entries that never match."""
    data = Dataset(spark, data_dir)
    return vocabulary.audit_stop_list(data.titles, data.stop_words)


STOP_LIST_AUDIT_SQL = f"""
WITH {WORDS_CTES}
SELECT word, n_entries, count(token) AS cnt, count(DISTINCT page_id) AS n_pages
FROM (SELECT word, count(*) AS n_entries FROM stop_list GROUP BY word)
LEFT JOIN tokens ON lower(token) = word GROUP BY ALL"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words in at least 1% of titles as stop word candidates and write the extended list."""
    data = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "stop_list")
    titles_path = data.path("title_lines")
    stop_words_path = data.path("stop_words")
    word_tables.extend_stop_list(
        spark, titles_path, output_path, stop_words=stop_words_path
    )
    return spark.read.parquet(f"{output_path}/candidates")


STOP_WORD_CANDIDATES_SQL = f"""
WITH {WORDS_CTES}
SELECT word, count(DISTINCT page_id) AS n_pages, count(DISTINCT site) AS n_sites,
       n_pages / (SELECT count(*) FROM titles) AS page_share
FROM words GROUP BY word HAVING 100 * n_pages >= (SELECT count(*) FROM titles)"""


def top_titles_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent title words for each site."""
    data = Dataset(spark, data_dir)
    return vocabulary.top_words_by_site(data.titles, data.stop_words)


TOP_TITLES_BY_SITE_SQL = f"""
WITH {WORDS_CTES}
SELECT *, row_number() OVER (PARTITION BY site ORDER BY cnt DESC, word DESC) AS pos
FROM (SELECT site, word, count(*) AS cnt FROM words GROUP BY ALL) QUALIFY pos <= 10"""


def word_statistics_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute integer statistics of the word counts, per site and across all sites."""
    data = Dataset(spark, data_dir)
    return vocabulary.word_statistics_by_site(data.titles, data.stop_words)


WORD_STATISTICS_BY_SITE_SQL = f"""
WITH {WORDS_CTES},
scoped AS (
    SELECT false AS all_sites, site, count(*) AS cnt FROM words GROUP BY site, word
    UNION ALL SELECT true, NULL, cnt FROM word_counts)
SELECT * RENAME (n_counts AS n_words) FROM ({statistics_sql("scoped", "all_sites, site")})"""


def distinctive_words_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's words with a lift of at least 3 over their frequency across all sites."""
    data = Dataset(spark, data_dir)
    return vocabulary.distinctive_words_by_site(data.titles, data.stop_words)


DISTINCTIVE_WORDS_BY_SITE_SQL = f"""
WITH {WORDS_CTES},
counts AS (SELECT site, word, count(*) AS cnt FROM page_words WHERE site IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT *, cnt * sum(cnt) OVER () AS observed, count(*) OVER (PARTITION BY word) AS n_sites,
           sum(cnt) OVER (PARTITION BY site) * sum(cnt) OVER (PARTITION BY word) AS expected
    FROM counts)
SELECT site, word, cnt, observed / expected AS lift, n_sites
FROM shares WHERE cnt >= 5 AND observed >= 3 * expected"""


def rising_words_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 10 words in new titles by week-over-week increase in count."""
    data = Dataset(spark, data_dir)
    return vocabulary.rising_words_weekly(data.titles, data.stop_words)


RISING_WORDS_WEEKLY_SQL = f"""
WITH {WORDS_CTES},
weekly AS (
    SELECT date_trunc('week', {utc_timestamp_sql("created_at")})::DATE AS week_start, word, count(*) AS cnt
    FROM page_words WHERE created_at IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT a.*, coalesce(b.cnt, 0) AS prev_cnt
    FROM weekly a LEFT JOIN weekly b ON a.word = b.word AND a.week_start = b.week_start + 7)
SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY cnt - prev_cnt DESC, word DESC) AS pos
FROM compared WHERE cnt > prev_cnt QUALIFY pos <= 10"""


def word_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words at each frequency and their cumulative token coverage."""
    data = Dataset(spark, data_dir)
    return vocabulary.frequency_spectrum(count_words(data.titles, data.stop_words))


WORD_FREQUENCY_SPECTRUM_SQL = f"""
WITH {WORDS_CTES}
SELECT cnt, n_words, (sum(n_words) OVER (ORDER BY cnt DESC))::BIGINT AS words_at_least,
       sum(cnt * n_words) OVER (ORDER BY cnt DESC) / sum(cnt * n_words) OVER () AS coverage
FROM (SELECT cnt, count(*) AS n_words FROM word_counts GROUP BY cnt)"""


def word_zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to the vocabulary to estimate how quickly word counts decay with rank."""
    data = Dataset(spark, data_dir)
    return vocabulary.zipf_fit(count_words(data.titles, data.stop_words))


WORD_ZIPF_FIT_SQL = f"""
WITH {WORDS_CTES}
SELECT count(*) AS n_words, if(max(y) > min(y), -regr_slope(y, x), NULL) AS exponent,
       if(max(y) > min(y), regr_intercept(y, x), NULL) AS intercept,
       if(max(y) > min(y), regr_r2(y, x), NULL) AS r_squared
FROM (SELECT ln(cnt) AS y, ln(row_number() OVER (ORDER BY cnt DESC)) AS x FROM word_counts)"""


def title_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a positional inverted index from title words to pages."""
    data = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "word_index")
    titles_path = data.path("title_lines")
    stop_words_path = data.path("stop_words")
    word_tables.build_word_index(
        spark, titles_path, output_path, stop_words=stop_words_path
    )
    return word_tables.read_word_index(spark, output_path)


TITLE_WORD_INDEX_SQL = f"""
WITH {WORDS_CTES}
SELECT word, page_id, list(place ORDER BY place) AS positions,
       count(*) OVER (PARTITION BY word) AS n_pages
FROM page_words GROUP BY word, page_id"""


def title_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent bigrams in titles and compute their lift."""
    data = Dataset(spark, data_dir)
    return phrases.collocations(data.titles, data.stop_words)


TITLE_COLLOCATIONS_SQL = f"""
WITH {WORDS_CTES},
pairs AS (
    SELECT first_word, second_word, count(*) AS cnt
    FROM (SELECT word AS first_word,
                 lead(word) OVER (PARTITION BY page_id ORDER BY place) AS second_word
          FROM page_words)
    WHERE second_word IS NOT NULL GROUP BY ALL)
SELECT *, cnt * sum(cnt) OVER () / (
    sum(cnt) OVER (PARTITION BY first_word) * sum(cnt) OVER (PARTITION BY second_word)) AS lift
FROM pairs QUALIFY cnt >= 5"""


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three words that co-occur in titles."""
    data = Dataset(spark, data_dir)
    return phrases.frequent_word_sets(data.titles, data.stop_words)


FREQUENT_WORD_SETS_SQL = f"""
WITH {WORDS_CTES},
support AS (SELECT greatest(3, ceil(count(*) / 5000)) FROM titles),
items AS (
    SELECT * FROM (SELECT DISTINCT page_id, word FROM words)
    QUALIFY count(*) OVER (PARTITION BY word) >= (FROM support)),
pairs AS (
    SELECT page_id, x.word AS a, y.word AS b FROM items x JOIN items y USING (page_id)
    WHERE x.word < y.word QUALIFY count(*) OVER (PARTITION BY a, b) >= (FROM support))
SELECT concat_ws(' ', a, b) AS word_set, 2::BIGINT AS set_size, count(*) AS n_pages
FROM pairs GROUP BY a, b
UNION ALL
SELECT concat_ws(' ', a, x.b, y.b), 3, count(*) FROM pairs x JOIN pairs y USING (page_id, a)
WHERE x.b < y.b GROUP BY a, x.b, y.b HAVING count(*) >= (FROM support)"""
