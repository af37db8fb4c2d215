"""Queries that run the title and link jobs end to end with text file input and output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pageweave.jobs import batch, link_jobs, title_jobs
from pageweave.plans.shared_sql import (
    LEAGUE_CTES,
    LINKS_CTES,
    WORDS_CTES,
    statistics_sql,
)
from pageweave.sources.dataset import Dataset
from pageweave.sources.scratch import new_scratch_path
from pageweave.sources.text import read_key_value, read_lines

logger = logging.getLogger(__name__)


def _top_sql(counts: str, key: str, n: int) -> str:
    return f"SELECT {key}, cnt FROM {counts} ORDER BY cnt DESC, {key} DESC LIMIT {n}"


def _statistic_lines_sql(n: int) -> str:
    return f"""
    SELECT unnest(['Mean', 'Sum', 'Min', 'Max', 'Var']) AS stat,
           unnest([mean_cnt, sum_cnt, min_cnt, max_cnt, var_cnt]) AS val, unnest(range(1, 6)) AS pos
    FROM ({statistics_sql(f"({_top_sql('word_counts', 'word', n)})")})"""


RANKED_MEMBERS = """
members AS (SELECT * FROM degrees SEMI JOIN league USING (page)),
ranked AS (
    SELECT page, cnt, (SELECT count(*) FROM members b WHERE b.cnt < a.cnt) AS league_rank
    FROM members a)"""


def title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count title words, excluding stop words but including empty tokens."""
    titles_path, stop_list_path = Dataset(spark, data_dir).export_texts(
        "title_lines", "stop_words"
    )
    output_path = new_scratch_path(spark, "title_count")
    title_jobs.title_count(spark, titles_path, output_path, stop_list=stop_list_path)
    return read_key_value(spark, output_path, "word")


TITLE_COUNT_SQL = (
    f"WITH {WORDS_CTES} SELECT word, count(*) AS cnt FROM unstopped GROUP BY word"
)


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most frequent title words."""
    titles_path, stop_list_path = Dataset(spark, data_dir).export_texts(
        "title_lines", "stop_words"
    )
    output_path = new_scratch_path(spark, "top_titles")
    title_jobs.top_titles(spark, titles_path, output_path, stop_list=stop_list_path)
    return read_key_value(spark, output_path, "word")


TOP_TITLES_SQL = f"WITH {WORDS_CTES} {_top_sql('word_counts', 'word', 10)}"


def top_title_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the integer mean, sum, min, max and variance of the top ten title word counts."""
    titles_path, stop_list_path = Dataset(spark, data_dir).export_texts(
        "title_lines", "stop_words"
    )
    output_path = new_scratch_path(spark, "top_title_statistics")
    title_jobs.top_title_statistics(
        spark, titles_path, output_path, stop_list=stop_list_path
    )
    return read_key_value(spark, output_path, "stat", "val")


TOP_TITLE_STATISTICS_SQL = (
    f"WITH {WORDS_CTES} SELECT stat, val FROM ({_statistic_lines_sql(10)})"
)


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages in the dump that have no in-links."""
    output_path = new_scratch_path(spark, "orphan_pages")
    link_jobs.orphan_pages(
        spark, Dataset(spark, data_dir).export_text("link_lines"), output_path
    )
    return read_lines(spark, output_path).select(
        col("line").cast("bigint").alias("page")
    )


ORPHAN_PAGES_SQL = (
    f"WITH {LINKS_CTES} SELECT page FROM adjacency EXCEPT SELECT dst FROM links"
)


def top_popular_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten pages with the most in-links."""
    output_path = new_scratch_path(spark, "top_popular_links")
    link_jobs.top_popular_links(
        spark, Dataset(spark, data_dir).export_text("link_lines"), output_path
    )
    return read_key_value(spark, output_path, "page", integer_keys=True)


TOP_POPULAR_LINKS_SQL = f"WITH {LINKS_CTES} {_top_sql('degrees', 'page', 10)}"


def _run_league_ranking(
    spark: SparkSession, data_dir: str, as_written: bool
) -> DataFrame:
    links_path, league_path = Dataset(spark, data_dir).export_texts(
        "link_lines", "league_lines"
    )
    output_path = new_scratch_path(spark, "popularity_league")
    link_jobs.popularity_league(
        spark, links_path, output_path, league=league_path, as_written=as_written
    )
    return read_key_value(spark, output_path, "page", "league_rank", integer_keys=True)


def popularity_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the league's pages by their in-degree in the full dump."""
    return _run_league_ranking(spark, data_dir, as_written=False)


POPULARITY_LEAGUE_SQL = f"""
WITH {LINKS_CTES}, {LEAGUE_CTES}, {RANKED_MEMBERS}
SELECT page, league_rank FROM ranked"""


def popularity_league_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the league using the legacy ranking behavior, for comparison with older league files."""
    return _run_league_ranking(spark, data_dir, as_written=True)


POPULARITY_LEAGUE_AS_WRITTEN_SQL = f"""
WITH {LINKS_CTES}, {LEAGUE_CTES}, {RANKED_MEMBERS}
SELECT page, if(r.league_rank = 1, 0, r.league_rank) AS league_rank
FROM ranked r WHERE r.league_rank <= (SELECT count(DISTINCT cnt) FROM members)"""


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the in-links of every page and save the counts."""
    output_path = new_scratch_path(spark, "in_degree")
    link_jobs.in_degree(
        spark, Dataset(spark, data_dir).export_text("link_lines"), output_path
    )
    return link_jobs.read_in_degree(spark, output_path)


IN_DEGREE_SQL = f"WITH {LINKS_CTES} SELECT page, cnt FROM degrees"


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six jobs as one batch with N = 5 and return all output lines."""
    titles_path, links_path, stop_list_path, league_path = Dataset(
        spark, data_dir
    ).export_texts("title_lines", "link_lines", "stop_words", "league_lines")
    output_path = new_scratch_path(spark, "batch")
    report = batch.run_all_jobs(
        spark,
        titles_path,
        links_path,
        output_path,
        stop_list=stop_list_path,
        league=league_path,
        n=5,
    )
    logger.info("%s", report)
    return batch.read_batch_output(spark, output_path)


RUN_ALL_JOBS_SQL = f"""
WITH {WORDS_CTES}, {LINKS_CTES}, {LEAGUE_CTES}, {RANKED_MEMBERS}
SELECT 'title_count' AS job, concat(word, chr(9), count(*)) AS line, NULL::BIGINT AS pos
FROM unstopped GROUP BY word
UNION ALL SELECT 'top_titles', concat(word, chr(9), cnt), row_number() OVER (ORDER BY cnt, word)
FROM ({_top_sql("word_counts", "word", 5)})
UNION ALL SELECT 'top_title_statistics', concat(stat, chr(9), val), pos
FROM ({_statistic_lines_sql(5)})
UNION ALL SELECT 'orphan_pages', page::VARCHAR, NULL FROM degrees WHERE cnt = 0
UNION ALL
SELECT 'top_popular_links', concat(page, chr(9), cnt), row_number() OVER (ORDER BY cnt, page)
FROM ({_top_sql("degrees", "page", 5)})
UNION ALL SELECT 'popularity_league', concat(page, chr(9), league_rank),
                 row_number() OVER (ORDER BY cnt, page)
FROM ranked"""
