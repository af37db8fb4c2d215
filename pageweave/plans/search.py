"""Queries for title search, spelling suggestions and autocomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageweave.jobs import word_tables
from pageweave.operators.search import spelling_suggestions
from pageweave.plans.shared_sql import DELIMITER_PATTERN, LINKS_CTES
from pageweave.sources.dataset import Dataset
from pageweave.sources.scratch import new_scratch_path


def title_word_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all titles and return the pages matching each search request's words or phrase."""
    data = Dataset(spark, data_dir)
    index_path = new_scratch_path(spark, "word_index")
    output_path = new_scratch_path(spark, "answers")
    requests_path = data.path("search_requests")
    stop_words_path = data.path("stop_words")
    word_tables.build_word_index(
        spark, data.path("title_lines"), index_path, stop_words=stop_words_path
    )
    word_tables.search_titles(
        spark, index_path, requests_path, output_path, stop_words=stop_words_path
    )
    return spark.read.parquet(output_path)


def search_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest title word for each out-of-vocabulary search term."""
    data = Dataset(spark, data_dir)
    return spelling_suggestions(
        data.table("search_requests"), data.titles, data.stop_words
    )


TITLE_COMPLETIONS_SQL = f"""
WITH RECURSIVE {LINKS_CTES},
texts AS (
    SELECT DISTINCT page_id,
           lower(trim(regexp_replace(line, '{DELIMITER_PATTERN}+', ' ', 'g'), ' ')) AS text
    FROM title_lines),
fits AS (
    SELECT page_id, text, 1 AS n FROM texts WHERE text <> ''
    UNION ALL
    SELECT page_id, text, n + 1 FROM fits
    QUALIFY count(*) OVER (PARTITION BY left(text, n)) > 10 AND n < length(text))
SELECT left(text, n) AS typed, page_id, coalesce(d.cnt, 0) AS cnt,
       row_number() OVER (PARTITION BY typed ORDER BY coalesce(d.cnt, 0) DESC, page_id DESC) AS pos
FROM fits LEFT JOIN degrees d ON page = page_id
QUALIFY pos <= 10"""


def title_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the autocomplete table of the top 10 pages by in-degree per title prefix."""
    data = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "completions")
    word_tables.build_completions(
        spark, data.path("title_lines"), data.path("link_lines"), output_path
    )
    return spark.read.parquet(output_path)
