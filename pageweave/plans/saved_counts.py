"""Queries on the count files saved by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageweave.jobs import saved_counts
from pageweave.operators.saved_counts import compare_runs, top_n_per_run
from pageweave.plans.shared_sql import SAVED_COUNTS_CTES, WORDS_CTES
from pageweave.sources.dataset import Dataset
from pageweave.sources.line_formats import valid_count_lines
from pageweave.sources.scratch import new_scratch_path


def scan_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read saved count files into a typed table, preserving empty and quoted keys."""
    runs_path = Dataset(spark, data_dir).export_text(
        "count_lines", "run_id", "key_kind"
    )
    output_path = new_scratch_path(spark, "saved_counts")
    saved_counts.load_saved_counts(spark, runs_path, output_path)
    return spark.read.parquet(output_path)


SCAN_KEY_VALUE_SQL = (
    f"WITH {SAVED_COUNTS_CTES} SELECT run_id, key_kind, item, cnt FROM saved"
)


def top_n_from_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's top 10 keys from saved counts, without rereading titles or links."""
    return top_n_per_run(
        valid_count_lines(Dataset(spark, data_dir).table("count_lines"))
    )


TOP_N_FROM_SAVED_COUNTS_SQL = f"""
WITH {SAVED_COUNTS_CTES},
totals AS (
    SELECT run_id, key_kind, item, sum(cnt)::BIGINT AS cnt,
           if(key_kind = 'page', try_cast(item AS BIGINT), 0) AS page
    FROM saved WHERE item <> '' GROUP BY run_id, key_kind, item),
kept AS (
    SELECT * FROM totals QUALIFY row_number() OVER (
        PARTITION BY run_id, key_kind ORDER BY cnt DESC, page DESC, item DESC) <= 10)
SELECT run_id, key_kind, item, cnt,
       row_number() OVER (PARTITION BY run_id, key_kind ORDER BY cnt, page, item) AS pos
FROM kept"""


def merge_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the word counts of the current titles into the running totals of previous runs."""
    data = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "word_totals")
    saved_counts.merge_saved_totals(
        spark, data.path("count_lines"), table_path, batch="earlier runs"
    )
    saved_counts.merge_title_totals(
        spark,
        data.path("title_lines"),
        table_path,
        stop_words=data.path("stop_words"),
        batch="titles",
    )
    return saved_counts.read_last_merge_changes(spark, table_path)


MERGE_SAVED_COUNTS_SQL = f"""
WITH {WORDS_CTES}, {SAVED_COUNTS_CTES},
totals AS (
    SELECT item AS word, sum(cnt)::BIGINT AS total
    FROM saved WHERE key_kind = 'word' AND item <> '' GROUP BY item)
SELECT word, coalesce(total, 0) AS saved_cnt, coalesce(w.cnt, 0) AS new_cnt,
       saved_cnt + new_cnt AS cnt
FROM totals FULL JOIN word_counts w USING (word)"""


def saved_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's saved counts with the previous run for added, removed or changed keys."""
    return compare_runs(
        valid_count_lines(Dataset(spark, data_dir).table("count_lines"))
    )
