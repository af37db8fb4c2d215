"""Approximate queries backed by fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageweave.jobs import word_tables
from pageweave.operators import sketches
from pageweave.sources.dataset import Dataset
from pageweave.sources.scratch import new_scratch_path


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per site and overall, using HyperLogLog sketches."""
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "vocabulary_sketches")
    titles_path = dataset.path("title_lines")
    stop_words_path = dataset.path("stop_words")
    word_tables.sketch_vocabulary(
        spark, titles_path, table_path, stop_words=stop_words_path, batch="titles"
    )
    return sketches.estimate_vocabulary(
        word_tables.vocabulary_sketch_table(spark, table_path).read()
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent title words using a fixed-size heavy hitters sketch."""
    dataset = Dataset(spark, data_dir)
    return sketches.frequent_words(dataset.titles, dataset.stop_words)


def approx_league_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages linking to any member of each league."""
    dataset = Dataset(spark, data_dir)
    return sketches.league_audience(dataset.adjacency, dataset.rosters)


def approx_in_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of in-degree for each site."""
    dataset = Dataset(spark, data_dir)
    return sketches.in_degree_quantiles(dataset.titles, dataset.adjacency)
