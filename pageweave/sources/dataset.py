"""A dataset directory containing one Parquet table per raw input type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pageweave.sources.line_formats import parse_league_pages, valid_link_lines
from pageweave.sources.scratch import new_scratch_path
from pageweave.sources.text import write_lines, write_partitioned_lines

SCHEMAS = {
    "title_lines": (
        "page_id bigint, site string, line string, created_at timestamp, received_at timestamp"
    ),
    "link_lines": "line_id bigint, site string, line string",
    "stop_words": "word string",
    "delimiter_sets": "set_name string, delimiters string",
    "league_lines": "line string",
    "league_rosters": "league_id bigint, line string",
    "count_lines": "run_id bigint, key_kind string, line string",
    "recrawl_lines": "fetch_id bigint, line string, fetched_at timestamp, received_at timestamp",
    "link_edits": (
        "edit_id bigint, src bigint, dst bigint, edit_kind string, edited_at timestamp, "
        "received_at timestamp"
    ),
    "page_topics": "page_id bigint, topic string",
    "search_requests": "request_id bigint, match_kind string, line string",
}


def read_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read the Parquet file or directory at `path` using the table's schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_titles(
    spark: SparkSession, titles_path: str, stop_words_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the title and stop word tables from the given paths."""
    return read_table(spark, "title_lines", titles_path), read_table(
        spark, "stop_words", stop_words_path
    )


def read_adjacency_table(spark: SparkSession, link_lines_path: str) -> DataFrame:
    """Read a link lines table and return `line_id`, `page` and `links` for each valid line."""
    return valid_link_lines(
        read_table(spark, "link_lines", link_lines_path).drop("site")
    )


@dataclass(frozen=True)
class Dataset:
    """The input tables in `folder`, each stored as `<table_name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read the raw rows of a table."""
        return read_table(self.spark, table_name, self.path(table_name))

    @property
    def titles(self) -> DataFrame:
        """The title rows, including duplicates."""
        return self.table("title_lines")

    @property
    def stop_words(self) -> DataFrame:
        """The stop word table."""
        return self.table("stop_words")

    @property
    def adjacency(self) -> DataFrame:
        """The adjacency lists parsed from the valid lines of the link dump."""
        return read_adjacency_table(self.spark, self.path("link_lines"))

    @property
    def league(self) -> DataFrame:
        """The distinct `page` ids of the league."""
        return parse_league_pages(self.table("league_lines"))

    @property
    def rosters(self) -> DataFrame:
        """The distinct `league_id` and `page` pairs of all users' leagues."""
        return parse_league_pages(self.table("league_rosters"))

    def export_text(self, table_name: str, *partition_cols: str) -> str:
        """Export a table as text files for the file-based jobs and return the output directory.

        Null lines represent missing data and are skipped. The output is partitioned by
        `partition_cols`.
        """
        text_col = "word" if table_name == "stop_words" else "line"
        path = new_scratch_path(self.spark, table_name)
        lines_df = (
            self.table(table_name)
            .select(*partition_cols, text_col)
            .dropna(subset=[text_col])
        )
        if partition_cols:
            write_partitioned_lines(lines_df, path, partition_cols)
        else:
            write_lines(lines_df, path)
        return path

    def export_texts(self, *table_names: str) -> list[str]:
        """Export each table with `export_text` and return the output directories."""
        return [self.export_text(table_name) for table_name in table_names]
