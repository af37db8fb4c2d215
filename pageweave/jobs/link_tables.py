"""Jobs that transform Parquet tables of raw link lines and edits into tables for downstream use."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from pageweave.jobs.link_jobs import raise_if_malformed
from pageweave.operators import edits, leagues
from pageweave.operators.links import backlink_lines, count_edges_and_lines
from pageweave.sources.dataset import read_adjacency_table, read_table
from pageweave.sources.files import (
    publish_table,
    read_quarantine,
    staged,
    write_and_read,
    write_quarantine,
)
from pageweave.sources.line_formats import (
    parse_league_pages,
    malformed_link_lines,
    parse_link_lines,
    add_error_details,
)
from pageweave.sources.scratch import materialize, scratch_scope


class LineCounts(NamedTuple):
    """The number of valid and malformed lines in a dump."""

    valid: int
    malformed: int


def _observe_line_counts(lines: DataFrame) -> tuple[DataFrame, Observation]:
    """Parse the lines and attach an `Observation` that collects line counts on the first write."""
    observation, page = Observation(), col("page")
    metrics = count(page).alias("valid"), count_if(page.isNull()).alias("malformed")
    return parse_link_lines(lines).observe(observation, *metrics), observation


def load_adjacency(
    spark: SparkSession, link_lines: str, output: str, *, strict: bool = False
) -> LineCounts:
    """Load the raw dump into a typed table of line ids, pages and their link lists."""
    lines = read_table(spark, "link_lines", link_lines)
    parsed, observation = _observe_line_counts(lines.drop("site"))
    with staged(spark, output) as staging_dir:
        parsed.filter(col("page").isNotNull()).drop("line").write.parquet(staging_dir)
        counts = LineCounts(**observation.get)
        # The literal filter skips a second scan when the dump has no malformed lines.
        write_quarantine(
            malformed_link_lines(lines).filter(lit(counts.malformed > 0)), staging_dir
        )
        if strict:
            raise_if_malformed(read_quarantine(spark, staging_dir), counts.malformed)
    return counts


def audit_link_lines(spark: SparkSession, link_lines: str, output: str) -> LineCounts:
    """Write every line that would fail a strict run, with the reason and the invalid field."""
    parsed, observation = _observe_line_counts(
        read_table(spark, "link_lines", link_lines)
    )
    publish_table(
        add_error_details(parsed.filter(col("page").isNull()).drop("page", "links")),
        output,
    )
    return LineCounts(**observation.get)


def export_graph(spark: SparkSession, link_lines: str, output: str) -> None:
    """Write the dump as a weighted `edges` table and a `pages` table for graph processing."""
    with staged(spark, output) as staging_dir, scratch_scope(spark):
        counts = materialize(
            count_edges_and_lines(read_adjacency_table(spark, link_lines))
        )
        counts.filter(col("dst").isNotNull()).write.parquet(f"{staging_dir}/edges")
        pages = counts.select(coalesce("dst", "src").alias("page")).distinct()
        pages.write.parquet(f"{staging_dir}/pages")


def export_backlinks(
    spark: SparkSession, link_lines: str, output: str, *, sources_per_line: int = 1000
) -> None:
    """Write each page's backlinks as `text` files in the dump format and as a `table`."""
    with staged(spark, output) as staging_dir, scratch_scope(spark):
        lines = backlink_lines(
            read_adjacency_table(spark, link_lines), sources_per_line
        )
        write_and_read(lines, f"{staging_dir}/table").select("line").write.text(
            f"{staging_dir}/text"
        )


def rank_all_leagues(
    spark: SparkSession, link_lines: str, rosters: str, output: str
) -> None:
    """Rank the pages of every league in a table of rosters, and write the ranks as one table."""
    with staged(spark, output) as staging_dir, scratch_scope(spark):
        members = parse_league_pages(read_table(spark, "league_rosters", rosters))
        ranks = leagues.rank_all_leagues(
            read_adjacency_table(spark, link_lines), members
        )
        ranks.write.parquet(staging_dir)


def export_link_history(spark: SparkSession, link_edits: str, output: str) -> None:
    """Write the validity intervals of each link, and quarantine invalid edits."""
    raw_edits = read_table(spark, "link_edits", link_edits)
    with staged(spark, output) as staging_dir, scratch_scope(spark):
        edits.link_lifetimes(edits.valid_edits(raw_edits)).write.parquet(staging_dir)
        write_quarantine(edits.rejected_edits(raw_edits), staging_dir)
