"""Jobs that count in-links in a link dump of text files.

A malformed line fails a `strict` run. Otherwise it is skipped and written, with the reason and its
occurrence count, to the `_quarantine` table in the output directory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from pageweave.errors import MalformedInputError
from pageweave.operators.joins import fits_broadcast
from pageweave.operators.leagues import rank_league
from pageweave.operators.links import filter_zero_count, explode_page_mentions
from pageweave.operators.ranking import check_top_size, top_n
from pageweave.sources.files import (
    has_success_marker,
    replacing,
    staged,
    write_quarantine,
)
from pageweave.sources.line_formats import parse_link_lines, add_error_details
from pageweave.sources.scratch import scratch_scope, write_scratch
from pageweave.sources.text import (
    read_key_value,
    read_league,
    read_lines,
    write_key_value,
    write_keys,
)


class DumpScanResult(NamedTuple):
    """The in-link counts per page and the malformed lines from a single scan of a dump."""

    counts: DataFrame
    malformed: DataFrame


def raise_if_malformed(malformed: DataFrame, count: int) -> None:
    """Raise `MalformedInputError` with an example line if there are any malformed lines."""
    if count:
        example = malformed.first()
        error_detail = example.reason + (
            f" in field {example.field_no}" if example.field_no else ""
        )
        raise MalformedInputError(
            f"{count} malformed link line(s), such as {example.line!r:.200}: {error_detail}"
        )


def scan_dump(
    lines: DataFrame, *, strict: bool, league: DataFrame | None = None
) -> DumpScanResult:
    """Validate the lines and count the in-links of all pages, or of a league, in a single scan.

    Malformed lines go through the same aggregation as separate groups.
    """
    is_malformed = col("page").isNull()
    parsed = parse_link_lines(lines).withColumn("line", when(is_malformed, col("line")))
    mentions = explode_page_mentions(parsed, "line")
    # Broadcast a small league and filter before aggregating to avoid shuffling all other pages.
    can_broadcast = league is not None and fits_broadcast(league)
    if can_broadcast:
        league_lookup = broadcast(league.withColumn("wanted", lit(True)))
        mentions = mentions.join(league_lookup, "page", "left").filter(
            col("wanted") | is_malformed
        )
    aggregated = mentions.groupBy("page", "line").agg(
        F.sum(coalesce("w", lit(1))).alias("cnt")
    )
    counts_table = write_scratch(
        aggregated, malformed=F.sum(when(is_malformed, col("cnt")))
    )

    rejected = counts_table.rows.filter(is_malformed).select(
        "line", col("cnt").alias("copies")
    )
    malformed = add_error_details(rejected)
    if strict:
        raise_if_malformed(malformed, counts_table.metrics["malformed"])
    counts = counts_table.rows.filter(~is_malformed).drop("line")
    if league is not None and not can_broadcast:
        counts = counts.join(league, "page", "left_semi")
    return DumpScanResult(counts, malformed)


@contextmanager
def _link_job_context(
    spark: SparkSession,
    links: str,
    output: str,
    strict: bool,
    league: DataFrame | None = None,
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the in-link counts and a staging directory, then write the quarantine and publish."""
    with staged(spark, output) as staging_dir, scratch_scope(spark):
        scan = scan_dump(read_lines(spark, links), strict=strict, league=league)
        yield scan.counts, staging_dir
        write_quarantine(scan.malformed, staging_dir)


def write_orphan_pages(counts: DataFrame, folder: str) -> None:
    """Write the pages without in-links, one id per line, ascending within each file."""
    write_keys(filter_zero_count(counts), folder, "page")


def write_top_popular_links(counts: DataFrame, folder: str, n: int) -> None:
    """Write one `page<TAB>cnt` file of the top pages, ascending by count, then page."""
    top_pages = top_n(counts, n, "page")
    write_key_value(top_pages, folder, "page", order=["cnt", "page"], single_file=True)


def write_popularity_league(
    members: DataFrame, folder: str, as_written: bool = False
) -> None:
    """Write one `page<TAB>league_rank` file, ascending by in-links, then page."""
    ranks = rank_league(members, as_written=as_written)
    write_key_value(
        ranks, folder, "page", "league_rank", order=["cnt", "page"], single_file=True
    )


def orphan_pages(
    spark: SparkSession, links: str, output: str, *, strict: bool = False
) -> None:
    """Write the pages that have their own line in the dump but no in-links."""
    with _link_job_context(spark, links, output, strict) as (counts, staging_dir):
        write_orphan_pages(counts, staging_dir)


def top_popular_links(
    spark: SparkSession, links: str, output: str, *, n: int = 10, strict: bool = False
) -> None:
    """Write the `n` pages with the most in-links, in ascending order of count."""
    check_top_size(n)
    with _link_job_context(spark, links, output, strict) as (counts, staging_dir):
        write_top_popular_links(counts, staging_dir, n)


def popularity_league(
    spark: SparkSession,
    links: str,
    output: str,
    *,
    league: str,
    as_written: bool = False,
    strict: bool = False,
) -> None:
    """Rank the pages of a league file against each other by their in-links in the whole dump."""
    with _link_job_context(
        spark, links, output, strict, read_league(spark, league)
    ) as (members, staging_dir):
        write_popularity_league(members, staging_dir, as_written)


def in_degree(
    spark: SparkSession, links: str, output: str, *, strict: bool = False
) -> None:
    """Write every page's in-link count as text files, overwriting the output of earlier runs.

    The current counts are always directly under `output`. A failed run keeps the previous counts.
    """
    with replacing(spark, output) as staging_dir, scratch_scope(spark):
        scan = scan_dump(read_lines(spark, links), strict=strict)
        write_key_value(scan.counts, staging_dir, "page", order=["page"])
        write_quarantine(scan.malformed, staging_dir)


def read_in_degree(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts that the last successful `in_degree` run wrote to `output`."""
    if not has_success_marker(spark, output):
        raise FileNotFoundError(f"{output} holds no complete counts")
    return read_key_value(spark, f"{output}/part-*", "page", integer_keys=True)
