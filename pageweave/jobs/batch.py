"""A restartable batch that runs the three title jobs and the three link jobs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from pageweave.jobs import link_jobs, title_jobs
from pageweave.operators.leagues import filter_league_pages
from pageweave.operators.ordering import number_rows
from pageweave.operators.ranking import check_top_size
from pageweave.sources.files import (
    QUARANTINE_DIR,
    HadoopPath,
    has_success_marker,
    staged,
)
from pageweave.sources.scratch import materialize, scratch_scope
from pageweave.sources.text import read_league, read_lines

logger = logging.getLogger(__name__)
Result = TypeVar("Result")

MULTI_FILE_JOBS = ("title_count", "orphan_pages")
SINGLE_FILE_JOBS = (
    "top_titles",
    "top_title_statistics",
    "top_popular_links",
    "popularity_league",
)


@dataclass
class BatchReport:
    """The outputs a batch wrote, those it skipped as already complete, and errors for the rest."""

    written: list[str] = field(default_factory=list)
    kept: list[str] = field(default_factory=list)
    failed: dict[str, str] = field(default_factory=dict)


class BatchFailedError(RuntimeError):
    """Raised when some jobs in a batch fail. The outputs of the other jobs are complete."""

    def __init__(self, report: BatchReport) -> None:
        super().__init__(
            f"succeeded: {report.kept + report.written}; failed: {report.failed}"
        )
        self.report = report


def _memoize(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize `compute` like `functools.cache`, but also cache and re-raise exceptions."""

    @cache
    def get_result_or_error() -> Result | Exception:
        try:
            return compute()
        except Exception as error:
            return error

    def wrapper() -> Result:
        if isinstance(get_result_or_error(), Exception):
            raise get_result_or_error()
        return get_result_or_error()

    return wrapper


def run_all_jobs(
    spark: SparkSession,
    titles: str,
    links: str,
    output: str,
    *,
    stop_list: str,
    league: str,
    delimiters: str | None = None,
    n: int = 10,
    strict: bool = False,
) -> BatchReport:
    """Run the six title and link jobs into one directory each, skipping completed outputs.

    The titles and the dump are each read once, and only if a job still needs them. A failing job
    does not stop the others; `BatchFailedError` is raised at the end.
    """
    check_top_size(n)

    @_memoize
    def get_word_counts() -> DataFrame:
        counts = title_jobs.read_word_counts(
            spark, titles, stop_list, delimiters, keep_empty=True
        )
        return materialize(counts)

    @_memoize
    def get_dump_scan() -> link_jobs.DumpScanResult:
        return link_jobs.scan_dump(read_lines(spark, links), strict=strict)

    def get_league_counts() -> DataFrame:
        return filter_league_pages(get_dump_scan().counts, read_league(spark, league))

    writers = {
        "title_count": lambda path: title_jobs.write_title_count(
            get_word_counts(), path
        ),
        "top_titles": lambda path: title_jobs.write_top_titles(
            get_word_counts(), path, n
        ),
        "top_title_statistics": lambda path: title_jobs.write_top_title_statistics(
            get_word_counts(), path, n
        ),
        "orphan_pages": lambda path: link_jobs.write_orphan_pages(
            get_dump_scan().counts, path
        ),
        "top_popular_links": lambda path: link_jobs.write_top_popular_links(
            get_dump_scan().counts, path, n
        ),
        "popularity_league": lambda path: link_jobs.write_popularity_league(
            get_league_counts(), path
        ),
        QUARANTINE_DIR: lambda path: get_dump_scan().malformed.write.parquet(path),
    }
    with scratch_scope(spark):
        report = _write_missing_outputs(spark, output, writers)
    if report.failed:
        raise BatchFailedError(report)
    return report


def _write_missing_outputs(
    spark: SparkSession, output: str, writers: dict[str, Callable[[str], None]]
) -> BatchReport:
    report = BatchReport()
    for name, write in writers.items():
        target = f"{output}/{name}"
        if has_success_marker(spark, target):
            report.kept.append(name)
            continue
        try:
            # An interrupted non-atomic rename can leave partial output; keep it for inspection.
            if (partial_output := HadoopPath(spark, target)).exists():
                partial_output.rename(f"{output}/_unfinished-{name}-{uuid.uuid4().hex}")
            with staged(spark, target) as staging_dir:
                write(staging_dir)
        except Exception as error:
            logger.exception("%s failed", name)
            report.failed[name] = str(error).partition("\n")[0]
        else:
            report.written.append(name)
    return report


def read_batch_output(spark: SparkSession, output: str) -> DataFrame:
    """Read every output `line` with its `job` and, for single-file jobs, its 1-based `pos`."""

    def read_job_lines(jobs: tuple[str, ...]) -> DataFrame:
        dfs = [
            spark.read.text(f"{output}/{job}").select(
                lit(job).alias("job"),
                col("value").alias("line"),
                col("_metadata.file_block_start").alias("block"),
                monotonically_increasing_id().alias("row"),
            )
            for job in jobs
        ]
        return reduce(DataFrame.unionByName, dfs)

    numbered = number_rows(read_job_lines(SINGLE_FILE_JOBS), ["block", "row"], ["job"])
    all_lines = numbered.unionByName(
        read_job_lines(MULTI_FILE_JOBS), allowMissingColumns=True
    )
    return all_lines.select("job", "line", "pos")
