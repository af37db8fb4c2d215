"""Command-line interface: `python -m pageweave COMMAND ...`.

Each job function is exposed as a subcommand. Its positional parameters become positional arguments,
and its keyword-only parameters become options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from pageweave.jobs import (
    batch,
    link_jobs,
    link_tables,
    models,
    recrawls,
    saved_counts,
    streams,
    title_jobs,
    word_tables,
)
from pageweave.plans.catalog import catalog
from pageweave.session import build_session
from pageweave.sources.files import publish_table, staged
from pageweave.sources.keyed_table import KeyedTable
from pageweave.sources.scratch import scratch_scope

Job = Callable[..., object]


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a named query on a dataset folder and write its result as a Parquet table."""
    if name not in catalog():
        raise ValueError(f"there is no query {name!r}; see list-queries")
    with staged(spark, output) as staging_dir, scratch_scope(spark):
        catalog()[name].run(spark, data_dir).write.parquet(staging_dir)


def export_table(spark: SparkSession, table: str, output: str) -> None:
    """Write the current rows of a merged or live table as plain Parquet."""
    publish_table(KeyedTable.open(spark, table).read(), output)


COMMANDS = (
    title_jobs.title_count,
    title_jobs.top_titles,
    title_jobs.top_title_statistics,
    link_jobs.orphan_pages,
    link_jobs.top_popular_links,
    link_jobs.popularity_league,
    link_jobs.in_degree,
    batch.run_all_jobs,
    query,
    export_table,
    link_tables.load_adjacency,
    link_tables.audit_link_lines,
    link_tables.export_graph,
    link_tables.export_backlinks,
    link_tables.export_link_history,
    link_tables.rank_all_leagues,
    word_tables.publish_vocabulary,
    word_tables.extend_stop_list,
    word_tables.build_word_index,
    word_tables.look_up_word,
    word_tables.search_titles,
    word_tables.build_completions,
    word_tables.look_up_completions,
    word_tables.sketch_vocabulary,
    saved_counts.load_saved_counts,
    saved_counts.merge_saved_totals,
    saved_counts.merge_title_totals,
    recrawls.merge_recrawls,
    recrawls.refresh_in_degree,
    streams.follow_title_count,
    streams.follow_new_words,
    streams.follow_daily_top_titles,
    streams.follow_orphan_pages,
    streams.follow_league_standings,
    streams.follow_link_state,
    streams.follow_trending_pages,
    streams.follow_edit_sessions,
    streams.follow_first_in_links,
    models.learn_title_topics,
    models.score_title_topics,
    models.spread_link_topics,
    models.learn_popularity,
    models.score_popularity,
    models.suggest_new_links,
    models.find_communities,
    models.embed_pages,
    models.discover_themes,
)

PARAMETER_HELP = {
    "as_written": "give the ranks that older league files hold",
    "batch": "a name for this batch of input; a repeated batch changes nothing",
    "buckets": "number of folders that the index is divided into",
    "completions": "folder written by build-completions",
    "count_lines": "Parquet table of saved count lines",
    "data_dir": "dataset folder with one <kind>.parquet table for each kind of input",
    "delimiters": "text file whose characters replace the default delimiters",
    "dimensions": "length of each vector",
    "every": "keep running and look for new files this often, such as '1 minute'",
    "files_per_batch": "most files in one micro-batch",
    "folder": "folder of the live table, its side output and its checkpoints",
    "index": "folder written by build-word-index",
    "league": "text file with one page id per line",
    "link_edits": "Parquet link edits",
    "link_lines": "Parquet table of raw link lines",
    "links": "text file or folder of link lines",
    "min_percent": "share of all pages, in percent, from which a word is proposed",
    "model": "the model folder of a learning job's output",
    "n": "length of the top list",
    "n_themes": "number of themes",
    "name": "one of the names that list-queries prints",
    "output": "folder for the result",
    "page_topics": "Parquet table of the editors' topics",
    "recrawl_lines": "Parquet recrawled lines",
    "remember": "forget ids after this long, such as '30 days'; older rows then count as copies",
    "requests": "Parquet table of search requests",
    "rosters": "Parquet table of all leagues' lines",
    "runs": "folder of count files in run_id=.../key_kind=... subfolders",
    "sources_per_line": "most sources in one line",
    "stop_list": "text file with one stop word per line",
    "stop_words": "Parquet table of stop words",
    "strict": "fail on a malformed line instead of quarantining it",
    "table": "folder of the stored table",
    "titles": "file or folder of titles",
    "typed": "the beginning of a title, in lower case and with single spaces between words",
    "word": "the word to look up",
}


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Job, parameter_help: Mapping[str, str]
) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        help_text = parameter_help[name]
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(name, help=help_text)
        elif default is None or default is parameter.empty:
            parser.add_argument(
                option, required=default is parameter.empty, help=help_text
            )
        elif default is False:
            parser.add_argument(option, action="store_true", help=help_text)
        else:
            help_text = f"{help_text} (default: {default})"
            parser.add_argument(
                option, type=type(default), default=default, help=help_text
            )


def add_commands(
    parser: argparse.ArgumentParser,
    jobs: Sequence[Job],
    parameter_help: Mapping[str, str],
) -> argparse.Action:
    """Add a subcommand for each job. `parameter_help` maps parameter names to help text."""
    parser.add_argument("--master", help="Spark master URL, if not set by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        docstring = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job, parameter_help)
    return subparsers


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="pageweave", description="Title and link analytics."
    )
    subparsers = add_commands(parser, COMMANDS, PARAMETER_HELP)
    subparsers.add_parser("list-queries", help="List the named queries.").set_defaults(
        job=None
    )
    return parser


def run_job(job: Job, master: str | None, **job_kwargs: object) -> int:
    """Run a job and return the exit status: 0 on success, 1 on failure."""
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("pageweave").setLevel(logging.INFO)
    try:
        report = job(build_session(master), **job_kwargs)
    except (OSError, ValueError, RuntimeError, PySparkException) as error:
        print(f"pageweave: {job.__name__} failed: {error}", file=sys.stderr)
        return 1
    if report is not None:
        print(report)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(build_parser().parse_args(argv))
    if args["job"] is None:
        for name, entry in catalog().items():
            print(f"{name:31} {entry.purpose}")
        return 0
    return run_job(**args)
