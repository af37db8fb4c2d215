"""Test the reports against pure-Python reference results on dirty data with boundary cases."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pageweave.jobs.word_tables import build_completions, read_completions
from pageweave.plans.catalog import catalog
from tests.support.answers import ExpectedReports
from tests.support.compare import assert_close_rows, assert_rows
from tests.support.datasets import at, make_edge_case_tables, write_dataset

MINUTES_PER_WEEK = 7 * 1440
REPORTS = [name for name in vars(ExpectedReports) if not name.startswith("_")]
# These have no reference SQL, so they also run on the typical dataset with large-data settings.
WITHOUT_SQL = [name for name in REPORTS if not catalog()[name].sql]
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_boundary_tables():
    """Extend the edge-case tables, which have many ties and nulls, with synthetic boundary rows."""
    tables = make_edge_case_tables()
    tables["title_lines"] += [
        (2000, None, "sunday " * 90, at(3 * MINUTES_PER_WEEK, -1), at()),
        (2001, None, "monday " * 90, at(3 * MINUTES_PER_WEEK), at()),
        (2002, None, "Internationalisations of the a b a", at(10), at()),
    ]
    # Prefixes shared by exactly ten and eleven titles, and a title duplicated across many pages.
    titles = (
        [f"ten😎{n}" for n in range(10)]
        + [f"Elev😎_{n}" for n in range(11)]
        + ["Twin"] * 30
    )
    tables["title_lines"] += [
        (2100 + n, None, line, None, at()) for n, line in enumerate(titles)
    ]
    # A zero-duration link, then one link that replaces another at the same timestamp.
    edits = [
        (1, "add", 20),
        (1, "remove", 20),
        (2, "add", 30),
        (2, "remove", 40),
        (3, "add", 40),
    ]
    edits += [(3, "remove", 50)]
    tables["link_edits"] += [
        (20_000 + n, src, 2002, edit_type, at(minute), at())
        for n, (src, edit_type, minute) in enumerate(edits)
    ]
    tables["link_edits"] += [
        (20_010, 50, 7, "add", at(5 * MINUTES_PER_WEEK, -1), at()),
        (20_011, 51, 7, "add", at(5 * MINUTES_PER_WEEK), at()),
    ]
    # Link lists with a similarity of exactly 0.5, just below 0.5, and with too few shared targets.
    link_lists = {
        3000: range(5),
        3001: range(10),
        3002: range(11),
        3003: range(4),
        3004: range(4),
    }
    link_lists |= {3005: range(10), 2999: range(10), 3006: range(5)}
    tables["link_lines"] += [
        (-page, None, f"{page}: {' '.join(map(str, targets))}")
        for page, targets in link_lists.items()
    ]
    tables["count_lines"] += [
        (run, "flat", f"{key}\t{run % 2 * key}") for run in (1, 2) for key in (1, 2)
    ]
    return tables


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir, tmp_path_factory):
    data_dirs = {"typical": small_dir}
    data_dirs["boundary"] = write_dataset(
        tmp_path_factory.mktemp("boundary"), **make_boundary_tables()
    )

    def check_report(name, dataset):
        session = spark.newSession()
        for key, value in LARGE_DATA_SETTINGS.items() if dataset == "typical" else ():
            session.conf.set(key, value)
        expected = list(getattr(ExpectedReports(data_dirs[dataset]), name)())
        assert expected or dataset == "typical"
        assert_close_rows(catalog()[name].run(session, data_dirs[dataset]), expected)

    selected = [
        item for item in request.session.items if item.originalname == "test_report"
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(check_report, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "dataset"),
    [(name, "boundary") for name in REPORTS]
    + [(name, "typical") for name in WITHOUT_SQL],
)
def test_report(outcomes, name, dataset):
    outcomes[name, dataset].result()


def test_distinctive_words_lift_threshold_is_inclusive(spark, tmp_path):
    lines = [("a", "red " * 5), ("b", "fox " * 10), (None, "red " * 99)]
    data_dir = write_dataset(
        tmp_path, title_lines=[(n, *row, None, at()) for n, row in enumerate(lines)]
    )
    result = catalog()["distinctive_words_by_site"].run(spark, data_dir)
    assert_rows(result, [("a", "red", 5, 3.0, 1)])


def test_similar_lists_above_and_below_array_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pageweave.operators.similar_lists.MAX_ARRAY_TARGETS", 10)
    data_dir = write_dataset(tmp_path, **make_boundary_tables())
    result = catalog()["similar_link_lists"].run(spark, data_dir)
    assert_close_rows(result, ExpectedReports(data_dir).similar_link_lists())


def test_completions_span_blocks_and_prefix_lookup_prunes_files(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("pageweave.operators.completions.BLOCK_TITLES", 7)
    monkeypatch.setattr("pageweave.sources.pruning.BUCKET_BYTES", 2000)
    input_paths = (f"{small_dir}/{kind}_lines.parquet" for kind in ("title", "link"))
    build_completions(spark, *input_paths, output_dir := f"{tmp_path}/completions")
    expected = list(ExpectedReports(small_dir).title_completions())
    assert_rows(spark.read.parquet(output_dir), expected)
    result = read_completions(spark, output_dir, prefix := expected[-1][0])
    assert_rows(result, [row for row in expected if row[0] == prefix])
    assert (
        len(result.inputFiles()) <= 2 < len(spark.read.parquet(output_dir).inputFiles())
    )
    assert read_completions(spark, output_dir, "\U0010ffff").isEmpty()
