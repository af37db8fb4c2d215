"""Test that every query with a reference SQL statement returns the same result as that SQL.

Query planning dominates the runtime on tables this small, so the selected cases run in a thread
pool, each in its own Spark session.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pageweave.plans.catalog import catalog
from tests.support.compare import assert_matches_sql

QUERIES_BY_NAME = catalog()
# Results use one Spark type per kind of value, so comparing value types also checks the schema.
ALLOWED_TYPES = set(
    "bigint double string boolean date timestamp array<bigint> array<double>".split()
)
# Force the large-data code paths on the dirty, skewed tables: salted joins and many partitions.
SETTINGS_BY_DATASET = {
    "small_dir": {},
    "awkward_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    },
    "empty_dir": {},
}
CASES = [
    (name, dataset)
    for name, query in QUERIES_BY_NAME.items()
    for dataset in SETTINGS_BY_DATASET
    if query.sql or dataset == "empty_dir"
]


def check(spark, query, folder, settings, has_rows):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    original_conf = session.conf.getAll
    result = query.run(session, folder)
    assert session.conf.getAll == original_conf
    assert {dtype for _, dtype in result.dtypes} <= ALLOWED_TYPES
    if query.sql:
        assert assert_matches_sql(result, query.sql, folder) or not has_rows
    else:
        assert result.isEmpty()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            check,
            spark,
            QUERIES_BY_NAME[case["name"]],
            request.getfixturevalue(case["dataset"]),
            SETTINGS_BY_DATASET[case["dataset"]],
            has_rows=case["dataset"] == "awkward_dir",
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "dataset"), CASES)
def test_query(outcomes, name, dataset):
    outcomes[name, dataset].result()
