"""Tests that sketch estimates stay within their documented error bounds."""

from collections import defaultdict

import pytest

from pageweave.jobs import word_tables
from pageweave.operators.sketches import estimate_vocabulary
from pageweave.plans import estimates
from pageweave.plans.shared_sql import LINKS_CTES, ROSTERS_CTES, WORDS_CTES
from tests.support.compare import assert_rows, collect_by_key, sql_rows
from tests.support.datasets import at, write_table


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_vocabulary_size(spark, folder):
    sql = f"""WITH {WORDS_CTES}
    SELECT grouping(site) = 1, site, count(*), count(DISTINCT word)
    FROM words GROUP BY ROLLUP (site)"""
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_vocabulary_size(spark, folder).collect()
    }
    assert actual == {
        (is_total, site): (n_tokens, pytest.approx(n_words, rel=0.05, abs=2))
        for is_total, site, n_tokens, n_words in sql_rows(sql, folder)
    }


def test_incremental_sketch_merge_is_idempotent(spark, tmp_path):
    stop_words_path = write_table(tmp_path / "stop.parquet", "stop_words", [])
    table_path = f"{tmp_path}/sketches"
    for batch, line in [("may", "red fox"), ("june", "red owl"), ("june", "red owl")]:
        rows = [(1, None, line, None, at())]
        titles_path = write_table(tmp_path / f"{batch}.parquet", "title_lines", rows)
        word_tables.sketch_vocabulary(
            spark, titles_path, table_path, stop_words=stop_words_path, batch=batch
        )
    sketches_df = word_tables.vocabulary_sketch_table(spark, table_path).read()
    assert_rows(
        estimate_vocabulary(sketches_df), [(False, None, 4, 3), (True, None, 4, 3)]
    )


def test_frequent_words(spark, folder):
    exact = dict(
        sql_rows(f"WITH {WORDS_CTES} SELECT word, cnt FROM word_counts", folder)
    )
    total = sum(exact.values())
    actual = collect_by_key(estimates.approx_frequent_words(spark, folder))
    assert {word for word, cnt in exact.items() if cnt >= 0.002 * total} <= set(actual)
    for word, metrics in actual.items():
        assert exact[word] >= 0.001 * total
        assert metrics == (pytest.approx(exact[word], abs=0.001 * total), total)


def test_league_audience(spark, folder):
    sql = f"""WITH {LINKS_CTES}, {ROSTERS_CTES}
    SELECT league_id, count(DISTINCT page), count(DISTINCT src)
    FROM rosters SEMI JOIN graph_pages USING (page) LEFT JOIN edges ON dst = page GROUP BY ALL"""
    assert collect_by_key(estimates.approx_league_audience(spark, folder)) == {
        league: (
            n_members,
            pytest.approx(n_sources, rel=0.05, abs=2 if n_sources else 0),
        )
        for league, n_members, n_sources in sql_rows(sql, folder)
    }


def test_in_degree_quantiles(spark, folder):
    sql = f"""WITH {WORDS_CTES}, {LINKS_CTES}
    SELECT site, coalesce(cnt, 0) AS n FROM titles LEFT JOIN degrees ON page = page_id ORDER BY n"""
    counts = defaultdict(list)
    for site, cnt in sql_rows(sql, folder):
        counts[site].append(cnt)
    actual = estimates.approx_in_degree_quantiles(spark, folder).collect()
    assert {row[:2] for row in actual} == {
        (site, pct) for site in counts for pct in (50, 90, 99)
    }
    for site, pct, n_pages, value in actual:
        assert n_pages == len(counts[site])
        ranks = [rank for rank, cnt in enumerate(counts[site], 1) if cnt == value]
        assert (
            min(abs(rank - n_pages * pct / 100) for rank in ranks)
            <= 1 + 0.002 * n_pages
        )
