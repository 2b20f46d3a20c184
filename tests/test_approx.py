"""Approximate per-game reports stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect

import pytest

from reviewlake.jobs import history as history_jobs
from tests.compare import duckdb_over

SETS = ["small_tables", "odd_tables"]


@pytest.mark.parametrize("tables_fixture", SETS)
def test_distinct_reviewers_within_five_percent(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    exact = dict(duckdb_over(tables).execute(
        "SELECT CAST(app_id AS VARCHAR), count(DISTINCT author_steamid) FROM review_history "
        "WHERE app_id IS NOT NULL GROUP BY app_id").fetchall())
    got = {r.appid: r.reviewers for r in history_jobs.approx_distinct_reviewers(spark, tables).collect()}
    assert set(got) == set(exact)
    for game, n in exact.items():
        assert abs(got[game] - n) <= 0.05 * n + 1, game


@pytest.mark.parametrize("tables_fixture", SETS)
def test_playtime_quantiles_within_rank_error(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    values = {}
    for game, playtime in duckdb_over(tables).execute(
            "SELECT CAST(app_id AS VARCHAR), author_playtime_forever FROM review_history "
            "WHERE app_id IS NOT NULL AND author_playtime_forever IS NOT NULL").fetchall():
        values.setdefault(game, []).append(playtime)
    got = {r.appid: (r.p50, r.p90) for r in history_jobs.approx_playtime_quantiles(spark, tables).collect()}
    assert set(got) == set(values)
    for game, seen in values.items():
        seen.sort()
        n = len(seen)
        for q, value in zip((0.5, 0.9), got[game]):
            low, high = bisect.bisect_left(seen, value), bisect.bisect_right(seen, value)
            assert low <= q * n + 0.01 * n + 1 and high >= q * n - 0.01 * n - 1, (game, q)
