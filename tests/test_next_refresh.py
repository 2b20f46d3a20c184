"""A refresh that goes on from the last one, against plain rules and across stops."""

import pytest

from reviewlake.jobs import gold as gold_jobs
from reviewlake.plans import increment, refresh
from reviewlake.sources.tables import read_table
from tests import brute


@pytest.mark.parametrize("tables_fixture", ["small_tables", "odd_tables"])
def test_the_second_run_publishes_what_the_feed_gained(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    held = {(r["appid"], r["review_id"]) for r in brute.rows(tables, "gold_reviews")}
    tracked, marks = {game for game, _ in held}, brute.marks(tables)
    first = brute.increment(tables, tracked)
    for review in first:
        if (number := brute.number(review["recommendationid"])) is not None:
            marks[review["appid"]] = max(marks.get(review["appid"], number), number)
    delivered = brute.last_deliveries(tables) | {r["recommendationid"]: r for r in first}
    held |= {(r["appid"], brute.number(rid)) for rid, r in delivered.items() if r["appid"] in tracked}
    newest = {}
    for review in sorted(brute.increment(tables, tracked, "next_feed_pages", marks), key=lambda r: (r["run_id"], r["page_no"], r["pos"])):
        if (number := brute.number(review["recommendationid"])) is not None:
            newest[review["appid"], number] = review
    got = gold_jobs.next_refresh(spark, tables).select("appid", "review_id", "review", "recommended", "votes_up", "appended").collect()
    assert got and {r.appended for r in got} <= {True, False}
    assert sorted(map(tuple, got), key=repr) == sorted(
        ((*key, r["review"], r["voted_up"], r["votes_up"], key not in held) for key, r in newest.items()), key=repr)
