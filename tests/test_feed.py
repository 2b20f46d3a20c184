"""Walk rules on recorded pages built here, and the live walker against a fake feed."""

from __future__ import annotations

import datetime as dt
import json
from reviewlake.sources.feed import quote_cursor, walk_game

UTC = dt.timezone.utc
PAGES_DDL = "run_id bigint, appid string, page_no int, cursor_sent string, fetched_at timestamp, body string"


def body(ids, cursor=..., success=1):
    page = {"success": success, "query_summary": {"num_reviews": len(ids)},
            "reviews": [{"recommendationid": i, "author": {"steamid": "1", "last_played": None},
                         "review": f"review {i}", "voted_up": True} for i in ids]}
    if cursor is not ...:
        page["cursor"] = cursor
    return json.dumps(page)


def pages(spark, walk, appid="10", run_id=1):
    rows = [(run_id, appid, n, "*", dt.datetime(2021, 6, 1, tzinfo=UTC), b) for n, b in enumerate(walk, 1)]
    return spark.createDataFrame(rows, PAGES_DDL)


def marks(spark, mark, appid="10"):
    return spark.createDataFrame([(appid, mark)], "appid string, mark bigint")


def test_cursor_escaping():
    assert quote_cursor("a+b/c=") == "a%2Bb/c="


def test_live_walk_follows_cursors_and_stops():
    # made-up feed for the test: page "b" loops back to cursor "a"
    answers = {"*": body(["15", "14"], "a"), "a": body(["13"], "b"), "b": body(["12"], "a")}
    walked = list(walk_game("10", 5, lambda appid, cursor: answers[cursor]))
    assert [(n, c) for n, c, _ in walked] == [(1, "*"), (2, "a"), (3, "b")]
    stopped = list(walk_game("10", 13, lambda appid, cursor: answers[cursor]))
    assert [n for n, _, _ in stopped] == [1, 2]


class _MadeUpFeed:
    """A made-up feed for the test: per game, a chain of pages keyed by the cursor sent."""

    def __init__(self, answers):
        self.answers = answers

    def __call__(self, appid, cursor):
        return self.answers.get((appid, cursor), json.dumps({"success": 2}))


def test_fetch_pages_walks_games_in_parallel(spark):
    from reviewlake.sources.feed import fetch_pages

    answers = {("10", "*"): body(["15", "14"], "a+b"), ("10", "a+b"): body(["13", "9"], "c"),
               ("20", "*"): body(["30"], ""), ("30", "*"): body(["5"], "x")}
    games = spark.createDataFrame([("10", 10), ("20", None), ("30", 7), ("40", 0)], "appid string, mark bigint")
    pages = fetch_pages(games, _MadeUpFeed(answers), run_id=3, tasks=3).collect()
    walked = sorted((p.appid, p.page_no, p.cursor_sent) for p in pages)
    assert walked == [("10", 1, "*"), ("10", 2, "a+b"), ("20", 1, "*"), ("30", 1, "*"), ("40", 1, "*")]
    assert {p.run_id for p in pages} == {3}


def test_http_feed_requests_one_page(monkeypatch):
    import contextlib
    import io

    from reviewlake.sources import feed as live

    seen = []

    def answer(address, timeout):
        seen.append(address)
        # a made-up response for the test; no request leaves the machine
        return contextlib.closing(io.BytesIO(body(["7"], "").encode("utf-8")))

    monkeypatch.setattr(live.urllib.request, "urlopen", answer)
    page = live.HttpFeed()("4000010", "AoJ+x/y=")
    assert json.loads(page)["reviews"][0]["recommendationid"] == "7"
    assert seen == ["https://store.steampowered.com/appreviews/4000010?json=1&num_per_page=100&filter=recent"
                    "&cursor=AoJ%2Bx/y="]
