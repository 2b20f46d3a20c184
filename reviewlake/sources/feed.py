"""The live review feed: each tracked game's cursor walk, with games fetched in parallel.

A walk is inherently sequential (each request needs the cursor the previous one
returned), so one task walks one game at a time and yields each page as soon as
it arrives; games are spread over tasks. The walk stops by the same rules the
recorded-page operators apply: an absent, empty or repeated cursor, a body
without reviews, or a review at or below the game's mark.

Pages are stored before anything is derived from them, so a retried task that
fetches again never publishes twice.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame

from reviewlake.schemas import FEED_PAGES_DDL
from reviewlake.shipping import ship_by_value

ship_by_value(__name__)

# The feed's address for one game's reviews, and its fixed query: JSON, 100 reviews per page, newest first.
FEED_URL = "https://store.steampowered.com/appreviews/{appid}"
FEED_QUERY = "?json=1&num_per_page=100&filter=recent"
# Cursor the feed accepts for a walk's first request.
FIRST_CURSOR = "*"

Fetch = Callable[[str, str], str]


def quote_cursor(cursor: str) -> str:
    """A cursor as it goes into the request URL: only `+` needs escaping."""
    return cursor.replace("+", "%2B")


class HttpFeed:
    """Fetches one page of a game's reviews over HTTP; `fetch(appid, cursor)` returns the body text."""

    def __init__(self, url: str = FEED_URL, query: str = FEED_QUERY, timeout: float = 30.0):
        self.url, self.query, self.timeout = url, query, timeout

    def __call__(self, appid: str, cursor: str) -> str:
        address = f"{self.url.format(appid=appid)}{self.query}&cursor={quote_cursor(cursor)}"
        with urllib.request.urlopen(address, timeout=self.timeout) as response:
            return response.read().decode("utf-8")


def _numeric(text: object) -> int | None:
    try:
        return int(str(text))
    except ValueError:
        return None


def walk_game(appid: str, mark: int | None, fetch: Fetch, max_pages: int | None = None
              ) -> Iterator[tuple[int, str, str]]:
    """Yields (page_no, cursor_sent, body) for one game's walk until a stop rule applies."""
    cursor, seen, page_no = FIRST_CURSOR, set(), 0
    floor = mark if mark is not None else 0
    while max_pages is None or page_no < max_pages:
        page_no += 1
        body = fetch(appid, cursor)
        yield page_no, cursor, body
        try:
            page = json.loads(body)
        except ValueError:
            return
        reviews = page.get("reviews") if isinstance(page, dict) else None
        if not isinstance(reviews, list):
            return
        ids = [_numeric(r.get("recommendationid")) for r in reviews if isinstance(r, dict)]
        if any(i is not None and i <= floor for i in ids):
            return
        returned = page.get("cursor")
        if not returned or returned in seen:
            return
        seen.add(returned)
        cursor = returned


def fetch_pages(games: DataFrame, fetch: Fetch, run_id: int, tasks: int | None = None,
                max_pages: int | None = None) -> DataFrame:
    """Recorded pages (run_id, appid, page_no, cursor_sent, fetched_at, body) of each game's walk.

    `games` has `appid` and `mark`; `fetch` must be picklable, since every task
    calls it. Store the result before deriving reviews from it.
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for appid, mark in zip(batch["appid"], batch["mark"]):
                mark_value = None if pd.isna(mark) else int(mark)
                for page_no, cursor, body in walk_game(str(appid), mark_value, fetch, max_pages):
                    yield pd.DataFrame({
                        "run_id": [run_id], "appid": [str(appid)], "page_no": [page_no], "cursor_sent": [cursor],
                        "fetched_at": [datetime.now(timezone.utc)], "body": [body]})

    spread = games.select("appid", "mark").repartition(tasks) if tasks else games.select("appid", "mark")
    return spread.mapInPandas(walk, FEED_PAGES_DDL)
