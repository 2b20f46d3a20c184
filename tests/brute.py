"""Plain-Python versions of the feed and topic rules, row by row, to check the Spark plans against."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

DECIMAL = re.compile(r"-?[0-9]+")
INT64 = (-(1 << 63), (1 << 63) - 1)
FLAT = ("appid", "recommendationid", "steamid", "num_games_owned", "num_reviews", "playtime_forever",
        "playtime_last_two_weeks", "last_played", "language", "review", "timestamp_created", "timestamp_updated",
        "voted_up", "votes_up", "votes_funny", "weighted_vote_score", "comment_count", "steam_purchase",
        "received_for_free", "written_during_early_access")
AUTHOR = ("steamid", "num_games_owned", "num_reviews", "playtime_forever", "playtime_last_two_weeks", "last_played")
INTS = {"num_games_owned", "num_reviews", "playtime_forever", "playtime_last_two_weeks", "last_played",
        "timestamp_created", "timestamp_updated", "votes_up", "votes_funny", "comment_count"}
BOOLS = {"voted_up", "steam_purchase", "received_for_free", "written_during_early_access"}


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def number(text):
    if isinstance(text, str) and DECIMAL.fullmatch(text):
        value = int(text)
        if INT64[0] <= value <= INT64[1]:
            return value
    return None


def typed(name, value):
    if value is None:
        return None
    if name in INTS:
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    if name in BOOLS:
        return value if isinstance(value, bool) else None
    if name == "weighted_vote_score":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return str(value)
    return None


def parse_object(data):
    if data is None:
        return None
    try:
        text = bytes(data).decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.startswith("\ufeff"):
        text = text[1:]
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def flat(review: dict) -> dict:
    return {name: typed(name, review.get(name)) for name in FLAT}


def marks(folder: str) -> dict:
    best = {}
    for doc in rows(folder, "game_catalog"):
        mark = doc["last_review_retrieved"]
        if mark is not None:
            best[doc["appid"]] = max(best.get(doc["appid"], mark), mark)
    return best


def walks(folder: str, table: str = "feed_pages") -> dict:
    by_walk = {}
    for page in rows(folder, table):
        by_walk.setdefault((page["run_id"], page["appid"]), []).append(page)
    return {key: sorted(pages, key=lambda p: p["page_no"]) for key, pages in by_walk.items()}


def page_reviews(page) -> list | None:
    try:
        body = json.loads(page["body"])
    except ValueError:
        return None
    reviews = body.get("reviews") if isinstance(body, dict) else None
    return reviews if isinstance(reviews, list) else None


def returned_cursor(page):
    try:
        body = json.loads(page["body"])
    except ValueError:
        return None
    if not isinstance(body, dict) or page_reviews(page) is None:
        return None
    cursor = body.get("cursor")
    return cursor if isinstance(cursor, str) else None


def cursor_kept(pages: list) -> list:
    kept, seen = [], set()
    for page in pages:
        kept.append(page)
        cursor = returned_cursor(page)
        if not cursor or cursor in seen:
            break
        seen.add(cursor)
    return kept


def until_mark(reviews: list, mark: int) -> list:
    """(page, pos, review) occurrences before the first one at or below the mark."""
    kept = []
    for page_no, pos, review in reviews:
        rid = number(typed("recommendationid", review.get("recommendationid")))
        if rid is not None and rid <= mark:
            break
        kept.append((page_no, pos, review))
    return kept


def occurrences(pages: list) -> list:
    return [(p["page_no"], pos, r) for p in pages for pos, r in enumerate(page_reviews(p) or [])]


def increment(folder: str, tracked: set | None = None, table: str = "feed_pages", game_marks: dict | None = None) -> list:
    """Flat reviews an extraction keeps, with walk keys and position."""
    game_marks, out = marks(folder) if game_marks is None else game_marks, []
    for (run_id, appid), pages in walks(folder, table).items():
        if tracked is not None and appid not in tracked:
            continue
        for page_no, pos, review in until_mark(occurrences(cursor_kept(pages)), game_marks.get(appid, 0)):
            author = review.get("author") if isinstance(review.get("author"), dict) else {}
            row = flat(review)
            row.update({name: typed(name, author.get(name)) for name in AUTHOR})
            row.update({"appid": appid, "run_id": run_id, "page_no": page_no, "pos": pos})
            out.append(row)
    return out


def deliveries(folder: str) -> list:
    """Decoded messages: (message row, parsed object or None)."""
    return [(m, parse_object(m["value"])) for m in rows(folder, "topic_messages")]


def last_deliveries(folder: str) -> dict:
    """Per review id, the flat review of its last valid delivery."""
    best = {}
    for m, obj in deliveries(folder):
        if obj is None:
            continue
        review = flat(obj)
        if review["recommendationid"] is None or number(review["recommendationid"]) is None or review["appid"] is None:
            continue
        order = (m["timestamp"], m["partition"], m["offset"])
        rid = review["recommendationid"]
        if rid not in best or order > best[rid][0]:
            best[rid] = (order, review)
    return {rid: review for rid, (_, review) in best.items()}
