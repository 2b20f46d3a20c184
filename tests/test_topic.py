"""Topic operators on messages built here: BOMs, broken payloads, redeliveries."""

from __future__ import annotations

import datetime as dt
import json

from reviewlake.operators import topic

UTC = dt.timezone.utc
DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def review(rid, appid="10", **fields):
    body = {"appid": appid, "recommendationid": rid, "steamid": "76561190000000001", "num_games_owned": 3,
            "num_reviews": 1, "playtime_forever": 60, "playtime_last_two_weeks": 0, "last_played": 1609459199,
            "language": "english", "review": "Fine — ok, \"quoted\"\nnext line 🎮", "timestamp_created": 1609459200,
            "timestamp_updated": 1609459300, "voted_up": True, "votes_up": 1, "votes_funny": 0,
            "weighted_vote_score": 0.5, "comment_count": 0, "steam_purchase": True, "received_for_free": False,
            "written_during_early_access": False}
    body.update(fields)
    return body


def message(payload, partition=0, offset=0, seconds=0, bom=True):
    raw = payload if isinstance(payload, bytes) else json.dumps(payload, ensure_ascii=False).encode("utf-8")
    value = (b"\xef\xbb\xbf" if bom else b"") + raw
    return (None, value, "steam", partition, offset, dt.datetime(2021, 2, 1, tzinfo=UTC) + dt.timedelta(seconds=seconds))


def test_malformed_reasons(spark):
    # made-up broken payloads for the test
    rows = [message(b"\x00\x01not json \xff", 0, 0), message(b'{"appid": "10", "review": "cut', 0, 1),
            message({"appid": "10", "review": "no id"}, 0, 2), message(review("abc2"), 0, 3),
            message(review("5", appid=None), 0, 4), message(review("6"), 0, 5), message(b"[1]", 0, 6)]
    got = {(r.offset, r.reason) for r in topic.split_malformed(spark.createDataFrame(rows, DDL)).collect()}
    assert got == {(0, "not_json"), (1, "not_json"), (2, "no_id"), (3, "bad_id"), (4, "no_appid"), (6, "not_json")}


def test_decode_keeps_text_and_types(spark):
    rows = [message(review("7", votes_up="many"), 1, 0), message(review("8"), 1, 1, bom=False)]
    decoded = {r.recommendationid: r for r in topic.decode_messages(spark.createDataFrame(rows, DDL)).collect()}
    assert decoded["7"].votes_up is None and decoded["8"].votes_up == 1
    assert decoded["7"].review == decoded["8"].review == "Fine — ok, \"quoted\"\nnext line 🎮"


def test_last_delivery_wins(spark):
    rows = [message(review("9", votes_up=1), 0, 0, seconds=0), message(review("9", votes_up=5), 1, 0, seconds=10),
            message(review("9", votes_up=3), 2, 7, seconds=5), message(review("9", votes_up=4), 0, 3, seconds=10)]
    silver = topic.clean_increment(spark.createDataFrame(rows, DDL)).collect()
    assert len(silver) == 1 and silver[0].votes_up == 5
    assert silver[0].timestamp_created == dt.datetime(2021, 1, 1, tzinfo=UTC).replace(tzinfo=None)


def test_redelivery_report_ignores_bom_and_spacing(spark):
    same = review("11")
    rows = [message(same, 0, 0, bom=True), (None, json.dumps(same, indent=2).encode(), "steam", 0, 1,
                                            dt.datetime(2021, 2, 2, tzinfo=UTC)),
            message(review("12"), 0, 2), message(review("12", votes_up=9), 0, 3, seconds=5)]
    report = {r.recommendationid: r for r in topic.redelivery_report(spark.createDataFrame(rows, DDL)).collect()}
    assert report["11"].deliveries == 2 and report["11"].distinct_versions == 1 and not report["11"].edited
    assert report["12"].distinct_versions == 2 and report["12"].edited


def test_narrow_rows_pass_the_gold_feed_projection_whole(spark):
    from reviewlake.operators import gold

    rows = [message(review("21")), message(review("22"))]
    narrow = gold.project_silver_narrow(topic.clean_increment(spark.createDataFrame(rows, DDL)))
    projected = gold.project_gold_feed(narrow)
    assert projected.columns == ["appid", *[c for c in narrow.columns if c != "app_id"]]
    assert projected.count() == 2
