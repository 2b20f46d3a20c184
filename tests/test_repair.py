"""Repair jobs over small tables, made up for the test, with expected rows written out."""

import datetime as dt
import json

import pytest
from reviewlake.plans.backfill import check_dump
from reviewlake.schemas import GOLD_COLUMNS, GOLD_DDL

NOW = dt.datetime(2024, 1, 1)


def gold_row(appid: str, review_id: int, **values) -> tuple:
    return tuple({"appid": appid, "review_id": review_id, **values}.get(c) for c in GOLD_COLUMNS)


def page(appid: str, page_no: int, at: dt.datetime, *ids: str) -> tuple:
    return 1, appid, page_no, "*", at, json.dumps({"success": 1, "reviews": [{"recommendationid": i} for i in ids], "cursor": ""})


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("repair"))

    def save(name: str, rows: list, ddl: str) -> None:
        spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")

    save("gold_reviews", [
        gold_row("10", 1, votes_up=9), gold_row("10", 1, votes_up=2, recommended=False, app_name="Kept"),
        gold_row("10", 2, votes_up=1, review="b"), gold_row("10", 2, votes_up=1, review="a"), gold_row("10", 2, review="a"),
        gold_row("20", 3)], GOLD_DDL)
    sent = [({"appid": "10", "recommendationid": "2", "voted_up": False}, 0), ({"appid": "10", "recommendationid": "002", "voted_up": True}, 1),
            ({"appid": "20", "recommendationid": "2", "voted_up": True}, 2), ({"appid": "10", "recommendationid": "5"}, 3)]
    save("topic_messages", [(None, json.dumps(v).encode(), "t", 0, at, NOW) for v, at in sent],
         "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    save("game_catalog", [("10", "B", 8), ("10", "A", None), ("20", None, None)], "appid string, name string, last_review_retrieved bigint")
    save("review_history", [(10, 6), (None, 7), (20, 7)], "app_id bigint, review_id bigint")
    ddl = "run_id bigint, appid string, page_no int, cursor_sent string, fetched_at timestamp, body string"
    save("feed_pages", [page("10", 1, NOW, "9", "8", "7", "6", "5", "2", "x"), page("30", 1, NOW, "1"), page("20", 1, NOW, "4")], ddl)
    save("next_feed_pages", [page("10", 1, NOW + dt.timedelta(days=1), "07")], ddl)
    return folder


def test_a_dump_with_other_columns_fails(spark, tables):
    with pytest.raises(ValueError, match="app_name"):
        check_dump(spark.read.parquet(f"{tables}/review_history.parquet"))
