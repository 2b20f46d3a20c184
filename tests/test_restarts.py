"""Refreshes that stop half way, topics stored as folders, and payloads that only look like JSON objects."""

import pytest

from reviewlake.functions import is_json_object
from reviewlake.jobs import streams
from reviewlake.lake import Lake
from reviewlake.plans import increment, refresh
from reviewlake.sources.tables import read_table, table_path


def refreshed(spark, tables: str, lake: Lake) -> None:
    refresh.scheduled_refresh(spark, read_table(spark, tables, "feed_pages"), read_table(spark, tables, "game_catalog"), lake, 1)


def fresh(spark, tables: str) -> Lake:
    return Lake.fresh(spark, "restart", gold_base=table_path(tables, "gold_reviews"), topic_base=table_path(tables, "topic_messages"))


def keys(spark, lake: Lake) -> list:
    return sorted((str(r.appid), r.review_id) for r in spark.read.parquet(lake.gold).select("appid", "review_id").collect())


def test_a_topic_may_be_a_folder_of_files(spark, small_tables, tmp_path):
    read_table(spark, small_tables, "topic_messages").repartition(3).write.parquet(f"{tmp_path}/topic_messages.parquet")
    spark.range(3).write.parquet(f"{tmp_path}/other.parquet")
    for report in (streams.land_topic_stream, streams.streaming_marks):
        assert sorted(report(spark, str(tmp_path)).collect()) == sorted(report(spark, small_tables).collect())


def test_only_json_objects_pass(spark):
    # Payloads made up for the test.
    good = ['{"a": 1}', ' {"appid": 5, "review": "}] ["}\n', "{}"]
    bad = ["", "  ", "null", "[]", "5", '{"a": 1} trash', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', "{'a': 1}", '{"appid": NaN}',
           '{"a": 1}]', '{"a": ', None]
    texts = spark.createDataFrame([(t, t in good) for t in good + bad], "t string, expected boolean")
    assert [r.t for r in texts.where(is_json_object("t") != texts.expected).collect()] == []


def test_messages_read_again_are_quarantined_once(spark, small_tables):
    lake, messages = fresh(spark, small_tables), read_table(spark, small_tables, "topic_messages")
    increment.bronze_to_silver(spark, messages, lake)
    first = spark.read.parquet(lake.quarantine("topic")).count()
    increment.bronze_to_silver(spark, messages, lake)
    assert first and spark.read.parquet(lake.quarantine("topic")).count() == first
