"""Trend reports over small tables with expected rows written out."""

import datetime as dt

import pytest

from reviewlake.jobs import trends

GOLD = "appid string, app_name string, review_id long, language string, review string, recommended boolean, timestamp_created timestamp"


@pytest.fixture
def tables(spark, tmp_path) -> str:
    monday, sunday = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 7)
    gold = [("1", "A", 1, "en", "x" * 80, True, monday), ("1", "A", 1, "en", "x" * 80, False, monday),
            ("1", None, 2, "en", None, None, sunday), ("1", None, 3, "en", "x" * 501, True, dt.datetime(2024, 1, 8)),
            ("2", None, 4, None, "", None, None), ("3", "C", 5, "en", "y", True, monday)]
    spark.createDataFrame(gold, GOLD).write.parquet(f"{tmp_path}/gold_reviews.parquet")
    spark.createDataFrame([(1, "B"), (1, "A"), (2, "Z"), (3, "C"), (None, "Q")], "app_id long, app_name string").write.parquet(
        f"{tmp_path}/review_history.parquet")
    spark.createDataFrame([("1", "Não identificado"), ("2", None), ("3", "C")], "appid string, name string").write.parquet(
        f"{tmp_path}/game_catalog.parquet")
    return str(tmp_path)


def rows(df) -> set:
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_rating_trend(spark, tables):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert rows(trends.gold_rating_trend(spark, tables)) == {
        ("1", first, 2, 1, 1, 0.5), ("1", second, 1, 1, 0, 1.0), ("2", None, 1, 0, 0, None), ("3", first, 1, 1, 0, 1.0)}


def test_rating_trend_takes_weeks_in_utc(spark, tables):
    zone = spark.conf.get("spark.sql.session.timeZone")
    expected = rows(trends.gold_rating_trend(spark, tables))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows(trends.gold_rating_trend(spark, tables)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_length_profile(spark, tables):
    third = 1 / 3
    assert rows(trends.review_length_profile(spark, tables)) == {
        ("1", "en", "short", 1, third), ("1", "en", "empty", 1, third), ("1", "en", "long", 1, third),
        ("2", None, "empty", 1, 1.0), ("3", "en", "short", 1, 1.0)}


def test_catalog_drift(spark, tables):
    assert rows(trends.catalog_drift(spark, tables)) == {("1", ("A", "B"), (), ("A",))}
