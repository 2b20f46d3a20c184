"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reviewlake.functions import (clean_game_name, day_start_of_epoch, decimal_id, decoded_text, epoch_date_text,
                                  is_json_object, is_selectable_name, key_from_path, landing_path, text_flag)

UTC = dt.timezone.utc


def _one(spark, rows, ddl, expr):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_day_start_is_midnight_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = _one(spark, [(1609459199,), (1609459200,), (0,), (None,), (-1,)], "t bigint",
                   F.unix_seconds(day_start_of_epoch("t")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1609372800, 1609459200, 0, None, -86400]


def test_day_start_of_fractional_seconds(spark):
    got = _one(spark, [(1609459199.9,), (None,)], "t double", F.unix_seconds(day_start_of_epoch("t")))
    assert got == [1609372800, None]


def test_date_text_is_utc_and_padded(spark):
    got = _one(spark, [(1609459199,), (1609459200,), (0,), (None,)], "t bigint", epoch_date_text("t"))
    assert got == ["2020-12-31", "2021-01-01", "1970-01-01", None]


def test_clean_game_name_keeps_up_to_fifty_characters(spark):
    names = [("x" * 50,), ("x" * 51,), (None,), ("Ação" * 12,), ("漢" * 50,)]
    got = _one(spark, names, "n string", clean_game_name("n"))
    assert got == ["x" * 50, "Não identificado", "Não identificado", "Ação" * 12, "漢" * 50]


def test_selectable_names(spark):
    names = [("Racer 2",), ("2048",), ("漢字",), ("Não identificado",), (None,), ("  padded  ",)]
    assert _one(spark, names, "n string", is_selectable_name("n")) == [True, False, False, False, False, True]


def test_text_flags(spark):
    flags = [("True",), ("FALSE",), ("true",), ("yes",), (None,), ("",)]
    assert _one(spark, flags, "f string", text_flag("f")) == [True, False, True, None, None, None]


def test_decimal_ids_compare_as_numbers(spark):
    ids = [("9",), ("100",), ("-5",), ("abc2",), (" 7",), ("7\n",), ("99999999999999999999",), ("+3",), (None,)]
    assert _one(spark, ids, "i string", decimal_id("i")) == [9, 100, -5, None, None, None, None, None, None]


def test_key_from_path(spark):
    paths = [("s3a://silver/reviews/history/app_id=4000010/part-0.parquet",),
             ("s3a://silver/reviews/history/app_id=__HIVE_DEFAULT_PARTITION__/part-0.parquet",),
             ("s3a://silver/reviews/history/_SUCCESS",), ("s3a://silver/reviews/history/app_id=/part-0.parquet",),
             ("s3a://silver/reviews/history/xapp_id=5/part-0.parquet",)]
    assert _one(spark, paths, "p string", key_from_path("p", "app_id")) == ["4000010", None, None, "", None]


def test_landing_path(spark):
    got = spark.createDataFrame([("steam", "123")], "t string, r string").select(landing_path("t", "r")).first()[0]
    assert got == "topics/steam/123.json"


def test_decoding_with_and_without_byte_order_mark(spark):
    # made-up payloads for the test: a BOM in front, none, invalid UTF-8, and non-objects
    values = [(b'\xef\xbb\xbf{"a": 1}',), (b'{"a": 1}',), (b'\xff\xfe{"a": 1}',), (b'[1, 2]',), (b'"x"',),
              (b'{"a": "cut',), (b'\xef\xbb\xbf\xef\xbb\xbf{"a": 1}',)]
    rows = spark.createDataFrame(values, "v binary").select(decoded_text("v").alias("t")).select(
        "t", is_json_object("t").alias("o")).collect()
    assert [r.t for r in rows[:2]] == ['{"a": 1}', '{"a": 1}']
    assert rows[2].t is None
    assert [r.o for r in rows] == [True, True, False, False, False, False, False]
