"""File sources: the CSV dump and JSON review files, read back exactly."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlake.lake import Lake
from reviewlake.plans.backfill import LoadReport, load_csv_dump, read_silver_history
from reviewlake.plans.increment import json_files_to_parquet
from reviewlake.sources.files import DUMP_COLUMNS, scan_history_csv, list_files

HEADER = [name for name, _ in DUMP_COLUMNS]


def _row(index, review, steamid="76561198000000017", recommended="True"):
    return [index, 10, "Racer 2", 1000 + index, "english", review, 1609459200, 1609459300, recommended, 3, 0,
            0.5, 1, "True", "False", "False", steamid, 12, 4, "125.0", "0", "60", 1609459000]


def test_dump_reads_multiline_quoted_text_intact(spark):
    folder = tempfile.mkdtemp(prefix="dump-")
    path = os.path.join(folder, "dump.csv")
    # made-up dump lines for the test: a newline, commas, doubled quotes, an emoji, an empty and a null text
    texts = ['first line\nsecond, "quoted" line', 'plain', 'emoji 🎮, comma', '', None]
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, quoting=csv.QUOTE_MINIMAL)
        writer.writerow(HEADER)
        for i, text in enumerate(texts):
            writer.writerow(_row(i, text))
    rows = scan_history_csv(spark, path).orderBy("line_no").collect()
    assert [r.review for r in rows[:3]] == texts[:3]
    assert rows[0].author_steamid == "76561198000000017" and rows[0].author_playtime_forever == 125.0
    assert rows[0].line_no == 0 and rows[0].app_id == 10 and len(rows) == 5


def test_both_dump_layouts_load_as_one_table(spark, tmp_path):
    # Made-up dump lines for the test: empty against missing text, every kind of line break, outer blanks.
    texts = ['""', "", '"a\r\nb\rc\nd"', '"  he said ""hi"", twice  "', " 日本 "]
    rest = "1609459200,1609459300,True,3,0,0.5,1,True,False,False,7,12,4,125.0,0,60,"
    with open(tmp_path / "new.csv", "w", newline="", encoding="utf-8") as out:
        out.write("\ufeff" + ",".join(HEADER) + "\n")
        out.writelines(f"{i},10,Racer,{i},english,{text},{rest}\n" for i, text in enumerate(texts))
    with open(tmp_path / "old.csv", "w", newline="", encoding="utf-8") as out:
        out.write(",".join(c for c in HEADER if c != "review") + "\n" + f"9,,Racer,9,english,{rest}\n8,20,Racer,8,english,{rest}\n")
    lake = Lake.fresh(spark, "csv-dump")
    assert load_csv_dump(spark, str(tmp_path), lake) == LoadReport(7, 6, 1)
    rows = read_silver_history(spark, lake).orderBy("review_id").collect()
    assert [r.review for r in rows] == ["", None, "a\r\nb\rc\nd", '  he said "hi", twice  ', " 日本 ", None]
    assert all(r.recommended and r.author_playtime_forever == 125.0 and r.author_last_played is None for r in rows)


def test_dump_with_other_columns_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="dump-")
    path = os.path.join(folder, "dump.csv")
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out)
        writer.writerow(HEADER[:5] + ["extra"] + HEADER[6:])
        writer.writerow(_row(0, "text"))
    with pytest.raises(ValueError, match="header of .*dump.csv"):
        scan_history_csv(spark, path)


def test_json_files_to_snapshot(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    # made-up landed objects for the test, one with a BOM, one broken, one repeated
    lines = ['\ufeff{"appid": "10", "recommendationid": "1", "timestamp_created": 1609459199}',
             '{"appid": "10", "recommendationid": "2", "timestamp_created": 1609459200, "votes_up": "x"}',
             '{"appid": "10", "recommendationid": "2", "timestamp_created": 1609459200, "votes_up": "x"}',
             '{broken']
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    target = os.path.join(tempfile.mkdtemp(prefix="snap-"), "snapshot")
    snapshot = json_files_to_parquet(spark, folder, target)
    rows = snapshot.orderBy("recommendationid").collect()
    assert [r.recommendationid for r in rows] == ["1", "2", "2"]
    assert snapshot.where(F.unix_seconds("timestamp_created") == 1609372800).count() == 1
    assert all(r.votes_up is None for r in rows)
    with pytest.raises(Exception):
        json_files_to_parquet(spark, folder, target)


def test_file_listing_reads_no_contents(spark):
    folder = tempfile.mkdtemp(prefix="listing-")
    os.makedirs(os.path.join(folder, "app_id=10"))
    with open(os.path.join(folder, "app_id=10", "part-0.parquet"), "wb") as out:
        out.write(b"12345")
    rows = list_files(spark, folder, "*.parquet").collect()
    assert len(rows) == 1 and rows[0].length == 5 and rows[0].path.endswith("app_id=10/part-0.parquet")


def test_partitioned_scan_keeps_game_ids_as_text(spark):
    from reviewlake.sources.files import scan_partitions

    root = os.path.join(tempfile.mkdtemp(prefix="parts-"), "gold")
    rows = [("0010", 1), ("10", 2), ("20", 3)]
    spark.createDataFrame(rows, "appid string, review_id bigint").write.partitionBy("appid").parquet(root)
    everything = scan_partitions(spark, root, "review_id bigint, appid string")
    assert sorted((r.appid, r.review_id) for r in everything.collect()) == [("0010", 1), ("10", 2), ("20", 3)]
    keys = spark.createDataFrame([("10",)], "appid string")
    some = scan_partitions(spark, root, "review_id bigint, appid string", "appid", keys)
    assert [(r.appid, r.review_id) for r in some.collect()] == [("10", 2)]
