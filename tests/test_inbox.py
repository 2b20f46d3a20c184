"""An inbox of whole JSON documents: any layout of lines, bad files, and runs that stop."""

import json
import os

import pytest

from reviewlake.lake import Lake
from reviewlake.plans import inbox
from reviewlake.plans.increment import read_silver_increment


def _put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)


def _local(path):
    return path.removeprefix("file:")


@pytest.fixture
def lake(spark):
    lake, review = Lake.fresh(spark, "documents"), {"appid": "10", "recommendationid": "5", "review": "one\r\n two", "votes_up": 3}
    # Documents made up for the test: one review over many lines, one on one line, and files that hold no review.
    for name, text in {"5.json": json.dumps(review, indent=4), "6.json": "﻿" + json.dumps(review | {"recommendationid": "6"}),
                       "two.json": '{"appid": "1", "recommendationid": "7"}\n{"appid": "1", "recommendationid": "8"}',
                       "list.json": '[{"appid": "1", "recommendationid": "9"}]', "cut.json": '{"appid": "1",\n "recomm', "empty.json": "",
                       "no_game.json": '{"recommendationid": "9"}', "id.json": '{"appid": "1", "recommendationid": "x9"}'}.items():
        _put(_local(lake.inbox), name, text)
    return lake


def _silver(rows):
    return sorted((r.app_id, r.recommendationid, r.review, r.votes_up) for r in rows.collect())


EXPECTED = [("10", "5", "one\r\n two", 3), ("10", "6", "one\r\n two", 3)]


def test_documents_of_any_layout_are_cleaned_once(spark, lake):
    assert _silver(inbox.documents_to_silver(spark, lake)) == EXPECTED
    bad = {(r.path.rsplit("/", 1)[1], r.reason) for r in spark.read.parquet(lake.quarantine("inbox")).collect()}
    assert bad == {("two.json", "not_json"), ("list.json", "not_json"), ("cut.json", "not_json"),
                   ("no_game.json", "no_appid"), ("id.json", "bad_id")}
    assert os.listdir(_local(lake.inbox)) == ["empty.json"] and len(os.listdir(_local(lake.archive))) == 7
    assert inbox.documents_to_silver(spark, lake) is None
    assert _silver(read_silver_increment(spark, lake)) == EXPECTED
    _put(_local(lake.inbox), "a.json", '{"appid": "20", "recommendationid": "1"}')
    assert _silver(inbox.documents_to_silver(spark, lake)) == [("20", "1", None, None)]


@pytest.mark.parametrize("step", ["overwrite_partitioned", "archive_files"])
def test_a_run_that_stops_is_finished_first(spark, lake, monkeypatch, step):
    def stops(files, *args):
        if step == "archive_files":  # some files are moved already
            inbox_files = files.where("path like '%/5.json'")
            original(inbox_files, *args)
        raise InterruptedError

    original = getattr(inbox, step)
    with monkeypatch.context() as patch:
        patch.setattr(inbox, step, stops)
        with pytest.raises(InterruptedError):
            inbox.documents_to_silver(spark, lake)
    _put(_local(lake.inbox), "late.json", '{"appid": "30", "recommendationid": "2"}')
    assert _silver(inbox.documents_to_silver(spark, lake)) == EXPECTED
    assert sorted(os.listdir(_local(lake.inbox))) == ["empty.json", "late.json"]
    assert _silver(inbox.documents_to_silver(spark, lake)) == [("30", "2", None, None)]


def test_a_task_reads_many_small_documents(spark):
    lake = Lake.fresh(spark, "many-documents")
    for i in range(300):
        _put(_local(lake.inbox), f"{i}.json", '{"appid": "10", "recommendationid": "%d"}' % i)
    assert inbox.documents_to_silver(spark, lake).count() == 300
    parts = [name for name in os.listdir(_local(f"{lake.report('inbox_documents')}/run=1/read")) if name.endswith(".parquet")]
    assert len(parts) <= spark.sparkContext.defaultParallelism
