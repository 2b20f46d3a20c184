"""Catalog operators on documents and logs built here."""

from __future__ import annotations

import datetime as dt

from reviewlake.lake import Lake
from reviewlake.operators import catalog as cat
from reviewlake.plans import backfill
from reviewlake.sinks.tables import CatalogStore
from reviewlake.sources.tables import read_table

UTC = dt.timezone.utc
DOCS = "_id string, name string, appid string, last_review_retrieved bigint, silverPath string, " \
       "silverLastModified timestamp, silverSize bigint"
T = dt.datetime(2021, 1, 1, tzinfo=UTC)


def test_update_keeps_old_name_without_update_and_never_lowers_marks(spark):
    resolved = spark.createDataFrame([("10", "Old", 50), ("20", "Keep", None), ("30", None, 7)],
                                     "appid string, name string, last_review_retrieved bigint")
    updates = spark.createDataFrame([("10", "New", 40), ("30", "Named", 9), ("99", "Unknown", 1)],
                                    "appid string, name string, last_review_retrieved bigint")
    got = {r.appid: (r.name, r.last_review_retrieved) for r in cat.update_catalog(resolved, updates).collect()}
    assert got == {"10": ("New", 50), "20": ("Keep", None), "30": ("Named", 9)}


def test_processed_paths_keep_repeats_and_create_unknown_games(spark):
    docs = spark.createDataFrame([("a", "G", "10", None, "p0", T, 1)], DOCS)
    pushes = spark.createDataFrame([("99", "p1", T), ("99", "p1", T)], "appid string, path string, pushedAt timestamp")
    got = {r.appid: (r.processed_paths, r.known) for r in cat.record_processed(docs, pushes).collect()}
    assert got == {"10": ([], True), "99": (["p1", "p1"], False)}


def test_register_and_build(spark):
    listing = spark.createDataFrame(
        [("s3a://s/history/app_id=10/b.parquet", T, 5), ("s3a://s/history/app_id=10/a.parquet", T, 7),
         ("s3a://s/history/app_id=20/a.parquet", T, 1), ("s3a://s/history/_SUCCESS", T, 0),
         ("s3a://s/increment/app_id=30/a.parquet", T, 2),
         ("s3a://s/history/app_id=__HIVE_DEFAULT_PARTITION__/a.parquet", T, 3)],
        "path string, modificationTime timestamp, length bigint")
    inventory = cat.file_inventory(listing)
    assert inventory.count() == 5
    docs = spark.createDataFrame([("a", "G", "20", None, "x", T, 1)], DOCS)
    new = cat.register_games(inventory, docs).collect()
    assert [(r.appid, r.silver_paths, r.silver_size) for r in new] == [
        ("10", ["s3a://s/history/app_id=10/a.parquet", "s3a://s/history/app_id=10/b.parquet"], 12)]
    history = spark.createDataFrame([(1, 10, "x" * 51, 5), (2, 10, None, 9), (3, 40, "Zed", 3), (4, 40, "Alpha", 2)],
                                    "line_no bigint, app_id bigint, app_name string, review_id bigint")
    built = {r.appid: r for r in cat.build_catalog(history, inventory).collect()}
    assert set(built) == {"10", "20", "40"}
    assert built["10"].name == "Não identificado" and built["10"].last_review_retrieved == 9
    assert built["20"].name == "Não identificado" and built["20"].silver_paths == ["s3a://s/history/app_id=20/a.parquet"]
    assert built["40"].name == "Alpha" and built["40"].silver_paths == [] and built["40"].processed_paths == []


def test_a_second_sync_changes_only_is_new(spark, small_tables):
    history, documents, listing = (read_table(spark, small_tables, name) for name in ("review_history", "game_catalog", "silver_files"))
    lake = Lake.fresh(spark, "sync-twice")
    first = backfill.sync_catalog(spark, history, documents, listing, lake)
    second = backfill.sync_catalog(spark, history, documents, listing, lake)
    assert first.where("is_new").count() > 0 and second.where("is_new").count() == 0
    assert first.drop("is_new").exceptAll(second.drop("is_new")).isEmpty() and first.count() == second.count()
    assert len(CatalogStore(spark, lake.catalog).versions()) == 2
