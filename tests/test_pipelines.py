"""Pipelines on the sample tables: Gold takes each review once, whatever is replayed."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlake.lake import Lake
from reviewlake.operators import gold as gd
from reviewlake.operators import history as hist
from reviewlake.plans import backfill, increment, refresh
from reviewlake.plans.gold import read_gold
from reviewlake.sources.tables import read_table, table_path


def _keys_once(gold):
    return gold.groupBy("appid", "review_id").count().where(F.col("count") > 1).count() == 0


def test_backfill_and_promotion_replays_add_nothing(spark, small_tables):
    lake = Lake.fresh(spark, "test-replays")
    history = read_table(spark, small_tables, "review_history")
    documents = read_table(spark, small_tables, "game_catalog")
    first = backfill.backfill_gold(spark, history, documents, lake).count()
    assert first > 0
    assert backfill.backfill_gold(spark, history, documents, lake).count() == 0
    silver = increment.bronze_to_silver(spark, read_table(spark, small_tables, "topic_messages"), lake)
    promoted = increment.silver_to_gold(spark, silver, documents, lake).count()
    assert increment.silver_to_gold(spark, silver, documents, lake).count() == 0
    gold = read_gold(spark, lake)
    assert gold.count() == first + promoted
    assert _keys_once(gold)


def test_promotion_skips_untracked_games_and_held_reviews(spark, small_tables):
    lake = Lake.fresh(spark, "test-promotion", gold_base=table_path(small_tables, "gold_reviews"))
    documents = read_table(spark, small_tables, "game_catalog")
    silver = increment.bronze_to_silver(spark, read_table(spark, small_tables, "topic_messages"), lake)
    promoted = increment.silver_to_gold(spark, silver, documents, lake)
    base = read_table(spark, small_tables, "gold_reviews")
    tracked = {r.appid for r in base.select("appid").distinct().collect()}
    assert {r.appid for r in promoted.select("appid").distinct().collect()} <= tracked
    assert promoted.join(base, ["appid", "review_id"], "left_semi").count() == 0


def test_empty_topic_changes_nothing(spark, small_tables):
    lake = Lake.fresh(spark, "test-empty")
    empty = read_table(spark, small_tables, "topic_messages").limit(0)
    assert increment.bronze_to_silver(spark, empty, lake) is None


def test_refresh_rerun_leaves_gold_as_one_run(spark, small_tables):
    def lake_for(name):
        return Lake.fresh(spark, name, gold_base=table_path(small_tables, "gold_reviews"),
                          topic_base=table_path(small_tables, "topic_messages"))

    pages = read_table(spark, small_tables, "feed_pages")
    documents = read_table(spark, small_tables, "game_catalog")
    once = lake_for("test-refresh-once")
    appended = refresh.scheduled_refresh(spark, pages, documents, once, run_id=1).count()
    assert appended > 0
    assert refresh.scheduled_refresh(spark, pages, documents, once, run_id=1).count() == 0
    # a run that stopped after extraction and landing, then ran again from the start
    stopped = lake_for("test-refresh-stopped")
    increment.extract_increment(spark, pages, documents, stopped, run_id=1)
    refresh.land_all(spark, stopped)
    refresh.scheduled_refresh(spark, pages, documents, stopped, run_id=1)
    columns = ["appid", "review_id", "votes_up", "app_name", "recommended"]
    assert sorted(read_gold(spark, once).select(*columns).collect()) == sorted(
        read_gold(spark, stopped).select(*columns).collect())
    assert _keys_once(read_gold(spark, once).join(read_table(spark, small_tables, "gold_reviews")
                                                  .select("appid", "review_id"), ["appid", "review_id"], "left_anti"))


def test_dedup_is_idempotent_and_keeps_versions(spark, odd_tables):
    history = read_table(spark, odd_tables, "review_history")
    once = hist.dedup_rows(history)
    twice = once.dropDuplicates()
    assert once.count() == twice.count()
    versions = hist.latest_review_version(history)
    assert versions.where(F.col("n_versions") > 1).count() > 0


def test_load_history_counts_every_row(spark, odd_tables):
    lake = Lake.fresh(spark, "test-load")
    dump = read_table(spark, odd_tables, "review_history")
    report = backfill.load_history(spark, dump, lake)
    assert report.rows_read == dump.count()
    assert report.rows_written == backfill.read_silver_history(spark, lake).count()
    assert report.rows_quarantined == dump.where(F.col("app_id").isNull() | F.col("review_id").isNull()).count()


def test_conflict_report_is_empty_after_our_appends(spark, small_tables):
    lake = Lake.fresh(spark, "test-conflicts")
    backfill.backfill_gold(spark, read_table(spark, small_tables, "review_history"),
                           read_table(spark, small_tables, "game_catalog"), lake)
    backfill.backfill_gold(spark, read_table(spark, small_tables, "review_history"),
                           read_table(spark, small_tables, "game_catalog"), lake)
    assert gd.gold_key_conflicts(read_gold(spark, lake)).count() == 0


def test_dedup_merges_times_of_day_and_keeps_edits(spark):
    from tests.test_properties import HISTORY_DDL

    base = (1, 10, "Game", 5, "english", "text", 1609459200, 1609459300, "True", 1, 0, 0.5, 0, "True", "False",
            "False", "7", 1, 1, 1.0, 0.0, 1.0, None)
    same_day = base[:7] + (1609459300 + 3600,) + base[8:]
    same_day = (2,) + same_day[1:]
    edited = (3,) + base[1:9] + (4,) + base[10:]
    rows = hist.dedup_rows(spark.createDataFrame([base, same_day, edited], HISTORY_DDL)).collect()
    assert sorted(r.votes_helpful for r in rows) == [1, 4]


def test_second_refresh_cleans_only_new_messages(spark, small_tables):
    import datetime as dt
    import json

    from reviewlake.schemas import FLAT_REVIEW_FIELDS

    lake = Lake.fresh(spark, "test-refresh-twice", gold_base=table_path(small_tables, "gold_reviews"),
                      topic_base=table_path(small_tables, "topic_messages"))
    pages = read_table(spark, small_tables, "feed_pages")
    documents = read_table(spark, small_tables, "game_catalog")
    first = refresh.scheduled_refresh(spark, pages, documents, lake, run_id=1).count()
    game = read_table(spark, small_tables, "gold_reviews").select("appid").first()[0]
    # a made-up review for the test, delivered after the first refresh
    review = {name: None for name in FLAT_REVIEW_FIELDS}
    review.update({"appid": game, "recommendationid": "999999999999", "review": "new", "voted_up": True,
                   "timestamp_created": 1625097600})
    message = (None, json.dumps(review).encode(), "game_reviews", 0, 10 ** 12,
               dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    spark.createDataFrame([message], "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp").write.parquet(f"{lake.topic}/late")
    second = refresh.scheduled_refresh(spark, pages, documents, lake, run_id=2).collect()
    assert first > 0
    assert [(r.appid, r.review_id, r.review) for r in second] == [(game, 999999999999, "new")]
    assert refresh.scheduled_refresh(spark, pages, documents, lake, run_id=3).count() == 0
