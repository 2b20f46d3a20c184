"""Charts kept current by new files equal a full recount of Gold, also after stops and reruns."""

import pytest
from pyspark.sql import functions as F

from reviewlake.lake import Lake
from reviewlake.plans import charts
from reviewlake.plans.gold import append_new_reviews, read_gold
from reviewlake.schemas import GOLD_DDL


def _reviews(spark, rows):
    return spark.createDataFrame([(game, None, rid) + (None,) * 7 + (flag,) + (None,) * 3 for game, rid, flag in rows], GOLD_DDL)


def _equal_a_recount(spark, lake, added):
    ratings, volume = charts.read_charts(spark, lake)
    gold = read_gold(spark, lake)
    expected = gold.groupBy("appid", "recommended").count().collect()
    got = {(r.appid, r.recommended): r for r in ratings.collect()}
    assert {key: r.n for key, r in got.items()} == {(r.appid, r.recommended): r["count"] for r in expected}
    assert {key: r.n_added for key, r in got.items() if r.n_added} == added
    totals = {r.appid: (r.n_rows, r.n_reviews) for r in volume.collect()}
    assert totals == {r.appid: (r.n, r.k) for r in gold.groupBy("appid").agg(F.count("*").alias("n"), F.count_distinct("review_id").alias("k")).collect()}
    assert all(r.share == r.n / totals[r.appid][0] for r in got.values())


def test_charts_follow_gold(spark, tmp_path, monkeypatch):
    _reviews(spark, [("1", 1, True), ("1", 1, True), ("1", 2, None), ("2", 3, False)]).write.parquet(f"{tmp_path}/base")
    lake = Lake.fresh(spark, "charts", gold_base=f"{tmp_path}/base")
    charts.update_charts(spark, lake)
    _equal_a_recount(spark, lake, {})
    append_new_reviews(spark, lake, _reviews(spark, [("1", 1, True), ("1", 4, False), ("3", 5, None)]), "first")
    with monkeypatch.context() as patch:  # stops before the new version is complete
        patch.setattr(charts, "VOLUME_DDL", "no schema")
        with pytest.raises(Exception):
            charts.update_charts(spark, lake)
    assert charts.update_charts(spark, lake) == 2 and charts.update_charts(spark, lake) == 0
    _equal_a_recount(spark, lake, {("1", False): 1, ("3", None): 1})
    append_new_reviews(spark, lake, _reviews(spark, [("3", 6, None), ("3", 5, True)]), "second")
    assert charts.update_charts(spark, lake) == 1
    _equal_a_recount(spark, lake, {("1", False): 1, ("3", None): 2})
