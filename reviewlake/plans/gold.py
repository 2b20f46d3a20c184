"""Reading Gold and appending to it exactly once per review.

Gold is unique on (appid, review_id) for everything this package appends. An
append first drops the keys Gold already holds, stages the batch in the lake
(which also cuts its lineage), then appends the staged rows. A run that stops
half way and runs again finds the keys already written and adds only the rest,
so replays never duplicate a review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.ids import decimal_id
from reviewlake.lake import Lake
from reviewlake.operators.gold import gold_keys, union_aligned
from reviewlake.operators.joins import drop_matching, keep_matching, measured
from reviewlake.operators.topic import delivery_order, valid_deliveries
from reviewlake.plans.compaction import held_keys, is_compacted
from reviewlake.schemas import GAME_KEY, GOLD_COLUMNS, GOLD_DDL
from reviewlake.sinks.tables import append_partitioned, list_children, overwrite_partitioned, path_exists, read_or_empty

GOLD_KEY = [GAME_KEY, "review_id"]


def read_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """All of Gold: what earlier runs left (`gold_base`) and what this lake appended."""
    appended = read_or_empty(spark, lake.gold, GOLD_DDL).select(*GOLD_COLUMNS)
    if lake.gold_base and path_exists(spark, lake.gold_base):
        return union_aligned(spark.read.schema(GOLD_DDL).parquet(lake.gold_base).select(*GOLD_COLUMNS), appended)
    return appended


def tracked_game_ids(spark: SparkSession, lake: Lake) -> DataFrame:
    """The games Gold tracks (`appid`).

    The lake's own Gold is partitioned by game, so its games are its folder names
    and no row is read; a base table from earlier runs is scanned for its keys.
    """
    prefix = f"{GAME_KEY}="
    folders = [(name[len(prefix):],) for name in list_children(spark, lake.gold) if name.startswith(prefix)]
    games = spark.createDataFrame(folders, f"{GAME_KEY} string")
    if lake.gold_base and path_exists(spark, lake.gold_base):
        base = spark.read.schema(GOLD_DDL).parquet(lake.gold_base).select(GAME_KEY).where(F.col(GAME_KEY).isNotNull())
        games = games.unionByName(base)
    return games.distinct()


def repair_gold(spark: SparkSession, gold: DataFrame, messages: DataFrame, documents: DataFrame,
                target: str) -> DataFrame:
    """Writes Gold anew to `target`, one row per review, and returns it; the Gold that was read stays as it is.

    Of differing copies, one with a recommendation is kept, then the most voted, then
    the smallest by column. A missing recommendation comes from the review's last topic
    message, and a missing name from the catalog.
    """
    rest = [c for c in GOLD_COLUMNS if c not in GOLD_KEY]
    order = F.struct(F.isnull("recommended").alias("unrated"), F.isnull("votes_up").alias("unvoted"),
                     (-F.col("votes_up")).alias("votes"),
                     *[part for c in rest for part in (F.isnull(c).alias(f"no_{c}"), F.col(c))])
    kept = gold.groupBy(*GOLD_KEY).agg(F.min(order).alias("kept")).select(*GOLD_KEY, *[f"kept.{c}" for c in rest])
    rated = valid_deliveries(messages).groupBy(GAME_KEY, decimal_id("recommendationid").alias("review_id")).agg(
        F.max_by("voted_up", delivery_order()).alias("voted_up"))
    names = measured(documents.groupBy(GAME_KEY).agg(F.min("name").alias("name")))
    repaired = kept.join(rated, GOLD_KEY, "left").join(names, GAME_KEY, "left").withColumns({
        "recommended": F.coalesce("recommended", "voted_up"), "app_name": F.coalesce("app_name", "name")})
    overwrite_partitioned(repaired.select(*GOLD_COLUMNS), target, GAME_KEY)
    return spark.read.schema(GOLD_DDL).parquet(target).select(*GOLD_COLUMNS)


def append_new_reviews(spark: SparkSession, lake: Lake, candidates: DataFrame, name: str,
                       games: DataFrame | None = None) -> DataFrame:
    """Appends the candidate rows whose key Gold does not hold; returns exactly the rows appended.

    `games`, when given, holds every game of the candidates: Gold is then read for
    those games only, so a small batch does not scan all of Gold for its keys. Of a
    compacted `gold_base`, only files whose id range holds a candidate are read.
    """
    if lake.gold_base and is_compacted(spark, lake.gold_base):
        held = gold_keys(read_or_empty(spark, lake.gold, GOLD_DDL)).union(held_keys(spark, lake.gold_base, candidates))
    else:
        held = gold_keys(read_gold(spark, lake))
    if games is not None:
        held = keep_matching(held, games, [GAME_KEY])
    new = drop_matching(candidates.select(*GOLD_COLUMNS), held, GOLD_KEY)
    stage = lake.staging(name)
    new.write.mode("errorifexists").parquet(stage)
    staged = spark.read.schema(GOLD_DDL).parquet(stage).select(*GOLD_COLUMNS)
    append_partitioned(staged, lake.gold, GAME_KEY)
    return staged
