"""Operators that shape, check and summarise Gold.

Gold has one schema for reviews from the dump and from the feed and is
partitioned by `appid`. The dashboards' numbers are plain aggregates over it;
shares come from a window over the already aggregated rows, never over reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.ids import decimal_id
from reviewlake.functions.time import utc_date
from reviewlake.schemas import GAME_KEY, GOLD_COLUMNS

TOP_HELPFUL = 3


def union_aligned(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from one input is null in its rows."""
    result = frames[0]
    for more in frames[1:]:
        result = result.unionByName(more, allowMissingColumns=True)
    return result


def tracked_games(gold: DataFrame) -> DataFrame:
    """Games with a Gold partition, with their Gold rows (repeats included)."""
    return (gold.where(F.col(GAME_KEY).isNotNull()).groupBy(GAME_KEY)
            .agg(F.count(F.lit(1)).alias("gold_rows")))


def gold_keys(gold: DataFrame) -> DataFrame:
    """The (game, review) keys Gold holds."""
    return gold.select(GAME_KEY, "review_id")


def increment_to_gold(increment: DataFrame, names: DataFrame) -> DataFrame:
    """Silver increment rows in the Gold schema; `names` (appid, name) gives each game's catalog name."""
    rows = increment.select(
        F.col("app_id").alias(GAME_KEY), decimal_id("recommendationid").alias("review_id"), "language", "steamid",
        "last_played", "num_games_owned", "playtime_forever", "playtime_last_two_weeks", "review",
        F.col("voted_up").alias("recommended"), "votes_up", "votes_funny", "timestamp_created")
    named = rows.join(names.select(GAME_KEY, F.col("name").alias("app_name")), GAME_KEY, "left")
    return named.select(*GOLD_COLUMNS)


GOLD_FEED_COLUMNS = ("recommendationid", "language", "steamid", "playtime_last_two_weeks", "num_games_owned",
                     "playtime_forever", "review", "votes_up", "votes_funny", "timestamp_created")


def project_gold_feed(increment: DataFrame) -> DataFrame:
    """Silver increment rows cut to the eleven columns feed rows have in Gold.

    Rows that lack some of those columns (the narrow Silver shape has no
    `playtime_last_two_weeks` or `votes_funny`) pass with all their own columns,
    the game key renamed, instead of failing.
    """
    if all(c in increment.columns for c in GOLD_FEED_COLUMNS):
        return increment.select(F.col("app_id").alias(GAME_KEY), *GOLD_FEED_COLUMNS)
    return increment.select(F.col("app_id").alias(GAME_KEY), *[c for c in increment.columns if c != "app_id"])


def project_silver_narrow(increment: DataFrame) -> DataFrame:
    """Silver increment rows cut to the eleven-column narrow Silver shape."""
    return increment.select(
        "app_id", "recommendationid", "steamid", "language", "last_played", "num_games_owned", "playtime_forever",
        "review", "voted_up", "votes_up", "timestamp_created")


def rating_distribution(gold: DataFrame) -> DataFrame:
    """Gold rows per recommendation value (null a value of its own) and their share of all rows."""
    counts = gold.groupBy("recommended").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("recommended", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def rating_by_game(gold: DataFrame) -> DataFrame:
    """Per game, Gold rows per recommendation value and their share of the game's rows."""
    counts = gold.groupBy(GAME_KEY, "recommended").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(GAME_KEY))
    return counts.select(GAME_KEY, "recommended", "n", share.alias("share"))


def review_volume_by_game(gold: DataFrame) -> DataFrame:
    """Per game: Gold rows (repeats included) and distinct reviews."""
    per_review = gold.groupBy(GAME_KEY, "review_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_review.groupBy(GAME_KEY).agg(F.sum("rows").alias("n_rows"), F.count("review_id").alias("n_reviews"))


def daily_review_volume(gold: DataFrame) -> DataFrame:
    """Distinct Gold reviews per game and UTC creation day (a null time is a null day)."""
    keyed = gold.select(GAME_KEY, utc_date("timestamp_created").alias("day"), "review_id").distinct()
    return keyed.groupBy(GAME_KEY, "day").agg(F.count("review_id").alias("n_reviews"))


def review_volume_by_language(gold: DataFrame) -> DataFrame:
    """Distinct (game, review) pairs per language text, compared exactly (null a group)."""
    keyed = gold.select("language", GAME_KEY, "review_id").distinct()
    return keyed.groupBy("language").agg(F.count(F.lit(1)).alias("n_reviews"))


def top_helpful_reviews(gold: DataFrame, k: int = TOP_HELPFUL) -> DataFrame:
    """Each game's `k` reviews with most votes (null votes count 0), ties to the smaller review id.

    The rank filter becomes a partial per-partition top-k before the shuffle, so a
    hot game sends at most k rows per map task.
    """
    per_review = gold.groupBy(GAME_KEY, "review_id").agg(
        F.max(F.coalesce(F.col("votes_up"), F.lit(0))).alias("votes_up"))
    order = Window.partitionBy(GAME_KEY).orderBy(F.desc("votes_up"), F.asc("review_id"))
    ranked = per_review.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(GAME_KEY, "rank", "review_id", "votes_up")


def gold_key_conflicts(gold: DataFrame) -> DataFrame:
    """Review keys stored more than once, with the number of distinct stored versions."""
    per_version = gold.groupBy(*GOLD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_version.groupBy(GAME_KEY, "review_id").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return per_key.where(F.col("n_rows") >= 2).select(
        GAME_KEY, "review_id", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting"))


def serving_rows(gold: DataFrame) -> DataFrame:
    """Gold rows as the serving table holds them: all 14 columns, the game key included."""
    return gold.select(*GOLD_COLUMNS)
