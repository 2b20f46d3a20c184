"""Games that the same people like.

Counting common fans visits every two games of an author. An author who likes
thousands of games has millions of such pairs, so long lists are cut into parts, and
each two parts of a list are a row of their own that any task can take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.names import text_flag
from reviewlake.operators.joins import measured
from reviewlake.schemas import GAME_KEY

# Games in a part of an author's list, about.
PART_GAMES = 100


def fans(history: DataFrame) -> DataFrame:
    """(author, game): each author and each game that a line of theirs recommends, once."""
    return (history.where(text_flag("recommended") & F.col("author_steamid").isNotNull() & F.col("app_id").isNotNull())
            .select(F.col("author_steamid").alias("author"), F.col("app_id").alias("game")).distinct())


def common_fans(likes: DataFrame, part_games: int = PART_GAMES) -> DataFrame:
    """(a, b, n_common): the number of authors who like both games, for every two games that share one; a < b."""
    sizes = likes.groupBy("author").agg(F.ceil(F.count("*") / part_games).alias("parts"), F.count("*").alias("n")).where("n > 1")
    lists = measured(likes.join(sizes, "author").withColumn("part", F.pmod(F.xxhash64("game"), F.col("parts")))
                     .groupBy("author", "parts", "part").agg(F.collect_list("game").alias("games")))
    short = lists.where("parts = 1").select("games", F.col("games").alias("others"), F.lit(True).alias("same"))
    long = lists.where("parts > 1")
    met = long.select("author", "games", "part", F.explode(F.sequence("part", F.col("parts") - 1)).alias("other")).join(
        long.select("author", F.col("part").alias("other"), F.col("games").alias("others")), ["author", "other"])
    pairs = short.union(met.select("games", "others", (F.col("part") == F.col("other")).alias("same")))
    each = pairs.select(F.explode("games").alias("x"), "others", "same").select("x", F.explode("others").alias("y"), "same")
    return (each.where("not same or x < y").groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .agg(F.count("*").alias("n_common")))


def games_liked_together(history: DataFrame, top: int = 10) -> DataFrame:
    """For each game, the `top` other games whose fans overlap most with its own.

    similarity is the share of common fans among all fans of the two games. Equal ones
    are ranked by game id.
    """
    likes = measured(fans(history))
    sizes = measured(likes.groupBy("game").agg(F.count("*").alias("n")))
    common = common_fans(likes)
    both = common.select(F.col("a").alias("game"), F.col("b").alias("other"), "n_common").union(common.select("b", "a", "n_common"))
    scored = both.join(sizes, "game").join(sizes.select(F.col("game").alias("other"), F.col("n").alias("n_other")), "other").withColumn(
        "similarity", F.col("n_common") / (F.col("n") + F.col("n_other") - F.col("n_common")))
    order = Window.partitionBy("game").orderBy(F.desc("similarity"), "other")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("game").cast("string").alias(GAME_KEY), "rank", F.col("other").cast("string").alias("other_appid"), "n_common", "similarity")
