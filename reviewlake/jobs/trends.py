"""Reports on how opinions, review lengths and game names develop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions.time import utc_date
from reviewlake.operators import complaints, fans
from reviewlake.schemas import GAME_KEY, UNIDENTIFIED_NAME
from reviewlake.sources.tables import GAME_CATALOG, GOLD_REVIEWS, REVIEW_HISTORY, read_table

# Each game's ten others with the largest share of common fans.
LIKED_TOGETHER_SQL = """
WITH likes AS (SELECT DISTINCT author_steamid AS author, app_id AS game FROM review_history
               WHERE lower(recommended) = 'true' AND author_steamid IS NOT NULL AND app_id IS NOT NULL),
     sizes AS (SELECT game, count(*) AS n FROM likes GROUP BY game),
     common AS (SELECT a.game, b.game AS other, count(*) AS n_common FROM likes a JOIN likes b ON a.author = b.author AND a.game <> b.game
                GROUP BY ALL),
     scored AS (SELECT c.*, n_common / (s.n + o.n - n_common) AS similarity FROM common c JOIN sizes s ON c.game = s.game
                JOIN sizes o ON c.other = o.game)
SELECT CAST(game AS VARCHAR) AS appid, CAST(row_number() OVER best AS INTEGER) AS rank, CAST(other AS VARCHAR) AS other_appid, n_common, similarity
FROM scored WINDOW best AS (PARTITION BY game ORDER BY similarity DESC, other) QUALIFY row_number() OVER best <= 10
"""

# Per (game, review), the flag, text and creation time of the current version.
_CURRENT_SQL = """
SELECT app_id, lower(recommended) = 'true' AS liked, review, CAST(floor(timestamp_created / 86400) AS INTEGER) AS day FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id, review_id ORDER BY floor(timestamp_updated / 86400) DESC NULLS LAST,
    votes_helpful DESC NULLS LAST, weighted_vote_score DESC NULLS LAST, line_no) AS rn
  FROM review_history WHERE app_id IS NOT NULL AND review_id IS NOT NULL)
WHERE rn = 1 AND lower(recommended) IN ('true', 'false')
"""

# Each game's ten words with the largest difference between their shares of negative and positive reviews.
COMPLAINT_WORDS_SQL = f"""
WITH reviews AS ({_CURRENT_SQL}),
     sizes AS (SELECT app_id, count(*) FILTER (NOT liked) AS neg, count(*) FILTER (liked) AS pos FROM reviews GROUP BY app_id),
     words AS (SELECT app_id, liked, unnest(list_distinct(list_transform(regexp_extract_all(review, '\\p{{L}}[\\p{{L}}\\p{{M}}]*'), lambda w: lower(w)))) AS word
               FROM reviews),
     held AS (SELECT app_id, word, count(*) FILTER (NOT liked) AS n, count(*) FILTER (liked) AS p FROM words GROUP BY ALL)
SELECT CAST(app_id AS VARCHAR) AS appid, CAST(row_number() OVER best AS INTEGER) AS rank, word, n AS n_negative,
       n / greatest(neg, 1) AS share_negative, p / greatest(pos, 1) AS share_positive
FROM held JOIN sizes USING (app_id) WHERE n * greatest(pos, 1) > p * greatest(neg, 1)
WINDOW best AS (PARTITION BY app_id ORDER BY n * greatest(pos, 1) - p * greatest(neg, 1) DESC, word) QUALIFY row_number() OVER best <= 10
"""

# Each game's three days with the most negative reviews above the average of the 28 days before.
REVIEW_BOMBS_SQL = f"""
WITH days AS (SELECT app_id, day, count(*) FILTER (NOT liked) AS n_negative, count(*) FILTER (liked) AS n_positive
              FROM ({_CURRENT_SQL}) WHERE day IS NOT NULL GROUP BY ALL),
     usual AS (SELECT d.*, (SELECT coalesce(sum(n_negative), 0) FROM days b WHERE b.app_id = d.app_id AND b.day BETWEEN d.day - 28 AND d.day - 1) AS n_before
               FROM days d WHERE n_negative > 0)
SELECT CAST(app_id AS VARCHAR) AS appid, CAST(row_number() OVER worst AS INTEGER) AS rank, DATE '1970-01-01' + day AS day, n_negative, n_positive,
       CAST(n_before AS BIGINT) AS n_before
FROM usual WINDOW worst AS (PARTITION BY app_id ORDER BY 28 * n_negative - n_before DESC, day) QUALIFY row_number() OVER worst <= 3
"""


def gold_rating_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per game and week (its Monday), how many Gold reviews recommend the game or not.

    A review counts once however often it is stored, and in both numbers if its copies disagree.
    """
    week = F.trunc(utc_date("timestamp_created"), "week").alias("week")
    reviews = read_table(spark, tables, GOLD_REVIEWS).groupBy(GAME_KEY, week, "review_id").agg(
        F.bool_or("recommended").alias("yes"), F.bool_or(~F.col("recommended")).alias("no"))
    counts = reviews.groupBy(GAME_KEY, "week").agg(
        F.count("*").alias("n_reviews"), F.count_if("yes").alias("n_recommended"), F.count_if("no").alias("n_not_recommended"))
    return counts.withColumn("share_recommended", F.try_divide("n_recommended", F.col("n_recommended") + F.col("n_not_recommended")))


def review_length_profile(spark: SparkSession, tables: str, short: int = 80, medium: int = 500) -> DataFrame:
    """Per game and language, how many Gold reviews are empty, short, medium or long, in characters."""
    size = F.coalesce(F.length("review"), F.lit(0))
    band = F.when(size == 0, "empty").when(size <= short, "short").when(size <= medium, "medium").otherwise("long")
    reviews = read_table(spark, tables, GOLD_REVIEWS).select(GAME_KEY, "language", band.alias("band"), "review_id").distinct()
    counts = reviews.groupBy(GAME_KEY, "language", "band").agg(F.count("*").alias("n_reviews"))
    return counts.withColumn("share", F.col("n_reviews") / F.sum("n_reviews").over(Window.partitionBy(GAME_KEY, "language")))


def catalog_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Games that the dump, the catalog and Gold name differently, with the names each has for them."""
    sources = {
        "dump_names": read_table(spark, tables, REVIEW_HISTORY).select(F.col("app_id").cast("string").alias(GAME_KEY), F.col("app_name").alias("name")),
        "catalog_names": read_table(spark, tables, GAME_CATALOG).select(GAME_KEY, "name"),
        "gold_names": read_table(spark, tables, GOLD_REVIEWS).select(GAME_KEY, F.col("app_name").alias("name")),
    }
    named = None
    for source, names in sources.items():
        some = names.where((F.col("name") != UNIDENTIFIED_NAME) & F.col(GAME_KEY).isNotNull()).distinct().withColumn("source", F.lit(source))
        named = some if named is None else named.unionByName(some)
    lists = named.groupBy(GAME_KEY).agg(*[F.sort_array(F.collect_set(F.when(F.col("source") == s, F.col("name")))).alias(s) for s in sources])
    seen = F.filter(F.array(*sources), lambda names: F.size(names) > 0)
    return lists.where(F.size(F.array_distinct(seen)) > 1)


def games_liked_together(spark: SparkSession, tables: str) -> DataFrame:
    """For each game, the ten games most liked by the same people."""
    return fans.games_liked_together(read_table(spark, tables, REVIEW_HISTORY))


def complaint_words(spark: SparkSession, tables: str) -> DataFrame:
    """For each game, the ten words that most set its negative reviews apart."""
    return complaints.complaint_words(read_table(spark, tables, REVIEW_HISTORY))


def review_bombs(spark: SparkSession, tables: str) -> DataFrame:
    """For each game, the three days on which negative reviews most exceeded their usual number."""
    return complaints.review_bombs(read_table(spark, tables, REVIEW_HISTORY))
