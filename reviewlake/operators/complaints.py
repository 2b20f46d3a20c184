"""What players complain about, and when: reports on the negative reviews of each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.names import text_flag
from reviewlake.functions.time import SECONDS_PER_DAY
from reviewlake.operators.history import current_reviews
from reviewlake.operators.joins import attach, measured
from reviewlake.schemas import GAME_KEY

# A letter with all letters and combining marks after it.
WORD = r"(\p{L}[\p{L}\p{M}]*)"
# Days before a day that tell its usual number of negative reviews.
USUAL_DAYS = 28


def complaint_words(history: DataFrame, top: int = 10) -> DataFrame:
    """For each game, the `top` words that negative reviews hold more often than positive ones.

    A review counts once for a word, by its current version. Words are lower-cased.
    Equal differences are ranked by word.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("review", F.lit(WORD), F.lit(1)), F.lower))
    # Stored, because the totals and the words both read it.
    reviews = measured(current_reviews(history, text_flag("recommended").alias("liked"), words.alias("words")).where("liked is not null"))
    sizes = reviews.groupBy("app_id").agg(F.count_if(~F.col("liked")).alias("negative"), F.count_if("liked").alias("positive"))
    held = reviews.select("app_id", "liked", F.explode("words").alias("word")).groupBy("app_id", "word").agg(
        F.count_if(~F.col("liked")).alias("n_negative"), F.count_if("liked").alias("n_positive")).where("n_negative > 0")
    # The difference of the shares times both totals is a whole number, so equal ones are equal.
    whole = {c: F.greatest(c, F.lit(1)).cast("decimal(19,0)") for c in ("negative", "positive")}
    scored = attach(held, sizes, ["app_id"]).withColumn(
        "more", F.col("n_negative").cast("decimal(19,0)") * whole["positive"] - F.col("n_positive").cast("decimal(19,0)") * whole["negative"])
    order = Window.partitionBy("app_id").orderBy(F.desc("more"), "word")
    return scored.where("more > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("app_id").cast("string").alias(GAME_KEY), "rank", "word", "n_negative",
        (F.col("n_negative") / whole["negative"].cast("double")).alias("share_negative"),
        (F.col("n_positive") / whole["positive"].cast("double")).alias("share_positive"))


def review_bombs(history: DataFrame, top: int = 3) -> DataFrame:
    """For each game, the `top` days whose negative reviews most exceed the daily average of the 28 days before.

    Reviews count by their current version, on the UTC day of their creation. Equal
    days are ranked by date.
    """
    day = F.floor(F.col("timestamp_created") / SECONDS_PER_DAY).cast("int")
    reviews = current_reviews(history, text_flag("recommended").alias("liked"), day.alias("day")).where("liked is not null and day is not null")
    days = reviews.groupBy("app_id", "day").agg(F.count_if(~F.col("liked")).alias("n_negative"), F.count_if("liked").alias("n_positive"))
    before = Window.partitionBy("app_id").orderBy("day").rangeBetween(-USUAL_DAYS, -1)
    usual = days.withColumn("n_before", F.coalesce(F.sum("n_negative").over(before), F.lit(0))).where("n_negative > 0")
    order = Window.partitionBy("app_id").orderBy(F.desc(USUAL_DAYS * F.col("n_negative") - F.col("n_before")), "day")
    return usual.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("app_id").cast("string").alias(GAME_KEY), "rank", F.date_from_unix_date("day").alias("day"), "n_negative", "n_positive", "n_before")
