"""Operators on the historical review dump (one row per dump line).

The dump is dirty: whole lines repeat (same `line_no`), a review can appear in
several edited versions (same `review_id`, new `line_no`), and parse debris has
null keys. Operators that count or choose per review aggregate per
(game, review, line) first and per review after, so repeated lines collapse in
the map-side partial aggregate and no group is ever gathered as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.names import clean_game_name, text_flag
from reviewlake.functions.time import SECONDS_PER_DAY, day_start_of_epoch, epoch_date_text
from reviewlake.schemas import GAME_KEY, HISTORY_FLAGS, SILVER_HISTORY_COLUMNS

# Relative error of the distinct-author estimate (HyperLogLog++); 1% keeps every game well within 5%.
REVIEWER_ESTIMATE_RSD = 0.01
# Accuracy of the playtime quantile sketch: rank error at most n / accuracy.
PLAYTIME_QUANTILE_ACCURACY = 10000


def _game_text() -> Column:
    return F.col("app_id").cast("string")


def keyed_lines(history: DataFrame) -> DataFrame:
    """Lines with both a game and a review id; the others are parse debris."""
    return history.where(F.col("app_id").isNotNull() & F.col("review_id").isNotNull())


def to_silver_history(history: DataFrame) -> DataFrame:
    """Typed Silver history rows: the game id as text, the four True/False flags as booleans, no line number."""
    cols = []
    for name in SILVER_HISTORY_COLUMNS:
        if name == "app_id":
            cols.append(_game_text().alias("app_id"))
        elif name in HISTORY_FLAGS:
            cols.append(text_flag(name).alias(name))
        else:
            cols.append(F.col(name))
    return keyed_lines(history).select(*cols)


def quarantined_lines(history: DataFrame) -> DataFrame:
    """Lines that cannot go to Silver: a null game or review id."""
    return history.where(F.col("app_id").isNull() | F.col("review_id").isNull())


def epoch_to_day(history: DataFrame) -> DataFrame:
    """Each line's creation and update times as midnight UTC of their day."""
    return history.select("line_no", day_start_of_epoch("timestamp_created").alias("created_day"),
                          day_start_of_epoch("timestamp_updated").alias("updated_day"))


def epoch_to_date_text(history: DataFrame) -> DataFrame:
    """Each line's creation time as its UTC date in yyyy-MM-dd text."""
    return history.select("line_no", epoch_date_text("timestamp_created").alias("created_date"))


def dedup_rows(history: DataFrame) -> DataFrame:
    """Whole-line distinct after the two review times become days; edited versions survive.

    The distinct runs before any projection, since dropping a column first would
    merge versions that differ only in that column.
    """
    days = (history.drop("line_no")
            .withColumn("timestamp_created", day_start_of_epoch("timestamp_created"))
            .withColumn("timestamp_updated", day_start_of_epoch("timestamp_updated")))
    return days.dropDuplicates()


def project_gold_history(history: DataFrame) -> DataFrame:
    """Deduplicated history cut to the twelve columns history rows have in Gold."""
    rows = dedup_rows(history).where(F.col("app_id").isNotNull())
    return rows.select(
        _game_text().alias(GAME_KEY), "app_name", "review_id", "language", "author_steamid", "author_last_played",
        "author_num_games_owned", "author_playtime_forever", text_flag("recommended").alias("recommended"),
        "votes_helpful", "votes_funny", "timestamp_created")


def version_order(updated: Column, votes: Column, score: Column, line_no: Column) -> Column:
    """Order of a review's versions, greatest first: latest update day, most votes, highest score, first line.

    Struct comparison ranks a null field below any value, so nulls come last.
    """
    day = F.floor(updated / SECONDS_PER_DAY)
    return F.struct(day.alias("day"), votes.alias("votes"), score.alias("score"), (-line_no).alias("line"))


def latest_review_version(history: DataFrame) -> DataFrame:
    """Per review: the chosen current version, and how many lines and distinct lines carried the review."""
    per_line = keyed_lines(history).groupBy("app_id", "review_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.struct("timestamp_updated", "votes_helpful", "weighted_vote_score")).alias("v"))
    order = version_order(F.col("v.timestamp_updated"), F.col("v.votes_helpful"), F.col("v.weighted_vote_score"),
                          F.col("line_no"))
    per_review = per_line.groupBy("app_id", "review_id").agg(
        F.max_by(F.struct("line_no", "v"), order).alias("chosen"),
        F.sum("copies").alias("n_lines"), F.count(F.lit(1)).alias("n_versions"))
    return per_review.select(
        _game_text().alias(GAME_KEY), "review_id", F.col("chosen.line_no").alias("chosen_line_no"),
        F.col("chosen.v.timestamp_updated").alias("timestamp_updated"),
        F.col("chosen.v.votes_helpful").alias("votes_helpful"), "n_lines", "n_versions")


def history_to_gold(history: DataFrame) -> DataFrame:
    """One Gold row per (game, review) of the dump: its current version, converted to the Gold schema."""
    lines = keyed_lines(history)
    order = version_order(F.col("timestamp_updated"), F.col("votes_helpful"), F.col("weighted_vote_score"),
                          F.col("line_no"))
    gold = F.struct(
        F.col("app_name"), F.col("language"), F.col("author_steamid").alias("steamid"),
        day_start_of_epoch("author_last_played").alias("last_played"),
        F.col("author_num_games_owned").alias("num_games_owned"),
        F.col("author_playtime_forever").try_cast("bigint").alias("playtime_forever"),
        F.col("author_playtime_last_two_weeks").try_cast("bigint").alias("playtime_last_two_weeks"),
        F.col("review"), text_flag("recommended").alias("recommended"), F.col("votes_helpful").alias("votes_up"),
        F.col("votes_funny"), day_start_of_epoch("timestamp_created").alias("timestamp_created"))
    chosen = lines.groupBy("app_id", "review_id").agg(F.max_by(gold, order).alias("g"))
    return chosen.select(
        _game_text().alias(GAME_KEY), "g.app_name", "review_id", "g.language", "g.steamid", "g.last_played",
        "g.num_games_owned", "g.playtime_forever", "g.playtime_last_two_weeks", "g.review", "g.recommended",
        "g.votes_up", "g.votes_funny", "g.timestamp_created")


def max_review_id(history: DataFrame) -> DataFrame:
    """Each game's largest review id; null if all its ids are null."""
    return (history.where(F.col("app_id").isNotNull()).groupBy(_game_text().alias(GAME_KEY))
            .agg(F.max("review_id").alias("max_review_id")))


def game_name(history: DataFrame) -> DataFrame:
    """Each game's smallest non-null name in code-point order, and its number of distinct names."""
    names = (history.where(F.col("app_id").isNotNull())
             .select(_game_text().alias(GAME_KEY), "app_name").distinct())
    return names.groupBy(GAME_KEY).agg(F.min("app_name").alias("name"), F.count("app_name").alias("n_names"))


def clean_game_names(history: DataFrame) -> DataFrame:
    """Each distinct dump name (null included) and the name kept for it."""
    return history.select("app_name").distinct().select("app_name", clean_game_name("app_name").alias("clean_name"))


def author_activity(history: DataFrame) -> DataFrame:
    """Per author: distinct reviews, distinct games, and the earliest creation time."""
    lines = keyed_lines(history).where(F.col("author_steamid").isNotNull())
    return lines.groupBy(F.col("author_steamid").alias("steamid")).agg(
        F.count_distinct("review_id").alias("n_reviews"), F.count_distinct("app_id").alias("n_games"),
        F.min("timestamp_created").alias("first_created"))


def duplicate_line_report(history: DataFrame) -> DataFrame:
    """Per game (null a group of its own): lines, distinct lines, reviews, edited reviews, lines without an id.

    Copies of a line share its `line_no`, so distinct lines add up across reviews.
    """
    per_line = history.groupBy("app_id", "review_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    per_review = per_line.groupBy("app_id", "review_id").agg(
        F.sum("copies").alias("lines"), F.count(F.lit(1)).alias("line_nos"))
    has_id = F.col("review_id").isNotNull()
    return per_review.groupBy("app_id").agg(
        F.sum("lines").alias("n_lines"), F.sum("line_nos").alias("n_distinct_lines"),
        F.count("review_id").alias("n_reviews"),
        F.count_if(has_id & (F.col("line_nos") > 1)).alias("n_edited"),
        F.coalesce(F.sum(F.when(~has_id, F.col("lines"))), F.lit(0)).alias("n_no_id"))


def approx_distinct_reviewers(history: DataFrame) -> DataFrame:
    """Per game: an estimate of its distinct authors, from a HyperLogLog++ sketch merged map-side."""
    return (history.where(F.col("app_id").isNotNull()).groupBy(_game_text().alias(GAME_KEY))
            .agg(F.approx_count_distinct("author_steamid", REVIEWER_ESTIMATE_RSD).alias("reviewers")))


def approx_playtime_quantiles(history: DataFrame) -> DataFrame:
    """Per game: approximate median and 90th percentile of author playtime, from mergeable quantile sketches."""
    lines = history.where(F.col("app_id").isNotNull() & F.col("author_playtime_forever").isNotNull())
    q = F.percentile_approx("author_playtime_forever", [0.5, 0.9], PLAYTIME_QUANTILE_ACCURACY)
    return (lines.groupBy(_game_text().alias(GAME_KEY)).agg(q.alias("q"))
            .select(GAME_KEY, F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def lines_with_game(history: DataFrame) -> DataFrame:
    """Line number, game id as text, and review id of each line."""
    return history.select("line_no", _game_text().alias(GAME_KEY), "review_id")


def review_keys(history: DataFrame) -> DataFrame:
    """Distinct (game, review) keys of the dump."""
    return keyed_lines(history).select(_game_text().alias(GAME_KEY), "review_id").distinct()


def current_reviews(history: DataFrame, *columns: Column) -> DataFrame:
    """(app_id, review_id, *columns) of each review's current version."""
    order = version_order(F.col("timestamp_updated"), F.col("votes_helpful"), F.col("weighted_vote_score"), F.col("line_no"))
    return keyed_lines(history).groupBy("app_id", "review_id").agg(F.max_by(F.struct(*columns), order).alias("now")).select(
        "app_id", "review_id", "now.*")
