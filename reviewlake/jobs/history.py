"""Jobs over the historical review dump: loading, cleaning, catalog inputs and history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.lake import Lake
from reviewlake.operators import catalog as cat
from reviewlake.operators import history as hist
from reviewlake.operators.joins import drop_matching, keep_matching
from reviewlake.plans import backfill
from reviewlake.schemas import GAME_KEY
from reviewlake.sources.tables import GAME_CATALOG, GOLD_REVIEWS, REVIEW_HISTORY, read_table, table_path

# Each game's largest review id.
LARGEST_REVIEW_ID_SQL = """
SELECT CAST(app_id AS VARCHAR) AS appid, max(review_id) AS max_review_id
FROM review_history WHERE app_id IS NOT NULL GROUP BY app_id
"""

# Each game's smallest name and its number of distinct names.
GAME_NAMES_SQL = """
SELECT CAST(app_id AS VARCHAR) AS appid, min(app_name) AS name, count(DISTINCT app_name) AS n_names
FROM review_history WHERE app_id IS NOT NULL GROUP BY app_id
"""

# Each distinct dump name and the name kept for it.
CLEAN_NAMES_SQL = """
SELECT app_name, CASE WHEN app_name IS NOT NULL AND length(app_name) <= 50 THEN app_name
                      ELSE 'Não identificado' END AS clean_name
FROM (SELECT DISTINCT app_name FROM review_history)
"""

# Creation and update times as midnight UTC of their day.
DAY_STARTS_SQL = """
SELECT line_no, make_timestamp((timestamp_created - (timestamp_created % 86400 + 86400) % 86400) * 1000000)
                AS created_day,
       make_timestamp((timestamp_updated - (timestamp_updated % 86400 + 86400) % 86400) * 1000000) AS updated_day
FROM review_history
"""

# Creation times as UTC dates in text.
CREATION_DATES_SQL = """
SELECT line_no, strftime(make_timestamp(timestamp_created * 1000000), '%Y-%m-%d') AS created_date
FROM review_history
"""

# The history without whole-line repeats once the two review times are days.
DISTINCT_DAY_LINES_SQL = """
SELECT DISTINCT app_id, app_name, review_id, language, review,
       make_timestamp((timestamp_created - (timestamp_created % 86400 + 86400) % 86400) * 1000000) AS timestamp_created,
       make_timestamp((timestamp_updated - (timestamp_updated % 86400 + 86400) % 86400) * 1000000) AS timestamp_updated,
       recommended, votes_helpful, votes_funny, weighted_vote_score, comment_count, steam_purchase, received_for_free,
       written_during_early_access, author_steamid, author_num_games_owned, author_num_reviews,
       author_playtime_forever, author_playtime_last_two_weeks, author_playtime_at_review, author_last_played
FROM review_history
"""

# Deduplicated history in the twelve columns history rows have in Gold.
HISTORY_GOLD_COLUMNS_SQL = f"""
SELECT CAST(app_id AS VARCHAR) AS appid, app_name, review_id, language, author_steamid, author_last_played,
       author_num_games_owned, author_playtime_forever,
       CASE lower(recommended) WHEN 'true' THEN true WHEN 'false' THEN false END AS recommended,
       votes_helpful, votes_funny, timestamp_created
FROM ({DISTINCT_DAY_LINES_SQL}) WHERE app_id IS NOT NULL
"""

# History lines of games that Gold tracks.
TRACKED_LINES_SQL = """
SELECT line_no, CAST(app_id AS VARCHAR) AS appid, review_id FROM review_history
WHERE CAST(app_id AS VARCHAR) IN (SELECT appid FROM gold_reviews)
"""

# History lines of games whose catalog name selects them.
SELECTED_LINES_SQL = """
SELECT line_no, CAST(app_id AS VARCHAR) AS appid, review_id FROM review_history
WHERE CAST(app_id AS VARCHAR) IN (
  SELECT appid FROM (SELECT appid, min(name) AS name FROM game_catalog GROUP BY appid)
  WHERE regexp_matches(name, '[A-Za-z]') AND name <> 'Não identificado')
"""

# History review keys that Gold lacks.
NEW_REVIEW_KEYS_SQL = """
SELECT DISTINCT CAST(app_id AS VARCHAR) AS appid, review_id FROM review_history
WHERE app_id IS NOT NULL AND review_id IS NOT NULL
EXCEPT
SELECT appid, review_id FROM gold_reviews
"""

# Per author: distinct reviews, distinct games, first creation time.
AUTHOR_ACTIVITY_SQL = """
SELECT author_steamid AS steamid, count(DISTINCT review_id) AS n_reviews, count(DISTINCT app_id) AS n_games,
       min(timestamp_created) AS first_created
FROM review_history
WHERE author_steamid IS NOT NULL AND app_id IS NOT NULL AND review_id IS NOT NULL
GROUP BY author_steamid
"""

# Per game: lines, distinct lines, reviews, edited reviews, lines without an id.
DIRTY_LINES_SQL = """
WITH e AS (SELECT app_id, review_id FROM review_history WHERE review_id IS NOT NULL
           GROUP BY app_id, review_id HAVING count(DISTINCT line_no) > 1)
SELECT h.app_id, count(*) AS n_lines, count(DISTINCT line_no) AS n_distinct_lines,
       count(DISTINCT review_id) AS n_reviews,
       (SELECT count(*) FROM e WHERE e.app_id IS NOT DISTINCT FROM h.app_id) AS n_edited,
       count(*) FILTER (WHERE review_id IS NULL) AS n_no_id
FROM review_history h GROUP BY h.app_id
"""

# Per review: the chosen version and how many lines carried it.
CURRENT_VERSIONS_SQL = """
WITH ranked AS (
  SELECT app_id, review_id, line_no, timestamp_updated, votes_helpful,
         row_number() OVER (PARTITION BY app_id, review_id
                            ORDER BY floor(timestamp_updated / 86400) DESC NULLS LAST, votes_helpful DESC NULLS LAST,
                                     weighted_vote_score DESC NULLS LAST, line_no ASC) AS rn,
         count(*) OVER (PARTITION BY app_id, review_id) AS n_lines
  FROM review_history WHERE app_id IS NOT NULL AND review_id IS NOT NULL)
SELECT CAST(r.app_id AS VARCHAR) AS appid, r.review_id, r.line_no AS chosen_line_no, r.timestamp_updated,
       r.votes_helpful, r.n_lines,
       (SELECT count(DISTINCT line_no) FROM review_history h
        WHERE h.app_id = r.app_id AND h.review_id = r.review_id) AS n_versions
FROM ranked r WHERE rn = 1
"""


# Silver history: lines with both keys, the game id as text and the four flags as booleans.
SILVER_HISTORY_SQL = """
SELECT CAST(app_id AS VARCHAR) AS app_id, app_name, review_id, language, review, timestamp_created,
       timestamp_updated, CASE lower(recommended) WHEN 'true' THEN true WHEN 'false' THEN false END AS recommended,
       votes_helpful, votes_funny, weighted_vote_score, comment_count,
       CASE lower(steam_purchase) WHEN 'true' THEN true WHEN 'false' THEN false END AS steam_purchase,
       CASE lower(received_for_free) WHEN 'true' THEN true WHEN 'false' THEN false END AS received_for_free,
       CASE lower(written_during_early_access) WHEN 'true' THEN true WHEN 'false' THEN false END
         AS written_during_early_access,
       author_steamid, author_num_games_owned, author_num_reviews, author_playtime_forever,
       author_playtime_last_two_weeks, author_playtime_at_review, author_last_played
FROM review_history WHERE app_id IS NOT NULL AND review_id IS NOT NULL
"""


def _day_of(col: str) -> str:
    whole = f"CAST(floor({col}) AS BIGINT)"
    return f"make_timestamp(({whole} - ({whole} % 86400 + 86400) % 86400) * 1000000)"


# The current version of every history review, in the Gold schema.
HISTORY_AS_GOLD_SQL = f"""
SELECT CAST(app_id AS VARCHAR) AS appid, app_name, review_id, language, author_steamid AS steamid,
       {_day_of("author_last_played")} AS last_played, author_num_games_owned AS num_games_owned,
       CAST(trunc(author_playtime_forever) AS BIGINT) AS playtime_forever,
       CAST(trunc(author_playtime_last_two_weeks) AS BIGINT) AS playtime_last_two_weeks, review,
       CASE lower(recommended) WHEN 'true' THEN true WHEN 'false' THEN false END AS recommended,
       votes_helpful AS votes_up, votes_funny, {_day_of("timestamp_created")} AS timestamp_created
FROM (SELECT *, row_number() OVER (PARTITION BY app_id, review_id
                                   ORDER BY floor(timestamp_updated / 86400) DESC NULLS LAST,
                                            votes_helpful DESC NULLS LAST, weighted_vote_score DESC NULLS LAST,
                                            line_no ASC) AS rn
      FROM review_history WHERE app_id IS NOT NULL AND review_id IS NOT NULL)
WHERE rn = 1
"""

# History reviews of selected games that Gold lacks, in the Gold schema.
BACKFILLED_REVIEWS_SQL = f"""
SELECT * FROM ({HISTORY_AS_GOLD_SQL}) h
WHERE h.appid IN (SELECT appid FROM (SELECT appid, min(name) AS name FROM game_catalog GROUP BY appid)
                  WHERE regexp_matches(name, '[A-Za-z]') AND name <> 'Não identificado')
  AND NOT EXISTS (SELECT 1 FROM gold_reviews g WHERE g.appid = h.appid AND g.review_id = h.review_id)
"""


def _history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, REVIEW_HISTORY)


def max_review_id(spark: SparkSession, tables: str) -> DataFrame:
    """Each game's largest historical review id, its first mark."""
    return hist.max_review_id(_history(spark, tables))


def game_name(spark: SparkSession, tables: str) -> DataFrame:
    """Each game's repeatable name and its number of distinct names."""
    return hist.game_name(_history(spark, tables))


def clean_game_name(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct dump name with the name kept for it."""
    return hist.clean_game_names(_history(spark, tables))


def epoch_to_day(spark: SparkSession, tables: str) -> DataFrame:
    """Each line's creation and update days as midnight UTC timestamps."""
    return hist.epoch_to_day(_history(spark, tables))


def epoch_to_date_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each line's UTC creation date as text."""
    return hist.epoch_to_date_text(_history(spark, tables))


def dedup_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The history without whole-line repeats, times as days, edited versions kept."""
    return hist.dedup_rows(_history(spark, tables))


def latest_review_version(spark: SparkSession, tables: str) -> DataFrame:
    """Each review's chosen current version with its line counts."""
    return hist.latest_review_version(_history(spark, tables))


def project_gold_history(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated history in the twelve columns of history rows in Gold."""
    return hist.project_gold_history(_history(spark, tables))


def only_tracked(spark: SparkSession, tables: str) -> DataFrame:
    """History lines of games that Gold tracks."""
    tracked = read_table(spark, tables, GOLD_REVIEWS).select(GAME_KEY).where(F.col(GAME_KEY).isNotNull())
    lines = keep_matching(hist.lines_with_game(_history(spark, tables)), tracked, [GAME_KEY])
    return lines.select("line_no", GAME_KEY, "review_id")


def only_selected(spark: SparkSession, tables: str) -> DataFrame:
    """History lines of games whose catalog name selects them for Gold."""
    named = cat.named_games(cat.resolve_documents(read_table(spark, tables, GAME_CATALOG))).select(GAME_KEY)
    lines = keep_matching(hist.lines_with_game(_history(spark, tables)), named, [GAME_KEY])
    return lines.select("line_no", GAME_KEY, "review_id")


def only_new_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """History review keys that Gold does not hold yet."""
    gold = read_table(spark, tables, GOLD_REVIEWS).select(GAME_KEY, "review_id")
    return drop_matching(hist.review_keys(_history(spark, tables)), gold, [GAME_KEY, "review_id"])


def author_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per author: reviews written, games reviewed, first review time."""
    return hist.author_activity(_history(spark, tables))


def duplicate_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per game: how many repeated lines, edited reviews and lines without an id its history has."""
    return hist.duplicate_line_report(_history(spark, tables))


def approx_distinct_reviewers(spark: SparkSession, tables: str) -> DataFrame:
    """Per game: estimated distinct authors."""
    return hist.approx_distinct_reviewers(_history(spark, tables))


def approx_playtime_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per game: approximate median and 90th percentile of author playtime."""
    return hist.approx_playtime_quantiles(_history(spark, tables))


def load_history(spark: SparkSession, tables: str) -> DataFrame:
    """Loads the dump into Silver history (bad lines quarantined) and returns Silver as written."""
    lake = Lake.fresh(spark, "load-history")
    report = backfill.load_history(spark, _history(spark, tables), lake)
    if report.rows_read != report.rows_written + report.rows_quarantined:
        raise RuntimeError(f"rows lost while loading the dump: {report}")
    return backfill.read_silver_history(spark, lake)


def backfill_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Promotes the cleaned history of named games into Gold; returns the rows appended."""
    lake = Lake.fresh(spark, "backfill", gold_base=table_path(tables, GOLD_REVIEWS))
    return backfill.backfill_gold(spark, _history(spark, tables), read_table(spark, tables, GAME_CATALOG), lake)
