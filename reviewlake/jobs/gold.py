"""Jobs over Gold: dashboard numbers, validation, serving export, and whole runs of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.jobs.feed import INCREMENT_REVIEWS_SQL
from reviewlake.jobs.history import BACKFILLED_REVIEWS_SQL
from reviewlake.jobs.topic import FLAT_FIELDS_SQL, LAST_DELIVERIES_SQL, PROMOTED_REVIEWS_SQL, promoted_from, silver_from
from reviewlake.lake import Lake
from reviewlake.operators import gold as gd
from reviewlake.plans import backfill, charts, increment
from reviewlake.plans.gold import GOLD_KEY, read_gold
from reviewlake.plans.refresh import scheduled_refresh as run_refresh
from reviewlake.plans.serving import export_serving as run_export
from reviewlake.schemas import GOLD_COLUMNS
from reviewlake.sources.tables import (FEED_PAGES, GAME_CATALOG, GOLD_REVIEWS, NEXT_FEED_PAGES, RAW_TABLES, REVIEW_HISTORY,
                                       TOPIC_MESSAGES, read_table, table_path)

# Gold rows per recommendation value and their share.
RATING_SHARES_SQL = """
SELECT recommended, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM gold_reviews GROUP BY recommended
"""

# Per game, Gold rows per recommendation value and their share of the game's rows.
GAME_RATING_SHARES_SQL = """
SELECT appid, recommended, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY appid) AS share
FROM gold_reviews GROUP BY appid, recommended
"""

# Per game: Gold rows and distinct reviews.
GAME_VOLUME_SQL = """
SELECT appid, count(*) AS n_rows, count(DISTINCT review_id) AS n_reviews FROM gold_reviews GROUP BY appid
"""

# Distinct reviews per game and UTC creation day.
DAILY_VOLUME_SQL = """
SELECT appid, CAST(timezone('UTC', timestamp_created) AS DATE) AS day, count(DISTINCT review_id) AS n_reviews
FROM gold_reviews GROUP BY ALL
"""

# Distinct (game, review) pairs per language text.
LANGUAGE_VOLUME_SQL = """
SELECT language, count(*) AS n_reviews FROM (SELECT DISTINCT language, appid, review_id FROM gold_reviews)
GROUP BY language
"""

# Each game's three reviews with most votes.
TOP_VOTED_SQL = """
SELECT appid, CAST(rank AS INTEGER) AS rank, review_id, votes_up FROM (
  SELECT appid, review_id, votes_up,
         row_number() OVER (PARTITION BY appid ORDER BY votes_up DESC, review_id ASC) AS rank
  FROM (SELECT appid, review_id, max(coalesce(votes_up, 0)) AS votes_up FROM gold_reviews GROUP BY appid, review_id))
WHERE rank <= 3
"""

# Review keys stored more than once and their distinct versions.
REPEATED_KEYS_SQL = """
SELECT appid, review_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS copies FROM gold_reviews GROUP BY ALL)
GROUP BY appid, review_id HAVING sum(copies) >= 2
"""

# Rows of each raw input.
TABLE_ROWS_SQL = """
SELECT 'review_history' AS table_name, count(*) AS n_rows FROM review_history
UNION ALL SELECT 'feed_pages', count(*) FROM feed_pages
UNION ALL SELECT 'topic_messages', count(*) FROM topic_messages
UNION ALL SELECT 'game_catalog', count(*) FROM game_catalog
UNION ALL SELECT 'silver_files', count(*) FROM silver_files
UNION ALL SELECT 'processed_paths', count(*) FROM processed_paths
UNION ALL SELECT 'gold_reviews', count(*) FROM gold_reviews
"""


# The serving table: every Gold row with all 14 columns.
SERVING_ROWS_SQL = """
SELECT appid, app_name, review_id, language, steamid, last_played, num_games_owned, playtime_forever,
       playtime_last_two_weeks, review, recommended, votes_up, votes_funny, timestamp_created
FROM gold_reviews
"""

# Gold after backfill and promotion replays: the earlier Gold, one backfill, and the promoted rows not added.
GOLD_AFTER_REPLAYS_SQL = f"""
WITH backfilled AS ({BACKFILLED_REVIEWS_SQL}),
promoted AS ({PROMOTED_REVIEWS_SQL})
SELECT * FROM ({SERVING_ROWS_SQL})
UNION ALL SELECT * FROM backfilled
UNION ALL SELECT * FROM promoted p
WHERE NOT EXISTS (SELECT 1 FROM backfilled b WHERE b.appid = p.appid AND b.review_id = p.review_id)
"""


# The rows one refresh appends: the topic plus the published increment (delivered after it), cleaned and promoted.
REFRESH_APPENDED_SQL = promoted_from(silver_from(f"""
WITH published AS (
  SELECT DISTINCT ON (recommendationid) * FROM ({INCREMENT_REVIEWS_SQL})
  WHERE appid IS NOT NULL AND regexp_full_match(recommendationid, '-?[0-9]+')
    AND try_cast(recommendationid AS BIGINT) IS NOT NULL)
SELECT {FLAT_FIELDS_SQL} FROM published
UNION ALL
SELECT {FLAT_FIELDS_SQL} FROM ({LAST_DELIVERIES_SQL})
WHERE recommendationid NOT IN (SELECT recommendationid FROM published)
"""))


def _gold(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, GOLD_REVIEWS)


def rating_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Gold rows per recommendation value and their share: the ratings chart."""
    return gd.rating_distribution(_gold(spark, tables))


def rating_by_game(spark: SparkSession, tables: str) -> DataFrame:
    """Per game, Gold rows per recommendation value and their share."""
    return gd.rating_by_game(_gold(spark, tables))


def review_volume_by_game(spark: SparkSession, tables: str) -> DataFrame:
    """Per game: Gold rows and distinct reviews, the review-count chart."""
    return gd.review_volume_by_game(_gold(spark, tables))


def daily_review_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct Gold reviews per game and creation day."""
    return gd.daily_review_volume(_gold(spark, tables))


def review_volume_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct Gold reviews per language text."""
    return gd.review_volume_by_language(_gold(spark, tables))


def top_helpful_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Each game's three most voted reviews in Gold."""
    return gd.top_helpful_reviews(_gold(spark, tables))


def gold_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Gold review keys stored more than once, and whether the copies disagree."""
    return gd.gold_key_conflicts(_gold(spark, tables))


def row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of each raw input, as each load step records them."""
    counts = [read_table(spark, tables, name).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), "n_rows") for name in RAW_TABLES]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def export_serving(spark: SparkSession, tables: str, url: str | None = None,
                   table: str = "steam_reviews") -> DataFrame:
    """Gold with its game key as the serving table; with a JDBC `url`, replaces that table and reads it back."""
    return run_export(spark, _gold(spark, tables), url, table)


def gold_after_replays(spark: SparkSession, tables: str) -> DataFrame:
    """Gold after backfill and promotion each ran three times, alternating; replays add nothing."""
    lake = Lake.fresh(spark, "replays", gold_base=table_path(tables, GOLD_REVIEWS))
    history = read_table(spark, tables, REVIEW_HISTORY)
    documents = read_table(spark, tables, GAME_CATALOG)
    silver = increment.bronze_to_silver(spark, read_table(spark, tables, TOPIC_MESSAGES), lake)
    for _ in range(3):
        backfill.backfill_gold(spark, history, documents, lake)
        if silver is not None:
            increment.silver_to_gold(spark, silver, documents, lake)
    return read_gold(spark, lake)


def scheduled_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """One scheduled run over a fresh lake: publish, land, clean and promote; returns the rows appended."""
    lake = Lake.fresh(spark, "refresh", gold_base=table_path(tables, GOLD_REVIEWS),
                      topic_base=table_path(tables, TOPIC_MESSAGES))
    return run_refresh(spark, read_table(spark, tables, FEED_PAGES), read_table(spark, tables, GAME_CATALOG),
                       lake, run_id=1)


def next_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """A second scheduled run, over pages that a later fetch recorded: the reviews it publishes.

    `appended` tells whether the review is new to Gold. The run goes on from the marks,
    the topic and the Gold that the first one left.
    """
    lake = Lake.fresh(spark, "next-refresh", gold_base=table_path(tables, GOLD_REVIEWS),
                      topic_base=table_path(tables, TOPIC_MESSAGES))
    documents = read_table(spark, tables, GAME_CATALOG)
    run_refresh(spark, read_table(spark, tables, FEED_PAGES), documents, lake, run_id=1)
    appended = run_refresh(spark, read_table(spark, tables, NEXT_FEED_PAGES), documents, lake, run_id=2)
    keys = appended.select(*GOLD_KEY, F.lit(True).alias("appended"))
    return increment.published_in_run(spark, documents, lake, 2).join(keys, GOLD_KEY, "left").select(
        *GOLD_COLUMNS, F.coalesce("appended", F.lit(False)).alias("appended"))


def update_charts(spark: SparkSession, tables: str) -> DataFrame:
    """The rating chart, first counted over Gold and then kept current through two scheduled runs."""
    lake = Lake.fresh(spark, "charts", gold_base=table_path(tables, GOLD_REVIEWS), topic_base=table_path(tables, TOPIC_MESSAGES))
    charts.update_charts(spark, lake)
    for run_id, pages in enumerate((FEED_PAGES, NEXT_FEED_PAGES), 1):
        run_refresh(spark, read_table(spark, tables, pages), read_table(spark, tables, GAME_CATALOG), lake, run_id)
        charts.update_charts(spark, lake)
    return charts.read_charts(spark, lake)[0]
