"""Jobs over the game catalog and the Silver file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.lake import Lake
from reviewlake.operators import catalog as cat
from reviewlake.operators.gold import tracked_games as gold_tracked_games
from reviewlake.plans import backfill
from reviewlake.schemas import CATALOG_COLUMNS, GAME_KEY
from reviewlake.sinks.tables import CatalogStore
from reviewlake.sources.tables import (GAME_CATALOG, GOLD_REVIEWS, PROCESSED_PATHS, REVIEW_HISTORY, SILVER_FILES,
                                       read_table)

# Data files of the Silver listing: game, layer, time and size taken from the listing alone.
SILVER_DATA_FILES_SQL = """
SELECT path,
       CASE WHEN NOT regexp_matches(path, '(^|/)app_id=')
              OR regexp_extract(path, '(^|/)app_id=([^/]*)', 2) = '__HIVE_DEFAULT_PARTITION__' THEN NULL
            ELSE regexp_extract(path, '(^|/)app_id=([^/]*)', 2) END AS appid,
       nullif(regexp_extract(path, '([^/]+)/app_id=[^/]*/', 1), '') AS layer,
       modificationTime AS last_modified, length AS size
FROM silver_files
WHERE regexp_matches(path, '(^|/)app_id=') AND suffix(path, '.parquet')
"""

# Games with Gold rows, with their row counts.
GOLD_GAMES_SQL = """
SELECT appid, count(*) AS gold_rows FROM gold_reviews WHERE appid IS NOT NULL GROUP BY appid
"""

# One entry per game from its catalog documents.
RESOLVED_CATALOG_SQL = """
SELECT appid, min(name) AS name, max(last_review_retrieved) AS last_review_retrieved,
       list_sort(list_distinct(list(silverPath))) AS silver_paths, count(*) AS n_documents
FROM game_catalog GROUP BY appid
"""

# Games whose resolved name has an ASCII letter and is not the unidentified name.
NAMED_GAMES_SQL = """
SELECT appid, name FROM (SELECT appid, min(name) AS name FROM game_catalog GROUP BY appid)
WHERE regexp_matches(name, '[A-Za-z]') AND name <> 'Não identificado'
"""

# Catalog documents, games, named games and games with a mark.
CATALOG_COUNTS_SQL = """
WITH g AS (SELECT appid, min(name) AS name, max(last_review_retrieved) AS mark FROM game_catalog GROUP BY appid)
SELECT (SELECT count(*) FROM game_catalog) AS n_documents, count(*) AS n_games,
       count(*) FILTER (WHERE regexp_matches(name, '[A-Za-z]') AND name <> 'Não identificado') AS n_named,
       count(mark) AS n_with_mark
FROM g
"""

# Silver data files whose (game, path) pair has never been pushed as processed.
UNPROCESSED_FILES_SQL = f"""
WITH f AS ({SILVER_DATA_FILES_SQL})
SELECT path, appid, layer, last_modified FROM f
WHERE appid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM processed_paths p WHERE p.appid = f.appid AND p.path = f.path)
"""

# The 50 data files with the smallest paths, ranked.
FIRST_FILES_SQL = f"""
WITH f AS ({SILVER_DATA_FILES_SQL})
SELECT path, CAST(row_number() OVER (ORDER BY path) AS INTEGER) AS rank, size
FROM f ORDER BY path LIMIT 50
"""

# Per game: every processed path pushed (sorted, repeats kept) and whether the catalog knows it.
PROCESSED_LISTS_SQL = """
WITH k AS (SELECT DISTINCT appid FROM game_catalog),
     p AS (SELECT appid, list_sort(list(path)) AS processed_paths FROM processed_paths GROUP BY appid)
SELECT coalesce(k.appid, p.appid) AS appid, coalesce(p.processed_paths, []::VARCHAR[]) AS processed_paths,
       k.appid IS NOT NULL AS known
FROM k FULL OUTER JOIN p ON k.appid = p.appid
"""

# Silver history games without a catalog document, with their file metadata.
NEW_GAME_ENTRIES_SQL = f"""
WITH f AS ({SILVER_DATA_FILES_SQL})
SELECT appid, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS BIGINT) AS last_review_retrieved,
       list_sort(list(path)) AS silver_paths, max(last_modified) AS silver_last_modified,
       sum(size)::BIGINT AS silver_size
FROM f WHERE layer = 'history' AND appid IS NOT NULL
  AND appid NOT IN (SELECT appid FROM game_catalog)
GROUP BY appid
"""


# Per history game: the clean name (smallest name, or the unidentified name) and the largest review id.
HISTORY_NAMES_AND_MARKS_SQL = """
SELECT CAST(app_id AS VARCHAR) AS appid,
       CASE WHEN min(app_name) IS NOT NULL AND length(min(app_name)) <= 50 THEN min(app_name)
            ELSE 'Não identificado' END AS name,
       max(review_id) AS last_review_retrieved
FROM review_history WHERE app_id IS NOT NULL GROUP BY app_id
"""

# The catalog built from the history and the Silver history files.
BUILT_CATALOG_SQL = f"""
WITH h AS ({HISTORY_NAMES_AND_MARKS_SQL}),
f AS (SELECT appid, list_sort(list(path)) AS paths, max(last_modified) AS modified, sum(size)::BIGINT AS size
      FROM ({SILVER_DATA_FILES_SQL}) WHERE layer = 'history' AND appid IS NOT NULL GROUP BY appid)
SELECT coalesce(h.appid, f.appid) AS appid, coalesce(h.name, 'Não identificado') AS name,
       h.last_review_retrieved, coalesce(f.paths, []::VARCHAR[]) AS silver_paths,
       f.modified AS silver_last_modified, f.size AS silver_size, []::VARCHAR[] AS processed_paths
FROM h FULL OUTER JOIN f ON h.appid = f.appid
"""

# Catalog games with names and marks updated from the history; marks never fall.
UPDATED_CATALOG_SQL = f"""
WITH c AS (SELECT appid, min(name) AS name, max(last_review_retrieved) AS mark FROM game_catalog GROUP BY appid),
u AS ({HISTORY_NAMES_AND_MARKS_SQL})
SELECT c.appid, CASE WHEN u.appid IS NOT NULL THEN u.name ELSE c.name END AS name,
       CASE WHEN c.mark IS NULL THEN u.last_review_retrieved WHEN u.last_review_retrieved IS NULL THEN c.mark
            ELSE greatest(c.mark, u.last_review_retrieved) END AS last_review_retrieved
FROM c LEFT JOIN u ON c.appid = u.appid
"""

# The catalog after one sync: documents updated from the history, and games that have none yet.
SYNCED_CATALOG_SQL = f"""
SELECT coalesce(u.appid, b.appid) AS appid, CASE WHEN u.appid IS NULL THEN b.name ELSE u.name END AS name,
       CASE WHEN u.appid IS NULL THEN b.last_review_retrieved ELSE u.last_review_retrieved END AS last_review_retrieved,
       coalesce(b.silver_paths, []) AS silver_paths, b.silver_last_modified, b.silver_size, u.appid IS NULL AS is_new
FROM ({UPDATED_CATALOG_SQL}) u FULL JOIN ({BUILT_CATALOG_SQL}) b ON u.appid = b.appid
"""


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, GAME_CATALOG)


def _inventory(spark: SparkSession, tables: str) -> DataFrame:
    return cat.file_inventory(read_table(spark, tables, SILVER_FILES))


def file_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """The Silver data files with game, layer, modification time and size, from the listing alone."""
    return _inventory(spark, tables)


def tracked_games(spark: SparkSession, tables: str) -> DataFrame:
    """The games Gold tracks, with their Gold rows."""
    return gold_tracked_games(read_table(spark, tables, GOLD_REVIEWS))


def catalog_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """One entry per game: resolved name, mark, Silver paths and number of documents."""
    return cat.resolve_documents(_documents(spark, tables))


def named_games(spark: SparkSession, tables: str) -> DataFrame:
    """The catalog games selected for Gold by their name."""
    return cat.named_games(cat.resolve_documents(_documents(spark, tables)))


def game_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog documents, games, named games and games with a mark."""
    return cat.game_counts(_documents(spark, tables))


def unprocessed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Silver data files not yet promoted according to the processed-path log."""
    return cat.unprocessed_files(_inventory(spark, tables), read_table(spark, tables, PROCESSED_PATHS))


def first_files(spark: SparkSession, tables: str) -> DataFrame:
    """The first 50 Silver data files in path order."""
    return cat.first_files(_inventory(spark, tables), 50)


def register_games(spark: SparkSession, tables: str) -> DataFrame:
    """Registers Silver history games missing from the catalog in a new catalog version; returns the entries."""
    documents = _documents(spark, tables)
    entries = cat.register_games(_inventory(spark, tables), documents)
    lake = Lake.fresh(spark, "register-games")
    store = CatalogStore(spark, lake.catalog)
    new_entries = entries.withColumn("processed_paths", F.array().cast("array<string>"))
    store.commit(cat.catalog_from_documents(documents).unionByName(new_entries))
    return store.current().join(entries.select(GAME_KEY), GAME_KEY, "left_semi").select(
        GAME_KEY, "name", "last_review_retrieved", "silver_paths", "silver_last_modified", "silver_size")


def update_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Sets names and marks from the history in a new catalog version; returns the updated entries."""
    documents = _documents(spark, tables)
    updates = cat.names_and_marks(read_table(spark, tables, REVIEW_HISTORY))
    updated = cat.update_catalog(cat.resolve_documents(documents), updates)
    entries = cat.catalog_from_documents(documents).drop("name", "last_review_retrieved").join(updated, GAME_KEY)
    lake = Lake.fresh(spark, "update-catalog")
    store = CatalogStore(spark, lake.catalog)
    store.commit(entries.select(*CATALOG_COLUMNS))
    return store.current().select(GAME_KEY, "name", "last_review_retrieved")


def record_processed(spark: SparkSession, tables: str) -> DataFrame:
    """Each game's processed-path list from the push log, committed as a new catalog version."""
    documents = _documents(spark, tables)
    lists = cat.record_processed(documents, read_table(spark, tables, PROCESSED_PATHS))
    entries = cat.catalog_from_documents(documents).drop("processed_paths").join(lists, GAME_KEY, "right")
    lake = Lake.fresh(spark, "record-processed")
    store = CatalogStore(spark, lake.catalog)
    store.commit(entries.select(*CATALOG_COLUMNS))
    known = documents.select(GAME_KEY).distinct().withColumn("known", F.lit(True))
    return store.current().join(known, GAME_KEY, "left").select(
        GAME_KEY, "processed_paths", F.coalesce("known", F.lit(False)).alias("known"))


def build_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The catalog built from the history and the Silver listing, committed as a new version."""
    lake = Lake.fresh(spark, "build-catalog")
    backfill.build_catalog(spark, read_table(spark, tables, REVIEW_HISTORY), read_table(spark, tables, SILVER_FILES),
                           lake)
    return CatalogStore(spark, lake.catalog).current()


def sync_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Brings the catalog documents up to date with the history and the Silver listing, as a new version."""
    return backfill.sync_catalog(spark, read_table(spark, tables, REVIEW_HISTORY), read_table(spark, tables, GAME_CATALOG),
                                 read_table(spark, tables, SILVER_FILES), Lake.fresh(spark, "sync-catalog"))
