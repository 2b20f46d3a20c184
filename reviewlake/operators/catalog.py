"""The game catalog: one entry per game with its name, its mark and its Silver files.

Catalog documents arrive one per registered Silver file, so a game can have
several that disagree. Every operator here resolves them with one aggregate per
game; the catalog grows with the number of games, not with reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.ids import key_from_path
from reviewlake.functions.names import clean_game_name, is_selectable_name
from reviewlake.schemas import GAME_KEY

HISTORY_LAYER = "history"


def _empty_paths():
    return F.array().cast("array<string>")


def file_inventory(listing: DataFrame, key: str = "app_id") -> DataFrame:
    """Data files of a partitioned table from a file listing: path, game, layer, time and size.

    Only `.parquet` files below a `key=` folder count; marker files such as
    _SUCCESS do not. The game id stays text, and the null folder gives null.
    """
    path = F.col("path")
    files = listing.where(path.rlike(f"(^|/){key}=") & path.endswith(".parquet"))
    layer = F.regexp_extract(path, f"([^/]+)/{key}=[^/]*/", 1)
    return files.select(
        "path", key_from_path(path, key).alias(GAME_KEY), F.when(layer != "", layer).alias("layer"),
        F.col("modificationTime").alias("last_modified"), F.col("length").alias("size"))


def resolve_documents(documents: DataFrame) -> DataFrame:
    """One entry per game from its catalog documents.

    name: the smallest non-null name in code-point order; mark: the largest
    non-null mark; silver_paths: the distinct file paths, ascending.
    """
    return documents.groupBy(GAME_KEY).agg(
        F.min("name").alias("name"),
        F.max("last_review_retrieved").alias("last_review_retrieved"),
        F.sort_array(F.collect_set("silverPath")).alias("silver_paths"),
        F.count(F.lit(1)).alias("n_documents"))


def catalog_from_documents(documents: DataFrame) -> DataFrame:
    """The catalog shape (one row per game) from catalog documents: resolved name and mark, file metadata."""
    per_game = documents.groupBy(GAME_KEY).agg(
        F.min("name").alias("name"), F.max("last_review_retrieved").alias("last_review_retrieved"),
        F.sort_array(F.collect_set("silverPath")).alias("silver_paths"),
        F.max("silverLastModified").alias("silver_last_modified"), F.sum("silverSize").alias("silver_size"))
    return per_game.withColumn("processed_paths", _empty_paths())


def named_games(resolved: DataFrame) -> DataFrame:
    """Games whose resolved name selects them for Gold: an ASCII letter, and not the unidentified name."""
    return resolved.where(is_selectable_name("name")).select(GAME_KEY, "name")


def game_counts(documents: DataFrame) -> DataFrame:
    """One row: catalog documents, games, games selected for Gold, and games with a mark."""
    resolved = resolve_documents(documents)
    per_game = resolved.agg(
        F.sum("n_documents").alias("n_documents"), F.count(F.lit(1)).alias("n_games"),
        F.count_if(is_selectable_name("name")).alias("n_named"),
        F.count("last_review_retrieved").alias("n_with_mark"))
    return per_game.select(F.coalesce(F.col("n_documents"), F.lit(0)).cast("bigint").alias("n_documents"),
                           "n_games", "n_named", "n_with_mark")


def files_per_game(inventory: DataFrame, layer: str = HISTORY_LAYER) -> DataFrame:
    """Per game, its data files of one layer: paths ascending, latest modification time, total size."""
    files = inventory.where((F.col("layer") == layer) & F.col(GAME_KEY).isNotNull())
    return files.groupBy(GAME_KEY).agg(
        F.sort_array(F.collect_list("path")).alias("silver_paths"),
        F.max("last_modified").alias("silver_last_modified"),
        F.sum("size").alias("silver_size"))


def register_games(inventory: DataFrame, documents: DataFrame) -> DataFrame:
    """Catalog entries for Silver history games that have no document yet: file metadata, no name, no mark."""
    known = documents.select(GAME_KEY).distinct()
    missing = files_per_game(inventory).join(known, GAME_KEY, "left_anti")
    return missing.select(GAME_KEY, F.lit(None).cast("string").alias("name"),
                          F.lit(None).cast("bigint").alias("last_review_retrieved"),
                          "silver_paths", "silver_last_modified", "silver_size")


def names_and_marks(history: DataFrame) -> DataFrame:
    """Per game of the history: a repeatable clean name and the largest review id (its first mark).

    The name is the smallest non-null name of its lines, or the unidentified name
    if there is none or it is longer than 50 characters.
    """
    # Lines meet by game and name first, which needs no sort; few rows are left for the smallest name.
    per_name = history.where(F.col("app_id").isNotNull()).groupBy("app_id", "app_name").agg(
        F.max("review_id").alias("last"))
    per_game = per_name.groupBy(F.col("app_id").cast("string").alias(GAME_KEY)).agg(
        F.min("app_name").alias("_name"), F.max("last").alias("last_review_retrieved"))
    return per_game.select(GAME_KEY, clean_game_name("_name").alias("name"), "last_review_retrieved")


def build_catalog(history: DataFrame, inventory: DataFrame) -> DataFrame:
    """The catalog from Silver history and its file listing: one row per game of either.

    Both inputs are reduced to one row per game before the full outer join, so the
    join moves game-level rows only.
    """
    per_game = names_and_marks(history)
    files = files_per_game(inventory)
    joined = per_game.join(files, GAME_KEY, "full_outer")
    return joined.select(
        GAME_KEY, clean_game_name("name").alias("name"), "last_review_retrieved",
        F.coalesce("silver_paths", _empty_paths()).alias("silver_paths"), "silver_last_modified", "silver_size",
        _empty_paths().alias("processed_paths"))


def update_catalog(resolved: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply name and mark updates to resolved entries; unknown games are ignored.

    A given name replaces the old one; a mark never falls: the greater of the old
    and the new, ignoring nulls.
    """
    upd = updates.select(GAME_KEY, F.col("name").alias("_new_name"),
                         F.col("last_review_retrieved").alias("_new_mark"))
    joined = resolved.join(upd, GAME_KEY, "left")
    return joined.select(
        GAME_KEY,
        F.when(F.col("_new_name").isNotNull(), F.col("_new_name")).otherwise(F.col("name")).alias("name"),
        F.greatest("last_review_retrieved", "_new_mark").alias("last_review_retrieved"))


def sync_catalog(known: DataFrame, history: DataFrame, inventory: DataFrame) -> DataFrame:
    """Catalog entries brought up to date with the history and the listing of its files.

    `known` has one row per game (appid, name, last_review_retrieved). A known game takes
    the name of its history, if it has any, and its mark never falls. A game that only
    the history or the listing has is new. File metadata always come from the listing.
    """
    old = known.select(GAME_KEY, F.col("name").alias("_name"), F.col("last_review_retrieved").alias("_mark"), F.lit(True).alias("_known"))
    joined = old.join(names_and_marks(history), GAME_KEY, "full_outer").join(files_per_game(inventory), GAME_KEY, "full_outer")
    return joined.select(
        GAME_KEY, F.when(F.col("_known"), F.coalesce("name", "_name")).otherwise(clean_game_name("name")).alias("name"),
        F.greatest("_mark", "last_review_retrieved").alias("last_review_retrieved"),
        F.coalesce("silver_paths", _empty_paths()).alias("silver_paths"), "silver_last_modified", "silver_size",
        F.col("_known").isNull().alias("is_new"))


def record_processed(documents: DataFrame, pushes: DataFrame) -> DataFrame:
    """Each game's processed Silver paths from the push log, ascending with repeats; unknown games included."""
    known = documents.select(GAME_KEY).distinct().withColumn("known", F.lit(True))
    pushed = pushes.groupBy(GAME_KEY).agg(F.sort_array(F.collect_list("path")).alias("processed_paths"))
    joined = known.join(pushed, GAME_KEY, "full_outer")
    return joined.select(GAME_KEY, F.coalesce("processed_paths", _empty_paths()).alias("processed_paths"),
                         F.coalesce("known", F.lit(False)).alias("known"))


def unprocessed_files(inventory: DataFrame, pushes: DataFrame) -> DataFrame:
    """Data files with a game whose (game, path) pair is not in the push log."""
    files = inventory.where(F.col(GAME_KEY).isNotNull())
    done = pushes.select(GAME_KEY, "path").distinct()
    return files.join(done, [GAME_KEY, "path"], "left_anti").select("path", GAME_KEY, "layer", "last_modified")


def first_files(inventory: DataFrame, n: int = 50) -> DataFrame:
    """The `n` data files with the smallest paths, ranked from 1.

    The ordered limit runs as a per-partition top-n and a merge of `n` rows per
    partition, so the rank window only ever sees `n` rows.
    """
    top = inventory.orderBy("path").limit(n).select("path", "size")
    return top.select("path", F.row_number().over(Window.orderBy("path")).alias("rank"), "size")


def marks(documents: DataFrame) -> DataFrame:
    """Each game's mark: the largest non-null mark of its documents (null if none)."""
    return documents.groupBy(GAME_KEY).agg(F.max("last_review_retrieved").alias("mark"))
