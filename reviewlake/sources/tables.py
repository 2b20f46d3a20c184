"""The raw tables of a lake snapshot: one Parquet table per name below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the review lake, by name.
REVIEW_HISTORY = "review_history"
FEED_PAGES = "feed_pages"
NEXT_FEED_PAGES = "next_feed_pages"
TOPIC_MESSAGES = "topic_messages"
GAME_CATALOG = "game_catalog"
SILVER_FILES = "silver_files"
PROCESSED_PATHS = "processed_paths"
GOLD_REVIEWS = "gold_reviews"

RAW_TABLES = (REVIEW_HISTORY, FEED_PAGES, TOPIC_MESSAGES, GAME_CATALOG, SILVER_FILES, PROCESSED_PATHS,
              GOLD_REVIEWS)


def table_path(folder: str, name: str) -> str:
    """Where table `name` lives below `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` below `folder`; column pruning and filters reach its Parquet scan."""
    return spark.read.parquet(table_path(folder, name))
