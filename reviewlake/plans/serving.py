"""Serving: Gold copied into a relational table for dashboards.

The JDBC write drops and recreates the table and fills it from every task in
parallel; reading the table back gives the copy. Without a URL the job returns
the rows it would write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators.catalog import file_inventory
from reviewlake.operators.gold import serving_rows
from reviewlake.schemas import GAME_KEY, GOLD_COLUMNS, GOLD_DDL
from reviewlake.sinks.tables import replace_jdbc_table
from reviewlake.sources.files import list_files


def export_serving(spark: SparkSession, gold: DataFrame, url: str | None = None, table: str = "steam_reviews",
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Gold rows, with the game key, as the serving table; replaces the JDBC table when `url` is given."""
    rows = serving_rows(gold)
    if url is None:
        return rows
    replace_jdbc_table(rows, url, table, properties)
    return spark.read.jdbc(url, table, properties=properties or {}).select(*GOLD_COLUMNS)


def first_gold_files(spark: SparkSession, gold_root: str, n: int = 50) -> list[str]:
    """Paths of the first `n` data files of a Gold folder in path order (at most `n` paths reach the driver)."""
    listing = list_files(spark, gold_root, "*.parquet")
    files = file_inventory(listing, GAME_KEY).orderBy("path").limit(n)
    return [row["path"] for row in files.select("path").collect()]


def export_first_files(spark: SparkSession, gold_root: str, n: int = 50, url: str | None = None,
                       table: str = "steam_reviews", properties: dict[str, str] | None = None) -> DataFrame:
    """Exports only the rows held in the first `n` Gold files in path order.

    The game key is read from the files' folders, so the copy keeps it.
    """
    paths = first_gold_files(spark, gold_root, n)
    if not paths:
        return spark.createDataFrame([], GOLD_DDL)
    rows = spark.read.schema(GOLD_DDL).option("basePath", gold_root).parquet(*paths)
    return export_serving(spark, rows, url, table, properties)
