"""Backfill: the historical dump through Silver into Gold, and the game catalog.

load_csv_dump  the dump's CSV files, in either layout -> load_history
load_history   dump -> Silver history (by game), bad lines to a quarantine
build_catalog  Silver history + its file listing -> a new catalog version
sync_catalog   the newest version, the history and the listing -> a new catalog version
backfill_gold  history of games with a usable name -> Gold, once per review
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.lake import Lake
from reviewlake.operators import catalog as cat
from reviewlake.operators import history as hist
from reviewlake.operators.joins import keep_matching, measured
from reviewlake.plans.gold import append_new_reviews
from reviewlake.schemas import GAME_KEY, HISTORY_DDL, SILVER_HISTORY_COLUMNS, SILVER_HISTORY_DDL
from reviewlake.sinks.tables import CatalogStore, overwrite_partitioned
from reviewlake.sources.files import scan_history_csv


@dataclass(frozen=True)
class LoadReport:
    """Row counts a load records: every row read is either written or quarantined."""

    rows_read: int
    rows_written: int
    rows_quarantined: int


def check_dump(dump: DataFrame) -> None:
    """Fails unless the dump has exactly the declared columns, with their types, in any order."""
    declared = {(f.name, f.dataType) for f in StructType.fromDDL(HISTORY_DDL)}
    if wrong := declared ^ {(f.name, f.dataType) for f in dump.schema}:
        raise ValueError(f"the dump's columns differ from the declared ones in {sorted({name for name, _ in wrong})}")


def load_history(spark: SparkSession, dump: DataFrame, lake: Lake) -> LoadReport:
    """Replaces Silver history with the typed lines of the dump; lines without keys go to the quarantine.

    A dump with other columns than declared changes nothing and fails.

    Rows written and quarantined are counted on the written Parquet tables, which
    Spark answers from file footers; rows read are counted while the quarantine is
    written.
    """
    check_dump(dump)
    read = Observation()
    hist.quarantined_lines(dump.observe(read, F.count(F.lit(1)).alias("n"))).write.mode("overwrite").parquet(lake.quarantine("history"))
    overwrite_partitioned(hist.to_silver_history(dump), lake.silver_history, "app_id")
    n_written = spark.read.parquet(lake.silver_history).count()
    n_bad = spark.read.parquet(lake.quarantine("history")).count()
    report = LoadReport(read.get["n"], n_written, n_bad)
    spark.createDataFrame([(json.dumps(report.__dict__),)], "value string").write.mode("overwrite").text(
        lake.report("load_history"))
    return report


def load_csv_dump(spark: SparkSession, path: str, lake: Lake) -> LoadReport:
    """Loads a dump from its CSV files (a file, folder or glob): see `scan_history_csv` and `load_history`.

    The files are parsed once, into a staged table, since their records cannot be split over tasks.
    """
    staged = lake.staging("dump")
    scan_history_csv(spark, path).write.parquet(staged)
    return load_history(spark, spark.read.schema(HISTORY_DDL).parquet(staged), lake)


def read_silver_history(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver history with the game key as text and the columns in their table order."""
    return spark.read.schema(SILVER_HISTORY_DDL).parquet(lake.silver_history).select(*SILVER_HISTORY_COLUMNS)


def build_catalog(spark: SparkSession, history: DataFrame, listing: DataFrame, lake: Lake) -> DataFrame:
    """The catalog built from the history and its file listing; commits a new version.

    Games already in the previous version keep their entries; games missing from
    it are registered with the built entry. Returns the built catalog.
    """
    built = cat.build_catalog(history, cat.file_inventory(listing))
    store = CatalogStore(spark, lake.catalog)
    previous = store.current()
    registered = built.join(previous.select(GAME_KEY), GAME_KEY, "left_anti")
    store.commit(previous.unionByName(registered))
    return built


def sync_catalog(spark: SparkSession, history: DataFrame, documents: DataFrame, listing: DataFrame, lake: Lake) -> DataFrame:
    """Brings the lake's catalog up to date and commits it as a new version; returns its entries with `is_new`.

    The newest version is what is known already; a lake without one starts from the catalog documents.
    """
    store = CatalogStore(spark, lake.catalog)
    known = store.current() if store.versions() else cat.catalog_from_documents(documents)
    synced = measured(cat.sync_catalog(known, history, cat.file_inventory(listing)))
    store.commit(synced.join(known.select(GAME_KEY, "processed_paths"), GAME_KEY, "left").withColumn(
        "processed_paths", F.coalesce("processed_paths", F.array().cast("array<string>"))))
    return synced


def selected_history(history: DataFrame, documents: DataFrame) -> DataFrame:
    """History lines of games whose catalog name selects them for Gold."""
    named = cat.named_games(cat.resolve_documents(documents)).select(GAME_KEY)
    keyed = history.withColumn(GAME_KEY, F.col("app_id").cast("string"))
    return keep_matching(keyed, named, [GAME_KEY]).drop(GAME_KEY)


def backfill_gold(spark: SparkSession, history: DataFrame, documents: DataFrame, lake: Lake) -> DataFrame:
    """Appends the current version of each history review of a selected game that Gold lacks.

    Returns the rows appended; a second run appends none.
    """
    named = cat.named_games(cat.resolve_documents(documents)).select(GAME_KEY)
    candidates = hist.history_to_gold(selected_history(history, documents))
    return append_new_reviews(spark, lake, candidates, "backfill", named)
