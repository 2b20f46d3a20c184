"""Dashboard charts that follow Gold without counting it again.

Gold only grows by new files. Each version of the charts records which files it added
to the version before, and reads no others, so a stop or a rerun counts no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.lake import Lake
from reviewlake.schemas import GAME_KEY, GOLD_DDL
from reviewlake.sinks.tables import COMMIT_MARKER, list_children, path_exists
from reviewlake.sources.files import list_files

RATINGS_DDL = f"{GAME_KEY} string, recommended boolean, n bigint, n_added bigint"
VOLUME_DDL = f"{GAME_KEY} string, n_rows bigint, n_reviews bigint"


def _version(lake: Lake, number: int) -> str:
    return f"{lake.report('charts')}/version={number:05d}"


def _latest(spark: SparkSession, lake: Lake) -> int:
    """The newest complete version of the charts, 0 if there is none; the volume is written last."""
    numbers = (int(name.split("=")[1]) for name in list_children(spark, lake.report("charts")))
    return max((n for n in numbers if path_exists(spark, f"{_version(lake, n)}/volume/{COMMIT_MARKER}")), default=0)


def read_charts(spark: SparkSession, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """The current rating chart, with each value's share of its game, and the review counts per game."""
    folder = _version(lake, _latest(spark, lake))
    ratings = spark.read.schema(RATINGS_DDL).parquet(f"{folder}/ratings")
    share = F.col("n") / F.sum("n").over(Window.partitionBy(GAME_KEY))
    return ratings.select(GAME_KEY, "recommended", "n", share.alias("share"), "n_added"), spark.read.schema(VOLUME_DDL).parquet(f"{folder}/volume")


def update_charts(spark: SparkSession, lake: Lake) -> int:
    """Adds the Gold files that the charts lack and returns how many there were.

    The first version counts all of Gold. Later ones take appended rows only; `n_added`
    counts those. Appended reviews are new to Gold, so each adds one to its game's reviews.
    """
    latest = _latest(spark, lake)
    files = (list_files(spark, lake.gold, "*.parquet").select("path") if path_exists(spark, lake.gold)
             else spark.createDataFrame([], "path string"))
    if latest:
        counted = spark.read.schema("path string").parquet(*[f"{_version(lake, n)}/files" for n in range(1, latest + 1)])
        files = files.join(counted, "path", "left_anti")
    new = sorted(row.path for row in files.collect())  # names of one refresh's files, or of all at the first count
    if latest and not new:
        return 0
    rows = (spark.read.schema(GOLD_DDL).option("basePath", lake.gold).parquet(*new) if new else spark.createDataFrame([], GOLD_DDL))
    if latest:
        ratings = spark.read.schema(RATINGS_DDL).parquet(f"{_version(lake, latest)}/ratings").union(
            rows.groupBy(GAME_KEY, "recommended").agg(F.count("*").alias("n"), F.count("*").alias("n_added")))
        volume = spark.read.schema(VOLUME_DDL).parquet(f"{_version(lake, latest)}/volume").union(
            rows.groupBy(GAME_KEY).agg(F.count("*").alias("n_rows"), F.count("*").alias("n_reviews")))
    else:
        if lake.gold_base and path_exists(spark, lake.gold_base):
            rows = rows.unionByName(spark.read.schema(GOLD_DDL).parquet(lake.gold_base))
        ratings = rows.groupBy(GAME_KEY, "recommended").agg(F.count("*").alias("n"), F.lit(0).cast("bigint").alias("n_added"))
        each = rows.groupBy(GAME_KEY, "review_id").agg(F.count("*").alias("n"))
        volume = each.groupBy(GAME_KEY).agg(F.sum("n").alias("n_rows"), F.count("review_id").alias("n_reviews"))
    folder = _version(lake, latest + 1)
    spark.createDataFrame([(path,) for path in new], "path string").write.mode("overwrite").parquet(f"{folder}/files")
    ratings.groupBy(GAME_KEY, "recommended").agg(F.sum("n").alias("n"), F.sum("n_added").alias("n_added")).write.mode(
        "overwrite").parquet(f"{folder}/ratings")
    volume.groupBy(GAME_KEY).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_reviews").alias("n_reviews")).write.mode(
        "overwrite").parquet(f"{folder}/volume")
    return len(new)
