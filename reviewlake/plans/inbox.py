"""Cleaning an inbox of whole JSON documents into the Silver increment.

Every file holds one review, over any number of lines. A run first records what it
read, then writes Silver from that record, then archives the files. If it stops, the
next run finishes the recorded work before it looks at new files, so no file is
archived unread, and none that is archived is missing from Silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.lake import Lake
from reviewlake.operators import topic as tp
from reviewlake.plans.increment import read_silver_increment
from reviewlake.schemas import FLAT_REVIEW_DDL
from reviewlake.sinks.tables import COMMIT_MARKER, has_children, list_children, overwrite_partitioned, path_exists
from reviewlake.streaming.jobs import BINARY_FILE_DDL, archive_files, many_small_files

RECORD_DDL = f"path string, timestamp timestamp, value binary, reason string, _review struct<{FLAT_REVIEW_DDL}>"


def read_documents(spark: SparkSession, inbox: str) -> DataFrame:
    """Each file of the inbox as one message: its path, modification time and bytes."""
    files = spark.read.format("binaryFile").schema(BINARY_FILE_DDL).load(inbox)
    return files.select("path", F.col("modificationTime").alias("timestamp"), F.col("content").alias("value"))


def documents_to_silver(spark: SparkSession, lake: Lake) -> DataFrame | None:
    """Replaces the Silver increment with the reviews in the lake's inbox; returns it, or None for an empty inbox.

    A file that is not exactly one JSON object with a game and a whole-number review id
    goes to the quarantine, with its path, bytes and the reason. If several files hold
    a review, the one written last counts, then the one whose path is greater. Files
    that arrive during a run wait for the next. A file without a byte may still be
    being written, and stays in the inbox.
    """
    runs = lake.report("inbox_documents")
    done = [int(name.split("=")[1]) for name in list_children(spark, runs) if path_exists(spark, f"{runs}/{name}/done/{COMMIT_MARKER}")]
    run = f"{runs}/run={max(done, default=0) + 1}"
    if not path_exists(spark, f"{run}/read/{COMMIT_MARKER}"):
        if not has_children(spark, lake.inbox):
            return None
        with many_small_files(spark):
            parsed = tp.with_decoded(read_documents(spark, lake.inbox)).withColumn("reason", tp.malformed_reason())
            parsed.select("path", "timestamp", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason", "_review").write.mode(
                "overwrite").parquet(f"{run}/read")
    read = spark.read.schema(RECORD_DDL).parquet(f"{run}/read")
    if read.isEmpty():
        spark.range(1).write.mode("overwrite").parquet(f"{run}/done")
        return None
    read.where("reason is not null").select("path", "reason", "value").write.mode("overwrite").parquet(
        f"{lake.quarantine('inbox')}/{run.rsplit('/', 1)[1]}")
    newest = read.where("reason is null").groupBy("_review.recommendationid").agg(
        F.max_by("_review", F.struct("timestamp", "path")).alias("newest")).select("newest.*")
    overwrite_partitioned(tp.to_silver_increment(newest), lake.silver_increment, "app_id")
    archive_files(read, lake.archive)
    spark.range(1).write.mode("overwrite").parquet(f"{run}/done")
    return read_silver_increment(spark, lake)
