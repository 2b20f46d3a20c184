"""One scheduled refresh: extract, land, clean, promote.

extract   publish the new reviews of tracked games to the topic, raise marks
land      stream every topic source into Bronze until drained (checkpointed)
clean     the messages landed since the last refresh into the Silver increment
          (last delivery wins), so a run's work grows with what is new
promote   the increment of tracked games into Gold, once per review

Every step is safe to repeat: extraction is recorded per run, landing resumes
from its checkpoints, cleaning is a pure function of what has landed, and
promotion skips reviews Gold holds. Landed micro-batches are recorded as
cleaned only after their reviews are promoted. A run that stops anywhere and
runs again leaves Gold as one uninterrupted run does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.lake import Lake
from reviewlake.plans import increment
from reviewlake.schemas import GOLD_DDL
from reviewlake.sinks.tables import list_children, path_exists, read_or_empty
from reviewlake.sources.topic import topic_stream
from reviewlake.streaming.jobs import land_topic


def land_all(spark: SparkSession, lake: Lake) -> None:
    """Streams every topic source into the landing area until it is drained."""
    for i, path in enumerate([*([lake.topic_base] if lake.topic_base else []), lake.topic]):
        if path_exists(spark, path):
            land_topic(topic_stream(spark, path), f"{lake.landing}/source={i}", lake.quarantine(f"landing-{i}"),
                       lake.checkpoint(f"landing-{i}")).awaitTermination()


LANDED_DDL = ("recommendationid string, appid string, payload string, partition int, offset bigint, "
              "timestamp timestamp")
CLEANED_DDL = "source int, batch bigint"


def _cleaned_record(lake: Lake) -> str:
    return lake.report("cleaned_batches")


def fresh_batches(spark: SparkSession, lake: Lake) -> dict[tuple[int, int], str]:
    """The folders of landed micro-batches that no refresh has cleaned yet, by source and batch number."""
    done = {(r.source, r.batch) for r in read_or_empty(spark, _cleaned_record(lake), CLEANED_DDL).collect()}
    landed = {(int(source.split("=")[1]), int(batch.split("=")[1])): f"{lake.landing}/{source}/{batch}"
              for source in list_children(spark, lake.landing) if source.startswith("source=")
              for batch in list_children(spark, f"{lake.landing}/{source}") if batch.startswith("batch=")}
    return {key: folder for key, folder in landed.items() if key not in done}


def landed_messages(landed: DataFrame) -> DataFrame:
    """Landed payloads as topic messages again (value, topic, partition, offset, produce time)."""
    return landed.select(F.lit(None).cast("binary").alias("key"), F.col("payload").cast("binary").alias("value"),
                         F.lit(increment.TOPIC_NAME).alias("topic"), "partition", "offset", "timestamp")


def scheduled_refresh(spark: SparkSession, pages: DataFrame, documents: DataFrame, lake: Lake,
                      run_id: int) -> DataFrame:
    """Runs one refresh and returns the rows it appended to Gold."""
    increment.extract_increment(spark, pages, documents, lake, run_id)
    land_all(spark, lake)
    batches = fresh_batches(spark, lake)
    if not batches:
        return spark.createDataFrame([], GOLD_DDL)
    fresh = spark.read.schema(LANDED_DDL).parquet(*batches.values())
    silver = increment.bronze_to_silver(spark, landed_messages(fresh), lake)
    appended = (increment.silver_to_gold(spark, silver, documents, lake) if silver is not None
                else spark.createDataFrame([], GOLD_DDL))
    spark.createDataFrame(list(batches), CLEANED_DDL).write.mode("append").parquet(_cleaned_record(lake))
    return appended
