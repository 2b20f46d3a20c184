"""The review topic, as a batch table or as a stream.

In production the topic is Kafka (`format("kafka")`, which needs the Kafka
connector on the classpath). Offline, a topic is a folder of Parquet files with
the same record columns (key, value, topic, partition, offset, timestamp), and
the stream is a file stream over that folder: the same plans run on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.schemas import TOPIC_RECORD_DDL
from reviewlake.sinks.tables import is_file

RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def read_topic_files(spark: SparkSession, *paths: str) -> DataFrame:
    """All messages stored in topic folders or files, as a batch.

    A topic folder is a set of message files in any sub-folders; folder names
    carry no data, so they are not read as partition columns.
    """
    return (spark.read.schema(TOPIC_RECORD_DDL).option("recursiveFileLookup", "true").parquet(*paths)
            .select(*RECORD_COLUMNS))


def topic_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      glob: str | None = None, recursive: bool = False) -> DataFrame:
    """Messages of a topic folder as a stream, from the earliest file; the checkpoint records what was read."""
    reader = spark.readStream.schema(TOPIC_RECORD_DDL).format("parquet")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(*RECORD_COLUMNS)


def topic_stream(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a stored topic as a stream, whether `path` is one file or a folder of files."""
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return topic_file_stream(spark, folder, glob=name)
    return topic_file_stream(spark, path, recursive=True)


def kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Messages of a Kafka topic as a stream, from the earliest offset (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for name, value in options.items():
        reader = reader.option(name, value)
    return reader.load().select(*RECORD_COLUMNS)
