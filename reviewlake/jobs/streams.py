"""Streaming jobs over the review topic, each run until the topic is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.jobs.topic import DECODED_MESSAGES_SQL, LAST_DELIVERIES_SQL, VALID_DELIVERIES_SQL
from reviewlake.lake import Lake
from reviewlake.sources.tables import TOPIC_MESSAGES, table_path
from reviewlake.sources.topic import topic_stream
from reviewlake.streaming import jobs as st

# What a consumer from the earliest offset has read per partition once drained.
PARTITION_PROGRESS_SQL = """
SELECT topic, partition, count(*) AS n_messages, min("offset") AS first_offset, max("offset") AS last_offset,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM topic_messages GROUP BY topic, partition
"""

# Per review id, the last delivery among JSON objects with a numeric review id; payload without byte-order mark.
LANDED_PAYLOADS_SQL = f"""
SELECT recommendationid, appid, txt AS payload, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY recommendationid
                               ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM ({DECODED_MESSAGES_SQL})
  WHERE is_object AND regexp_full_match(recommendationid, '-?[0-9]+')
    AND try_cast(recommendationid AS BIGINT) IS NOT NULL)
WHERE rn = 1
"""

# Per game, the largest review id and the number of valid messages.
STREAM_MARKS_SQL = f"""
SELECT appid, max(CAST(recommendationid AS BIGINT)) AS max_id, count(*) AS n_messages
FROM ({VALID_DELIVERIES_SQL}) GROUP BY appid
"""

# Per game, distinct reviews and recommendations by each review's last delivery.
STREAM_REVIEW_COUNTS_SQL = f"""
SELECT appid, count(*) AS n_reviews, count(*) FILTER (WHERE voted_up) AS n_recommended,
       count(*) FILTER (WHERE NOT voted_up) AS n_not_recommended
FROM ({LAST_DELIVERIES_SQL}) GROUP BY appid
"""


def _stream(spark: SparkSession, tables: str) -> DataFrame:
    return topic_stream(spark, table_path(tables, TOPIC_MESSAGES))


def land_topic_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Lands the topic as a stream and returns, per review id, its last delivered payload."""
    lake = Lake.fresh(spark, "land-topic")
    st.land_topic(_stream(spark, tables), lake.landing, lake.quarantine("landing"),
                  lake.checkpoint("landing")).awaitTermination()
    return st.landed_latest(spark, lake.landing)


def read_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition, what a consumer from the earliest offset has read once drained."""
    lake = Lake.fresh(spark, "read-topic")
    output = lake.report("partition_progress")
    st.stream_partition_progress(_stream(spark, tables), output, lake.checkpoint("progress")).awaitTermination()
    return st.latest_per_key(spark, output, ["topic", "partition"])


def streaming_marks(spark: SparkSession, tables: str) -> DataFrame:
    """Per game, the largest review id seen on the stream and the messages carrying ids."""
    lake = Lake.fresh(spark, "stream-marks")
    output = lake.report("marks")
    st.stream_marks(_stream(spark, tables), output, lake.checkpoint("marks")).awaitTermination()
    return st.latest_per_key(spark, output, ["appid"])


def streaming_review_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per game, distinct reviews and recommendations, later deliveries replacing earlier ones."""
    lake = Lake.fresh(spark, "stream-counts")
    output = lake.report("review_counts")
    st.stream_review_counts(_stream(spark, tables), output, lake.checkpoint("counts")).awaitTermination()
    return st.review_counts(spark, output)
