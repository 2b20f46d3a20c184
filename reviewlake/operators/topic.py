"""Operators on review-topic messages.

A message is a Kafka-shaped record whose `value` should hold one flat review as
a UTF-8 JSON object, often behind a byte-order mark. Decoding is a pure column
expression; everything keyed by review id is one hash aggregate, whose partial
(map-side) step keeps redelivered reviews from moving more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.ids import decimal_id, landing_path
from reviewlake.functions.messages import decoded_text, only_object, parse_items
from reviewlake.functions.time import day_start_of_epoch
from reviewlake.schemas import FLAT_REVIEW_FIELDS, FLAT_REVIEW_TIME_FIELDS

# Why a message cannot become a flat review, in the order the checks apply.
NOT_JSON, NO_ID, BAD_ID, NO_APPID = "not_json", "no_id", "bad_id", "no_appid"

_REVIEW = "_review"


def with_decoded(messages: DataFrame) -> DataFrame:
    """Adds `_is_object` and `_review` (the parsed 20 fields) to each message.

    The JSON is parsed once per message: the parsed rows come out of a generator,
    and filters on generated columns stay above it instead of being pushed down
    with a second copy of the parse.
    """
    parsed = messages.withColumn("_text", decoded_text("value")).withColumn("_items", parse_items("_text"))
    once = parsed.select(F.inline(F.array(F.struct(*[F.col(c) for c in parsed.columns]))))
    return (once.withColumn(_REVIEW, only_object("_text", F.col("_items")))
            .withColumn("_is_object", F.col(_REVIEW).isNotNull()).drop("_text", "_items"))


def _review_fields() -> list[Column]:
    return [F.col(f"{_REVIEW}.{name}").alias(name) for name in FLAT_REVIEW_FIELDS]


def malformed_reason() -> Column:
    """The first reason a decoded message fails, or null if it is a usable flat review."""
    rid = F.col(f"{_REVIEW}.recommendationid")
    return (F.when(~F.col("_is_object"), F.lit(NOT_JSON))
            .when(rid.isNull(), F.lit(NO_ID))
            .when(decimal_id(rid).isNull(), F.lit(BAD_ID))
            .when(F.col(f"{_REVIEW}.appid").isNull(), F.lit(NO_APPID)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message that is a JSON object with a review id: partition, offset and the 20 fields."""
    decoded = with_decoded(messages)
    return (decoded.where(F.col("_is_object") & F.col(f"{_REVIEW}.recommendationid").isNotNull())
            .select("partition", "offset", *_review_fields()))


def published_reviews(messages: DataFrame) -> DataFrame:
    """The 20 fields of every message that is a JSON object, with or without a review id."""
    return with_decoded(messages).where("_is_object").select(*_review_fields())


def split_malformed(messages: DataFrame) -> DataFrame:
    """Quarantine rows: messages that cannot become a flat review, with the reason and the raw bytes."""
    decoded = with_decoded(messages).withColumn("reason", malformed_reason())
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")


def valid_deliveries(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset",
                                                                    "timestamp")) -> DataFrame:
    """Messages that decode to a flat review with an app id and a numeric review id, with their metadata."""
    decoded = with_decoded(messages)
    return decoded.where(malformed_reason().isNull()).select(*keep, *_review_fields())


def delivery_order() -> Column:
    """The order of deliveries of one review: latest produce time, then larger partition, then larger offset."""
    return F.struct("timestamp", "partition", "offset")


def last_delivery(deliveries: DataFrame, fields: tuple[str, ...] = FLAT_REVIEW_FIELDS) -> DataFrame:
    """One row per review id: the fields of its last delivery. Later deliveries replace earlier ones."""
    latest = F.max_by(F.struct(*[F.col(c) for c in fields if c != "recommendationid"]), delivery_order())
    return (deliveries.groupBy("recommendationid").agg(latest.alias("_last"))
            .select(*[F.col("recommendationid") if c == "recommendationid" else F.col(f"_last.{c}").alias(c)
                      for c in fields]))


def to_silver_increment(reviews: DataFrame) -> DataFrame:
    """Flat reviews in the Silver increment shape: times as days, `appid` renamed `app_id`."""
    cols = []
    for name in FLAT_REVIEW_FIELDS:
        if name == "appid":
            cols.append(F.col("appid").alias("app_id"))
        elif name in FLAT_REVIEW_TIME_FIELDS:
            cols.append(day_start_of_epoch(name).alias(name))
        else:
            cols.append(F.col(name))
    return reviews.select(*cols)


def clean_increment(messages: DataFrame) -> DataFrame:
    """Landed messages to Silver increment rows: valid, one per review id (last delivery), times as days."""
    return to_silver_increment(last_delivery(valid_deliveries(messages)))


def json_reviews_as_days(messages: DataFrame) -> DataFrame:
    """Every message that is a JSON object, as 20 flat-review fields with the three times as days.

    Nothing is deduplicated: a redelivered message gives another row.
    """
    decoded = with_decoded(messages).where(F.col("_is_object"))
    cols = [day_start_of_epoch(F.col(f"{_REVIEW}.{c}")).alias(c) if c in FLAT_REVIEW_TIME_FIELDS
            else F.col(f"{_REVIEW}.{c}").alias(c) for c in FLAT_REVIEW_FIELDS]
    return decoded.select(*cols)


def numeric_ids(messages: DataFrame) -> DataFrame:
    """Each distinct review id text of the topic, read as a number where it is one, with its deliveries."""
    ids = decode_messages(messages).groupBy("recommendationid").agg(F.count(F.lit(1)).alias("deliveries"))
    return ids.select("recommendationid", decimal_id("recommendationid").alias("id_number"), "deliveries")


def landing_keys(messages: DataFrame) -> DataFrame:
    """The Bronze object each review lands in, and how many deliveries target it."""
    rows = (with_decoded(messages)
            .where(F.col("_is_object") & decimal_id(F.col(f"{_REVIEW}.recommendationid")).isNotNull())
            .select("topic", F.col(f"{_REVIEW}.recommendationid").alias("recommendationid")))
    counted = rows.groupBy("topic", "recommendationid").agg(F.count(F.lit(1)).alias("deliveries"))
    return counted.select(landing_path("topic", "recommendationid").alias("landing_path"), "recommendationid",
                          "deliveries")


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Reviews delivered more than once, with the number of distinct versions among the deliveries.

    Versions are counted in two aggregates (per id and version, then per id), both
    partial, so a review's deliveries never gather in one place as raw rows.
    """
    decoded = with_decoded(messages)
    rows = decoded.where(F.col("_is_object") & F.col(f"{_REVIEW}.recommendationid").isNotNull()).select(
        "timestamp", *_review_fields())
    per_version = rows.groupBy(*FLAT_REVIEW_FIELDS).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    per_id = per_version.groupBy("recommendationid").agg(
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("distinct_versions"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    return per_id.where(F.col("deliveries") >= 2).select(
        "recommendationid", "deliveries", "distinct_versions", (F.col("distinct_versions") > 1).alias("edited"),
        "first_time", "last_time")


def partition_progress(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, first and last offset, first and last produce time."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"))
