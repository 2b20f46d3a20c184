"""The incremental path: feed pages -> topic -> Silver increment -> Gold.

extract_increment  stores the fetched pages, publishes the new reviews of
                   tracked games to the topic, then raises their marks
bronze_to_silver   cleans landed messages into the Silver increment
silver_to_gold     promotes the increment of tracked games, once per review

Each step reads what the previous one stored, so a run that stops after any
step and runs again produces the same Gold: publishing again only redelivers
identical reviews, and Gold appends skip keys it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.lake import Lake
from reviewlake.operators import catalog as cat
from reviewlake.operators import feed
from reviewlake.operators import topic as tp
from reviewlake.operators.gold import increment_to_gold
from reviewlake.operators.joins import keep_matching, measured
from reviewlake.plans.gold import GOLD_KEY, append_new_reviews, tracked_game_ids
from reviewlake.schemas import CATALOG_COLUMNS, FEED_PAGES_DDL, FLAT_REVIEW_FIELDS, GAME_KEY
from reviewlake.sinks.tables import COMMIT_MARKER, CatalogStore, overwrite_partitioned, path_exists, read_or_empty, write_snapshot
from reviewlake.sources.files import scan_json_text
from reviewlake.sources.topic import RECORD_COLUMNS, read_topic_files

# Partitions of the offline topic; messages are spread over them by the hash of their key.
TOPIC_PARTITIONS = 6
TOPIC_NAME = "game_reviews"

QUARANTINE_DDL = "partition int, offset bigint, reason string, value binary"
SILVER_INCREMENT_DDL = (
    "app_id string, recommendationid string, steamid string, num_games_owned bigint, num_reviews bigint, "
    "playtime_forever bigint, playtime_last_two_weeks bigint, last_played timestamp, language string, "
    "review string, timestamp_created timestamp, timestamp_updated timestamp, voted_up boolean, votes_up bigint, "
    "votes_funny bigint, weighted_vote_score double, comment_count bigint, steam_purchase boolean, "
    "received_for_free boolean, written_during_early_access boolean"
)
SILVER_INCREMENT_COLUMNS = tuple(part.strip().split(" ", 1)[0] for part in SILVER_INCREMENT_DDL.split(","))


def read_topic(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every message of the topic: the base topic plus what this lake published."""
    paths = [p for p in (lake.topic_base, lake.topic) if p and path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset bigint, "
                                         "timestamp timestamp")
    frames = [read_topic_files(spark, path) for path in paths]
    return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])


def bronze_to_silver(spark: SparkSession, messages: DataFrame, lake: Lake) -> DataFrame | None:
    """Replaces the Silver increment with the cleaned messages; returns it, or None for empty input.

    Undecodable messages go to the quarantine with their partition and offset,
    once, however often they are read.
    Empty input changes nothing, so a run without new messages cannot erase the
    previous increment.
    """
    if messages.isEmpty():
        return None
    held = read_or_empty(spark, lake.quarantine("topic"), QUARANTINE_DDL).alias("held")
    malformed = tp.split_malformed(messages).alias("read")
    known = [F.col(f"read.{c}").eqNullSafe(F.col(f"held.{c}")) for c in ("partition", "offset", "value")]
    malformed.join(held, known, "left_anti").write.mode("append").parquet(lake.quarantine("topic"))
    overwrite_partitioned(tp.clean_increment(messages), lake.silver_increment, "app_id")
    return read_silver_increment(spark, lake)


def json_files_to_parquet(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Converts landed JSON review files (one object per line) to a Parquet snapshot; fails if `target` exists.

    Only the three time fields change (to UTC days); lines that are not JSON
    objects are skipped and nothing is deduplicated.
    """
    write_snapshot(tp.json_reviews_as_days(scan_json_text(spark, source)), target)
    return spark.read.parquet(target)


def read_silver_increment(spark: SparkSession, lake: Lake) -> DataFrame:
    """The Silver increment with its columns in table order."""
    return spark.read.schema(SILVER_INCREMENT_DDL).parquet(lake.silver_increment).select(*SILVER_INCREMENT_COLUMNS)


def gold_candidates(spark: SparkSession, increment: DataFrame, documents: DataFrame, lake: Lake) -> DataFrame:
    """Increment reviews of tracked games in the Gold schema, one per key, named from the catalog."""
    tracked = tracked_game_ids(spark, lake)
    rows = keep_matching(increment.withColumn(GAME_KEY, F.col("app_id")), tracked, [GAME_KEY]).drop(GAME_KEY)
    names = cat.resolve_documents(documents).select(GAME_KEY, "name")
    candidates = increment_to_gold(rows, measured(names))
    # Ids that differ in leading zeros are one review in Gold; its most voted version is taken.
    version = F.struct("votes_up", "votes_funny", *[c for c in candidates.columns if c not in (*GOLD_KEY, "votes_up", "votes_funny")])
    return candidates.groupBy(*GOLD_KEY).agg(F.max(version).alias("v")).select(
        *[F.col(c) if c in GOLD_KEY else F.col(f"v.{c}").alias(c) for c in candidates.columns])


def silver_to_gold(spark: SparkSession, increment: DataFrame, documents: DataFrame, lake: Lake) -> DataFrame:
    """Appends increment reviews of tracked games that Gold lacks, named from the catalog; returns them."""
    games = increment.select(F.col("app_id").alias(GAME_KEY)).distinct()
    return append_new_reviews(spark, lake, gold_candidates(spark, increment, documents, lake), "promotion", games)


def published_in_run(spark: SparkSession, documents: DataFrame, lake: Lake, run_id: int) -> DataFrame:
    """The reviews that one extraction published, each as promotion would take it into Gold."""
    messages = read_topic_files(spark, f"{lake.topic}/run={run_id}")
    return gold_candidates(spark, tp.clean_increment(messages), documents, lake)


def tracked_pages(spark: SparkSession, pages: DataFrame, lake: Lake) -> DataFrame:
    """Recorded pages of games that Gold tracks."""
    return keep_matching(pages, tracked_game_ids(spark, lake), [GAME_KEY])


def store_pages(spark: SparkSession, pages: DataFrame, lake: Lake, run_id: int) -> DataFrame:
    """Stores one run's fetched pages (replacing an earlier attempt of the same run) and reads them back."""
    target = f"{lake.feed_pages}/run={run_id}"
    pages.select("run_id", GAME_KEY, "page_no", "cursor_sent", "fetched_at", "body").write.mode(
        "overwrite").parquet(target)
    return spark.read.schema(FEED_PAGES_DDL).parquet(target)


def publish_to_topic_files(spark: SparkSession, increment: DataFrame, lake: Lake, run_id: int) -> DataFrame:
    """Publishes flat reviews as keyed messages to the offline topic; returns the messages.

    Messages are spread over the topic's partitions by their key and get unique
    offsets after the partition's last one (not dense), in the order of `increment`,
    and a produce time after every stored message. Publishing the same run again
    replaces its earlier attempt.
    """
    encoded = feed.encode_messages(increment).withColumn("number", F.monotonically_increasing_id())
    existing = read_topic(spark, lake)
    run_folder = f"{lake.topic}/run={run_id}"
    if path_exists(spark, run_folder):
        existing = existing.join(read_topic_files(spark, run_folder).select("partition", "offset"),
                                 ["partition", "offset"], "left_anti")
    tails = measured(existing.groupBy("partition").agg(F.max("offset").alias("tail")))
    # One value: the newest produce time stored; new messages are produced after it.
    last_time = existing.agg(F.max("timestamp")).first()[0]
    produced = F.current_timestamp()
    if last_time is not None:
        produced = F.greatest(produced, F.lit(last_time) + F.expr("INTERVAL 1 SECOND"))
    part = F.pmod(F.xxhash64("key"), F.lit(TOPIC_PARTITIONS)).cast("int")
    offset = F.coalesce(F.col("tail"), F.lit(-1)) + 1 + F.col("number")
    messages = encoded.withColumn("partition", part).join(tails, "partition", "left").select(
        "key", "value", F.lit(TOPIC_NAME).alias("topic"), "partition", offset.cast("bigint").alias("offset"),
        produced.alias("timestamp"))
    messages.write.mode("overwrite").parquet(run_folder)
    return read_topic_files(spark, run_folder).select(*RECORD_COLUMNS)


def extract_increment(spark: SparkSession, pages: DataFrame, documents: DataFrame, lake: Lake,
                      run_id: int) -> DataFrame:
    """One extraction: store pages, publish the new reviews of tracked games, then raise their marks.

    Returns the published reviews as flat reviews. Marks are committed only after
    the publish has succeeded, and never fall. A run that has published does not
    publish again: after a stop it only commits its marks, and a finished one changes nothing.
    """
    run_folder, done = f"{lake.topic}/run={run_id}", lake.report(f"extract/run={run_id}")
    if not path_exists(spark, f"{done}/{COMMIT_MARKER}"):
        catalog = _resolved_catalog(spark, documents, lake)
        if not path_exists(spark, f"{run_folder}/{COMMIT_MARKER}"):
            stored = store_pages(spark, tracked_pages(spark, pages, lake), lake, run_id)
            marks = catalog.select(GAME_KEY, F.col("last_review_retrieved").alias("mark"))
            publish_to_topic_files(spark, feed.extract_increment(stored, marks, ordered=True), lake, run_id)
        # After a stop the marks may be raised already, and publishing again would find nothing above them.
        published = tp.decode_messages(read_topic_files(spark, run_folder)).select(*FLAT_REVIEW_FIELDS)
        _commit_marks(spark, catalog, feed.batch_marks(published), lake)
        spark.createDataFrame([(run_id,)], "run_id bigint").write.mode("overwrite").parquet(done)
    return tp.published_reviews(read_topic_files(spark, run_folder))


def _resolved_catalog(spark: SparkSession, documents: DataFrame, lake: Lake) -> DataFrame:
    """The catalog as this lake last committed it, with the games that only the documents know so far."""
    store = CatalogStore(spark, lake.catalog)
    listed = cat.catalog_from_documents(documents).select(*CATALOG_COLUMNS)
    if not store.versions():
        return listed
    known = store.current().select(*CATALOG_COLUMNS)
    # A game that an extraction registered has no name until a document gives it one.
    named = known.join(listed.select(GAME_KEY, F.col("name").alias("listed")), GAME_KEY, "left").withColumn(
        "name", F.coalesce("name", "listed")).select(*CATALOG_COLUMNS)
    return named.unionByName(listed.join(known.select(GAME_KEY), GAME_KEY, "left_anti"))


def _commit_marks(spark: SparkSession, catalog: DataFrame, new_marks: DataFrame, lake: Lake) -> None:
    """Commits a catalog version with the marks of one extraction; a game that no document lists is registered without a name."""
    raised = feed.advance_marks(catalog, new_marks)
    entries = catalog.drop("last_review_retrieved").join(raised.select(GAME_KEY, "last_review_retrieved"), GAME_KEY)
    unlisted = new_marks.where("max_id is not null").join(catalog.select(GAME_KEY), GAME_KEY, "left_anti").select(
        GAME_KEY, F.col("max_id").alias("last_review_retrieved"), F.array().cast("array<string>").alias("silver_paths"),
        F.array().cast("array<string>").alias("processed_paths"))
    CatalogStore(spark, lake.catalog).commit(entries.unionByName(unlisted, allowMissingColumns=True).select(*CATALOG_COLUMNS))
