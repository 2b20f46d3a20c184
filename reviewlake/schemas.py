"""Declared schemas and shared names of the review lake.

Every reader in the package declares its schema instead of inferring it, so a
scan costs one pass and a dirty value becomes null instead of changing a type.
"""

from __future__ import annotations

# The name a game gets when its real name is unknown or unusable ("unidentified").
UNIDENTIFIED_NAME = "Não identificado"
# Longest game name, in characters, that is kept as is.
MAX_NAME_LENGTH = 50

# Game key: `app_id` in the dump and in Silver, `appid` in the feed, the catalog and Gold.
HISTORY_KEY = "app_id"
GAME_KEY = "appid"


# One review of the historical dump, as parsed from its CSV header. Column order is the dump's.
HISTORY_DDL = (
    "line_no bigint, app_id bigint, app_name string, review_id bigint, language string, review string, "
    "timestamp_created bigint, timestamp_updated bigint, recommended string, votes_helpful bigint, "
    "votes_funny bigint, weighted_vote_score double, comment_count bigint, steam_purchase string, "
    "received_for_free string, written_during_early_access string, author_steamid string, "
    "author_num_games_owned bigint, author_num_reviews bigint, author_playtime_forever double, "
    "author_playtime_last_two_weeks double, author_playtime_at_review double, author_last_played double"
)

# The four text flags of the dump that hold True / False.
HISTORY_FLAGS = ("recommended", "steam_purchase", "received_for_free", "written_during_early_access")

# Silver history: a typed dump line, keyed by the game id as text.
SILVER_HISTORY_COLUMNS = (
    "app_id", "app_name", "review_id", "language", "review", "timestamp_created", "timestamp_updated",
    "recommended", "votes_helpful", "votes_funny", "weighted_vote_score", "comment_count", "steam_purchase",
    "received_for_free", "written_during_early_access", "author_steamid", "author_num_games_owned",
    "author_num_reviews", "author_playtime_forever", "author_playtime_last_two_weeks",
    "author_playtime_at_review", "author_last_played",
)

SILVER_HISTORY_DDL = (
    "app_id string, app_name string, review_id bigint, language string, review string, timestamp_created bigint, "
    "timestamp_updated bigint, recommended boolean, votes_helpful bigint, votes_funny bigint, "
    "weighted_vote_score double, comment_count bigint, steam_purchase boolean, received_for_free boolean, "
    "written_during_early_access boolean, author_steamid string, author_num_games_owned bigint, "
    "author_num_reviews bigint, author_playtime_forever double, author_playtime_last_two_weeks double, "
    "author_playtime_at_review double, author_last_played double"
)

# The six author counters nested in a feed review.
AUTHOR_DDL = (
    "steamid string, num_games_owned bigint, num_reviews bigint, playtime_forever bigint, "
    "playtime_last_two_weeks bigint, last_played bigint"
)
AUTHOR_FIELDS = ("steamid", "num_games_owned", "num_reviews", "playtime_forever", "playtime_last_two_weeks",
                 "last_played")

# The review fields that follow the author in a feed review, and in a flat review.
REVIEW_BODY_DDL = (
    "language string, review string, timestamp_created bigint, timestamp_updated bigint, voted_up boolean, "
    "votes_up bigint, votes_funny bigint, weighted_vote_score double, comment_count bigint, "
    "steam_purchase boolean, received_for_free boolean, written_during_early_access boolean"
)

# One review of a feed page: the author is a nested object.
FEED_REVIEW_DDL = f"recommendationid string, author struct<{AUTHOR_DDL}>, {REVIEW_BODY_DDL}"

# A feed page body: the cursor for the next request and up to a page of reviews, most recent first.
FEED_PAGE_DDL = f"success bigint, cursor string, reviews array<struct<{FEED_REVIEW_DDL}>>"

# A flat review, the payload of one topic message and of one Bronze object: 20 fields.
FLAT_REVIEW_DDL = f"appid string, recommendationid string, {AUTHOR_DDL}, {REVIEW_BODY_DDL}"
FLAT_REVIEW_FIELDS = (
    "appid", "recommendationid", "steamid", "num_games_owned", "num_reviews", "playtime_forever",
    "playtime_last_two_weeks", "last_played", "language", "review", "timestamp_created", "timestamp_updated",
    "voted_up", "votes_up", "votes_funny", "weighted_vote_score", "comment_count", "steam_purchase",
    "received_for_free", "written_during_early_access",
)

# Epoch-second fields of a flat review that Silver stores as days.
FLAT_REVIEW_TIME_FIELDS = ("last_played", "timestamp_created", "timestamp_updated")

# A message of the review topic, in the shape a Kafka consumer reads it.
TOPIC_RECORD_DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

# Gold: one schema for reviews from the dump and from the feed, partitioned by `appid`.
GOLD_DDL = (
    "appid string, app_name string, review_id bigint, language string, steamid string, last_played timestamp, "
    "num_games_owned bigint, playtime_forever bigint, playtime_last_two_weeks bigint, review string, "
    "recommended boolean, votes_up bigint, votes_funny bigint, timestamp_created timestamp"
)
GOLD_COLUMNS = (
    "appid", "app_name", "review_id", "language", "steamid", "last_played", "num_games_owned",
    "playtime_forever", "playtime_last_two_weeks", "review", "recommended", "votes_up", "votes_funny",
    "timestamp_created",
)

# One catalog document: a game's name and mark, and the metadata of one of its Silver files.
CATALOG_DOCUMENT_DDL = (
    "_id string, name string, appid string, last_review_retrieved bigint, silverPath string, "
    "silverLastModified timestamp, silverSize bigint"
)

# The resolved catalog: one row per game.
CATALOG_DDL = (
    "appid string, name string, last_review_retrieved bigint, silver_paths array<string>, "
    "silver_last_modified timestamp, silver_size bigint, processed_paths array<string>"
)
CATALOG_COLUMNS = (
    "appid", "name", "last_review_retrieved", "silver_paths", "silver_last_modified", "silver_size",
    "processed_paths",
)

# A listing of data files, as a file system or object store returns it.
FILE_LISTING_DDL = "path string, modificationTime timestamp, length bigint"

# A recorded feed request: one row per page fetched by a walk.
FEED_PAGES_DDL = "run_id bigint, appid string, page_no int, cursor_sent string, fetched_at timestamp, body string"
