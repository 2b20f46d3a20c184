"""Properties on generated inputs: idempotent dedup, walk rules, message round trips, rising marks."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from reviewlake.operators import history, topic

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
UTC = dt.timezone.utc
PAGES_DDL = "run_id bigint, appid string, page_no int, cursor_sent string, fetched_at timestamp, body string"
HISTORY_DDL = ("line_no bigint, app_id bigint, app_name string, review_id bigint, language string, review string, "
               "timestamp_created bigint, timestamp_updated bigint, recommended string, votes_helpful bigint, "
               "votes_funny bigint, weighted_vote_score double, comment_count bigint, steam_purchase string, "
               "received_for_free string, written_during_early_access string, author_steamid string, "
               "author_num_games_owned bigint, author_num_reviews bigint, author_playtime_forever double, "
               "author_playtime_last_two_weeks double, author_playtime_at_review double, author_last_played double")

texts = st.one_of(st.none(), st.text(max_size=20))
epochs = st.one_of(st.none(), st.integers(min_value=-10 ** 9, max_value=4 * 10 ** 9))


@st.composite
def history_lines(draw):
    base = draw(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 6), texts, epochs, epochs,
                                   st.sampled_from(["True", "false", "x", None]), st.integers(0, 3)),
                         min_size=1, max_size=12))
    rows = []
    for line_no, (game, rid, text, created, updated, flag, votes) in enumerate(base):
        row = (line_no, game, "Game", rid, "english", text, created, updated, flag, votes, 0, 0.5, 0, "True",
               "False", "False", "7", 1, 1, 1.0, 0.0, 1.0, None)
        rows.append(row)
        if draw(st.booleans()):
            rows.append(row)
    return rows


@SETTINGS
@given(lines=history_lines())
def test_dedup_is_idempotent(spark, lines):
    once = history.dedup_rows(spark.createDataFrame(lines, HISTORY_DDL))
    assert sorted(once.collect(), key=repr) == sorted(once.dropDuplicates().collect(), key=repr)
    chosen = history.latest_review_version(spark.createDataFrame(lines, HISTORY_DDL)).collect()
    assert len(chosen) == len({(row[1], row[3]) for row in lines})


flat_reviews = st.fixed_dictionaries({
    "appid": st.sampled_from(["10", "20"]), "recommendationid": st.integers(1, 10 ** 15).map(str),
    "steamid": texts, "num_games_owned": st.one_of(st.none(), st.integers(-5, 10 ** 6)),
    "num_reviews": st.integers(0, 9), "playtime_forever": st.integers(0, 10 ** 7),
    "playtime_last_two_weeks": st.integers(0, 99), "last_played": epochs, "language": texts, "review": texts,
    "timestamp_created": epochs, "timestamp_updated": epochs, "voted_up": st.one_of(st.none(), st.booleans()),
    "votes_up": st.integers(0, 99), "votes_funny": st.integers(0, 4294967295),
    "weighted_vote_score": st.one_of(st.none(), st.floats(0, 1, allow_nan=False)),
    "comment_count": st.integers(0, 9), "steam_purchase": st.booleans(), "received_for_free": st.booleans(),
    "written_during_early_access": st.booleans()})
