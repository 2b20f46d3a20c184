"""Physical plans keep the promises of the design: pruned scans, checked broadcasts, partial top-k, one parse."""

from __future__ import annotations

import contextlib
import io

from reviewlake.jobs import gold as gold_jobs
from reviewlake.jobs import history as history_jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_game_tables_are_broadcast_and_reviews_not_shuffled(spark, small_tables):
    plan = plan_of(history_jobs.only_tracked(spark, small_tables))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "ReadSchema: struct<line_no:bigint,app_id:bigint,review_id:bigint>" in plan


def test_top_reviews_limit_each_partition_before_the_shuffle(spark, small_tables):
    plan = plan_of(gold_jobs.top_helpful_reviews(spark, small_tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "ReadSchema: struct<appid:string,review_id:bigint,votes_up:bigint>" in plan
