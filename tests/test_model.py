"""The recommendation model learns a signal from text and counters, measured on held-out rows."""

from __future__ import annotations

import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from reviewlake.jobs import model as model_jobs
from reviewlake.operators import recommend
from reviewlake.sources.tables import read_table

# made-up reviews for the test: words that praise or pan a game, mixed with neutral words
PRAISE = ["great", "fun", "masterpiece", "recommend", "gostei", "отлично", "最高"]
PAN = ["refund", "boring", "broken", "waste", "ruim", "ужасно", "垃圾"]
NEUTRAL = ["graphics", "story", "level", "server", "friends", "price", "mundo", "время"]


def _reviews(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        liked = rng.random() < 0.6
        words = [rng.choice(NEUTRAL) for _ in range(rng.randint(3, 12))]
        words += [rng.choice(PRAISE if liked else PAN) for _ in range(rng.randint(1, 2))]
        rng.shuffle(words)
        flag = liked if rng.random() > 0.05 else not liked
        text = " ".join(words) if i % 50 else None
        rows.append(("10", i, flag, text, rng.randint(0, 500), rng.randint(0, 10000), 0))
    return rows


def test_held_out_accuracy_on_reviews_with_a_signal(spark):
    ddl = ("appid string, review_id bigint, recommended boolean, review string, num_games_owned bigint, "
           "playtime_forever bigint, playtime_last_two_weeks bigint")
    reviews = spark.createDataFrame(_reviews(3000, 1), ddl)
    labelled = recommend.features(reviews).withColumn("label", F.col("recommended").cast("double"))
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=3)
    model = recommend.fit_recommender(train)
    held_keys = held_out.select("review_id")
    scored = recommend.predict(model, reviews.join(held_keys, "review_id").select(*reviews.columns))
    accuracy = scored.where(F.col("predicted") == F.col("recommended")).count() / scored.count()
    assert accuracy > 0.85
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_model_scores_in_a_session_that_observed_a_query(spark):
    observed = Observation()
    spark.range(3).observe(observed, F.count("*").alias("n")).collect()
    assert observed.get == {"n": 3}
    ddl = ("appid string, review_id bigint, recommended boolean, review string, num_games_owned bigint, "
           "playtime_forever bigint, playtime_last_two_weeks bigint")
    reviews = spark.createDataFrame([("10", i, i % 2 == 0, "great" if i % 2 == 0 else "boring", 1, 1, 1) for i in range(40)], ddl)
    model = recommend.fit_recommender(recommend.features(reviews).withColumn("label", F.col("recommended").cast("double")))
    assert recommend.predict(model, reviews).where("predicted = recommended").count() == 40


def test_model_on_the_history_is_no_worse_than_the_majority_answer(spark, small_tables):
    labelled = recommend.labelled_history(read_table(spark, small_tables, "review_history"))
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=7)
    model = recommend.fit_recommender(train)
    scored = model.transform(held_out)
    total = scored.count()
    correct = scored.where(F.col("prediction") == F.col("label")).count()
    majority = max(held_out.where("recommended").count(), held_out.where("not recommended").count())
    assert correct >= majority - 0.02 * total


def test_missing_flags_follow_a_word_that_decides(spark, tmp_path):
    from reviewlake.schemas import GOLD_DDL, HISTORY_DDL

    rng = random.Random(5)

    def text(liked):
        words = [rng.choice(NEUTRAL) for _ in range(6)] + (["splendid"] if liked else [])
        rng.shuffle(words)
        return " ".join(words)

    lines = [(i, 10, "Game", i, "en", text(i % 2), 1609459200, 1609459200, "True" if i % 2 else "FALSE") + (None,) * 14 for i in range(1500)]
    spark.createDataFrame(lines, HISTORY_DDL).write.parquet(f"{tmp_path}/review_history.parquet")
    flags = [True, False, False] + [None] * 400
    gold = [("10", "Game", i, "en") + (None,) * 5 + (text(i % 2), flag) + (None,) * 3 for i, flag in enumerate(flags)]
    spark.createDataFrame(gold, GOLD_DDL).write.parquet(f"{tmp_path}/gold_reviews.parquet")
    rows = {r.recommended: r for r in model_jobs.predicted_rating_distribution(spark, str(tmp_path)).collect()}
    assert {flag: r.n_given for flag, r in rows.items()} == {True: 1, False: 2}
    assert rows[True].n_predicted + rows[False].n_predicted == 400 and abs(rows[True].n_predicted - 200) <= 20
    assert all(r.n == r.n_given + r.n_predicted and r.share == r.n / 403 for r in rows.values())
    labelled = recommend.labelled_history(read_table(spark, str(tmp_path), "review_history"))
    report = recommend.held_out_report(recommend.fit_recommender(labelled.where("review_id % 5 > 0")), labelled.where("review_id % 5 = 0"))
    assert report["n"] == 300 and report["accuracy"] > 0.9 and report["commoner_flag"] == 0.5
