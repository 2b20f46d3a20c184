"""Jobs that learn from the history."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.lake import Lake
from reviewlake.operators import recommend
from reviewlake.operators.joins import measured
from reviewlake.schemas import GOLD_COLUMNS
from reviewlake.sources.tables import GOLD_REVIEWS, REVIEW_HISTORY, read_table


def recommend_from_text(spark: SparkSession, tables: str) -> DataFrame:
    """Trains the recommendation classifier on the labelled history and scores every Gold review.

    Gold rows promoted from the feed often lack the flag; the prediction fills
    that gap for the ratings dashboard.
    """
    training = recommend.labelled_history(read_table(spark, tables, REVIEW_HISTORY))
    model = recommend.fit_recommender(training)
    gold = read_table(spark, tables, GOLD_REVIEWS).select(*GOLD_COLUMNS).distinct()
    return recommend.predict(model, gold)


def predicted_rating_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """The ratings chart over Gold, with flags that are missing predicted from the reviews.

    One review in five is kept out of training. The accuracy on those is written to the
    lake's reports beside that of always giving the commoner flag.
    """
    labelled = measured(recommend.labelled_history(read_table(spark, tables, REVIEW_HISTORY)))
    kept_out = F.pmod(F.xxhash64("review_id"), F.lit(5)) == 0
    model = None
    if not labelled.where(~kept_out).isEmpty():
        model = recommend.fit_recommender(labelled.where(~kept_out))
        report = json.dumps(recommend.held_out_report(model, labelled.where(kept_out)))
        spark.createDataFrame([(report,)], "value string").write.text(Lake.fresh(spark, "ratings").report("predicted_ratings"))
    return recommend.filled_rating_distribution(read_table(spark, tables, GOLD_REVIEWS), model)
