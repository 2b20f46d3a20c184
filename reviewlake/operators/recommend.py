"""A recommendation classifier: does a review recommend its game, from its text and author counters?

Trained with Spark ML on the labelled history (the current version of each
review whose flag reads True or False); the features are hashed term
frequencies weighted by IDF, plus log-scaled author counters, so the model's
size does not grow with the vocabulary. Training and scoring run on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.lake import fresh_folder
from reviewlake.operators.history import history_to_gold
from reviewlake.schemas import GAME_KEY

# Counters of the review's author used as features.
COUNTERS = ("num_games_owned", "playtime_forever", "playtime_last_two_weeks")
# Size of the hashed term space.
TEXT_FEATURES = 1 << 14


def features(reviews: DataFrame) -> DataFrame:
    """Reviews in the Gold schema with the model's inputs: text and log-scaled counters."""
    cols = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(f"log_{c}")
            for c in COUNTERS]
    return reviews.select(GAME_KEY, "review_id", "recommended",
                          F.coalesce(F.col("review"), F.lit("")).alias("text"), *cols)


def labelled_history(history: DataFrame) -> DataFrame:
    """The current version of each dump review with a True/False flag, with features and a 0/1 label."""
    rows = features(history_to_gold(history)).where(F.col("recommended").isNotNull())
    return rows.withColumn("label", F.col("recommended").cast("double"))


def fit_recommender(training: DataFrame, max_iter: int = 20, reg: float = 0.01) -> PipelineModel:
    """Fits tokenizer, hashed TF-IDF and a logistic regression on labelled rows.

    The model is saved and loaded again. A freshly fitted one keeps its training summary,
    and with that the session, which cannot be sent to tasks once a query was observed in it.
    """
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="(?U)\\W+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TEXT_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        VectorAssembler(inputCols=["tfidf", *[f"log_{c}" for c in COUNTERS]], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
    ]
    folder = fresh_folder(training.sparkSession, "recommender")
    Pipeline(stages=stages).fit(training).save(folder)
    return PipelineModel.load(folder)


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Per review: the stored flag, the predicted flag and the predicted probability of a recommendation."""
    scored = model.transform(features(reviews))
    return scored.select(GAME_KEY, "review_id", "recommended", (F.col("prediction") > 0.5).alias("predicted"),
                         vector_to_array("probability")[1].alias("probability"))


def held_out_report(model: PipelineModel, held_out: DataFrame) -> dict[str, float | int | None]:
    """Accuracy on labelled reviews that the model has not seen, beside that of always giving their commoner flag."""
    row = model.transform(held_out).agg(
        F.count("*").alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("commoner_flag")).first()
    return row.asDict()


def filled_rating_distribution(gold: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Gold rows that recommend their game or not, where `model` fills missing flags from the reviews.

    Without a model, a missing flag counts as a recommendation, the commoner one.
    """
    given = gold.where("recommended is not null").groupBy("recommended").agg(F.count("*").alias("n_given"))
    missing = features(gold.where("recommended is null"))
    predicted = (model.transform(missing).select((F.col("prediction") > 0.5).alias("recommended")) if model
                 else missing.select(F.lit(True).alias("recommended")))
    filled = predicted.groupBy("recommended").agg(F.count("*").alias("n_predicted"))
    flags = gold.sparkSession.createDataFrame([(True,), (False,)], "recommended boolean")
    counts = flags.join(given, "recommended", "left").join(filled, "recommended", "left").na.fill(0).withColumn(
        "n", F.col("n_given") + F.col("n_predicted"))
    return counts.withColumn("share", F.try_divide("n", F.sum("n").over(Window.partitionBy())))
