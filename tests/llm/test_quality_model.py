"""The classifier's accuracy on documents whose labels it never reads."""

import numpy as np
from pyspark.sql import functions as F

from reviewlake.llm.quality_model import RIDGE, fit_quality, scored_documents, statistics_table


def test_held_out_accuracy(spark, medium_tables):
    documents, labels = (spark.read.parquet(f"{medium_tables}/{t}.parquet") for t in ("documents", "labels"))
    rows = scored_documents(documents, labels)
    assert rows.count() == documents.count() and rows.where("score is null or score < 0 or score > 1").isEmpty()
    held = rows.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    good = [r for r in held if r.quality == 1]
    bad = [r for r in held if r.quality == 0]
    assert sum(r.predicted == 1 for r in good) > 0.97 * len(good)
    assert sum(r.predicted == 0 for r in bad) > 0.8 * len(bad)


def test_odd_rows_and_no_labels(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (None, "word"), (3, "x" * 200_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in scored_documents(documents, labels).collect()] == [0.5] * 4
    some = spark.createDataFrame([(1, 1), (2, None), (3, 0), (None, 1)], "doc_id long, quality int")
    assert scored_documents(documents, some).count() == 4


def test_weights_solve_the_pooled_equations(spark, small_tables):
    """The weights against a least-squares fit of all rows at once."""
    documents, labels = (spark.read.parquet(f"{small_tables}/{t}.parquet") for t in ("documents", "labels"))
    statistics, marks = statistics_table(documents), labels.selectExpr("doc_id", "quality as label")
    model = fit_quality(statistics, marks, seed=11)
    draw = F.xxhash64("doc_id", F.lit(11))
    rows = statistics.join(marks, "doc_id").where(F.pmod(F.shiftright(draw, 20), F.lit(5)) != 0).where("label is not null").collect()
    z = model.features(np.array([r.x for r in rows]))
    padded = np.vstack([z, np.sqrt(RIDGE) * np.eye(z.shape[1])])
    weights = np.linalg.lstsq(padded, np.array([r.label for r in rows] + [0.0] * z.shape[1]), rcond=None)[0]
    assert np.allclose(model.weights, weights, atol=1e-6)
