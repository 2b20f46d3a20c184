"""A quality classifier: ridge regression on random Fourier features of document statistics.

The features approximate a Gaussian kernel, so the fit is not linear in the
statistics. Each task sums its part of the normal equations, and one small system
is solved. Isotonic regression on rows kept out of the fit turns its scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.stored import stored
from reviewlake.llm.text_arrays import text_bytes, word_hashes
from reviewlake.shipping import ship_by_value

FEATURES = 256
RIDGE = 1.0
# Labelled rows that a fit uses at most; a stable choice by id.
FIT_ROWS = 200_000
_FIT_TASKS = 16
_CLASSES = {  # bytes counted together
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (32, 9, 13), "line": (10,),
    "stop": b".,;:?'\"-()", "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~", "control": (*range(0, 9), 127), "other": range(128, 256)}
STATISTICS = [*_CLASSES, "length", "words", "word length", "distinct words", "repeated words", "symbol words", "line length"]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; an empty or null text has zeros."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    out = np.zeros((len(size), len(STATISTICS)))
    kind = np.zeros(256, np.uint8)
    for i, members in enumerate(_CLASSES.values()):
        kind[list(members)] = i
    for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        out[row, :len(_CLASSES)] = np.bincount(kind[data[a:b]], minlength=len(_CLASSES)) / max(1, b - a)
    words, first = word_hashes(data, offsets)
    count = np.diff(first)
    same = np.zeros(len(words) + 1, np.int64)
    same[2:] = np.cumsum(words[1:] == words[:-1])
    letters = out[:, 0] + out[:, 1] + out[:, 8]
    out[:, 9], out[:, 10] = np.log1p(size), np.log1p(count)
    out[:, 11] = np.minimum(size / np.maximum(1, count), 40)
    # Long texts repeat common words, so distinct words are taken as a power of all words.
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])])
    out[:, 12] = np.log1p(distinct) / np.log1p(np.maximum(1, count))
    out[:, 13] = (same[first[1:]] - same[np.minimum(first[:-1] + 1, first[1:])]) / np.maximum(1, count)
    out[:, 14] = out[:, 6] / np.maximum(letters, 1e-3)
    out[:, 15] = np.log1p(size / (1 + out[:, 4] * size))
    return out


def statistics_table(documents: DataFrame) -> DataFrame:
    """(doc_id, x): the statistics of every document's text; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                x = text_statistics(part.column("text"))
                yield pa.record_batch([part.column("doc_id"), pa.array(list(x), pa.list_(pa.float64()))], names=["doc_id", "x"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, x array<double>")


@dataclass
class QualityModel:
    """A fitted classifier: kernel features, ridge weights and the calibration curve."""

    center: np.ndarray
    scale: np.ndarray
    turn: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, x: np.ndarray) -> np.ndarray:
        wave = np.cos(((x - self.center) / self.scale) @ self.turn + self.shift)
        return np.concatenate([wave * np.sqrt(2 / len(self.shift)), np.ones((len(x), 1))], axis=1)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), *self.curve), 0, 1)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(len(batch), len(STATISTICS))


def fit_quality(statistics: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, seed: int = 11) -> QualityModel:
    """Fits on the rows of `labels` (doc_id, label 0 or 1) that `statistics` has, at most about `fit_rows`.

    A fifth of them only calibrates. Rows with a null id or label are not used.
    Without any row the model gives every text a half.
    """
    marks = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    known = stored(statistics.join(marks, "doc_id").select(
        "x", F.col("label").cast("double").alias("label"), F.xxhash64("doc_id", F.lit(seed)).alias("draw")), "labelled")
    rows = known.count()
    if rows > fit_rows:
        known = known.where(F.pmod("draw", F.lit(1_000_000)) < int(1_000_000 * fit_rows / rows))
    known = known.repartition(_FIT_TASKS, "draw")
    calibrates = F.pmod(F.shiftright("draw", 20), F.lit(5)) == 0
    moments = known.select(*[F.struct(F.avg(F.col("x")[i]), F.stddev_pop(F.col("x")[i])) for i in range(len(STATISTICS))]).first()
    pick = np.random.default_rng(seed)
    width = len(STATISTICS)
    model = QualityModel(
        np.array([m[0] or 0.0 for m in moments]), np.array([max(m[1] or 0.0, 1e-3) for m in moments]),
        pick.normal(size=(width, FEATURES)) / np.sqrt(width), pick.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), (np.array([0.0]), np.array([0.5])))
    if not rows:
        return model

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(_vectors(batch))
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        yield pa.record_batch([pa.array([total.tobytes()])], names=["total"])

    parts = known.where(~calibrates).select("x", "label").mapInArrow(sums, "total binary").collect()  # one row a task
    total = sum(np.frombuffer(p.total).reshape(FEATURES + 1, -1) for p in parts)
    fitted = QualityModel(model.center, model.scale, model.turn, model.shift,
                          np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1]), model.curve)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(fitted.raw(_vectors(batch))), batch.column("label")], names=["features", "label"])

    held = stored(known.where(calibrates).select("x", "label").mapInArrow(score, "features double, label double"), "calibration")
    if not held.isEmpty():
        curve = IsotonicRegression().fit(held)
        fitted.curve = curve.boundaries.toArray(), curve.predictions.toArray()
    return fitted


def quality_scores(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): the probability that a document is good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.probability(_vectors(batch)))], names=["doc_id", "score"])

    return statistics.mapInArrow(run, "doc_id long, score double")


def good_documents(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of `documents` whose text scores `least` or more, with all columns.

    `labels` has doc_id and label (0 or 1). Texts are scored where they lie, so no text is shuffled.
    """
    model = fit_quality(stored(statistics_table(documents), "statistics"), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield part.filter(pa.array(model.probability(text_statistics(part.column("text"))) >= least))

    return documents.mapInArrow(run, documents.schema)


def scored_documents(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    A fifth of all ids, by checksum, is held out: its labels are never read, so it
    measures the model. `predicted` is 1 from a score of `least` on.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    statistics = stored(statistics_table(documents), "statistics")
    model = fit_quality(statistics, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return quality_scores(statistics, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


ship_by_value(__name__)
