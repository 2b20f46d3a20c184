"""Document fingerprints by winnowing.

Every run of GRAM bytes is hashed, and from every WINDOW neighbouring hashes the
smallest is chosen, the rightmost if several are equal. Two texts that share
WINDOW + GRAM - 1 bytes in a row therefore choose a common hash there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.text_arrays import winnow
from reviewlake.llm.workers import slices
from reviewlake.shipping import ship_by_value

GRAM = 12
WINDOW = 12
# Bytes of text whose hashes are held at a time; hashes and positions take about three times as many.
SLICE = 2 << 20


def fingerprint_documents(documents: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """(doc_id, hashes, positions): the chosen hashes of every text and the byte offsets they start at."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE):
                chosen = [winnow((t or "").encode(), gram, window) for t in part.column("text").to_pylist()]
                yield pa.record_batch([part.column("doc_id"), pa.array([h.view(np.int64) for h, _ in chosen], pa.list_(pa.int64())),
                                       pa.array([p for _, p in chosen], pa.list_(pa.int64()))], names=["doc_id", "hashes", "positions"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, hashes array<long>, positions array<long>")


def digest(distinct: np.ndarray) -> str:
    """One short name for a whole set of hashes, given in ascending order."""
    return hashlib.sha256(distinct.astype("<i8").tobytes()).hexdigest()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets of hashes; 1 for two empty ones."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def with_following(documents: DataFrame) -> DataFrame:
    """(part, copy, doc_id, text), sorted within partitions so that each text is followed by the next document's.

    Each part of the id order also gets a copy of the next part's first document;
    after the last document comes the first.
    """
    spark = documents.sparkSession
    known = documents.where("doc_id is not null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = known.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)
    splits = [-float("inf"), *sorted({0.0, *cuts}), float("inf")]
    placed = (Bucketizer(splits=splits, inputCol="order", outputCol="part")
              .transform(known.select("doc_id", "text", F.col("doc_id").cast("double").alias("order"))).drop("order"))
    heads = placed.groupBy("part").agg(F.min("doc_id").alias("doc_id")).sort("part").collect()  # one row for each part
    before = spark.createDataFrame([(heads[i - 1].part, h.doc_id) for i, h in enumerate(heads)], "part double, doc_id long")
    copies = (known.select("doc_id", "text").join(F.broadcast(before), "doc_id").groupBy("part", "doc_id")
              .agg(F.min(F.coalesce("text", F.lit(""))).alias("text")))
    both = placed.select("part", F.lit(False).alias("copy"), "doc_id", "text").union(
        copies.select("part", F.lit(True), "doc_id", "text"))
    return both.repartition(parts, "part").sortWithinPartitions("part", "copy", "doc_id", F.coalesce("text", F.lit("")))


def edit_likeness(documents: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """How far each document's fingerprint follows an edit of its text.

    The edited text has its second half replaced by the start of the next document.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, and the text's chosen hashes with their positions.
    Fingerprints and likeness stand for all distinct hashes of a text. A null text is
    empty. Rows without a doc_id have no place in the order and are left out; rows that
    repeat one follow each other in the order of their texts. Other columns are ignored.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "hashes", "positions"]
    many = pa.list_(pa.int64())
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), many, many]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None  # the last document, which waits for the text after it
        for batch in batches:
            for part in slices(batch, limit=SLICE):
                rows = []
                for _, copy, doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                    text = text or ""
                    hashes, positions = winnow(text.encode(), gram, window)
                    distinct = np.unique(hashes)
                    if own:
                        own_id, before, mark, *places = own
                        half = len(before) // 2
                        edited = (before[:len(before) - half] + text[:half]).encode()
                        other = np.unique(winnow(edited, gram, window)[0])
                        rows.append((own_id, len(before), hashlib.sha256(edited).hexdigest(), digest(mark), digest(other),
                                     likeness(mark, other), likeness(mark, distinct), *places))
                    own = None if copy else (doc_id, text, distinct, hashes.view(np.int64), positions)
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return with_following(documents).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double, hashes array<long>, positions array<long>")


ship_by_value(__name__)
