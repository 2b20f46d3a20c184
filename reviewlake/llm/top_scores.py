"""Exact top-k by inner product without random access.

Each block of candidates has one list for each dimension, sorted by value. A query
reads the lists from the end that raises its score. What it has read of a candidate
gives a lower bound, and the value each list has reached bounds the rest. Reading
stops for a query when no candidate outside its best k can still enter them, and
the scores of those that can are resolved. Lists are read in large steps, for all
queries of a block at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.stored import stored
from reviewlake.shipping import ship_by_value

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
# Share of each list that is read before bounds are compared for the first time.
FIRST_READ = 0.25


def best_of_block(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, vector rows and scores of every pair that may be among its query's k best, ties included."""
    kind = np.float64 if np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] < 2**53 else object
    up, down, x = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind), vectors.astype(kind)
    n, k = len(x), min(k, len(x))
    whole = np.ones(len(up), bool)
    rows, columns, scores = [], [], []
    depth = int(n * FIRST_READ)
    if k < depth:
        order = np.sort(x, axis=0)
        high, low = order[n - depth], order[depth - 1]
        upper = up @ np.maximum(x, high).T + down @ np.minimum(x, low).T
        lower = up @ np.where(x >= high, x, order[0]).T + down @ np.where(x <= low, x, order[-1]).T
        bar = np.partition(lower, n - k, axis=1)[:, n - k]
        open_pairs = upper >= bar[:, None]
        whole = open_pairs.sum(axis=1) > n // 8
        for q in np.flatnonzero(~whole):
            left = np.flatnonzero(open_pairs[q])
            rows.append(np.full(len(left), q))
            columns.append(left)
            scores.append(x[left] @ queries[q].astype(kind))
    if whole.any():  # these queries read their lists to the end
        at = np.flatnonzero(whole)
        full = queries[at].astype(kind) @ x.T
        bar = np.partition(full, n - k, axis=1)[:, n - k]
        q, c = np.nonzero(full >= bar[:, None])
        rows.append(at[q])
        columns.append(c)
        scores.append(full[q, c])
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(scores).astype(np.int64)


def top_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products, ties to the smaller vec_id.

    Both tables have vec_id (long) and vector (array<long>); a query never finds its
    own id. Vectors that are null or hold null take no part, and only vectors of the
    query's length are candidates. Repeated rows count once.
    """
    usable = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    both = stored(vectors.where(usable).select("vec_id", "vector", F.lit(False).alias("asks")).union(
        queries.where(usable).select("vec_id", "vector", F.lit(True))).dropDuplicates(["vec_id", "asks"]), "vectors")
    counts = {r.asks: r["count"] for r in both.groupBy("asks").count().collect()}
    asked, held = 1 + counts.get(True, 0) // QUERY_BLOCK, 1 + counts.get(False, 0) // CANDIDATE_BLOCK
    own = F.pmod(F.xxhash64("vec_id"), F.when(F.col("asks"), asked).otherwise(held)).cast("int")
    # Every block of queries meets every block of candidates once.
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), held).otherwise(asked) - 1))
    paired = (both.select("*", own.alias("own"), other.alias("other"), F.size("vector").alias("length"))
              .withColumn("pair", F.when(F.col("asks"), F.col("own") * held + F.col("other"))
                          .otherwise(F.col("other") * held + F.col("own"))))

    def score(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].to_numpy()
        ids = rows["vec_id"].to_numpy()
        flat = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = [np.zeros(0, np.int64)] * 3
        if asks.any() and not asks.all() and flat.shape[1]:
            q, c, scores = best_of_block(flat[asks], flat[~asks], k + 1)  # one more, for the query itself
            found = [ids[asks][q], ids[~asks][c], scores]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    near = (paired.groupBy("pair", "length").applyInArrow(score, "query_id long, vec_id long, score long")
            .where("query_id != vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_steps(embeddings: DataFrame, steps: int = 64) -> DataFrame:
    """(vec_id, vector): every component as the whole number of 1/steps below it; vectors with NaN or infinity left out."""
    finite = "not exists(embedding, x -> isnan(x) or abs(x) = double('infinity'))"
    return embeddings.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * steps)).alias("vector"))


ship_by_value(__name__)
