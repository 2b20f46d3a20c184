"""Top-k against all scores, sorted."""

import math

import numpy as np
import pytest

from reviewlake.llm.top_scores import best_of_block, top_scores, whole_steps


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_equal_to_sorting_all_scores(spark, folder, request):
    table = spark.read.parquet(f"{request.getfixturevalue(folder)}/embeddings.parquet").union(spark.createDataFrame(
        [(100000, None, 1), (100020, [math.nan] * 64, 1), (100040, [math.inf] + [0.0] * 63, 1), (100060, [None] * 64, 1)],
        "a long, b array<float>, c int"))
    vectors = whole_steps(table)
    rows = {r.vec_id: [math.floor(64 * float(x)) for x in r.embedding] for r in table.collect()
            if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    expected = []
    for q in sorted(rows):
        if q % 20 == 0:
            scores = sorted((-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)[:20]
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(tuple(r) for r in top_scores(vectors, vectors.where("vec_id % 20 = 0"), 20).collect()) == expected


def test_a_query_may_stop_early():
    pick = np.random.default_rng(1)
    vectors = pick.integers(-2, 3, (4000, 3)) ** 5
    queries = vectors[:30]
    rows, columns, scores = best_of_block(queries, vectors, 5)
    every = queries @ vectors.T
    for q in range(30):
        assert sorted(scores[rows == q])[-5:] == sorted(every[q])[-5:]


def test_few_or_no_vectors(spark):
    kind = "vec_id long, vector array<long>"
    few = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (1, [3, 4]), (2, [5]), (3, None)], kind)
    assert [tuple(r) for r in top_scores(few, few.where("vec_id = 0"), 20).collect()] == [(0, 1, 1, 11)]
    none = spark.createDataFrame([], kind)
    assert top_scores(none, none, 20).collect() == []
