"""Winnowing against its definition, and edits against texts in order."""

import hashlib

import numpy as np
import pytest

from reviewlake.llm.fingerprints import edit_likeness, fingerprint_documents
from reviewlake.llm.text_arrays import winnow


def test_the_smallest_of_every_window_is_chosen():
    pick = np.random.default_rng(3)
    for size in (13, 20, 40, 500, 5000):
        text = bytes(pick.integers(97, 100, size, np.uint8))
        runs = np.array([winnow(text[i:i + 5] + b"", 5, 1)[0][0] for i in range(size - 4)])
        hashes, places = winnow(text, 5, 9)
        every = winnow(text, 5, 1)[0]
        assert len(every) == size - 4 and len(runs) == len(every)
        expected = set()
        for i in range(max(1, len(every) - 8)):
            window = every[i:i + 9] >> np.uint64(20)
            expected.add(i + len(window) - 1 - int(np.argmin(window[::-1])))
        assert places.tolist() == sorted(expected)
        assert (hashes == every[places]).all()


def test_long_texts_choose_as_short_ones():
    text = np.random.default_rng(4).integers(97, 122, 2_500_000, np.uint8).tobytes()
    hashes, places = winnow(text, 12, 12)
    assert np.diff(places).max() <= 12 and np.diff(places).min() > 0
    middle, at = winnow(text[1_000_000:1_100_000], 12, 12)
    assert set(middle[2:-2]) <= set(hashes)


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_edited_texts(spark, folder, request):
    documents = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    rows = {r.doc_id: r for r in edit_likeness(documents).collect()}
    texts = sorted((r.doc_id, r.text or "") for r in documents.collect())
    assert len(rows) == len(texts)
    near = 0
    for (doc_id, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[doc_id].n_chars == len(text)
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[doc_id].fingerprint == rows[doc_id].edited_fingerprint) or text != edited
        near += rows[doc_id].near_edited > rows[doc_id].near_next
    assert near > 0.9 * len(texts)


def test_single_and_empty_texts(spark):
    one = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    assert [(r.doc_id, r.near_next) for r in edit_likeness(one).collect()] == [(1, 1.0)]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert edit_likeness(none).collect() == []
    assert [r.hashes for r in fingerprint_documents(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect()] == [[]]


def test_long_texts_are_compared_whole(spark):
    pick = np.random.default_rng(5)
    first, second, shared = (pick.integers(97, 122, n, np.uint8).tobytes().decode() for n in (60_000, 60_000, 2_000))
    texts = [first + shared, shared + second, shared + second[:30_000] + "another end" + second[30_000:]]
    rows = edit_likeness(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).sort("doc_id").collect()
    sets = [set(winnow(t.encode(), 12, 12)[0].view(np.int64).tolist()) for t in texts]
    for i, row in enumerate(rows):
        after = sets[(i + 1) % 3]
        assert row.near_next == len(sets[i] & after) / len(sets[i] | after) and 0 < row.near_next < 1
        assert set(row.hashes) == sets[i] and row.positions == winnow(texts[i].encode(), 12, 12)[1].tolist()
    assert len({r.fingerprint for r in rows}) == 3
