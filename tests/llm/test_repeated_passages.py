"""Repeated passages against a dictionary of all strings of the length."""

import hashlib
import random

import numpy as np
import pytest

from reviewlake.llm import repeated_passages
from reviewlake.llm.repeated_passages import earliest_owner, removal_digests

KIND = "doc_id long, text string, n_bytes string"


def by_dictionary(texts: dict[int, str | None], length: int = 50) -> set[tuple]:
    seen: dict[bytes, int] = {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for i in sorted(data):
        for at in range(len(data[i]) - length + 1):
            seen.setdefault(data[i][at:at + length], i)
    out = set()
    for i, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - length + 1):
            if seen[text[at:at + length]] < i:
                gone[at:at + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        out.add((i, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_owners_of_equal_strings():
    pick = np.random.default_rng(2)
    text = pick.integers(0, 2, 6000, np.uint8)
    text[3000:3400] = text[100:500]
    starts = np.arange(0, 6000 - 49)
    owner = pick.integers(0, 50, len(starts))
    least: dict[bytes, int] = {}
    for s, o in zip(starts, owner):
        least[text[s:s + 50].tobytes()] = min(o, least.get(text[s:s + 50].tobytes(), 99))
    got = earliest_owner(text, starts, owner, 50)
    assert got.tolist() == [least[text[s:s + 50].tobytes()] for s in starts]


def test_made_texts(spark):
    pick = random.Random(8)
    passages = ["".join(pick.choice("ab c") for _ in range(n)) for n in (49, 50, 51, 120, 400)]
    texts = {i: "".join(pick.choice([*passages, "é" * pick.randrange(40), "x" * pick.randrange(90), str(pick.random())])[:pick.randrange(20, 500)]
                        for _ in range(pick.randrange(6))) for i in range(-20, 120)}
    texts |= {200: None, 201: "", 202: "x" * 49, 203: texts[5], 204: texts[5]}
    got = removal_digests(spark.createDataFrame([(i, t, None) for i, t in texts.items()], KIND)).collect()
    assert {tuple(r) for r in got} == by_dictionary(texts)


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_sample_tables(spark, folder, request):
    documents = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert {tuple(r) for r in removal_digests(documents).collect()} == by_dictionary(texts)


def test_no_rows_and_no_ids(spark):
    assert removal_digests(spark.createDataFrame([], KIND)).collect() == []
    rows = removal_digests(spark.createDataFrame([(None, "y" * 99, None), (1, "y" * 99, None)], KIND)).collect()
    assert {(r.doc_id, r.n_removed) for r in rows} == {(None, 0), (1, 0)}


def test_repeated_rows_give_a_row_each(spark):
    text = "".join(random.Random(3).choices("abcdef ", k=200))
    rows = [(1, text[:150]), (2, "x" + text), (2, "x" + text), (3, text + "y"), (3, "zz"), (4, None), (4, None)]
    got = removal_digests(spark.createDataFrame([(*row, None) for row in rows], KIND)).collect()
    expected = {row[0]: row for row in by_dictionary(dict([rows[0], rows[1], rows[3], rows[5]]))}
    other = (3, 2, 0, 0, hashlib.sha256(b"zz").hexdigest())
    assert sorted(map(tuple, got)) == sorted([expected[1], expected[2], expected[2], expected[3], other, expected[4], expected[4]])


def test_no_task_sorts_all_surroundings_of_a_common_passage(spark, monkeypatch):
    pick = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz "
    made = lambda n: "".join(pick.choices(letters, k=n))
    passage = made(120)
    texts = {i: made(60) + passage + made(60) for i in range(3000)}

    def bounded(text, starts, owner, length):
        assert len(np.unique(owner)) < 2000
        return earliest_owner(text, starts, owner, length)

    monkeypatch.setattr(repeated_passages, "earliest_owner", bounded)
    got = removal_digests(spark.createDataFrame([(i, t, None) for i, t in texts.items()], KIND)).collect()
    assert {tuple(r) for r in got} == by_dictionary(texts)
