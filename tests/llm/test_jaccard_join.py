"""Groups of the similarity join against comparing all pairs of sets."""

import random
import re

import pytest

from reviewlake.llm.components import components
from reviewlake.llm.jaccard_join import jaccard_groups


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(texts: dict[int, str | None]) -> set[tuple]:
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(texts)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            a, b = sets[i], sets[j]
            if a and b and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return {(i, len(sets[i]), root(i)) for i in ids}


def edited(words: list[str], pick: random.Random, share: float) -> str:
    return " ".join(w if pick.random() > share else f"new{pick.randrange(9999)}" for w in words)


def test_groups_near_the_threshold(spark):
    pick = random.Random(6)
    texts, at = {}, 0
    for size in (4, 5, 6, 9, 12, 30, 80, 300):
        base = [f"w{pick.randrange(500)}" for _ in range(size)]
        for share in (0.0, 0.01, 0.02, 0.03, 0.05) * 6:
            texts[at] = edited(base, pick, share)
            at += 1
    texts |= {1000: None, 1001: " \n", 1002: "One", 1003: "one", 1004: "a b c d", 1005: "a b c d e", 1006: "É é", -3: texts[60].upper()}
    got = jaccard_groups(spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component_id int"))
    assert {tuple(r) for r in got.collect()} == all_pairs(texts)


def test_form_letters(spark):
    """Many short texts of nearly equal sizes with words of their own, on both sides of the threshold."""
    pick = random.Random(8)
    letter = "dear {} we thank you for your order of {} and will send it very soon by post to the place you named in it {}".split()
    texts = {i: " ".join(w if w != "{}" else f"v{pick.randrange(12)}" for w in letter[:pick.choice((14, 15, 24, 25, 26))]) for i in range(300)}
    texts |= {300 + i: f"name{i} {' '.join(letter[2:12 + i % 9])}" for i in range(100)}
    got = jaccard_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {tuple(r) for r in got.collect()} == all_pairs(texts)


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_sample_tables(spark, folder, request):
    documents = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    assert {tuple(r) for r in jaccard_groups(documents).collect()} == all_pairs({r.doc_id: r.text for r in documents.collect()})


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (2, "A b")]
    got = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, 1, None)]
    assert jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(99, 98), (98, 99), (7, 7)], "a long, b long")
    expected = {i: 0 if i <= 20 else 21 for i in range(41)} | {98: 98, 99: 98}
    assert {r.id: r.component for r in components(links).collect()} == expected
