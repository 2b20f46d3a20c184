"""License notices that the test places in texts, and texts that only look like them."""

import random

from reviewlake.llm.license_scan import NOTICES, align, license_notices


def test_alignment_keeps_order():
    assert align(list("xaybzc"), list("abc")) == [(1, 0), (3, 1), (5, 2)]
    assert align(list("cab"), list("abc")) == [(1, 0), (2, 1)]
    assert align([], list("abc")) == []


def test_placed_notices_are_found(spark):
    filler = "the work is under review and the version of this text is not final " * 20
    rows = [(i, f"{filler}{text.upper()}\n{filler}", name) for i, (name, text) in
            enumerate((n, t) for n, texts in NOTICES.items() for t in texts)]
    rows += [(1000, filler, None), (1001, None, None), (1002, "", None), (1003, "Released under the MIT License. " * 3, "MIT")]
    found = {r.doc_id: [x.license for x in r.licenses] for r in
             license_notices(spark.createDataFrame(rows, "doc_id long, text string, licenses string")).collect()}
    assert found == {i: [name] * (3 if i == 1003 else 1) if name else [] for i, _, name in rows}


def test_every_notice_line_of_the_sample(spark, small_tables):
    documents = spark.read.parquet(f"{small_tables}/documents.parquet")
    lines = [t for texts in NOTICES.values() for t in texts]
    found = {r.doc_id for r in license_notices(documents).where("size(licenses) > 0").collect()}
    assert found == {r.doc_id for r in documents.collect() if any(line in r.text for line in lines)} and found


def test_no_rows(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def found_in(spark, texts: list[str]) -> list[list[str]]:
    rows = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).sort("doc_id").collect()
    return [[x.license for x in r.licenses] for r in rows]


def test_near_misses(spark):
    expected = {
        "Released under the BSD License": ["BSD"],
        "Released under the XYZ License": [],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0-only"],
        "Licensed under the GNU General Public License, version 3": ["GPL-3.0-only"],
        "Licensed under the GNU General Public License, version 3 or later": ["GPL-3.0-or-later"],
        "Licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0-only"],
        "License: MIT": ["MIT"],
        "This project is MIT licensed": ["MIT"],
        "GPLv3": ["GPL-3.0-only"],
        "Licensed under GPL-3.0": ["GPL-3.0-only"],
        "Released under GNU GPL v2 or later": ["GPL-2.0-or-later"],
        "license = LGPL-2.1+": ["LGPL-2.1-or-later"],
        "Licensed under BSD-2-Clause, Apache-2.0 compatible": ["BSD-2-Clause"],
        "The MIT press release": [],
        "Licensed under the MIT License. Licensed under the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
    }
    assert found_in(spark, list(expected)) == list(expected.values())


def test_whole_texts_and_headers(spark):
    header = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version."""
    two, three, four = (next(t for t in NOTICES[f"BSD-{n}-Clause"] if t.startswith("Redistribution")) for n in (2, 3, 4))
    texts = [header.format(3), header.format(2), two, three, four, three.replace("the copyright holder nor", "Example Org nor")]
    assert found_in(spark, texts) == [["GPL-3.0-or-later"], ["GPL-2.0-or-later"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["BSD-4-Clause"],
                                      ["BSD-3-Clause"]]


def test_coverage_of_changed_notices(spark):
    """Against counting, in plain Python, the words of a made-up notice that a text kept in their places."""
    notice = [f"term{i}" for i in range(40)]
    pick = random.Random(4)
    texts, expected = [], []
    for at in range(300):
        kept = [i in range(15, 18) or pick.random() < 0.82 for i in range(40)]
        whole = at % 3 or pick.random() < 0.5  # a text without the telling phrase is no notice
        words = [w if keep and (whole or i != 16) else f"other{pick.random()}" for i, (w, keep) in enumerate(zip(notice, kept))]
        texts.append(" ".join(["before"] * pick.randrange(9) + words + ["after"] * pick.randrange(9)))
        expected.append([sum(kept) / 40] if whole and sum(kept) >= 32 else [])
    rows = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {"made-up": [" ".join(notice)]},
                           phrases={"made-up": ["term15 term16 term17"]}).sort("doc_id").collect()
    assert [[x.coverage for x in r.licenses] for r in rows] == expected and any(expected) and not all(expected)
