"""Divergence of sources against a plain version with whole numbers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from reviewlake.llm import source_audit
from reviewlake.llm.source_audit import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least, top):
    counts, held, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
        langs[lang].add(source)
    out = []
    for lang, sources in langs.items():
        kept = [term for term, n in held[lang].items() if n >= least]

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 5) // (total + 5 * len(kept)) for term in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        by_source = {s: shares(counts[lang, s]) for s in sources}
        for source, own in by_source.items():
            pairs = [(sum(abs(own[t] - other[t]) for t in kept), peer) for peer, other in by_source.items() if peer != source]
            terms = [(own[t] - whole[t], t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found.sort(key=lambda row: (-row[0], row[1].encode()))
                out += [(lang, source, part, item, value, rank + 1) for rank, (value, item) in enumerate(found[:most])]
    return sorted(out)


@pytest.mark.parametrize("bucket", [40, source_audit.BUCKET_COUNTS])
def test_divergence_equals_the_plain_version(spark, monkeypatch, bucket):
    monkeypatch.setattr(source_audit, "BUCKET_COUNTS", bucket)
    monkeypatch.setattr(source_audit, "COUNTED_TERMS", 50)
    pick = random.Random(8)
    words = ["the", "The", "éa", "É", "日本", "x1y", "don't", "a_b", "Ünï", "\x7fz", *(chr(97 + i) * 3 for i in range(20))]
    rows = [(" ".join(pick.choices(words, range(len(words), 0, -1), k=pick.randrange(12))), pick.choice(["en", "de", None]),
             pick.choice(["web", "books", "", None, "日"])) for _ in range(300)]
    # Groups without terms, a language without kept terms, one source alone, and repeated rows.
    rows += [(None, "en", "silent"), ("", "en", "empty"), ("rare", "xx", "a"), ("words", "xx", "b"), ("sole", "yy", "c")] + rows[:20]
    documents = spark.createDataFrame([(*row, 1, "t") for row in rows], "text string, lang string, source string, n int, term string")
    got = sorted(tuple(row) for row in source_divergence(documents, 5, 7).collect())
    assert got == plain(rows, 5, 7)


def test_an_empty_table_has_no_sources(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
