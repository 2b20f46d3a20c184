"""Alignment of two tokenizers against a plain version that encodes whole texts."""

import hashlib
import os
import sys
from collections import Counter
from types import SimpleNamespace

import pytest
import sentencepiece
from tokenizers import Tokenizer

from reviewlake.llm import token_alignment
from reviewlake.llm.byte_pairs import byte_letters
from reviewlake.llm.token_alignment import alignment_measures

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Texts made up for the test: white space of all kinds, special strings, other scripts, a character that stands for a space.
TEXTS = [None, "", " ", "word", "two words", "two words", "  a  b \n c ", "naïve café über", "漢字 かな交じり文", "x<|endoftext|>y </s> <s>",
         "a▁b is lost", "tail  ", "\x00\x1c a　b\xa0 c", "😀😀 👨‍👩‍👧 !", "the cat sat on the mat, the end." * 40, "don't we'll  'sx"]


def plain(texts):
    """Each text's tokens, groups and links, by comparing every pair of tokens."""
    a_model, b_model = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    letters = byte_letters()

    def piece(i):
        text = b_model.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if b_model.is_byte(i) else text.replace("▁", " ").encode()

    def spans(pieces):
        ends = [sum(map(len, pieces[:i + 1])) for i in range(len(pieces))]
        return list(zip([0, *ends[:-1]], ends))

    found, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [piece(i) for i in b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append(None)
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links = [(i, j) for i, (p, q) in zip(a, a_spans) for j, (r, s) in zip(b, b_spans) if p < s and r < q]
        counts.update(links)
        ends = sorted({q for _, q in a_spans} & {s for _, s in b_spans})
        groups = ";".join(",".join(str(i) for i, (_, q) in zip(a, a_spans) if start < q <= end) + "|"
                          + ",".join(str(j) for j, (_, s) in zip(b, b_spans) if start < s <= end)
                          for start, end in zip([0, *ends], ends))
        found.append((len(a), len(b), len(ends), links, groups))
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [(0, 0, 0, 0, 0, 0, "") if row is None else
            (*row[:3], len(row[3]), sum(counts[link] == highest[link[1]] for link in row[3]), sum(counts[link] for link in row[3]),
             hashlib.sha256(row[4].encode()).hexdigest()) for row in found]


@pytest.mark.parametrize("block", [3, token_alignment.BLOCK_PARTS])
def test_measures_equal_the_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_PARTS", block)
    rows = [(i, text, -i, b"x") for i, text in enumerate(TEXTS)] + [(3, "word", 0, b"x"), (None, "word", 0, b"x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, block long, text_key binary")
    got = alignment_measures(documents, BYTES, PIECES).collect()
    expected = plain([text for _, text, *_ in rows])
    assert sorted(str(tuple(row)) for row in got) == sorted(str((row[0], *measures)) for row, measures in zip(rows, expected))


def test_an_empty_table_has_no_measures(spark):
    assert alignment_measures(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).collect() == []


def test_new_parts_are_encoded_few_at_a_time(monkeypatch):
    with open(BYTES, encoding="utf-8") as a, open(PIECES, "rb") as b:
        spec, model = a.read(), b.read()
    parts = {f"word{i}" for i in range(10)} | {"a▁b"}
    expected = token_alignment.Aligner(spec, model).learn(parts)
    monkeypatch.setattr(token_alignment, "ENCODED_TOGETHER", 3)
    aligner, sizes = token_alignment.Aligner(spec, model), []
    encode = aligner._b.encode
    aligner._b = SimpleNamespace(encode=lambda new, **options: sizes.append(len(new)) or encode(new, **options))
    assert aligner.learn(parts) == expected and expected["a▁b"] is None
    assert sizes == [3, 3, 3, 2]


def test_a_block_keeps_no_parts_of_its_texts():
    part = token_alignment.Part(1, 1, 1, "5|7;", (5 << 32 | 7).to_bytes(8, "little"))
    block, held = token_alignment.Block(0), sys.getrefcount(part)
    block.add("a a", 2, ["a", "a"], {"a": part})
    assert sys.getrefcount(part) == held
    text, of_block = (row for batch in block.rows() for row in batch.to_pylist())
    assert (text["n_links"], of_block["pairs"], of_block["counts"]) == (2, [5 << 32 | 7], [4])
