"""Token counts against the tokenizers library on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from reviewlake.llm.token_counts import PartSizes, token_counts, whole_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(FILE)


def _size(library, text):
    return len(library.encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_library_on_random_texts(library):
    with open(FILE, encoding="utf-8") as file:
        spec = file.read()
    sizes, pick = PartSizes(spec, whole_tokens(spec)), random.Random(3)
    ranges = [(32, 127), (32, 127), (0xA0, 0x180), (0, 0x3000), (0x300, 0x370), (0x10000, 0x1FFFF)]
    for _ in range(5000):  # texts made up of letters, marks, blanks and symbols of all kinds
        text = "".join(pick.choice([" ", "\n", "\x1c", "İ", "Σ", chr(pick.randrange(*pick.choice(ranges)))]) for _ in range(10))
        assert sizes.of(text) == _size(library, text), repr(text)


def test_whole_tokens_encode_alone_as_one(library):
    with open(FILE, encoding="utf-8") as file:
        whole = whole_tokens(file.read())
    assert "follower" in whole and len(whole) > 30000
    assert all(_size(library, word) == 1 for word in whole if word.isalpha() and word.isascii())


def test_rows_of_all_kinds(spark, library):
    # Texts made up for the test; two hold the strings of special tokens.
    texts = [None, "", " \t\n ", "The cat's 12 hats", "a<|endoftext|>b <|startoftext|>", "don't I'LL ’s", "é" * 500, "word " * 50_000]
    rows = [(i, text, 7) for i, text in enumerate(texts)] + [(3, texts[3], 7), (None, "x", 7)]
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), FILE).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        str((i, len((text or "").encode()), _size(library, text), _size(library, text) > 2048)) for i, text, _ in rows)
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
