"""The prefix encoder against the tokenizers library, and round trips."""

import hashlib
import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from reviewlake.llm.byte_pairs import PairEncoder, encoding_digests
from reviewlake.llm.chunked_text import ChunkedEncoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Texts made up for the test: runs of white space, repeated letters, special tokens, other scripts.
ODD = ["", " ", "  ", "a  b   c", "tail  ", "\n \n x\t y ", "aaaaaaaaaaaa aaaa", "it's we'll I'd 'sx", "<|endoftext|>",
       "a <|endoftext|> b<|endoftext|>", "naïve café über ñandú", "漢字かな交じり文 テスト", "😀😀 👨‍👩‍👧", "\x00\x1c\x1d \x85\xa0 x",
       "१२३ ½ ²", "x" * 3000, "the the\r\n\r\nthe", "0123456789 1,000.50 $$$ &&& !!"]


@pytest.fixture(scope="module")
def pairs() -> PairEncoder:
    with open(FILE, encoding="utf-8") as file:
        return PairEncoder(file.read())


def test_ids_equal_the_library_on_odd_and_random_texts(pairs):
    library = Tokenizer.from_file(FILE)
    encoder = ChunkedEncoder(pairs.encode_all, pairs.special)
    pick = random.Random(5)
    letters = "aaabcdeehinorst   \n\t'.,!-ABTé0123ßñ漢 "
    made = ["".join(pick.choice(letters) for _ in range(pick.randrange(1, 60))) for _ in range(3000)]
    for text in ODD + made:
        expected = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == expected, repr(text)
        assert pairs.decode(expected) == library.decode(expected, skip_special_tokens=False) == text


def test_every_vocabulary_entry_is_encoded_as_the_library_does(pairs):
    library = Tokenizer.from_file(FILE)
    texts = [b.decode() for b in pairs.bytes_of.values() if b.decode("utf-8", "ignore").encode() == b][:20000:7]
    got = ChunkedEncoder(pairs.encode_all, pairs.special)
    for text in texts:
        assert got.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_digests_of_null_empty_and_repeated_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "to be or not", "en"), (3, "to be or not", "en"), (None, "x", None)]
    got = {(r.doc_id, r.n_tokens, r.decoded_sha256) for r in
           encoding_digests(spark.createDataFrame(rows, "doc_id long, text string, ids string"), FILE).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {(1, 0, digest("")), (2, 0, digest("")), (3, 4, digest("to be or not")), (None, 1, digest("x"))}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encoding_digests(empty, FILE).collect() == []


def test_every_character_is_classed_as_the_library_does(pairs):
    library = Tokenizer.from_file(FILE)
    # One line for each code point, before a contraction; surrogates are no text.
    texts = [chr(c) + "'s" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    expected = library.encode_batch_fast(texts, add_special_tokens=False)
    assert [text for text, e, ids in zip(texts, expected, pairs.encode_all(texts)) if array("I", ids).tolist() != e.ids] == []
