"""Token files: exact round trips, and digests against ids computed one by one."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewlake.llm import chunked_text
from reviewlake.llm.token_files import _encoder, pack, token_file_digests, unpack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("ids", [[], [7], [0, 2**32 - 1], [5] * 100, list(range(300)), [3] * 50 + [50256] * 3])
def test_blocks_give_back_their_ids(ids):
    ids = np.array(ids, np.uint32)
    assert unpack(pack(ids)).tolist() == ids.tolist()


def test_digests_equal_ids_laid_end_to_end(spark, small_tables):
    library = Tokenizer.from_file(FILE)
    documents = spark.read.parquet(f"{small_tables}/documents.parquet").union(
        spark.createDataFrame([(-5, None, None, None, 0), (-4, "", None, None, 0)], "a long, b string, c string, d string, e long"))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_file_digests(documents, FILE).collect()}
    at, expected = 0, {}
    for row in sorted(documents.select("doc_id", "text").collect()):
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        expected[row.doc_id] = (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert got == expected


def test_empty_table(spark):
    assert token_file_digests(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []


def test_words_used_again_outlive_words_that_occur_once(monkeypatch):
    monkeypatch.setattr(chunked_text, "CACHE_PARTS", 20)
    encoded = []
    encoder = chunked_text.ChunkedEncoder(lambda texts: encoded.extend(texts) or [b"\0\0\0\0"] * len(texts), {})
    for i in range(100):
        encoder.encode(f"x common once{i}")
    assert encoded.count(" common") == 1 and len(encoded) == 102


def test_words_encoded_together_have_the_ids_of_the_whole_text():
    library = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        encoder = _encoder({"spec": file.read()})
    # Texts made up for the test: line ends before spaces, wide spaces, other scripts, a special token.
    for text in ["a\n b\n\n c", " naïve café 漢字 😀", "x　y z\xa0w q", "one<|endoftext|> two three", "a  b c d", "it's we'll I'd"]:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
