"""Counting the tokens of texts without encoding most of them.

Which vocabulary strings encode alone as one token is found once, before any text
is read. A word that is such a string counts as one; only the others are merged
pair by pair. Words are what a tokenizer's own rules cut a text into.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlake.llm.byte_pairs import byte_letters
from reviewlake.llm.workers import kept, slices
from reviewlake.shipping import ship_by_value

# Tokens that a training sequence holds.
LIMIT = 2048
# Parts of texts whose counts a worker remembers, and their greatest length.
REMEMBERED, REMEMBERED_LENGTH = 500_000, 64
# Printing ASCII and composed Latin letters.
_LATIN = re.compile("[!-~À-ÖØ-öø-įı-ſ]+")


def whole_tokens(spec: str) -> list[str]:
    """The vocabulary strings of a tokenizer file (its JSON text) that encode alone as one token."""
    model = Tokenizer.from_str(spec).model
    suffix = getattr(model, "end_of_word_suffix", None) or ""
    entries = (e.removesuffix(suffix) for e in Tokenizer.from_str(spec).get_vocab(with_added_tokens=False) if e.endswith(suffix))
    return [word for word in entries if word and len(model.tokenize(word)) == 1]


class PartSizes(dict):
    """Token counts of text parts without blanks, found when first asked for."""

    def __init__(self, spec: str, whole: list[str]):
        super().__init__({"": 0})
        self._library = Tokenizer.from_str(spec)
        self._whole = frozenset(whole)
        self._special = [token.content for token in self._library.get_added_tokens_decoder().values()]
        splits = json.loads(spec)["pre_tokenizer"]["pretokenizers"]
        self._words = regex.compile(next(s["pattern"]["Regex"] for s in splits if s["type"] == "Split"))
        self._letters = {byte: letter for letter, byte in byte_letters().items()}

    def _split(self, part: str) -> list[str]:
        """The words of a part in the letters of the vocabulary."""
        if _LATIN.fullmatch(part):  # nothing to compose, and no character class is in doubt
            return [word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
                    for word in self._words.findall(part.lower())]
        normal = self._library.normalizer.normalize_str(part)
        return [word for word, _ in self._library.pre_tokenizer.pre_tokenize_str(normal)]

    def __missing__(self, part: str) -> int:
        if any(text in part for text in self._special):
            size = len(self._library.encode(part, add_special_tokens=False).ids)
        else:
            merge = self._library.model.tokenize
            size = sum(1 if word in self._whole else len(merge(word)) for word in self._split(part))
        if len(part) <= REMEMBERED_LENGTH:
            if len(self) > REMEMBERED:
                self.clear()
            self[part] = size
        return size

    def of(self, text: str) -> int:
        """The number of tokens of a whole text."""
        return sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_counts(documents: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit): the size of every text in UTF-8 bytes and in tokens.

    `tokenizer` is the path, on the submitting machine, of the JSON file of a tokenizer
    that lower-cases, splits by a pattern and drops white space. Begin and end tokens
    are not counted; the strings of special tokens inside a text are, as one token
    each. A null text counts as empty. Every row gives one row, also if its doc_id is
    null or repeated; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    shared = documents.sparkSession.sparkContext.broadcast({"spec": spec, "whole": whole_tokens(spec)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = kept(shared, lambda given: PartSizes(given["spec"], given["whole"]))
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                yield pa.record_batch(
                    [part.column("doc_id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                     pa.array([sizes.of(text or "") for text in texts.to_pylist()], pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"])

    counted = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


ship_by_value(__name__)
