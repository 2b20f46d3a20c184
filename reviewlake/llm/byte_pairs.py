"""Byte-pair encoding by dynamic programming over prefixes, and its inverse.

For every prefix of a piece exactly one token can end its encoding. An automaton
over the vocabulary names the tokens that end at a position; the one whose left
neighbour would not merge into it is stored, and following these last tokens back
from the end gives the ids that merging pair by pair in rank order gives.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from reviewlake.llm.chunked_text import CACHE_PARTS, ChunkedEncoder
from reviewlake.llm.workers import kept, slices
from reviewlake.shipping import ship_by_value

# Pairs of tokens whose compatibility is remembered.
KNOWN_PAIRS = 2_000_000
# How byte-level tokenizers split text into pieces before merging. Character classes differ between Unicode versions, so
# only texts of PLAIN characters are split by it here, and all others by the tokenizers library.
PLAIN = re.compile("[\n\t -~À-ÖØ-öø-ſ]*")
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_START = -2
_UNSET = -1
_NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairEncoder:
    """Encoder and decoder of one byte-level BPE tokenizer file (its JSON text)."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        letters = byte_letters()
        vocabulary = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self._born = {i: -1 for i, b in self.bytes_of.items() if len(b) == 1}
        self._halves: dict[int, tuple[int, int]] = {}
        self._rank: dict[tuple[int, int], int] = {}
        self._apart: dict[int, bool] = {}
        self._tokens = ahocorasick.Automaton()
        for token, b in self.bytes_of.items():
            if len(b) == 1:
                self._tokens.add_word(b.decode("latin-1"), (token, 1))
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        for rank, (left, right) in enumerate(pairs):
            self._rank[vocabulary[left], vocabulary[right]] = rank
        for rank, (left, right) in enumerate(pairs):
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if whole in self._born or a not in self._born or b not in self._born or self._merge_across(a, b, False):
                continue  # merging never builds this token from these halves
            self._born[whole], self._halves[whole] = rank, (a, b)
            self._tokens.add_word(self.bytes_of[whole].decode("latin-1"), (whole, len(self.bytes_of[whole])))
        self._tokens.make_automaton()
        self._pieces = regex.compile(PIECES)
        self._letters = letters
        self._library_pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._sizes = {i: len(b) for i, b in self.bytes_of.items()}
        self._known: dict[str, bytes] = {}

    def _merge_across(self, left: int, right: int, whole: bool = True) -> bool:
        """True if merging would join a part of `left` with a part of `right` before both are complete.

        A part on the inner edge exists from its own merge until its parent's; two
        parts join if their pair's merge falls into both spans. `whole`: the two
        complete tokens count as parts.
        """
        a, a_until = left, _NEVER
        while True:
            b, b_until = right, _NEVER
            while True:
                rank = self._rank.get((a, b))
                if (rank is not None and self._born[a] < rank < a_until and self._born[b] < rank <= b_until
                        and (whole or (a, b) != (left, right))):
                    return True
                if b not in self._halves:
                    break
                b, b_until = self._halves[b][0], self._born[b]
            if a not in self._halves:
                return False
            a, a_until = self._halves[a][1], self._born[a]

    def _split(self, text: str) -> list[str]:
        if PLAIN.fullmatch(text):
            return self._pieces.findall(text)
        return [bytes(map(self._letters.__getitem__, piece)).decode() for piece, _ in self._library_pieces(text)]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers. Pieces seen before come from a bounded cache."""
        split = [self._split(t) for t in texts]
        known = self._known
        new = {p for pieces in split for p in pieces if p not in known}
        if len(known) > CACHE_PARTS:
            known.clear()
            new = {p for pieces in split for p in pieces}
        if new:
            known.update(zip(new, self._last_tokens(new)))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def _last_tokens(self, pieces: set[str]) -> Iterator[bytes]:
        """Stores the last token of every prefix of every piece, and follows them back from each piece's end."""
        lines = [p if p.isascii() else p.encode().decode("latin-1") for p in pieces]
        line = "Ā".join(lines)
        last = [_UNSET] * (len(line) + 1)
        stop = 0
        for p in lines:
            last[stop] = _START
            stop += len(p) + 1
        apart = self._apart
        if len(apart) > KNOWN_PAIRS:
            apart.clear()
        for end, (token, size) in self._tokens.iter(line):
            end += 1
            if last[end] == _UNSET:
                before = last[end - size]
                if before != _START:
                    pair = before << 32 | token
                    if pair not in apart:
                        apart[pair] = not self._merge_across(before, token)
                    if not apart[pair]:
                        continue
                last[end] = token
        sizes, stop = self._sizes, -1
        for p in lines:
            stop += len(p) + 1
            at, back = stop, []
            while (token := last[at]) != _START:
                back.append(token)
                at -= sizes[token]
            back.reverse()
            yield array("I", back).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def _both_ways(documents: DataFrame, tokenizer: str, decode: bool) -> DataFrame:
    """(doc_id, ids), and the text that the ids stand for if `decode`."""
    with open(tokenizer, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast({"spec": file.read()})

    def build(given: dict) -> tuple[PairEncoder, ChunkedEncoder]:
        pairs = PairEncoder(given["spec"])
        return pairs, ChunkedEncoder(pairs.encode_all, pairs.special)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, encoder = kept(shared, build)
        for batch in batches:
            for part in slices(batch):
                ids = [encoder.encode(t or "").view("<i4") for t in part.column("text").to_pylist()]
                columns = [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))]
                if decode:
                    columns.append(pa.array([pairs.decode(i.tolist()) for i in ids], pa.string()))
                yield pa.record_batch(columns, names=["doc_id", "ids", "text"][:len(columns)])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * decode)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids): the token ids of every document's text.

    `tokenizer` is the path of a tokenizer's JSON file on the submitting machine. A
    null or empty text has no ids. Rows keep their doc_id as it is, null or repeated;
    other columns are ignored.
    """
    return _both_ways(documents, tokenizer, False)


def encoding_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): a round trip of every document, as digests to compare.

    Null and empty texts, ids and other columns are handled as in `encode_documents`.
    """
    return _both_ways(documents, tokenizer, True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))


ship_by_value(__name__)
