"""How two tokenizers cut the same texts, and which of their tokens belong together.

Texts are shuffled whole, so that each distinct one is encoded and aligned once, and
what it adds to the corpus is multiplied by its number of copies. Distinct texts are
then kept in blocks. A block names each pair of linked tokens once, however many of
its texts hold it, so few rows travel to be counted over the corpus and back.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlake.llm.chunked_text import RecentParts
from reviewlake.llm.stored import stored
from reviewlake.llm.workers import kept, slices
from reviewlake.shipping import ship_by_value

# Neither tokenizer joins a lone space with the text before it, so a text can be cut there.
_CUT = re.compile(r" (?=\S)(?<=\S )")
# Parts of texts that a worker remembers, and their greatest length.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 64
# Bytes of text whose parts are held at a time.
TEXT_BYTES = 1 << 20
# New parts that are encoded at a time: the libraries return about a kilobyte for each.
ENCODED_TOGETHER = 10_000
# Parts of texts and different ones after which a block is closed.
BLOCK_PARTS, BLOCK_DISTINCT = 1_000_000, 200_000
_NAMES = ["block", "text_key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "parts", "sizes", "pairs", "counts"]
_KINDS = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()),
          pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
_ALIGNED = ("block long, text_key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "parts array<int>, sizes array<int>, pairs array<long>, counts array<long>")


# What follows an id in the text of a group: another id of the same tokenizer, the ids of the other one, or the next group.
_AFTER = ",|;"


class Part(NamedTuple):
    """The tokens of a text part: how many, their groups as text, and every linked pair as an 8-byte number (A id, then B id)."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: bytes


class Aligner:
    """Aligns text parts under a byte-level tokenizer file (A) and a sentencepiece model (B), and remembers short ones."""

    def __init__(self, spec: str, model: bytes):
        self._a = Tokenizer.from_str(spec)
        self._a.encode_special_tokens = True  # their strings inside texts are plain text
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._a_sizes = np.zeros(self._a.get_vocab_size(), np.int64)
        for token, i in self._a.get_vocab(with_added_tokens=False).items():
            self._a_sizes[i] = len(token)
        ids = range(self._b.get_piece_size())
        self._b_bytes = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("\u2581", " ").encode()
                         for i, piece in zip(ids, self._b.id_to_piece(list(ids)))]
        self._b_sizes = np.array([len(piece) for piece in self._b_bytes])
        self._texts = [f"{i}{after}" for i in range(max(len(self._a_sizes), len(self._b_sizes))) for after in _AFTER]
        self._recent = RecentParts(REMEMBERED)

    def learn(self, parts: set[str]) -> dict[str, Part | None]:
        """Each part, with a space before it, under both tokenizers; None where B does not keep its bytes."""
        new = self._recent.unknown(parts)
        known = self._recent.known
        found = {p: known[p] for p in parts if p in known}
        for at in range(0, len(new), ENCODED_TOGETHER):
            found |= self._encoded(new[at:at + ENCODED_TOGETHER])
        known.update((p, found[p]) for p in new if len(p) <= REMEMBERED_LENGTH)
        return found

    def _encoded(self, new: list[str]) -> dict[str, Part | None]:
        found: dict[str, Part | None] = {}
        pieces = self._b.encode(new, num_threads=1)
        spelled = b"".join([self._b_bytes[i] for ids in pieces for i in ids])
        if spelled != "".join([" " + p for p in new]).encode():
            kept = [b"".join([self._b_bytes[i] for i in ids]) == b" " + p.encode() for p, ids in zip(new, pieces)]
            found |= {p: None for p, good in zip(new, kept) if not good}
            new, pieces = [p for p, good in zip(new, kept) if good], [ids for ids, good in zip(pieces, kept) if good]
        encoded = self._a.encode_batch_fast([" " + p for p in new], add_special_tokens=False)
        return found | dict(zip(new, self._align([e.ids for e in encoded], pieces)))

    def _align(self, a_lists: list[list[int]], b_lists: list[list[int]]) -> Iterator[Part]:
        """Both token lists of each part, aligned for all parts together as if they were one text."""
        n_a, n_b = (np.array([len(ids) for ids in lists], np.int64) for lists in (a_lists, b_lists))
        a, b = (np.fromiter(chain.from_iterable(lists), np.int64) for lists in (a_lists, b_lists))
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        ends = a_ends[np.cumsum(n_a) - 1] if len(a) else a_ends
        # Two tokens share a byte exactly where one of them, or both, end next.
        stops = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, stops)] << 32 | b[np.searchsorted(b_ends, stops)]
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        # The ids as they follow each other in the text: those of A, then those of B, group by group.
        listed = np.empty(len(a) + len(b), np.int64)
        listed[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a * 3 + (common[a_group] == a_ends)
        listed[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = b * 3 + 2 * (common[b_group] == b_ends)
        texts, pairs = [self._texts[i] for i in listed.tolist()], links.tobytes()
        text_at = link_at = 0
        for some_a, some_b, groups, text_to, link_to in zip(
                n_a.tolist(), n_b.tolist(), np.diff(np.searchsorted(common, ends, "right"), prepend=0).tolist(),
                np.cumsum(n_a + n_b).tolist(), (8 * np.searchsorted(stops, ends, "right")).tolist()):
            yield Part(some_a, some_b, groups, "".join(texts[text_at:text_to]), pairs[link_at:link_to])
            text_at, link_at = text_to, link_to


class Block:
    """Aligned texts whose token pairs are counted together."""

    def __init__(self, number: int):
        self.number, self.places, self.n_parts = number, {}, 0
        # Of each different part: n_a, n_b, n_groups and its number of pairs; and all pairs.
        self.figures, self.pairs = array("q"), bytearray()
        self.texts: list[tuple[bytes, int, np.ndarray, str]] = []

    def add(self, text: str, copies: int, cut: list[str], known: dict[str, Part | None]) -> None:
        """Adds a text, given its parts and what is known of them; leaves out one that B does not keep."""
        found = list(map(known.__getitem__, cut))
        if None in found:
            return
        places = self.places
        for part, value in zip(cut, found):
            if part not in places:
                places[part] = len(places)
                self.figures.extend((value.n_a, value.n_b, value.n_groups, len(value.pairs) // 8))
                self.pairs += value.pairs
        groups = "".join([value.groups for value in found])[:-1]
        self.texts.append((hashlib.sha256(text.encode()).digest(), copies, np.array(list(map(places.__getitem__, cut)), np.int32),
                           hashlib.sha256(groups.encode()).hexdigest()))
        self.n_parts += len(cut)

    def is_full(self) -> bool:
        return self.n_parts >= BLOCK_PARTS or len(self.places) >= BLOCK_DISTINCT

    def rows(self) -> Iterator[pa.RecordBatch]:
        """One row for each text, and one for the block: the links of each part by pair, and what the block adds to each pair."""
        figures = np.array(self.figures, np.int64).reshape(-1, 4)
        weight = np.zeros(len(figures), np.int64)
        rows = []
        for key, copies, parts, sha in self.texts:
            np.add.at(weight, parts, copies)
            rows.append((self.number, key, *figures[parts].sum(axis=0).tolist(), sha, parts, None, None, None))
            if len(rows) == 1000:
                yield _batch(rows)
                rows = []
        pairs, place = np.unique(np.frombuffer(bytes(self.pairs), np.int64), return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, place, np.repeat(weight, figures[:, 3]))
        yield _batch([*rows, (self.number, None, None, None, None, None, None, place.astype(np.int32), figures[:, 3].astype(np.int32), pairs, counts)])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), _KINDS)], names=_NAMES)


def _aligned(texts: DataFrame, spec: str, model: bytes) -> DataFrame:
    """The blocks of distinct `texts` (text, copies): see `Block.rows`."""
    shared = texts.sparkSession.sparkContext.broadcast({"spec": spec, "model": model})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner = kept(shared, lambda given: Aligner(given["spec"], given["model"]))
        block = Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for some in slices(batch, limit=TEXT_BYTES):
                texts = some.column("text").to_pylist()
                cuts = [_CUT.split(text) for text in texts]
                known = aligner.learn(set().union(*cuts))
                for text, copies, cut in zip(texts, some.column("copies").to_pylist(), cuts):
                    block.add(text, copies, cut, known)
                    if block.is_full():
                        yield from block.rows()
                        block = Block(block.number + 1)
        yield from block.rows()

    return texts.mapInArrow(run, _ALIGNED)


def _pair_totals(blocks: DataFrame) -> DataFrame:
    """(pair, total, best): how many links of the corpus hold each pair, and whether its B id has none that is more common."""
    totals = stored(blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
                    .agg(F.sum("p.counts").alias("total")), "pairs")
    b_id = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    highest = totals.groupBy(b_id.alias("b")).agg(F.max("total").alias("highest"))
    return totals.withColumn("b", b_id).join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))


def alignment_measures(documents: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how usual their pairings are.

    A is the byte-level tokenizer file, which reads a space before the text; B is the
    sentencepiece model, which adds one itself. Both are paths on the submitting
    machine. Byte offsets where tokens of both end cut the text into groups. An A and
    a B token are linked if they share a byte. Returns doc_id, n_a, n_b (tokens),
    n_groups, n_links, n_best (links whose pair is the most common of its B id, ties
    included), count_sum (over links, the links of the corpus that hold the same pair)
    and groups_sha256 (of `a1,a2|b1;a3|b2,b3`: the ids of each group).

    A null or empty text, and one that B does not keep byte by byte, has zeros and an
    empty text. Repeated rows count as copies and give a row each; doc_id may be null.
    Other columns are ignored.
    """
    spark: SparkSession = documents.sparkSession
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_model, "rb") as b:
        spec, model = a.read(), b.read()
    texts = documents.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored(_aligned(texts, spec, model), "aligned")
    blocks = aligned.where("pairs is not null")
    looked_up = (blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(stored(_pair_totals(blocks), "totals"), "pair")
                 .select(F.col("block").alias("of_block"), "place", "total", "best"))

    def measure(rows: pa.Table, totals: pa.Table) -> pa.Table:
        of_block = rows.filter(pc.is_valid(rows["sizes"]))
        rows = rows.filter(pc.is_valid(rows["text_key"]))
        order = np.argsort(totals["place"].to_numpy())
        total, best = totals["total"].to_numpy()[order], totals["best"].to_numpy()[order].astype(np.int64)
        place, sizes = (of_block[name].combine_chunks().flatten().to_numpy() for name in ("parts", "sizes"))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        parts = rows["parts"].combine_chunks()
        cuts = parts.offsets.to_numpy()
        columns = {}
        for name, value in (("n_best", best), ("count_sum", total)):
            until = np.concatenate([[0], np.cumsum(value[place])])
            by_part = until[ends[1:]] - until[ends[:-1]]
            until = np.concatenate([[0], np.cumsum(by_part[parts.values.to_numpy()])])
            columns[name] = until[cuts[1:]] - until[cuts[:-1]]
        return pa.table({name: rows[name] for name in ("text_key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")} | columns)

    figures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    measures = aligned.select("block", "text_key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "parts", "sizes").groupBy(
        "block").cogroup(looked_up.groupBy("of_block")).applyInArrow(
        measure, "text_key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    # Stored, so that the join with a text of very many copies can be split.
    measures = stored(measures, "measures")
    keyed = documents.select("doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("text_key"))
    return keyed.join(measures, "text_key", "left").select(
        "doc_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in figures], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


ship_by_value(__name__)
