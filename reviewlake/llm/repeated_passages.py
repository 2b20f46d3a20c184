"""Removing passages that earlier documents hold already, by sorting suffixes.

A byte goes if a string of LENGTH bytes that covers it also starts in a document
with a smaller id. Only suffixes that can repeat are sorted: every string of LENGTH
bytes chooses one short run in it by content (see `winnow`), equal strings choose
equal runs, and runs that occur once in the corpus are left out.

The rest is sorted in parts that share their run. Within a part, one bucket of
suffixes at a time is ordered by its first bytes. Long ties are resolved by a sample
of positions, a difference cover, whose strings are numbered before: any two suffixes
reach a sampled position after equally many bytes, so their two numbers decide. Only
equality counts here, so equal strings have equal numbers, in no particular order.

A run with very many different surroundings, as where a common passage begins, would
make one part too large. Its strings are dealt out one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.shared_keys import shared_refs
from reviewlake.llm.stored import discard, stored
from reviewlake.llm.text_arrays import hash_spans, mix, winnow_windows
from reviewlake.llm.workers import slices
from reviewlake.shipping import ship_by_value

LENGTH = 50
# Bytes of the run that a string chooses: long enough that unrelated texts seldom share one. Results don't depend on it.
GRAM = 22
# Suffixes that are sorted at a time.
BUCKET_SUFFIXES = 2_000_000
# Sorts for each shuffle partition; a task holds the strings of one at a time.
SORTS_PER_PARTITION = 16
# Different surroundings of one run that are sorted together at most.
SURROUNDINGS = 1000
# Of every 3 positions the first 2 are numbered. STEPS[r][s]: bytes after which suffixes at places r and s modulo 3 both meet one.
PERIOD, COVER = 3, (0, 1)
STEPS = [[next(d for d in range(PERIOD) if (r + d) % PERIOD in COVER and (s + d) % PERIOD in COVER) for s in range(PERIOD)]
         for r in range(PERIOD)]


def _eight(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number that sorts like them."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = out << np.uint64(8) | padded[i:i + len(text)]
    return out


def _numbers(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that brings equal pairs (high, low) together, where each pair's run begins, and the rows' pair numbers."""
    pair = mix(mix(high.astype(np.uint64)) + low.astype(np.uint64))
    order = np.argsort(pair)
    ordered = pair[order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), number


def _least_by(high: np.ndarray, low: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For every row the smallest value among rows with the same pair."""
    order, begins, number = _numbers(high, low)
    return np.minimum.reduceat(value[order], begins)[number]


def earliest_owner(text: np.ndarray, starts: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For every start in `text`, the smallest owner of a start with the same `length` bytes."""
    eight = _eight(text)
    sampled = np.flatnonzero(np.isin(np.arange(len(text)) % PERIOD, COVER) & (np.arange(len(text)) + length - PERIOD < len(text)))
    rank = np.zeros(len(text), np.int64)
    depth = length - PERIOD + 1  # so many bytes are equal where numbers are
    named = eight[sampled]
    for at in [*range(8, depth - 8, 8), depth - 8]:
        named = _numbers(named, eight[sampled + at])[2]
    rank[sampled] = named
    out = owner.copy()
    by_head = np.argsort(eight[starts], kind="stable")
    heads = eight[starts[by_head]]
    begin = 0
    while begin < len(starts):  # one bucket of suffixes; equal first bytes stay together
        end = min(begin + BUCKET_SUFFIXES, len(starts))
        end = int(np.searchsorted(heads, heads[end - 1], "right"))
        bucket = by_head[begin:end]
        tied = bucket[_tied(heads[begin:end])]
        place = starts[tied]
        ends = mix(eight[place] ^ mix(eight[place + length - 8]))
        for r in range(PERIOD):
            for s in range(r, PERIOD):
                both = np.flatnonzero((place % PERIOD == r) | (place % PERIOD == s))
                if len(both):
                    least = _least_by(ends[both], rank[place[both] + STEPS[r][s]], owner[tied[both]])
                    out[tied[both]] = np.minimum(out[tied[both]], least)
        begin = end
    return out


def _tied(ordered: np.ndarray) -> np.ndarray:
    same = ordered[1:] == ordered[:-1]
    tied = np.zeros(len(ordered), bool)
    tied[1:] |= same
    tied[:-1] |= same
    return tied


_REF = np.dtype([("doc", "<i8"), ("at", "<u4")])


def _one_each(documents: DataFrame) -> DataFrame:
    """`documents` (doc_id, text) with one row for each doc_id: the first of its texts, null last."""
    repeated = stored(documents.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return documents
    return documents.join(repeated, "doc_id", "left_anti").union(
        documents.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")))


def _copies(documents: DataFrame) -> DataFrame:
    """(doc_id, searched, size): the documents whose whole text an earlier one has."""
    texts = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("searched"), F.md5(F.col("text").cast("binary")).alias("text"),
                                                       F.octet_length("text").cast("long").alias("size"))
    # Stored, so that a join with a large group of copies can be split.
    first = stored(texts.groupBy("text").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "first")
    return texts.join(first, "text").where("doc_id > first").select("doc_id", "searched", "size")


def _repeating(documents: DataFrame, length: int) -> DataFrame:
    """(doc_id, text, runs): the documents with chosen runs that occur elsewhere, and the offsets of those runs."""
    window = length - GRAM + 1

    def emit(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys, refs = [np.zeros(0, np.uint64)], [np.zeros(0, _REF)]
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            data = (text.as_py() or "").encode()
            if len(data) >= length:
                hashes, at, _ = winnow_windows(data, GRAM, window)
                ref = np.empty(len(at), _REF)
                ref["doc"], ref["at"] = doc, at
                keys.append(hashes)
                refs.append(ref)
        return np.concatenate(keys), np.concatenate(refs)

    def finish(refs: np.ndarray) -> pa.Table:
        refs = refs[np.argsort(refs["doc"], kind="stable")]
        ids, first = np.unique(refs["doc"], return_index=True)
        offsets = pa.array([*first, len(refs)], pa.int32())
        return pa.table({"doc_id": ids, "runs": pa.ListArray.from_arrays(offsets, pa.array(refs["at"].astype(np.int64)))})

    runs = stored(shared_refs(documents, emit, _REF, finish, "doc_id long, runs array<long>"), "runs")
    return documents.join(runs.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs")), "doc_id")


def _contexts(live: DataFrame, length: int, whole: bool) -> DataFrame:
    """One row for each repeating run: the bytes of all strings that chose it (`whole`), or only where they start."""
    window = length - GRAM + 1
    names = ["run", "context", "doc_id", "bytes"] if whole else ["run", "context", "doc_id", "first", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            for doc, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
                data = text.encode()
                hashes, at, first = winnow_windows(data, GRAM, window)
                last = np.append(first[1:], len(data) - length + 1)
                chosen = np.flatnonzero(np.isin(at, runs))
                begin, end = first[chosen], last[chosen] + length - 1
                context = pa.array(hash_spans(data, begin, end).view(np.int64))
                ids = pa.array(np.full(len(chosen), doc))
                columns = ([pa.array([data[a:b] for a, b in zip(begin, end)], pa.binary())] if whole else
                           [pa.array(first[chosen]), pa.array((last - first)[chosen])])
                yield pa.record_batch([pa.array(hashes[chosen].view(np.int64)), context, ids, *columns], names=names)

    return live.mapInArrow(run, "run long, context long, doc_id long, bytes binary" if whole else
                           "run long, context long, doc_id long, first long, n long")


def _common_owners(surroundings: DataFrame, length: int) -> DataFrame:
    """(run, context, owner, own) as from sorting, where each string meets its equals alone.

    A string is named by its run and a hash of its bytes.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "bytes", 1 << 20)):
            data = batch.column("bytes").to_pylist()
            sizes = np.array([len(d) for d in data])
            counts = sizes - length + 1
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = at + np.repeat(np.cumsum(sizes) - sizes, counts)
            row = pa.array(np.repeat(np.arange(len(data)), counts))
            yield pa.record_batch([*(batch.column(c).take(row) for c in ("run", "context", "doc_id")), pa.array(at.astype(np.int32)),
                                   pa.array(hash_spans(b"".join(data), starts, starts + length).view(np.int64))],
                                  names=["run", "context", "doc_id", "at", "string"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = []
            for places in batch.column("places").to_pylist():
                gone = np.zeros(max(places or (), default=-1) + 1, bool)
                gone[places or []] = True
                own.append(np.packbits(gone).tobytes())
            yield pa.record_batch([*(batch.column(c) for c in ("run", "context", "owner")), pa.array(own, pa.binary())],
                                  names=["run", "context", "owner", "own"])

    strings = surroundings.mapInArrow(split, "run long, context long, doc_id long, at int, string long")
    # Stored, so that a join with a very common string can be split.
    first = stored(strings.groupBy("run", "string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .where("first < last").select("run", "string", "first"), "strings")
    gone = (strings.join(first, ["run", "string"]).where("doc_id > first").groupBy("run", "context")
            .agg(F.collect_list("at").alias("places")))
    return surroundings.select("run", "context", F.col("doc_id").alias("owner")).join(gone, ["run", "context"], "left").mapInArrow(
        pack, "run long, context long, owner long, own binary")


def removed_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, searched, kept, n_removed, n_spans) for every document that loses bytes.

    `searched` is the hash of its text, `kept` holds the remaining UTF-8 bytes, and
    `n_spans` counts the maximal removed runs. Null and short texts lose nothing. Rows without a doc_id keep their text
    and take it from nobody. Rows of equal doc_id are one document, with the first of
    their texts in order; a row with another text loses nothing. Other columns are ignored.
    """
    known = _one_each(documents.where("doc_id is not null").select("doc_id", "text"))
    copies = stored(_copies(known), "copies")
    texts = stored(known.join(copies, "doc_id", "left_anti").where(F.octet_length("text") >= length), "texts")
    live = stored(_repeating(texts, length), "repeating")
    discard(texts)
    # Most repeated runs have equal surroundings everywhere; each distinct one is sorted once, for its first document.
    distinct = stored(_contexts(live, length, True).groupBy("run", "context").agg(
        F.min("doc_id").alias("doc_id"), F.first("bytes").alias("bytes")), "surroundings")
    common = stored(distinct.groupBy("run").count().where(F.col("count") > SURROUNDINGS).select("run"), "common")
    parts = SORTS_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sort_part(rows: pa.Table) -> pa.Table:
        runs, owner = rows["run"].to_numpy(), rows["doc_id"].to_numpy()
        own = [b""] * len(runs)
        order = np.argsort(runs, kind="stable")
        several = order[_tied(runs[order])]
        if len(several):
            spans = [rows["bytes"][int(i)].as_py() for i in several]
            sizes = np.array([len(s) for s in spans])
            begins = np.cumsum(sizes) - sizes
            counts = sizes - length + 1
            which = np.repeat(np.arange(len(several)), counts)
            starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begins[which]
            owners = owner[several][which]
            gone = earliest_owner(np.frombuffer(b"".join(spans), np.uint8), starts, owners, length) < owners
            for i, part in zip(several, np.split(gone, np.cumsum(counts)[:-1])):
                own[i] = np.packbits(part).tobytes() if part.any() else b""
        return pa.table({"run": rows["run"], "context": rows["context"], "owner": rows["doc_id"], "own": pa.array(own, pa.binary())})

    owners = distinct.join(common, "run", "left_anti").groupBy(F.pmod("run", F.lit(parts)).alias("part")).applyInArrow(
        sort_part, "run long, context long, owner long, own binary")
    if not common.isEmpty():
        owners = owners.union(_common_owners(distinct.join(common, "run", "left_semi"), length))
    owners = stored(owners, "owners")
    discard(distinct)
    discard(common)
    spots = _contexts(live, length, False).join(owners, ["run", "context"]).where("doc_id > owner or length(own) > 0")
    marks = stored(spots.groupBy("doc_id").agg(F.collect_list(F.struct(
        "first", "n", F.when(F.col("doc_id") > F.col("owner"), None).otherwise(F.col("own")).alias("own"))).alias("marks")), "marks")
    discard(owners)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for doc, searched, text, spots in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "searched", "text", "marks"))):
                data = np.frombuffer(text.encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                whole = [(spot["first"], spot["first"] + spot["n"] - 1 + length) for spot in spots if spot["own"] is None]
                begins = [a for a, _ in whole]
                ends = [b for _, b in whole]
                for spot in spots:
                    if spot["own"] is not None:
                        at = spot["first"] + np.flatnonzero(np.unpackbits(np.frombuffer(spot["own"], np.uint8), count=spot["n"]))
                        begins += at.tolist()
                        ends += (at + length).tolist()
                np.add.at(edge, np.array(begins, np.int64), 1)
                np.subtract.at(edge, np.array(ends, np.int64), 1)
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((doc, searched, data[~gone].tobytes(), int(gone.sum()), spans))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()))], names=["doc_id", "searched", "kept", "n_removed", "n_spans"])

    partly = live.select("doc_id", F.xxhash64("text").alias("searched"), "text").join(marks, "doc_id").mapInArrow(
        cut, "doc_id long, searched long, kept binary, n_removed long, n_spans long")
    return partly.union(copies.where(F.col("size") >= length).select(
        "doc_id", "searched", F.lit(b"").alias("kept"), F.col("size").alias("n_removed"), F.lit(1).cast("long").alias("n_spans")))


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """`documents` (doc_id, text, n_chars and others) with repeated passages cut from their texts.

    A character that loses one of its bytes goes whole. Null texts and rows without a
    doc_id stay as they are; for rows that repeat a doc_id see `removed_passages`.
    """
    kept = F.col("kept").cast("string")
    whole = F.regexp_replace(F.make_valid_utf8(kept), "\uFFFD", "")
    cut = removed_passages(documents, length).select(
        "doc_id", F.col("searched").alias("_searched"), F.coalesce(F.try_validate_utf8(kept), whole).alias("_kept"))
    changed = documents.withColumn("_searched", F.xxhash64("text")).join(cut, ["doc_id", "_searched"], "left")
    return changed.withColumns({"n_chars": F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length("_kept")),
                                "text": F.coalesce("_kept", "text")}).select(documents.columns)


def removal_digests(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every document, one row for each of its rows."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    whole = documents.select("doc_id", F.xxhash64("text").alias("searched"), F.length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha"))
    cut = removed_passages(documents, length).select("doc_id", "searched", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept"))
    return whole.join(cut, ["doc_id", "searched"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept", "sha").alias("kept_sha256"))


ship_by_value(__name__)
