"""Groups documents whose word n-grams overlap: a similarity join by rare-first prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches the
threshold t. Shingles are ordered from rare to frequent; two linked sets of sizes
n and m must then share a shingle among the first n - ceil(t*n) + 1 and
m - ceil(t*m) + 1. Only those prefixes are joined, and pairs pass a length, a
positional and a suffix filter before their sets are compared.

The join returns groups, not pairs: pairs inside a group that is already
connected are not compared again, so thousands of near copies cost one
comparison each and not one for each pair. No link between groups is lost,
because all prefix pairs that cross groups are compared at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.components import components
from reviewlake.llm.shared_keys import shared_refs
from reviewlake.llm.stored import stored
from reviewlake.llm.text_arrays import mix, shingle_sets
from reviewlake.shipping import ship_by_value

# Rounds in which each prefix list is compared with one of its members.
LEADER_ROUNDS = 1
# 64-bit words of a set's parity marks, which the suffix filter compares.
MARK_WORDS = 8


def _floor_need(n: int | np.ndarray, percent: int):
    """Fewest shingles that a set of size n shares with any set it links to."""
    return -(-n * percent // 100)


def _possible(documents: DataFrame, percent: int, size: int) -> DataFrame:
    """(doc_id, shared): how many of a document's first shingles in hash order other documents hold.

    A link needs ceil(t*n) common shingles, so with a prefix that is a tenth of the set
    longer than the usual one, a linked document shares about a tenth of its set there.
    """

    def emit(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        heads = [s[:len(s) - _floor_need(len(s), percent) + len(s) // 10 + 1]
                 for s in shingle_sets(batch.column("text"), size)]
        return np.concatenate([*heads, np.zeros(0, np.uint64)]), np.repeat(ids, [len(h) for h in heads])

    def finish(refs: np.ndarray) -> pa.Table:
        # Packed by document part, so that a key bucket does not answer with a row for each document.
        ids, counts = np.unique(refs, return_counts=True)
        part = (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
        return pa.table({"part": pa.array(part[order][cuts]), "found": pa.array(
            [np.stack([ids[some], counts[some]]).astype(np.int64).tobytes() for some in np.split(order, cuts[1:])][:len(cuts)], pa.binary())})

    def add_up(packed: pa.Table) -> pa.Table:
        found = np.concatenate([np.frombuffer(f, np.int64).reshape(2, -1) for f in packed["found"].to_pylist()], axis=1)
        ids, place = np.unique(found[0], return_inverse=True)
        counts = np.zeros(len(ids), np.int64)
        np.add.at(counts, place, found[1])
        return pa.table({"doc_id": ids, "shared": counts})

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shared_refs(documents, emit, np.dtype(np.int64), finish, "part long, found binary").groupBy("part").applyInArrow(
        add_up, "doc_id long, shared long")


def shingle_table(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """(doc_id, n_shingles, same, marks, shingles) for every document.

    `shingles` is null where the document cannot link to another; `same` is equal for equal sets.
    Each bit of `marks` tells whether an odd number of the set's shingles fall on it.
    """
    known = documents.where("doc_id is not null")
    counted = documents.join(_possible(known, percent, size), "doc_id", "left")
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.int64()),
                        ("marks", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64()))])
    bits = 64 * MARK_WORDS

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, len(b), 1000)):
            sizes, same, marks, kept = [], [], [], []
            for shared, s in zip(batch.column("shared").fill_null(0).to_pylist(),
                                 shingle_sets(batch.column("text"), size)):
                n = len(s)
                # The other set may be smaller, down to t*n, and its prefix then is longer by less.
                fits = n and shared >= _floor_need(n, percent) // 10 + 1
                sizes.append(n)
                same.append(int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if fits else None)
                odd = np.bincount((s % np.uint64(bits)).astype(np.int64), minlength=bits) % 2 if fits else None
                marks.append(np.packbits(odd.astype(bool)).view(np.int64) if fits else None)
                kept.append(s.view(np.int64) if fits else None)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same, pa.int64()),
                                   pa.array(marks, pa.list_(pa.int64())), pa.array(kept, pa.list_(pa.int64()))], schema=schema)

    return counted.select("doc_id", "text", "shared").mapInArrow(
        measure, "doc_id long, n_shingles long, same long, marks array<long>, shingles array<long>")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(h, id, n, alone, marks, at): the prefix shingles that several sets hold, with their place in rare-first order.

    `alone` counts the set's shingles that no other set holds; they take the first places.
    """
    each = sets.select("id", F.explode("shingles").alias("h"))
    often = each.groupBy("h").agg(F.count("*").alias("held")).where("held > 1")
    ordered = (each.join(often, "h").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("held", "h"))).alias("s"))
               .join(sets.select("id", "n", "marks"), "id"))
    # Shingles that no other set holds need no entry.
    length = F.expr(f"cast(n - ceil(n * {percent} / 100) + 1 - (n - size(s)) as int)")
    return (ordered.where(length > 0).select("id", "n", "marks", F.posexplode(F.slice("s", 1, length)).alias("i", "e"),
                                             (F.col("n") - F.size("s")).alias("alone"))
            .select("e.h", "id", "n", "alone", "marks", (F.col("i") + F.col("alone")).alias("at")))


def _may_link(percent: int, common: str, a_at: str, b_at: str) -> Column:
    """Length and positional filter of pairs of sets with sizes a_n and b_n.

    `common` bounds the shared shingles up to and with the places a_at and b_at; after them the shorter rest bounds them.
    """
    return F.expr(f"100 * least(a_n, b_n) >= {percent} * greatest(a_n, b_n) and {percent} * (a_n + b_n) <= "
                  f"{100 + percent} * ({common} + least(a_n - {a_at} - 1, b_n - {b_at} - 1))")


def _near(percent: int) -> Column:
    """Suffix filter: every bit in which the marks of two sets differ is a shingle that only one of them holds."""
    apart = " + ".join(f"bit_count(a_marks.m{i} ^ b_marks.m{i})" for i in range(MARK_WORDS))
    return F.expr(f"{100 + percent} * ({apart}) <= {100 - percent} * (a_n + b_n)")


def _size_class(n: str) -> str:
    """Classes of set sizes: one for each size up to 16, then of about 6 % each."""
    return f"cast(floor(16 * ln({n})) as int)"


def _list_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of entries in the same lists whose sizes allow a link, the larger set first.

    A set shares at most the shingles that it does not hold alone, which bounds the size of
    a partner. Entries meet only partners of such a size, so a long list of similar short
    texts that each hold words of their own makes no pairs.
    """
    most = f"floor({100 + percent} * (n - alone) / {percent}) - n"
    larger = entries.withColumns({"low": F.expr(f"ceil({percent} * n / 100)"), "high": F.expr(f"least(n, {most})")}).where("low <= high").withColumn(
        "size_class", F.explode(F.expr(f"sequence({_size_class('low')}, {_size_class('high')})"))).drop("low", "high")
    smaller = entries.where(f"{most} >= n").withColumn("size_class", F.expr(_size_class("n")))
    return larger.alias("a").join(smaller.alias("b"), ["h", "size_class"]).where("a.n > b.n or a.n = b.n and a.id > b.id")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that link."""
    left = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    reach = F.lit(percent) * (F.col("n_a") + F.col("n_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(reach <= (100 + percent) * F.size(F.array_intersect("s_a", "s_b"))).select("a", "b"))


def jaccard_groups(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id): the group of every document under links of similarity >= percent/100.

    `documents` has doc_id (long) and text; other columns are ignored. A document
    without words has no shingles and is alone; one with fewer than `size` words
    has its word sequence as its only shingle. A null doc_id keeps its row, with a
    null group, and links to nothing. Repeated rows give repeated results.
    """
    table = stored(shingle_table(documents.select("doc_id", "text"), percent, size), "shingles")
    able = table.where("shingles is not null and doc_id is not null")
    # Stored, so that a join with a large group of copies can be split.
    copies = stored(able.groupBy("same", "n_shingles").agg(F.min("doc_id").alias("id")), "copies")
    links = able.join(copies, ["same", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    marks = F.struct(*[F.col("marks")[i].alias(f"m{i}") for i in range(MARK_WORDS)])
    sets = stored(able.dropDuplicates(["doc_id"])
                  .join(copies.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                  .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "shingles",
                          marks.alias("marks")), "sets")
    placed = entries = stored(_prefixes(sets, percent).withColumn("component", F.col("id")), "prefixes")

    # Sets whose texts are almost all shared link to most of their list, so one of them leads it.
    central = F.struct(F.col("alone") / F.col("n"), F.xxhash64("id"))
    # Shingles that only one set holds are never common, so the shared ones among the first places bound a pair.
    most_so_far = "least(a_at - a_alone, b_at - b_alone) + 1"
    found = None
    for turn in range(LEADER_ROUNDS + 1):
        open_lists = placed.groupBy("h").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min_by(F.struct("id", "n", "alone", "at", "marks", "component"), central).alias("lead")
        ).where("low != high")
        if turn < LEADER_ROUNDS:
            both = placed.alias("a").join(open_lists.select("h", "lead.*").alias("b"), "h")
        else:
            rest = placed.join(open_lists.select("h"), "h", "left_semi")
            both = _list_pairs(rest, percent)
        crossing = both.where("a.component != b.component").select(
            *[F.col(f"{side}.{c}").alias(name) for side in "ab"
              for c, name in (("id", side), ("n", f"{side}_n"), ("alone", f"{side}_alone"), ("at", f"{side}_at"),
                                 ("marks", f"{side}_marks"))]
        ).where(_may_link(percent, most_so_far, "a_at", "b_at") & _near(percent))
        if turn < LEADER_ROUNDS:
            pairs = crossing.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        else:  # every shared prefix shingle of a pair is here, so their number is exact
            pairs = (crossing.groupBy("a", "b", "a_n", "b_n")
                     .agg(F.count("*").alias("common"), F.max("a_at").alias("a_at"), F.max("b_at").alias("b_at"))
                     .where(_may_link(percent, "common", "a_at", "b_at")).select("a", "b"))
        new = stored(_verified(pairs, sets, percent), "links")
        found = new if found is None else found.union(new)
        if turn < LEADER_ROUNDS:
            placed = (entries.drop("component").join(components(found), "id", "left")
                      .withColumn("component", F.coalesce("component", "id")))
    whole = components(links.union(found)).withColumnRenamed("id", "doc_id")
    return (table.join(whole, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


ship_by_value(__name__)
