"""How far the sources of each language differ in their words.

The shares of a language's terms are compared between every two of its sources. Most
sources lack most terms, so only terms that a source has are visited: each source
follows its terms through an index from terms to sources, and adds to one running
figure for each other source. What terms absent from one or both sources contribute
depends on a few numbers of each source and is added in bulk.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.stored import stored
from reviewlake.llm.workers import slices
from reviewlake.shipping import ship_by_value

# Documents of a language that must hold a term.
LEAST_DOCUMENTS = 30
# Shares are whole numbers of this; each term counts SMOOTHING times more than it occurs.
UNIT, SMOOTHING = 1_000_000_000, 5
# Terms reported for a source.
TOP_TERMS = 50
# Different terms that a task counts before it sends them on.
COUNTED_TERMS = 300_000
# Counts that one task compares, about.
BUCKET_COUNTS = 500_000
# ASCII letters in lower case; other ASCII becomes a space.
_TERM_BYTES = bytes(b | 32 if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))
_GROUP = ["lang", "source"]


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): occurrences of each term in each group, and the documents that hold it.

    A group without terms has one row with a null term.
    """
    names = [*_GROUP, "term", "n", "n_docs"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]

    def packed(counted: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counted.items():
            terms = [None, *n]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                ([lang] * len(terms), [source] * len(terms), terms, [0, *n.values()], [0, *map(docs.__getitem__, n)]), kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for some in slices(batch):
                for lang, source, text in zip(*(some.column(c).to_pylist() for c in (*_GROUP, "text"))):
                    n, docs = counted.setdefault((lang, source), (Counter(), Counter()))
                    terms = text.encode().translate(_TERM_BYTES).split()
                    n.update(terms)
                    docs.update(set(terms))
                if sum(len(n) for n, _ in counted.values()) > COUNTED_TERMS:
                    yield from packed(counted)
                    counted = {}
        yield from packed(counted)

    filled = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in (*_GROUP, "text")])
    return filled.mapInArrow(run, "lang string, source string, term string, n long, n_docs long").groupBy(*_GROUP, "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(count: str, total: str, kept: str) -> F.Column:
    """A term's share of a group in UNIT, at least 1, in exact whole numbers."""
    return F.expr(f"1 + ({UNIT}BD * ({count} + {SMOOTHING})) div ({total} + {SMOOTHING} * {kept})")


def _bulk(shares: np.ndarray, own_base: int, bases: np.ndarray) -> np.ndarray:
    """For each peer's base: by how much the sum of |share - base| over `shares` exceeds that of |own_base - base|."""
    ordered = np.sort(shares)
    until = np.concatenate([[0], np.cumsum(ordered)])
    below = np.searchsorted(ordered, bases)
    above = len(ordered) - below
    return (until[-1] - until[below]) - above * bases + below * bases - until[below] - len(ordered) * np.abs(own_base - bases)


def compared(counts: pa.Table, groups: pa.Table) -> pa.Table:
    """(lang, source, peer, value): the summed differences of shares over the terms in `counts`, for every two of `groups`.

    `counts` (source, term, share) holds one language's terms that occur, `groups`
    (lang, source, base) its sources and the share of a term that they lack.
    """
    sources = groups["source"].combine_chunks()
    bases = groups["base"].to_numpy()
    group = pc.index_in(counts["source"], sources).to_numpy()
    term = counts["term"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    by_term = np.lexsort((group, term))
    peers, peer_shares = group[by_term], counts["share"].to_numpy()[by_term]
    begins = np.searchsorted(term[by_term], np.arange(term.max(initial=-1) + 2))
    n_terms = len(begins) - 1
    by_group = np.argsort(peers, kind="stable")
    rows = np.searchsorted(peers[by_group], np.arange(len(bases) + 1))
    terms = np.repeat(np.arange(n_terms), np.diff(begins))
    # What terms add that only one of two groups has.
    alone = np.array([_bulk(peer_shares[by_group[a:b]], base, bases) for base, a, b in zip(bases, rows[:-1], rows[1:])]).reshape(len(bases), -1)
    out = []
    for g, (base, a, b) in enumerate(zip(bases, rows[:-1], rows[1:])):
        sums = n_terms * np.abs(base - bases) + alone[g] + alone[:, g]
        own = by_group[a:b]
        for at in range(0, len(own), 10_000):  # bounds the postings held at a time
            some = own[at:at + 10_000]
            first, size = begins[terms[some]], np.diff(begins)[terms[some]]
            postings = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            mine, peer, theirs = np.repeat(peer_shares[some], size), peers[postings], peer_shares[postings]
            both = np.abs(mine - theirs) - np.abs(mine - bases[peer]) - np.abs(base - theirs) + np.abs(base - bases[peer])
            np.add.at(sums, peer, both)
        others = np.flatnonzero(np.arange(len(bases)) != g)
        out.append(pa.table({"lang": groups["lang"].take(others), "source": sources.take(np.full(len(others), g)),
                             "peer": sources.take(others), "value": sums[others]}))
    return pa.concat_tables(out)


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others, and by which terms.

    Terms are runs of ASCII letters (lower-cased) and non-ASCII characters; a language
    keeps those that `least_documents` of its documents hold. Returns lang, source,
    part, item, value and rank (by value, then item). Part "pair": item is another
    source of the language, value the sum of the differences of all terms' shares.
    Part "term": item is a term that the source uses more than its language does, value
    by how much; the `top` first ones. Shares are smoothed and counted in billionths.

    A null text, lang or source counts as empty. Sources without terms are compared
    too; a language with one source has no pairs. Every row is a document, also a
    repeated one. Other columns, also a null or repeated doc_id, are ignored.
    """
    spark = documents.sparkSession
    counts = stored(term_counts(documents), "terms")
    by_lang = stored(counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
                     .where(F.col("n_docs") >= least_documents).select("lang", "term", "lang_n"), "vocabulary")
    langs = by_lang.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    held = stored(counts.join(by_lang, ["lang", "term"]), "held")
    groups = (counts.where("term is null").select(*_GROUP).join(held.groupBy(*_GROUP).agg(F.sum("n").alias("total")), _GROUP, "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "kept", "lang_total"]))
    groups = stored(groups.withColumn("base", F.when(F.col("kept") > 0, share("0", "total", "kept")).otherwise(0)), "groups")
    shares = held.join(groups, _GROUP).select(*_GROUP, "term", share("n", "total", "kept").alias("share"),
                                              share("lang_n", "lang_total", "kept").alias("lang_share"))
    buckets = held.count() // BUCKET_COUNTS + 1
    dealt = shares.select(F.col("lang").alias("of_lang"), F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("of_bucket"), "source", "term", "share")
    each = groups.select("lang", "source", "base", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("bucket"))
    pairs = dealt.groupBy("of_lang", "of_bucket").cogroup(each.groupBy("lang", "bucket")).applyInArrow(
        compared, "lang string, source string, peer string, value long").groupBy(*_GROUP, F.col("peer").alias("item")).agg(F.sum("value").alias("value"))
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    terms = (shares.where("share > lang_share").select(*_GROUP, F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    columns = [*_GROUP, "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).select(columns)
            .union(terms.withColumn("part", F.lit("term")).select(columns)))


ship_by_value(__name__)
