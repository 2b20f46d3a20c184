"""Mixing sources to target weights.

Each source gets a word budget. Complete passes over a source come first; what is
left of its budget goes to documents drawn without replacement, in the order of
exponential keys divided by document weight, so better documents are likelier.
The document at the budget's edge gives only its first words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source that one task orders by key at a time, about.
CELL_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """(source, source_size, target): word budgets by weight, none above `most` times its source's size.

    `sizes` has one row for each source. Sources take the weights in order of their
    name, null last, over and over. All budgets sum to `share` of all words; what a
    full source can't take goes to the others by weight.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((order - 1) % len(weights) + 1).cast("int"))
    fair = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", most * F.col("source_size"))
    # Full sources come first by cap per weight; the level that the rest share is the highest one met on the way.
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = ((share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (fair.withColumn("level", level).withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(every)))
            .select("source", "source_size", "target"))


def mix_sources(sizes: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of `sizes` (doc_id, source, size, weight).

    `taken` counts the words that the mix takes, repeats included. A null or
    missing document weight counts as 1; a weight of 0 or less is drawn last. Rows
    without words take nothing. The same rows always give the same mix.
    """
    rows = stored(sizes.select("doc_id", "source", "size", F.coalesce("weight", F.lit(1.0)).alias("weight")), "sizes")
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most),
                     "targets")
    cells = 1 + rows.count() // CELL_ROWS
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    key = F.when(F.col("weight") > 0, -F.log(uniform) / F.col("weight")).otherwise(float("inf"))
    # 1 - e^-key ascends with the key and spreads keys of weight 1 evenly over the cells.
    drawn = rows.withColumn("key", key).withColumn("cell", F.floor((1 - F.exp(-F.col("key"))) * cells))
    by_cell = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    above = (drawn.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
             .withColumn("above", F.coalesce(F.sum("cell_size").over(by_cell), F.lit(0))))
    plan = above.alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source")).select("c.*", "source_size", "target")
    within = Window.partitionBy("d.source", "d.cell").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (drawn.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d.cell = p.cell"))
              .withColumn("before", F.col("above") + F.coalesce(F.sum("size").over(within), F.lit(0))))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.round(F.col("target") - passes * F.col("source_size")).cast("long") - F.col("before")
    return placed.select("doc_id", "size", "source_size", "target",
                         (passes * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).cast("long").alias("taken"))


def document_weights(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, source, size, weight): documents marked good weigh 2, marked bad a half, others 1."""
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)
    return sized.join(marks, "doc_id", "left").select("doc_id", "source", "size", weight.alias("weight"))


def mixed_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of `documents` as often as `mix` takes them; a part of a document is its first words.

    A document of which nothing is taken is left out. `n_chars` follows the text.
    """
    taken = mix.where("taken > 0").groupBy("doc_id").agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    both = documents.alias("d").join(taken.alias("m"), F.expr("d.doc_id <=> m.doc_id"))
    copies = both.select("d.*", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))).alias("copy"),
                         (F.col("taken") - (F.col("copy") - 1) * F.col("size")).alias("words"), "size")
    first = F.expr(r"array_join(slice(regexp_extract_all(text, r'[\x20\x09-\x0D]*[^\x20\x09-\x0D]+', 0), 1, cast(words as int)), '')")
    text = F.when(F.col("words") >= F.col("size"), F.col("text")).otherwise(first)
    return copies.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)
