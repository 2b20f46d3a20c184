"""Connected components of a link table, by stars that shrink towards each component's smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.stored import stored


def _is_star(pairs: DataFrame) -> bool:
    """True if every id links to one id only, which links to none itself."""
    ends = pairs.select("a", F.lit(0).alias("root")).union(pairs.select("b", F.lit(1)).distinct())
    return ends.groupBy("a").count().where("count > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(id, component): for every id in `links` (columns a, b), the smallest id it reaches.

    Each round links every id's larger neighbours, then its smaller ones, to the
    smallest id next to it, until each component is a star around its smallest id.
    """
    pairs = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while not _is_star(pairs):
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.union(least.where("m < a").select("a", F.col("m").alias("b"))).distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = stored(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    roots = pairs.select(F.col("b").alias("id")).distinct()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", "id"))
