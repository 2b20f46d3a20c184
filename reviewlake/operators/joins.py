"""Joins against game-level tables.

Game tables (tracked games, names, marks) have one row per game, so they stay
small next to the review tables. A game table is written once to the shared
checkpoint folder. The planner reads its size in bytes there, and broadcasts it
only below `spark.sql.autoBroadcastJoinThreshold`; beyond that the join is a
shuffle join, which adaptive query execution can split when a hot game skews it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlake.lake import fresh_folder


def measured(small: DataFrame) -> DataFrame:
    """`small`, written once, so that the planner knows its size."""
    folder = fresh_folder(small.sparkSession, "game-table")
    small.write.parquet(folder)
    return small.sparkSession.read.schema(small.schema).parquet(folder)


def keep_matching(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of `df` whose key occurs in `keys` (a left semi join)."""
    return df.join(measured(keys.select(*on).distinct()), on, "left_semi")


def drop_matching(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of `df` whose key does not occur in `keys` (a left anti join).

    Both sides may be review tables, so the planner chooses the strategy from sizes.
    """
    return df.join(keys.select(*on).distinct(), on, "left_anti")


def attach(df: DataFrame, table: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Adds the columns of a game table, one row per key, to each row of `df`."""
    return df.join(measured(table), on, how)
