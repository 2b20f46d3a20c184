"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from reviewlake.lake import fresh_folder

# Folder of each table that `stored` returned.
_folders: dict[int, str] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once below the shared checkpoint folder and read back.

    This cuts its lineage, survives lost executors, and computes `df` a single time.
    Spark deletes the files of a finished shuffle only when the submitting program
    has collected its plan as garbage, so that is asked for here; otherwise the
    shuffles of all steps would fill the executors' disks together.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    for _ in range(2):  # the first pass frees what still points to the plan
        gc.collect()
        df.sparkSession.sparkContext._jvm.System.gc()
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    _folders[id(table)] = folder
    return table


def discard(table: DataFrame) -> None:
    """Deletes a table that `stored` wrote and that no later step reads."""
    folder = _folders.pop(id(table))
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
