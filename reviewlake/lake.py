"""Where the lake's layers live, and the shared scratch area of a cluster.

A `Lake` is a root folder with one sub-folder per layer. Jobs write only below a
lake root. Intermediate results that cut a long lineage are written below the
folder the cluster names in `spark.checkpoint.dir`, which every executor can
reach; a machine-local temporary folder would be lost with its executor.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_scratch(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster a job fails early if none is configured. A local-mode session
    (one machine) without one gets a new temporary folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlake-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below the shared scratch area (not created until written)."""
    return f"{shared_scratch(spark)}/reviewlake/{name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Lake:
    """Paths of every layer of one lake.

    `gold_base` and `topic_base` name read-only tables that earlier runs left,
    read together with what this lake's jobs append.
    """

    root: str
    gold_base: str | None = None
    topic_base: str | None = None

    def _at(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def silver_history(self) -> str:
        return self._at("silver", "history")

    @property
    def silver_increment(self) -> str:
        return self._at("silver", "increment")

    @property
    def gold(self) -> str:
        return self._at("gold")

    @property
    def catalog(self) -> str:
        return self._at("catalog")

    @property
    def topic(self) -> str:
        return self._at("topic")

    @property
    def feed_pages(self) -> str:
        return self._at("bronze", "feed_pages")

    @property
    def landing(self) -> str:
        return self._at("bronze", "landing")

    @property
    def inbox(self) -> str:
        return self._at("bronze", "inbox")

    @property
    def archive(self) -> str:
        return self._at("bronze", "archive")

    def quarantine(self, name: str) -> str:
        return self._at("quarantine", name)

    def staging(self, name: str) -> str:
        return self._at("staging", f"{name}-{uuid.uuid4().hex[:12]}")

    def checkpoint(self, name: str) -> str:
        return self._at("_checkpoints", name)

    def report(self, name: str) -> str:
        return self._at("reports", name)

    @staticmethod
    def fresh(spark: SparkSession, name: str = "lake", gold_base: str | None = None,
              topic_base: str | None = None) -> "Lake":
        """A new, empty lake below the shared scratch area."""
        return Lake(fresh_folder(spark, name), gold_base=gold_base, topic_base=topic_base)
