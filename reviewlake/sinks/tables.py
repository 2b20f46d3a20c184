"""Table writers.

Partitioned writes ask for a rebalance on the partition key first, so each game
lands in few files instead of one file per task and game. A catalog version is
a new folder that becomes visible when its commit marker exists, so a reader
never sees half a version and a failed write leaves the previous one in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.schemas import CATALOG_COLUMNS, CATALOG_DDL

COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder exists at `path` (any Hadoop file system)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """True if `path` is a single file."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below a folder (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def has_children(spark: SparkSession, path: str) -> bool:
    """True if a folder exists and is not empty; looks at one entry, however many there are."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.listStatusIterator(p).hasNext())


def overwrite_partitioned(df: DataFrame, path: str, key: str) -> None:
    """Replaces the whole table at `path`, partitioned by `key`."""
    df.hint("rebalance", key).write.partitionBy(key).mode("overwrite").parquet(path)


def append_partitioned(df: DataFrame, path: str, key: str) -> None:
    """Adds rows to the table at `path`, partitioned by `key`; uniqueness is the caller's job."""
    df.hint("rebalance", key).write.partitionBy(key).mode("append").parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Writes an unpartitioned Parquet snapshot; fails if the path exists."""
    df.write.mode("errorifexists").parquet(path)


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet table at `path` with a declared schema, or an empty table if there is none yet."""
    if path_exists(spark, path):
        return spark.read.schema(ddl).parquet(path)
    return spark.createDataFrame([], ddl)


class CatalogStore:
    """Versioned catalog snapshots below one folder: version=00001, version=00002, ...

    Spark cannot safely overwrite a table it is reading, so each change writes a
    new version; the newest committed version is the catalog.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[int]:
        done = []
        for name in list_children(self.spark, self.root):
            if name.startswith("version=") and path_exists(self.spark, f"{self.root}/{name}/{COMMIT_MARKER}"):
                done.append(int(name.split("=", 1)[1]))
        return sorted(done)

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version:05d}"

    def current(self) -> DataFrame:
        """The newest committed catalog, or an empty one."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], CATALOG_DDL)
        return self.spark.read.schema(CATALOG_DDL).parquet(self._path(versions[-1]))

    def commit(self, catalog: DataFrame) -> int:
        """Writes `catalog` (one row per game) as the next version and returns its number."""
        versions = self.versions()
        version = (versions[-1] if versions else 0) + 1
        catalog.select(*CATALOG_COLUMNS).write.mode("overwrite").parquet(self._path(version))
        return version


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Drops, recreates and fills a relational table through JDBC, one connection per task."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def publish_to_kafka(messages: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Sends keyed messages (`key`, `value` binary) to a Kafka topic (needs the Kafka connector)."""
    writer = messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
    for name, value in options.items():
        writer = writer.option(name, value)
    writer.option("topic", topic).save()
