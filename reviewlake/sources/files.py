"""File sources: the historical CSV dump, JSON review files, Parquet layers and file listings."""

from __future__ import annotations

import csv
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.functions.messages import BYTE_ORDER_MARK
from reviewlake.schemas import HISTORY_DDL

# Header names of the dump, in file order, with their types; the row index comes first and the
# author counters carry a dot in their names.
DUMP_COLUMNS = (
    ("_c0", "bigint"), ("app_id", "bigint"), ("app_name", "string"), ("review_id", "bigint"),
    ("language", "string"), ("review", "string"), ("timestamp_created", "bigint"),
    ("timestamp_updated", "bigint"), ("recommended", "string"), ("votes_helpful", "bigint"),
    ("votes_funny", "bigint"), ("weighted_vote_score", "double"), ("comment_count", "bigint"),
    ("steam_purchase", "string"), ("received_for_free", "string"), ("written_during_early_access", "string"),
    ("author.steamid", "string"), ("author.num_games_owned", "bigint"), ("author.num_reviews", "bigint"),
    ("author.playtime_forever", "double"), ("author.playtime_last_two_weeks", "double"),
    ("author.playtime_at_review", "double"), ("author.last_played", "double"),
)
# The column that some dumps lack.
DUMP_TEXT = "review"


def first_lines(spark: SparkSession, paths: list[str]) -> list[str]:
    """The first line of each text file, without its byte-order mark; only these lines reach the driver."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def first_line(name: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(name)
        stream = path.getFileSystem(conf).open(path)
        try:
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()
        return (line or "").removeprefix(BYTE_ORDER_MARK)

    with ThreadPoolExecutor(16) as pool:
        return list(pool.map(first_line, paths))


def dump_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The dump files below `path` by the columns their header names, in file order.

    A dump has the columns of DUMP_COLUMNS, with or without the review text. A file
    with any other header is rejected before a row is read.
    """
    every = tuple(name for name, _ in DUMP_COLUMNS)
    known = (every, tuple(name for name in every if name != DUMP_TEXT))
    files = sorted(row.path for row in list_files(spark, path).where("length > 0").select("path").collect())
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, line in zip(files, first_lines(spark, files)):
        header = tuple(next(csv.reader([line]), ()))
        if header not in known:
            raise ValueError(f"the header of {file} is not that of a review dump: {line[:200]!r}")
        layouts.setdefault(header, []).append(file)
    return layouts


def scan_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """The dump as typed rows with the names of the history table (`line_no`, `author_*`).

    Each file's header decides its columns; `review` is null in files without it. A
    field in quotes may span lines, hold any line break and doubled quotes. An empty
    field is null, an empty one in quotes is empty text. Values that do not parse
    become null. Records end with a line feed, or with a carriage return before it.
    """
    kinds = dict(DUMP_COLUMNS)
    last = DUMP_COLUMNS[-1][0]
    # Spark reads both kinds of empty fields as null, unless the quoted kind gets a value of its own.
    empty = f"empty-{uuid.uuid4().hex}"

    def field(name: str) -> Column:
        value = F.col(f"`{name}`")
        if name == last:  # read as text, since a carriage return may end the record
            value = F.rtrim(value, F.lit("\r")).try_cast(kinds[name])
        elif kinds[name] == "string":
            value = F.when(value == empty, "").otherwise(value)
        return value.alias("line_no" if name == "_c0" else name.replace(".", "_"))

    dump = None
    for header, files in dump_layouts(spark, path).items():
        raw = (spark.read.schema(", ".join(f"`{name}` {'string' if name == last else kinds[name]}" for name in header))
               .options(header=True, multiLine=True, escape='"', lineSep="\n", emptyValue=empty).csv(files))
        part = raw.select(*map(field, header))
        dump = part if dump is None else dump.unionByName(part, allowMissingColumns=True)
    declared = StructType.fromDDL(HISTORY_DDL).names
    return spark.createDataFrame([], HISTORY_DDL) if dump is None else dump.select(
        *[F.col(name) if name in dump.columns else F.lit(None).cast("string").alias(name) for name in declared])


def scan_json_text(spark: SparkSession, path: str) -> DataFrame:
    """JSON review files as text lines (`value` string): one JSON document per line."""
    return spark.read.text(path).select(F.col("value"))


def scan_partitions(spark: SparkSession, root: str, ddl: str, key: str | None = None,
                    keys: DataFrame | None = None) -> DataFrame:
    """A partitioned Parquet table read at its root with a declared schema.

    The key column is declared as text, so numeric folder names stay text. With
    `keys`, a semi join on the key prunes partitions at run time.
    """
    df = spark.read.schema(ddl).parquet(root)
    if keys is not None and key is not None:
        df = df.join(keys.select(key).distinct(), key, "left_semi")
    return df


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every file below `root` (recursively) as (path, modificationTime, length), without reading contents."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).load(root).select("path", "modificationTime", "length"))
