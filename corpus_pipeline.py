"""From raw documents to token ids: good ones, one of each group of near copies, without repeated passages, mixed.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. It is written as
Parquet and read again as the next stage's docs. All but the last return the columns
of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.byte_pairs import encode_documents
from reviewlake.llm.jaccard_join import jaccard_groups
from reviewlake.llm.quality_model import good_documents
from reviewlake.llm.queries import SOURCE_WEIGHTS, table, tokenizer_file
from reviewlake.llm.repeated_passages import without_repeats
from reviewlake.llm.source_mix import document_weights, mix_sources, mixed_documents
from reviewlake.llm.stored import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return good_documents(docs, labels)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    others = jaccard_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return without_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's budget takes them."""
    sizes = document_weights(docs, table(spark, tables_dir, "labels"))
    return mixed_documents(docs, mix_sources(sizes, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, ids): token ids of every document."""
    return encode_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", remove_repeats),
    ("source mix", mix),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of `tables_dir`."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return docs
