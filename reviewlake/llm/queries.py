"""The corpus operators applied to the tables of one folder.

Each function takes (spark, tables_dir) and returns a DataFrame over whole tables.
Tokenizer files lie in the folder that TOKENIZER_DIR names, unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewlake.llm import (byte_pairs, chat_views, fingerprints, jaccard_join, license_scan, quality_model,
                            repeated_passages, source_audit, source_mix, token_alignment, token_counts, token_files, top_scores)

# Weights that sources take in turn.
SOURCE_WEIGHTS = [3, 1, 2]


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer, by default the byte-level one."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document."""
    return byte_pairs.encoding_digests(table(spark, tables_dir, "documents"), tokenizer_file())


def weighted_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    return source_mix.mix_sources(source_mix.document_weights(documents, labels), SOURCE_WEIGHTS)


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.jaccard_groups(table(spark, tables_dir, "documents"))


def documents_with_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in each document."""
    return license_scan.license_notices(table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = top_scores.whole_steps(table(spark, tables_dir, "embeddings"))
    return top_scores.top_scores(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned from labelled ones."""
    return quality_model.scored_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversation as a training text for each of its speakers."""
    return chat_views.rotated_chats(table(spark, tables_dir, "conversations"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to token files and reads them back."""
    return token_files.token_file_digests(table(spark, tables_dir, "documents"), tokenizer_file())


def passage_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when passages of earlier documents are removed."""
    return repeated_passages.removal_digests(table(spark, tables_dir, "documents"))


def fingerprints_after_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each document's fingerprint follows an edit."""
    return fingerprints.edit_likeness(table(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer cover each document, and how usual their pairings are."""
    return token_alignment.alignment_measures(table(spark, tables_dir, "documents"), tokenizer_file(),
                                              tokenizer_file(name="piece_bpe_32k.model"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of each document in bytes and in tokens of the word tokenizer."""
    return token_counts.token_counts(table(spark, tables_dir, "documents"), tokenizer_file(name="word_bpe_49k.json"))


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_audit.source_divergence(table(spark, tables_dir, "documents"))
