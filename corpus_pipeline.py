"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory, and fits any
models it needs on those input documents. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from bookgauge.llm.divergence import fit_references, filter_by_quality
from bookgauge.llm.language_id import filter_by_language_score, fit_language_profiles
from bookgauge.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from bookgauge.llm.packing import pack_documents
from bookgauge.llm.secret_scan import label_findings, redact_secrets, train_scanner
from bookgauge.llm.tables import read_table, resolve_tokenizer_path
from bookgauge.sources.scratch import temporary_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or unlike every language in the corpus."""
    return filter_by_quality(docs, fit_references(docs))


def apply_language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or where no single language makes up half of the text."""
    return filter_by_language_score(docs, fit_language_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`."""
    redacted_df = redact_secrets(docs, train_scanner(label_findings(docs)))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the chunks with their token IDs.

    Use `packing.build_sequences` to concatenate the chunks.
    """
    chunks_df = pack_documents(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = "doc_tokens", "sequence_id", "offset"
    return chunks_df.select(
        "doc_id", "start", "length", checksum, *position_cols, "source", "ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", apply_language_id),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_tables(spark) as materialize_output:
            docs = materialize_output(stage(spark, docs, sf_dir))
    return docs
