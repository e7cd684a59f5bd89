"""Predefined queries over a corpus directory, each running one operator on a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from bookgauge.llm import secret_scan
from bookgauge.llm.compression import score_quality, train_classifier
from bookgauge.llm.divergence import fit_references, evaluate_quality
from bookgauge.llm.language_id import identify_languages, fit_language_profiles
from bookgauge.llm.language_model import score_texts, train_language_model
from bookgauge.llm.multi_index import nearest_neighbours
from bookgauge.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from bookgauge.llm.packing import pack_documents
from bookgauge.llm.site_templates import extract_main_text, learn_templates
from bookgauge.llm.tables import held_out, read_table, resolve_tokenizer_path
from bookgauge.llm.word_bpe import build_lexicon, encode_and_decode


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in 1024-token windows with the corpus's source mix."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path("byte_bpe_50k.json"),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def multi_index_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"), k=10)


def log_bilinear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(10, 0)
    model = train_language_model(docs.where(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def cross_parsing_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labels of two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(3, 1)
    profiles = fit_language_profiles(docs.where(~is_held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), profiles)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def template_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, learn_templates(pages))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets; return counts and a hash of pattern matches, and all spans.

    A pattern's span covers the full match, so an assignment's span starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanner = secret_scan.train_scanner(secret_scan.label_findings(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = finding["start"] - finding["lead"]
        kind_order = array_position(lit(list(secret_scan.FINDING_KINDS)), kind)
        return struct(
            start, kind_order, concat_ws(":", kind, start, finding["end"]).alias("span")
        )

    def format_spans(findings: Column) -> Column:
        return array_join(
            sort_array(transform(findings, to_sortable_span))["span"], ","
        )

    return secret_scan.find_secrets(docs, scanner).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = held_out(3, 1)
    classifier = train_classifier(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_quality(docs, classifier)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "margin"
    )


def chosen_path_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, SimilarityConfig(width=3, threshold=0.85))


def transducer_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = build_lexicon(docs, resolve_tokenizer_path("word_bpe_49k.json"))
    return encode_and_decode(docs, lexicon).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it resembles a language in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs, fit_references(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )
