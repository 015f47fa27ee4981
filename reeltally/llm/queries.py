"""Queries that run each corpus operator on a dataset directory, given ``(spark, data_dir)``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from reeltally.llm.decontamination import flag_contamination
from reeltally.llm.jaccard import find_duplicate_clusters
from reeltally.llm.languages import identify_languages, train_language_filter
from reeltally.llm.quality import QualityModel, score_quality, train_quality_model
from reeltally.llm.repetition import apply_repetition_rules
from reeltally.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from reeltally.llm.sentence_pieces import encode_pieces
from reeltally.llm.tables import assign_fold, read_corpus_table
from reeltally.llm.token_counts import count_tokens
from reeltally.llm.token_shards import read_token_shards, write_token_shards
from reeltally.llm.warc import read_warc, write_warc
from reeltally.sources.scratch import create_scratch_folder

CONTEXT_TOKENS = 512


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read the records back without their payloads."""
    output_dir = create_scratch_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).drop("payload")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents. One of five folds is ``held_out`` from training."""
    scores = score_quality(
        _read_documents(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_documents(spark, data_dir), benchmark)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(_read_documents(spark, data_dir))
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the rules."""
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    results = apply_repetition_rules(_read_documents(spark, data_dir))
    return results.select(
        "doc_id", *base_cols, "kept", "n_covered_words", "longest_repeat"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all documents into connected components of near-duplicate pairs."""
    return find_duplicate_clusters(_read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of three folds is ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    is_holdout = assign_fold(3) == 1
    predictions = identify_languages(
        docs, train_language_filter(docs.where(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def stored_token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, read them back and checksum each document's ids."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_shards(_read_documents(spark, data_dir), output_dir)
    stored = read_token_shards(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``.

    Base rule spans cover the full match, so an assignment starts at its key name. Base rule
    findings are also counted, and hashed to make scans easy to compare.
    """
    kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, spans_context=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(_read_documents(spark, data_dir), rules).select(
        "doc_id",
        *(
            size(_filter_secrets_by_kind([kind])).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_secret_spans(_filter_secrets_by_kind(kinds)), 256).alias(
            "base_sha256"
        ),
        _format_secret_spans(col("secrets")).alias("spans"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return encode_pieces(_read_documents(spark, data_dir))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on a dataset's labels, excluding the holdout fold."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_quality_holdout())
    return train_quality_model(_read_documents(spark, data_dir), labels)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_quality_holdout() -> Column:
    return assign_fold(5) == 0


def _filter_secrets_by_kind(kinds: list[str]) -> Column:
    return F.filter("secrets", lambda secret: secret["kind"].isin(kinds))


def _format_secret_spans(secrets: Column) -> Column:
    spans = transform(
        secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(spans, ",")
