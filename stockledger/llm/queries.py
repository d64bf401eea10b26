"""One function per job over the tables of a folder: ``(spark, tables_dir)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm import (
    language_model, length_buckets, mixing, near_duplicates, phrases, quality, repeated_spans, sequence_shards, token_alignment, toxicity,
    trie_bpe)
from stockledger.session import new_table_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int) -> Column:
    """Whether a document is in the held-out fold: crc32 of its id, as text, is 1 modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels, ~in_fold(3))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold(3).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mixing.mix_sources(_documents(spark, tables_dir))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and how many others it is linked to."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality.quality_verdicts(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "failed_rules")


def repeated_span_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated strings of 200 bytes are gone."""
    left = repeated_spans.remove_repeated(_documents(spark, tables_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document under the recurrent language model and under word counts."""
    return language_model.score_documents(_documents(spark, tables_dir), in_fold(5))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences in training order, packed in shards."""
    return sequence_shards.sequence_shards(_documents(spark, tables_dir), _vocabulary("byte_bpe_50k.tiktoken"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to."""
    return trie_bpe.encoding_digests(_documents(spark, tables_dir), _vocabulary("word_bpe_49k.json"))


def bucketed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of power-of-two length, one row per piece of a document."""
    return length_buckets.piece_digests(length_buckets.write_length_buckets(
        _documents(spark, tables_dir), _vocabulary("byte_bpe_50k.json"), new_table_path(spark, "length_buckets")))


def tokenizer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document, and how usual its token pairs are."""
    return token_alignment.link_report(
        _documents(spark, tables_dir), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(_documents(spark, tables_dir))
