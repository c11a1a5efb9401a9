"""The text operators applied to whole tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm import codebooks, decontaminate, language, likelihood, lines, multiset, packing, pages, setjoin, simhash, subword, suffixes
from routewise.llm.shared import read_documents


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document falls into a held-out fold, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))


def deduplicated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the byte strings of earlier ones, as a digest."""
    kept = suffixes.drop_repeated_strings(read_documents(spark, base_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    documents = read_documents(spark, base_dir)
    held_out = F.coalesce(in_fold(7, 2), F.lit(False))
    model = likelihood.fit_words(documents.where(~held_out), subword.load_vocabulary(os.environ["TOKENIZER_DIR"]))
    return likelihood.score_documents(documents, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of subword tokens of every document."""
    return subword.count_tokens(read_documents(spark, base_dir), subword.load_vocabulary(os.environ["TOKENIZER_DIR"]))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 2048."""
    return packing.pack_documents(read_documents(spark, base_dir), os.environ["TOKENIZER_DIR"])


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = read_documents(spark, base_dir)
    held_out = F.coalesce(in_fold(3, 1), F.lit(False))
    model = language.fit_language_model(documents.where(~held_out))
    return language.identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontaminate.benchmark_matches(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that match an earlier line."""
    return lines.drop_repeated_lines(read_documents(spark, base_dir, "doc_id", "text"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multiset fingerprints of every document and of an edited copy, with their likeness."""
    return multiset.compare_with_next(read_documents(spark, base_dir))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return (simhash.near_duplicate_groups(read_documents(spark, base_dir))
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 16-byte code for every embedding."""
    return codebooks.compress_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of every document whose word pairs largely agree."""
    return setjoin.similar_set_groups(read_documents(spark, base_dir))
