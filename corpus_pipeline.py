"""Prepare a text collection for training, from raw documents to packed sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  ``run``
writes every stage's result to the shared checkpoint folder and reads it back
as the next stage's ``docs``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.decontaminate import drop_contaminated
from routewise.llm.language import fit_language_model, keep_known_languages
from routewise.llm.lines import drop_repeated_lines
from routewise.llm.packing import pack_documents
from routewise.llm.simhash import keep_one_of_each_group
from routewise.plans.workspace import materialize, scratch_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every learned language."""
    return keep_known_languages(docs, fit_language_model(docs))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line; ``n_chars`` follows the text."""
    return (drop_repeated_lines(docs).withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.char_length("text").cast("long"))
                                                 .otherwise(F.col("n_chars"))).select(*docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_of_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    folder = f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
