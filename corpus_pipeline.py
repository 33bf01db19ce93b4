"""Prepares documents for training: from raw texts to tokens, in stages.

Each stage works on all that the one before it kept, and its result is written before
the next one reads it. So a stage that fails can start again from files.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import benchmark_leaks, byte_pairs, languages, near_duplicates, repeated_lines
from salesmart.settings import checkpoint_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are for the most part in one known language."""
    return languages.keep_known_languages(docs)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that stand in an earlier document, and documents that hold nothing else."""
    return repeated_lines.keep_new_text(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark items."""
    return benchmark_leaks.drop_leaking_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts that are left."""
    return byte_pairs.encode_texts(docs, byte_pairs.read_vocabulary(byte_pairs.default_vocabulary()))


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", new_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("byte_level_bpe", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of the documents in ``sf_dir`` that pass all stages. Results in between go to the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
