"""Turn raw documents into packed training sequences.

Each stage takes what the stage before it kept, as a Parquet table, and applies
one operator: reject poor texts, reject toxic ones, keep one document of each
group of near duplicates, blot out secrets, and pack the rest into sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import near_duplicates, packing, quality_rules, secret_scan, toxicity
from tidemark.llm.vocabulary import default_vocabulary
from tidemark.session import scratch_dir


def good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def civil(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    return toxicity.keep_civil(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.deduplicate(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with their secrets blotted out."""
    return secret_scan.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good),
    ("toxicity", civil),
    ("near duplicates", distinct),
    ("secret scans", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
