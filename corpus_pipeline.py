"""Turns raw documents into clean, deduplicated token sequences, stage by stage.

Every stage reads what the one before it kept, so each can be rerun alone from
the stored result of its predecessor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.llm import compression_rules, decontamination, secret_scan, sentencepiece_bpe, simhash_dedup
from armlift.session import shared_root


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves or do not compress like prose."""
    return compression_rules.keep_prose(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate group."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks credentials in the texts and corrects their lengths."""
    clean = secret_scan.redact(docs, secret_scan.new_ledger(spark))
    return clean.withColumn("n_chars", F.char_length("text").cast(dict(docs.dtypes)["n_chars"]))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token ids of every text, and whether decoding them gives the text back."""
    return sentencepiece_bpe.encode(docs)


STAGES = [
    ("quality rules", keep_prose),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result but the last is stored on shared storage."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if number < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    return docs
