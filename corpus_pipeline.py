"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a table that the next stage reads as its documents. All stages but
the last keep the documents' columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aidlens.llm import exact_dedup, jobs, near_dedup, packing, pii, toxicity
from aidlens.session import shared_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject toxic documents."""
    return toxicity.drop_toxic(docs, jobs.toxicity_chain(spark, data_dir, docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of identical texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind in place of personal data."""
    return pii.mask(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.pack(docs, jobs.tokenizer_path(jobs.BYTE_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written to the shared folder and read again."""
    docs, folder = jobs.documents(spark, data_dir), shared_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
