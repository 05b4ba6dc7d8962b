"""The corpus jobs: each reads whole tables from a folder and returns one operator's full result.

Tokenizer files are looked for in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm import (exact_dedup, jaccard_join, language, lexical_search, license_scan, near_dedup, packing, pii,
                         source_divergence, tokens, top_k, toxicity)

EMBEDDING_STEPS = 64
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOXICITY_CATEGORIES = ["low_quality", "toxic"]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, by inner product in steps of 1/64, of every 20th embedding among all others."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    in_steps = F.transform("embedding", lambda x: F.when(
        F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double")).otherwise(F.floor(x.cast("double") * EMBEDDING_STEPS).cast("double")))
    vectors = rows.select("vec_id", in_steps.alias("vector"))
    found = top_k.top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20)
    return found.withColumn("score", F.col("score").cast("long"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of identical texts and whether it is the one that stays."""
    return exact_dedup.find_copies(documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with the places of all matches."""
    return pii.find(documents(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learnt from three quarters of the documents; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, data_dir).withColumn("held_out", held_out)
    trees = language.train(docs.filter("NOT held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), trees)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count, and hashes of its ids and of the text decoded from them."""
    return tokens.encode_texts(documents(spark, data_dir), tokenizer_path(WORD_TOKENIZER), digests=True)


def toxicity_chain(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.Chain:
    """The chain "low quality, then toxic", fitted on the labels of the folder."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.fit(docs, labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"), TOXICITY_CATEGORIES)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of low quality and of toxicity, and whether it is rejected."""
    docs = documents(spark, data_dir)
    return toxicity.classify(docs, toxicity_chain(spark, data_dir, docs))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return license_scan.scan(documents(spark, data_dir), license_scan.notices(spark))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of 1024."""
    return packing.pack(documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates and whether it is the one that stays."""
    return near_dedup.near_duplicates(documents(spark, data_dir))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group by shared word sequences: links are documents whose shingles agree to four fifths."""
    return jaccard_join.linked_documents(documents(spark, data_dir))


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of a language differ in word use, pair by pair, and the words that mark each source."""
    return source_divergence.audit(documents(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that rank highest for the words of each benchmark item."""
    return lexical_search.search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), 20)
