"""Exact deduplication of documents in two passes over a Bloom filter, with DataFrame functions only.

The first pass counts hits per filter cell, which tells the text hashes that may occur more than once. In the second
pass only rows with such a hash are shuffled and compared; all others pass straight through. Texts are equal when they
are identical; a null text counts as empty. Of equal texts the row with the largest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.llm import bloom
from aidlens.llm.groups import join_groups
from aidlens.session import cut_lineage


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Rows that repeat an id each count towards their group's size. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
                                   F.xxhash64(text).alias("text_hash")))
    total = rows.count()
    words = bloom.word_count(total)
    repeated = bloom.filter_of_repeated(rows.select("text_hash"), words)
    tested = bloom.test(rows, repeated, words, F.col("text_hash"), "maybe").drop("text_hash")
    single = tested.filter(~F.col("maybe")).select("doc_id", F.col("doc_id").alias("keep_id"),
                                                   F.lit(1).cast("long").alias("group_size"), "text_sha256")
    candidates = tested.filter("maybe").drop("maybe")
    groups = cut_lineage(candidates.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    compared = join_groups(candidates, groups, "text_sha256", "group_size", total)
    return single.unionByName(compared).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, the one with the largest id, all columns unchanged.

    Copies are reduced within each task before the shuffle, so a text that makes up a large part of the table costs
    one row per task. Of rows that repeat both id and text, one stays.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = bloom.word_count(docs.count())
    repeated = bloom.filter_of_repeated(docs.select(F.xxhash64(text).alias("text_hash")), words)
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col(id_col)).alias("id"), text.alias("text"))
    tested = bloom.test(rows, repeated, words, F.xxhash64("text"), "maybe")
    compared = tested.filter("maybe").groupBy(F.sha2("text", 256)).agg(F.max_by("row", "id").alias("row"))
    return tested.filter(~F.col("maybe")).select("row.*").unionByName(compared.select("row.*"))
