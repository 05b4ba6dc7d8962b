"""Bloom filters built and tested with DataFrame functions.

A filter is a small table ``(word, cells)``: each key hashes to one 64-bit word and to two cells of it. The table has
at most ``MAX_WORDS`` rows however many keys it takes, so it is always safe to broadcast (about 16 bytes a row). With
more keys than it has room for, more foreign keys pass the test; a key that went in always passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 4
MAX_WORDS = 1 << 22


def word_count(keys: int) -> int:
    """Words for so many keys: a power of two, between 64 and ``MAX_WORDS``."""
    return min(MAX_WORDS, max(64, 1 << (max(keys, 1) // KEYS_PER_WORD).bit_length()))


def _word(key_hash: Column, words: int) -> Column:
    return key_hash.bitwiseAND(F.lit(words - 1))


def _cells(key_hash: Column) -> list[Column]:
    return [F.shiftrightunsigned(key_hash, n).bitwiseAND(F.lit(63)).cast("int") for n in (52, 58)]


def _mask(key_hash: Column) -> Column:
    first, second = (F.call_function("shiftleft", F.lit(1).cast("long"), cell) for cell in _cells(key_hash))
    return first.bitwiseOR(second)


def filter_of(hashes: DataFrame, words: int) -> DataFrame:
    """The filter of all keys in ``hashes``, a table with one column of 64-bit hashes."""
    key = hashes[hashes.columns[0]]
    return hashes.filter(key.isNotNull()).groupBy(_word(key, words).alias("word")).agg(F.bit_or(_mask(key)).alias("cells"))


def filter_of_repeated(hashes: DataFrame, words: int) -> DataFrame:
    """A filter of the cells that two or more rows of ``hashes`` hit: every key that occurs twice passes its test."""
    key = hashes[hashes.columns[0]]
    hits = hashes.select(_word(key, words).alias("word"), F.explode(F.array_distinct(F.array(*_cells(key)))).alias("cell"))
    twice = hits.groupBy("word", "cell").count().filter("count > 1")
    return twice.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, cell)")).alias("cells"))


def test(rows: DataFrame, bloom: DataFrame, words: int, key_hash: Column, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: whether the filter may hold the row's key. No row is shuffled."""
    table = F.broadcast(bloom.select(F.col("word").alias("_bloom_word"), F.col("cells").alias("_bloom_cells")))
    joined = rows.join(table, _word(key_hash, words) == F.col("_bloom_word"), "left")
    mask = _mask(key_hash)
    held = F.coalesce(F.col("_bloom_cells").bitwiseAND(mask) == mask, F.lit(False))
    return joined.withColumn(name, held).drop("_bloom_word", "_bloom_cells")
