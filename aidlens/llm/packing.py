"""Packing of tokenised documents into sequences of fixed length with little padding, by minimum bin slack.

Each document is cut into full sequences and one remainder. Only remainder lengths matter for packing, and there are
fewer of those than a sequence has tokens. So the plan is made on a histogram: a window starts with the longest length
left, a bitset dynamic program finds the multiset of other lengths that comes closest to filling it, and the pattern is
repeated as often as the counts allow. Spark then ranks the pieces of each length and joins them with the plan.
"""

from __future__ import annotations

import re
import sys
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.llm.batches import map_batches
from aidlens.llm.words import OTHER, token_ids, tokenizer
from aidlens.session import cut_lineage

SEQUENCE_TOKENS = 1024
END_ID = 0
_SALTS = 1024
_RUN = re.compile(r"\s\s")


def _as_bytes(ids: list[int]) -> bytes:
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


@lru_cache(maxsize=2)
def _fast_encoder(path: str):
    """An encoder for plain texts from the file's vocabulary, whose ids are in merge order."""
    import tiktoken

    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in tokenizer(path).get_vocab(with_added_tokens=False).items()}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _encode(path: str, text: str) -> bytes:
    """The text's ids, 4 bytes each. Both encoders give the same; the slower one has no trouble with long white space and
    knows the special tokens and all characters as the file defines them."""
    if OTHER.search(text) or _RUN.search(text):
        return _as_bytes(token_ids(path, text))
    return _as_bytes(_fast_encoder(path).encode_ordinary(text))


def pieces_of(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Each document's ids and an end id, cut every ``length`` tokens: doc_id, start, length, ids_crc32, doc_tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = _encode(tokenizer_path, text.as_py() or "") + _as_bytes([END_ID])
                for at in range(0, len(data), 4 * length):
                    part = data[at : at + 4 * length]
                    rows.append((doc_id, at // 4, len(part) // 4, zlib.crc32(part), len(data) // 4))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5, names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, as uses by length, whose sum is the largest that ``capacity`` allows.

    Bit s of ``sums`` says that some of the lengths tried so far add up to s. The sets before each length are kept and
    read backwards to find how often it was used.
    """
    sums, steps, within = 1, [], (1 << (capacity + 1)) - 1
    for size in sorted((s for s, n in counts.items() if n and s <= capacity), reverse=True):
        steps.append((size, sums))
        left, part = min(counts[size], capacity // size), 1
        while left:
            part = min(part, left)
            sums |= (sums << size * part) & within
            left, part = left - part, 2 * part
        if sums >> capacity:
            break
    total, uses = sums.bit_length() - 1, {}
    for size, before in reversed(steps):
        n = 0
        while not before >> total & 1:
            total, n = total - size, n + 1
        if n:
            uses[size] = n
    return uses


def plan(counts: dict[int, int], length: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, ranks, uses per sequence, first sequence, offset)."""
    left, used, out, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    for longest in sorted(counts, reverse=True):
        while left[longest]:
            left[longest] -= 1
            uses = fill(left, length - longest)
            left[longest] += 1
            uses[longest] = uses.get(longest, 0) + 1
            repeats = min(left[size] // n for size, n in uses.items())
            offset = 0
            for size, n in uses.items():
                out.append((size, used[size], n * repeats, n, sequence, offset))
                used[size] += n * repeats
                left[size] -= n * repeats
                offset += n * size
            sequence += repeats
    return out


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A null text counts as empty and yields the end id alone. Rows that repeat an id are packed each for itself.
    """
    cut = cut_lineage(pieces_of(docs, tokenizer_path, length, id_col, text_col).withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(_SALTS))))
    groups = cut_lineage(cut.groupBy("length", "salt").agg(F.count("*").alias("n")))
    counts = {row.length: row.n for row in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    spark = docs.sparkSession
    places = spark.createDataFrame(plan(counts, length), "length long, first long, ranks long, uses long, sequence long, at long")
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("length", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = cut.withColumn("rank", F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "start")) - 1)
    ranked = ranked.join(F.broadcast(starts), ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("before"))
    nth = F.col("rank") - F.col("first")
    placed = ranked.join(F.broadcast(places), "length").filter((nth >= 0) & (nth < F.col("ranks")))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                         (F.col("sequence") + F.floor(nth / F.col("uses"))).cast("long").alias("sequence_id"),
                         (F.col("at") + nth % F.col("uses") * F.col("length")).alias("offset"))
