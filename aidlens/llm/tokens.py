"""Encoding and decoding of texts with a lower-casing word-level byte-pair tokenizer, through a distinct-word table.

Spark splits the texts into words and counts each distinct word. Words that make up more than one in ``TABLE_WORDS`` of
all words, which are at most that many, are encoded once for the whole corpus; their ids and pieces are handed to
every task and joined back to the texts by position. A rarer word is encoded where it occurs, once per task's table.
Decoding joins ids with the vocabulary's pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.llm.batches import map_batches
from aidlens.llm.words import OTHER, DistinctWords, token_ids, tokenizer
from aidlens.session import cut_lineage

TABLE_WORDS = 1 << 17


def word_table(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """The corpus's frequent words, each with its ids: (word, ids)."""
    words = docs.select(F.explode(F.split(F.coalesce(F.col(text_col), F.lit("")), "[ \t\n\r]+")).alias("word"))
    counts = cut_lineage(words.filter("word <> ''").groupBy("word").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [token_ids(tokenizer_path, word) for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ids, pa.list_(pa.int32()))], ["word", "ids"])

    return map_batches(counts.filter(F.col("n") > total / TABLE_WORDS).select("word"), encode, "word string, ids array<int>")


def pieces(tokenizer_path: str) -> list[str]:
    """The vocabulary's pieces by id."""
    vocabulary = tokenizer(tokenizer_path).get_vocab(with_added_tokens=True)
    out = [""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        out[i] = piece
    return out


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 digests: bool = False) -> DataFrame:
    """One row per document: doc_id, n_tokens, and its ids as decimals with the decoded text, both joined by spaces.

    With ``digests`` the two texts are replaced by their SHA-256 in lower-case hex. A null text counts as empty.
    """
    table = {row.word: list(row.ids) for row in word_table(docs, tokenizer_path, text_col).toLocalIterator()}
    shared = docs.sparkSession.sparkContext.broadcast(table)
    names = ("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, known = pieces(tokenizer_path), shared.value

        def joined(ids: list[int]) -> tuple[str, str]:
            return " ".join(map(str, ids)), " ".join(map(piece.__getitem__, ids))

        words = DistinctWords(lambda word: joined(known.get(word) or token_ids(tokenizer_path, word)))
        for batch in batches:
            sizes, encoded, decoded = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                if OTHER.search(text):
                    ids, back = joined(token_ids(tokenizer_path, text))
                else:
                    found = [words[word] for word in text.split()]
                    ids, back = " ".join([x for x, _ in found]), " ".join([y for _, y in found])
                sizes.append(ids.count(" ") + 1 if ids else 0)
                encoded.append(hashlib.sha256(ids.encode()).hexdigest() if digests else ids)
                decoded.append(hashlib.sha256(back.encode()).hexdigest() if digests else back)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", *names])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, encode, f"doc_id long, n_tokens long, {names[0]} string, {names[1]} string")


def decode_ids(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Texts of ``rows`` (doc_id, ids array): each id joined with its piece, pieces put back in order."""
    spark = rows.sparkSession
    vocabulary = spark.createDataFrame(list(enumerate(pieces(tokenizer_path))), "id int, piece string")
    spread = rows.select("doc_id", F.posexplode_outer("ids").alias("at", "id"))
    joined = spread.join(F.broadcast(vocabulary), "id", "left").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("found"))
    return joined.select("doc_id", F.array_join("found.piece", " ").alias("text"))
