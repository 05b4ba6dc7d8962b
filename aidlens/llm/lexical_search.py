"""Ranked lexical search by the NRA algorithm ("no random access") over impact-sorted postings.

One pass over the documents counts the terms that any query asks for. That table is the index; from it come the corpus
statistics. The documents of each task then form shards that fit in memory. In a shard every term has a list of its
documents, highest impact first, and all lists of a query are read from the front, a block at a time. A document's score
lies between the sum of its impacts read so far and that sum plus the next impact of every list it has not appeared in.
Reading ends when those intervals settle the best documents, their order and their scores. What a task has found bounds
its later shards, and Spark merges the best documents of all tasks.

Impacts are whole numbers, so ties are exact; they go to the smaller id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.llm.batches import map_batches
from aidlens.llm.terms import LETTERS_AND_DIGITS, terms_of, utf8
from aidlens.session import cut_lineage

SHARD_POSTINGS = 1 << 20
FIRST_READ = 64
QUERIES_AT_ONCE = 5000
_FOUND = "item_id long, rank int, doc_id long, score long"
_INDEX = "doc_id long, n_terms long, terms array<int>, counts array<long>"


def index_of(docs: DataFrame, numbers: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document with at least one term: how many it has, and those in ``numbers`` with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), utf8(batch, "text")):
                n, found = 0, Counter()
                for terms in terms_of(data, LETTERS_AND_DIGITS):
                    n += len(terms)
                    found.update(map(number, terms))
                found.pop(None, None)
                if n:
                    rows.append((doc_id, n, list(found), list(found.values())))
            ids, sizes, terms, counts = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), count, _INDEX)


class Shard:
    """Impact-sorted postings of some documents. An impact is the part of the score that a term's weight multiplies."""

    def __init__(self, rows: pa.Table, documents: int, length: int):
        self.ids = rows.column("doc_id").to_numpy()
        n = rows.column("n_terms").to_numpy()
        counts = rows.column("counts").combine_chunks()
        tf, terms = counts.flatten().to_numpy(), rows.column("terms").combine_chunks().flatten().to_numpy()
        place = np.repeat(np.arange(len(self.ids)), counts.value_lengths().to_numpy())
        # 25 * n * documents outgrows 64 bits for long texts in a very large corpus, so Python's integers take over there.
        wide = n.astype(object) if int(n.max()) * 25 * documents >= 2**63 else n
        norm = (75 + 25 * wide * documents // length).astype(np.int64)
        impact = 1_000_000_000 * tf // (1000 * tf + 12 * norm[place])
        order = np.lexsort((-impact, terms))
        self.place, self.impact, terms = place[order], impact[order], terms[order]
        self._starts = dict(zip(*(a.tolist() for a in np.unique(terms, return_index=True))))
        self._ends = dict(zip(self._starts, [*list(self._starts.values())[1:], len(terms)]))

    def search(self, weights: dict[int, int], k: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` of this shard's documents and those given, best first, as ids and final scores."""
        lists = [(self.place[a:b], self.impact[a:b] * w) for t, w in weights.items()
                 if w and (a := self._starts.get(t)) is not None and (b := self._ends[t])]
        if not lists:
            return ids, scores
        size = len(self.ids)
        every = np.concatenate([self.ids, ids])
        lower = np.concatenate([np.zeros(size, np.int64), scores])
        seen = np.zeros((len(lists), size), bool)
        read, step = 0, FIRST_READ
        while True:
            for i, (places, impacts) in enumerate(lists):
                now = places[read : read + step]
                lower[now] += impacts[read : read + step]
                seen[i, now] = True
            read, step = read + step, 2 * step
            ahead = np.array([impacts[read] if read < len(impacts) else 0 for _, impacts in lists])
            upper = lower.copy()
            upper[:size] += ahead.sum()
            for i in np.flatnonzero(ahead):
                upper[:size][seen[i]] -= ahead[i]
            best = np.flatnonzero(lower >= max(1, np.partition(lower, -k)[-k] if len(lower) > k else 1))
            best = best[np.lexsort((every[best], -lower[best]))][:k]
            if not ahead.any():
                break
            if len(best) < k or (upper[best] > lower[best]).any():
                continue
            last, last_id = lower[best[-1]], every[best[-1]]
            rivals = (upper > last) | ((upper == last) & (upper > lower) & (every < last_id))
            rivals[best] = False
            if not rivals.any():
                break
        return every[best], lower[best]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, postings = [], 0
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            held.append(part)
            postings += len(part.column("terms").flatten())
            if postings >= SHARD_POSTINGS:
                yield pa.Table.from_batches(held)
                held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search_block(docs: DataFrame, asked: list, k: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    if not asked:
        return spark.createDataFrame([], _FOUND)
    wanted = [Counter(t for terms in terms_of((row.text or "").encode("utf-8", "replace"), LETTERS_AND_DIGITS) for t in terms)
              for row in asked]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    index = cut_lineage(index_of(docs, numbers, id_col, text_col))
    documents, length = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held_by = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for t, df in held_by.items()}
    queries = [{t: n * weight[t] for term, n in terms.items() if (t := numbers[term]) in weight} for terms in wanted]
    shared = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(shared.value)
        for rows in _shards(batches):
            shard = Shard(rows, documents, length)
            best = [shard.search(weights, k, *found) for weights, found in zip(shared.value, best)]
        which = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in
                                          ([which], *zip(*best))], ["query", "doc_id", "score"])

    found = map_batches(index, search, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(asked)], "query long, item_id long")
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).join(F.broadcast(names), "query").select(
        "item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every query with a score above 0: item_id, rank (from 1), doc_id, score.

    ``queries`` has item_id and text. It is a stated set that the driver reads, ``QUERIES_AT_ONCE`` at a time, each with
    its own pass over the documents. Terms are runs of letters, digits and all characters beyond ASCII. A null or empty
    text, of a query or a document, has none and finds or is nothing. Equal query rows count once; queries that share an
    id but differ in text are ranked each for itself. Rows that repeat a document's id are documents of their own.
    """
    rows = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = -(-rows.count() // QUERIES_AT_ONCE) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for i in range(blocks):
        asked = rows.filter(block == i).collect()
        part = _search_block(docs, asked, k, id_col, text_col)
        found = found.unionByName(part) if found else part
    return found
