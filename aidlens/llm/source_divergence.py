"""How far the sources of a language differ in word use.

A term's probability in a source follows from its count there, so terms with equal counts, a *level*, need pricing only
once. Terms are handled in blocks. A block's indicator matrix has a row per term and a column for every (source, level) in
it, with a one where the term has that count in that source. The matrix product of its transpose with itself holds, for
every two columns, how many terms have both: all joint tables of all pairs of sources at once. The divergence of two
sources is the price of each cell times its number of terms, added up over all blocks.

Products are exact: a block has few enough terms for every sum to be a whole number in 32-bit floats. Probabilities are
whole billionths and all else is integer.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.llm.batches import map_batches
from aidlens.llm.terms import LETTERS, terms_of, utf8
from aidlens.session import cut_lineage

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
BLOCK_TERMS = 256
TILE = 2048
COUNTS_IN_MEMORY = 1 << 18
_BILLION = 1_000_000_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per (lang, source, term), added up in the task as far as memory allows."""
    uses, holders = defaultdict(Counter), defaultdict(Counter)

    def counted() -> pa.RecordBatch:
        keys = [(lang, source, term, n, holders[lang, source][term])
                for (lang, source), terms in uses.items() for term, n in terms.items()]
        langs, sources, terms, n, docs = zip(*keys) if keys else ([], [], [], [], [])
        uses.clear()
        holders.clear()
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(sources, pa.string()),
                                           pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()),
                                           pa.array(docs, pa.int64())], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, data in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), utf8(batch, "text")):
            own = set()
            for terms in terms_of(data, LETTERS):
                uses[lang, source].update(terms)
                own.update(terms)
            holders[lang, source].update(own)
        if sum(map(len, uses.values())) > COUNTS_IN_MEMORY:
            yield counted()
    yield counted()


def joint_prices(counts: np.ndarray, totals: list[int], vocabulary: int) -> dict[tuple[int, int], int]:
    """The divergence that the given terms add to each pair of sources (i < j).

    ``counts`` has a row per term and a column per source; ``totals`` are the sources' occurrences of all kept terms.
    """
    columns, owner, price, first = [], [], [], 0
    for source, total in enumerate(totals):
        levels, at = np.unique(counts[:, source], return_inverse=True)
        columns.append(at.reshape(-1) + first)
        owner += [source] * len(levels)
        price += [1 + _BILLION * (level + 2) // (total + 2 * vocabulary) for level in levels.tolist()]
        first += len(levels)
    hot = np.zeros((len(counts), first), np.float32)
    hot[np.arange(len(counts))[:, None], np.array(columns).T] = 1
    owner, price, sums = np.array(owner), np.array(price, np.int64), np.zeros(len(totals) ** 2, np.int64)
    for left in range(0, first, TILE):
        for right in range(left, first, TILE):
            joint = hot[:, left : left + TILE].T @ hot[:, right : right + TILE]
            a, b = np.nonzero(joint)
            n, a, b = joint[a, b].astype(np.int64), a + left, b + right
            apart = owner[a] < owner[b]
            n, a, b = n[apart], a[apart], b[apart]
            p, q = price[a], price[b]
            np.add.at(sums, owner[a] * len(totals) + owner[b], n * ((p - q) ** 2 // (p + q)))
    return {divmod(i, len(totals)): int(sums[i]) for i in np.flatnonzero(sums)}


def _pair_values(terms: DataFrame, totals: dict[str, dict[str, int]], kept: dict[str, int]) -> DataFrame:
    """(lang, source, item, value) for the pairs of sources, source < item, that differ."""
    shared = terms.sparkSession.sparkContext.broadcast((totals, kept))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, kept = shared.value
        places = {lang: {source: i for i, source in enumerate(sources)} for lang, sources in totals.items()}
        sums = Counter()
        for batch in batches:
            rows = defaultdict(list)
            for lang, cells in zip(batch.column("lang").to_pylist(), batch.column("cells").to_pylist()):
                rows[lang].append(cells)
            for lang, every in rows.items():
                for start in range(0, len(every), BLOCK_TERMS):
                    counts = np.zeros((len(block := every[start : start + BLOCK_TERMS]), len(places[lang])), np.int64)
                    for i, cells in enumerate(block):
                        for cell in cells:
                            counts[i, places[lang][cell["source"]]] = cell["n"]
                    for pair, value in joint_prices(counts, list(totals[lang].values()), kept[lang]).items():
                        sums[lang, *pair] += value
        names = {lang: list(sources) for lang, sources in totals.items()}
        found = [(lang, names[lang][a], names[lang][b], value) for (lang, a, b), value in sums.items()]
        columns = zip(*found) if found else ([], [], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()])],
                                         ["lang", "source", "item", "value"])

    found = map_batches(terms.select("lang", "cells"), multiply, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _probability(n: str, total: str):
    """1 + floor(10^9 (n + 2) / (total + 2 kept)), in decimals because the product outgrows 64 bits for large counts."""
    return F.expr(f"1 + (CAST({_BILLION} AS DECIMAL(10, 0)) * CAST({n} + 2 AS DECIMAL(19, 0))) "
                  f"DIV CAST({total} + 2 * kept AS DECIMAL(19, 0))")


def audit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Divergences of word use within each language: lang, source, part, item, value, rank.

    A language keeps the terms, runs of letters, that at least ``LEAST_DOCUMENTS`` of its documents hold. Part ``pair`` has
    a row for every other source of the language, the most different first. Part ``term`` has at most ``TOP_TERMS`` terms
    that the source uses more than the language does. Ties go to the item that sorts first.

    Nulls count as empty text, also as language and source. A source without kept terms still takes part; a language
    without any has divergences of 0. An empty table gives an empty result. The driver reads one number per (lang, source);
    the result has a row for every two of them, so that list is far smaller.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                          ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = map_batches(texts, _count, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = cut_lineage(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("cells")
    ).filter(F.col("docs") >= LEAST_DOCUMENTS))
    cells = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("cells"))

    groups = texts.select("lang", "source").distinct()
    sums = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    vocabulary = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_total"))
    groups = cut_lineage(groups.join(sums, ["lang", "source"], "left").join(vocabulary, "lang", "left").select(
        "lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "kept", "lang_total"))))
    totals, kept = defaultdict(dict), {}
    for row in groups.orderBy("lang", "source").toLocalIterator():
        totals[row.lang][row.source], kept[row.lang] = row.total, row.kept

    by_level = terms.repartitionByRange("lang", "n").sortWithinPartitions("lang", "n")  # few levels in a block
    values = _pair_values(by_level, dict(totals), kept)
    both = values.unionByName(values.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    names = groups.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").filter("source <> item")
    pairs = pairs.join(both, ["lang", "source", "item"], "left").fillna(0, "value").withColumn("part", F.lit("pair"))

    priced = cells.join(F.broadcast(groups), ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), _probability("n", "total").alias("p"),
        _probability("lang_n", "lang_total").alias("q")).filter("p > q")
    marked = priced.select("lang", "source", "item", F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"), F.lit("term").alias("part"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    ranked = pairs.withColumn("rank", rank).unionByName(marked.withColumn("rank", rank).filter(F.col("rank") <= TOP_TERMS))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
