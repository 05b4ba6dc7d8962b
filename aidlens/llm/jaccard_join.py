"""Exact similarity join of documents on shared word sequences, by T-occurrence search over inverted lists.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at least ``SIMILARITY``
percent. The join loses no link. Of equal sets one is searched.

*Who can have a link.* All shingles have one global order, that of their hashes. Linked sets of n shingles or more share at
least n times ``SIMILARITY`` percent, so their prefixes, the first two fifths, share a fifth. Only those prefixes are counted
over the corpus. A document too few of whose prefix shingles occur elsewhere has no link and leaves the join here. For the
others it is enough to look at the rarest prefix shingles, because linked documents share one of them. Documents connected
by such shingles form a cluster, and every link lies within a cluster.

*Search.* A task holds the sets of a cluster and an inverted list per shingle. A query looks for the sets that are on at
least T of its lists. DivideSkip merges only the short lists and then looks the sets that are on enough of them up in the
long ones, by binary search. The merge counts entries per set in an array instead of popping a heap, which NumPy does some
hundred times as fast. Only components are wanted, so a document that has been reached leaves the lists.

*Large clusters* are divided into parts that fit in memory and all hold the same few pivots, which join what the parts find
separately. Afterwards only documents outside the cluster's largest component are searched for in all of its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.llm import bloom
from aidlens.llm.batches import map_batches
from aidlens.llm.groups import components, join_groups, without_ids
from aidlens.llm.shingles import shingle_set
from aidlens.session import cut_lineage

SIMILARITY = 80  # percent
PART_SHINGLES = 1 << 21
PIVOTS = 16
# Cost of a look-up in a long list, per halving, against that of merging an entry.
_LOOK_UP = 16
_SETS = "doc_id long, n_shingles long, set_digest binary, prefix array<long>"


def least_overlap(size: int) -> int:
    """Shingles that a set of this size shares with any set it is linked with, at least."""
    return -(-SIMILARITY * size // 100)


def _margin(size: int) -> int:
    return max(1, size // 5)


def prefix_length(size: int) -> int:
    """Linked sets share ``_margin`` of the smaller one's size within prefixes of this length."""
    return size - least_overlap(size) + _margin(size)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, prefixes = [], [], []
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            shingles = shingle_set(text.as_py())
            linkable = len(shingles) > 0 and doc_id.is_valid
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if linkable else None)
            prefixes.append(shingles[: prefix_length(len(shingles))].view(np.int64) if linkable else None)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                          pa.array(prefixes, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_digest", "prefix"])


class InvertedLists:
    """For every shingle of some sets the places of the sets that hold it, in ascending order."""

    def __init__(self, sets: list[np.ndarray], places: np.ndarray):
        self.held, self._sizes = len(places), np.array([len(own) for own in sets])
        shingles = np.concatenate([sets[i] for i in places] or [np.empty(0, np.uint64)])
        owners = np.repeat(places, self._sizes[places])
        order = np.argsort(shingles, kind="stable")
        self._owners = owners[order]
        self._shingles, starts = np.unique(shingles[order], return_index=True)
        self._bounds = np.append(starts, len(order))

    def search(self, query: np.ndarray) -> list[int]:
        """Places of all sets that are linked with the query."""
        at = np.searchsorted(self._shingles, query)
        at = at[at < len(self._shingles)] if len(at) and at[-1] >= len(self._shingles) else at
        at = at[self._shingles[at] == query[: len(at)]]
        needed = least_overlap(len(query))
        if len(at) < needed:
            return []
        lengths = self._bounds[at + 1] - self._bounds[at]
        order = np.argsort(lengths)
        long = min(needed - 1, int(needed / (_LOOK_UP * log2(max(2, lengths.max())) + 1)))
        lists = [self._owners[self._bounds[i] : self._bounds[i + 1]] for i in at[order]]
        merged = np.bincount(np.concatenate(lists[: len(lists) - long]))
        places = np.flatnonzero(merged >= needed - long)
        common = merged[places]
        for entries in lists[len(lists) - long :] if len(places) else []:
            slots = np.minimum(entries.searchsorted(places), len(entries) - 1)
            common += entries[slots] == places
        return places[100 * common >= SIMILARITY * (len(query) + self._sizes[places] - common)].tolist()


def components_within(sets: list[np.ndarray]) -> list[int]:
    """For each set the place of the first one that links lead to. Lists are made anew when half of their sets are reached."""
    first, left = [-1] * len(sets), len(sets)
    lists = InvertedLists(sets, np.arange(len(sets)))
    for start in range(len(sets)):
        if first[start] >= 0:
            continue
        first[start], left, queue = start, left - 1, [start]
        while queue and left:
            if left <= lists.held // 2:
                lists = InvertedLists(sets, np.flatnonzero(np.array(first) < 0))
            for place in lists.search(sets[queue.pop()]):
                if first[place] < 0:
                    first[place], left = start, left - 1
                    queue.append(place)
    return first


def _runs(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Neighbouring rows with equal values in ``columns``, with those values. A run may come in several pieces."""
    for batch in batches:
        keys = np.array([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns]).T
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else []
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            yield tuple(keys[start].tolist()), batch.slice(start, end - start)


def _ids_and_sets(rows: list[pa.RecordBatch]) -> tuple[np.ndarray, list[np.ndarray]]:
    return (np.concatenate([part.column("id").to_numpy() for part in rows]),
            [shingle_set(text.as_py()) for part in rows for text in part.column("text")])


def _links(a, b) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each document with the first one of its component within the part."""
    for _, pieces in groupby(_runs(batches, "cluster", "part"), key=lambda run: run[0]):
        ids, sets = _ids_and_sets([rows for _, rows in pieces])
        first = ids[components_within(sets)]
        yield _links(ids[ids != first], first[ids != first])


def _search_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the labels of the documents asked for and those of the part, which come before them."""
    for _, pieces in groupby(_runs(batches, "cluster", "part", "asked"), key=lambda run: run[0][:2]):
        for asked, runs in groupby(pieces, key=lambda run: run[0][2]):
            if not asked:
                held = [rows for _, rows in runs]
                sets = _ids_and_sets(held)[1]
                lists, labels = InvertedLists(sets, np.arange(len(sets))), np.concatenate([r.column("label").to_numpy() for r in held])
                continue
            for _, rows in runs:
                links = {(label, other) for label, query in zip(rows.column("label").to_pylist(), _ids_and_sets([rows])[1])
                         for other in labels[lists.search(query)].tolist() if other != label}
                yield _links([a for a, _ in links], [b for _, b in links])


def _linked(texts: DataFrame, places: DataFrame, function: Callable) -> DataFrame:
    """Links (a, b) that ``function`` finds in the parts that ``places`` (id, cluster, part, ...) names.

    Only texts that a Bloom filter of the ids lets pass are shuffled.
    """
    ids = places.select("id").distinct()
    words = bloom.word_count(ids.count())
    held = bloom.filter_of(ids.select(F.xxhash64("id").alias("h")), words)
    wanted = bloom.test(texts, held, words, F.xxhash64("doc_id"), "maybe").filter("maybe").drop("maybe")
    rows = wanted.join(places, F.col("doc_id") == F.col("id")).drop("doc_id")
    order = [c for c in ("cluster", "part", "asked") if c in places.columns]
    return map_batches(rows.repartition("cluster", "part").sortWithinPartitions(*order), function, "a long, b long")


def _rarest_shared(distinct: DataFrame) -> DataFrame:
    """(id, n_shingles, weight, keys) of the documents that may have links: their rarest prefix shingles that others hold."""
    slots = distinct.select("id", "n_shingles", F.explode("prefix").alias("key"))
    shared = cut_lineage(slots.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"))
    count, total = shared.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    words = bloom.word_count(count)
    tested = bloom.test(slots, bloom.filter_of(shared.select("key"), words), words, F.col("key"), "maybe").filter("maybe").drop("maybe")
    found = join_groups(tested, shared, "key", "n", total).groupBy("id", "n_shingles").agg(
        F.sum("n").alias("weight"), F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
    # In SQL: the smallest partner has least_overlap(n) shingles; a fifth of those lies in both prefixes.
    least = F.expr(f"greatest(1, CAST(ceil({SIMILARITY} * n_shingles / 100) AS BIGINT) DIV 5)")
    # All but least - 1 prefix shingles, rarest first: those that no one else holds come first and are not in keys.
    return found.withColumn("wanted", (F.size("keys") - least + 1).cast("int")).filter("wanted > 0").select(
        "id", "n_shingles", "weight", F.expr("slice(keys, 1, wanted).key").alias("keys"))


def _clusters(found: DataFrame) -> DataFrame:
    """(id, n_shingles, weight, cluster): documents that rare shingles connect."""
    keys = found.select("id", F.explode("keys").alias("key"))
    heads = cut_lineage(keys.groupBy("key").agg(F.min("id").alias("head"), F.count("*").alias("n")).filter("n > 1"))
    total = heads.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    edges = join_groups(keys, heads, "key", "n", total).select(F.col("id").alias("a"), F.col("head").alias("b"))
    return found.drop("keys").join(components(edges).withColumnRenamed("label", "cluster"), "id")


def _parts(clusters: DataFrame) -> DataFrame:
    """(id, cluster, part, parts): every part of a divided cluster also holds the cluster's pivots."""
    sizes = cut_lineage(clusters.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"), F.count("*").alias("n")))
    placed = join_groups(clusters, sizes, "cluster", "n", clusters.count()).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    order = Window.partitionBy("cluster").orderBy(F.col("weight").desc(), "id")
    pivots = placed.filter("parts > 1").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= PIVOTS)
    everywhere = pivots.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).filter("other <> part")
    columns = ["id", "cluster", "part", "parts"]
    return placed.select(columns).unionByName(everywhere.drop("part").withColumnRenamed("other", "part").select(columns))


def _across_parts(places: DataFrame, labels: DataFrame) -> DataFrame:
    """Searches left to do in divided clusters: documents outside the largest component, against all parts."""
    divided = cut_lineage(places.filter("parts > 1").dropDuplicates(["id"]).join(labels, "id", "left").withColumn(
        "label", F.coalesce("label", "id")))
    largest = divided.groupBy("cluster", "label").agg(F.count("*").alias("rows")).groupBy("cluster").agg(
        F.max_by("label", F.struct("rows", "label")).alias("main"), F.max("rows").alias("rows"), F.sum("rows").alias("n"))
    searched = join_groups(divided, cut_lineage(largest.filter("rows < n").drop("rows")), "cluster", "n", divided.count())
    asked = searched.filter("label <> main").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns = ["id", "cluster", "part", "label"]
    return searched.select(*columns, F.lit(False).alias("asked")).unionByName(asked.select(*columns, F.lit(True).alias("asked")))


def linked_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, the smallest id that links lead to.

    Null texts and texts without words have no shingles and no links. Ids are integers; a row without one has no links.
    Of rows that repeat an id with different texts, any of the texts may count.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = cut_lineage(map_batches(texts, _prefixes, _SETS))
    some = rows.filter("set_digest IS NOT NULL")
    total = some.count()
    classes = cut_lineage(some.groupBy("set_digest").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")))
    repeated = join_groups(some.select("doc_id", "set_digest"), classes.filter("copies > 1"), "set_digest", "copies", total)
    copies = cut_lineage(repeated.filter("doc_id <> id").select("doc_id"))
    distinct = without_ids(some.select("doc_id", "n_shingles", "prefix"), copies, copies.count())

    clusters = cut_lineage(_clusters(cut_lineage(_rarest_shared(distinct.withColumnRenamed("doc_id", "id")))))
    places = cut_lineage(_parts(clusters))
    labels = cut_lineage(components(_linked(texts, places.drop("parts"), _join_parts)))
    across = cut_lineage(_across_parts(places, labels))
    if not across.isEmpty():
        known = labels.select(F.col("id").alias("a"), F.col("label").alias("b"))
        labels = components(known.unionByName(_linked(texts, across, _search_parts)))

    named = cut_lineage(classes.join(labels, "id", "left").select("set_digest", "copies", F.coalesce("label", "id").alias("component_id")))
    grouped = join_groups(some.drop("prefix"), named, "set_digest", "copies", total)
    alone = rows.filter("set_digest IS NULL").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return grouped.select(columns).unionByName(alone.select(columns))
