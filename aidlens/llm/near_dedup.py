"""Near-duplicate detection: MinHash signatures joined by a multi-index Hamming search, links confirmed on full sets.

Documents are linked when their sets of five-word shingles have a Jaccard similarity of at least ``SIMILARITY``. Of each
distinct set:

* 256 hash minima form the signature. The first 40 form 10 chunks of 4 entries. If two signatures differ in at most 19
  of the 40 entries, the pigeonhole principle leaves a chunk with at most one difference, so both documents share one
  of the four keys "chunk with one entry left out". At a similarity of 0.75 ten differences are expected, and about two
  pairs in a million share no key.
* 4 bits of every minimum, stored as bit planes in 16 longs, let the join reject pairs by ``bit_count`` before any text is
  read. It allows for six standard deviations, which about one in 100 million pairs at the limit exceeds.
* 1024 parities tell for each slot whether an odd number of shingles hash to it. Two sets differ in at least as many
  shingles as parities, so a pair with too many different parities is below the limit for certain. For sets of up to some
  1000 shingles this rejects nearly all pairs that are not similar enough.

Documents that share a key are first linked to a leader: the one among them that shares most keys with others, which in a
group of edited copies is the one closest to their common source. What those links join need not be compared again, so a
large group of near copies costs a few links each instead of all pairs. A second join takes only pairs of documents that
are still in different components, each pair once, under the first key it shares. Large groups are divided into blocks.
Each pair is confirmed on the full shingle sets of both texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.llm import bloom
from aidlens.llm.batches import map_batches
from aidlens.llm.groups import components, join_groups, without_ids
from aidlens.llm.shingles import mix, shingle_set
from aidlens.session import cut_lineage

SIMILARITY = 75  # percent
ENTRIES = 256
CHUNKS, CHUNK_ENTRIES = 10, 4
BITS = 4
BLOCK_ROWS = 4096
PARITIES = 1024
# Six standard deviations above the differences expected at the similarity limit.
_DIFFERS = (1 - SIMILARITY / 100) * (1 - 2**-BITS)
MAX_DIFFERENCES = int(ENTRIES * _DIFFERS + 6 * (ENTRIES * _DIFFERS * (1 - _DIFFERS)) ** 0.5)

_rng = np.random.default_rng(75)
_FACTORS = _rng.integers(0, 2**32, ENTRIES, dtype=np.uint32) | np.uint32(1)
_KEPT = [[CHUNK_ENTRIES * chunk + i for i in kept] for chunk in range(CHUNKS)
         for kept in combinations(range(CHUNK_ENTRIES), CHUNK_ENTRIES - 1)]
_KEY_FACTORS = _rng.integers(0, 2**63, (len(_KEPT), CHUNK_ENTRIES - 1), dtype=np.uint64) | np.uint64(1)
_PLANES = np.arange(4, 4 + BITS, dtype=np.uint32)[:, None]
_WORDS = ENTRIES // 64  # longs in a bit plane
_SIGNATURE_LONGS = BITS * _WORDS
_LONGS = _SIGNATURE_LONGS + PARITIES // 64
_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_digest binary, keys array<long>, bits array<long>"


def _signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index keys of one shingle set, and its packed 4-bit signature with the parities behind it."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(ENTRIES, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(low, (short[i : i + 512, None] * _FACTORS).min(axis=0), out=low)
    keys = mix((low[_KEPT] * _KEY_FACTORS).sum(axis=1, dtype=np.uint64))
    planes = np.packbits((low >> _PLANES & np.uint32(1)).astype(np.uint8), axis=1)
    odd = np.packbits(np.bincount((shingles % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) % 2 == 1)
    return keys.view(np.int64), np.concatenate([planes.ravel(), odd]).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, keys, bits = [], [], [], []
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            linkable = len(shingles) > 0 and doc_id.is_valid
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if linkable else None)
            key, bit = _signature(shingles) if linkable else (None, None)
            keys.append(key)
            bits.append(bit)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_digest", "keys", "bits"])


def _bits(name: str) -> list[Column]:
    """The set's size, and the longs of its packed bits as columns of their own, which a join condition reads fastest."""
    return [F.col("n_shingles").alias(f"size_{name}"), *(F.col("bits")[i].alias(f"bits{i}_{name}") for i in range(_LONGS))]


def _maybe_similar() -> Column:
    """Whether the packed bits of ``a`` and ``b`` leave it open that the sets are similar enough."""
    unequal = [F.col(f"bits{i}_a").bitwiseXOR(F.col(f"bits{i}_b")) for i in range(_LONGS)]
    planes, parities = unequal[:_SIGNATURE_LONGS], unequal[_SIGNATURE_LONGS:]
    # An entry of the signature differs if it does in any plane.
    entries = reduce(Column.__add__, (F.bit_count(reduce(Column.bitwiseOR, planes[word::_WORDS])) for word in range(_WORDS)))
    shingles = reduce(Column.__add__, map(F.bit_count, parities))
    return (entries <= MAX_DIFFERENCES) & (
        (100 + SIMILARITY) * shingles <= (100 - SIMILARITY) * (F.col("size_a") + F.col("size_b")))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets are similar enough. Neighbouring rows share texts, so a few sets are kept."""
    full_set = lru_cache(maxsize=16)(shingle_set)
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("text_a"), batch.column("text_b")):
            x, y = full_set(a.as_py()), full_set(b.as_py())
            small, large = (x, y) if len(x) <= len(y) else (y, x)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int((large[at] == small).sum())
            linked.append(100 * common >= SIMILARITY * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _confirmed(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar on the full sets of both texts.

    A Bloom filter of the ids in question keeps all other texts out of the shuffle.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    words = bloom.word_count(2 * pairs.count())
    held = bloom.filter_of(ids.select(F.xxhash64("id").alias("h")), words)
    wanted = bloom.test(texts, held, words, F.xxhash64("doc_id"), "maybe").filter("maybe")
    of = lambda name: wanted.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return map_batches(pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", "text_a", "text_b"), _confirm, "a long, b long")


def _members(sets: DataFrame) -> DataFrame:
    """(key, id, n) for every key that ``n`` > 1 sets share. Rows that a Bloom filter of those keys rejects stay in place."""
    slots = sets.select("id", F.explode("keys").alias("key"))
    shared = cut_lineage(slots.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"))
    words = bloom.word_count(shared.count())
    tested = bloom.test(slots, bloom.filter_of(shared.select("key"), words), words, F.col("key"), "maybe")
    return cut_lineage(join_groups(tested.filter("maybe").drop("maybe"), shared, "key", "n", len(_KEPT) * sets.count()))


def _leader_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b), a > b, of each document and the leaders under its keys, if their signatures are close enough."""
    weights = members.groupBy("id").agg(F.sum("n").alias("weight"))
    leaders = cut_lineage(members.join(weights, "id").groupBy("key").agg(
        F.max_by("id", F.struct("weight", -F.col("id"))).alias("leader"), F.count("*").alias("n")))
    led = join_groups(members.drop("n"), leaders, "key", "n", members.count()).filter("id <> leader")
    pairs = led.select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct()
    a, b = (sets.select(F.col("id").alias(name), *_bits(name)) for name in "ab")
    return pairs.join(a, "a").join(b, "b").filter(_maybe_similar()).select("a", "b")


def _pairs_across(members: DataFrame, sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b), a > b, that share a key, have different labels and signatures that are close enough."""
    marked = cut_lineage(members.drop("n").join(labels, "id", "left").select("key", "id", F.coalesce("label", "id").alias("label")))
    mixed = cut_lineage(marked.groupBy("key").agg(
        F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high").select("key", "n"))
    found = join_groups(marked, mixed, "key", "n", marked.count()).join(sets.select("id", "n_shingles", "keys", "bits"), "id")
    found = found.withColumn("slot", F.array_position("keys", F.col("key")).cast("int")).filter("slot > 0")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own, every = F.pmod(F.xxhash64("id"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))

    def side(name: str, other: str) -> DataFrame:
        rows = found.select("key", own.alias(f"block_{name}"), F.col("id").alias(name), F.col("label").alias(f"label_{name}"),
                            F.expr("slice(keys, 1, slot - 1)").alias(f"earlier_{name}"), *_bits(name), "n")
        return rows.withColumn(f"block_{other}", every).drop("n")

    return side("a", "b").join(side("b", "a"), ["key", "block_a", "block_b"]).filter(
        (F.col("a") > F.col("b")) & (F.col("label_a") != F.col("label_b")) & _maybe_similar()
        & ~F.arrays_overlap("earlier_a", "earlier_b")).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id it is linked with), kept.

    Null texts and texts without words have no shingles, link with nothing and are kept. Documents with equal shingle
    sets are linked through their smallest id. Ids are integers. A row without an id is kept and links
    with nothing; of rows that repeat an id, any of the texts may count.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = cut_lineage(map_batches(texts, _signatures, _SIGNATURE_SCHEMA))
    sets = cut_lineage(rows.filter("set_digest IS NOT NULL").groupBy("set_digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "n_shingles", "keys", "bits")).alias("first")
    ).select("set_digest", "copies", F.col("first.doc_id").alias("id"), "first.n_shingles", "first.keys", "first.bits"))

    members = _members(sets)
    tried = cut_lineage(_leader_pairs(members, sets))
    labels = cut_lineage(components(_confirmed(texts, tried)))
    rest = cut_lineage(_pairs_across(members, sets, labels).join(tried, ["a", "b"], "left_anti"))
    known = labels.select(F.col("id").alias("a"), F.col("label").alias("b"))
    labels = components(known.unionByName(_confirmed(texts, rest)))

    groups = cut_lineage(sets.join(labels, "id", "left").select("set_digest", "copies", F.coalesce("label", "id").alias("component_id")))
    narrow = rows.select("doc_id", "n_shingles", "set_digest")
    grouped = join_groups(narrow.filter("set_digest IS NOT NULL"), groups, "set_digest", "copies", rows.count())
    alone = narrow.filter("set_digest IS NULL").withColumn("component_id", F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", "component_id").unionByName(alone.drop("set_digest")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document per group of near duplicates, the one with the smallest id."""
    gone = cut_lineage(near_duplicates(docs, id_col, text_col).filter("NOT kept").select("doc_id"))
    return without_ids(docs, gone, gone.count(), id_col)
