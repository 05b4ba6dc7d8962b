"""Exact and near deduplication against brute force on small invented texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from aidlens.llm import exact_dedup, groups, near_dedup

SCHEMA = "doc_id long, text string, row string, word long"


def variants(seed: int, count: int) -> list[tuple]:
    """Made-up texts: families of edited copies, exact copies, short, empty and null texts."""
    rng = random.Random(seed)
    rows, vocabulary = [], [f"w{i}" for i in range(400)]
    for family in range(count):
        words = rng.choices(vocabulary, k=rng.choice([3, 5, 8, 40, 120]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            edited = list(words)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            rows.append(" ".join(edited) if rng.random() < 0.7 else "\t".join(edited).upper())
    rows += [None, None, "", "", " \n", "one", "ONE ", "one two", "w1 " * 3000, "W1\n" * 3000]
    rng.shuffle(rows)
    return [(i, text, None, 7) for i, text in enumerate(rows)]


def shingles(text):
    words = re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def test_copies_match_grouping_by_text(spark):
    rows = variants(1, 60) + [(900 + i, "hot text", None, 1) for i in range(300)]
    by_text = {}
    for doc_id, text, *_ in rows:
        by_text.setdefault(text or "", []).append(doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in by_text.items() for i in ids}
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in exact_dedup.find_copies(docs).collect()} == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in by_text.values())


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a", None, 1)] * 3, SCHEMA)
    assert exact_dedup.drop_copies(docs).count() == 1
    assert {r.group_size for r in exact_dedup.find_copies(docs).collect()} == {3}


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_match_all_pairs(spark, seed):
    rows = variants(seed, 90)
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    label = {i: i for i in sets}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                label[high] = low
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(r) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if find(i) == i)


def test_no_more_parities_than_shingles_differ():
    rng = np.random.default_rng(3)
    for common, own in [(0, 1), (60, 20), (300, 50), (4000, 900)]:
        every = rng.integers(0, 2**63, common + 2 * own, dtype=np.uint64)
        a, b = (near_dedup._signature(part)[1][near_dedup._SIGNATURE_LONGS :] for part in (every[: common + own], every[own:]))
        unequal = sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))
        assert 0 < unequal <= 2 * own


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_copies(docs).count() == exact_dedup.drop_copies(docs).count() == 0
    assert near_dedup.near_duplicates(docs).count() == near_dedup.drop_near_duplicates(docs).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(129, 200), (300, 300)]
    labels = dict(groups.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert labels == {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 130), 200]}
