"""The similarity join against all pairs, on small invented texts."""

from __future__ import annotations

import random

import pytest

from aidlens.llm import jaccard_join
from tests.llm.test_dedup import SCHEMA, shingles, variants


def expected_groups(rows):
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    label = {i: i for i in sets}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                label[high] = low
    return {(i, len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("part_shingles", [1 << 21, 700])
def test_groups_match_all_pairs(spark, monkeypatch, part_shingles):
    """Small parts divide the clusters, so that pivots and searches across parts take part."""
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", part_shingles)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 2)
    rng, rows = random.Random(3), variants(4, 90)
    source = rng.choices([f"v{i}" for i in range(300)], k=90)
    chain = list(source)
    for i in range(60):  # made-up copies of one text, some of them edited ever further
        base = chain if i % 3 else list(source)
        base[rng.randrange(90)] = f"x{i}"
        rows.append((len(rows), " ".join(base), None, 7))
    assert {tuple(r) for r in jaccard_join.linked_documents(spark.createDataFrame(rows, SCHEMA)).collect()} == expected_groups(rows)


def test_linked_sets_share_a_fifth_within_their_prefixes():
    rng = random.Random(1)
    for size in [1, 2, 4, 5, 9, 40, 133]:
        for _ in range(50):
            common = rng.sample(range(10**6), size)
            own = rng.randrange(size // 4 + 1)
            a, b = sorted(common), sorted({*common, *rng.sample(range(10**6, 2 * 10**6), own), *rng.sample(range(10**6), own)})
            if 100 * len({*a} & {*b}) >= 80 * len({*a} | {*b}):
                shared = {*a[: jaccard_join.prefix_length(len(a))]} & {*b[: jaccard_join.prefix_length(len(b))]}
                assert len(shared) >= max(1, min(len(a), len(b)) // 5)


def test_empty_table(spark):
    assert jaccard_join.linked_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_rows_keep_their_own_group(spark):
    rows = [(1, "a b c d e f", None, 7)] * 3 + [(2, "A b c d e f", None, 7), (3, None, None, 7)]
    found = jaccard_join.linked_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1)] * 3 + [(2, 2, 1), (3, 0, 3)]
