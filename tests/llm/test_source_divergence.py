"""The audit of word use against direct arithmetic over all terms, on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from aidlens.llm import source_divergence

SCHEMA = "text string, lang string, source string, term string, n int"


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(rows):
    held, uses = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source, *_ in rows:
        found = terms(text)
        held[lang or ""].update(set(found))
        uses[lang or ""][source or ""].update(found)
    out = set()
    for lang, sources in uses.items():
        kept = [t for t, n in held[lang].items() if n >= 10]

        def prices(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: prices(c) for s, c in sources.items()}, prices(sum(sources.values(), Counter()))
        value = lambda a, b: (a - b) ** 2 // (a + b)
        for source, counts in sources.items():
            pairs = [(-sum(value(p[source][t], p[s][t]) for t in kept), s.encode(), s) for s in sources if s != source]
            marks = [(-value(p[source][t], q[t]), t.encode(), t) for t in kept if counts[t] and p[source][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(marks)[:10])):
                out |= {(lang, source, part, item, -v, rank) for rank, (v, _, item) in enumerate(items, 1)}
    return out


def test_audit_matches_direct_arithmetic(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in "abcdefghij" for b in ("", "x", "Y", "é", "É", "ß")]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "fr", "fr", None]), rng.choice(["s1", "s2", "s3", "Z", None])
        words = rng.choices(vocabulary, [1 / (1 + (j + len(source or "")) % 60) for j in range(60)], k=rng.choice([0, 3, 50]))
        rows.append(("9 ".join(words), lang, source, "clash", 1))
    rows += [(None, "en", "none", None, 1), ("rare words", "xx", "a", None, 1), ("12 3", "xx", "b", None, 1), ("one", "yy", "a", None, 1)]
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 7)
    found = source_divergence.audit(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(rows)


def test_tiles_add_up_to_every_term(monkeypatch):
    rng = np.random.default_rng(4)
    counts, totals, kept = rng.poisson(3, (200, 5)), [700, 650, 10**13, 600, 599], 5000
    price = [[1 + 10**9 * (n + 2) // (total + 2 * kept) for n in counts[:, s].tolist()] for s, total in enumerate(totals)]
    expected = {(a, b): sum((p - q) ** 2 // (p + q) for p, q in zip(price[a], price[b])) for b in range(5) for a in range(b)}
    monkeypatch.setattr(source_divergence, "TILE", 9)
    assert source_divergence.joint_prices(counts, totals, kept) == expected


def test_counts_survive_a_full_memory(monkeypatch):
    monkeypatch.setattr(source_divergence, "COUNTS_IN_MEMORY", 2)
    batch = pa.record_batch({"lang": ["x", "x"], "source": ["s", "s"], "text": ["a b b", "b c"]})
    found = Counter()
    for part in source_divergence._count(iter([batch, batch])):
        for row in part.to_pylist():
            found[row["term"], "n"] += row["n"]
            found[row["term"], "docs"] += row["docs"]
    assert found == {("a", "n"): 2, ("a", "docs"): 2, ("b", "n"): 6, ("b", "docs"): 4, ("c", "n"): 2, ("c", "docs"): 2}


def test_empty_table(spark):
    assert source_divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0
