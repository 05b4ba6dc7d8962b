"""Top-k search, URL lists and licence notices on small invented rows."""

from __future__ import annotations

import re
from datetime import datetime

import numpy as np
import pytest

from aidlens.llm import jobs, license_scan, top_k, url_filter


@pytest.mark.parametrize("shard_rows", [16_384, 150])
def test_top_k_matches_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(top_k, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 40)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (700, 6)).astype(float)
    vectors[100:400] = vectors[100]  # many equal vectors, so many ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (901, [1.0, None] * 3, "x"), (902, [float("nan")] * 6, "x")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, shard string")
    found = {}
    for r in top_k.top_k(table, table.filter("vec_id % 10 = 0"), 20).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    scores = vectors @ vectors.T
    assert sorted(found) == list(range(0, 700, 10))
    for q, best in found.items():
        order = [i for i in np.lexsort((np.arange(700), -scores[q])) if i != q][:20]
        assert [best[r + 1] for r in range(20)] == [(i, scores[q, i]) for i in order]


def test_ball_tree_rules_out_inner_balls():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(40, 8)).repeat(400, axis=0) * 10 + rng.normal(size=(16_000, 8))  # 40 clusters
    tree, asked = top_k.BallTree(np.arange(16_000), vectors), np.arange(0, 16_000, 100)
    found = {q: (ids.tolist(), scores) for q, ids, scores in tree.search(asked, vectors[asked], 20, np.full(len(asked), -np.inf))}
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -np.inf
    assert all(found[q][0] == np.argsort(-own)[:20].tolist() for q, own in zip(asked, scores))
    assert tree.bounds_taken < len(asked) * len(tree.leaves)
    tree.bounds_taken = 0
    assert not list(tree.search(asked, vectors[asked], 20, np.full(len(asked), 1e9)))
    assert tree.bounds_taken == len(asked)  # the root alone rules the tree out


def test_top_k_of_embeddings_in_steps(spark, small_dir):
    rows = {r.vec_id: np.floor(np.array(r.embedding, np.float64) * 64) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
            if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)}
    ids = np.array(sorted(rows))
    vectors, expected = np.array([rows[i] for i in ids]), set()
    for q in ids[ids % 20 == 0]:
        scores = vectors @ rows[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]
        expected |= {(int(q), rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in jobs.nearest_embeddings(spark, small_dir).collect()} == expected


def test_top_k_of_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in top_k.top_k(table, table.filter("vec_id = 0")).orderBy("rank").collect()] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert top_k.top_k(table.limit(0), table.limit(0)).count() == 0


def day(n):
    return datetime(2024, 1 + n // 28, 1 + n % 28)


def test_urls_are_judged_by_the_entries_of_their_day(spark):
    events = spark.createDataFrame([
        ("bad.example", "spam", "add", day(10)), ("bad.example", "spam", "remove", day(40)), ("bad.example", "spam", "add", day(90)),
        ("ok.example/x/y", "adult", "add", day(5)), ("ok.example/x/y", "adult", "add", day(6)), (None, "spam", "add", day(1)),
        ("once.example", "spam", "add", day(7)), ("once.example", "spam", "remove", day(7)),
    ], "entry string, category string, action string, changed_at timestamp")
    pages = [("http://BAD.example/a", 9, False), ("http://www.bad.example:80/a?q", 10, True), ("https://u@bad.example", 39, True),
             ("http://bad.example/", 40, False), ("http://a.b.bad.example/", 95, True), ("http://bad.example./a", 95, True), ("http://notbad.example/", 95, False),
             ("http://ok.example/x/y/z", 20, True), ("http://ok.example/x", 20, False), ("http://once.example/", 8, False),
             (None, 20, False), ("", 20, False), ("no url", 20, False), ("http://bad.example/", None, False)]
    rows = [(i, url, None if n is None else day(n), "e") for i, (url, n, _) in enumerate(pages)]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, entry string")
    found = {r.page_id: r for r in url_filter.judge(captures, events).collect()}
    assert [found[i].blocked for i in range(len(pages))] == [blocked for *_, blocked in pages]
    assert found[7].entries == ["ok.example/x/y"] and found[7].categories == ["adult"]
    assert url_filter.judge(captures.limit(0), events).count() == 0
    assert url_filter.judge(captures, events.limit(0)).filter("blocked").count() == 0


def test_urls_match_entries_with_long_paths(spark):
    events = spark.createDataFrame([("deep.example/a/b/c/d/e", "spam", "add", day(1))], "entry string, category string, action string, changed_at timestamp")
    urls = ["http://deep.example/a/b/c/d/e", "http://deep.example/a/b/c/d/e/f/g?q", "http://deep.example/a/b/c/d", "http://deep.example"]
    captures = spark.createDataFrame([(i, url, day(2)) for i, url in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    assert [r.blocked for r in url_filter.judge(captures, events).orderBy("page_id").collect()] == [True, True, False, False]


def test_license_notices_are_found_anywhere(spark):
    filler = " ".join(f"word{i}" for i in range(5000))
    texts = [f"{filler}\nAll rights reserved.", f"(Released under the MIT-License) {filler}", f"{filler} licensed  UNDER CC BY\nNC 4.0 {filler}",
             "all rights", "", None, filler, "licensed under the GNU General Public License, version 3"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    found = license_scan.scan(docs, license_scan.notices(spark))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(0, "all-rights-reserved"), (1, "MIT"), (2, "CC-BY-NC-4.0"), (7, "GPL-3.0")}
    assert license_scan.scan(docs.limit(0), license_scan.notices(spark)).count() == 0


def test_standard_license_wording_is_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n"
           "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
           "are met:\n1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce "
           "the above copyright notice in the documentation and/or other materials provided with the distribution.\n{}\nTHIS SOFTWARE IS PROVIDED BY")
    full = {r.license: r.text for r in license_scan.notices(spark).collect() if len(r.text) > 5000}
    cases = [(license_scan.WORDINGS["MIT"], {"MIT"}), (gnu.format("", 3), {"GPL-3.0"}), (gnu.format("", 2), {"GPL-2.0"}),
             (gnu.format("Lesser ", 3), {"LGPL-3.0"}), (bsd.format(""), {"BSD", "BSD-2-Clause"}),
             (bsd.format("3. Neither the name of the copyright holder nor"), {"BSD", "BSD-3-Clause"}),
             ("/* SPDX-License-Identifier: MIT */", {"MIT"}),
             ("# SPDX-License-Identifier: mit\n# SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: apache-2.0", {"MIT", "Apache-2.0"}),
             ("# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-2-Clause\nimport os", {"GPL-2.0", "BSD-2-Clause"}),
             *((text[len(text) // 20:], {name}) for name, text in full.items())]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {i: set() for i in range(len(cases))}
    for r in license_scan.scan(docs, license_scan.notices(spark)).collect():
        found[r.doc_id].add(r.license)
    assert len(full) == 7
    assert found == {i: names for i, (_, names) in enumerate(cases)}


def test_retrieved_licenses_equal_a_full_comparison(spark):
    """Every template against every place of texts that hold altered copies of it, an invented mixture of real wording."""
    rng = np.random.default_rng(8)
    templates = [r for r in license_scan.notices(spark).collect() if len(r.text) < 2000]
    texts = []
    for i in range(150):
        words = [f"w{n}" for n in rng.integers(0, 400, rng.integers(0, 300))]
        copy = templates[i % len(templates)].text.split()
        for _ in range(i // len(templates)):
            copy[rng.integers(len(copy))] = "altered"
        at = rng.integers(len(words) + 1)
        texts.append(" ".join(words[:at] + copy + words[at:]))

    def words_of(text):
        return re.sub(r"[\W_]+", " ", text.lower()).split()

    def shingles(words):
        return {tuple(words[i : i + 3]) for i in range(len(words) - 2)}

    expected = set()
    for i, text in enumerate(texts):
        words = words_of(text)
        for r in templates:
            own = shingles(words_of(r.text))
            told = r.telling is None or f" {' '.join(words_of(r.telling))} " in f" {' '.join(words)} "
            if told and len(own & shingles(words)) >= license_scan.CONTAINED * len(own):
                expected.add((i, r.license))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = license_scan.notices(spark).filter("length(text) < 2000")
    assert len(expected) > 60
    assert {(r.doc_id, r.license) for r in license_scan.scan(docs, table).collect()} == expected
