"""Languages, tokens, packing, toxicity and the corpus pipeline: held-out accuracy, exact round trips, whole results."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aidlens.llm import jobs, language, packing, tokens, toxicity
from aidlens.llm.words import token_ids, tokenizer
from tests.conftest import data_root

# Made-up texts with unusual characters, white space and special tokens' strings.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "A  b\tc\r\nd", "it's  we'll\n\n x", "<|endoftext|> end", "Ǆ ŉ İstanbul ß", "naïve café ½ x² ª",
             "日本語 text 🙂", "a b\u0085c\u001cd", "x" * 30_000, "one two " * 5_000, "a,b!!c ... 12345 don't", " lead and trail "]


def odd_table(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(1, "", "repeated id")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_language_of_held_out_documents(spark, mid_dir):
    known = {r.doc_id: r.lang for r in jobs.documents(spark, mid_dir).select("doc_id", "lang").collect()}
    found = [r for r in jobs.languages(spark, mid_dir).collect() if r.held_out and known[r.doc_id] and r.lang_pred != "und"]
    assert len(found) > 100
    assert np.mean([r.lang_pred == known[r.doc_id] for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_texts(spark):
    train = spark.createDataFrame([("aa", "lorem ipsum dolor " * 9), ("bb", "zwei kurze worte " * 9), (None, "x"), ("aa", None)], "lang string, text string")
    trees = language.train(train)
    texts = [None, "", "12 + 3", "½ ²", "dolor", "worte"]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.lang_pred for r in language.identify(asked, trees).orderBy("doc_id").collect()] == ["und"] * 4 + ["aa", "bb"]
    assert {r.lang_pred for r in language.identify(asked, language.train(train.limit(0))).collect()} == {"und"}


def test_rare_languages_are_kept(spark):
    train = spark.createDataFrame([("aa", "lorem ipsum dolor " * 200_000), ("bb", "zwei kurze worte " * 9)], "lang string, text string")
    asked = spark.createDataFrame([(1, "dolor"), (2, "worte")], "doc_id long, text string")
    assert {(r.doc_id, r.lang_pred) for r in language.identify(asked, language.train(train)).collect()} == {(1, "aa"), (2, "bb")}


def test_large_language_models_give_the_same_result(spark, small_dir, monkeypatch):
    docs = jobs.documents(spark, small_dir).select("doc_id", "lang", "text")
    asked = docs.drop("lang").union(odd_table(spark).select("doc_id", "text"))
    small = language.identify(asked, language.train(docs.filter("doc_id % 2 = 0")))
    monkeypatch.setattr(language, "MOST_BROADCAST", 10_000)
    table = language.train(docs.filter("doc_id % 2 = 0"))
    assert table.bits.count() > 2 * language.MOST_BROADCAST  # so it is broadcast in several parts
    large = language.identify(asked, table)
    assert large.columns == small.columns
    pairs = list(zip(*(sorted(table.collect()) for table in (small, large)), strict=True))
    assert all((a.doc_id, a.lang_pred) == (b.doc_id, b.lang_pred) and abs(a.score - b.score) < 0.01 for a, b in pairs)


def test_tokens_equal_the_tokenizer(spark, small_dir):
    path = jobs.tokenizer_path(jobs.WORD_TOKENIZER)
    docs = odd_table(spark).select("doc_id", "text").union(jobs.documents(spark, small_dir).select(F.col("doc_id") + 1000, "text"))
    expected = set()
    for doc_id, text in docs.collect():
        ids = token_ids(path, text or "")
        back = tokenizer(path).decode(ids, skip_special_tokens=False)
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), back)]
        expected.add((doc_id, len(ids), *sha))
    assert {tuple(r) for r in tokens.encode_texts(docs, path, digests=True).collect()} == expected
    ids = tokens.encode_texts(docs, path).select("doc_id", F.expr("cast(filter(split(ids, ' '), x -> x <> '') as array<int>)").alias("ids"), "decoded")
    back = tokens.decode_ids(ids.filter("doc_id <> 1").select("doc_id", "ids"), path).join(ids, "doc_id")
    assert back.filter("text <> decoded").count() == 0


def test_fill_finds_the_fullest_set():
    rng = random.Random(4)
    for _ in range(200):
        counts = {rng.randrange(1, 15): rng.randrange(1, 3) for _ in range(4)}
        lengths = [size for size, n in counts.items() for _ in range(n)]
        capacity = rng.randrange(1, 30)
        sums = {sum(c) for r in range(len(lengths) + 1) for c in itertools.combinations(lengths, r)}
        uses = packing.fill(counts, capacity)
        assert all(n <= counts[size] for size, n in uses.items())
        assert sum(size * n for size, n in uses.items()) == max(s for s in sums if s <= capacity)


def test_plain_texts_are_encoded_whole_with_the_tokenizers_ids(monkeypatch):
    path, rng = jobs.tokenizer_path(jobs.BYTE_TOKENIZER), random.Random(1)
    # Made-up texts of word parts, signs and single white-space characters.
    parts = ["we'll", "it's", "'Str", "aße", "año", "12", "3.5", "--", "¿qué?"]
    texts = ["".join(rng.choice(parts) + rng.choice(" \n\t\r") + rng.choice(parts[5:]) for _ in range(20)) for _ in range(200)]
    expected = [packing._as_bytes(packing.token_ids(path, text)) for text in texts]
    monkeypatch.setattr(packing, "token_ids", None)  # the slower encoder is not needed for these
    assert [packing._encode(path, text) for text in texts] == expected


def test_packing_holds_every_token_once(spark, small_dir):
    path = jobs.tokenizer_path(jobs.BYTE_TOKENIZER)
    docs = odd_table(spark).filter("ids = 'x'").select("doc_id", "text").union(jobs.documents(spark, small_dir).select(F.col("doc_id") + 1000, "text"))
    rows, by_doc, by_sequence = packing.pack(docs, path).collect(), {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    texts = dict(docs.collect())
    assert by_doc.keys() == texts.keys()
    for doc_id, parts in by_doc.items():
        ids, at = np.array([*token_ids(path, texts[doc_id] or ""), 0], "<u4"), 0
        for r in sorted(parts, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    used = 0
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.SEQUENCE_TOKENS
        used += at
    assert used > 0.98 * packing.SEQUENCE_TOKENS * (len(by_sequence) - 1)
    assert packing.pack(docs.limit(0), path).count() == 0


def test_toxicity_of_unseen_documents(spark):
    """On the largest table: the smaller ones label only a few dozen toxic documents, too few to learn four languages from."""
    folder = os.path.join(data_root(), "sf0.1")
    docs = jobs.documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic").dropna()
    chain = toxicity.fit(docs, labels.filter("doc_id % 3 <> 0"), jobs.TOXICITY_CATEGORIES)
    unseen = toxicity.classify(docs, chain).join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    toxic, clean = [r for r in unseen if r.toxic], [r for r in unseen if not r.toxic]
    assert toxic and np.mean([r.rejected for r in toxic]) > 0.9
    assert np.mean([r.rejected for r in clean]) < 0.02


def test_toxicity_of_odd_rows(spark):
    docs = odd_table(spark)
    chain = toxicity.fit(docs, spark.createDataFrame([(1, None), (99, 1)], "doc_id long, toxic int"), ["toxic"])
    assert {r.p_toxic for r in toxicity.classify(docs, chain).collect()} == {0.5}
    assert toxicity.classify(docs.limit(0), chain).count() == toxicity.drop_toxic(docs.limit(0), chain).count() == 0


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda stage: stage[0])
def test_stages_keep_the_columns(spark, small_dir, stage):
    docs = jobs.documents(spark, small_dir)
    kept = stage[1](spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert 0 < kept.count() <= docs.count()
    assert stage[1](spark, docs.limit(0), small_dir).count() == 0


def test_pipeline_packs_what_it_keeps(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    kept, whole = packed.select("doc_id").distinct().count(), jobs.documents(spark, small_dir).count()
    assert whole / 2 < kept < whole
    assert packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).filter("n <> all").count() == 0
