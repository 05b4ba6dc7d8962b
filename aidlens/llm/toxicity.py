"""Toxicity classification by a chain of linear models.

A document's features are chosen five-byte windows of its lower-cased text: whether each is present, and how often for the
text's length. Categories are predicted one after the other, and each model also sees the probabilities of the earlier
categories. In training those come from models that did not see the row (out of fold), so later models learn how far to
trust them.

The chain is fitted on a sample of at most ``SAMPLE_ROWS`` labelled documents, chosen by a hash of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.llm.batches import map_batches
from aidlens.session import cut_lineage

SAMPLE_ROWS = 20_000
WINDOWS_PER_CATEGORY = 200
LEAST_DOCUMENTS = 3
FOLDS = 3
REJECT_FROM = 0.5
_WINDOW = 5
# Characters of text whose windows are counted at once: they take some 50 times as many bytes.
SLICE_LENGTH = 1 << 18


def windows(text: str | None) -> np.ndarray:
    """All five-byte windows of the lower-cased text, with white space as spaces and one at either end."""
    data = f" {text or ''} ".lower().replace("\n", " ").replace("\t", " ").encode("utf-8", "replace")
    b = np.frombuffer(data, np.uint8).astype(np.uint64)
    size = max(0, len(b) - _WINDOW + 1)
    out = np.zeros(size, np.uint64)
    for i in range(_WINDOW):
        out = (out << np.uint64(8)) | b[i : i + size]
    return out


class Features:
    """The chosen windows that a text has: their places, and values for each."""

    def __init__(self, chosen: list[int]):
        self.codes = np.array(sorted(chosen), np.uint64)
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Places and values: 1 for presence; then, after all of those, n / (n + 1) for n occurrences in 1000 bytes."""
        every = windows(text)
        codes, n = np.unique(every[self._maybe[self._slot(every)]], return_counts=True)
        if not len(self.codes) or not len(codes):
            return np.empty(0, np.int64), np.empty(0)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        at, n = at[known], n[known]
        return np.concatenate([at, at + len(self.codes)]), np.concatenate([np.ones(len(at)), n / (n + len(every) / 1000)])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 150, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression with a squared penalty by accelerated gradient steps; the last weight is the constant."""
    if not len(x):
        return np.zeros(x.shape[1] + 1)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    vector = np.ones(x.shape[1], np.float32)
    for _ in range(8):  # largest eigenvalue of x'x by power iteration: the steepest curvature
        vector = x.T @ (x @ vector)
        curvature = np.linalg.norm(vector)
        vector /= curvature
    rate = 1 / (0.3 * curvature + penalty)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slope = x.T @ (_sigmoid(x @ ahead) - y).astype(np.float32) + penalty * ahead
        following = ahead - rate * slope
        ahead = following + step / (step + 3) * (following - weights)
        weights = following
    return weights


@dataclass
class Chain:
    """The fitted models in order; model i takes the features and i earlier probabilities."""

    categories: list[str]
    features: Features
    weights: list[np.ndarray]

    def predict(self, text: str | None) -> list[float]:
        at, values = self.features(text)
        known: list[float] = []
        for w in self.weights:
            known.append(float(_sigmoid(w[at] @ values + w[2 * len(self.features.codes) : -1] @ np.array(known) + w[-1])))
        return known


def _labelled_windows(categories: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            labels = np.array([batch.column(c).to_pylist() for c in categories], np.float64)
            slice_no = np.cumsum([len(text.as_py() or "") for text in texts]) // SLICE_LENGTH
            starts = np.flatnonzero(np.diff(slice_no, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(texts)]):
                own = [np.unique(windows(text.as_py())) for text in texts[start:end]]
                row = np.repeat(np.arange(start, end), [len(o) for o in own])
                codes, place = np.unique(np.concatenate(own), return_inverse=True)
                hits = [np.bincount(place, labels[i][row], len(codes)) for i in range(len(categories))]
                columns = [codes.astype(np.int64), np.bincount(place, minlength=len(codes)), *hits]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["code", "n", *categories])

    return count


def fit(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Chain:
    """A chain for ``categories``, columns of ``labels`` (doc_id and 0 or 1 each), in the order given.

    Labels that are null, or without a document, do not count. Without any usable row every probability is 0.5.
    """
    usable = labels.select("doc_id", *(F.col(c).cast("int").alias(c) for c in categories)).dropna()
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    rows = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    sizes = rows.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in categories)).first()
    total, positive = sizes[0], dict(zip(categories, sizes[1:]))
    schema = ", ".join(f"`{c}` long" for c in ["code", "n", *categories])
    counts = map_batches(rows, _labelled_windows(categories), schema).groupBy("code").agg(*(F.sum(c).alias(c) for c in ["n", *categories]))
    counts = cut_lineage(counts.filter(F.col("n") >= LEAST_DOCUMENTS))
    chosen: set[int] = set()
    for c in categories:
        # How often the window comes with the category, times the logarithm of how much more often than by chance.
        lift = F.log(F.col(c) * F.lit(float(total)) / (F.col("n") * F.lit(float(max(positive[c], 1)))))
        score = F.col(c) * lift
        chosen |= {row.code for row in counts.filter(F.col(c) > 0).orderBy(score.desc(), "code").limit(WINDOWS_PER_CATEGORY).collect()}
    features = Features(list(chosen))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()) for text in batch.column("text")]
            yield batch.drop_columns(["text"]).append_column("at", pa.array([at for at, _ in found], pa.list_(pa.int64()))).append_column(
                "value", pa.array([value for _, value in found], pa.list_(pa.float64())))

    design = ", ".join(["doc_id long", *(f"`{c}` int" for c in categories), "at array<long>, value array<double>"])
    found = map_batches(rows, project, design).toArrow().sort_by("doc_id")
    x = np.zeros((found.num_rows, 2 * len(features.codes)), np.float32)
    for i, (at, value) in enumerate(zip(found.column("at"), found.column("value"))):
        x[i, at.values.to_numpy()] = value.values.to_numpy()
    fold, weights = np.arange(len(x)) % FOLDS, []
    for c in categories:
        y = (found.column(c).to_numpy() > 0).astype(np.float32)
        weights.append(fit_linear(x, y))
        if c != categories[-1]:
            unseen = np.zeros((len(x), 1), np.float32)
            for k in range(FOLDS):
                w = fit_linear(x[fold != k], y[fold != k])
                unseen[fold == k, 0] = _sigmoid(x[fold == k] @ w[:-1] + w[-1])
            x = np.hstack([x, unseen])
    return Chain(categories, features, weights)


def classify(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, a probability per category, and ``rejected`` by that of the last category.

    A null text counts as empty.
    """
    shared, names = docs.sparkSession.sparkContext.broadcast(chain), [f"p_{c}" for c in chain.categories]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([shared.value.predict(text.as_py()) for text in batch.column("text")]).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.T), pa.array(found[:, -1] >= REJECT_FROM)],
                                             ["doc_id", *names, "rejected"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, predict, ", ".join(["doc_id long", *(f"`{n}` double" for n in names), "rejected boolean"]))


def drop_toxic(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the chain's last category does not reject, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            yield batch.filter(pa.array([shared.value.predict(text.as_py())[-1] < REJECT_FROM for text in texts], pa.bool_()))

    return map_batches(docs, keep, docs.schema)
