"""Language identification by prediction by partial matching over bytes.

For each language, a context tree holds how often each byte followed each context of up to three bytes. The code length
of a byte is that of its longest known context, plus an escape for every longer context that has not seen it (escape
method C). The statistics are frozen after training, so each four-byte window has one exact code length per language, and
a text's language is the one that codes it in the fewest bits.

Every labelled language and every window counts. A model that is small enough is broadcast whole. A larger one stays a table
and is broadcast in parts: every part adds its share of the texts' code lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.llm.batches import map_batches
from aidlens.session import cut_lineage

ORDER = 3
# A model of up to this many code lengths (windows times languages, 4 bytes each) is broadcast, and so is a part of a larger one.
MOST_BROADCAST = 1 << 22
UNKNOWN = "und"
_BLOCK_BYTES = 1 << 20


def _windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the lower-cased texts with the three before it, as one number; and where each text starts.

    Three spaces stand before every text.
    """
    data = [b"   " + text.lower().encode("utf-8", "replace") for text in texts]
    sizes = np.array([len(d) for d in data])
    b = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    codes = b.copy()
    for i in range(1, ORDER + 1):
        codes[i:] |= b[:-i] << np.uint32(8 * i)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    inside = np.ones(len(codes), bool)
    for i in range(ORDER):
        inside[starts + i] = False
    return codes[inside], starts - ORDER * np.arange(len(texts))


def _has_letters(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _blocks(texts: list[str]) -> Iterator[slice]:
    """Consecutive slices of about a million characters; a longer text has one for itself."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _BLOCK_BYTES:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            rows.setdefault(lang, []).append(text)
        for lang, texts in rows.items():
            for block in _blocks(texts):
                codes, n = np.unique(_windows(texts[block])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(codes.astype(np.int64)),
                                                  pa.array(n.astype(np.int64))], ["lang", "code", "n"])


class ContextTrees:
    """Frozen code lengths, in bits, of every known window for all languages at once."""

    def __init__(self, counts: dict[int, dict[str, tuple[np.ndarray, np.ndarray]]]):
        """``counts``: by window length and language, the sorted window codes and how often they occur."""
        self.languages = sorted({lang for of in counts.values() for lang in of})
        self._keys, self._bits, self._contexts, self._escapes, self._slots = {}, {}, {}, {}, {}
        for k in range(1, ORDER + 2):
            of = counts[k]
            keys = np.unique(np.concatenate([of[lang][0] for lang in self.languages if lang in of]))
            contexts, place = np.unique(keys >> 8 if k > 1 else keys * 0, return_inverse=True)
            escapes = np.zeros((len(contexts), len(self.languages)), np.float32)
            seen = []
            for i, lang in enumerate(self.languages):
                own, n = of.get(lang, (keys[:0], keys[:0]))
                at = np.searchsorted(keys, own)
                total = np.bincount(place[at], n, len(contexts))
                kinds = np.bincount(place[at], minlength=len(contexts))
                known = kinds > 0
                escapes[known, i] = np.log2((total[known] + kinds[known]) / kinds[known])
                seen.append((at, np.log2((total + kinds)[place[at]] / n)))
            self._contexts[k], self._escapes[k] = contexts, escapes
            bits = self._shorter(k, keys)
            for i, (at, own_bits) in enumerate(seen):
                bits[at, i] = own_bits
            self._keys[k], self._bits[k] = keys, bits
            slots = np.zeros(1 << 18, np.int32)
            slots[self._slot(keys)] = np.arange(len(keys))
            self._slots[k] = slots

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes.astype(np.uint32) * np.uint32(2654435769)) >> np.uint32(14)

    def _shorter(self, k: int, codes: np.ndarray) -> np.ndarray:
        """Bits of windows whose last byte is new to the context: an escape, then the next shorter window."""
        contexts = codes >> 8 if k > 1 else codes * 0
        at = np.minimum(np.searchsorted(self._contexts[k], contexts), len(self._contexts[k]) - 1)
        escape = np.where((self._contexts[k][at] == contexts)[:, None], self._escapes[k][at], np.float32(0))
        return escape + (self.bits(k - 1, codes & ((1 << 8 * (k - 1)) - 1)) if k > 1 else np.float32(8))

    def bits(self, k: int, codes: np.ndarray) -> np.ndarray:
        """Code lengths of the windows' last bytes: one row per window, one column per language."""
        keys = self._keys[k]
        at = self._slots[k][self._slot(codes)]
        rest = np.flatnonzero(keys[at] != codes)  # new windows, and those whose slot another one took
        at[rest] = np.minimum(np.searchsorted(keys, codes[rest]), len(keys) - 1)
        out = self._bits[k][at]
        new = rest[keys[at[rest]] != codes[rest]]
        if len(new):
            out[new] = self._shorter(k, codes[new])
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """For each text the language with the shortest code, and its share of the likelihood."""
        out: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
        which = [i for i, text in enumerate(texts) if self.languages and _has_letters(text)]
        known = [texts[i] for i in which]
        for block in _blocks(known):
            codes, starts = _windows(known[block])
            total = np.add.reduceat(self.bits(ORDER + 1, codes.astype(np.int64)), starts, axis=0, dtype=np.float64)
            best = total.argmin(axis=1)
            share = 1 / np.exp2(np.maximum(total.min(axis=1, keepdims=True) - total, -1000)).sum(axis=1)
            for i, lang, score in zip(which[block], best, share):
                out[i] = (self.languages[lang], float(score))
        return out


class CodeTable:
    """The same code lengths as a table, for models too large to broadcast at once.

    A window's code length is 8 bits, plus the escapes of its contexts, plus what each known suffix of it saves against
    escaping from there. So a text's code length is a sum of ``bits`` over its suffixes and contexts, in any order.
    """

    def __init__(self, counts: DataFrame):
        """``counts``: lang, k, code and n, for the windows of each length k."""
        context = Window.partitionBy("lang", "k", F.shiftright("code", 8))
        sums = counts.select("*", F.sum("n").over(context).alias("total"), F.count("*").over(context).alias("kinds"))
        known = sums.select("lang", "k", "code", F.expr("log2((total + kinds) / n)").alias("own"),
                            F.expr("log2((total + kinds) / kinds)").alias("escape"))
        shorter = known.select("lang", (F.col("k") + 1).alias("k"), F.col("code").alias("suffix"), F.col("own").alias("rest"))
        suffix = F.expr("code & (shiftleft(1L, 8 * (k - 1)) - 1)")
        saved = known.withColumn("suffix", suffix).join(shorter, ["lang", "k", "suffix"], "left").select(
            "lang", _key(F.col("k"), F.col("code")).alias("key"), (F.col("own") - F.col("escape") - F.coalesce("rest", F.lit(8.0))).alias("bits"))
        escapes = known.select("lang", _key(F.col("k") + ORDER + 1, F.shiftright("code", 8)).alias("key"), F.col("escape").alias("bits"))
        self.bits = cut_lineage(saved.unionByName(escapes.dropDuplicates(["lang", "key"])))
        self.languages = sorted(row.lang for row in self.bits.select("lang").distinct().collect())

    def identify(self, docs: DataFrame, text_col: str) -> DataFrame:
        """Add up the code lengths part by part; texts are read once for each part and never shuffled to the model."""
        rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))  # the numbers must stay the same
        texts, languages = rows.select("_row", F.col(text_col).alias("text")), self.languages
        parts = -(-self.bits.count() // MOST_BROADCAST)
        sums = None
        for part in range(parts):
            of_part = self.bits.filter(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).orderBy("key").toArrow()
            shared = docs.sparkSession.sparkContext.broadcast((
                of_part["key"].to_numpy(), np.searchsorted(languages, of_part["lang"].to_pylist()), of_part["bits"].to_numpy().astype(np.float32)))

            def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                keys, langs, bits = shared.value
                for batch in batches:
                    found = [(row, _code_lengths(text, keys, langs, bits, len(languages)).tolist())
                             for row, text in zip(batch.column("_row").to_pylist(), batch.column("text").to_pylist()) if _has_letters(text)]
                    yield pa.RecordBatch.from_arrays([pa.array([row for row, _ in found], pa.int64()),
                                                      pa.array([x for _, x in found], pa.list_(pa.float64()))], ["_row", "bits"])

            added = cut_lineage(map_batches(texts, add, "_row long, bits array<double>"))
            shared.unpersist()  # before the next part takes its place
            sums = added if sums is None else sums.unionByName(added)
        total = sums.groupBy("_row").agg(F.array(*(
            F.struct(F.sum(F.col("bits")[i]).alias("bits"), F.lit(lang).alias("lang")) for i, lang in enumerate(languages))).alias("all"))
        found = total.select("_row", "all", F.array_min("all").alias("best")).select("_row", F.col("best.lang").alias("_lang"), F.expr(
            "1 / aggregate(all, 0D, (sum, x) -> sum + pow(2D, greatest(best.bits - x.bits, -1000D)))").alias("_score"))
        return rows.drop(text_col).join(found, "_row", "left").select(
            *(f"`{name}`" for name in docs.columns if name != text_col),
            F.coalesce("_lang", F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce("_score", F.lit(0.0)).alias("score"))


def _key(kind, code):
    """One number for a window of length ``kind``, or for the context of such windows if ``ORDER + 1`` is added to it."""
    return kind * (1 << 32) + code


def _code_lengths(text: str, keys: np.ndarray, langs: np.ndarray, bits: np.ndarray, languages: int) -> np.ndarray:
    """What the windows and contexts among ``keys``, which are sorted, add to the text's code length in each language."""
    total = np.zeros(languages)
    windows, times = np.unique(_windows([text])[0].astype(np.int64), return_counts=True)
    for k in range(1, ORDER + 2):
        suffixes = windows & ((1 << 8 * k) - 1)
        for codes in (_key(k, suffixes), _key(k + ORDER + 1, suffixes >> 8)):
            start, end = np.searchsorted(keys, codes), np.searchsorted(keys, codes, "right")
            n = end - start
            at = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
            total += np.bincount(langs[at], np.repeat(times, n) * bits[at], languages)
    return total


def train(labelled: DataFrame) -> ContextTrees | CodeTable:
    """The model of all rows of ``labelled`` (lang, text); rows without a language or text do not count."""
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    windows = map_batches(rows, _count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    shorter = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col("code").bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("code"))
                                  for k in range(1, ORDER + 2)))).alias("window")
    counts = windows.select("lang", "n", shorter).groupBy("lang", "window").agg(F.sum("n").alias("n"))
    counts = counts.select("lang", "window.k", "window.code", "n").persist()
    kinds, languages = counts.agg(F.approx_count_distinct(F.xxhash64("k", "code")), F.approx_count_distinct("lang")).first()
    if kinds * languages > MOST_BROADCAST:
        table = CodeTable(counts)
        counts.unpersist()
        return table
    table = counts.toArrow()
    counts.unpersist()
    by: dict[int, dict[str, tuple[np.ndarray, np.ndarray]]] = {k: {} for k in range(1, ORDER + 2)}
    if not table.num_rows:
        trees = ContextTrees.__new__(ContextTrees)
        trees.languages = []
        return trees
    names = pa.concat_arrays(table.column("lang").chunks).dictionary_encode()
    lang, (k, code, n) = names.indices.to_numpy(), (table.column(i).to_numpy() for i in (1, 2, 3))
    order = np.lexsort((code, lang, k))
    lang, k, code, n = lang[order], k[order], code[order], n[order]
    ends = [*(np.flatnonzero((np.diff(lang) != 0) | (np.diff(k) != 0)) + 1), len(k)]
    for start, end in zip([0, *ends], ends):
        by[int(k[start])][names.dictionary[lang[start]].as_py()] = code[start:end], n[start:end]
    return ContextTrees(by)


def identify(docs: DataFrame, trees: ContextTrees | CodeTable, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with lang_pred and score (0 to 1) in its place.

    A text that is null or has no letter gets ``und`` and 0. Of languages that code a text equally well, the first by
    name wins.
    """
    if isinstance(trees, CodeTable):
        return trees.identify(docs, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.predict(batch.column(text_col).to_pylist())
            others = [name for name in batch.schema.names if name != text_col]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in others), pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())],
                [*others, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text_col)
    return map_batches(docs, predict, f"{fields}, lang_pred string, score double")
