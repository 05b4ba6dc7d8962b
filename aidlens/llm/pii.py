r"""Personal data in texts: e-mail and IP addresses, card and phone numbers, also when they are disguised.

The base patterns run on the text as it is, leftmost match first, without overlaps within a kind. Matches that fail a
kind's test are dropped without another try:

* email ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+``
* ip ``[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)`` with parts of at most 255
* card ``[0-9]([\x20-]?[0-9])+`` with 13 to 19 digits that pass the Luhn test
* phone ``\+[0-9][\x20().0-9-]+[0-9]`` with 9 to 15 digits

For disguises, transducers rewrite a copy of the text: look-alike letters and digits become ASCII, three or more spelled
digits in a row become digits, and bracketed or spoken signs, as in "name (at) host dot tld" or "name<@>host(.)tld", become
plain ones. Each rewrite
records its place, so a match in the copy maps back to the exact source characters. A disguised match is added where no base
match lies; a disguised e-mail address also takes the place of base matches that are parts of it.

Every at and dot of a candidate can be plain, bracketed or spoken. Only a spoken at needs a disguised dot in its candidate:
with plain dots alone, as in "read more at example.org", it is nearly always the preposition.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.llm.batches import map_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    """Matches around each @, whose name part is the whole run of allowed characters before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def _is_ip(found: str) -> bool:
    parts = [part.lstrip("0") for part in found.split(".")]
    return all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts)


def _is_card(found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()] if len(found) < 40 else []
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(c.isdigit() for c in found) <= 15


_NUMBERS = (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone))


def base_spans(text: str) -> dict[str, list[Span]]:
    """The spans, as code points with an exclusive end, that the base patterns find, by kind."""
    found = {"email": list(_emails(text))}
    digits = re.search("[0-9]", text)
    for kind, pattern, holds in _NUMBERS:
        found[kind] = [m.span() for m in pattern.finditer(text) if holds(m[0])] if digits else []
    return found


# Letters of other scripts that look like ASCII letters.
_LOOK_ALIKES = dict(zip("АВЕЅІЈКМНОРСТУХасеіјорѕухΑΒΕΖΗΙΚΜΝΟΡΤΥΧοι", "ABESIJKMHOPCTYXaceijopsyxABEZHIKMNOPTYXoi"))
_DIGIT_WORDS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789")) | {"oh": "0"}
_DIGIT_WORD = "|".join(_DIGIT_WORDS)
_SPELLED = re.compile(rf"(?i)\b(?:{_DIGIT_WORD})(?:[ -](?:{_DIGIT_WORD})){{2,}}\b")
_MARK = r"at|dot|@|\."
_SIGN = re.compile(rf"(?i) ?(?:\(({_MARK})\)|\[({_MARK})\]|\{{({_MARK})\}}|<({_MARK})>) ?")
_BRACKETED = rf" ?(?:\((?:{_MARK})\)|\[(?:{_MARK})\]|\{{(?:{_MARK})\}}|<(?:{_MARK})>) ?"
_ANY_SIGN = re.compile(rf"(?i)[@.]| (?:at|dot) |{_BRACKETED}")
_CHAIN = re.compile(rf"(?i)[A-Za-z0-9_%+-]++(?:(?:{_ANY_SIGN.pattern[4:]})[A-Za-z0-9_%+-]++)++")
# An address that a plain country or short domain ending completes: a "dot" behind it is a word.
_ENDED = re.compile(r"@[A-Za-z0-9.-]+\.[A-Za-z]{2,3}\Z")
# A disguise needs one of these: a character beyond Latin, a bracketed sign, a spoken dot or a digit word.
_HINT = re.compile(rf"(?i)[^\x00-ɏ‐-‧]|[(\[{{<](?:{_MARK})[)\]}}>]| dot |\b(?:{_DIGIT_WORD})[ -](?:{_DIGIT_WORD})\b")


def _ascii(char: str) -> str:
    """The ASCII character that ``char`` looks like, or itself."""
    if char in _LOOK_ALIKES:
        return _LOOK_ALIKES[char]
    digit = unicodedata.decimal(char, None)
    plain = str(digit) if digit is not None else unicodedata.normalize("NFKC", char)
    return plain if len(plain) == 1 and plain < "\x7f" else char


def _is_dot(sign: str) -> bool:
    return "dot" in sign or "." in sign


def _spoken_signs(text: str) -> Iterator[tuple[int, int, str]]:
    """The spoken signs in chains of words and signs, with the plain ones for them.

    An at belongs to a host if a dot follows the next word. Of two such in a row, the first is a preposition.
    """
    for chain in _CHAIN.finditer(text):
        signs = [(m.start(), m.end(), m[0].lower()) for m in _ANY_SIGN.finditer(text, *chain.span())]
        if not any(sign != "." and _is_dot(sign) for *_, sign in signs):
            continue
        later = False  # whether the next at has a host
        for i in range(len(signs) - 1, -1, -1):
            start, end, sign = signs[i]
            if sign == " dot " and _ENDED.search(text, chain.start(), start):
                continue
            if sign == " dot ":
                yield start, end, "."
            elif not _is_dot(sign):
                host = i + 1 < len(signs) and _is_dot(signs[i + 1][2])
                if sign == " at " and host and not later:
                    yield start, end, "@"
                later = host


class Rewritten:
    """A text after rewrites, with the way back: each rewrite keeps its start in the copy and its source span."""

    def __init__(self, text: str, rewrites: list[tuple[int, int, str]]):
        parts, self._starts, self._sources, at, size = [], [0], [(0, 0, False)], 0, 0
        for start, end, new in sorted(rewrites):
            if start < at:
                continue
            parts += [text[at:start], new]
            size += start - at
            self._starts += [size, size + len(new)]
            self._sources += [(start, end, True), (end, end, False)]
            size, at = size + len(new), end
        self.text = "".join([*parts, text[at:]])

    def source(self, start: int, end: int) -> Span:
        """The source characters behind a span of the copy."""
        first, last = bisect_right(self._starts, start) - 1, bisect_right(self._starts, end - 1) - 1
        low, _, whole = self._sources[first]
        base, high, whole_end = self._sources[last]
        return (low if whole else low + start - self._starts[first]), (high if whole_end else base + end - self._starts[last])


def disguised_spans(text: str) -> dict[str, list[Span]]:
    """Spans that the base patterns find only after the disguises are rewritten."""
    if not _HINT.search(text):
        return {}
    rewrites = [(m.start(), m.end(), new) for m in re.finditer("[^\x00-ɏ‐-‧]", text) if (new := _ascii(m[0])) != m[0]]
    plain = Rewritten(text, rewrites)  # one character for one: offsets stay
    second = [(m.start(), m.end(), "." if _is_dot(m[0].lower()) else "@") for m in _SIGN.finditer(plain.text)]
    second += _spoken_signs(plain.text)
    for m in _SPELLED.finditer(plain.text):
        words = list(re.finditer("[A-Za-z]+", m[0]))
        for i, word in enumerate(words):
            end = words[i + 1].start() if i + 1 < len(words) else word.end()
            second.append((m.start() + word.start(), m.start() + end, _DIGIT_WORDS[word[0].lower()]))
    if not rewrites and not second:
        return {}
    copy = Rewritten(plain.text, second)
    return {kind: [copy.source(*span) for span in spans] for kind, spans in base_spans(copy.text).items()}


def find_spans(text: str | None) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """The base spans and all spans of a text, by kind and in order. Base spans stay beside wider disguised ones."""
    base = base_spans(text or "")
    every = {kind: list(spans) for kind, spans in base.items()}
    hidden = disguised_spans(text or "")
    covered = bytearray(len(text or "") if hidden else 0)
    for spans in base.values() if hidden else ():
        for start, end in spans:
            covered[start:end] = b"\1" * (end - start)
    for kind, spans in hidden.items():
        new = [span for span in spans if not any(covered[slice(*span)])]
        if kind == "email":
            starts = [low for low, _ in base[kind]]
            for start, end in spans:
                first = bisect_left(starts, start)
                parts = base[kind][first:bisect_left(starts, end)]
                apart = not first or base[kind][first - 1][1] <= start
                if parts and apart and parts[-1][1] <= end and parts != [(start, end)]:
                    new.append((start, end))
        every[kind] = sorted([*every[kind], *new])
    return base, every


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in spans[kind])


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, base matches by kind, a hash of the base spans, all spans, and those disguised.

    A null text counts as empty and has none. Rows that repeat an id are scanned each for itself.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                base, every = find_spans(text.as_py())
                sizes = [len(base[kind]) for kind in KINDS]
                rows.append((*sizes, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(every),
                             sum(len(set(every[kind]) - set(base[kind])) for kind in KINDS)))
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)],
                                             ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_disguised"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                                   "spans string, n_disguised long")


def masked(text: str | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets; a null text stays null."""
    if not text:
        return text
    spans = sorted((start, end, kind) for kind, found in find_spans(text)[1].items() for start, end in found)
    parts, at = [], 0
    for start, end, kind in spans:
        if end > at:
            parts += [text[at:start], f"<{kind}>"] if start >= at else []
            at = end
    return "".join([*parts, text[at:]])


def mask(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in the text; all other columns and all rows stay as they are."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = pa.array([masked(text.as_py()) for text in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, text_col, texts)

    return map_batches(docs, rewrite, docs.schema)
