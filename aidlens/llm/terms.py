"""Terms of a text, found on its UTF-8 bytes. Only A-Z are lower-cased; every character beyond ASCII belongs to a term."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

LETTERS = re.compile(rb"[a-z\x80-\xff]+")
LETTERS_AND_DIGITS = re.compile(rb"[0-9a-z\x80-\xff]+")
_BREAK = re.compile(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]")
_BLOCK = 1 << 20


def terms_of(data: bytes, pattern: re.Pattern) -> Iterator[list[bytes]]:
    """All terms in order, in lists for about a megabyte of text each, so that a very long text needs little memory."""
    start = 0
    while start < len(data):
        after = _BREAK.search(data, start + _BLOCK)
        end = after.start() if after else len(data)
        yield pattern.findall(data[start:end].lower())
        start = end


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A text column as UTF-8 bytes; null gives no bytes."""
    return [data or b"" for data in batch.column(column).cast(pa.binary()).to_pylist()]
