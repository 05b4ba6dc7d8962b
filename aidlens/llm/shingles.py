"""Word shingles as 64-bit fingerprints, computed with NumPy on a text's UTF-8 bytes.

Words are maximal runs of characters other than space and the control characters tab to carriage return; A-Z count as
a-z. A text's shingle set holds the distinct runs of ``SHINGLE_WORDS`` words. A text with fewer words has one shingle,
its whole word sequence; a text without words, or a null text, has none.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_rng = np.random.default_rng(20240607)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z as a-z
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WORD_FACTORS = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BLOCK = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _BLOCK)
_INVERSES = _powers(_BASE_INVERSE, _BLOCK)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _hashes(data: np.ndarray) -> np.ndarray:
    powers, inverses = _POWERS, _INVERSES
    if len(data) > len(powers):  # only a single word can be this long
        powers, inverses = _powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _IS_SPACE[data], [True]))))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in order: a polynomial over the word's bytes, taken from running sums.

    Long texts are hashed in blocks that end at white space, so memory beyond the result does not grow with the text.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    found, start = [np.empty(0, np.uint64)], 0
    while start < len(data):
        end = start + _BLOCK
        if end < len(data):
            spaces = np.flatnonzero(_IS_SPACE[data[start:end]])
            while not len(spaces) and end < len(data):
                spaces, end = np.flatnonzero(_IS_SPACE[data[end : end + _BLOCK]]) + end - start, end + _BLOCK
            end = start + int(spaces[-1]) + 1 if len(spaces) else len(data)
        found.append(_hashes(data[start:end]))
        start = end
    return np.concatenate(found)


def shingle_set(text: str | None) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit fingerprints."""
    words = word_hashes(text)
    n = len(words)
    if not n:
        return words
    if n < SHINGLE_WORDS:
        return mix((words * _WORD_FACTORS[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n))
    last = n - SHINGLE_WORDS + 1
    sums = words[:last] * _WORD_FACTORS[0]
    for i in range(1, SHINGLE_WORDS):
        sums += words[i : last + i] * _WORD_FACTORS[i]
    return np.unique(mix(sums))
