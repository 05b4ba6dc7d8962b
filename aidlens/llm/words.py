"""Tokenising by distinct words: a text is split at white space, and each distinct word is encoded once.

Byte-pair encoders never merge across the pieces that their split pattern makes, and with the characters of ``PLAIN``
white space always ends a piece. A text's ids are then its words' ids in order. Other texts go through the tokenizer
as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

# Outside of printable ASCII and the Latin letters and signs up to U+024F, less number signs, no-break space, soft hyphen
# and dotted capital I; or the start of a special token.
OTHER = re.compile("[^\t\n\r\x20-\x7e\xa1-\xac\xae-\xb1\xb4-\xb8\xba\xbb\xbf-įı-ɏ]|<\\|")
# A word takes some 300 bytes, and the table of a Python worker outlives its tasks.
WORDS_IN_MEMORY = 1 << 17


class DistinctWords(dict):
    """Encoded values by word. A missing word is encoded on first use; a full table starts anew."""

    def __init__(self, encode: Callable, limit: int = WORDS_IN_MEMORY):
        super().__init__()
        self._encode, self._limit = encode, limit

    def __missing__(self, word: str):
        if len(self) >= self._limit:
            self.clear()
        self[word] = value = self._encode(word)
        return value


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """The tokenizer of a file, without truncation and padding. Spark runs one task per core, so it uses one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def token_ids(path: str, text: str) -> list[int]:
    return tokenizer(path).encode(text, add_special_tokens=False).ids
