"""Word hashes do not depend on where the blocks of a long text end."""

from __future__ import annotations

import numpy as np

from aidlens.llm.shingles import word_hashes


def test_long_texts_hash_word_by_word():
    # Made-up words, some longer than a block, with mixed white space.
    words = [f"Wörd{i}" for i in range(30_000)] + ["x" * 70_000, "y" * 200_000, "end"]
    single = np.concatenate([word_hashes(word) for word in words])
    for space in (" ", "\n\t ", " " * 40):
        assert (word_hashes(space.join(words)) == single).all()
    assert len(word_hashes(None)) == len(word_hashes(" " * 200_000)) == 0
