"""Ids looked up by part equal those of the whole text."""

from __future__ import annotations

import random

from caregrid.llm.common import tokenizer_file
from caregrid.llm.packing import TokenIds


def test_ids_by_part_equal_those_of_the_whole_text():
    ids = TokenIds(tokenizer_file("byte_bpe_50k.json"))
    chosen = random.Random(3)
    characters = "  abcde'stremvl012,.!-_\n\t\r\u00a0\u00ad\u00d7\u00e9\u00fc\u00df\u00b2\u0416\u4e2d\U0001f600\u0301\u0085\x00\x1f"
    texts = ["", "I'll", "'tis 'll9", "''s", "don't!!'re", "a" * 5000]
    texts += ["".join(chosen.choices(characters, k=chosen.randrange(14))) for _ in range(20_000)]
    for text in texts:
        assert ids.of(text) == ids.encode(text), repr(text)
