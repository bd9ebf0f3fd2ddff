"""Byte-level ids of every character and of very long pieces, against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.bpe_stream import StreamEncoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_character_has_the_library_ids():
    """Letters, numbers and signs are split from each other, also where tables of characters differ in age."""
    tokenizer, encoder = Tokenizer.from_file(VOCABULARY), StreamEncoder(VOCABULARY)
    # Planes 4 to 13 are empty, and the last two are for private use.
    for start in [*range(0, 0x40000, 0x200), *range(0xE0000, 0xE0200, 0x200)]:
        chars = [chr(c) for c in range(start, start + 0x200) if not 0xD800 <= c < 0xE000]
        for text in ("a".join(chars), "  ".join(chars[::7])):
            found = np.concatenate([*encoder.encode(text), np.array([], encoder.dtype)]).tolist()
            assert found == tokenizer.encode(text, add_special_tokens=False).ids, hex(start)


def test_long_pieces_are_passed_on_in_parts():
    tokenizer, encoder = Tokenizer.from_file(VOCABULARY), StreamEncoder(VOCABULARY)
    for text in ("thereinafter" * 20_000, "日本" * 9_000 + " x", " " * 30_000 + "end", "ab " + "=-" * 40_000):
        parts = list(encoder.encode(text))
        assert np.concatenate(parts).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert max(map(len, parts)) <= 10_000
        assert encoder.held < 10_000
