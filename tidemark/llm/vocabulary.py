"""Encode whole texts with a word-level BPE vocabulary file of the tokenizers library.

The vocabulary files drop white space before they merge, so no token spans two
words and the ids of a text are the ids of its words in a row. ``WordEncoder``
therefore asks the library for each distinct word once and reuses the ids. When its
memory is full, it forgets all words but those that it has just met again.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

LONG_WORD = 200
#: About what a dictionary takes for an entry, besides the key and the value.
ENTRY_BYTES = 100
LATIN_TEXT = re.compile("[\t-\r -~¡-ÿ]*")


class WordEncoder:
    """Little-endian unsigned ids of whole texts; words it remembers take about ``memory_bytes`` of memory at most."""

    def __init__(self, vocabulary: str, memory_bytes: int = 50_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        as_symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        #: The model's symbols for each Latin character; those past ASCII have two.
        self.symbols = [chr(code) if code < 128 else as_symbols.pre_tokenize_str(chr(code))[0][0] for code in range(256)]
        largest = max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self.dtype = np.dtype("<u2" if largest < 2**16 else "<u4")
        #: The bytes of each id.
        self.packed = [id_.tobytes() for id_ in np.arange(largest + 1, dtype=self.dtype)]
        self.memory_bytes = memory_bytes
        self.known: dict[str | bytes, bytes] = {}
        self.held = 0
        self.piece_pattern = self._piece_pattern()

    def _piece_pattern(self) -> regex.Pattern | None:
        """The vocabulary's own split pattern, if its other steps leave lower-cased Latin words as they are."""
        setup = json.loads(self.tokenizer.to_str())
        steps = [s["type"] for s in (setup["normalizer"] or {}).get("normalizers", [])]
        splits = (setup["pre_tokenizer"] or {}).get("pretokenizers", [])
        if steps == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in splits] == ["Split", "ByteLevel"]:
            return regex.compile(splits[0]["pattern"]["Regex"])
        return None

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes of ``dtype``; a null text has none."""
        parts = [self._words(text or "") for text in texts]
        met = set().union(*parts)
        new = met.difference(self.known)
        if self.held > self.memory_bytes:
            self.known = {w: self.known[w] for w in met.difference(new)}
            self.held = self._size(self.known)
        raw = [w for w in new if isinstance(w, bytes)]
        new.difference_update(raw)
        found: dict[str | bytes, bytes] = dict(zip(raw, self._word_ids(raw)))
        for word in new:
            # A word of letters only is one piece; any other is split by the vocabulary's pattern.
            if word.isalpha():
                found[word] = self._piece_ids(word)
                continue
            own = []
            for piece in self.piece_pattern.findall(word):
                ids = self.known.get(piece) or found.get(piece)
                if ids is None:
                    ids = found[piece] = self._piece_ids(piece)
                own.append(ids)
            found[word] = b"".join(own)
        long = {w: found.pop(w) for w in [w for w in found if len(w) > LONG_WORD]}
        self.known.update(found)
        self.held += self._size(found)
        if long:
            return [b"".join([long[w] if w in long else self.known[w] for w in ws]) for ws in parts]
        return [b"".join(map(self.known.__getitem__, ws)) for ws in parts]

    def _size(self, words: dict[str | bytes, bytes]) -> int:
        return sum(map(sys.getsizeof, words)) + sum(map(sys.getsizeof, words.values())) + ENTRY_BYTES * len(words)

    def _words(self, text: str) -> list[str] | list[bytes]:
        """Lower-case words (str) whose pieces the model can merge directly, or raw words (bytes) for the whole tokenizer."""
        if self.piece_pattern and LATIN_TEXT.fullmatch(text) and "<|" not in text:
            return text.lower().split()
        # bytes.split() parts at the six ASCII white-space characters only; the
        # library sees any other white space inside a word and drops it itself.
        return text.encode().split()

    def _piece_ids(self, piece: str) -> bytes:
        tokens = self.model.tokenize(piece if piece.isascii() else piece.translate(self.symbols))
        if len(tokens) == 1:
            return self.packed[tokens[0].id]
        return b"".join([self.packed[token.id] for token in tokens])

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        return [ids for at in range(0, len(words), 50) for ids in self._library_ids([w.decode() for w in words[at : at + 50]])]

    def _library_ids(self, words: list[str]) -> list[bytes]:
        """Encode the words as one text and part the ids where each word begins."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, dtype=self.dtype)
        begins = np.fromiter((start for start, _ in found.offsets), dtype=np.int64, count=len(ids))
        starts = np.cumsum([0] + [len(w) + 1 for w in words])
        cuts = np.searchsorted(begins, starts).tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per Python worker and vocabulary file."""
    return WordEncoder(vocabulary)


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def text_slices(texts: list[str | None], limit: int = 2_000_000):
    """Index ranges of about ``limit`` characters each, so that a batch of long texts stays small."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= limit:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def small_batches(batch: pa.RecordBatch, column: int, limit: int = 500_000) -> Iterator[pa.RecordBatch]:
    """All rows of a batch in parts of about ``limit`` bytes of text each, so that few texts are Python objects at once."""
    part = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)
