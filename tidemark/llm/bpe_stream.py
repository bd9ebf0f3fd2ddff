"""Byte-level BPE as a streaming transducer, and its decoder.

A text is cut into pieces by the vocabulary's split pattern, and the merges of
a piece depend on nothing outside it. A piece is read byte by byte: for every
prefix there is exactly one last
token that ends there, namely the one that may stand after the last token of
the prefix before it. The longest token of the merge list is the sufficient
lookahead: the next token can only begin within that many bytes, so a token is
final once the paths back from all those places run through it. It is then
emitted and forgotten, and what is held does not grow with the piece. The ids of
words are remembered; those of a long piece are passed on as they come.

Decoding feeds the bytes of each token to an incremental UTF-8 decoder, which
keeps the bytes of an unfinished character and turns invalid ones into U+FFFD.

Null texts count as empty: no tokens, and the empty text. Each row is encoded by
itself, so repeated rows and null ids need no care. An empty table gives no
rows. Other columns are ignored.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import share_package

#: How byte-level vocabularies split a text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DOUBLE_SPACE = regex.compile(r" \s|\s ")
WORD_END = regex.compile(r"(?<=\S)\s")
#: Scripts whose letters and numbers have long been settled. Of others, the library may know fewer or more than ``regex``.
SETTLED = regex.compile("[\0-\u024f\u2010-\u2027\u20ac]*")
BLOCK_CHARS = 200_000
#: Pieces of more characters aren't remembered, and are read so many at a time.
LONG_PIECE = 2_000
RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_symbols() -> dict[str, int]:
    """The visible character that stands for each byte in the vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class MergeList:
    """A byte-level BPE vocabulary file: its tokens as bytes, and the merges by rank."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            setup = json.load(file)
        as_byte, vocabulary = byte_symbols(), setup["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in setup["added_tokens"]}
        self.bytes_of = {i: bytes(map(as_byte.__getitem__, t)) for t, i in vocabulary.items() if t not in self.special}
        self.id_of = {token: i for i, token in self.bytes_of.items()}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: dict[int, int] = {}
        #: The rank of the merge that makes a token, and its two parts; bytes are there from the start.
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(setup["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocabulary[left], vocabulary[right]] = rank
            self.merged[rank] = vocabulary[left + right]
            self.made.setdefault(vocabulary[left + right], (rank, vocabulary[left], vocabulary[right]))
        self.single = [self.id_of[bytes([b])] for b in range(256)]
        self.made |= {i: (-1, i, i) for i in self.single}
        #: No token is longer, so no later token begins further back.
        self.lookahead = max(map(len, self.id_of))
        ends: dict[int, set[int]] = {}
        for token in self.id_of:
            ends.setdefault(token[-1], set()).add(len(token))
        #: By last byte and length of the prefix: how long its last token can be.
        self.lengths = {
            byte: [[n for n in sorted(lengths, reverse=True) if n <= end] for end in range(self.lookahead + 1)] for byte, lengths in ends.items()
        }
        self.follows = lru_cache(100_000)(self._follows)

    def merge(self, piece: bytes) -> list[int]:
        """Apply the lowest-ranked merge, leftmost first, until none is left."""
        ids, rank, none = [self.single[b] for b in piece], self.ranks.get, len(self.ranks)
        while len(ids) > 1:
            found = [rank(pair, none) for pair in zip(ids, ids[1:])]
            if (best := min(found)) == none:
                break
            at = found.index(best)
            ids[at : at + 2] = [self.merged[best]]
        return ids

    def _follows(self, last: int | None, token: int) -> bool:
        """Whether ``token`` can come right after ``last``, or first, in an encoded piece.

        Merges happen by rank. Going back from the two tokens, the later merge of the
        two sides is undone each time. They could not both come about if their edges
        would have merged with each other before either side went on.
        """
        if last is None:
            return self.merge(self.bytes_of[token]) == [token]
        left, right = last, token
        left_next = right_next = none = len(self.ranks)
        while True:
            across = self.ranks.get((left, right), none)
            # Of equal merges, the leftmost comes first.
            if across < left_next and (across < right_next or across == right_next < none):
                return False
            (left_rank, _, left_edge), (right_rank, right_edge, _) = self.made[left], self.made[right]
            if left_rank == right_rank == -1:
                return True
            if left_rank > right_rank:
                left, left_next = left_edge, left_rank
            else:
                right, right_next = right_edge, right_rank


class Transducer:
    """Encodes one piece of unbounded length from chunks of its bytes."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.held = b""
        #: For each held prefix, from the empty one on: where its last token begins, and that token.
        self.last: list[tuple[int, int | None]] = [(0, None)]

    def feed(self, chunk: bytes) -> Iterator[int]:
        """Take more bytes and give the tokens that no later byte can change."""
        id_of, lengths, follows, longest = self.merges.id_of.get, self.merges.lengths, self.merges.follows, self.merges.lookahead
        step = 3 * longest
        for at in range(0, len(chunk), step):
            end = len(self.held)
            self.held += chunk[at : at + step]
            held, last = self.held, self.last
            for byte in chunk[at : at + step]:
                end += 1
                for n in lengths[byte][min(end, longest)]:
                    token = id_of(held[end - n : end])
                    if token is not None and follows(last[end - n][1], token):
                        last.append((end - n, token))
                        break
            if end >= step:
                yield from self._settled()

    def _settled(self) -> Iterator[int]:
        end = len(self.held)
        heads = set(range(end - self.merges.lookahead + 1, end + 1))
        while len(heads) > 1:
            furthest = max(heads)
            heads.remove(furthest)
            heads.add(self.last[furthest][0])
        yield from self._emit(heads.pop())

    def _emit(self, end: int) -> list[int]:
        tokens, at = [], end
        while at > 0:
            at, token = self.last[at]
            tokens.append(token)
        if end:
            kept = [(start - end, token) for start, token in self.last[end + 1 :]]
            self.held, self.last = self.held[end:], [(0, self.last[end][1]), *kept]
        return tokens[::-1]

    def finish(self) -> list[int]:
        """The tokens of the bytes still held."""
        return self._emit(len(self.held))


class StreamEncoder:
    """Token ids of whole texts, block by block; remembers at most ``memory_bytes`` of words."""

    def __init__(self, path: str, memory_bytes: int = 40_000_000):
        from tokenizers import pre_tokenizers

        self.merges = MergeList(path)
        self.dtype = np.dtype("<u2" if max(self.merges.bytes_of) < 2**16 else "<u4")
        self.memory_bytes = memory_bytes
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.held = 0
        #: The split pattern as the library applies it.
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.specials = regex.compile("|".join(map(regex.escape, self.merges.special)) or r"(?!)")

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """The ids of the text, in parts."""
        at = 0
        for special in self.specials.finditer(text):
            yield from self._plain(text[at : special.start()])
            yield np.array([self.merges.special[special[0]]], self.dtype)
            at = special.end()
        yield from self._plain(text[at:] if at else text)

    def _plain(self, text: str) -> Iterator[np.ndarray]:
        """Blocks end before white space that follows a word, where no piece spans the cut."""
        start = 0
        while start < len(text):
            cut = WORD_END.search(text, start + BLOCK_CHARS)
            end = cut.start() if cut else len(text)
            for ids in self._block(text[start:end]):
                yield np.frombuffer(ids, self.dtype)
            start = end

    def split(self, text: str) -> list[str]:
        """The pieces of a text."""
        if SETTLED.fullmatch(text):
            return PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def _block(self, text: str) -> Iterator[bytes]:
        if self.held > self.memory_bytes:
            self.pieces, self.words, self.held = {}, {}, 0
        if not DOUBLE_SPACE.search(text):
            # Single spaces begin pieces, so each word with its space can be looked up whole.
            first, *words = text.split(" ")
            new = set(words).difference(self.words)
            if max(map(len, new), default=0) <= LONG_PIECE >= len(first):
                for word in new:
                    own = [" " + word] if word.isascii() and word.isalpha() else self.split(" " + word)
                    ids = b"".join(map(self._piece, own))
                    self.words[word] = ids
                    self.held += len(word) + len(ids)
                yield b"".join([*map(self._piece, self.split(first)), *map(self.words.__getitem__, words)])
                return
        short: list[bytes] = []
        for piece in self.split(text):
            if len(piece) <= LONG_PIECE:
                short.append(self._piece(piece))
                continue
            yield b"".join(short)
            short.clear()
            stream = Transducer(self.merges)
            for at in range(0, len(piece), LONG_PIECE):
                yield self._packed(stream.feed(piece[at : at + LONG_PIECE].encode()))
            yield self._packed(stream.finish())
        yield b"".join(short)

    def _packed(self, ids: Iterable[int]) -> bytes:
        return np.fromiter(ids, self.dtype).tobytes()

    def _piece(self, piece: str) -> bytes:
        if (known := self.pieces.get(piece)) is not None:
            return known
        stream = Transducer(self.merges)
        packed = self._packed([*stream.feed(piece.encode()), *stream.finish()])
        self.pieces[piece] = packed
        self.held += len(piece) + len(packed)
        return packed


class StreamDecoder:
    """Text of token ids that come in parts; holds the bytes of one unfinished character."""

    def __init__(self, merges: MergeList):
        self.bytes_of = merges.bytes_of
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def decode(self, ids: list[int], final: bool = False) -> str:
        return self.machine.decode(b"".join(map(self.bytes_of.__getitem__, ids)), final)


@lru_cache(maxsize=1)
def stream_encoder(path: str) -> StreamEncoder:
    """One encoder per Python worker and vocabulary file."""
    return StreamEncoder(path)


def round_trips(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode each text of ``docs`` (doc_id, text); digests of its ids and of the decoded text."""

    share_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = stream_encoder(vocabulary)
        names = {i: str(i) for i in encoder.merges.bytes_of}
        for batch in batches:
            rows = []
            for text in batch.column(1):
                decoder, n = StreamDecoder(encoder.merges), 0
                ids_digest, text_digest = hashlib.sha256(), hashlib.sha256()
                for part in encoder.encode(text.as_py() or ""):
                    ids = part.tolist()
                    ids_digest.update(("," * (n > 0 < len(ids)) + ",".join(map(names.__getitem__, ids))).encode())
                    text_digest.update(decoder.decode(ids).encode())
                    n += len(ids)
                text_digest.update(decoder.decode([], final=True).encode())
                rows.append((n, ids_digest.hexdigest(), text_digest.hexdigest()))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.record_batch(
                [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RESULT)


def round_tripped_documents(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trips(spark.read.parquet(f"{base_dir}/documents.parquet"), path)
