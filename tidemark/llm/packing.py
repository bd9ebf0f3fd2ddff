"""Pack documents into training sequences of equal length and about equal attention cost.

A sequence costs its tokens times a linear factor plus, for each document piece
in it, the square of the piece's tokens times a quadratic factor, because
attention stays inside a document. Each task packs its own partition in blocks
of ``BLOCK`` sequences: documents go in descending length to the cheapest
sequence with room for them; one that fits nowhere is cut at the end of the
cheapest sequence with any room. What a block cannot fill moves on to the next
block, and the end of a partition fills sequences whose lengths are powers of
two, so nothing is padded. No rows are shuffled, and a task holds one block.

Null texts count as empty: such a document is its end id alone. Null and
repeated ids are kept as they are, each row being packed once. An empty table
gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vocabulary import default_vocabulary, small_batches, word_encoder
from tidemark.session import share_package

BLOCK = 512
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def assign(lengths: list[int], room: np.ndarray, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents of ``lengths`` into sequences with ``room`` tokens each.

    Returns pieces (document, start in it, length, sequence, offset there). The
    lengths must sum to at least the room; what is left over is not placed.
    """
    size, room, cost = room.copy(), room.copy(), np.zeros(len(room))
    pieces = []
    for doc in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start = 0
        while start < lengths[doc]:
            left = lengths[doc] - start
            fits = room >= left
            open_ = fits if fits.any() else room > 0
            if not open_.any():
                break
            at = int(np.where(open_, cost, np.inf).argmin())
            n = min(left, int(room[at]))
            pieces.append((doc, start, n, at, int(size[at] - room[at])))
            room[at] -= n
            cost[at] += linear * n + quadratic * n * n
            start += n
    return pieces


def pack_documents(
    docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1, linear: float = 1.0, quadratic: float = 1 / 4096
) -> DataFrame:
    """One row per piece of each row of ``docs`` (doc_id, text), with its sequence and place there."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[int | None, np.ndarray, int]] = []  # document, its ids, how many are placed
        n_held = 0

        def block(room: np.ndarray) -> pa.RecordBatch:
            nonlocal held, n_held, sequence
            rows, placed = [], [done for _, _, done in held]
            for doc, start, n, at, offset in assign([len(ids) - done for _, ids, done in held], room, linear, quadratic):
                name, ids, done = held[doc]
                start += done
                rows.append((name, start, n, zlib.crc32(ids[start : start + n].astype("<u4")), len(ids), sequence + at, offset))
                placed[doc] = start + n
            held = [(name, ids, done) for (name, ids, _), done in zip(held, placed) if done < len(ids)]
            n_held -= int(room.sum())
            sequence += len(room)
            return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=[c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for part in small_batches(batch, 1):
                names, texts = (column.to_pylist() for column in part.columns)
                for name, ids in zip(names, encoder.encode(texts)):
                    held.append((name, np.frombuffer(ids + end, encoder.dtype), 0))
                    n_held += len(held[-1][1])
                    if n_held >= BLOCK * length:
                        yield block(np.full(n_held // length, length))
        if n_held:
            rest = [1 << k for k in range(length.bit_length(), -1, -1) if (n_held % length) >> k & 1]
            yield block(np.array([length] * (n_held // length) + rest))

    share_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most 2,048 tokens."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return pack_documents(docs, vocabulary or default_vocabulary())
