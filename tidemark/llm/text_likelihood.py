"""How likely a text is under a language model of subwords, and under plain word counts.

The model draws pieces of an existing vocabulary one after the other until it
draws the end. A word can be cut into pieces in many ways, and its probability
is the sum over all of them: a lattice of its characters, which a forward
recursion in log space runs through once. No piece spans two words, so the words
of a text, and its end, multiply.

The vocabulary file ranks its pieces but gives no probabilities. Those come from
the learning texts, in which each distinct word is cut by the vocabulary's own
merges. Every piece gets a share of ``PRIOR`` on top, by Zipf's law over its rank,
so none is impossible. A character without a piece is spelled by its UTF-8 bytes.

Words that the learning texts hold have one more path through their lattice: the
whole word, by how often it occurs. With N tokens and V distinct ones to learn
from, c occurrences weigh c / (N + V), and all paths of pieces V / (N + V).

Counting takes one pass over all learning texts. In the scoring pass, words that
make up at least a part in ``MOST_COMMON`` of the corpus have their counts at hand
(there can't be more of them than that); the rest are joined by their hash.

Words are runs of anything but ASCII white space, with A-Z in lower case. Null
texts count as empty: they consist of their end. Repeated rows each get their
result, and count as often in the corpus. If there is no text to learn from, all
counts are 0 and only the vocabulary's ranking speaks. An empty table gives no
rows. Other columns are ignored.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root, share_package

MOST_COMMON = 500_000
SMOOTHING = 0.1
#: Occurrences that the vocabulary's ranking alone is worth.
PRIOR = 10_000.0
#: Characters that go through the lattice at once, at about 200 bytes each.
CELLS = 200_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
END, SPACE = "</s>", "▁"
SCORED = "doc_id long, held_out boolean, n_tokens long, known long, logs double, score double, rare array<long>, times array<int>, spelled array<float>"


def slices(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """The texts in parts of about ``limit`` bytes."""
    part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            # A copy: the split below misreads parts that share memory with what stands before them.
            yield texts.take(pa.array(np.arange(a, b)))


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts; for each occurrence its word's number; and where each text's occurrences end."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("").cast(pa.large_string())))
    coded = split.flatten().dictionary_encode()
    numbers, words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
    # White space at either end of a text leaves an empty string there.
    if (empty := pc.index(words, pa.scalar("", words.type)).as_py()) >= 0:
        filled = numbers != empty
        ends = np.concatenate(([0], np.cumsum(filled)))[ends]
        numbers = numbers[filled]
    return words, numbers, ends


def as_list(words: pa.Array) -> list[str]:
    """The words as strings; several times as fast as ``to_pylist``."""
    return words.to_numpy(zero_copy_only=False).tolist()


def hashes(words: list[str]) -> np.ndarray:
    """A 64-bit number for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each batch with their counts; a null word counts the texts."""
    for batch in batches:
        for texts in slices(batch.column(0), 20_000_000):
            words, numbers, _ = words_of(texts)
            times = np.bincount(numbers, minlength=len(words))
            found = pa.record_batch([words.cast(pa.string()), pa.array(times)], names=["word", "n"]).filter(pa.array(times > 0))
            yield found
            yield pa.record_batch([pa.array([None], pa.string()), pa.array([len(texts)])], names=["word", "n"])


@lru_cache(maxsize=1)
def open_pieces(model: bytes):
    """The vocabulary, opened once per Python worker."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def characters(words: list[str]) -> np.ndarray:
    """Code points, one row per word; short words are filled up with zeros."""
    width = max(map(len, words))
    return np.frombuffer("".join([w.ljust(width, "\0") for w in words]).encode("utf-32-le"), "<u4").reshape(-1, width).astype(np.uint64)


class Lattice:
    """Log probabilities of words, summed over all ways to cut them into pieces."""

    def __init__(self, pieces: list[str], logs: np.ndarray):
        # The mark of a word's start is written as a space, which no word holds.
        known = dict(zip([p.replace(SPACE, " ") for p in pieces], logs.tolist()))
        self.byte_logs = [known.pop(f"<0x{b:02X}>") for b in range(256)]
        for special in ("<unk>", "<s>", END):
            known.pop(special, None)
        self.char_logs = {ord(piece): log for piece, log in known.items() if len(piece) == 1}
        chars, lengths = characters(list(known)), np.array(list(map(len, known)))
        log, hashed = np.array(list(known.values())), np.zeros(len(known), np.uint64)
        #: By length: the hashes of all that pieces begin with, in order, and the logs of those that are pieces.
        self.begun: list[tuple[np.ndarray, np.ndarray]] = []
        for k in range(chars.shape[1]):
            long_enough, hashed = lengths > k, hashed * FACTOR + chars[:, k]
            begun, place = np.unique(hashed[long_enough], return_inverse=True)
            found = np.full(len(begun), -np.inf)
            found[place[lengths[long_enough] == k + 1]] = log[lengths == k + 1]
            self.begun.append((begun, found))

    def score(self, words: list[str]) -> np.ndarray:
        """The log probability of each word. Words of similar length go through the lattice side by side."""
        lengths, scores = np.array(list(map(len, words)), np.int64) + 1, np.zeros(len(words))
        order, at = np.argsort(lengths), 0
        while at < len(order):
            shortest = lengths[order[at]]
            end = min(np.searchsorted(lengths, shortest * 5 // 4 + 1, "right", sorter=order), at + max(1, CELLS // int(shortest)))
            own = order[at:end]
            scores[own] = self._forward(characters([" " + words[i] for i in own.tolist()]), lengths[own])
            at = end
        return scores

    def _forward(self, chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each place in the words, the log sum over all paths of pieces that reach it."""
        n, width = chars.shape
        seen, inverse = np.unique(chars, return_inverse=True)
        spelled = [self.char_logs.get(c) for c in seen.tolist()]
        spelled = [sum(self.byte_logs[b] for b in chr(c).encode()) if log is None else log for c, log in zip(seen.tolist(), spelled)]
        #: By length: the log of the piece that begins at each place.
        pieces = [np.array(spelled)[inverse].reshape(n, width)]
        flat, start, hashed = chars.ravel(), np.arange(n * width), chars.ravel()
        column = start % width
        for k, (begun, logs) in enumerate(self.begun[1:], 1):
            inside = column + k < width
            start, column = start[inside], column[inside]
            hashed = hashed[inside] * FACTOR + flat[start + k]
            place = np.minimum(np.searchsorted(begun, hashed), len(begun) - 1)
            goes_on = begun[place] == hashed
            start, column, hashed = start[goes_on], column[goes_on], hashed[goes_on]
            if not len(start):
                break
            pieces.append(np.full((n, width), -np.inf))
            pieces[-1].ravel()[start] = logs[place[goes_on]]
        reached = np.full((width + 1, n), -np.inf)
        reached[0] = 0
        for end in range(1, width + 1):
            paths = np.array([reached[end - k] + own[:, end - k] for k, own in enumerate(pieces[:end], 1)])
            top = paths.max(axis=0)
            reached[end] = top + np.log(np.exp(paths - top).sum(axis=0))
        return reached[lengths, np.arange(n)]


def piece_logs(counts: DataFrame, model: bytes) -> tuple[list[str], np.ndarray]:
    """The vocabulary's pieces and their log probabilities, from the distinct words in ``counts``.

    The pieces are there for words that no text has held yet, so each distinct word counts once.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = open_pieces(model)
        sums = np.zeros(processor.get_piece_size(), np.int64)
        for batch in batches:
            cut = processor.encode(as_list(batch.column(0)), num_threads=1)
            sums += np.bincount(np.fromiter(chain.from_iterable(cut), np.int64), minlength=len(sums))
        used = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(sums[used])], names=["piece", "n"])

    # One row per piece of the vocabulary.
    found = counts.select("word").mapInArrow(pieces, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    processor = open_pieces(model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    ranks = np.maximum(0, [-processor.get_score(i) for i in range(len(names))])
    sums = PRIOR / (ranks + 10) / np.sum(1 / (ranks + 10))
    for row in found:
        sums[row.piece] += row.n
    sums[names.index(END)] += 1
    return names, np.log(sums / sums.sum())


def likelihoods(docs: DataFrame, held_out: Column, vocabulary: str) -> DataFrame:
    """Scores of each row of ``docs`` (doc_id, text) under what all rows but the held-out ones say.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    share_package(spark)
    with open(vocabulary, "rb") as file:
        model = file.read()
    own = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = own.where("NOT held_out").select("text").mapInArrow(count_words, "word string, n long")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    # The end of a text is a token too.
    n_texts, total, distinct = counts.agg(F.sum(F.when(F.col("word").isNull(), F.col("n"))), F.sum("n"), F.count("*")).first()
    n_texts, total = n_texts or 0, total or 0
    counts = counts.where("word IS NOT NULL")
    share = SMOOTHING * (distinct + 1) + total
    names, logs = piece_logs(counts, model)

    common = counts.where(F.col("n") * MOST_COMMON >= total).toPandas()
    order = np.argsort(keys := hashes(common["word"].tolist()))
    # A worker keeps this from task to task.
    at_hand = spark.sparkContext.broadcast((keys[order], common["n"].to_numpy(np.int64)[order], Lattice(names, logs)))
    #: What all occurrences, and all paths of pieces, weigh.
    weight, pieces_log = max(total + distinct, 1), math.log(max(distinct, 1))
    end_log = math.log(n_texts + math.exp(pieces_log + logs[names.index(END)])) - math.log(weight)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, lattice = at_hand.value
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1), 20_000_000):
                words, numbers, ends = words_of(texts)
                said, lengths = as_list(words), np.diff(ends, prepend=0)
                hashed = hashes(said)
                place = np.minimum(np.searchsorted(keys, hashed), len(keys) - 1) if len(keys) else None
                common = keys[place] == hashed if len(keys) else np.zeros(len(said), bool)
                count = np.where(common, times[place], 0) if len(keys) else np.zeros(len(said))
                spelled = lattice.score(said) + pieces_log
                with np.errstate(divide="ignore"):
                    paths = np.logaddexp(np.log(count), spelled) - math.log(weight)
                row = np.repeat(np.arange(len(texts)), lengths)
                known, logs, score = (np.bincount(row, v[numbers], len(texts)) for v in (common, np.log10(count + SMOOTHING), paths))
                # The rare words of each text, each once.
                rare = ~common[numbers]
                pairs, n = np.unique(row[rare] * len(said) + numbers[rare], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(said)).astype(np.int32))
                yield pa.record_batch(
                    [
                        batch.column(0).slice(at, len(texts)),
                        batch.column(2).slice(at, len(texts)),
                        pa.array(lengths + 1),
                        pa.array(known.astype(np.int64)),
                        pa.array(logs),
                        pa.array((score + end_log) / math.log(10)),
                        pa.ListArray.from_arrays(cuts, pa.array(hashed[pairs % max(len(said), 1)])),
                        pa.ListArray.from_arrays(cuts, pa.array(n.astype(np.int32))),
                        pa.ListArray.from_arrays(cuts, pa.array(spelled[pairs % max(len(said), 1)].astype(np.float32))),
                    ],
                    names=["doc_id", "held_out", "n_tokens", "known", "logs", "score", "rare", "times", "spelled"],
                )
                at += len(texts)

    # Ids may repeat or be null, so the rows get numbers once they are written.
    scored = own.select("doc_id", "text", "held_out").mapInArrow(score, SCORED).checkpoint().withColumn("row", F.monotonically_increasing_id())
    hashed = counts.where(F.col("n") * MOST_COMMON < total).mapInArrow(with_hashes, "word long, n long")
    rare = scored.select("row", F.inline(F.arrays_zip("rare", "times", "spelled"))).join(hashed, F.col("rare") == F.col("word"))
    # ``logs`` took each of them for unknown.
    gain = F.sum(F.col("times") * (F.log10(F.col("n") + SMOOTHING) - math.log10(SMOOTHING)))
    found = F.sum(F.col("times") * (F.log10(F.col("n") + F.exp("spelled")) - F.col("spelled") / math.log(10)))
    more = rare.groupBy("row").agg(F.sum("times").alias("more"), gain.alias("gain"), found.alias("found"))
    end = F.lit(math.log10(n_texts + SMOOTHING))
    share_log = F.lit(math.log10(share))
    return scored.join(more, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0)) + F.lit(int(n_texts > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("gain", F.lit(0.0)) + end - F.col("n_tokens") * share_log).alias("base_score"),
        (F.col("score") + F.coalesce("found", F.lit(0.0))).alias("score"),
    )


def with_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace words by their hashes."""
    for batch in batches:
        yield pa.record_batch([pa.array(hashes(as_list(batch.column(0)))), batch.column(1)], names=["word", "n"])


def likely_documents(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Score every document by what nine of ten documents say; the tenth is held out."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return likelihoods(spark.read.parquet(f"{base_dir}/documents.parquet"), held_out, path)
