"""Flat token-id files with 64-bit document offsets, for training jobs that memory-map them.

``write_token_files`` sorts documents by id into ranges and lets each task
stream its range into three files in a shared folder:

* ``*.ids``: the token ids of the range's documents in a row, unsigned
  little-endian integers of 16 bits (32 for vocabularies over 65,536 ids);
* ``*.offsets``: for each document, where its ids begin in that file, then the
  end of the last one (unsigned 64-bit);
* ``*.docs``: the document ids (signed 64-bit; a null id is the smallest one).

Every attempt of a task writes files of its own name, and only files of tasks
that succeeded are listed in the returned manifest, so a lost executor leaves
no half-written range behind. A range's place in the whole corpus is the prefix
sum of the token counts before it.

Null texts count as empty and hold the end id only. Repeated ids stay, in order
of their text. An empty table gives an empty manifest. Other columns are ignored.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.vocabulary import default_vocabulary, text_slices, word_encoder
from tidemark.session import scratch_dir, share_package

NULL_ID = -(2**63)
MANIFEST = "range int, path string, id_bytes int, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> DataFrame:
    """Write ``docs`` (doc_id, text) below ``folder``; one manifest row per range, with its base.

    ``base`` is the number of ids in all ranges before this one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = word_encoder(vocabulary)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/{part:06d}-{uuid.uuid4().hex}"
        n_docs = n_bytes = 0
        with (
            store.open_output_stream(f"{path}.ids") as ids,
            store.open_output_stream(f"{path}.offsets") as offsets,
            store.open_output_stream(f"{path}.docs") as names,
        ):
            offsets.write(np.zeros(1, "<u8").tobytes())
            for batch in _chain(first, batches):
                doc_ids = batch.column(0).fill_null(NULL_ID).to_numpy(zero_copy_only=False)
                texts = batch.column(1).to_pylist()
                for a, b in text_slices(texts):
                    encoded = encoder.encode(texts[a:b])
                    ends = n_bytes + np.cumsum([len(e) + len(end) for e in encoded])
                    ids.write(end.join(encoded) + end)
                    offsets.write((ends // len(end)).astype("<u8").tobytes())
                    names.write(doc_ids[a:b].astype("<i8").tobytes())
                    n_bytes, n_docs = int(ends[-1]), n_docs + b - a
        yield pa.RecordBatch.from_pylist(
            [{"range": part, "path": path, "id_bytes": len(end), "n_docs": n_docs, "n_tokens": n_bytes // len(end)}],
            schema=pa.schema([("range", pa.int32()), ("path", pa.string()), ("id_bytes", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]),
        )

    share_package(docs.sparkSession)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    # One row per range: the running total is over file sizes, not over documents.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    manifest = docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def open_numbers(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """The file as an array: memory-mapped on a mounted file system, fetched from any other store."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype=dtype)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens and a checksum of its ids.

    ``start`` counts the ids of all documents before it in the whole corpus;
    the checksum is the CRC-32 of the ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(folder)[0]
        for row in (r for batch in batches for r in batch.to_pylist()):
            ids = open_numbers(store, f"{row['path']}.ids", f"<u{row['id_bytes']}")
            offsets = open_numbers(store, f"{row['path']}.offsets", "<u8").astype("int64")
            names = open_numbers(store, f"{row['path']}.docs", "<i8")
            for at in range(0, len(names), 10_000):
                cuts, own = offsets[at : at + 10_001], names[at : at + 10_000]
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
                yield pa.record_batch(
                    [pa.array(np.array(own), mask=own == NULL_ID), pa.array(cuts[:-1] + row["base"]), pa.array(np.diff(cuts)), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = max(1, manifest.count())
    return manifest.repartition(files, "range").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, base_dir: str, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode every document into token files and list what the files hold."""
    folder = scratch_dir(spark, "token-files")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    manifest = write_token_files(docs, folder, vocabulary or default_vocabulary(), end_id)
    return read_token_files(manifest, folder)
