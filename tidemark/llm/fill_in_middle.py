"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into units: a word with the white space before it, or the white
space at the end. Two random places between units part it into prefix, middle
and suffix, which are then written in another order behind the marks ``<P>``,
``<S>`` and ``<M>``. One full match of a repeated group finds all units: the
group keeps the end of each repetition, which gives both their number and the
places to cut.

The draws are hashes of a seed and the document's id, so a repeated run gives
the same result. Null texts count as empty. Empty texts, and texts that hold a
mark themselves, stay plain, and so does the share of texts that isn't drawn.
Rows that repeat an id get the same draws; a null id counts as the empty word.
An empty table gives no rows. Other columns are kept, except those that have the
name of a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vocabulary import text_slices
from tidemark.session import share_package

#: ASCII white space only, as in the word counts of the other modules. What a group has taken it never gives back.
UNITS = regex.compile(r"(?:([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++))*+")
MARK = regex.compile("<[PSM]>")
RESULT = pa.schema(
    [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
)


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]


def rearrange(text: str, numbers: list[int], percent: int, spm_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, lengths of prefix and middle, and the new text."""
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    one, other, chosen, order = numbers
    if not text or chosen % 100 >= percent or MARK.search(text):
        return n, "plain", None, None, text
    first, last = sorted((one % (n + 1), other % (n + 1)))
    a, b = (ends[k - 1] if k else 0 for k in (first, last))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < spm_percent:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Add n, form, prefix_chars, middle_chars and output to ``docs`` (doc_id, text).

    ``percent`` of the texts are rearranged; of those, ``spm_percent`` begin with their suffix.
    """
    share_package(docs.sparkSession)
    kept = docs.drop(*[name for name in RESULT.names if name not in ("doc_id", "text")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for a, b in text_slices(texts):
                rows = [rearrange(t or "", draws(seed, i), percent, spm_percent) for i, t in zip(ids[a:b], texts[a:b])]
                own = [pa.array(column, field.type) for column, field in zip(zip(*rows), RESULT)]
                yield pa.record_batch([*batch.slice(a, b - a).columns, *own], names=[*batch.schema.names, *RESULT.names])

    types = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{types}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from. No part holds a mark, so the marks part it."""
    parts = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
    )


def rearranged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rearrange half of all documents; digests of the new texts and of the texts restored from them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
