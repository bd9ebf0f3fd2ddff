"""Near-duplicate documents by MinHash: banding, verification and connected components.

A document is the set of its distinct five-word shingles (all its words as one
shingle, if it has fewer). Two documents are linked when their sets have a
Jaccard similarity of 0.75 or more.

1. Documents with equal sets are one node, so a group of copies costs one row.
2. Each node gets ``BANDS * ROWS`` minima under universal hash functions. Nodes
   that agree on all minima of a band share a bucket; a pair at 0.75 shares no
   bucket with a probability of 2 in 100,000.
3. In each bucket every node is compared with the smallest one. The signatures
   sort out unlikely pairs; the full sets decide the others.
4. Connected components come from alternating large-star and small-star steps.
5. Only buckets that still hold several components can hide a link. Two of their
   nodes are compared if the rarest shingle they share leaves enough others after
   it in both sets to reach 0.75 (prefix filtering). Then the components are final.

So a bucket full of near copies takes one comparison a row, not one a pair, and
texts that differ too much from their bucket are told apart by their rare shingles.

Words are runs of anything but ASCII white space, with A-Z in lower case.
Documents without words, and null texts, have an empty set and are linked with
nothing. Rows with a null id are linked with nothing either and are kept. Rows
that repeat an id count as one document. An empty table gives no rows. Other
columns are ignored, and ``deduplicate`` keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root, scratch_dir, share_package

WORDS, BANDS, ROWS = 5, 40, 5
#: Of 200 minima, a pair at 0.75 agrees on 150; fewer than 116 is 5.5 standard deviations away.
LEAST_EQUAL = 116
MOST_BROADCAST = 2_000_000
SETS = "doc_id long, n_shingles long, set_id binary, bands array<long>, minima binary"

_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """The document's set: sorted 64-bit hashes of its shingles."""
    words = (text or "").encode().lower().split()
    hashed = np.array(list(map(xxhash.xxh3_64_intdigest, words)), dtype=np.uint64)
    width = min(WORDS, len(words))
    if not width:
        return hashed
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = mix(total + hashed[i : len(words) - width + 1 + i])
    return np.unique(total)


def minima(own: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over the set."""
    least = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    short = (own >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (FACTORS * short[at : at + 2048] + SHIFTS).min(axis=1), out=least)
    return least


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set id, bucket keys and signature of each document that has words."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = shingles(text.as_py())
            if not len(own) or doc_id is None:
                rows.append((doc_id, len(own), None, None, None))
                continue
            least = minima(own)
            bands = mix(np.arange(BANDS, dtype=np.uint64))
            for column in least.reshape(BANDS, ROWS).T:
                bands = mix(bands + column)
            rows.append((doc_id, len(own), xxhash.xxh3_128_digest(own.tobytes()), bands.view(np.int64), (least >> 3).astype(np.uint8).tobytes()))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "n_shingles", "set_id", "bands", "minima"])


def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) whose signatures agree often enough."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in (2, 3))
        yield batch.select([0, 1]).filter(pa.array((x == y).sum(axis=1) >= LEAST_EQUAL))


def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text in the last column by the document's set."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sets = pa.array([shingles(t.as_py()).view(np.int64) for t in part.column(2)], pa.list_(pa.int64()))
            yield pa.record_batch([part.column(0), part.column(1), sets], names=["a", "b", "own"])


def small(table: DataFrame) -> DataFrame:
    """A checkpointed table of a few numbers a row, marked for broadcast if it has few rows."""
    return F.broadcast(table) if table.count() <= MOST_BROADCAST else table


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full sets have a similarity of 0.75 or more."""
    one = nodes.select(F.col("node").alias("a"), F.col("n_shingles").alias("n_a"), F.col("minima").alias("of_a"))
    other = nodes.select(F.col("node").alias("b"), F.col("n_shingles").alias("n_b"), F.col("minima").alias("of_b"))
    near = pairs.join(one, "a").join(other, "b").where(100 * F.least("n_a", "n_b") >= 75 * F.greatest("n_a", "n_b"))
    likely = near.select("a", "b", "of_a", "of_b").mapInArrow(alike, "a long, b long").checkpoint()
    texts = docs.select(F.col("doc_id").cast("long").alias("b"), "text")
    firsts = likely.select(F.col("a").alias("b")).distinct().select(F.col("b").alias("a"), "b").checkpoint()
    left = texts.join(small(firsts), "b").select("a", "b", "text").mapInArrow(with_sets, "a long, b long, own array<long>")
    right = texts.join(small(likely), "b").select("a", "b", "text").mapInArrow(with_sets, "a long, b long, own array<long>")
    both = right.join(left.select("a", F.col("own").alias("first")), "a")
    shared = F.size(F.array_intersect("own", "first"))
    return both.where(100 * shared >= 75 * (F.size("own") + F.size("first") - shared)).select("a", "b").distinct().checkpoint()


def size_class(size: Column) -> Column:
    """Number of the class of similar sizes (within 5%) that a set size belongs to."""
    return F.floor(F.log(size) / F.log(F.lit(1.05)))


def across_components(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that may be linked, from ``members`` (node, component) of different components.

    Shingles are ranked from common to rare, so a shingle's rank in a set is the
    number of shingles left from it on. Sets of n and k shingles with a similarity
    of 0.75 share at least 3/7 of n + k, hence the rarest one they share has at
    least that rank in both. Only such shingles are joined, by classes of set size.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    found = texts.join(small(members), "node").select("component", "node", "text")
    sets = found.mapInArrow(with_sets, "a long, b long, own array<long>").checkpoint()
    rows = sets.select(F.col("a").alias("component"), F.col("b").alias("node"), F.size("own").alias("n"), F.explode("own").alias("shingle"))
    common = rows.groupBy("shingle").agg(F.count("*").alias("times"), F.min("component").alias("low"), F.max("component").alias("high"))
    ranked = rows.join(common.where("low < high").select("shingle", "times"), "shingle").withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("node").orderBy(F.desc("times"), "shingle"))
    )
    sizes = F.sequence(size_class(0.75 * F.col("n")), size_class(7 * F.col("rank") / 3 - F.col("n")))
    prefix = ranked.where("4 * rank >= 3 * n").withColumn("other_size", F.explode(sizes)).withColumn("size", size_class(F.col("n")))
    prefix = prefix.select("shingle", "size", "other_size", "node", "component", "n", "rank").checkpoint()
    other = prefix.select(
        "shingle",
        F.col("size").alias("other_size"),
        F.col("other_size").alias("size"),
        F.col("node").alias("b"),
        F.col("component").alias("other"),
        F.col("n").alias("k"),
        F.col("rank").alias("other_rank"),
    )
    enough = "node < b AND component <> other AND 7 * least(rank, other_rank) >= 3 * (n + k)"
    return prefix.join(other, ["shingle", "size", "other_size"]).where(enough).select(F.col("node").alias("a"), "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the edges (a, b) reaches, as (node, component)."""

    def star(edges: DataFrame, large: bool) -> DataFrame:
        """Link the neighbours of each node (larger ones, or smaller ones and itself) to the smallest."""
        turned = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        around = turned.union(turned.select("v", "u")) if large else turned
        least = around.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        linked = around.join(least, "u")
        moved = linked.where(F.col("v") > F.col("u")) if large else linked.where(F.col("v") != F.col("least"))
        kept = moved.select(F.col("v").alias("a"), F.col("least").alias("b"))
        return (kept if large else kept.union(least.select("u", "least"))).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = None
    while (now := state(edges)) != before:
        before = now
        edges = star(star(edges, large=True), large=False).checkpoint()
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(edges.select("b", "b").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    share_package(spark)
    folder = scratch_dir(spark, "signatures")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(signatures, SETS).write.parquet(folder)
    sets = spark.read.schema(SETS).parquet(folder)
    classes = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    # A class is known by its smallest document; that row carries its signature.
    firsts = classes.select(F.col("node").alias("doc_id")).distinct()
    nodes = sets.join(firsts, "doc_id", "left_semi").withColumnRenamed("doc_id", "node")

    rows = nodes.select("node", F.explode("bands").alias("bucket"))
    leaders = rows.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last")
    shared = rows.join(leaders.select("bucket", "a"), "bucket").checkpoint()
    stars = shared.where("node <> a").select("a", F.col("node").alias("b")).distinct()
    edges = confirmed(stars, nodes, docs)
    found = components(edges).checkpoint()

    # Buckets with more than one component left: compare across components.
    labelled = shared.join(found, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = labelled.join(mixed.select("bucket"), "bucket", "left_semi").select("node", "component").distinct().checkpoint()
    across = across_components(members, docs)
    more = confirmed(across.join(stars, ["a", "b"], "left_anti"), nodes, docs)
    found = components(edges.union(more)).checkpoint()

    named = classes.join(found, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def deduplicate(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without all but the smallest document of each group."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id").checkpoint()
    return docs.join(small(dropped), "doc_id", "left_anti").select(*docs.columns)


def grouped_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the group of near duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
