"""The tree of shared openings of conversations, and what keeping each opening once would save.

Conversations that begin with the same turns share a path from the root; every
distinct sequence of first turns is a node. Subtree figures come from an Euler
tour, so they need neither recursion nor one step per level:

1. A running sum of position-dependent hashes identifies each conversation's
   openings. Grouping them gives the nodes. Conversations that share a node are
   its members, and (smallest member, depth) names it.
2. Each node has an arc into it and one out of it. An arc leads on to the first
   child, the next sibling, or out of the parent, so all arcs form one list.
3. Nodes lie in order of their name, where most arcs lead to a neighbour. Tasks
   follow these within a batch; what is left is a list of runs, which is ranked
   by pointer doubling: every round joins each run with the one its pointer has
   reached.
4. Running sums of leaves and savings over the arcs' positions, taken at a node's
   two arcs, differ by what lies below the node.

Turns are ordered by number, nulls first, and by content if numbers repeat. Null
roles and texts count as empty. Repeated rows are turns of their own. Rows without
a conversation id belong to no conversation and are left out. Without conversations
there are no nodes. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import keyed_lag, keyed_prefix
from tidemark.session import checkpoint_root, share_package

#: Turns of one conversation, arcs and siblings that one task orders at once.
SEGMENT = 10_000
#: What identifies an opening: its length and two sums of 64-bit hashes.
KEY = ["depth", "one", "two"]
RUNS = "arc long, run long, offset long, next long, leaves long, saved long"


def openings(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, KEY of the opening that ends there, own hashes and the turn's size in bytes."""
    said = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    own = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"),
        F.octet_length(said[1]).cast("long").alias("bytes"),
    )
    part = F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(-(2**62)))
    placed = keyed_prefix(own, ["conv_id"], ["turn", "a", "b"], part, {"depth": ("count", F.lit(1))})
    hashes = [F.xxhash64("depth", name).cast("decimal(38,0)") for name in ("a", "b")]
    placed = placed.withColumns({"hash_one": hashes[0], "hash_two": hashes[1]})
    sums = {"one": ("sum", F.col("hash_one")), "two": ("sum", F.col("hash_two"))}
    return keyed_prefix(placed, ["conv_id"], ["depth"], F.floor(F.col("depth") / SEGMENT), sums)


def nodes_of(opened: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per node: node (a number), KEY, the parent's sums, conv_id, n_convs and the bytes of its last turn."""
    zero = F.lit(0).cast("decimal(38,0)")
    before = [(F.col(total) - F.col(own)).alias(name) for total, own, name in (("one", "hash_one", "up_one"), ("two", "hash_two", "up_two"))]
    below = opened.select("conv_id", *KEY, *before, "bytes").groupBy(*KEY, "up_one", "up_two", "bytes")
    below = below.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(0).cast("long").alias("depth"), *[zero.alias(c) for c in ("one", "two", "up_one", "up_two")], F.lit(0).cast("long").alias("bytes"), "conv_id", "n_convs")
    ordered = below.unionByName(root).repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    return ordered.checkpoint().withColumn("node", F.monotonically_increasing_id())


def into(node: str) -> Column:
    """The arc into a node."""
    return 2 * F.col(node)


def out_of(node: str) -> Column:
    """The arc out of a node."""
    return 2 * F.col(node) + 1


def with_family(nodes: DataFrame) -> DataFrame:
    """Add n_children, first_child, next_sibling, parent and parent_conv_id to the nodes."""
    # Any fixed order of siblings will do. Numbers spread evenly over [0, 1) part even the largest family well.
    nodes = nodes.withColumn("spot", F.pmod(F.xxhash64("node"), F.lit(2**52)) / float(2**52))
    families = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_one").alias("one"), F.col("up_two").alias("two"))
    families = families.agg(F.count("*").alias("n_children"), F.min_by("node", F.struct("spot", "node")).alias("first_child"))
    nodes = nodes.join(families, KEY, "left").fillna(0, ["n_children"]).checkpoint()
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("one").alias("up_one"), F.col("two").alias("up_two"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n_siblings"),
    )
    known = nodes.join(parents, ["depth", "up_one", "up_two"], "left")
    backwards, family = [-F.col("spot"), -F.col("node")], F.ceil(F.col("n_siblings") / SEGMENT)
    segment = F.coalesce(-F.floor(F.col("spot") * family), F.lit(0))
    return keyed_lag(known, ["parent"], backwards, segment, F.col("node"), "next_sibling")


def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each arc of a batch of nodes: the run it belongs to and its place there.

    A run is a stretch of the tour whose arcs lie in one batch, named by its first
    arc. Only its last arc has a ``next``: where the tour goes on.
    """
    for batch in batches:
        node, enter_next, leave_next, leaves, saved = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        arcs, following = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([enter_next, leave_next])
        order = np.argsort(arcs)
        at = order[np.minimum(np.searchsorted(arcs, following, sorter=order), len(arcs) - 1)]
        here = arcs[at] == following
        first, offset = np.arange(len(arcs)), np.zeros(len(arcs), np.int64)
        first[at[here]], offset[at[here]] = np.flatnonzero(here), 1
        # Each round doubles how far back an arc has looked.
        while (offset[first] > 0).any():
            first, offset = first[first], offset + offset[first]
        columns = [arcs, arcs[first], offset, pa.array(following, mask=here), np.append(leaves, 0 * leaves), np.append(saved, 0 * saved)]
        yield pa.record_batch([pa.array(c) for c in columns], names=["arc", "run", "offset", "next", "leaves", "saved"])


def ranked(runs: DataFrame) -> DataFrame:
    """For each run (run, next, length), the number of arcs from its first one to the end of the tour (run, left)."""
    end, found = F.lit(-1).cast("long"), None
    active = runs.select("run", F.col("next").alias("to"), F.col("length").alias("left")).checkpoint()
    for _ in range(max(active.count() - 1, 0).bit_length()):
        # Runs that have reached the end share a pointer and are left out of the join.
        ahead = active.select(F.col("run").alias("to"), F.col("to").alias("then"), F.col("left").alias("more"))
        moved = active.where(F.col("to") != end).join(ahead, "to").select("run", F.col("then").alias("to"), (F.col("left") + F.col("more")).alias("left"))
        active = moved.union(active.where(F.col("to") == end)).checkpoint()
    return active.select("run", "left")


def below_nodes(nodes: DataFrame) -> DataFrame:
    """Leaves and savings below each node, itself included: node, n_leaves, saved_tokens."""
    leaf = F.col("n_children") == 0
    enter_next = F.when(leaf, out_of("node")).otherwise(into("first_child"))
    leave_next = F.coalesce(into("next_sibling"), out_of("parent"), F.lit(-1))
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    links = nodes.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth").select("node", enter_next, leave_next, leaf.cast("long"), saved)
    arcs = links.mapInArrow(follow, RUNS).checkpoint()
    runs = ranked(arcs.where("next IS NOT NULL").select("run", "next", (F.col("offset") + 1).alias("length")))
    # Counted from the end of the tour, a node's way in comes after its way out.
    placed = arcs.join(runs, "run").select("arc", (F.col("left") - F.col("offset")).alias("place"), "leaves", "saved")
    sums = {"leaves_so_far": ("sum", F.col("leaves")), "saved_so_far": ("sum", F.col("saved"))}
    summed = keyed_prefix(placed, [], ["place"], F.floor(F.col("place") / SEGMENT), sums)
    spread = [(F.max(f"{name}_so_far") - F.min(f"{name}_so_far")).alias(to) for name, to in (("leaves", "n_leaves"), ("saved", "saved_tokens"))]
    return summed.groupBy(F.shiftright("arc", 1).alias("node")).agg(*spread)


ENDS = pa.schema([("depth", pa.int64()), ("one", pa.decimal128(38)), ("two", pa.decimal128(38)), ("first", pa.int64()), ("ids", pa.string())])
DIGESTS = pa.schema([*list(ENDS)[:3], ("ends_sha256", pa.string())])


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows of values as a batch."""
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(schema), schema)], schema=schema)


def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted conversation ids of each node in a batch as one text, with the smallest of them."""
    for batch in batches:
        rows = groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda row: row[:3])
        found = [(*key, own[0], ",".join(map(str, own))) for key, group in rows for own in [[row[3] for row in group]]]
        yield as_batch(found, ENDS)


def digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from their parts in order."""
    last, digest = None, None
    for batch in batches:
        done = []
        for *key, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if key == last:
                digest.update(f",{ids}".encode())
                continue
            if last:
                done.append((*last, digest.hexdigest()))
            last, digest = key, hashlib.sha256(ids.encode())
        yield as_batch(done, DIGESTS)
    if last:
        yield as_batch([(*last, digest.hexdigest())], DIGESTS)


def ended_at(opened: DataFrame, ids: DataFrame) -> DataFrame:
    """For each node where conversations end, the digest of their ids in ascending order.

    A digest is made in one go, so one task reads the ids of a node, but as joined
    texts of up to a batch each.
    """
    last = opened.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("last"))
    zero = F.lit(0)
    ends = ids.join(last, "conv_id", "left").select(*[F.coalesce(f"last.{k}", zero.cast("long" if k == "depth" else "decimal(38,0)")).alias(k) for k in KEY], "conv_id")
    key = "depth long, one decimal(38,0), two decimal(38,0)"
    parts = ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id").mapInArrow(join_ids, f"{key}, first long, ids string")
    return parts.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(digest_ids, f"{key}, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) lists all conversations if some have no turns. Returns conv_id (the
    smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (bytes of
    the texts that members share, each counted once less than it occurs, in the whole subtree) and
    ends_sha256 (a digest of the ids of the conversations that end there).
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    share_package(spark)
    named = turns if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    ids = named.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    opened = openings(turns).checkpoint()
    nodes = with_family(nodes_of(opened, ids)).checkpoint()
    return (
        nodes.join(below_nodes(nodes), "node")
        .join(ended_at(opened, ids), KEY, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
