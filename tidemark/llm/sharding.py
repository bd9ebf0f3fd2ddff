"""Place documents on shards by a hierarchical weighted hash tree.

The tree has regions, racks and shards. A document starts at the root and, at
each level, every child draws an exponential variate from the hash of the
document id and the child's own name, divided by the child's weight; the lowest
draw wins. A child's draw depends on nothing but its name and weight, so a
change of weights moves documents only into or out of the subtree that changed.
A region added for a new shard therefore takes documents into itself and moves
none between the old shards.

A null document id hashes like any other value, so those rows share one shard;
repeated ids do too. Null texts have size 1. Every row gets a slot of its own;
rows that are equal get theirs in any order. An empty table gives no rows. Other
columns are ignored.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Region -> rack -> shard -> weight.
Tree = dict[str, dict[str, dict[int, float]]]

EIGHT_SHARDS: Tree = {
    "north": {"a": {0: 1.0, 1: 1.0}, "b": {2: 1.0, 3: 1.0}},
    "south": {"a": {4: 1.0, 5: 1.0}, "b": {6: 1.0, 7: 1.0}},
}


def with_new_region(tree: Tree, region: str, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, alone in a region of its own."""
    return tree | {region: {"a": {shard: weight}}}


def weight_of(node: dict | float) -> float:
    """A node weighs what its shards weigh."""
    return math.fsum(map(weight_of, node.values())) if isinstance(node, dict) else node


def place(key: Column, node: dict | float | int, path: str = "") -> Column:
    """The shard that ``key`` reaches below ``node``."""
    drawn = []
    for name, child in node.items():
        own = f"{path}/{name}"
        # The upper 53 bits as a number in (0, 1), then an exponential variate.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(own)), 11).cast("double") + 0.5) / 2**53
        shard = place(key, child, own) if isinstance(child, dict) else F.lit(name)
        drawn.append((-F.log(uniform) / weight_of(child), shard))
    if len(drawn) == 1:
        return drawn[0][1]
    lowest = F.least(*[draw for draw, _ in drawn])
    return reduce(lambda rest, one: F.when(one[0] == lowest, one[1]).otherwise(rest), reversed(drawn[:-1]), drawn[-1][1])


def with_slots(rows: DataFrame, shard: str, key: str, buckets: int) -> DataFrame:
    """Number each shard's rows from 0 without gaps, in column ``slot``.

    A shard is numbered in ``buckets`` parts by hash of ``key``, each counted
    first, so no task sorts a whole shard.
    """
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        parts.groupBy(shard, "_part")
        .agg(F.count("*").alias("_n"))
        .select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    )
    inside = Window.partitionBy(shard, "_part").orderBy(key, "text_crc32")
    numbered = parts.withColumn("_place", F.row_number().over(inside) - 1)
    return numbered.join(bases, [shard, "_part"]).withColumn("slot", F.col("_base") + F.col("_place")).drop("_part", "_base", "_place")


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """The shard and slot of each row of ``docs`` (doc_id, text), and its shard in the ``grown`` tree."""
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(F.col("doc_id"), tree).cast("int").alias("shard"),
        place(F.col("doc_id"), grown).cast("int").alias("grown_shard"),
    )
    return with_slots(placed, "shard", "doc_id", buckets).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put every document on one of eight shards, and say where a ninth shard would move it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return shard_documents(docs, EIGHT_SHARDS, with_new_region(EIGHT_SHARDS, "west", 8))
