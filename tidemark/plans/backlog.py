"""How far the readers of a message log are behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import offset_commits, topic_records

MOST_BROADCAST = 100_000


def unread_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer group and partition of the topics it reads: its position, unread records and the oldest of them.

    A group's position is that of its last commit; it is null where the group never committed. The positions of all
    groups cut a partition into stretches. Records are counted per stretch before they are shuffled, and
    the counts from a position to the end of the log add up to what is unread there. So the log is read once,
    however many groups there are.
    """
    log = ["topic", "partition"]
    commits = offset_commits(spark, base_dir)
    positions = commits.groupBy("group_id", *log).agg(F.max_by("next_offset", F.struct("commit_ms", "commit_id")).alias("next_offset"))
    cuts = positions.groupBy(*log).agg(F.collect_set("next_offset").alias("cuts"))
    cuts = F.broadcast(cuts) if positions.count() <= MOST_BROADCAST else cuts
    records = topic_records(spark, base_dir).select(*log, "offset", "broker_ms").join(cuts, log, "left")
    cut = F.array_max(F.filter("cuts", lambda position: position <= F.col("offset")))
    stretches = records.groupBy(*log, cut.alias("next_offset")).agg(F.count("*").alias("n"), F.min("broker_ms").alias("oldest"))
    empty = positions.select(*log, "next_offset", F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("oldest"))
    sums = stretches.unionByName(empty).groupBy(*log, "next_offset").agg(F.sum("n").alias("n"), F.min("oldest").alias("oldest"))
    to_end = Window.partitionBy(*log).orderBy(F.desc_nulls_last("next_offset")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unread = sums.select(*log, "next_offset", F.sum("n").over(to_end).alias("unread"), F.min("oldest").over(to_end).alias("oldest_unread_ms"))
    known = positions.join(unread, [*log, "next_offset"])
    read_topics = positions.select("group_id", "topic").distinct()
    partitions = stretches.select(*log).distinct()
    return read_topics.join(partitions, "topic").join(known, ["group_id", *log], "left").select(
        "group_id", *log, "next_offset", "unread", "oldest_unread_ms")


UNREAD_RECORDS_SQL = """
WITH p AS (SELECT group_id, topic, partition, arg_max(next_offset, (commit_ms, commit_id)) AS next_offset FROM offset_commits GROUP BY ALL),
  g AS (SELECT DISTINCT p.group_id, r.topic, r.partition FROM p JOIN (SELECT DISTINCT topic, partition FROM topic_records) r USING (topic))
SELECT g.group_id, g.topic, g.partition, any_value(p.next_offset) AS next_offset,
       CASE WHEN any_value(p.next_offset) IS NOT NULL THEN count(r."offset") END AS unread, min(r.broker_ms) AS oldest_unread_ms
FROM g LEFT JOIN p ON p.group_id = g.group_id AND p.topic = g.topic AND p.partition = g.partition
LEFT JOIN topic_records r ON r.topic = g.topic AND r.partition = g.partition AND r."offset" >= p.next_offset
GROUP BY g.group_id, g.topic, g.partition
"""
