"""Jobs over topics of a stored message log.

A topic is read as a stream of the log table, and a topic is written as an
append-only folder of records. The checkpoint holds how far a job has read, so
it goes on from there after a stop. For a live broker, see
``sources.streams.message_log_stream`` and ``write_message_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_dir, tuned
from tidemark.sources.lines import parse_topic_reading
from tidemark.sources.streams import keyless_records, table_stream
from tidemark.sources.tables import offset_commits
from tidemark.streaming.jobs import append_to_folder, run_to_end


def records_for_group(
    spark: SparkSession, base_dir: str, topic: str = "alerts-out", group: str = "consumer-group"
) -> DataFrame:
    """Records of a topic that a consumer group has still to read.

    Each partition starts at the group's last commit. Where the group never
    committed, it starts behind the stored records, and so reads none of them.
    The starting positions are stored with the job, so later commits don't move
    them under a restarted job.
    """
    tuned(spark)
    work = scratch_dir(spark, "group-records")
    commits = offset_commits(spark, base_dir).where((F.col("group_id") == group) & (F.col("topic") == topic))
    commits.groupBy("partition").agg(
        F.max_by("next_offset", F.struct("commit_ms", "commit_id")).alias("position")
    ).write.parquet(f"{work}/positions")
    positions = spark.read.schema("partition int, position long").parquet(f"{work}/positions")
    log = table_stream(spark, base_dir, "topic_records").where(F.col("topic") == topic)
    unread = log.join(positions, "partition").where("offset >= position").select("partition", "offset", "value")
    run_to_end(append_to_folder(unread, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema("partition int, offset long, value string").parquet(f"{work}/out")


RECORDS_FOR_GROUP_SQL = """
WITH c AS (SELECT partition, next_offset FROM offset_commits WHERE group_id = 'consumer-group' AND topic = 'alerts-out'
           QUALIFY row_number() OVER (PARTITION BY partition ORDER BY commit_ms DESC, commit_id DESC) = 1)
SELECT partition, "offset", value FROM topic_records JOIN c USING (partition)
WHERE topic = 'alerts-out' AND "offset" >= next_offset
"""


def frost_alerts_sent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send each reading below zero degrees on to an alert topic, as a record without a key."""
    tuned(spark)
    work = scratch_dir(spark, "frost-alerts")
    log = table_stream(spark, base_dir, "topic_records").where(F.col("topic") == "sensor-readings")
    cold = parse_topic_reading(log).where("ok AND temperature < 0")
    alerts = cold.select("partition", "offset", F.lit(None).cast("string").alias("key"), "value")
    run_to_end(append_to_folder(alerts, f"{work}/topic", f"{work}/checkpoint"))
    return spark.read.schema("partition int, offset long, value string").parquet(f"{work}/topic")


FROST_ALERTS_SENT_SQL = r"""
WITH t AS (SELECT partition, "offset", value, string_split(value, ',') AS f FROM topic_records WHERE topic = 'sensor-readings')
SELECT partition, "offset", value FROM t
WHERE len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND try_cast(f[3] AS DOUBLE) < 0
"""


def lines_sent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send every text line to a topic, as a record without a key."""
    tuned(spark)
    work = scratch_dir(spark, "lines-sent")
    records = keyless_records(table_stream(spark, base_dir, "text_lines"), F.col("line"))
    run_to_end(append_to_folder(records, f"{work}/topic", f"{work}/checkpoint"))
    return spark.read.schema("key string, value string").parquet(f"{work}/topic")
