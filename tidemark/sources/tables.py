"""Stored event tables, always read with a declared schema (never inferred).

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``. Times are
epoch milliseconds in UTC held as ``long``. Reading by declared schema lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("arrival_ms", T.LongType()),
    ]
)

READING_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

KEYED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("arrival_ms", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

GATE_CONTROLS = T.StructType(
    [
        T.StructField("control_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("control_ms", T.LongType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrival_ms", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LOGIN_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("is_fail", T.BooleanType()),
        T.StructField("ip_addr", T.StringType()),
        T.StructField("event_ms", T.LongType()),
    ]
)

ORDER_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("order_ms", T.LongType()),
    ]
)

PAGE_ACTIONS = T.StructType(
    [
        T.StructField("action_id", T.LongType()),
        T.StructField("user_key", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("action_ms", T.LongType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("broker_ms", T.LongType()),
    ]
)

OFFSET_COMMITS = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("commit_ms", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sensor_readings": SENSOR_READINGS,
    "reading_lines": READING_LINES,
    "keyed_lines": KEYED_LINES,
    "gate_controls": GATE_CONTROLS,
    "text_lines": TEXT_LINES,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "page_actions": PAGE_ACTIONS,
    "topic_records": TOPIC_RECORDS,
    "offset_commits": OFFSET_COMMITS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def sensor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reading_lines")


def keyed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "keyed_lines")


def gate_controls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gate_controls")


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def login_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "login_events")


def order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_events")


def page_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_actions")


def topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def offset_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "offset_commits")
