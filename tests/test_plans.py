"""Plan shapes that the jobs rely on to scale.

These read the physical plan Spark chose: filters reach the Parquet scan,
scans read only needed columns, running scans move rows once, top-k is limited before the shuffle, and the only
single-partition step of a watermark is its bucket summary.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tidemark.operators.scan import keyed_lag, keyed_prefix
from tidemark.plans import events, sensors
from tidemark.sources.tables import sensor_readings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _base(data_root):
    return f"{data_root}/sf0.001"


def test_filter_reaches_the_scan(spark, data_root):
    plan = _plan(sensors.hub_sensor_readings(spark, _base(data_root)))
    assert "EqualTo(sensor_id,snr-hub-0001)" in plan


def test_projection_prunes_the_scan(spark, data_root):
    plan = _plan(sensors.map_sensor_ids(spark, _base(data_root)))
    assert "ReadSchema: struct<sensor_id:string>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    plan = _plan(sensors.top_two_temperatures(spark, _base(data_root)))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and plan.count("WindowGroupLimit") == 2
    assert plan.rfind("Exchange hashpartitioning(sensor_id") > partial


def row_shuffles(df, column):
    """How many exchanges move rows with ``column``, if no table may be broadcast."""
    spark = df.sparkSession
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(df.select("*")).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moved = [below for line, below in zip(lines, lines[1:]) if "Exchange" in line and f"{column}#" in below]
    # A summary may be chosen by the column, but has no row for each value unless that is a key.
    return sum("Aggregate" not in below or bool(re.search(rf"keys?=\[[^\]]*{column}#", below)) for below in moved)


def test_a_running_aggregate_moves_rows_once(spark, data_root):
    readings = sensor_readings(spark, _base(data_root))
    segment = F.floor(F.col("arrival_ms") / 600_000)
    scanned = keyed_prefix(readings, ["sensor_id"], ["arrival_ms", "reading_id"], segment, {"n": ("count", F.lit(1))})
    assert row_shuffles(scanned, "reading_id") == 1
    lagged = keyed_lag(readings, ["sensor_id"], ["arrival_ms", "reading_id"], segment, F.col("temperature"), "before")
    assert row_shuffles(lagged, "reading_id") == 1


def test_pattern_shuffles_on_key_and_segment(spark, data_root):
    plan = _plan(events.failed_login_triples(spark, _base(data_root)))
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+, _seg#\d+L", plan)


def test_watermark_single_partition_only_for_bucket_summary(spark, data_root):
    plan = _plan(sensors.ascending_watermarks(spark, _base(data_root)))
    singles = [m.start() for m in re.finditer("Exchange SinglePartition", plan)]
    assert len(singles) == 1
    below = plan[singles[0]:]
    assert re.search(r"HashAggregate\(keys=\[_seg#\d+L\]", below)


def test_time_joins_use_buckets(spark, data_root):
    assert "_bucket" in _plan(events.interval_pairs(spark, _base(data_root)))
