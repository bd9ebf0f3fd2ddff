"""Feed-health jobs: how late and how often duplicated the readings arrive.

Choosing a watermark delay needs the distribution of arrival lateness
(``arrival_ms - ts_ms``); exactly-once delivery needs to know how often the
feed repeats a reading. Both are grouped aggregates, combined map-side before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import sensor_readings

DELAYS_MS = (1_000, 5_000, 10_000, 60_000)


def arrival_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: readings, approximate delay quantiles (p50, p95, p99, in
    ms, relative error 1%) and the share of readings that a bounded watermark
    of 1 s, 5 s, 10 s and 60 s would leave behind (delay above the bound).
    Readings with a reset clock (``ts_ms = 0``) are counted but left out of
    the delay figures."""
    d = sensor_readings(spark, base_dir).select("sensor_id", "ts_ms", "arrival_ms")
    delay = F.when(F.col("ts_ms") > 0, F.col("arrival_ms") - F.col("ts_ms"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], 100)
    shares = [
        F.try_divide(F.sum(F.when(delay > bound, 1).otherwise(0)), F.count(delay)).alias(f"late_share_{bound // 1000}s")
        for bound in DELAYS_MS
    ]
    out = d.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.when(F.col("ts_ms") == 0, 1).otherwise(0)).alias("clock_resets"),
        q.alias("_q"),
        *shares,
    )
    return out.select(
        "sensor_id", "readings", "clock_resets",
        F.col("_q")[0].alias("delay_p50_ms"), F.col("_q")[1].alias("delay_p95_ms"), F.col("_q")[2].alias("delay_p99_ms"),
        *[f"late_share_{b // 1000}s" for b in DELAYS_MS],
    )


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: readings delivered, distinct readings (by ``reading_id``)
    and extra deliveries of a reading already delivered."""
    d = sensor_readings(spark, base_dir).select("sensor_id", "reading_id")
    per_reading = d.groupBy("sensor_id", "reading_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_reading.groupBy("sensor_id").agg(
        F.sum("_n").alias("delivered"),
        F.count(F.lit(1)).alias("distinct_readings"),
        F.sum(F.col("_n") - 1).alias("extra_deliveries"),
    )


DUPLICATE_DELIVERIES_SQL = """
SELECT sensor_id, sum(n) AS delivered, count(*) AS distinct_readings, sum(n - 1) AS extra_deliveries
FROM (SELECT sensor_id, reading_id, count(*) AS n FROM sensor_readings GROUP BY sensor_id, reading_id)
GROUP BY sensor_id
"""
