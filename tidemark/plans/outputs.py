"""Jobs that write their results to separate outputs, and return what is stored there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import events, keyed, landed, sensors
from tidemark.session import scratch_dir
from tidemark.sources.tables import sensor_readings
from tidemark.streaming.jobs import write_routes


def stored_by(rows: DataFrame, column: str, purpose: str) -> DataFrame:
    """Append ``rows`` to one folder per value of ``column``, then read all of them."""
    spark = rows.sparkSession
    outputs = scratch_dir(spark, purpose)
    write_routes(rows, column, outputs)
    return spark.read.schema(rows.schema).parquet(outputs).select(*rows.columns)


def readings_and_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All readings in the main output, those below zero also in the alert output."""
    return stored_by(sensors.below_zero_routes(spark, base_dir), "route", "readings-and-alerts")


def window_counts_and_late_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window counts in one output, lines that came after their window closed in another."""
    return stored_by(keyed.window_counts_with_late_lines(spark, base_dir), "kind", "counts-and-late-lines")


def paid_and_timed_out_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders paid in time in one output, orders that timed out in another."""
    return stored_by(events.order_payment_outcomes(spark, base_dir), "status", "order-outcomes")


def sensor_selections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings of two sensors, each in its own output."""
    return stored_by(landed.routed_sensor_selections(spark, base_dir), "route", "sensor-selections")


def readings_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """All readings in one folder per output partition, a sensor's readings in one of them."""
    return stored_by(sensors.layout_by_sensor(spark, base_dir), "partition_id", "readings-by-partition")


def hourly_temperatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperatures per sensor and hour, from readings counted once each.

    Readings of a clock that was reset (``ts_ms`` of zero or less) are written
    to a quarantine table instead. Returns the summary table.
    """
    readings = sensor_readings(spark, base_dir)
    outputs = scratch_dir(spark, "hourly-temperatures")
    reset = F.col("ts_ms") <= 0
    readings.where(reset).dropDuplicates(["reading_id"]).write.parquet(f"{outputs}/quarantine")
    hour = F.col("ts_ms") - F.col("ts_ms") % 3_600_000
    summary = (
        readings.where(~reset).select("reading_id", "sensor_id", "ts_ms", "temperature").dropDuplicates(["reading_id"])
        .groupBy(F.lower(F.trim("sensor_id")).alias("sensor_id"), hour.alias("hour_start_ms"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("temperature").alias("avg_temperature"),
        )
    )
    summary.write.parquet(f"{outputs}/summary")
    return spark.read.schema(summary.schema).parquet(f"{outputs}/summary")


HOURLY_TEMPERATURES_SQL = """
WITH r AS (SELECT DISTINCT reading_id, lower(trim(sensor_id, ' ')) AS sensor_id, ts_ms, temperature
           FROM sensor_readings WHERE ts_ms > 0)
SELECT sensor_id, ts_ms // 3600000 * 3600000 AS hour_start_ms, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temperature
FROM r GROUP BY ALL
"""
