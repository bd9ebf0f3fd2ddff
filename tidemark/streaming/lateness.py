"""Late readings of a stream whose micro-batches are hours of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_dir, tuned
from tidemark.sources.streams import land_rows, landed_stream
from tidemark.sources.tables import sensor_readings
from tidemark.streaming.jobs import run_to_end


def late_readings_routed(
    spark: SparkSession, base_dir: str, batch_ms: int = 3_600_000, size_ms: int = 10_000, delay_ms: int = 5000
) -> DataFrame:
    """Append each reading that is late under its micro-batch's watermark to an output.

    All readings that arrive in one span of ``batch_ms`` form a micro-batch. They
    meet the newest event time of earlier micro-batches, less ``delay_ms``, and
    are late if that reaches the end of their window. Each micro-batch stores its
    newest event time and its late readings under its number, so a micro-batch
    that is run again after a stop gives the same rows once.
    """
    tuned(spark)
    work = scratch_dir(spark, "late-readings")
    landing, newest, late = f"{work}/landing", f"{work}/newest", f"{work}/late"

    def route(batch: DataFrame, batch_id: int) -> None:
        seen = None
        if batch_id:
            earlier = spark.read.schema("batch long, ts_ms long").parquet(newest).where(F.col("batch") < batch_id)
            seen = earlier.agg(F.max("ts_ms")).first()[0]
        batch.agg(F.max("ts_ms").alias("ts_ms")).write.mode("overwrite").parquet(f"{newest}/batch={batch_id}")
        start = F.col("ts_ms") - F.pmod("ts_ms", F.lit(size_ms))
        closed = F.lit(False) if seen is None else start + size_ms - 1 <= seen - delay_ms
        batch.where(closed).select("sensor_id", start.alias("window_start_ms"), "reading_id").write.mode(
            "overwrite").parquet(f"{late}/batch={batch_id}")

    readings = sensor_readings(spark, base_dir).select("sensor_id", "ts_ms", "reading_id", "arrival_ms")
    span = F.floor(F.col("arrival_ms") / batch_ms)
    spans = sorted(row[0] for row in readings.select(span).distinct().collect()) or [0]
    for i in spans:
        arrived = (F.col("arrival_ms") >= i * batch_ms) & (F.col("arrival_ms") < (i + 1) * batch_ms)
        land_rows(readings.where(arrived), landing)
        stream = landed_stream(spark, landing, readings.schema)
        run_to_end(stream.writeStream.foreachBatch(route).option("checkpointLocation", f"{work}/checkpoint"))
    return spark.read.schema("sensor_id string, window_start_ms long, reading_id long").parquet(f"{late}/batch=*")


LATE_READINGS_ROUTED_SQL = """
WITH h AS (SELECT arrival_ms // 3600000 AS hour, max(ts_ms) AS newest FROM sensor_readings GROUP BY ALL),
  w AS (SELECT hour, max(newest) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm FROM h)
SELECT sensor_id, ts_ms // 10000 * 10000 AS window_start_ms, reading_id
FROM sensor_readings JOIN w ON hour = arrival_ms // 3600000 WHERE wm >= ts_ms // 10000 * 10000 + 9999
"""
