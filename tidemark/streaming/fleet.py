"""Live tables over a fleet of sensors: an overview per window, and sensors that fell silent.

Both jobs keep what they carry from one micro-batch to the next in ``BatchTables``, so a
micro-batch that runs again after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.operators.windows import tumbling_start
from tidemark.plans.fleet import HOUR_MS, clean_sensor_id, finite
from tidemark.session import scratch_dir, tuned
from tidemark.sources.streams import UpsertTable, tasks_for
from tidemark.sources.tables import sensor_readings
from tidemark.streaming.carried import BatchTables, split_end
from tidemark.streaming.jobs import replay


class SeenReadings:
    """All readings of a stream, stored by hour of their own clock, to recompute windows that change later."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, readings: DataFrame, batch_id: int) -> list[int]:
        """Store a micro-batch's readings, and return their hours. Run again, it replaces what it wrote."""
        placed = readings.withColumns({"hour": F.floor(F.col("window_start_ms") / HOUR_MS), "batch": F.lit(batch_id)})
        rows = {row["hour"]: row["count"] for row in placed.groupBy("hour").count().collect()}
        ranges = placed.repartitionByRange(tasks_for(self.spark, sum(rows.values())), "window_start_ms")
        ranges.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(self.folder)
        return list(rows)

    def of(self, hours: list[int], schema: str) -> DataFrame:
        """The stored readings of some hours; no other hour is read or listed."""
        if not hours:
            return self.spark.createDataFrame([], schema)
        own = [f"{self.folder}/hour={hour}" for hour in hours]
        return self.spark.read.schema(schema).option("basePath", self.folder).parquet(*own).drop("hour", "batch")


def overview_writer(spark: SparkSession, folder: str, table: UpsertTable, size_ms: int = 10_000) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that keeps ``table`` at the overview of all windows.

    Every window that a micro-batch has readings for gets a new row, open or long closed, so with micro-batches of
    a second or less, open windows are updated each second. Readings that were delivered before don't count again.
    """
    seen = SeenReadings(spark, f"{folder}/readings")
    schema = "reading_id long, sensor_id string, temperature double, window_start_ms long"

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = split_end(batch)[0].where("ts_ms > 0").select(
            "reading_id", clean_sensor_id().alias("sensor_id"), finite("temperature").alias("temperature"),
            tumbling_start("ts_ms", size_ms).alias("window_start_ms"))
        hours = seen.add(arrived, batch_id)
        stored = seen.of(hours, schema)
        changed = stored.join(arrived.select("window_start_ms").distinct(), "window_start_ms", "left_semi")
        # Dealt out before copies are dropped, or each task would hold all readings of the files it reads.
        per_sensor = changed.repartition(tasks_for(spark, stored.count()), "reading_id").dropDuplicates(["reading_id"]).groupBy("window_start_ms", "sensor_id").agg(
            F.count("*").alias("readings"), F.min("temperature").alias("coldest"))
        coldest = F.min(F.when(F.col("coldest").isNotNull(), F.struct("coldest", "sensor_id")))
        rows = per_sensor.groupBy("window_start_ms").agg(
            F.sum("readings").alias("readings"), F.count("*").alias("active_sensors"),
            F.count_if(F.col("coldest") < 0).alias("freezing_sensors"), coldest.alias("least"))
        table.merge_batch(rows.select(
            "window_start_ms", "readings", "active_sensors", "freezing_sensors",
            F.col("least.coldest").alias("min_temperature"), F.col("least.sensor_id").alias("coldest_sensor")), batch_id)

    return write


def silence_writer(tables: BatchTables, table: UpsertTable, silent_ms: int = 60_000) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that keeps ``table`` at all silences of ``silent_ms`` or more.

    A silence is written as soon as the newest arrival of any sensor is ``silent_ms`` past the sensor's last one, and
    written again with its end when the sensor is back. Readings must come in order of arrival. Two arrivals
    in one span of ``silent_ms`` have no silence between them, so a busy sensor counts as two arrivals per span.
    """
    schema = "sensor_id string, last_ms long"

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived, ended = split_end(batch)
        spans = arrived.groupBy(clean_sensor_id().alias("sensor_id"), F.floor(F.col("arrival_ms") / silent_ms)).agg(
            F.min("arrival_ms").alias("first_ms"), F.max("arrival_ms").alias("last_ms")).select("sensor_id", "first_ms", "last_ms")
        spans = spans.persist()
        try:
            _, now = tables.newest(batch_id, spans, "last_ms", ended)
            carried = tables.last("seen", batch_id, schema).select("sensor_id", F.col("last_ms").alias("first_ms"), "last_ms")
            all_ = carried.unionByName(spans)
            tables.write("seen", batch_id, all_.groupBy("sensor_id").agg(F.max("last_ms").alias("last_ms")))
            back = F.lead("first_ms").over(Window.partitionBy("sensor_id").orderBy("last_ms", "first_ms"))
            until = F.coalesce("back_ms", F.lit(now).cast("long"))
            silences = all_.withColumn("back_ms", back).where(until - F.col("last_ms") >= silent_ms)
            table.merge_batch(silences.select(
                "sensor_id", F.col("last_ms").alias("silent_from_ms"), (F.col("last_ms") + silent_ms).alias("alert_ms"), "back_ms"), batch_id)
        finally:
            spans.unpersist()

    return write


def _job(write: Callable[[DataFrame, int], None], folder: str) -> Callable[[DataFrame], DataStreamWriter]:
    return lambda stream: stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")


def overview_per_window(spark: SparkSession, base_dir: str, slices: int = 2) -> DataFrame:
    """Whole job: readings streamed into a live overview of all sensors per 10 s window. Returns the table."""
    tuned(spark)
    folder = scratch_dir(spark, "fleet-overview")
    table = UpsertTable(f"{folder}/table", ["window_start_ms"])
    readings = sensor_readings(spark, base_dir)
    replay(readings, "arrival_ms", _job(overview_writer(spark, folder, table), folder), slices)
    return table.current(spark)


def silent_sensors(spark: SparkSession, base_dir: str, slices: int = 2) -> DataFrame:
    """Whole job: readings streamed into a table of sensors that sent nothing for a minute, and when they came back."""
    tuned(spark)
    tables = BatchTables(spark, scratch_dir(spark, "silent-sensors"))
    table = UpsertTable(f"{tables.folder}/table", ["sensor_id", "silent_from_ms"])
    readings = sensor_readings(spark, base_dir).select("sensor_id", "arrival_ms")
    replay(readings, "arrival_ms", _job(silence_writer(tables, table), tables.folder), slices, eoi_times=("arrival_ms",))
    return table.current(spark)


OVERVIEW_PER_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT reading_id, lower(trim(sensor_id, ' ')) AS sensor_id, ts_ms,
                  CASE WHEN isfinite(temperature) THEN temperature END AS temperature FROM sensor_readings WHERE ts_ms > 0)
SELECT ts_ms // 10000 * 10000 AS window_start_ms, count(*) AS readings, count(DISTINCT sensor_id) AS active_sensors,
       count(DISTINCT sensor_id) FILTER (temperature < 0) AS freezing_sensors, min(temperature) AS min_temperature,
       arg_min(sensor_id, (temperature, sensor_id)) FILTER (temperature IS NOT NULL) AS coldest_sensor
FROM r GROUP BY ALL
"""

SILENT_SENSORS_SQL = """
WITH a AS (SELECT DISTINCT lower(trim(sensor_id, ' ')) AS sensor_id, arrival_ms FROM sensor_readings),
  n AS (SELECT *, lead(arrival_ms) OVER (PARTITION BY sensor_id ORDER BY arrival_ms) AS back_ms FROM a)
SELECT sensor_id, arrival_ms AS silent_from_ms, arrival_ms + 60000 AS alert_ms, back_ms
FROM n WHERE back_ms IS NULL OR back_ms - arrival_ms >= 60000
"""
