"""Jobs over stored sensor readings (``sensor_readings``).

Each job takes ``(spark, base_dir)``, reads the table under its declared
schema and returns a DataFrame. Keys are exact strings: case and trailing
spaces make different sensors. Arrival order is ``(arrival_ms, reading_id)``;
processing time is ``arrival_ms``; event time is ``ts_ms``.

``*_SQL`` constants state, in DuckDB SQL over the same table, what a job
returns; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.groups import process_windows
from tidemark.functions.strings import scaled_string_hash
from tidemark.functions.udfs import register_mean_aggregate, register_scaled_hash
from tidemark.operators import basic, lateness, partitioning, running, timers, windows
from tidemark.sources.tables import SENSOR_READINGS, sensor_readings

HUB_SENSOR = "snr-hub-0001"
READING_COLS = ["reading_id", "sensor_id", "ts_ms", "temperature", "arrival_ms"]


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_readings(spark, base_dir)


# ---------------------------------------------------------------- projections

def map_sensor_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading mapped to its sensor id, one output per input."""
    return basic.map_project(_readings(spark, base_dir), "sensor_id")


MAP_SENSOR_IDS_SQL = "SELECT sensor_id FROM sensor_readings"


def hub_sensor_readings(spark: SparkSession, base_dir: str, sensor: str = HUB_SENSOR) -> DataFrame:
    """Readings of one named sensor (exact match), unchanged."""
    return basic.filter_equals(_readings(spark, base_dir), "sensor_id", sensor)


HUB_SENSOR_READINGS_SQL = "SELECT * FROM sensor_readings WHERE sensor_id = 'snr-hub-0001'"


def select_filter_by_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expose fields as id/ts/temperature and filter with an expression string."""
    d = _readings(spark, base_dir).withColumnsRenamed({"sensor_id": "id", "ts_ms": "ts"})
    return basic.select_where(d, ["id", "ts", "temperature"], f"id = '{HUB_SENSOR}'")


SELECT_FILTER_BY_EXPRESSION_SQL = (
    "SELECT sensor_id AS id, ts_ms AS ts, temperature FROM sensor_readings "
    "WHERE sensor_id = 'snr-hub-0001'"
)


def sql_over_readings_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the readings as view ``readings`` and run a SQL SELECT ... WHERE."""
    _readings(spark, base_dir).selectExpr(
        "sensor_id AS id", "ts_ms AS ts", "temperature"
    ).createOrReplaceTempView("readings")
    return spark.sql("select id, ts, temperature from readings where id = 'snr-00-0002'")


SQL_OVER_READINGS_VIEW_SQL = (
    "SELECT sensor_id AS id, ts_ms AS ts, temperature FROM sensor_readings "
    "WHERE sensor_id = 'snr-00-0002'"
)


def readings_as_named_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expose the readings as view ``sensor`` (sensor_id→id, ts_ms→ts) and query it."""
    _readings(spark, base_dir).select(
        F.col("sensor_id").alias("id"), F.col("ts_ms").alias("ts"), "temperature"
    ).createOrReplaceTempView("sensor")
    return spark.table("sensor")


READINGS_AS_NAMED_VIEW_SQL = (
    "SELECT sensor_id AS id, ts_ms AS ts, temperature FROM sensor_readings"
)


def readings_as_record_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebind (sensor_id, ts_ms, temperature) to the record (id, timestamp,
    temperature) by position."""
    from pyspark.sql import types as T

    record = T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
    ])
    d = _readings(spark, base_dir).select("sensor_id", "ts_ms", "temperature")
    return basic.rename_to(d, ["id", "timestamp", "temperature"], record)


READINGS_AS_RECORD_TYPE_SQL = (
    "SELECT sensor_id AS id, ts_ms AS \"timestamp\", temperature FROM sensor_readings"
)


def below_zero_routes(spark: SparkSession, base_dir: str, threshold: float = 0.0) -> DataFrame:
    """Every reading to route ``main``; readings below ``threshold`` also to ``alert``."""
    d = _readings(spark, base_dir).select("reading_id", "sensor_id", "ts_ms", "temperature")
    return basic.route_with_side_output(d, F.col("temperature") < F.lit(threshold))


BELOW_ZERO_ROUTES_SQL = """
SELECT 'main' AS route, reading_id, sensor_id, ts_ms, temperature FROM sensor_readings
UNION ALL
SELECT 'alert', reading_id, sensor_id, ts_ms, temperature FROM sensor_readings WHERE temperature < 0
"""


def sensor_id_hashes(spark: SparkSession, base_dir: str, factor: int = 5) -> DataFrame:
    """32-bit JVM string hash of each sensor id, times ``factor`` with wrap-around."""
    d = _readings(spark, base_dir)
    return d.select("reading_id", "sensor_id", scaled_string_hash("sensor_id", factor).alias("hash_code"))


def _duckdb_scaled_hash(arg: str, factor: int) -> str:
    units = (
        f"flatten(list_transform(string_split({arg}, ''), lambda c: CASE WHEN unicode(c) > 65535 "
        f"THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] "
        f"ELSE [unicode(c)] END))"
    )
    h = f"list_reduce(list_prepend(0::BIGINT, {units}), lambda acc, u: (acc * 31 + u) % 4294967296)"
    signed = f"(CASE WHEN {h} >= 2147483648 THEN {h} - 4294967296 ELSE {h} END)"
    m = f"((({signed}) * {factor}) % 4294967296 + 4294967296) % 4294967296"
    return (
        f"CASE WHEN {arg} = '' THEN 0 ELSE "
        f"CAST(CASE WHEN {m} >= 2147483648 THEN {m} - 4294967296 ELSE {m} END AS INTEGER) END"
    )


SENSOR_ID_HASHES_SQL = (
    f"SELECT reading_id, sensor_id, {_duckdb_scaled_hash('sensor_id', 5)} AS hash_code "
    f"FROM sensor_readings"
)


def hash_udf_from_sql(spark: SparkSession, base_dir: str, factor: int = 5) -> DataFrame:
    """Register the scaled hash as SQL function ``hashCode_Udf1`` and call it
    on view ``sensor_udf``."""
    register_scaled_hash(spark, "hashCode_Udf1", factor)
    _readings(spark, base_dir).select(F.col("sensor_id").alias("id")).createOrReplaceTempView("sensor_udf")
    return spark.sql("SELECT id, hashCode_Udf1(id) AS hash_code FROM sensor_udf")


HASH_UDF_FROM_SQL_SQL = (
    f"SELECT sensor_id AS id, {_duckdb_scaled_hash('sensor_id', 5)} AS hash_code FROM sensor_readings"
)


def mean_udaf_from_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the user aggregate ``avgTemp`` and use it under GROUP BY in SQL."""
    register_mean_aggregate(spark, "avgTemp")
    _readings(spark, base_dir).select(
        F.col("sensor_id").alias("id"), "temperature"
    ).createOrReplaceTempView("sensor_agg")
    return spark.sql("SELECT id, avgTemp(temperature) AS avg_temp FROM sensor_agg GROUP BY id")


MEAN_UDAF_FROM_SQL_SQL = (
    "SELECT sensor_id AS id, avg(temperature) AS avg_temp FROM sensor_readings GROUP BY sensor_id"
)


# ------------------------------------------------------------------- layouts

def layout_by_sensor(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """All readings of one sensor in one of ``n`` output partitions."""
    return partitioning.key_partition(_readings(spark, base_dir), "sensor_id", n)


def layout_pinned_hub(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """The hub sensor pinned to partition 2, other readings scattered over ``n``."""
    if n <= 2:
        raise ValueError("the pinned partition 2 needs more than 2 partitions")
    return partitioning.custom_partition(_readings(spark, base_dir), "sensor_id", {HUB_SENSOR: 2}, n)


def layout_balanced(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Readings spread evenly over ``n`` partitions regardless of key."""
    return partitioning.rebalance(_readings(spark, base_dir), n)


# ------------------------------------------------------------ running / keyed

def running_max_per_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each reading, the highest temperature its sensor has sent so far."""
    d = _readings(spark, base_dir).select("reading_id", "sensor_id", "ts_ms", "temperature", "arrival_ms")
    out = running.running_max(d, "sensor_id", ["arrival_ms", "reading_id"], "temperature", "max_temperature")
    return out.select("reading_id", "sensor_id", "ts_ms", "max_temperature")


RUNNING_MAX_PER_READING_SQL = """
SELECT reading_id, sensor_id, ts_ms,
       max(temperature) OVER (PARTITION BY sensor_id ORDER BY arrival_ms, reading_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM sensor_readings
"""


def running_max_first_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum temperature with the time of the sensor's first reading."""
    d = _readings(spark, base_dir).select("reading_id", "sensor_id", "ts_ms", "temperature", "arrival_ms")
    out = running.running_max(
        d, "sensor_id", ["arrival_ms", "reading_id"], "temperature", "max_temperature",
        first_col=("ts_ms", "first_ts_ms"),
    )
    return out.select("reading_id", "sensor_id", "first_ts_ms", "max_temperature")


RUNNING_MAX_FIRST_FIELDS_SQL = """
SELECT reading_id, sensor_id,
       first_value(ts_ms) OVER w AS first_ts_ms,
       max(temperature) OVER w AS max_temperature
FROM sensor_readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival_ms, reading_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def count_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor, copies and null temperatures counted."""
    return _readings(spark, base_dir).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("cnt"))


COUNT_PER_SENSOR_SQL = "SELECT sensor_id, count(*) AS cnt FROM sensor_readings GROUP BY sensor_id"


def count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add/retract changelog of the running count per sensor (2n − 1 rows per key)."""
    counts = count_per_sensor(spark, base_dir)
    return running.retract_changelog_from_counts(counts, "sensor_id")


COUNT_CHANGELOG_SQL = """
WITH c AS (SELECT sensor_id, count(*) AS n FROM sensor_readings GROUP BY sensor_id),
s AS (SELECT sensor_id, unnest(generate_series(1, 2 * n - 1)) AS seq FROM c)
SELECT sensor_id, seq, seq % 2 = 1 AS is_add,
       CASE WHEN seq % 2 = 1 THEN (seq + 1) // 2 ELSE seq // 2 END AS cnt
FROM s
"""


def rows_frame_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of each reading and up to two earlier ones of its sensor in event time."""
    d = _readings(spark, base_dir).select("reading_id", "sensor_id", "ts_ms")
    return running.rows_frame_count(d, "sensor_id", ["ts_ms", "reading_id"], 2).select(
        "reading_id", "sensor_id", "ts_ms", "cnt"
    )


ROWS_FRAME_COUNTS_SQL = """
SELECT reading_id, sensor_id, ts_ms,
       count(*) OVER (PARTITION BY sensor_id ORDER BY ts_ms, reading_id
                      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS cnt
FROM sensor_readings
"""


def range_frame_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative count per sensor up to each reading's event time (ties share)."""
    d = _readings(spark, base_dir).select("reading_id", "sensor_id", "ts_ms")
    return running.range_count(d, "sensor_id", "ts_ms").select("reading_id", "sensor_id", "ts_ms", "cnt")


RANGE_FRAME_COUNTS_SQL = """
SELECT reading_id, sensor_id, ts_ms,
       count(*) OVER (PARTITION BY sensor_id ORDER BY ts_ms
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM sensor_readings
"""


def top_two_temperatures(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """The two highest temperatures per sensor with rank; ties take separate ranks."""
    d = _readings(spark, base_dir).select("sensor_id", "temperature")
    return running.top_k_per_key(d, "sensor_id", "temperature", k).select(
        "sensor_id", "temperature", F.col("rank").cast("int")
    )


TOP_TWO_TEMPERATURES_SQL = """
SELECT sensor_id, temperature, rank FROM (
  SELECT sensor_id, temperature,
         CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY temperature DESC) AS INTEGER) AS rank
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE rank <= 2
"""


# ------------------------------------------------------------------- windows

def _win5(d: DataFrame, agg, name: str) -> DataFrame:
    return windows.tumbling_aggregate(d, ["sensor_id"], "arrival_ms", 5000, [agg.alias(name)])


def mean_per_5s_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per sensor per 5 s processing-time window (sensor, mean)."""
    out = _win5(_readings(spark, base_dir), F.avg("temperature"), "avg_temperature")
    return out.select("sensor_id", "avg_temperature")


def _duck_start(col: str, size: int) -> str:
    return f"(floor({col} / {size}.0)::BIGINT * {size})"


MEAN_PER_5S_WINDOW_SQL = f"""
SELECT sensor_id, avg(temperature) AS avg_temperature FROM sensor_readings
GROUP BY sensor_id, {_duck_start('arrival_ms', 5000)}
"""


def mean_per_5s_window_with_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 5 s window, a user function over the window's rows gives their mean with the bounds."""
    readings = _readings(spark, base_dir).select(F.col("sensor_id").alias("id"), "arrival_ms", "temperature")
    return process_windows(readings, "id", "arrival_ms", 5000, mean_with_bounds, "avg double, start_ms long, end_ms long")


def mean_with_bounds(batches: Iterator[pa.RecordBatch], start_ms: int, end_ms: int) -> list[tuple]:
    """The mean of a window's first column, read batch by batch."""
    total, n = 0.0, 0
    for batch in batches:
        for value in batch.column(0).drop_null().to_pylist():
            total, n = total + value, n + 1
    return [(total / n if n else None, start_ms, end_ms)]


MEAN_PER_5S_WINDOW_WITH_BOUNDS_SQL = f"""
SELECT sensor_id AS id, avg(temperature) AS avg, {_duck_start('arrival_ms', 5000)} AS start_ms,
       {_duck_start('arrival_ms', 5000)} + 5000 AS end_ms
FROM sensor_readings GROUP BY sensor_id, {_duck_start('arrival_ms', 5000)}
"""


def mean_per_window_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mergeable mean per sensor per 5 s window with bounds as UTC timestamps."""
    out = _win5(_readings(spark, base_dir), F.avg("temperature"), "avg_temperature")
    return out.select(
        "sensor_id",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "avg_temperature",
    )


MEAN_PER_WINDOW_TIMESTAMPS_SQL = f"""
SELECT sensor_id, make_timestamp({_duck_start('arrival_ms', 5000)} * 1000) AS window_start,
       make_timestamp(({_duck_start('arrival_ms', 5000)} + 5000) * 1000) AS window_end,
       avg(temperature) AS avg_temperature
FROM sensor_readings GROUP BY sensor_id, {_duck_start('arrival_ms', 5000)}
"""


def min_per_5s_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum temperature per sensor per 5 s window (slide 5 s), with bounds."""
    out = windows.sliding_aggregate(
        _readings(spark, base_dir), ["sensor_id"], "arrival_ms", 5000, 5000,
        [F.min("temperature").alias("min_temperature")],
    )
    return out.select("sensor_id", "window_start_ms", "window_end_ms", "min_temperature")


MIN_PER_5S_WINDOW_SQL = f"""
SELECT sensor_id, {_duck_start('arrival_ms', 5000)} AS window_start_ms,
       {_duck_start('arrival_ms', 5000)} + 5000 AS window_end_ms, min(temperature) AS min_temperature
FROM sensor_readings GROUP BY sensor_id, {_duck_start('arrival_ms', 5000)}
"""


def sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor over 10 s processing-time windows sliding every 5 s."""
    out = windows.sliding_aggregate(
        _readings(spark, base_dir), ["sensor_id"], "arrival_ms", 10000, 5000,
        [F.count(F.lit(1)).alias("cnt")],
    )
    return out.select(F.col("sensor_id").alias("id"), "window_start_ms", "window_end_ms", "cnt")


SLIDING_COUNTS_SQL = f"""
WITH w AS (
  SELECT sensor_id, {_duck_start('arrival_ms', 5000)} AS s FROM sensor_readings
  UNION ALL
  SELECT sensor_id, {_duck_start('arrival_ms', 5000)} - 5000 FROM sensor_readings)
SELECT sensor_id AS id, s AS window_start_ms, s + 10000 AS window_end_ms, count(*) AS cnt
FROM w GROUP BY sensor_id, s
"""


def processing_time_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings stamped with processing time (arrival) and counted per 10 s window."""
    d = _readings(spark, base_dir).withColumn("pc", F.timestamp_millis("arrival_ms"))
    out = d.groupBy("sensor_id", F.window("pc", "10 seconds").alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return out.select(
        F.col("sensor_id").alias("id"), F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"), "cnt",
    )


PROCESSING_TIME_COUNTS_SQL = f"""
SELECT sensor_id AS id, make_timestamp({_duck_start('arrival_ms', 10000)} * 1000) AS window_start,
       make_timestamp(({_duck_start('arrival_ms', 10000)} + 10000) * 1000) AS window_end, count(*) AS cnt
FROM sensor_readings GROUP BY sensor_id, {_duck_start('arrival_ms', 10000)}
"""


# ------------------------------------------------------------- event time

def _duck_wm(table: str, delay: int, inclusive: bool = False) -> str:
    frame = "CURRENT ROW" if inclusive else "1 PRECEDING"
    return f"""
  a AS (SELECT arrival_ms, max(ts_ms) AS mx FROM {table} GROUP BY arrival_ms),
  w AS (SELECT arrival_ms, max(mx) OVER (ORDER BY arrival_ms ROWS BETWEEN UNBOUNDED PRECEDING AND {frame}) - {delay} AS wm FROM a)"""


def ascending_watermarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The watermark (max event time of earlier arrivals − 1 ms) each reading meets."""
    d = _readings(spark, base_dir).select("reading_id", "sensor_id", "ts_ms", "arrival_ms")
    out = lateness.watermark_per_row(d, "ts_ms", "arrival_ms", 1)
    return out.select(
        "reading_id", "sensor_id", "ts_ms", "arrival_ms", "watermark_ms",
        F.coalesce(F.col("ts_ms") <= F.col("watermark_ms"), F.lit(False)).alias("is_late"),
    )


ASCENDING_WATERMARKS_SQL = f"""
WITH {_duck_wm('sensor_readings', 1)}
SELECT r.reading_id, r.sensor_id, r.ts_ms, r.arrival_ms, w.wm AS watermark_ms,
       coalesce(r.ts_ms <= w.wm, false) AS is_late
FROM sensor_readings r JOIN w USING (arrival_ms)
"""


def tumbling_event_counts_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL group window: readings per sensor per 10 s event-time tumble under an
    ascending watermark; late readings are not counted."""
    judged = lateness.classify_window_lateness(_readings(spark, base_dir), "ts_ms", "arrival_ms", 1, 10000)
    judged.where("status = 'on_time'").createOrReplaceTempView("punctual_readings")
    return spark.sql(
        "SELECT sensor_id AS id, count(*) AS cnt FROM punctual_readings GROUP BY sensor_id, ts_ms - pmod(ts_ms, 10000)"
    )


TUMBLING_EVENT_COUNTS_SQL_SQL = f"""
WITH {_duck_wm('sensor_readings', 1)},
r AS (SELECT s.sensor_id, w.wm, {_duck_start('ts_ms', 10000)} AS ws FROM sensor_readings s JOIN w USING (arrival_ms))
SELECT sensor_id AS id, count(*) AS cnt FROM r
WHERE wm IS NULL OR wm < ws + 10000 - 1 GROUP BY sensor_id, ws
"""


def window_counts_and_late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per sensor per 10 s event-time window under a 5 s bounded
    watermark, plus one ``late`` row per reading whose window had closed."""
    d = _readings(spark, base_dir).select("reading_id", "sensor_id", "ts_ms", "arrival_ms")
    out = lateness.window_counts_with_late_rows(
        d, "sensor_id", "ts_ms", "arrival_ms", "reading_id", 5000, 10000
    )
    return out.select("kind", "sensor_id", "window_start_ms", "cnt", "reading_id")


WINDOW_COUNTS_AND_LATE_READINGS_SQL = f"""
WITH {_duck_wm('sensor_readings', 5000)},
r AS (SELECT s.reading_id, s.sensor_id, w.wm, {_duck_start('ts_ms', 10000)} AS ws
      FROM sensor_readings s JOIN w USING (arrival_ms)),
c AS (SELECT *, coalesce(wm >= ws + 10000 - 1, false) AS late FROM r)
SELECT 'count' AS kind, sensor_id, ws AS window_start_ms, count(*) AS cnt, NULL::BIGINT AS reading_id
FROM c WHERE NOT late GROUP BY sensor_id, ws
UNION ALL
SELECT 'late', sensor_id, ws, NULL, reading_id FROM c WHERE late
"""


# -------------------------------------------------------------------- timers

def rising_temperature_alerts(spark: SparkSession, base_dir: str, delay_ms: int = 1000) -> DataFrame:
    """Alert when a sensor's temperature keeps rising for ``delay_ms`` of
    processing time without a fall."""
    d = _readings(spark, base_dir)
    return timers.rising_alerts(d, "sensor_id", "temperature", "arrival_ms", "reading_id", delay_ms)


def periodic_sensor_counts(spark: SparkSession, base_dir: str, delay_ms: int = 10000) -> DataFrame:
    """Per sensor, a 10 s processing-time timer chain reporting the all-time count."""
    d = _readings(spark, base_dir)
    return timers.periodic_counts(d, "sensor_id", "arrival_ms", "reading_id", delay_ms)


def readings_with_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with ``event_time``, ``ts_ms`` as a UTC millisecond timestamp."""
    d = _readings(spark, base_dir)
    return d.select(*READING_COLS, F.timestamp_millis("ts_ms").alias("event_time"))


READINGS_WITH_EVENT_TIME_SQL = (
    "SELECT reading_id, sensor_id, ts_ms, temperature, arrival_ms, "
    "make_timestamp(ts_ms * 1000) AS event_time FROM sensor_readings"
)


READINGS_SQL = "SELECT reading_id, sensor_id, ts_ms, temperature, arrival_ms FROM sensor_readings"

SCHEMA = SENSOR_READINGS
