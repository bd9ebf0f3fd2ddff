"""Jobs over the temperatures of a fleet of sensors: cold spells, gapless series and unusual readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import keyed_prefix
from tidemark.session import scratch_dir
from tidemark.sources.tables import sensor_readings

SEGMENT_MS, MINUTE_MS, HOUR_MS = 600_000, 60_000, 3_600_000
#: Minutes that one array of a filled gap holds at most.
GAP_PART = 10_000


def clean_sensor_id() -> Column:
    """Sensor ids without outer spaces, in lower case."""
    return F.lower(F.trim("sensor_id"))


def finite(column: str) -> Column:
    """A number, or null if it isn't finite."""
    return F.when(~F.isnan(column) & (F.abs(column) < float("inf")), F.col(column))


def temperatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with a finite temperature and a clock that wasn't reset, counted once however often they were delivered."""
    readings = sensor_readings(spark, base_dir).where((F.col("ts_ms") > 0) & finite("temperature").isNotNull())
    cleaned = readings.select("reading_id", clean_sensor_id().alias("sensor_id"), "ts_ms", "temperature")
    return cleaned.dropDuplicates(["reading_id"])


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Append ``rows`` to an output of their own, and read it."""
    folder = scratch_dir(rows.sparkSession, purpose)
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


#: Common table expression of the same readings for DuckDB.
TEMPERATURES_SQL = """r AS (SELECT DISTINCT reading_id, lower(trim(sensor_id, ' ')) AS sensor_id, ts_ms, temperature
                 FROM sensor_readings WHERE ts_ms > 0 AND isfinite(temperature))"""


def freezing_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """One incident for each unbroken series of readings below zero, written to an alert output.

    A reading at or above zero belongs to the spell that it ends. Readings are then summed up per spell
    before they are shuffled, so neither a busy sensor nor a long spell is one task.
    """
    cold = F.col("temperature") < 0
    numbered = keyed_prefix(
        temperatures(spark, base_dir), ["sensor_id"], ["ts_ms", "reading_id"], F.floor(F.col("ts_ms") / SEGMENT_MS),
        {"thaws": ("count", F.when(~cold, F.lit(1)))}, inclusive=False,
    )
    spells = numbered.groupBy("sensor_id", "thaws").agg(
        F.min(F.when(cold, F.struct("ts_ms", "reading_id"))).alias("first"),
        F.max(F.when(~cold, F.col("ts_ms"))).alias("end_ms"),
        F.count_if(cold).alias("readings"),
        F.min("temperature").alias("min_temperature"),
    ).where("first IS NOT NULL")
    return stored(
        spells.select(
            F.col("first.reading_id").alias("first_reading_id"), "sensor_id", F.col("first.ts_ms").alias("start_ms"),
            "end_ms", "readings", "min_temperature"),
        "freezing-spells",
    )


FREEZING_SPELLS_SQL = f"""
WITH {TEMPERATURES_SQL},
  n AS (SELECT *, lead(ts_ms) OVER w AS next_ms,
               row_number() OVER w - row_number() OVER (PARTITION BY sensor_id, temperature < 0 ORDER BY ts_ms, reading_id) AS spell
        FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, reading_id))
SELECT arg_min(reading_id, (ts_ms, reading_id)) AS first_reading_id, sensor_id, min(ts_ms) AS start_ms,
       CASE WHEN bool_or(next_ms IS NULL) THEN NULL ELSE max(next_ms) END AS end_ms,
       count(*) AS readings, min(temperature) AS min_temperature
FROM n WHERE temperature < 0 GROUP BY sensor_id, spell
"""


def minute_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per sensor and minute without gaps, written to a table.

    Minutes without readings lie on the straight line between their neighbours. Only sums per minute are put
    in order per sensor. A gap is filled in parts, so even one of years takes no long array.
    """
    minutes = temperatures(spark, base_dir).groupBy("sensor_id", F.floor(F.col("ts_ms") / MINUTE_MS).alias("minute")).agg(
        F.count("*").alias("readings"), F.avg("temperature").alias("mean"))
    in_order = Window.partitionBy("sensor_id").orderBy("minute")
    following = minutes.withColumn("next", F.lead(F.struct("minute", "mean")).over(in_order))
    last = F.coalesce(F.col("next.minute") - 1, F.col("minute"))
    parts = following.withColumn("part", F.explode(F.sequence("minute", last, F.lit(GAP_PART).cast("long"))))
    filled = parts.withColumn("at", F.explode(F.sequence("part", F.least(last, F.col("part") + GAP_PART - 1))))
    own = F.col("at") == F.col("minute")
    slope = (F.col("next.mean") - F.col("mean")) / (F.col("next.minute") - F.col("minute"))
    between = F.col("mean") + slope * (F.col("at") - F.col("minute"))
    return stored(
        filled.select(
            "sensor_id", (F.col("at") * MINUTE_MS).alias("minute_ms"), F.when(own, F.col("readings")).otherwise(0).alias("readings"),
            F.when(own, F.col("mean")).otherwise(between).alias("temperature")),
        "minute-series",
    )


MINUTE_SERIES_SQL = f"""
WITH {TEMPERATURES_SQL},
  m AS (SELECT sensor_id, ts_ms // 60000 AS minute, count(*) AS n, avg(temperature) AS mean FROM r GROUP BY ALL),
  f AS (SELECT *, lead(minute) OVER w AS next, lead(mean) OVER w AS next_mean FROM m WINDOW w AS (PARTITION BY sensor_id ORDER BY minute)),
  g AS (SELECT *, unnest(range(minute, coalesce(next, minute + 1))) AS m FROM f)
SELECT sensor_id, m * 60000 AS minute_ms, CASE WHEN m = minute THEN n ELSE 0 END AS readings,
       CASE WHEN m = minute THEN mean ELSE mean + (next_mean - mean) * (m - minute) / (next - minute) END AS temperature
FROM g
"""


def unusual_readings(
    spark: SparkSession, base_dir: str, span_ms: int = HOUR_MS, least_readings: int = 10, least_stddev: float = 0.001, spreads: float = 3.0
) -> DataFrame:
    """Readings more than ``spreads`` standard deviations from what their sensor reported in the hour before.

    The hour before a reading is the end of one clock hour and the start of the next. Each reading is therefore
    placed in its own hour and, ``span_ms`` later, in the next. Its baseline is then one running aggregate over
    its own hour's earlier readings and one, backwards, over those placed there that are still in reach. Both take
    time that is linear in the readings, and a busy sensor is spread over many tasks.
    """
    readings = temperatures(spark, base_dir)
    placed = readings.withColumn("later", F.explode(F.array(F.lit(False), F.lit(True))))
    placed = placed.withColumn("at", F.col("ts_ms") + F.when(F.col("later"), span_ms).otherwise(0))
    placed = placed.withColumn("span", F.floor(F.col("at") / span_ms))
    hour = Window.partitionBy("sensor_id", "span")
    before = hour.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    reach = hour.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    measured = placed
    for name, rows, value in (("a", before, F.when(~F.col("later"), F.col("temperature"))), ("b", reach, F.when(F.col("later"), F.col("temperature")))):
        measured = measured.withColumns({
            f"n_{name}": F.count(value).over(rows),
            f"mean_{name}": F.coalesce(F.avg(value).over(rows), F.lit(0.0)),
            f"var_{name}": F.coalesce(F.var_pop(value).over(rows), F.lit(0.0)),
        })
    n = F.col("n_a") + F.col("n_b")
    apart = F.col("mean_b") - F.col("mean_a")
    # Mean and variance of two groups of readings together.
    mean = F.col("mean_a") + apart * F.col("n_b") / n
    variance = (F.col("var_a") * F.col("n_a") + F.col("var_b") * F.col("n_b") + apart * apart * F.col("n_a") * F.col("n_b") / n) / n
    judged = measured.where(~F.col("later") & (n >= least_readings)).select(
        "reading_id", "sensor_id", "ts_ms", "temperature", n.alias("baseline_readings"), mean.alias("baseline_mean"),
        F.sqrt(variance).alias("baseline_stddev"))
    far = F.abs(F.col("temperature") - F.col("baseline_mean")) > spreads * F.col("baseline_stddev")
    return stored(judged.where((F.col("baseline_stddev") >= least_stddev) & far), "unusual-readings")


UNUSUAL_READINGS_SQL = f"""
WITH {TEMPERATURES_SQL},
  b AS (SELECT *, count(*) OVER w AS baseline_readings, avg(temperature) OVER w AS baseline_mean, stddev_pop(temperature) OVER w AS baseline_stddev
        FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING))
SELECT reading_id, sensor_id, ts_ms, temperature, baseline_readings, baseline_mean, baseline_stddev
FROM b WHERE baseline_readings >= 10 AND baseline_stddev >= 0.001 AND abs(temperature - baseline_mean) > 3 * baseline_stddev
"""
