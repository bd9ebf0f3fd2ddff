"""Jobs over sensor CSV lines landed from files (``reading_lines``).

Each line is one headerless record ``sensor_id,ts_ms,temperature``. The
schema is declared, never inferred. Typed parsing drops one trailing carriage
return, requires exactly three comma fields, trims spaces and one pair of
enclosing double quotes, and checks the integer time and decimal value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.lines import parse_reading_csv, split_reading_csv_text
from tidemark.sources.tables import reading_lines

# DuckDB form of the typed parse, shared by the DuckDB statements below.
PARSED_READING_LINES_CTE = r"""
  rl AS (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines),
  rt AS (SELECT *, [CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                         THEN x[2:len(x) - 1] ELSE x END
                    FOR x IN list_transform(f, lambda y: trim(y, ' '))] AS g FROM rl),
  rp AS (SELECT line_id, file_name, line, g,
                coalesce(len(f) = 3 AND regexp_full_match(g[2], '[+-]?[0-9]+') AND try_cast(g[2] AS BIGINT) IS NOT NULL
                  AND (regexp_full_match(g[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR g[3] = 'NaN'), false) AS ok
         FROM rt)"""


def typed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that parse under ``sensor_id string, ts_ms long, temperature double``
    (NaN allowed); other lines give no row."""
    d = parse_reading_csv(reading_lines(spark, base_dir), allow_nan=True)
    return d.where("ok").select("line_id", "file_name", "sensor_id", "ts_ms", "temperature")


TYPED_READINGS_SQL = f"""
WITH {PARSED_READING_LINES_CTE}
SELECT line_id, file_name, g[1] AS sensor_id, try_cast(g[2] AS BIGINT) AS ts_ms,
       try_cast(g[3] AS DOUBLE) AS temperature FROM rp WHERE ok
"""


def text_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with exactly three comma fields, each kept as untouched text."""
    d = split_reading_csv_text(reading_lines(spark, base_dir))
    return d.select("line_id", "id", "ts", "temperature")


TEXT_FIELDS_SQL = r"""
WITH rl AS (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM reading_lines)
SELECT line_id, f[1] AS id, f[2] AS ts, f[3] AS temperature FROM rl WHERE len(f) = 3
"""


def validated_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines as typed readings: a non-empty id and a finite temperature."""
    d = parse_reading_csv(reading_lines(spark, base_dir), allow_nan=False, require_id=True)
    return d.where("ok").select("line_id", "file_name", "sensor_id", "ts_ms", "temperature")


def quarantined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines failing validation, with ``line_id``, ``file_name`` and the raw line."""
    d = parse_reading_csv(reading_lines(spark, base_dir), allow_nan=False, require_id=True)
    return d.where(~F.col("ok")).select("line_id", "file_name", "line")


VALIDATED_READINGS_SQL = f"""
WITH {PARSED_READING_LINES_CTE}
SELECT line_id, file_name, g[1] AS sensor_id, try_cast(g[2] AS BIGINT) AS ts_ms,
       try_cast(g[3] AS DOUBLE) AS temperature FROM rp
WHERE ok AND g[3] <> 'NaN' AND len(g[1]) > 0
"""


def routed_sensor_selections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declare a table over the landed CSV, pick one sensor by expression and
    one by SQL, and return both routes."""
    d = parse_reading_csv(reading_lines(spark, base_dir), allow_nan=True).where("ok")
    table = d.select("line_id", F.col("sensor_id").alias("id"), F.col("ts_ms").alias("ts"), "temperature")
    by_expr = table.where("id = 'snr-hub-0001'").withColumn("route", F.lit("expr"))
    table.createOrReplaceTempView("landed_readings")
    by_sql = spark.sql(
        "SELECT line_id, id, ts, temperature, 'sql' AS route FROM landed_readings WHERE id = 'snr-00-0002'"
    )
    return by_expr.unionByName(by_sql).select("route", "line_id", "id", "ts", "temperature")


ROUTED_SENSOR_SELECTIONS_SQL = f"""
WITH {PARSED_READING_LINES_CTE},
  t AS (SELECT line_id, g[1] AS id, try_cast(g[2] AS BIGINT) AS ts, try_cast(g[3] AS DOUBLE) AS temperature FROM rp WHERE ok)
SELECT 'expr' AS route, line_id, id, ts, temperature FROM t WHERE id = 'snr-hub-0001'
UNION ALL
SELECT 'sql', line_id, id, ts, temperature FROM t WHERE id = 'snr-00-0002'
"""
