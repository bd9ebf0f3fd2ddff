"""Parsers for raw text that lands from files, sockets and message logs.

All parsing is built from Spark expressions (``split``, ``regexp``,
``try_cast``), so it runs vectorised inside the JVM and parallelises with the
scan. Each parser returns the parsed columns plus an ``ok`` flag; callers keep,
drop, tag or quarantine the rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.strings import jvm_split, strip_one_trailing_cr, unquote_once

# A base-10 integer with an optional sign, ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _matches(c: Column, pattern: str) -> Column:
    return F.coalesce(c.rlike(pattern), F.lit(False))


def csv_fields(line: Column) -> Column:
    """Comma-separated fields after dropping one trailing carriage return.

    Every field is kept, empty ones included, so a line can always be rebuilt
    from its fields by joining them with commas.
    """
    return F.split(strip_one_trailing_cr(line), ",", -1)


def parse_reading_csv(
    df: DataFrame, line_col: str = "line", allow_nan: bool = True,
    require_id: bool = False,
) -> DataFrame:
    """Parse ``sensor_id,ts_ms,temperature`` lines into typed columns.

    A line is ``ok`` when it has exactly three fields which, trimmed of spaces
    and one pair of enclosing double quotes, hold an integer time and a
    decimal temperature (``NaN`` accepted when ``allow_nan``). Adds
    ``sensor_id``, ``ts_ms``, ``temperature`` (null when not ok) and ``ok``.
    """
    fields = csv_fields(F.col(line_col))
    clean = [unquote_once(F.trim(F.try_element_at(fields, F.lit(i)))) for i in (1, 2, 3)]
    three = F.size(fields) == 3
    ts_ok = _matches(clean[1], INTEGER_PATTERN) & clean[1].try_cast("bigint").isNotNull()
    temp_ok = _matches(clean[2], DECIMAL_PATTERN)
    if allow_nan:
        temp_ok = temp_ok | F.coalesce(clean[2] == "NaN", F.lit(False))
    ok = three & ts_ok & temp_ok
    if require_id:
        ok = ok & (F.length(clean[0]) > 0)
    return (
        df.withColumn("_f", F.when(ok, F.array(*clean)))
        .withColumn("ok", F.coalesce(ok, F.lit(False)))
        .withColumn("sensor_id", F.col("_f")[0])
        .withColumn("ts_ms", F.col("_f")[1].try_cast("bigint"))
        .withColumn("temperature", F.col("_f")[2].try_cast("double"))
        .drop("_f")
    )


def split_reading_csv_text(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Split lines into three raw text fields ``id, ts, temperature``.

    Only lines with exactly three comma-separated fields are kept; the fields
    are untouched (spaces and quotes stay).
    """
    fields = csv_fields(F.col(line_col))
    return (
        df.withColumn("_f", fields)
        .where(F.size("_f") == 3)
        .withColumn("id", F.col("_f")[0])
        .withColumn("ts", F.col("_f")[1])
        .withColumn("temperature", F.col("_f")[2])
        .drop("_f")
    )


def parse_keyed_line(line: Column) -> tuple[Column, Column, Column]:
    """Parse ``"<key> <seconds>"``: returns ``(key, ts_ms, ok)`` columns.

    The line is split at each single space with trailing empty fields dropped.
    It is ok when it has at least two fields and the second is a signed
    base-10 integer whose value in milliseconds fits a long; further fields
    are ignored. ``key`` and ``ts_ms`` are null when the line is not ok.
    """
    fields = jvm_split(line, " ")
    second = F.try_element_at(fields, F.lit(2))
    seconds = F.when(_matches(second, INTEGER_PATTERN), second.try_cast("bigint"))
    millis = F.try_multiply(seconds, F.lit(1000).cast("bigint"))
    ok = F.coalesce((F.size(fields) >= 2) & millis.isNotNull(), F.lit(False))
    key = F.when(ok, F.try_element_at(fields, F.lit(1)))
    return key, F.when(ok, millis), ok


def parse_keyed_lines(df: DataFrame, line_col: str = "line", tag_rejects: bool = False) -> DataFrame:
    """Add ``key``, ``ts_ms`` and ``ok`` to a frame of raw keyed lines.

    By default a line that does not parse fails the job (a malformed event is
    an error in the feed). With ``tag_rejects=True`` such lines are kept with
    ``ok = false`` and null ``key``/``ts_ms``.
    """
    key, ts_ms, ok = parse_keyed_line(F.col(line_col))
    if not tag_rejects:
        # In every column, so that the check holds whichever of them is read.
        reject = F.raise_error(F.concat(F.lit("unparseable keyed line: "), F.coalesce(line_col, F.lit("null"))))
        key, ts_ms, ok = (F.when(ok, c).otherwise(reject.cast(t)) for c, t in ((key, "string"), (ts_ms, "bigint"), (ok, "boolean")))
    return df.withColumns({"key": key, "ts_ms": ts_ms, "ok": ok})


def keyed_events(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the lines that parse, with ``key`` and ``ts_ms`` (rejects skipped)."""
    key, ts_ms, ok = parse_keyed_line(F.col(line_col))
    return df.where(ok).withColumn("key", key).withColumn("ts_ms", ts_ms)


def parse_topic_reading(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse message values ``sensor_id,ts_ms,temperature`` without trimming.

    ``ok`` is true when the value has exactly three comma fields, the second
    a base-10 long and the third a decimal number.
    """
    fields = F.split(F.col(value_col), ",", -1)
    f2 = F.try_element_at(fields, F.lit(2))
    f3 = F.try_element_at(fields, F.lit(3))
    ok = (
        (F.size(fields) == 3)
        & _matches(f2, INTEGER_PATTERN)
        & f2.try_cast("bigint").isNotNull()
        & _matches(f3, DECIMAL_PATTERN)
    )
    ok = F.coalesce(ok, F.lit(False))
    return (
        df.withColumn("ok", ok)
        .withColumn("sensor_id", F.when(ok, F.try_element_at(fields, F.lit(1))))
        .withColumn("ts_ms", F.when(ok, f2.try_cast("bigint")))
        .withColumn("temperature", F.when(ok, f3.try_cast("double")))
    )
