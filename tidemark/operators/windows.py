"""Event-time and processing-time window aggregates on epoch-millisecond columns.

Windows are epoch-aligned and half-open ``[start, start + size)``. Start
values are computed with integer arithmetic (``t - pmod(t, slide)``), which
stays inside whole-stage codegen; ``timestamp_millis`` turns bounds into
timestamps where a caller wants them. A grouped aggregate runs as a partial
aggregate before the shuffle and a final one after it, so a hot key costs one
row per map task in the exchange.

Means are returned as ``double`` from Spark's ``avg``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tumbling_start(time, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``time`` (ms)."""
    t = _c(time)
    return t - F.pmod(t, F.lit(int(size_ms)))


def sliding_starts(time, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every window ``[s, s + size)`` with ``s`` a
    multiple of ``slide_ms`` that holds ``time``; ``ceil(size / slide)`` at most."""
    t = _c(time)
    last = t - F.pmod(t, F.lit(int(slide_ms)))
    span = ((size_ms + slide_ms - 1) // slide_ms - 1) * slide_ms
    starts = F.sequence(last - F.lit(span), last, F.lit(int(slide_ms)))
    return F.filter(starts, lambda s: s + F.lit(int(size_ms)) > t)


def tumbling_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    aggs: Sequence[Column],
    start_col: str = "window_start_ms",
    end_col: str | None = "window_end_ms",
) -> DataFrame:
    """Aggregate per key per tumbling window; rows with a null time are dropped."""
    d = df.where(F.col(time_col).isNotNull()).withColumn(start_col, tumbling_start(time_col, size_ms))
    out = d.groupBy(*keys, start_col).agg(*aggs)
    if end_col:
        out = out.withColumn(end_col, F.col(start_col) + F.lit(int(size_ms)))
    return out


def sliding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    slide_ms: int,
    aggs: Sequence[Column],
    start_col: str = "window_start_ms",
    end_col: str | None = "window_end_ms",
) -> DataFrame:
    """Aggregate per key per sliding window; each row joins every window holding it."""
    d = df.where(F.col(time_col).isNotNull()).withColumn(
        start_col, F.explode(sliding_starts(time_col, size_ms, slide_ms))
    )
    out = d.groupBy(*keys, start_col).agg(*aggs)
    if end_col:
        out = out.withColumn(end_col, F.col(start_col) + F.lit(int(size_ms)))
    return out


def window_process(
    df: DataFrame,
    key: str,
    time_col: str,
    size_ms: int,
    value_col: str,
    func,
) -> DataFrame:
    """Apply ``func`` to the whole list of a window's values, with its bounds.

    ``func`` maps an ``array<value>`` column to a result column, for example
    an ``aggregate`` over the array. Collecting a window's values holds one
    window of one key in memory, so keep it to bounded windows; prefer
    ``tumbling_aggregate`` with a mergeable aggregate when one exists.
    """
    start = tumbling_start(time_col, size_ms)
    d = df.where(F.col(time_col).isNotNull()).withColumn("start_ms", start)
    grouped = d.groupBy(key, "start_ms").agg(F.collect_list(value_col).alias("_values"))
    return grouped.select(
        key,
        func(F.col("_values")).alias("result"),
        "start_ms",
        (F.col("start_ms") + F.lit(int(size_ms))).alias("end_ms"),
    )


def mean_of_array(values: Column) -> Column:
    """Mean of the non-null doubles in an array; null when there are none."""
    non_null = F.filter(values, lambda v: v.isNotNull())
    total = F.aggregate(non_null, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    n = F.size(non_null)
    return F.when(n > 0, total / n)
