"""Running (prefix) aggregates that stay parallel when one key is hot.

A running aggregate written as ``agg.over(Window.partitionBy(key).orderBy(t))``
sends every row of a key to one task. When one sensor or user holds a large
share of the rows, that task holds the job back. ``keyed_prefix`` splits each
key's ordered rows into segments (a time bucket, non-decreasing in the order):

1. a local running aggregate per ``(key, segment)`` — one shuffle, many tasks,
   even for a single hot key;
2. one summary row per ``(key, segment)`` — a partial aggregate, so it is
   combined map-side before its shuffle;
3. an exclusive running aggregate over each key's segment summaries — the
   summary has at most ``time span / segment width`` rows per key;
4. a join of the segment prefixes back on ``(key, segment)``. The rows are still
   partitioned by these columns, so only the summary moves.

The combined value is exact. The same machinery with no key gives the global
running maximum that defines a watermark (``arrival_prefix``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("max", "min", "sum", "count", "first")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _without_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Columns that are equal where ``keys`` are, nulls included, and never null.

    Windows, aggregates and plain joins over them agree on one partitioning.
    """
    names = []
    for i, key in enumerate(keys):
        stand_in = F.lit("" if df.schema[key].dataType.typeName() in ("string", "char", "varchar") else 0)
        df = df.withColumn(f"_key{i}", F.coalesce(F.col(key), stand_in.cast(df.schema[key].dataType)))
        df = df.withColumn(f"_null{i}", F.col(key).isNull())
        names += [f"_key{i}", f"_null{i}"]
    return df, names


def _or_first(segment: Column) -> Column:
    """Rows without an order value come before all others, in a segment of their own."""
    return F.coalesce(segment.cast("long"), F.lit(-(2**63)))


def _frame_end(inclusive: bool) -> int:
    return Window.currentRow if inclusive else -1


def keyed_prefix(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    segment: Column,
    measures: Mapping[str, tuple[str, Column]],
    inclusive: bool = True,
    frame: str = "rows",
) -> DataFrame:
    """Add running aggregates per key in ``order``, computed segment by segment.

    ``measures`` maps an output column to ``(kind, value)`` with kind one of
    max, min, sum, count (non-null values), first (value of the earliest row).
    With ``inclusive`` the current row is part of its own frame; otherwise only
    rows strictly before it are. ``frame="range"`` makes rows with equal order
    value share one result (``order`` must then be one numeric column).
    ``segment`` must be a function of the order value that never decreases
    along it, for example ``floor(time / width)``.
    """
    for kind, _ in measures.values():
        if kind not in KINDS:
            raise ValueError(f"unknown running aggregate kind {kind!r}")
    if frame not in ("rows", "range"):
        raise ValueError("frame must be 'rows' or 'range'")
    order_cols = [_c(o) for o in order]
    seg = "_seg"
    vals = {name: f"__v_{name}" for name in measures}
    d, keys = _without_null_keys(df.withColumn(seg, _or_first(segment)), keys)
    for name, (_, value) in measures.items():
        d = d.withColumn(vals[name], value)

    end = _frame_end(inclusive)
    w_local = Window.partitionBy(*keys, seg).orderBy(*order_cols)
    w_local = (
        w_local.rowsBetween(Window.unboundedPreceding, end)
        if frame == "rows"
        else w_local.rangeBetween(Window.unboundedPreceding, end)
    )
    local_exprs = []
    for name, (kind, _) in measures.items():
        v = F.col(vals[name])
        agg = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count,
               "first": F.first}[kind]
        local_exprs.append(agg(v).over(w_local).alias(f"__l_{name}"))
    local = d.select("*", *local_exprs)

    order_struct = F.struct(*order_cols)
    summary_exprs = [F.count(F.lit(1)).alias("__rows_seg")]
    for name, (kind, _) in measures.items():
        v = F.col(vals[name])
        if kind == "first":
            summary_exprs.append(F.min_by(v, order_struct).alias(f"__s_{name}"))
        elif kind == "count":
            summary_exprs.append(F.count(v).alias(f"__s_{name}"))
        else:
            summary_exprs.append(
                {"max": F.max, "min": F.min, "sum": F.sum}[kind](v).alias(f"__s_{name}")
            )
    summary = d.groupBy(*keys, seg).agg(*summary_exprs)

    w_seg = Window.partitionBy(*keys).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    prefix_exprs = [F.sum("__rows_seg").over(w_seg).alias("__rows_before")]
    for name, (kind, _) in measures.items():
        s = F.col(f"__s_{name}")
        agg = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum,
               "first": F.first}[kind]
        prefix_exprs.append(agg(s).over(w_seg).alias(f"__p_{name}"))
    # Every segment has a summary.
    joined = local.join(summary.select(*keys, seg, *prefix_exprs), [*keys, seg])

    out_cols = []
    for name, (kind, _) in measures.items():
        p, lcl = F.col(f"__p_{name}"), F.col(f"__l_{name}")
        if kind == "max":
            combined = F.greatest(p, lcl)
        elif kind == "min":
            combined = F.least(p, lcl)
        elif kind == "count":
            combined = F.coalesce(p, F.lit(0)) + F.coalesce(lcl, F.lit(0))
        elif kind == "sum":
            combined = F.when(p.isNull(), lcl).when(lcl.isNull(), p).otherwise(p + lcl)
        else:
            combined = F.when(F.coalesce(F.col("__rows_before"), F.lit(0)) > 0, p).otherwise(lcl)
        out_cols.append(combined.alias(name))
    return joined.select(*[F.col(c) for c in df.columns], *out_cols)


def arrival_prefix(
    df: DataFrame,
    arrival_col: str,
    measures: Mapping[str, tuple[str, Column]],
    inclusive: bool = False,
    bucket_ms: int = 60_000,
    with_own: bool = False,
) -> DataFrame:
    """Global running aggregates over distinct arrival values.

    Returns one row per distinct ``arrival_col`` value with each measure
    aggregated over all rows that arrived strictly before it (or at or before
    it with ``inclusive``). Rows are first reduced to one per arrival value by
    a partial aggregate, so a burst of rows at one instant costs nothing
    extra. Buckets of ``bucket_ms`` bound the rows per local window to
    ``bucket_ms`` (arrival values are whole milliseconds), and the bucket
    summary that runs in one task holds ``span / bucket_ms`` rows. With
    ``with_own`` each measure's value over the rows of the arrival itself is
    returned too, as ``<name>_own``.
    """
    reduce_exprs = []
    second = {}
    for name, (kind, value) in measures.items():
        if kind in ("max", "min"):
            reduce_exprs.append({"max": F.max, "min": F.min}[kind](value).alias(name))
            second[name] = (kind, F.col(name))
        elif kind in ("sum", "count"):
            agg = F.sum if kind == "sum" else F.count
            reduce_exprs.append(agg(value).alias(name))
            second[name] = ("sum", F.col(name))
        else:
            raise ValueError(f"arrival_prefix does not support {kind!r}")
    per_arrival = df.groupBy(arrival_col).agg(*reduce_exprs)
    scanned = keyed_prefix(
        per_arrival.withColumnsRenamed({n: f"_r_{n}" for n in measures}),
        keys=[],
        order=[arrival_col],
        segment=F.floor(F.col(arrival_col) / F.lit(bucket_ms)),
        measures={n: (k, F.col(f"_r_{n}")) for n, (k, _) in second.items()},
        inclusive=inclusive,
    )
    own = [F.col(f"_r_{n}").alias(f"{n}_own") for n in measures] if with_own else []
    return scanned.select(arrival_col, *measures.keys(), *own)


def watermark_by_arrival(
    df: DataFrame,
    time_col: str,
    arrival_col: str,
    delay_ms: int,
    inclusive: bool = False,
    bucket_ms: int = 60_000,
) -> DataFrame:
    """Watermark met by each distinct arrival value: max event time so far − delay.

    The watermark is shared by all keys and advances after each distinct
    arrival value; with ``inclusive=False`` a row sees only rows that arrived
    strictly before it. Null while nothing earlier has arrived. Returns
    ``(arrival_col, watermark_ms)``.
    """
    pre = arrival_prefix(
        df, arrival_col, {"_mx": ("max", F.col(time_col))}, inclusive, bucket_ms
    )
    return pre.select(arrival_col, (F.col("_mx") - F.lit(delay_ms)).alias("watermark_ms"))


def with_watermark_column(
    df: DataFrame,
    time_col: str,
    arrival_col: str,
    delay_ms: int,
    inclusive: bool = False,
    bucket_ms: int = 60_000,
) -> DataFrame:
    """``df`` with a ``watermark_ms`` column from ``watermark_by_arrival``.

    The per-arrival table is joined back on the arrival value; adaptive
    execution splits a skewed arrival value on the row side.
    """
    wm = watermark_by_arrival(df, time_col, arrival_col, delay_ms, inclusive, bucket_ms)
    return df.join(wm, on=arrival_col, how="left")


def keyed_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    segment: Column,
    value: Column,
    out_col: str,
) -> DataFrame:
    """Add the previous row's ``value`` per key in ``order`` (null for a key's
    first row), computed segment by segment like ``keyed_prefix``.

    Inside a segment it is ``lag``; a segment's first row takes the last value
    of the key's previous non-empty segment, found from one summary row per
    segment.
    """
    order_cols = [_c(o) for o in order]
    d, keys = _without_null_keys(df.withColumn("_seg", _or_first(segment)).withColumn("__lag_v", value), keys)
    w = Window.partitionBy(*keys, "_seg").orderBy(*order_cols)
    d = d.withColumn("__lag_local", F.lag("__lag_v").over(w)).withColumn(
        "__lag_first", F.lag(F.lit(1)).over(w).isNull()
    )
    last = d.groupBy(*keys, "_seg").agg(F.max_by("__lag_v", F.struct(*order_cols)).alias("__lag_last"))
    w_seg = Window.partitionBy(*keys).orderBy("_seg")
    prev = last.select(*keys, "_seg", F.lag("__lag_last").over(w_seg).alias("__lag_prev"))
    j = d.join(prev, [*keys, "_seg"])
    out = F.when(F.col("__lag_first"), F.col("__lag_prev")).otherwise(F.col("__lag_local"))
    return j.select(*[F.col(c) for c in df.columns], out.alias(out_col))
