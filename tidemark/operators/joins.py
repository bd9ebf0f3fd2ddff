"""Two-input time joins: same-window equi-join and bounded interval join.

Both are equi-joins on the key plus a time bucket, so Spark can hash- or
sort-merge-join them and a hot key is spread over its time buckets instead of
pairing every row of the key with every other. Adaptive execution splits a
bucket that is still skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import tumbling_start


def window_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    size_ms: int,
    window_col: str = "window_start_ms",
) -> DataFrame:
    """All pairs with equal key whose times fall in the same tumbling window.

    Inputs must not share column names except ``key``; the result holds the
    key, the window start and all other columns of both sides.
    """
    lw = left.where(F.col(left_time).isNotNull()).withColumn(window_col, tumbling_start(left_time, size_ms))
    rw = right.where(F.col(right_time).isNotNull()).withColumn(window_col, tumbling_start(right_time, size_ms))
    return lw.join(rw, on=[key, window_col], how="inner")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    lower_ms: int,
    upper_ms: int,
) -> DataFrame:
    """Pairs with equal key and ``l + lower <= r <= l + upper`` (both inclusive).

    The right side is bucketed by ``floor(r / width)`` with ``width`` the
    interval length; each left row lists the (at most two) buckets its
    interval touches, so every pair is found exactly once by an equi-join on
    ``(key, bucket)`` followed by the exact time filter.
    """
    if upper_ms < lower_ms:
        raise ValueError("upper bound below lower bound")
    width = max(1, upper_ms - lower_ms)
    lt, rt = F.col(left_time), F.col(right_time)
    lo_b = F.floor((lt + F.lit(lower_ms)) / F.lit(width))
    hi_b = F.floor((lt + F.lit(upper_ms)) / F.lit(width))
    lb = left.where(lt.isNotNull()).withColumn(
        "_bucket", F.explode(F.sequence(lo_b, hi_b))
    )
    rb = right.where(rt.isNotNull()).withColumn("_bucket", F.floor(rt / F.lit(width)))
    joined = lb.join(rb, on=[key, "_bucket"], how="inner")
    return joined.where(
        (F.col(right_time) >= F.col(left_time) + F.lit(lower_ms))
        & (F.col(right_time) <= F.col(left_time) + F.lit(upper_ms))
    ).drop("_bucket")
