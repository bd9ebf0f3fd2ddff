"""Keyed running aggregates, OVER frames, changelogs and bounded top-k.

Running aggregates use ``keyed_prefix`` so a key's ordered rows are scanned in
time segments on many tasks (see ``operators.scan``). The order always ends in
a tie-breaker. Exact copies tie in that order, so they are first collapsed to
one row per group with its size (``collapse_copies``, a partial aggregate),
scanned weighted by that size, and expanded again (``expand_copies``): a
group of copies holding a large share of the input is reduced map-side and
never sorted or buffered whole by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import keyed_prefix

DEFAULT_SEGMENT_MS = 600_000


def _segment(time_col: str, segment_ms: int) -> Column:
    return F.floor(F.col(time_col) / F.lit(int(segment_ms)))


COPY_CHUNK = 1_000_000


def collapse_copies(df: DataFrame, count_col: str = "_copies") -> DataFrame:
    """One row per group of exact copies, with the group's size.

    A partial aggregate, so a group of copies holding a large share of the
    input is reduced map-side before any shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def expand_copies(df: DataFrame, count_col: str = "_copies", index_col: str | None = None,
                  chunk: int = COPY_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times (dropping that column); with
    ``index_col`` each copy gets its number 1..n.

    Rows are generated lazily in chunks of at most ``chunk`` where the group's
    row already is, so memory stays constant however large a group is, and
    the input is evaluated once (no second branch, no extra shuffle).
    """
    n = F.col(count_col)
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk))))
    )
    lo = F.col("_chunk") * F.lit(chunk) + 1
    hi = F.least(F.col("_chunk") * F.lit(chunk) + F.lit(chunk), n)
    out = chunks.withColumn("_copy_no", F.explode(F.sequence(lo, hi))).drop("_chunk", count_col)
    return out.withColumnRenamed("_copy_no", index_col) if index_col else out.drop("_copy_no")


def running_max(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value_col: str,
    out_col: str = "max_value",
    first_col: tuple[str, str] | None = None,
    segment_ms: int = DEFAULT_SEGMENT_MS,
) -> DataFrame:
    """Per key, the largest non-null ``value_col`` at or before each row.

    ``order[0]`` is the time used for segmenting. With ``first_col=(src, out)``
    the value of ``src`` in the key's first row is added as ``out``. Exact
    copies give identical results, so they are collapsed before the scan and
    expanded after it.
    """
    measures = {out_col: ("max", F.col(value_col))}
    if first_col:
        measures[first_col[1]] = ("first", F.col(first_col[0]))
    distinct = collapse_copies(df)
    scanned = keyed_prefix(
        distinct, [key], order, _segment(order[0], segment_ms), measures, inclusive=True
    )
    return expand_copies(scanned)


def rows_frame_count(
    df: DataFrame, key: str, order: Sequence[str], preceding: int,
    out_col: str = "cnt", segment_ms: int = DEFAULT_SEGMENT_MS,
) -> DataFrame:
    """``COUNT(*) OVER (PARTITION BY key ORDER BY order ROWS BETWEEN n PRECEDING
    AND CURRENT ROW)``: the row's position in its key, capped at ``n + 1``.

    The position comes from a segmented running count over groups of exact
    copies (weighted by group size); copy ``i`` of a group whose earlier rows
    number ``b`` is at position ``b + i``.
    """
    distinct = collapse_copies(df)
    pos = keyed_prefix(
        distinct, [key], order, _segment(order[0], segment_ms),
        {"_through": ("sum", F.col("_copies"))}, inclusive=True,
    )
    pos = pos.withColumn("_before", F.col("_through") - F.col("_copies")).drop("_through")
    rows = expand_copies(pos, index_col="_i")
    position = F.col("_before") + F.col("_i")
    return rows.withColumn(out_col, F.least(position, F.lit(preceding + 1)).cast("long")).drop("_before", "_i")


def range_count(
    df: DataFrame, key: str, time_col: str, out_col: str = "cnt",
    segment_ms: int = DEFAULT_SEGMENT_MS,
) -> DataFrame:
    """Cumulative count per key up to and including each row's time; rows with
    equal time share one result (``RANGE UNBOUNDED PRECEDING``). Exact copies
    are collapsed and weighted by their number before the scan."""
    distinct = collapse_copies(df)
    out = keyed_prefix(
        distinct, [key], [time_col], _segment(time_col, segment_ms),
        {out_col: ("sum", F.col("_copies"))}, inclusive=True, frame="range",
    )
    return expand_copies(out.withColumn(out_col, F.col(out_col).cast("long")))


def retract_changelog_from_counts(
    counts: DataFrame, key: str, count_col: str = "cnt", chunk: int = 1_000_000
) -> DataFrame:
    """Expand final per-key counts into the add/retract changelog of a running count.

    For a key counted ``n`` times the changelog has ``2n - 1`` rows numbered
    ``seq``: odd ``seq`` adds count ``(seq + 1) / 2``, even ``seq`` retracts
    count ``seq / 2``. Each key's sequence is cut into chunks of ``chunk``
    rows that are spread over tasks before they are expanded, so a hot key's
    changelog is generated in parallel.
    """
    n_rows = F.col(count_col) * 2 - 1
    chunks = counts.where(F.col(count_col) > 0).select(
        key,
        n_rows.alias("_rows"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n_rows - 1) / F.lit(chunk)))).alias("_chunk"),
    )
    spread = chunks.repartition(key, "_chunk")
    lo = F.col("_chunk") * F.lit(chunk) + 1
    hi = F.least(F.col("_chunk") * F.lit(chunk) + F.lit(chunk), F.col("_rows"))
    seq = spread.select(key, F.explode(F.sequence(lo, hi)).alias("seq"))
    is_add = F.pmod(F.col("seq"), F.lit(2)) == 1
    return seq.select(
        key,
        F.col("seq").cast("long").alias("seq"),
        is_add.alias("is_add"),
        F.when(is_add, (F.col("seq") + 1) / 2).otherwise(F.col("seq") / 2).cast("long").alias("cnt"),
    )


def top_k_per_key(
    df: DataFrame, key: str, value_col: str, k: int, rank_col: str = "rank",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """The ``k`` largest non-null values per key with rank 1..k; equal values
    take separate ranks. A key with fewer values gives fewer rows.

    ``row_number() <= k`` is planned as a window group limit, which also runs
    before the shuffle, so each map task sends at most ``k`` rows per key.
    """
    w = Window.partitionBy(key).orderBy(F.col(value_col).desc(), *[F.col(t) for t in tie_breakers])
    ranked = df.where(F.col(value_col).isNotNull()).withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k)
