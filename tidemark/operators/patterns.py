"""Event-sequence patterns per key: strict-contiguity runs and timeouts.

A pattern here is a chain of steps that must be *directly* consecutive
events of one key in event-time order (ties broken by an id), bounded by a
time limit. In batch each candidate start looks ahead with ``lead``.

To keep a hot key off a single task, rows are grouped by
``(key, time segment)`` and each segment also receives a *halo*: copies of
the next segment's rows that lie within the time limit of the boundary. A
match must finish within the limit of its first event, so every event it can
involve is present in its start row's segment, in the same order as in the
whole key; only rows owned by the segment may start a match. The halo adds
``limit / segment`` extra rows at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.running import collapse_copies, expand_copies

DEFAULT_SEGMENT_MS = 600_000


def _with_halo(df: DataFrame, time_col: str, limit_ms: int, segment_ms: int) -> DataFrame:
    seg_ms = max(int(segment_ms), int(limit_ms), 1)
    t = F.col(time_col)
    seg = F.floor(t / F.lit(seg_ms))
    own = df.withColumn("_seg", seg).withColumn("_own", F.lit(True))
    halo = (
        df.where(t - F.floor(t / F.lit(seg_ms)) * F.lit(seg_ms) < F.lit(int(limit_ms)))
        .withColumn("_seg", seg - 1)
        .withColumn("_own", F.lit(False))
    )
    return own.unionByName(halo)


def consecutive_matches(
    df: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    step_conditions: Sequence[Column],
    limit_ms: int,
    carry: Sequence[str],
    segment_ms: int = DEFAULT_SEGMENT_MS,
) -> DataFrame:
    """Matches of directly consecutive events meeting ``step_conditions`` in order.

    The last step's time minus the first's must be below ``limit_ms``.
    Matches may overlap. Returns ``key`` plus, for each step ``i`` (from 1),
    the columns ``step{i}_{c}`` for ``c`` in ``carry`` (which should include
    ``time_col`` and ``id_col``). Every event counts; none is dropped first,
    because an event that fails a step still breaks a run.

    Exact copies are separate events. They are collapsed to one row per group
    with its size ``m`` first, so a hot group of copies is never sorted in one
    task: a match starting in a group either lies inside it (``m - n + 1``
    identical matches, expanded in chunks) or starts in one of its last
    ``n - 1`` copies and continues into the next groups, which ``lead`` over
    the following ``n - 1`` groups reaches.
    """
    n = len(step_conditions)
    d = df.where(F.col(time_col).isNotNull())
    for i, cond in enumerate(step_conditions):
        d = d.withColumn(f"_ok{i}", F.coalesce(cond, F.lit(False)))
    fields = [F.col(c) for c in carry] + [F.col(f"_ok{i}") for i in range(n)]
    d = d.select(key, time_col, id_col, F.struct(*fields).alias("_ev"))
    d = collapse_copies(d, "_m")
    d = _with_halo(d, time_col, limit_ms, segment_ms)
    w = Window.partitionBy(key, "_seg").orderBy(time_col, id_col)
    nexts = [F.lead(F.struct(F.col("_ev").alias("e"), F.col("_m").alias("m")), h).over(w) for h in range(1, n)]
    cap = F.lit(max(n - 1, 1))
    empty = F.array_repeat(F.col("_ev"), 0)
    parts = [
        F.coalesce(F.array_repeat(nx.getField("e"), F.least(nx.getField("m"), cap).cast("int")), empty)
        for nx in nexts
    ]
    following = F.slice(F.flatten(F.array(*parts)), 1, n - 1) if n > 1 else empty
    d = d.withColumn("_next", following)

    def valid(events):
        ok = F.lit(True)
        for i, e in enumerate(events):
            ok = ok & F.coalesce(e.getField(f"_ok{i}"), F.lit(False))
        gap = events[-1].getField(time_col) - events[0].getField(time_col)
        return ok & (gap < F.lit(int(limit_ms)))

    def shape(events):
        return F.struct(*[e.alias(f"s{i}") for i, e in enumerate(events)])

    ev = F.col("_ev")
    candidates = []
    inner = [ev] * n
    candidates.append(F.when(
        (F.col("_m") >= n) & valid(inner), F.struct(shape(inner).alias("steps"), (F.col("_m") - n + 1).alias("times"))
    ))
    for r in range(n - 1):
        tail = [F.element_at(F.col("_next"), k + 1) for k in range(n - 1 - r)]
        events = [ev] * (r + 1) + tail
        ok = (F.col("_m") > r) & (F.size("_next") >= n - 1 - r) & valid(events)
        candidates.append(F.when(ok, F.struct(shape(events).alias("steps"), F.lit(1).cast("long").alias("times"))))
    starts = d.where("_own").select(key, F.explode(F.array(*candidates)).alias("_match")).where(
        F.col("_match").isNotNull()
    )
    out = [F.col(key)]
    for i in range(n):
        out += [F.col(f"_match.steps.s{i}.{c}").alias(f"step{i + 1}_{c}") for c in carry]
    matches = starts.select(*out, F.col("_match.times").alias("_copies"))
    return expand_copies(matches)


def followed_within(
    df: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    start_condition: Column,
    end_condition: Column,
    limit_ms: int,
    segment_ms: int = DEFAULT_SEGMENT_MS,
) -> DataFrame:
    """For each start event, look at the key's next event.

    ``status`` is ``matched`` when the next event meets ``end_condition`` less
    than ``limit_ms`` after the start (``event_ms`` is its time), ``timeout``
    when there is no next event or it comes at or after start + limit
    (``event_ms`` = start + limit). Any other next event ends the attempt with
    no row. Returns ``key``, ``start_id``, ``status``, ``start_ms``, ``event_ms``.

    Exact copies are collapsed first: in a group of ``m`` copies the first
    ``m - 1`` are followed by another copy at the same time (a match only when
    the event also meets ``end_condition``), and the last one by the next
    group.
    """
    d = df.where(F.col(time_col).isNotNull()).select(
        key, time_col, id_col,
        F.coalesce(start_condition, F.lit(False)).alias("_start"),
        F.coalesce(end_condition, F.lit(False)).alias("_end"),
    )
    d = collapse_copies(d, "_m")
    d = _with_halo(d, time_col, limit_ms, segment_ms)
    w = Window.partitionBy(key, "_seg").orderBy(time_col, id_col)
    d = d.withColumn("_next_t", F.lead(time_col, 1).over(w)).withColumn(
        "_next_end", F.lead("_end", 1).over(w)
    )
    starts = d.where(F.col("_own") & F.col("_start"))
    t = F.col(time_col)
    deadline = t + F.lit(int(limit_ms))
    timed_out = F.col("_next_t").isNull() | (F.col("_next_t") >= deadline)
    matched = F.col("_next_end") & (F.col("_next_t") < deadline)
    status = F.when(timed_out, F.lit("timeout")).when(matched, F.lit("matched"))
    event_ms = F.when(timed_out, deadline).when(matched, F.col("_next_t"))
    last_copy = starts.select(
        key, F.col(id_col).alias("start_id"), status.alias("status"), t.alias("start_ms"),
        event_ms.alias("event_ms"), F.lit(1).cast("long").alias("_copies"),
    )
    inner = starts.where((F.col("_m") > 1) & F.col("_end") & (F.lit(int(limit_ms)) > 0)).select(
        key, F.col(id_col).alias("start_id"), F.lit("matched").alias("status"), t.alias("start_ms"),
        t.alias("event_ms"), (F.col("_m") - 1).alias("_copies"),
    )
    out = last_copy.where(F.col("status").isNotNull()).unionByName(inner)
    return expand_copies(out)
