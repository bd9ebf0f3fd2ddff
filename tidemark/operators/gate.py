"""Control gate: control rows open a key for a fixed time; data passes while open.

Each control opens its key at its time ``c`` and schedules a close at
``c + open_ms``; a later control does not move an earlier close. At equal
times closes apply first, then opens, then data. A data row at ``t`` passes
when the latest open/close marker at or before ``t`` is an open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import keyed_prefix

#: A busy key is followed in spans of this length, many at a time.
SEGMENT_MS = 600_000


def gate_passes(
    data: DataFrame,
    controls: DataFrame,
    key: str,
    data_time: str,
    data_id: str,
    control_key: str,
    control_time: str,
    open_ms: int,
) -> DataFrame:
    """Data rows whose key is open at their time (columns of ``data`` only).

    Controls and their closing times join the data as rows of their own. The key is
    open if, of the latest control and the latest closing so far, the control isn't
    the earlier. So a line costs the same however many controls lie near it.
    """
    row, none = F.struct(*data.columns), F.lit(None).cast("long")

    def rows(source: DataFrame, name: str, time: Column, opened: Column, closed: Column, line: Column) -> DataFrame:
        columns = {"_k": F.col(name), "_t": time, "_opened": opened, "_closed": closed, "_line": line}
        return source.where(F.col(name).isNotNull() & time.isNotNull()).select(*[c.alias(n) for n, c in columns.items()])

    start = F.col(control_time)
    no_line = F.lit(None).cast(data.select(row.alias("r")).schema["r"].dataType)
    both = (
        rows(data, key, F.col(data_time), none, none, row)
        .union(rows(controls, control_key, start, start, none, no_line))
        .union(rows(controls, control_key, start + open_ms, none, start + open_ms, no_line))
    )
    # At one instant, controls and closings come before the data.
    order = ["_t", F.col("_line").isNotNull()]
    latest = {"_last_opened": ("max", F.col("_opened")), "_last_closed": ("max", F.col("_closed"))}
    seen = keyed_prefix(both, ["_k"], order, F.floor(F.col("_t") / SEGMENT_MS), latest)
    is_open = F.col("_last_opened") >= F.coalesce("_last_closed", "_last_opened")
    return seen.where(F.col("_line").isNotNull() & is_open).select("_line.*")
