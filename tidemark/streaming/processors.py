"""Stateful stream processors for sequence patterns, windows and running values.

All run under ``groupBy(key).transformWithStateInPandas`` in event-time mode.
Rows of one key reach ``handleInputRows`` per micro-batch and unsorted, so
each processor sorts them by ``(time, id)`` first. Sequence patterns need rows
in event-time order, but a stream delivers them out of order. ``OrderedRelease``
buffers rows in list state and releases them, sorted, once the watermark has
passed them; a timer at the earliest buffered time makes the release happen even
when the key gets no new rows.

Rows flagged by the end-of-input marker column are skipped; the marker only
advances the watermark. Input column names must not start with an underscore:
rows reach a processor as named tuples, which rename such fields.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.sources.streams import MARKER_COL

# Column types used by the processors' state and output schemas.
_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "array<long>": T.ArrayType(T.LongType()),
}


def schema_of(spec: str) -> T.StructType:
    """``"name type, ..."`` to a ``StructType`` (types from ``_TYPES``), without
    needing a Spark session, so the processors import anywhere."""
    fields = []
    for part in spec.split(","):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[kind.strip()]))
    return T.StructType(fields)



def _records(pdf: pd.DataFrame, schema: T.StructType) -> list[tuple]:
    """Rows of ``pdf`` as tuples of plain Python values typed by ``schema``
    (pandas turns integer columns with nulls into floats)."""
    columns = []
    for field in schema.fields:
        values = pdf[field.name].tolist()
        if isinstance(field.dataType, (T.LongType, T.IntegerType)):
            values = [None if v is None or pd.isna(v) else int(v) for v in values]
        elif isinstance(field.dataType, T.DoubleType):
            values = [None if v is None or pd.isna(v) else float(v) for v in values]
        elif isinstance(field.dataType, T.BooleanType):
            values = [None if v is None or pd.isna(v) else bool(v) for v in values]
        else:
            values = [None if v is None or (isinstance(v, float) and pd.isna(v)) else v for v in values]
        columns.append(values)
    return list(zip(*columns))


def _real_rows(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [pdf for pdf in rows if not pdf.empty]
    if not frames:
        return pd.DataFrame()
    pdf = pd.concat(frames, ignore_index=True)
    if MARKER_COL in pdf.columns:
        pdf = pdf[~pdf[MARKER_COL].fillna(False).astype(bool)]
    return pdf.sort_values(order, kind="mergesort")


class OrderedRelease(StatefulProcessor):
    """Buffer a key's rows until the watermark passes them, then hand them to
    ``on_events`` sorted by ``(time, id)``.

    Subclasses define ``FIELDS`` (buffered columns, time and id first),
    ``MATCH_STATE`` (schema of their own value state), ``OUTPUT`` and
    ``on_events(key, events, match_state) -> (rows, match_state)``; they may
    override ``on_deadline`` for timers of their own.
    """

    FIELDS: T.StructType
    MATCH_STATE: T.StructType
    OUTPUT: T.StructType

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", self.FIELDS)
        self.match = handle.getValueState("match", self.MATCH_STATE)
        self.release_timer = handle.getValueState("release_timer", T.StructType([T.StructField("t", T.LongType())]))
        self.names = self.FIELDS.fieldNames()

    def _match_state(self):
        return self.match.get() if self.match.exists() else None

    def _release(self, key, watermark: int, incoming: list[tuple]) -> list[tuple]:
        held = list(self.buffer.get()) if self.buffer.exists() else []
        held.extend(incoming)
        ready = sorted((r for r in held if r[0] <= watermark), key=lambda r: (r[0], r[1]))
        waiting = [r for r in held if r[0] > watermark]
        out: list[tuple] = []
        state = self._match_state()
        if ready:
            out, state = self.on_events(key, ready, state)
        out2, state = self.on_deadline(key, watermark, state)
        out.extend(out2)
        if state is None:
            self.match.clear()
        else:
            self.match.update(state)
        if waiting:
            self.buffer.put(waiting)
        else:
            self.buffer.clear()
        self._arm(min((r[0] for r in waiting), default=None), state)
        return out

    def _arm(self, earliest, state) -> None:
        due = self.next_deadline(state)
        wanted = min([t for t in (earliest, due) if t is not None], default=None)
        old = self.release_timer.get()[0] if self.release_timer.exists() else None
        if old == wanted:
            return
        if old is not None:
            self.handle.deleteTimer(old)
        if wanted is None:
            self.release_timer.clear()
        else:
            self.handle.registerTimer(wanted)
            self.release_timer.update((wanted,))

    def next_deadline(self, state):
        return None

    def on_deadline(self, key, watermark: int, state):
        return [], state

    def on_events(self, key, events: list[tuple], state):
        raise NotImplementedError

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _real_rows(rows, self.names[:2])
        incoming = [] if pdf.empty else _records(pdf, self.FIELDS)
        out = self._release(key, timerValues.getCurrentWatermarkInMs(), incoming)
        if out:
            yield pd.DataFrame(out, columns=self.OUTPUT.fieldNames())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.release_timer.clear()
        wm = max(timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs())
        out = self._release(key, wm, [])
        if out:
            yield pd.DataFrame(out, columns=self.OUTPUT.fieldNames())

    def close(self) -> None:
        pass


class PaymentTimeout(OrderedRelease):
    """A ``create`` directly followed by ``pay`` within ``limit_ms`` is paid;
    otherwise, when the next event comes at or after create + limit or never,
    the create times out at create + limit. Match state: the pending create."""

    FIELDS = T.StructType([
        T.StructField("order_ms", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("order_type", T.StringType()),
    ])
    MATCH_STATE = T.StructType([T.StructField("create_ms", T.LongType()), T.StructField("create_id", T.LongType())])
    OUTPUT = schema_of(
        "order_id string, create_event_id long, status string, create_ms long, event_ms long"
    )

    def __init__(self, limit_ms: int = 10000):
        self.limit = limit_ms

    def on_events(self, key, events, state):
        out = []
        pending = tuple(state) if state is not None else None
        for ms, eid, kind in events:
            if pending is not None:
                c_ms, c_id = pending
                if ms >= c_ms + self.limit:
                    out.append((key[0], c_id, "timeout", c_ms, c_ms + self.limit))
                elif kind == "pay":
                    out.append((key[0], c_id, "paid", c_ms, ms))
                pending = None
            if kind == "create":
                pending = (ms, eid)
        return out, pending

    def next_deadline(self, state):
        return None if state is None else state[0] + self.limit

    def on_deadline(self, key, watermark, state):
        if state is not None and state[0] + self.limit <= watermark:
            return [(key[0], state[1], "timeout", state[0], state[0] + self.limit)], None
        return [], state


class WindowLateCounter(StatefulProcessor):
    """Tumbling-window counts per key under a watermark, with allowed lateness
    and late rows as a side output.

    With ``e`` the window end and ``wm`` the batch watermark: a row with
    ``wm < e - 1`` counts on time; an event-time timer at ``e - 1`` emits the
    window's ``count`` row once. With ``lateness_ms`` > 0 a row with
    ``e - 1 <= wm < e - 1 + lateness`` is accepted late and emits an
    ``update`` row with the new count. Later rows are emitted as ``late`` rows
    (or dropped with ``emit_late=False``). A second timer clears the window
    once it can take no more rows. Run it with the watermark on a helper
    column dropped before the processor, so late rows reach it.
    """

    OUTPUT_DDL = "kind string, key string, window_start_ms long, cnt long, row_id long"
    COLUMNS = ["kind", "key", "window_start_ms", "cnt", "row_id"]

    def __init__(self, time_col: str, id_col: str, size_ms: int, lateness_ms: int = 0, emit_late: bool = True):
        self.time_col, self.id_col, self.size = time_col, id_col, size_ms
        self.lateness, self.emit_late = lateness_ms, emit_late

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.windows = handle.getMapState(
            "windows", T.StructType([T.StructField("start", T.LongType())]),
            T.StructType([T.StructField("cnt", T.LongType()), T.StructField("fired", T.BooleanType())]),
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _real_rows(rows, [self.time_col, self.id_col])
        if pdf.empty:
            return
        wm = timerValues.getCurrentWatermarkInMs()
        out = []
        for t, rid in zip(pdf[self.time_col].tolist(), pdf[self.id_col].tolist()):
            start = t - t % self.size
            fire_at = start + self.size - 1
            if wm >= fire_at + self.lateness:
                if self.emit_late:
                    out.append(("late", key[0], start, None, rid))
                continue
            value = self.windows.getValue((start,))
            cnt, fired = (value[0], value[1]) if value is not None else (0, False)
            if value is None:
                self.handle.registerTimer(fire_at)
                if self.lateness:
                    self.handle.registerTimer(fire_at + self.lateness)
            cnt += 1
            if wm >= fire_at:
                fired = True
                out.append(("update", key[0], start, cnt, None))
            self.windows.updateValue((start,), (cnt, fired))
        if out:
            yield pd.DataFrame(out, columns=self.COLUMNS)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        t = expiredTimerInfo.getExpiryTimeInMs()
        out = []
        start = t + 1 - self.size
        value = self.windows.getValue((start,))
        if value is not None and not value[1]:
            out.append(("count", key[0], start, value[0], None))
            if self.lateness:
                self.windows.updateValue((start,), (value[0], True))
            else:
                self.windows.removeKey((start,))
        if self.lateness:
            done = t + 1 - self.size - self.lateness
            if self.windows.containsKey((done,)):
                self.windows.removeKey((done,))
        if out:
            yield pd.DataFrame(out, columns=self.COLUMNS)

    def close(self) -> None:
        pass


class RunningMaxPerRow(StatefulProcessor):
    """One output row per input row with the key's largest non-null value so
    far in ``(time, id)`` order; the maximum lives in value state."""

    def __init__(self, value_col: str, time_col: str, id_col: str, carry: list[str], output_ddl: str):
        self.value_col, self.time_col, self.id_col, self.carry = value_col, time_col, id_col, carry
        self.names = schema_of(output_ddl).fieldNames()

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("max", T.StructType([T.StructField("mx", T.DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _real_rows(rows, [self.time_col, self.id_col])
        if pdf.empty:
            return
        mx = self.state.get()[0] if self.state.exists() else None
        running = pdf[self.value_col].astype("float64").cummax().ffill()
        if mx is not None:
            running = running.fillna(mx).clip(lower=mx)
        last = running.dropna()
        if len(last):
            self.state.update((float(last.iloc[-1]),))
        out = pdf[self.carry].copy()
        out[self.names[-1]] = running.astype("float64").to_numpy()
        yield out[self.names]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return iter(())

    def close(self) -> None:
        pass


class CountChangelog(StatefulProcessor):
    """Add/retract changelog of a running count: the first row adds count 1;
    each later row retracts the previous count and adds the new one. State:
    the count so far, which also numbers the changes."""

    OUTPUT = schema_of("sensor_id string, seq long, is_add boolean, cnt long")

    def __init__(self, time_col: str, id_col: str):
        self.time_col, self.id_col = time_col, id_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("count", T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _real_rows(rows, [self.time_col, self.id_col])
        if pdf.empty:
            return
        n = self.state.get()[0] if self.state.exists() else 0
        out = []
        for _ in range(len(pdf)):
            if n == 0:
                out.append((key[0], 1, True, 1))
            else:
                out.append((key[0], 2 * n, False, n))
                out.append((key[0], 2 * n + 1, True, n + 1))
            n += 1
        self.state.update((n,))
        yield pd.DataFrame(out, columns=self.OUTPUT.fieldNames())

    def close(self) -> None:
        pass


class TimerPerRow(StatefulProcessor):
    """Each row registers an event-time timer at ``time + delay`` for its key;
    equal timers of a key merge, and each firing emits ``(key, fire_ms)``."""

    OUTPUT = schema_of("key string, fire_ms long")

    def __init__(self, time_col: str, delay_ms: int):
        self.time_col, self.delay = time_col, delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _real_rows(rows, [self.time_col])
        for t in sorted(set(pdf[self.time_col].tolist())) if not pdf.empty else []:
            self.handle.registerTimer(int(t) + self.delay)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"key": [key[0]], "fire_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


class LateRowRouter(StatefulProcessor):
    """Route each row ``late`` when its time is behind the watermark it meets,
    ``main`` otherwise. Stateless apart from reading the watermark; keyed by
    any spreading key. Run it with late rows passed through."""

    OUTPUT = schema_of("line_id long, key string, ts_ms long, route string")

    def init(self, handle: StatefulProcessorHandle) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _real_rows(rows, ["ts_ms", "line_id"])
        if pdf.empty:
            return
        wm = timerValues.getCurrentWatermarkInMs()
        routes = ["late" if (wm > 0 and t < wm) else "main" for t in pdf["ts_ms"].tolist()]
        yield pd.DataFrame({"line_id": pdf["line_id"].to_numpy(), "key": pdf["key"].to_numpy(),
                            "ts_ms": pdf["ts_ms"].to_numpy(), "route": routes})

    def close(self) -> None:
        pass


class TopK(StatefulProcessor):
    """The ``k`` largest values per key (equal values take separate ranks);
    after each micro-batch the key's current ranking is emitted for upsert."""

    def __init__(self, value_col: str, k: int, key_name: str, value_name: str):
        self.value_col, self.k, self.key_name, self.value_name = value_col, k, key_name, value_name

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.top = handle.getListState("top", T.StructType([T.StructField("v", T.DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _real_rows(rows, [self.value_col])
        values = [] if pdf.empty else pdf[self.value_col].dropna().astype(float).tolist()
        if not values:
            return
        kept = [r[0] for r in self.top.get()] if self.top.exists() else []
        best = sorted(kept + values, reverse=True)[: self.k]
        self.top.put([(v,) for v in best])
        yield pd.DataFrame({self.key_name: [key[0]] * len(best), self.value_name: best,
                            "rank": list(range(1, len(best) + 1))})

    def close(self) -> None:
        pass


class ControlGate(OrderedRelease):
    """Controls open their key until ``control + open_ms``; data rows pass while
    open. Events are released in time order with controls before data at the
    same time; scheduled closes at or before an event apply first.
    Match state: the latest open, the latest applied close, pending closes."""

    FIELDS = schema_of("t long, rank int, line_id long, payload string")
    MATCH_STATE = schema_of("last_open long, last_close long, pending array<long>")
    OUTPUT = schema_of("line_id long, key string, payload string, arrival_ms long")

    def __init__(self, open_ms: int = 100_000):
        self.open_ms = open_ms

    def on_events(self, key, events, state):
        last_open, last_close, pending = (None, None, []) if state is None else (state[0], state[1], list(state[2] or []))
        out = []
        for t, rank, line_id, payload in sorted(events, key=lambda e: (e[0], e[1], e[2] or 0)):
            due = [p for p in pending if p <= t]
            if due:
                last_close = max([last_close] + due) if last_close is not None else max(due)
                pending = [p for p in pending if p > t]
            if rank == 1:
                last_open = t
                pending.append(t + self.open_ms)
            elif last_open is not None and (last_close is None or last_open >= last_close):
                out.append((line_id, key[0], payload, t))
        return out, (last_open, last_close, pending)


class OverFrameCount(OrderedRelease):
    """OVER-frame counts on a stream, in event-time order per key.

    ``rows=n``: count of the row and up to ``n`` rows before it
    (``ROWS BETWEEN n PRECEDING AND CURRENT ROW``). ``rows=None``: cumulative
    count up to the row's time, rows with equal times sharing one result
    (``RANGE UNBOUNDED PRECEDING``). Rows wait in state until the watermark
    passes them; equal times are then released together. Match state: rows
    counted so far.
    """

    FIELDS = schema_of("ts_ms long, reading_id long")
    MATCH_STATE = schema_of("seen long")
    OUTPUT = schema_of("reading_id long, sensor_id string, ts_ms long, cnt long")

    def __init__(self, rows: int | None):
        self.rows = rows

    def on_events(self, key, events, state):
        seen = 0 if state is None else state[0]
        out = []
        if self.rows is not None:
            for ts, rid in events:
                seen += 1
                out.append((rid, key[0], ts, min(seen, self.rows + 1)))
            return out, (seen,)
        by_time: dict = {}
        for ts, rid in events:
            by_time.setdefault(ts, []).append(rid)
        for ts in sorted(by_time):
            seen += len(by_time[ts])
            out.extend((rid, key[0], ts, seen) for rid in by_time[ts])
        return out, (seen,)


class WatermarkReporter(StatefulProcessor):
    """Report the query watermark each row meets (null before the first
    watermark). Keyed by any spreading key; with several inputs Spark's
    global watermark is the minimum of the inputs' watermarks."""

    OUTPUT = schema_of("line_id long, port int, key string, ts_ms long, watermark_ms long")

    def init(self, handle: StatefulProcessorHandle) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _real_rows(rows, ["line_id"])
        if pdf.empty:
            return
        wm = timerValues.getCurrentWatermarkInMs()
        out = pdf[["line_id", "port", "key", "ts_ms"]].copy()
        out["watermark_ms"] = None if wm <= 0 else wm
        yield out

    def close(self) -> None:
        pass
