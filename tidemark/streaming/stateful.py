"""Hosting a user's own per-key logic on a stream.

A user writes a ``StatefulProcessor`` (value, list or map state plus timers)
and runs it with ``keyed_process``, which is
``groupBy(key).transformWithStateInPandas`` with the settings it needs (the
RocksDB state store, an event-time watermark). Rows reach the processor per
key and micro-batch; timers fire when the watermark passes them, and state
lives in the checkpoint, so a restarted query continues where it stopped.

``RunningStats`` is an example processor: per sensor it keeps the count and
highest temperature in value state, emits the running figures after each
micro-batch, and arms an event-time timer that reports the sensor idle when
no reading has arrived for ``idle_ms``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.session import scratch_dir, ship_python_code, tuned
from tidemark.sources.streams import EOI_COL, MARKER_COL, watermark_time, without_marker
from tidemark.sources.tables import sensor_readings

STATS_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("at_ms", T.LongType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("max_temperature", T.DoubleType()),
])


def keyed_process(
    stream: DataFrame,
    key: str,
    processor: StatefulProcessor,
    output_schema: T.StructType,
    time_col: str | None = None,
    delay: str = "0 seconds",
    output_mode: str = "Append",
    pass_late_rows: bool = False,
) -> DataFrame:
    """Run ``processor`` per ``key`` over ``stream``.

    With ``time_col`` (epoch milliseconds) the stream gets an event-time
    watermark with ``delay`` and the processor may use event-time timers; an
    end-of-input marker column, if present, is passed through so the marker
    advances the watermark, and the processor must skip marker rows. With
    ``pass_late_rows`` the watermark is declared on a helper column that is
    dropped before the processor: rows behind the watermark then reach the
    processor (for side outputs) instead of being filtered out, and timers
    still follow the query's watermark.
    """
    tuned(stream.sparkSession)
    ship_python_code()
    d = stream
    time_mode = "None"
    if time_col is not None:
        d = d.withColumn("_event_time", watermark_time(time_col)).withWatermark("_event_time", delay)
        if pass_late_rows:
            d = d.drop("_event_time")
        time_mode = "EventTime"
        if EOI_COL in d.columns:
            d = d.withColumnRenamed(EOI_COL, MARKER_COL)
    else:
        d = without_marker(d)
    return d.groupBy(key).transformWithStateInPandas(processor, output_schema, output_mode, time_mode)


class RunningStats(StatefulProcessor):
    """Count and maximum per key, with an idle report by event-time timer."""

    def __init__(self, time_col: str = "arrival_ms", idle_ms: int = 60_000):
        self.time_col, self.idle_ms = time_col, idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.stats = handle.getValueState(
            "stats",
            T.StructType([
                T.StructField("cnt", T.LongType()),
                T.StructField("max_temperature", T.DoubleType()),
                T.StructField("last_ms", T.LongType()),
                T.StructField("timer_ms", T.LongType()),
            ]),
        )

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        cnt, mx, last, timer = (0, None, None, None)
        if self.stats.exists():
            cnt, mx, last, timer = self.stats.get()
        parts = []
        for pdf in rows:
            if MARKER_COL in pdf.columns:
                pdf = pdf[~pdf[MARKER_COL].fillna(False).astype(bool)]
            parts.append(pdf[[self.time_col, "temperature"]])
        read = pd.concat(parts).sort_values(self.time_col, kind="stable") if parts else pd.DataFrame()
        if read.empty:
            return
        # A timer that is due before the next row fires first.
        due = timer
        idle = []
        for t, temperature in zip(read[self.time_col].astype("int64"), read["temperature"].astype(float)):
            if due is not None and t > due:
                idle.append({"sensor_id": key[0], "kind": "idle", "at_ms": int(due), "cnt": cnt, "max_temperature": mx})
            cnt += 1
            if not pd.isna(temperature):
                mx = temperature if mx is None or pd.isna(mx) else max(mx, temperature)
            last = int(t) if last is None else max(last, int(t))
            due = last + self.idle_ms
        if idle:
            yield pd.DataFrame(idle)
        if timer is not None:
            self.handle.deleteTimer(int(timer))
        timer = int(last) + self.idle_ms
        self.handle.registerTimer(timer)
        self.stats.update((cnt, mx, last, timer))
        yield pd.DataFrame([{"sensor_id": key[0], "kind": "update", "at_ms": last, "cnt": cnt,
                             "max_temperature": mx}])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        cnt, mx, last, _ = self.stats.get()
        self.stats.update((cnt, mx, last, None))
        yield pd.DataFrame([{"sensor_id": key[0], "kind": "idle",
                             "at_ms": expiredTimerInfo.getExpiryTimeInMs(), "cnt": cnt,
                             "max_temperature": mx}])

    def close(self) -> None:
        pass


def running_stats_job(stream: DataFrame, out_dir: str, checkpoint: str) -> DataStreamWriter:
    stats = keyed_process(
        stream.select("sensor_id", "temperature", "arrival_ms", *[c for c in stream.columns if c.startswith("_end")]),
        "sensor_id", RunningStats(), STATS_SCHEMA, time_col="arrival_ms",
    )
    return (
        stats.writeStream.format("parquet").outputMode("append")
        .option("path", out_dir).option("checkpointLocation", checkpoint)
    )


def run_running_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the readings through ``RunningStats`` in two micro-batches and
    return everything the job emitted."""
    from tidemark.streaming.jobs import replay

    tuned(spark)
    work = scratch_dir(spark, "running-stats")
    out = f"{work}/out"
    replay(
        sensor_readings(spark, base_dir).select("sensor_id", "arrival_ms", "temperature"), "arrival_ms",
        lambda s: running_stats_job(s, out, f"{work}/checkpoint"),
        eoi_times=("arrival_ms",), eoi_gap_ms=3_600_000,
    )
    return spark.read.schema(STATS_SCHEMA).parquet(out)
