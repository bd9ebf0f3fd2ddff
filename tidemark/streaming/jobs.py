"""Checkpointed Structured Streaming jobs.

Every job writes its output and checkpoint below a folder of its own in the
shared ``spark.checkpoint.dir``. Jobs that replay a stored table land it as
arrival-ordered slices (``replay``) and run the stream
once per slice with ``availableNow``; each run after the first
restarts from the checkpoint, which is how a stopped job resumes. File
sources and sinks record progress in the checkpoint, so a restart neither
loses nor repeats input.

The ``*_streamed``/``*_appended``/``*_upserted``/``*_resumed`` functions take
``(spark, base_dir)``, run the job to completion over the whole table and
return what the job's sink holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tidemark.session import scratch_dir, tuned
from tidemark.sources.lines import parse_reading_csv, parse_topic_reading
from tidemark.sources.streams import (
    END_OF_TIME_MS,
    EOI_COL,
    UpsertTable,
    land_end_marker,
    land_rows,
    landed_stream,
    release_slice,
    slice_ranges,
    stage_slices,
    table_stream,
    watermark_time,
    without_marker,
)
from tidemark.sources.tables import (
    SENSOR_READINGS,
    page_actions,
    reading_lines,
    sensor_readings,
    topic_records,
)


def run_to_end(
    writer: DataStreamWriter, timeout_s: int | None = None, state_partitions: int | None = None
) -> None:
    """Run a stream over everything available now, then stop; raise on failure.

    It takes as long as it takes, unless ``timeout_s`` sets a limit.

    A stateful query keeps the number of state partitions it starts with for
    the life of its checkpoint, and adaptive execution does not coalesce them.
    It starts with ``state_partitions`` (default: the cluster's total cores)
    instead of the session's batch shuffle setting; a restarted query reads
    the number from its checkpoint.
    """
    spark = SparkSession.getActiveSession()
    n = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _landed_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(EOI_COL, T.BooleanType())])


def replay(
    table: DataFrame,
    order_col: str,
    run_job: Callable[[DataFrame], DataStreamWriter],
    slices: int = 2,
    eoi_times: Sequence[str] = (),
    eoi_gap_ms: int = 0,
) -> None:
    """Replay ``table`` through a stream job in slices of ``order_col``.

    One job writes all slices, so the table is read as often for many of them as
    for few. Each slice is then run as one micro-batch by a new start of the job,
    which resumes from its checkpoint. So the order of the slices doesn't depend on
    file times. With ``eoi_times``, a last run reads an end-of-input marker. The
    copy is deleted once the job has read it.
    """
    spark = table.sparkSession
    folder = scratch_dir(spark, "landing")
    landing = f"{folder}/landed"
    schema = _landed_schema(table.schema)
    try:
        for number in range(stage_slices(table, order_col, slices, f"{folder}/staged")):
            release_slice(spark, f"{folder}/staged", number, landing)
            run_to_end(run_job(landed_stream(spark, landing, schema)))
        if eoi_times:
            land_end_marker(table, landing, eoi_times, eoi_gap_ms)
            run_to_end(run_job(landed_stream(spark, landing, schema)))
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(made, True)


# ------------------------------------------------------------------ counts

def upsert_counts(stream: DataFrame, key: str, table: UpsertTable, checkpoint: str) -> DataStreamWriter:
    """Running count per key; each micro-batch's changed counts are merged
    into ``table`` (update mode)."""
    counts = without_marker(stream).groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(table.merge_batch)
        .option("checkpointLocation", checkpoint)
    )


def count_per_sensor_upserted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the readings, keep a per-sensor count table current by upsert,
    and return the table."""
    tuned(spark)
    work = scratch_dir(spark, "sensor-counts")
    table = UpsertTable(f"{work}/table", ["sensor_id"])
    stream = table_stream(spark, base_dir, "sensor_readings")
    run_to_end(upsert_counts(stream, "sensor_id", table, f"{work}/checkpoint"))
    return table.current(spark).select("sensor_id", F.col("cnt").cast("long"))


def count_per_sensor_resumed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor counts from a stream stopped and restarted twice over four
    landed slices; equals an uninterrupted run."""
    tuned(spark)
    work = scratch_dir(spark, "sensor-counts-resumed")
    table = UpsertTable(f"{work}/table", ["sensor_id"])
    replay(sensor_readings(spark, base_dir), "arrival_ms",
        lambda s: upsert_counts(s, "sensor_id", table, f"{work}/checkpoint"),
        slices=4,
    )
    return table.current(spark).select("sensor_id", F.col("cnt").cast("long"))


# ------------------------------------------------------------ append sinks

def append_to_folder(stream: DataFrame, out_dir: str, checkpoint: str) -> DataStreamWriter:
    """Insert-only delivery into Parquet files; the file sink's commit log in
    the checkpoint makes a restart skip what was already written."""
    return (
        without_marker(stream).writeStream.format("parquet").outputMode("append")
        .option("path", out_dir).option("checkpointLocation", checkpoint)
    )


def readings_appended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings streamed into an append-only folder, with a restart midway."""
    tuned(spark)
    work = scratch_dir(spark, "readings-append")
    out = f"{work}/out"
    replay(sensor_readings(spark, base_dir), "arrival_ms",
        lambda s: append_to_folder(s, out, f"{work}/checkpoint"))
    return spark.read.schema(SENSOR_READINGS).parquet(out)


def readings_streamed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings ingested as a stream in bounded slices, with an event-time column."""
    tuned(spark)
    work = scratch_dir(spark, "readings-stream")
    out = f"{work}/out"

    def job(stream: DataFrame) -> DataStreamWriter:
        with_time = stream.withColumn("event_time", F.timestamp_millis("ts_ms"))
        return append_to_folder(with_time, out, f"{work}/checkpoint")

    replay(sensor_readings(spark, base_dir), "arrival_ms", job,
                     slices=4)
    schema = T.StructType(list(SENSOR_READINGS.fields) + [T.StructField("event_time", T.TimestampType())])
    return spark.read.schema(schema).parquet(out)


def text_lines_streamed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines as a stream of one row per line (``value`` = the line)."""
    tuned(spark)
    work = scratch_dir(spark, "text-stream")
    out = f"{work}/out"
    stream = table_stream(spark, base_dir, "text_lines").select(
        "line_id", "arrival_ms", F.col("line").alias("value")
    )
    run_to_end(append_to_folder(stream, out, f"{work}/checkpoint"))
    return spark.read.schema("line_id long, arrival_ms long, value string").parquet(out)


# ---------------------------------------------------------- window means

def window_means(stream: DataFrame, key: str, time_col: str, value_col: str, size: str) -> DataFrame:
    """Mean per key per tumbling window on a millisecond time column, emitted
    once per window when the watermark (no extra delay) passes its end.

    An end-of-input marker row (null key and value) only advances the
    watermark: its own window lies past every data window and never closes,
    so append mode never emits it.
    """
    t = stream.withColumn("_t", watermark_time(time_col)).withWatermark("_t", "0 seconds")
    agg = t.groupBy(key, F.window("_t", size).alias("w")).agg(F.avg(value_col).alias("avg_value"))
    return agg.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_value")


def window_means_appended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole job: readings streamed in arrival-ordered slices, a mergeable mean
    per sensor per 5 s processing-time window with bounds, one row per closed
    window appended to a folder; restarted once midway. The end of the
    replayed input closes the last windows."""
    tuned(spark)
    work = scratch_dir(spark, "window-means")
    out = f"{work}/out"

    def job(stream: DataFrame) -> DataStreamWriter:
        means = window_means(stream, "sensor_id", "arrival_ms", "temperature", "5 seconds")
        return (
            means.withColumnRenamed("avg_value", "avg_temperature")
            .writeStream.format("parquet").outputMode("append")
            .option("path", out).option("checkpointLocation", f"{work}/checkpoint")
        )

    replay(
        sensor_readings(spark, base_dir).select("sensor_id", "arrival_ms", "temperature"), "arrival_ms", job,
        eoi_times=("arrival_ms",), eoi_gap_ms=10_001,
    )
    return spark.read.schema(
        "sensor_id string, window_start timestamp, window_end timestamp, avg_temperature double"
    ).parquet(out)


# ------------------------------------------------------------ validation

def split_valid_and_quarantine(valid_dir: str, quarantine_dir: str):
    """``foreachBatch`` writer sending valid parsed readings and rejected raw
    lines to separate folders, once per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_reading_csv(batch, allow_nan=False, require_id=True)
        parsed.persist()
        try:
            parsed.where("ok").select("line_id", "file_name", "sensor_id", "ts_ms", "temperature").write.mode(
                "overwrite"
            ).parquet(f"{valid_dir}/batch={int(batch_id)}")
            parsed.where("NOT ok").select("line_id", "file_name", "line").write.mode("overwrite").parquet(
                f"{quarantine_dir}/batch={int(batch_id)}"
            )
        finally:
            parsed.unpersist()

    return write


def validated_readings_ingested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole job: landed CSV lines validated into a readings table, rejects to a
    quarantine table; each batch is written under its id, so a rerun after a
    stop rewrites rather than adds."""
    tuned(spark)
    work = scratch_dir(spark, "csv-ingest")
    valid, quarantine = f"{work}/readings", f"{work}/quarantine"
    replay(reading_lines(spark, base_dir), "line_id",
        lambda s: without_marker(s).writeStream.foreachBatch(split_valid_and_quarantine(valid, quarantine))
        .option("checkpointLocation", f"{work}/checkpoint"))
    return spark.read.schema(
        "line_id long, file_name string, sensor_id string, ts_ms long, temperature double"
    ).parquet(f"{valid}/batch=*")


# ------------------------------------------------------------- topic log

def topic_readings_resumable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the readings topic parsed into typed readings by a stream
    that is stopped and resumed; its checkpoint holds the position reached."""
    tuned(spark)
    work = scratch_dir(spark, "topic-readings")
    out = f"{work}/out"

    def job(stream: DataFrame) -> DataStreamWriter:
        parsed = parse_topic_reading(
            without_marker(stream).where(F.col("topic") == "sensor-readings")
        ).select("partition", "offset", "sensor_id", "ts_ms", "temperature", "broker_ms", "ok")
        return append_to_folder(parsed, out, f"{work}/checkpoint")

    readings = topic_records(spark, base_dir).where(F.col("topic") == "sensor-readings")
    replay(readings, "broker_ms", job)
    return spark.read.schema(
        "partition int, offset long, sensor_id string, ts_ms long, temperature double, broker_ms long, ok boolean"
    ).parquet(out)


def keyed_process_running_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user-defined keyed process (value state plus an event-time timer) run
    over the readings stream; see ``streaming.stateful.RunningStats``."""
    from tidemark.streaming.stateful import run_running_stats

    return run_running_stats(spark, base_dir)


# ------------------------------------------------- stateful processors

def _processor_job(
    stream: DataFrame, key: str, processor, output_schema, time_col: str, columns: Sequence[str],
    pass_late_rows: bool = False,
) -> DataFrame:
    from tidemark.streaming.stateful import keyed_process

    keep = [*columns, EOI_COL] if EOI_COL in stream.columns else list(columns)
    return keyed_process(stream.select(*keep), key, processor, output_schema, time_col=time_col,
                         pass_late_rows=pass_late_rows)


def _append_processor_output(
    spark: SparkSession, base_dir: str, table: DataFrame, order_col: str,
    purpose: str, build: Callable[[DataFrame], DataFrame], output_schema: T.StructType,
    eoi_gap_ms: int = 86_400_000,
) -> DataFrame:
    tuned(spark)
    work = scratch_dir(spark, purpose)
    out = f"{work}/out"

    def job(stream: DataFrame) -> DataStreamWriter:
        return (
            build(stream).writeStream.format("parquet").outputMode("append")
            .option("path", out).option("checkpointLocation", f"{work}/checkpoint")
        )

    replay(table, order_col, job, eoi_times=(order_col,), eoi_gap_ms=eoi_gap_ms)
    return spark.read.schema(output_schema).parquet(out)


def _timer_chains(readings: DataFrame, purpose: str, delay_ms: int, rises_only: bool) -> DataFrame:
    """Run readings, streamed in order of arrival, through timer chains per sensor, and return the firings."""
    from tidemark.streaming.carried import BatchTables
    from tidemark.streaming.chains import CHAIN, chain_writer

    spark = tuned(readings.sparkSession)
    tables = BatchTables(spark, scratch_dir(spark, purpose))
    write = chain_writer(tables, delay_ms, rises_only)
    replay(readings.select("sensor_id", "temperature", "arrival_ms", "reading_id"), "arrival_ms",
        lambda s: s.writeStream.foreachBatch(write).option("checkpointLocation", f"{tables.folder}/checkpoint"),
        eoi_times=("arrival_ms",),
    )
    return tables.all("chains", CHAIN).where("kind = 'fired'")


def rising_alerts_streamed(spark: SparkSession, base_dir: str, delay_ms: int = 1000) -> DataFrame:
    """Whole job: readings streamed in arrival order (restarted midway, armed
    timers kept), rising alerts appended to an alert folder."""
    readings = sensor_readings(spark, base_dir).where("temperature IS NOT NULL")
    return _timer_chains(readings, "rising-alerts", delay_ms, True).select("sensor_id", F.col("at_ms").alias("alert_ms"))


def periodic_counts_streamed(spark: SparkSession, base_dir: str, delay_ms: int = 10000) -> DataFrame:
    """Per-sensor timer chain reporting all-time counts, kept in restartable state."""
    fired = _timer_chains(sensor_readings(spark, base_dir), "periodic-counts", delay_ms, False)
    return fired.select("sensor_id", F.col("at_ms").alias("fire_ms"), "cnt")


def failed_login_triples_streamed(spark: SparkSession, base_dir: str, limit_ms: int = 5000) -> DataFrame:
    """Whole job: login events streamed (restarted midway, partial matches
    kept), three consecutive failures within 5 s appended as alerts."""
    from tidemark.sources.tables import login_events
    from tidemark.streaming.carried import BatchTables
    from tidemark.streaming.chains import failed_login_writer

    tuned(spark)
    tables = BatchTables(spark, scratch_dir(spark, "failed-logins"))
    write = failed_login_writer(tables, limit_ms)
    replay(login_events(spark, base_dir), "event_ms",
        lambda s: s.writeStream.foreachBatch(write).option("checkpointLocation", f"{tables.folder}/checkpoint"))
    return tables.all("matches", "user_id string, first_event_id long, second_event_id long, third_event_id long, "
                      "first_ip string, second_ip string, third_ip string, first_ms long, last_ms long")


def route_writer(route_col: str, folders: dict[str, str]):
    """``foreachBatch`` function writing each route's rows to its own folder,
    once per batch id (a replayed batch rewrites its own sub-folder)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for route, folder in folders.items():
                batch.where(F.col(route_col) == route).drop(route_col).write.mode("overwrite").parquet(
                    f"{folder}/batch={int(batch_id)}"
                )
        finally:
            batch.unpersist()

    return write


def order_outcomes_streamed(spark: SparkSession, base_dir: str, limit_ms: int = 10000) -> DataFrame:
    """Whole job: order events streamed; paid orders go to the main folder and
    timed-out creates to a separate timeout folder, each timeout emitted once
    event time passes create + 10 s."""
    from tidemark.sources.tables import order_events
    from tidemark.streaming.processors import PaymentTimeout

    tuned(spark)
    work = scratch_dir(spark, "order-outcomes")
    folders = {"paid": f"{work}/paid", "timeout": f"{work}/timeout"}

    def job(stream: DataFrame) -> DataStreamWriter:
        outcomes = _processor_job(
            stream, "order_id", PaymentTimeout(limit_ms), PaymentTimeout.OUTPUT, "order_ms",
            ["order_id", "order_ms", "event_id", "order_type"],
        )
        return outcomes.writeStream.foreachBatch(route_writer("status", folders)).option(
            "checkpointLocation", f"{work}/checkpoint"
        )

    replay(order_events(spark, base_dir), "order_ms", job,
                     eoi_times=("order_ms",), eoi_gap_ms=86_400_000)
    cols = "order_id string, create_event_id long, create_ms long, event_ms long"
    paid = spark.read.schema(cols).parquet(f"{folders['paid']}/batch=*").withColumn("status", F.lit("paid"))
    timeout = spark.read.schema(cols).parquet(f"{folders['timeout']}/batch=*").withColumn("status", F.lit("timeout"))
    return paid.unionByName(timeout).select("order_id", "create_event_id", "status", "create_ms", "event_ms")


# ------------------------------------------------ per-row and window state

def running_max_streamed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings streamed in arrival order; one output row per input row with the
    sensor's highest temperature so far, the maximum kept in state."""
    from tidemark.streaming.processors import RunningMaxPerRow

    ddl = "reading_id long, sensor_id string, ts_ms long, max_temperature double"

    def build(stream: DataFrame) -> DataFrame:
        proc = RunningMaxPerRow("temperature", "arrival_ms", "reading_id",
                                ["reading_id", "sensor_id", "ts_ms"], ddl)
        return _processor_job(stream, "sensor_id", proc, T.StructType.fromDDL(ddl), None,
                              ["reading_id", "sensor_id", "ts_ms", "temperature", "arrival_ms"])

    return _append_processor_output(
        spark, base_dir, sensor_readings(spark, base_dir), "arrival_ms",
        "running-max", build, T.StructType.fromDDL(ddl), eoi_gap_ms=0,
    )


def _window_counter(stream: DataFrame, key: str, time_col: str, id_col: str, delay_ms: int,
                    size_ms: int, lateness_ms: int = 0, emit_late: bool = True) -> DataFrame:
    from tidemark.streaming.processors import WindowLateCounter
    from tidemark.streaming.stateful import keyed_process

    keep = [key, time_col, id_col] + ([EOI_COL] if EOI_COL in stream.columns else [])
    return keyed_process(
        stream.select(*keep), key, WindowLateCounter(time_col, id_col, size_ms, lateness_ms, emit_late),
        T.StructType.fromDDL(WindowLateCounter.OUTPUT_DDL), time_col=time_col,
        delay=f"{int(delay_ms)} milliseconds", pass_late_rows=True,
    )


def window_counts_and_late_streamed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole stream over the readings: counts per sensor per 10 s event-time
    window under a 5 s watermark to a counts folder, late readings to a
    separate late folder; restarted midway. The watermark advances per
    micro-batch."""
    tuned(spark)
    work = scratch_dir(spark, "window-late")
    folders = {"count": f"{work}/counts", "late": f"{work}/late"}

    def job(stream: DataFrame) -> DataStreamWriter:
        out = _window_counter(stream, "sensor_id", "ts_ms", "reading_id", 5000, 10000)
        return out.writeStream.foreachBatch(route_writer("kind", folders)).option(
            "checkpointLocation", f"{work}/checkpoint")

    replay(sensor_readings(spark, base_dir), "arrival_ms", job,
                     eoi_times=("ts_ms",), eoi_gap_ms=86_400_000)
    cols = "key string, window_start_ms long, cnt long, row_id long"
    counts = spark.read.schema(cols).parquet(f"{folders['count']}/batch=*").withColumn("kind", F.lit("count"))
    late = spark.read.schema(cols).parquet(f"{folders['late']}/batch=*").withColumn("kind", F.lit("late"))
    return counts.unionByName(late).select(
        "kind", F.col("key").alias("sensor_id"), "window_start_ms", "cnt", F.col("row_id").alias("reading_id"))


def _keyed_line_events(stream: DataFrame) -> DataFrame:
    """Parsed port-8888 events of a keyed-lines stream; an end-of-input marker
    is kept, timed at the end of time, so it closes every window."""
    from tidemark.sources.lines import parse_keyed_line

    key, ts_ms, ok = parse_keyed_line(F.col("line"))
    marker = F.col(EOI_COL) if EOI_COL in stream.columns else F.lit(False)
    d = stream.withColumn("key", key).withColumn("ts_ms", F.when(marker, F.lit(END_OF_TIME_MS)).otherwise(ts_ms))
    return d.where(((F.col("port") == 8888) & ok) | marker)


def closed_window_counts_streamed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole job: socket lines streamed, parsed, 10 s event-time window counts
    under a 5 s watermark appended once per window as it closes; late lines
    dropped; restarted midway."""
    from tidemark.sources.tables import keyed_lines

    def build(stream: DataFrame) -> DataFrame:
        out = _window_counter(_keyed_line_events(stream), "key", "ts_ms", "line_id", 5000, 10000, emit_late=False)
        return out.select("key", "window_start_ms", (F.col("window_start_ms") + 10000).alias("window_end_ms"), "cnt")

    schema = T.StructType.fromDDL("key string, window_start_ms long, window_end_ms long, cnt long")
    return _append_processor_output(spark, base_dir, keyed_lines(spark, base_dir), "arrival_ms",
                                    "closed-windows", build, schema, eoi_gap_ms=86_400_000)


def lateness_emissions_upserted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole job: 5 s window counts under a 5 s watermark with 5 s allowed
    lateness; every on-time result and late correction is merged into a table
    keyed by (key, window_start_ms); restarted midway."""
    from tidemark.sources.tables import keyed_lines

    tuned(spark)
    work = scratch_dir(spark, "lateness-upsert")
    table = UpsertTable(f"{work}/table", ["key", "window_start_ms"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = batch.where(F.col("kind") != "late").groupBy("key", "window_start_ms").agg(F.max("cnt").alias("cnt"))
        table.merge_batch(latest, batch_id)

    def job(stream: DataFrame) -> DataStreamWriter:
        out = _window_counter(_keyed_line_events(stream), "key", "ts_ms", "line_id", 5000, 5000, lateness_ms=5000)
        return out.writeStream.foreachBatch(merge).option("checkpointLocation", f"{work}/checkpoint")

    replay(keyed_lines(spark, base_dir), "arrival_ms", job,
                     eoi_times=("arrival_ms",), eoi_gap_ms=86_400_000)
    return table.current(spark).select("key", "window_start_ms", F.col("cnt").cast("long"))


def word_counts_streamed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole job: text lines streamed, split at single whitespace characters,
    counted per 1 ms processing-time window; each closed window's counts are
    appended to a folder. The end-of-input marker becomes one null word in a
    window past all others, which never closes and so is never written."""
    from tidemark.functions.strings import ASCII_WHITESPACE, jvm_split
    from tidemark.sources.tables import text_lines

    def build(stream: DataFrame) -> DataFrame:
        t = stream.withColumn("_t", watermark_time("arrival_ms")).withWatermark("_t", "0 seconds")
        tokens = jvm_split("line", ASCII_WHITESPACE)
        if EOI_COL in stream.columns:
            tokens = F.when(F.col(EOI_COL), F.array(F.lit(None).cast("string"))).otherwise(tokens)
        words = t.select("_t", F.explode(tokens).alias("word"))
        counts = words.groupBy("word", F.window("_t", "1 millisecond").alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
        return counts.select("word", F.unix_millis(F.col("w.start")).alias("window_start_ms"), "cnt")

    schema = T.StructType.fromDDL("word string, window_start_ms long, cnt long")
    return _append_processor_output(spark, base_dir, text_lines(spark, base_dir), "arrival_ms",
                                    "word-counts", build, schema, eoi_gap_ms=10_000)


def mean_per_sensor_upserted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per sensor kept current from the readings stream: the
    mergeable mean (sum and count in state) is re-emitted for every sensor
    that changed in a micro-batch and merged into a keyed table."""
    tuned(spark)
    work = scratch_dir(spark, "mean-per-sensor")
    table = UpsertTable(f"{work}/table", ["id"])

    def job(stream: DataFrame) -> DataStreamWriter:
        means = without_marker(stream).groupBy(F.col("sensor_id").alias("id")).agg(
            F.avg("temperature").alias("avg_temp"))
        return means.writeStream.outputMode("update").foreachBatch(table.merge_batch).option(
            "checkpointLocation", f"{work}/checkpoint")

    replay(sensor_readings(spark, base_dir), "arrival_ms", job)
    return table.current(spark).select("id", "avg_temp")


# ---------------------------------------------------------- batch writers

def write_routes(df: DataFrame, route_col: str, base_path: str) -> None:
    """Append each route's rows to its own folder ``<base_path>/<route_col>=<route>``
    in one pass over the input."""
    df.write.mode("append").partitionBy(route_col).parquet(base_path)


def write_layout(df: DataFrame, base_path: str) -> None:
    """Write a laid-out frame with one folder per ``partition_id``."""
    df.write.mode("append").partitionBy("partition_id").parquet(base_path)


# ------------------------------------------------------ stream-stream joins

def stream_window_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
    size_ms: int, delay_ms: int,
) -> DataFrame:
    """Stream-to-stream inner join of rows with equal key in the same tumbling
    window. Both sides carry a watermark of ``delay_ms`` so Spark can drop a
    window's join state once both watermarks pass its end."""
    lw = left.withColumn("_lt", watermark_time(left_time)).withWatermark("_lt", f"{int(delay_ms)} milliseconds")
    rw = right.withColumn("_rt", watermark_time(right_time)).withWatermark("_rt", f"{int(delay_ms)} milliseconds")
    lw = lw.withColumn("_lw", F.window("_lt", f"{int(size_ms)} milliseconds"))
    rw = rw.withColumn("_rw", F.window("_rt", f"{int(size_ms)} milliseconds")).withColumnRenamed(key, "_rk")
    joined = lw.join(rw, (F.col(key) == F.col("_rk")) & (F.col("_lw") == F.col("_rw")))
    return joined.withColumn("window_start_ms", F.unix_millis(F.col("_lw.start"))).drop(
        "_lt", "_rt", "_lw", "_rw", "_rk")


def stream_interval_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
    lower_ms: int, upper_ms: int, delay_ms: int,
) -> DataFrame:
    """Stream-to-stream inner join with ``l + lower <= r <= l + upper``; the
    time bounds plus both watermarks let Spark evict join state."""
    lw = left.withColumn("_lt", watermark_time(left_time)).withWatermark("_lt", f"{int(delay_ms)} milliseconds")
    rw = right.withColumn("_rt", watermark_time(right_time)).withWatermark("_rt", f"{int(delay_ms)} milliseconds")
    rw = rw.withColumnRenamed(key, "_rk")
    cond = (
        (F.col(key) == F.col("_rk"))
        & (F.col("_rt") >= F.col("_lt") + F.expr(f"INTERVAL {int(lower_ms)} MILLISECONDS"))
        & (F.col("_rt") <= F.col("_lt") + F.expr(f"INTERVAL {int(upper_ms)} MILLISECONDS"))
    )
    return lw.join(rw, cond).drop("_lt", "_rt", "_rk")


def _clicks_and_lookups(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    stream = without_marker(stream)
    clicks = stream.where(F.col("action") == "click").select(
        "user_key", F.col("action_id").alias("click_id"), F.col("amount").alias("click_amount"),
        F.col("action_ms").alias("click_ms"))
    lookups = stream.where(F.col("action") == "lookup").select(
        "user_key", F.col("action_id").alias("lookup_id"), F.col("amount").alias("lookup_amount"),
        F.col("action_ms").alias("lookup_ms"))
    return clicks, lookups


def same_window_pairs_streamed(spark: SparkSession, base_dir: str, delay_ms: int = 600_000) -> DataFrame:
    """Clicks and lookups joined as two streams by user key and 4 s window."""
    tuned(spark)
    work = scratch_dir(spark, "window-join")

    def job(stream: DataFrame) -> DataStreamWriter:
        clicks, lookups = _clicks_and_lookups(stream)
        pairs = stream_window_join(clicks, lookups, "user_key", "click_ms", "lookup_ms", 4000, delay_ms).select(
            "user_key", "window_start_ms", "click_id", "lookup_id", "click_amount", "lookup_amount")
        return append_to_folder(pairs, f"{work}/out", f"{work}/checkpoint")

    replay(page_actions(spark, base_dir), "action_ms", job)
    return spark.read.schema(
        "user_key string, window_start_ms long, click_id long, lookup_id long, click_amount int, lookup_amount int"
    ).parquet(f"{work}/out")


def interval_pairs_streamed(spark: SparkSession, base_dir: str, delay_ms: int = 600_000) -> DataFrame:
    """Each click joined as a stream with lookups of its user key within ±1 s."""
    tuned(spark)
    work = scratch_dir(spark, "interval-join")

    def job(stream: DataFrame) -> DataStreamWriter:
        clicks, lookups = _clicks_and_lookups(stream)
        pairs = stream_interval_join(
            clicks, lookups, "user_key", "click_ms", "lookup_ms", -1000, 1000, delay_ms
        ).select("user_key", "click_id", "lookup_id", "click_ms", "lookup_ms")
        return append_to_folder(pairs, f"{work}/out", f"{work}/checkpoint")

    replay(page_actions(spark, base_dir), "action_ms", job)
    return spark.read.schema(
        "user_key string, click_id long, lookup_id long, click_ms long, lookup_ms long").parquet(f"{work}/out")


# ---------------------------------------------- more keyed state on streams

def count_changelog_streamed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings streamed; each reading retracts its sensor's previous count and
    adds the new one (``CountChangelog``), appended to a folder."""
    from tidemark.streaming.processors import CountChangelog

    def build(stream: DataFrame) -> DataFrame:
        return _processor_job(stream, "sensor_id", CountChangelog("arrival_ms", "reading_id"), CountChangelog.OUTPUT,
                              None, ["sensor_id", "arrival_ms", "reading_id"])

    return _append_processor_output(spark, base_dir, sensor_readings(spark, base_dir),
                                    "arrival_ms", "count-changelog", build, CountChangelog.OUTPUT)


def event_timers_streamed(spark: SparkSession, base_dir: str, delay_ms: int = 10000) -> DataFrame:
    """Parsed socket lines streamed; each sets an event-time timer at its time
    plus ``delay_ms``, late lines included; firings are appended and read back
    once per key and instant (a timer re-registered after firing fires again)."""
    from tidemark.sources.tables import keyed_lines
    from tidemark.streaming.processors import TimerPerRow
    from tidemark.streaming.stateful import keyed_process

    def build(stream: DataFrame) -> DataFrame:
        ev = _keyed_line_events(stream)
        keep = ["key", "ts_ms"] + ([EOI_COL] if EOI_COL in ev.columns else [])
        return keyed_process(ev.select(*keep), "key", TimerPerRow("ts_ms", delay_ms), TimerPerRow.OUTPUT,
                             time_col="ts_ms", pass_late_rows=True)

    fired = _append_processor_output(spark, base_dir, keyed_lines(spark, base_dir), "arrival_ms",
                                     "event-timers", build, TimerPerRow.OUTPUT)
    return fired.distinct()


def late_line_routes_streamed(spark: SparkSession, base_dir: str, buckets: int = 16) -> DataFrame:
    """Parsed socket lines streamed; a line behind the watermark it meets (an
    ascending watermark, advanced per micro-batch) is routed ``late``."""
    from tidemark.sources.tables import keyed_lines
    from tidemark.streaming.processors import LateRowRouter
    from tidemark.streaming.stateful import keyed_process

    def build(stream: DataFrame) -> DataFrame:
        ev = _keyed_line_events(stream).withColumn("bucket", F.pmod(F.hash("line_id"), F.lit(buckets)))
        keep = ["bucket", "line_id", "key", "ts_ms"] + ([EOI_COL] if EOI_COL in ev.columns else [])
        return keyed_process(ev.select(*keep), "bucket", LateRowRouter(), LateRowRouter.OUTPUT,
                             time_col="ts_ms", delay="1 millisecond", pass_late_rows=True)

    return _append_processor_output(spark, base_dir, keyed_lines(spark, base_dir), "arrival_ms",
                                    "late-routes", build, LateRowRouter.OUTPUT)


def gate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines and controls as one time-ordered event table for the gate:
    ``key, t, rank`` (1 control, 2 data), ``line_id``, ``payload``."""
    from tidemark.functions.strings import jvm_split
    from tidemark.sources.tables import gate_controls, keyed_lines

    lines = keyed_lines(spark, base_dir).where(F.col("port") == 8888).withColumn("_f", jvm_split("line", " "))
    data = lines.where(F.size("_f") >= 2).select(
        F.col("_f")[0].alias("key"), F.col("arrival_ms").alias("t"), F.lit(2).alias("rank"),
        "line_id", F.col("_f")[1].alias("payload"))
    controls = gate_controls(spark, base_dir).select(
        F.concat("value", F.lit("1")).alias("key"), F.col("control_ms").alias("t"), F.lit(1).alias("rank"),
        F.lit(None).cast("long").alias("line_id"), F.lit(None).cast("string").alias("payload"))
    return data.unionByName(controls)


def gated_lines_streamed(spark: SparkSession, base_dir: str, open_ms: int = 100_000) -> DataFrame:
    """Data lines and gate controls streamed together; ``ControlGate`` passes
    data while a control keeps its key open."""
    from tidemark.streaming.processors import ControlGate

    events = gate_events(spark, base_dir)

    def build(stream: DataFrame) -> DataFrame:
        return _processor_job(stream, "key", ControlGate(open_ms), ControlGate.OUTPUT, "t",
                              ["key", "t", "rank", "line_id", "payload"])

    return _append_processor_output(spark, base_dir, events, "t", "gate", build, ControlGate.OUTPUT)


def top_two_streamed(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Readings streamed; each sensor's two highest temperatures kept in state
    and merged into a table keyed by (sensor, rank) after every micro-batch."""
    from tidemark.streaming.processors import TopK
    from tidemark.streaming.stateful import keyed_process

    tuned(spark)
    work = scratch_dir(spark, "top-two")
    table = UpsertTable(f"{work}/table", ["sensor_id", "rank"])
    out_schema = T.StructType([T.StructField("sensor_id", T.StringType()),
                               T.StructField("temperature", T.DoubleType()), T.StructField("rank", T.IntegerType())])

    def job(stream: DataFrame) -> DataStreamWriter:
        ranked = keyed_process(without_marker(stream).select("sensor_id", "temperature"), "sensor_id",
                               TopK("temperature", k, "sensor_id", "temperature"), out_schema,
                               output_mode="Update")
        return ranked.writeStream.outputMode("update").foreachBatch(table.merge_batch).option(
            "checkpointLocation", f"{work}/checkpoint")

    replay(sensor_readings(spark, base_dir), "arrival_ms", job)
    return table.current(spark).select("sensor_id", "temperature", F.col("rank").cast("int"))


def over_frame_counts_streamed(spark: SparkSession, base_dir: str, rows: int | None = 2) -> DataFrame:
    """Readings streamed in event-time slices; per sensor, OVER-frame counts in
    event-time order (``rows`` preceding rows, or a cumulative range count
    with ``rows=None``), rows released once the watermark passes them. Rows
    at or behind the watermark (such as device clock resets to time 0 in the
    first micro-batch) are passed to the processor rather than dropped."""
    from tidemark.streaming.processors import OverFrameCount

    def build(stream: DataFrame) -> DataFrame:
        return _processor_job(stream, "sensor_id", OverFrameCount(rows), OverFrameCount.OUTPUT, "ts_ms",
                              ["sensor_id", "ts_ms", "reading_id"], pass_late_rows=True)

    return _append_processor_output(spark, base_dir, sensor_readings(spark, base_dir), "ts_ms",
                                    "over-frames", build, OverFrameCount.OUTPUT)


def union_watermarks_streamed(spark: SparkSession, base_dir: str, buckets: int = 16) -> DataFrame:
    """Two socket ports streamed as separate inputs, each with its own
    ascending watermark, then unioned; each line reports the query watermark
    it meets, which Spark keeps at the smaller of the two inputs'."""
    from tidemark.sources.tables import KEYED_LINES, keyed_lines
    from tidemark.streaming.processors import WatermarkReporter

    tuned(spark)
    work = scratch_dir(spark, "union-watermark")
    landing, out = f"{work}/landing", f"{work}/out"
    schema = _landed_schema(KEYED_LINES)

    def port_stream(port: int) -> DataFrame:
        from tidemark.sources.lines import parse_keyed_line

        s = landed_stream(spark, f"{landing}/port={port}", schema)
        key, ts_ms, ok = parse_keyed_line(F.col("line"))
        marker = F.col(EOI_COL)
        ev = s.withColumn("key", key).withColumn("ts_ms", F.when(marker, F.lit(END_OF_TIME_MS)).otherwise(ts_ms))
        ev = ev.where(ok | marker).withColumn("port", F.lit(port))
        ev = ev.withColumn("_wt", watermark_time("ts_ms")).withWatermark("_wt", "1 millisecond").drop("_wt")
        return ev.select("line_id", "port", "key", "ts_ms", EOI_COL)

    table = keyed_lines(spark, base_dir)
    parts = {port: table.where(F.col("port") == port) for port in (8888, 8889)}
    cuts = {port: slice_ranges(part, "arrival_ms", 2) for port, part in parts.items()}
    for i in range(max(map(len, cuts.values())) + 1):
        for port, part in parts.items():
            if i < len(cuts[port]):
                land_rows(part.where(cuts[port][i]), f"{landing}/port={port}")
            elif i == len(cuts[port]):
                land_end_marker(part, f"{landing}/port={port}", ("arrival_ms",))
        both = port_stream(8888).unionByName(port_stream(8889))
        both = both.withColumn("bucket", F.pmod(F.hash("line_id"), F.lit(buckets)))
        both = both.withColumnRenamed(EOI_COL, "end_of_input")
        reported = both.groupBy("bucket").transformWithStateInPandas(
            WatermarkReporter(), WatermarkReporter.OUTPUT, "Append", "EventTime")
        run_to_end(append_to_folder(reported, out, f"{work}/checkpoint"))
    return spark.read.schema(WatermarkReporter.OUTPUT).parquet(out)
