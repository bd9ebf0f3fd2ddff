"""Window jobs on streams that judge every row by the watermark it meets on arrival.

Spark moves a stream's watermark once per micro-batch, so which rows are late
depends on where micro-batches are cut. The jobs here don't: within a micro-batch
each row meets the newest event time of all rows that arrived before it, and the
newest event time of earlier micro-batches is carried over, as are the counts of
windows that are still open. Results are the same however the input is cut, as
long as rows of one arrival time come together.

``BatchTables`` holds what is carried and what comes out. Each micro-batch writes
under its own number and reads what the one before it left, so one that runs again
after a stop writes the same again, and nothing is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.operators.scan import with_watermark_column
from tidemark.operators.windows import tumbling_start
from tidemark.session import scratch_dir, tuned
from tidemark.sources.lines import keyed_events
from tidemark.sources.streams import EOI_COL, UpsertTable
from tidemark.sources.tables import keyed_lines, sensor_readings
from tidemark.streaming.jobs import replay

END_OF_INPUT_MS = 2**62


class BatchTables:
    """Tables that a stream job writes once per micro-batch, below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def write(self, name: str, batch_id: int, rows: DataFrame, *by: str) -> None:
        """What a micro-batch adds to a table, in folders ``by`` some columns; run again, it replaces what it wrote."""
        rows.write.mode("overwrite").partitionBy(*by).parquet(f"{self.folder}/{name}/batch={batch_id}")

    def last(self, name: str, batch_id: int, schema: str) -> DataFrame:
        """What the micro-batch before ``batch_id`` wrote."""
        if not batch_id:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}/batch={batch_id - 1}")

    def all(self, name: str, schema: str) -> DataFrame:
        """What all micro-batches wrote."""
        reader = self.spark.read.schema(schema).option("basePath", f"{self.folder}/{name}")
        return reader.parquet(f"{self.folder}/{name}/batch=*").drop("batch")

    def newest(self, batch_id: int, rows: DataFrame, time_col: str, ended: bool) -> tuple[int | None, int | None]:
        """The newest event time before and after a micro-batch; the end of the input is newer than any."""
        before = self.last("newest", batch_id, "newest long").agg(F.max("newest")).first()[0]
        own = END_OF_INPUT_MS if ended else rows.agg(F.max(time_col)).first()[0]
        after = max((t for t in (before, own) if t is not None), default=None)
        self.write("newest", batch_id, self.spark.createDataFrame([(after,)], "newest long"))
        return before, after


def split_end(batch: DataFrame) -> tuple[DataFrame, bool]:
    """The rows of a micro-batch without the mark of the input's end, and whether that was there."""
    return batch.where(~F.col(EOI_COL)).drop(EOI_COL), not batch.where(EOI_COL).isEmpty()


def window_counts(
    tables: BatchTables, read: Callable[[DataFrame], DataFrame], delay_ms: int, size_ms: int, lateness_ms: int = 0,
    emit: Callable[[DataFrame, int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer of counts per key and window.

    ``read`` turns a micro-batch into rows with ``key``, ``ts_ms``, ``arrival_ms`` and ``id``. A window's
    count is emitted when the watermark reaches its last millisecond, and again for each micro-batch with
    rows that came up to ``lateness_ms`` after that. Later rows go to the table ``late`` instead.
    """
    emit = emit or (lambda rows, batch_id: tables.write("counts", batch_id, rows))
    schema = "key string, window_start_ms long, cnt long, fresh boolean"

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived, ended = split_end(batch)
        rows = read(arrived).select("key", "ts_ms", "arrival_ms", "id").persist()
        try:
            before, after = tables.newest(batch_id, rows, "ts_ms", ended)
            last_ms = F.col("window_start_ms") + size_ms - 1
            met = F.greatest(F.col("watermark_ms"), F.lit(None if before is None else before - delay_ms).cast("long"))
            judged = with_watermark_column(rows, "ts_ms", "arrival_ms", delay_ms).withColumn("window_start_ms", tumbling_start("ts_ms", size_ms))
            judged = judged.withColumn("late", F.coalesce(met >= last_ms + lateness_ms, F.lit(False)))
            tables.write("late", batch_id, judged.where("late").select("key", "window_start_ms", "id"))
            counted = judged.where("NOT late").groupBy("key", "window_start_ms").agg(F.count("*").alias("cnt")).withColumn("fresh", F.lit(True))
            open_ = tables.last("open", batch_id, schema).unionByName(counted).groupBy("key", "window_start_ms")
            open_ = open_.agg(F.sum("cnt").alias("cnt"), F.max("fresh").alias("fresh"))
            reached = F.lit(None if after is None else after - delay_ms).cast("long")
            closed = F.coalesce(last_ms <= reached, F.lit(False))
            tables.write("open", batch_id, open_.where(F.coalesce(last_ms + lateness_ms > reached, F.lit(True))).withColumn("fresh", F.col("fresh") & ~closed))
            emit(open_.where(closed & F.col("fresh")).drop("fresh"), batch_id)
        finally:
            rows.unpersist()

    return write


def early_counts(
    tables: BatchTables, read: Callable[[DataFrame], DataFrame], size_ms: int, tick_ms: int = 1000
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer of counts of windows that are still open.

    After each micro-batch, every window with rows gives its count so far as ``early`` if the watermark (the
    newest event time less 1 ms) has entered another tick since its last one, and as ``final`` once the
    watermark reaches its last millisecond. Rows of a window that was final are dropped. ``read`` gives rows
    with ``key`` and ``ts_ms``.
    """
    schema = "key string, window_start_ms long, cnt long, tick long"
    name = ["key", "window_start_ms"]

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived, ended = split_end(batch)
        rows = read(arrived).select("key", "ts_ms").persist()
        try:
            before, after = tables.newest(batch_id, rows, "ts_ms", ended)
            last_ms = F.col("window_start_ms") + size_ms - 1
            counted = rows.groupBy("key", tumbling_start("ts_ms", size_ms).alias("window_start_ms")).agg(F.count("*").alias("cnt"))
            if before is not None:
                # Only windows behind the watermark can have been final; those lie in a narrow range of the stored ones.
                behind = counted.where(last_ms <= before - 1)
                low, high = behind.agg(F.min("window_start_ms"), F.max("window_start_ms")).first()
                if low is not None:
                    final = tables.all("final", "key string, window_start_ms long").where(F.col("window_start_ms").between(low, high))
                    # What this micro-batch itself wrote before a stop doesn't count.
                    final = final.where(~F.input_file_name().contains(f"/batch={batch_id}/"))
                    counted = counted.join(final, name, "left_anti")
            open_ = tables.last("open", batch_id, schema).unionByName(counted.withColumn("tick", F.lit(None).cast("long")))
            open_ = open_.groupBy(*name).agg(F.sum("cnt").alias("cnt"), F.max("tick").alias("tick"))
            reached = F.lit(None if after is None else after - 1).cast("long")
            now = F.floor(reached / tick_ms)
            final, early = F.coalesce(last_ms <= reached, F.lit(False)), ~F.col("tick").eqNullSafe(now)
            kind = F.when(final, F.lit("final")).when(early, F.lit("early"))
            open_ = open_.withColumn("kind", kind).withColumn("tick", F.when(~final, now)).persist()
            try:
                tables.write("open", batch_id, open_.where("kind IS NULL OR kind = 'early'").drop("kind"))
                tables.write("final", batch_id, open_.where("kind = 'final'").select(*name))
                tables.write("fired", batch_id, open_.where("kind IS NOT NULL").select(*name, "kind", "tick", "cnt"))
            finally:
                open_.unpersist()
        finally:
            rows.unpersist()

    return write


def main_port_events(lines: DataFrame) -> DataFrame:
    """Events of the main socket from raw lines."""
    return keyed_events(lines.where("port = 8888")).withColumn("id", F.col("line_id"))


def _run(table: DataFrame, write: Callable[[DataFrame, int], None], folder: str, slices: int) -> None:
    """Replay a table in order of arrival, with a restart after each slice."""

    def job(stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")

    replay(table, "arrival_ms", job, slices, eoi_times=("arrival_ms",))


def closed_windows(spark: SparkSession, base_dir: str, slices: int = 2) -> DataFrame:
    """Whole job: socket lines streamed and counted per key and 10 s window; each count is appended once, when its
    window closes under a 5 s watermark. Lines of closed windows are dropped."""
    tuned(spark)
    tables = BatchTables(spark, scratch_dir(spark, "closed-windows"))
    _run(keyed_lines(spark, base_dir), window_counts(tables, main_port_events, 5000, 10_000), tables.folder, slices)
    counts = tables.all("counts", "key string, window_start_ms long, cnt long")
    return counts.select("key", "window_start_ms", (F.col("window_start_ms") + 10_000).alias("window_end_ms"), "cnt")


def counts_and_late_readings(spark: SparkSession, base_dir: str, slices: int = 2) -> DataFrame:
    """Whole job: readings streamed into 10 s window counts per sensor under a 5 s watermark; readings whose window had
    closed go to an output of their own. Returns both outputs."""
    tuned(spark)
    tables = BatchTables(spark, scratch_dir(spark, "sensor-windows"))

    def read(readings: DataFrame) -> DataFrame:
        return readings.select(F.col("sensor_id").alias("key"), "ts_ms", "arrival_ms", F.col("reading_id").alias("id"))

    readings = sensor_readings(spark, base_dir).select("reading_id", "sensor_id", "ts_ms", "arrival_ms")
    _run(readings, window_counts(tables, read, 5000, 10_000), tables.folder, slices)

    def output(name: str, kind: str, count: Column, reading: Column) -> DataFrame:
        rows = tables.all(name, "key string, window_start_ms long, cnt long, id long")
        return rows.select(F.lit(kind).alias("kind"), F.col("key").alias("sensor_id"), "window_start_ms", count.alias("cnt"), reading.alias("reading_id"))

    none = F.lit(None).cast("long")
    return output("counts", "count", F.col("cnt"), none).unionByName(output("late", "late", none, F.col("id")))


def corrected_window_table(spark: SparkSession, base_dir: str, slices: int = 2) -> DataFrame:
    """Whole job: 5 s window counts merged into a table keyed by key and window, first when the window closes under a
    5 s watermark, then again for lines that come up to 5 s late. Returns the table."""
    tuned(spark)
    tables = BatchTables(spark, scratch_dir(spark, "corrected-windows"))
    table = UpsertTable(f"{tables.folder}/table", ["key", "window_start_ms"])
    _run(keyed_lines(spark, base_dir), window_counts(tables, main_port_events, 5000, 5000, 5000, emit=table.merge_batch), tables.folder, slices)
    return table.current(spark).select("key", "window_start_ms", "cnt")


def early_fired_windows(spark: SparkSession, lines: DataFrame, slices: int = 2) -> DataFrame:
    """Counts of 10 s windows from streamed socket lines, early each second of event time and finally at close."""
    tuned(spark)
    tables = BatchTables(spark, scratch_dir(spark, "early-windows"))
    _run(lines, early_counts(tables, main_port_events, 10_000), tables.folder, slices)
    return tables.all("fired", "key string, window_start_ms long, kind string, tick long, cnt long")
