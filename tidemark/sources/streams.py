"""Stream sources and sinks: file streams over stored tables, message logs,
append-only folders and keyed upsert tables.

* ``table_stream`` reads a stored table as a file stream with its declared
  schema, in bounded micro-batches.
* ``stage_slices`` lays a stored table out in slices of arrival time, in one
  job, so a stream job can replay it slice by slice (backfill); ``release_slice``
  hands it the next one, and ``land_end_marker`` then advances the watermark past
  every window, as the end of a finite input does.
* ``message_log_stream`` / ``write_message_log`` use Spark's Kafka source and
  sink (the connector jar must be on the classpath).
* ``UpsertTable`` keeps a table keyed by some columns current from a stream of
  changed rows: each micro-batch is written once under its batch id (a replay
  of the same batch overwrites the same folder, so nothing doubles), and from
  time to time all versions are merged into a snapshot. Readers take the latest
  version of each key from the last whole snapshot and the batches after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.sources.tables import SCHEMAS, table_path

EOI_COL = "_end_of_input"
# The same flag as handed to stateful processors, whose input column names
# must not start with an underscore.
MARKER_COL = "end_of_input"
# Latest event time a watermark column can hold (milliseconds, year ~287,000),
# used to time end-of-input markers and to clamp absurd event times.
END_OF_TIME_MS = 9_000_000_000_000_000
# Most files of a stored table in a micro-batch, and about the most rows of a replayed one for each core.
FILES_PER_BATCH = 64
ROWS_PER_CORE = 2_500_000
# About the most rows that one task sorts or compares where a step holds them in memory.
ROWS_PER_TASK = 1_000_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """As many tasks as the session's shuffles have, and more for a table of very many rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def watermark_time(ms_col: str) -> Column:
    """Timestamp of an epoch-millisecond column for ``withWatermark``, clamped
    to the representable range."""
    return F.timestamp_millis(F.least(F.col(ms_col), F.lit(END_OF_TIME_MS)))


def table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream of a stored table ``<base_dir>/<name>.parquet`` under its schema.

    A table stored as a folder of files is streamed from that folder. A file
    source can't name a single file, so a table stored as one file is picked
    from its parent folder by a glob filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(base_dir, name)
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(stored).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path.rsplit("/", 1)[0])


def landed_stream(spark: SparkSession, landing_dir: str, schema) -> DataFrame:
    """Stream of the files under ``landing_dir``; all that are new form one micro-batch."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing_dir)


def slice_cuts(df: DataFrame, order_col: str, least: int, rows_per_slice: int | None = None, rows: int | None = None) -> list[int]:
    """Values of ``order_col`` that cut ``df`` into slices of about equal size, however its rows bunch.

    There are at least ``least`` slices (if there are as many values), and more for
    a table of more than ``rows_per_slice`` rows each. By default a slice grows with
    the cluster, so the number of slices doesn't. ``rows`` is the size of ``df``, if known.
    """
    rows_per_slice = rows_per_slice or ROWS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    slices = max(least, -(-(df.count() if rows is None else rows) // rows_per_slice))
    shares = [i / slices for i in range(1, slices)]
    # A cut is off by a hundredth of a slice at most.
    found = df.agg(F.percentile_approx(order_col, shares, 100 * slices), F.min(order_col)).first() if shares else (None, None)
    # The first slice ends after the lowest value at the earliest.
    return sorted({int(cut) for cut in found[0] or [] if cut > found[1]})


def slice_number(col: Column, cuts: Sequence[int], first: int = 0) -> Column:
    """Number of the slice a value belongs to, by halving; 0 for null."""
    if not cuts:
        return F.lit(first)
    half = len(cuts) // 2
    later = slice_number(col, cuts[half + 1 :], first + half + 1)
    return F.when(col >= cuts[half], later).otherwise(slice_number(col, cuts[:half], first))


def slice_ranges(df: DataFrame, order_col: str, least: int) -> list[Column]:
    """A condition for each slice of ``slice_cuts``, over plain columns, so a scan can skip other slices."""
    col, cuts = F.col(order_col), slice_cuts(df, order_col, least)
    if not cuts:
        return [F.lit(True)]
    inner = [(col >= low) & (col < high) for low, high in zip(cuts, cuts[1:])]
    return [(col < cuts[0]) | col.isNull(), *inner, col >= cuts[-1]]


def stage_slices(df: DataFrame, order_col: str, least: int, staging_dir: str) -> int:
    """Write all slices of ``df`` below ``staging_dir`` in one job, and return their number."""
    rows = df.count()
    cuts = slice_cuts(df, order_col, least, rows=rows)
    # Ranges of the order column hold few slices each, so there are few files, and a large slice has many writers.
    ordered = df.withColumn(EOI_COL, F.lit(False)).repartitionByRange(tasks_for(df.sparkSession, rows), order_col)
    ordered.withColumn("_slice", slice_number(F.col(order_col), cuts)).write.partitionBy("_slice").parquet(staging_dir)
    return len(cuts) + 1


def release_slice(spark: SparkSession, staging_dir: str, number: int, landing_dir: str) -> None:
    """Move a staged slice to where the stream looks for new files; an empty slice has nothing to move."""
    staged = spark._jvm.org.apache.hadoop.fs.Path(f"{staging_dir}/_slice={number}")
    landing = spark._jvm.org.apache.hadoop.fs.Path(landing_dir)
    store = staged.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    store.mkdirs(landing)
    if store.exists(staged) and not store.rename(staged, spark._jvm.org.apache.hadoop.fs.Path(landing, f"slice-{number}")):
        raise OSError(f"could not move slice {number} to {landing_dir}")


def land_rows(df: DataFrame, landing_dir: str) -> None:
    """Add rows to a landing folder, written by as many tasks as read them."""
    df.withColumn(EOI_COL, F.lit(False)).write.mode("append").parquet(landing_dir)


def land_end_marker(df: DataFrame, landing_dir: str, times: Sequence[str], gap_ms: int = 0) -> None:
    """Add the end-of-input marker: one row whose ``times`` lie ``gap_ms`` past those of ``df``.

    Land it only after a stream has read all data, or the data would be late.
    """
    maxima = df.agg(*[(F.max(c) + F.lit(int(gap_ms))).alias(c) for c in times])
    marker = df.limit(0).unionByName(maxima, allowMissingColumns=True)
    marker.withColumn(EOI_COL, F.lit(True)).coalesce(1).write.mode("append").parquet(landing_dir)


def without_marker(df: DataFrame) -> DataFrame:
    """Drop the end-of-input marker rows and column.

    Jobs with an event-time watermark must not filter the marker out before
    their stateful step (the optimizer would push the filter below the
    watermark); they let the marker advance the watermark and keep it out of
    their results instead.
    """
    if EOI_COL not in df.columns:
        return df
    return df.where(~F.col(EOI_COL)).drop(EOI_COL)


def message_log_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, group_id: str,
    starting_offsets: str = "latest",
) -> DataFrame:
    """String values of one topic for a consumer group.

    ``startingOffsets`` applies only when the query has no checkpoint yet;
    afterwards the query resumes from the offsets in its checkpoint.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("kafka.group.id", group_id)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def keyless_records(df: DataFrame, value: Column) -> DataFrame:
    """Records for a topic: a null key and ``value`` as UTF-8 text."""
    return df.select(F.lit(None).cast("string").alias("key"), value.cast("string").alias("value"))


def write_message_log(
    records: DataFrame, bootstrap_servers: str, topic: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Writer delivering ``(key, value)`` records to a topic, at least once."""
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint_dir)
    )


class UpsertTable:
    """A keyed table kept current from micro-batches of changed rows."""

    VERSION = "_batch_id"

    def __init__(self, path: str, keys: Sequence[str], merge_every: int = 10):
        self.path, self.keys, self.merge_every = path.rstrip("/"), list(keys), merge_every

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changed rows as version ``batch_id``; every ``merge_every``th makes a snapshot.

        For ``foreachBatch``: a replayed batch id rewrites the same folders.
        """
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{self.path}/changes/{self.VERSION}={int(batch_id)}")
        if batch_id % self.merge_every == self.merge_every - 1:
            merged = self._latest(spark, before=batch_id)
            merged.write.mode("overwrite").parquet(f"{self.path}/snapshots/{self.VERSION}={int(batch_id)}")

    def parts(self, spark: SparkSession, before: int | None = None) -> tuple[list[int], list[int]]:
        """The snapshot to read (none or one) and the versions after it.

        Only whole snapshots count, so a stop while one is written does no harm. With
        ``before``, snapshots of that version on are left out.
        """

        def numbers(pattern: str) -> list[int]:
            found = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
            files = found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(found) or []
            return sorted(int(str(f.getPath().toString()).rsplit(f"{self.VERSION}=", 1)[1].split("/")[0]) for f in files)

        whole = [n for n in numbers(f"snapshots/{self.VERSION}=*/_SUCCESS") if before is None or n < before]
        return whole[-1:], [n for n in numbers(f"changes/{self.VERSION}=*/_SUCCESS") if not whole or n > whole[-1]]

    def _latest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        snapshot, changes = self.parts(spark, before)
        read = [
            spark.read.option("basePath", f"{self.path}/{kind}").parquet(*[f"{self.path}/{kind}/{self.VERSION}={n}" for n in own])
            for kind, own in (("snapshots", snapshot), ("changes", changes))
            if own
        ]
        versions = read[0] if len(read) == 1 else read[0].unionByName(read[1])
        value_cols = [c for c in versions.columns if c not in self.keys and c != self.VERSION]
        latest = versions.groupBy(*self.keys).agg(F.max_by(F.struct(*value_cols), F.col(self.VERSION)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest version of every key."""
        return self._latest(spark)
