"""Stream jobs against their table forms.

Jobs whose watermark advances per micro-batch are compared with the table
form computed with the landing slice number as the arrival order: rows of one
micro-batch share the watermark left by the batches before them.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import assert_same_rows
from tidemark.plans import sensors, text
from tidemark.sources.streams import slice_ranges
from tidemark.sources.tables import SCHEMAS, keyed_lines, sensor_readings
from tidemark.streaming import jobs


def _base(data_root):
    return f"{data_root}/sf0.001"


def test_running_max_stream(spark, data_root):
    b = _base(data_root)
    assert_same_rows(jobs.running_max_streamed(spark, b).toPandas(), sensors.running_max_per_reading(spark, b).toPandas())


def test_word_count_stream(spark, data_root):
    b = _base(data_root)
    assert_same_rows(jobs.word_counts_streamed(spark, b).toPandas(), text.whitespace_word_counts(spark, b).toPandas())


def test_mean_per_sensor_stream(spark, data_root):
    b = _base(data_root)
    assert_same_rows(jobs.mean_per_sensor_upserted(spark, b).toPandas(), sensors.mean_udaf_from_sql(spark, b).toPandas())


def _keyed_events_by_batch(spark, b):
    raw = keyed_lines(spark, b)
    raw = raw.withColumn("_batch", F.when(slice_ranges(raw, "arrival_ms", 2)[0], 0).otherwise(1))
    return _parse(raw)


def _parse(raw):
    from tidemark.sources.lines import keyed_events

    return keyed_events(raw.where(F.col("port") == 8888))


def test_stream_window_join(spark, data_root):
    from tidemark.plans import events

    b = _base(data_root)
    assert_same_rows(jobs.same_window_pairs_streamed(spark, b).toPandas(), events.same_window_pairs(spark, b).toPandas())


def test_stream_interval_join(spark, data_root):
    from tidemark.plans import events

    b = _base(data_root)
    assert_same_rows(jobs.interval_pairs_streamed(spark, b).toPandas(), events.interval_pairs(spark, b).toPandas())


def test_count_changelog_stream(spark, data_root):
    b = _base(data_root)
    assert_same_rows(jobs.count_changelog_streamed(spark, b).toPandas(), sensors.count_changelog(spark, b).toPandas())


def test_top_two_stream(spark, data_root):
    b = _base(data_root)
    assert_same_rows(jobs.top_two_streamed(spark, b).toPandas(), sensors.top_two_temperatures(spark, b).toPandas())


def test_over_rows_stream(spark, data_root):
    b = _base(data_root)
    got = jobs.over_frame_counts_streamed(spark, b, rows=2).toPandas()
    assert_same_rows(got, sensors.rows_frame_counts(spark, b).toPandas())


def test_over_range_stream(spark, data_root):
    b = _base(data_root)
    got = jobs.over_frame_counts_streamed(spark, b, rows=None).toPandas()
    assert_same_rows(got, sensors.range_frame_counts(spark, b).toPandas())


def _parse_any_port(raw):
    from tidemark.sources.lines import keyed_events

    return keyed_events(raw)


def test_an_empty_table_is_appended_as_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["sensor_readings"]).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    assert jobs.readings_appended(spark, str(tmp_path)).count() == 0
