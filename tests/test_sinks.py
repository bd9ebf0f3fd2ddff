"""Writers, quarantine, whole-window functions and the strict line parser."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators import windows
from tidemark.plans import landed, sensors
from tidemark.sources.lines import parse_keyed_lines
from tidemark.sources.tables import reading_lines
from tidemark.streaming.jobs import write_layout, write_routes


def test_routes_land_in_their_own_folders(spark, data_root):
    base = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    routed = sensors.below_zero_routes(spark, base)
    write_routes(routed, "route", out)
    assert sorted(d for d in os.listdir(out) if d.startswith("route=")) == ["route=alert", "route=main"]
    main = spark.read.parquet(f"{out}/route=main").count()
    alert = spark.read.parquet(f"{out}/route=alert")
    readings = sensors.map_sensor_ids(spark, base).count()
    assert main == readings
    assert alert.where("temperature >= 0 OR temperature IS NULL").count() == 0


def test_layout_folders_hold_whole_keys(spark, data_root):
    base = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_layout(sensors.layout_by_sensor(spark, base), out)
    back = spark.read.parquet(out)
    assert back.groupBy("sensor_id").agg(F.countDistinct("partition_id").alias("n")).where("n > 1").count() == 0
    assert back.count() == sensors.map_sensor_ids(spark, base).count()


def test_quarantine_and_readings_split_the_input(spark, data_root):
    base = f"{data_root}/odd"
    valid = landed.validated_readings(spark, base).select("line_id")
    rejected = landed.quarantined_lines(spark, base).select("line_id")
    assert valid.count() + rejected.count() == reading_lines(spark, base).count()
    assert valid.join(rejected, "line_id").count() == 0


def test_whole_window_function_gives_the_mean(spark):
    data = [("a", t * 1000, v) for t, v in [(1, 10.0), (2, 30.0), (2, 20.0), (5, -4.0), (7, 30.0)]] + [("a", 3000, None)]
    d = spark.createDataFrame(data, "k string, t long, v double")
    out = windows.window_process(d, "k", "t", 5000, "v", windows.mean_of_array)
    got = {r.start_ms: (round(r.result, 6), r.end_ms) for r in out.collect()}
    assert got == {0: (20.0, 5000), 5000: (13.0, 10000)}


def test_keyed_lines_fail_by_default_and_tag_on_request(spark):
    # Made-up socket lines: one good, one with a non-numeric suffix.
    d = spark.createDataFrame([(1, "k 12"), (2, "k 12x")], "line_id long, line string")
    tagged = parse_keyed_lines(d, tag_rejects=True).orderBy("line_id").collect()
    assert [(r.key, r.ts_ms, r.ok) for r in tagged] == [("k", 12000, True), (None, None, False)]
    with pytest.raises(Exception, match="unparseable keyed line"):
        parse_keyed_lines(d).collect()


def test_arrival_delay_profile_against_exact_shares(spark, data_root):
    from tidemark.plans import quality

    base = f"{data_root}/odd"
    got = quality.arrival_delay_profile(spark, base).toPandas().set_index("sensor_id")
    pdf = sensors.readings_with_event_time(spark, base).toPandas()
    clean = pdf[pdf.ts_ms > 0].assign(delay=lambda x: x.arrival_ms - x.ts_ms)
    for sid, g in clean.groupby("sensor_id"):
        row = got.loc[sid]
        assert row.readings == (pdf.sensor_id == sid).sum()
        assert abs(row.late_share_5s - (g.delay > 5000).mean()) < 1e-12
        v = row.delay_p50_ms
        assert (g.delay < v).mean() <= 0.5 + 0.01 and (g.delay <= v).mean() >= 0.5 - 0.01
