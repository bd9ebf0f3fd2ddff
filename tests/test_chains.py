"""Timer chains and failed logins on streams: the same however the input is cut, with hot keys walked in one pass."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.session import scratch_dir
from tidemark.sources.streams import EOI_COL
from tidemark.streaming.carried import BatchTables
from tidemark.streaming.chains import CHAIN, NEVER_MS, chain_writer, failed_login_writer, walk_chains

READINGS = "sensor_id string, arrival_ms long, reading_id long, temperature double"


def _in_batches(spark, write, rows, schema, time_col, cuts):
    """Hand rows to a writer in micro-batches cut at some times, each twice as after a stop, then the end of the input."""
    table = spark.createDataFrame(rows, schema).withColumn(EOI_COL, F.lit(False))
    edges = [-1, *cuts, 10**9]
    for number, (low, high) in enumerate(zip(edges, edges[1:])):
        for _ in range(2):
            write(table.where((F.col(time_col) >= low) & (F.col(time_col) < high)), number)
    write(table.limit(1).withColumn(EOI_COL, F.lit(True)), len(edges) - 1)


def _fired(spark, readings, cuts, delay_ms, rises_only):
    tables = BatchTables(spark, scratch_dir(spark, "chains-test"))
    _in_batches(spark, chain_writer(tables, delay_ms, rises_only), readings, READINGS, "arrival_ms", cuts)
    return sorted((r.sensor_id, r.at_ms, r.cnt) for r in tables.all("chains", CHAIN).where("kind = 'fired'").collect())


@pytest.mark.parametrize("cuts", [[], [300], [1000, 1300, 1600]])
def test_rising_alerts_wherever_batches_are_cut(spark, cuts):
    values = [(0, 10), (300, 11), (600, 11), (900, 12), (1200, 13), (1500, 14), (1800, 9)]
    readings = [("a", t, i, float(v)) for i, (t, v) in enumerate(values)] + [("b", 100, 8, 1.0), ("b", 200, 9, 2.0)]
    assert [row[:2] for row in _fired(spark, readings, cuts, 1000, True)] == [("a", 1300), ("b", 1200)]


@pytest.mark.parametrize("cuts", [[], [4000, 10_000, 26_000]])
def test_periodic_counts_wherever_batches_are_cut(spark, cuts):
    readings = [("a", t * 1000, i, None) for i, t in enumerate([0, 4, 9, 25, 30])]
    assert _fired(spark, readings, cuts, 10_000, False) == [("a", 10_000, 3), ("a", 35_000, 5)]


def test_chains_of_many_sensors_are_walked_side_by_side():
    # In order of time alone, which is cheaper to sort by; "a" comes with an armed timer and two earlier rows.
    rows = [("a", -NEVER_MS, 400, 2, 1.0), ("b", 0, 0, 0, 1.0), ("a", 100, 0, 0, 1.0), ("b", 300, 0, 0, 1.0), ("a", 500, 0, 0, 1.0), ("b", 900, 0, 0, 1.0)]
    frames = [pd.DataFrame(part, columns=["sensor_id", "at_ms", "due_ms", "cnt", "value"]) for part in (rows[:4], rows[4:])]
    found = [row for frame in walk_chains(500, False, 1000)(iter(frames)) for row in frame.itertuples()]
    assert sorted((r.sensor_id, r.at_ms, r.cnt) for r in found if r.kind == "fired") == [("a", 400, 3), ("a", 1000, 4), ("b", 500, 2)]
    assert sorted((r.sensor_id, r.at_ms, r.cnt) for r in found if r.kind == "state") == [("a", NEVER_MS, 4), ("b", 1400, 3)]


@pytest.mark.parametrize("cuts", [[], [1000, 2000, 3000, 6500]])
def test_failed_logins_wherever_batches_are_cut(spark, cuts):
    # Made-up logins: a run of four failures, then two that a success and a pause keep apart.
    logins = [(i, "u", t, fail, None) for i, (t, fail) in enumerate(
        [(0, True), (1000, True), (2000, True), (4999, True), (6000, False), (6500, True), (7000, True), (11_500, True)])]
    tables = BatchTables(spark, scratch_dir(spark, "logins-test"))
    schema = "event_id long, user_id string, event_ms long, is_fail boolean, ip_addr string"
    _in_batches(spark, failed_login_writer(tables, 5000), logins, schema, "event_ms", cuts)
    found = tables.all("matches", "first_event_id long, third_event_id long").collect()
    assert sorted(tuple(row) for row in found) == [(0, 2), (1, 3)]
