"""Live fleet tables when micro-batches run twice, readings come twice or late, and sensors return."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.session import scratch_dir
from tidemark.sources.streams import EOI_COL, UpsertTable
from tidemark.streaming.carried import BatchTables
from tidemark.streaming.fleet import overview_writer, silence_writer

READING = f"reading_id long, sensor_id string, ts_ms long, temperature double, arrival_ms long, {EOI_COL} boolean"


def test_overview_is_corrected_and_counts_nothing_twice(spark):
    folder = scratch_dir(spark, "overview-test")
    table = UpsertTable(f"{folder}/table", ["window_start_ms"])
    write = overview_writer(spark, folder, table)
    first = [(1, " A", 1000, -1.0, 1, False), (2, "b", 2000, None, 2, False), (3, "a", 5_000_000, 4.0, 3, False)]
    # Delivered again, late, without a number, and from a reset clock.
    second = [(1, " A", 1000, -1.0, 4, False), (4, "b", 9999, -3.0, 5, False), (5, "c", 3, float("nan"), 6, False), (6, "c", 0, 1.0, 7, False)]
    for batch_id, rows in ((0, first), (1, second), (1, second), (2, [])):
        write(spark.createDataFrame(rows, READING), batch_id)
        if batch_id == 0:
            assert sorted(map(tuple, table.current(spark).collect()))[0] == (0, 2, 2, 1, -1.0, "a")
    assert sorted(map(tuple, table.current(spark).collect())) == [(0, 4, 3, 2, -3.0, "b"), (5_000_000, 1, 1, 0, 4.0, "a")]


def test_silences_are_raised_before_the_sensor_returns(spark):
    tables = BatchTables(spark, scratch_dir(spark, "silence-test"))
    table = UpsertTable(f"{tables.folder}/table", ["sensor_id", "silent_from_ms"])
    write = silence_writer(tables, table)

    def arrive(batch_id: int, *rows: tuple, ended: bool = False) -> list[tuple]:
        write(spark.createDataFrame([(*row, ended) for row in rows], f"sensor_id string, arrival_ms long, {EOI_COL} boolean"), batch_id)
        return sorted(map(tuple, table.current(spark).orderBy(F.col("silent_from_ms")).collect()))

    assert arrive(0, ("a", 0), ("A ", 30_000), ("b", 30_001)) == []
    assert arrive(1, ("b", 90_000)) == [("a", 30_000, 90_000, None)]
    both = [("a", 30_000, 90_000, 90_000), ("b", 90_000, 150_000, None)]
    assert arrive(2, ("a", 90_000), ("a", 149_000), ("a", 150_000)) == both
    assert arrive(2, ("a", 90_000), ("a", 149_000), ("a", 150_000)) == both
    assert arrive(3, (None, 150_001), ended=True) == [both[0], ("a", 150_000, 210_000, None), both[1]]
