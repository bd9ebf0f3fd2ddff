"""Replays of stored tables: how often they read, how they cut, and tables merged from versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.session import scratch_dir
from tidemark.sources import streams
from tidemark.sources.streams import UpsertTable, slice_cuts, slice_number
from tidemark.streaming.jobs import append_to_folder, replay


def test_a_replay_reads_the_table_as_often_for_many_slices(spark):
    reads = []
    for slices in (2, 7):
        seen = spark.sparkContext.accumulator(0)

        @F.udf("long")
        def read(value):
            seen.add(1)
            return value

        # Numbers from a stored table, so that each scan runs the function again.
        folder, out = scratch_dir(spark, "replay-test"), scratch_dir(spark, "replay-test")
        spark.range(100).write.parquet(folder)
        table = spark.read.parquet(folder).select(read.asNondeterministic()("id").alias("id"))
        replay(table, "id", lambda s: append_to_folder(s, f"{out}/rows", f"{out}/checkpoint"), slices=slices)
        assert sorted(r.id for r in spark.read.parquet(f"{out}/rows").collect()) == list(range(100))
        reads.append(seen.value)
    assert reads[0] == reads[1]


def test_no_task_sorts_a_large_part_of_a_replayed_table(spark, monkeypatch):
    monkeypatch.setattr(streams, "ROWS_PER_TASK", 100)
    folder = scratch_dir(spark, "replay-test")
    streams.stage_slices(spark.range(5000), "id", 2, folder)
    sizes = [r["count"] for r in spark.read.parquet(folder).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) < 500


def test_slices_are_even_when_rows_bunch(spark):
    burst = spark.range(10_000).select((F.lit(5_000_000) + F.col("id") % 1_000).alias("t"))
    rows = burst.union(spark.range(100).select((F.col("id") * 100_000).alias("t"))).union(spark.sql("SELECT CAST(NULL AS LONG)"))
    cuts = slice_cuts(rows, "t", 2, rows_per_slice=1_000)
    sizes = [r["count"] for r in rows.groupBy(slice_number(F.col("t"), cuts)).count().collect()]
    assert len(sizes) == 11 and max(sizes) < 1_500
    assert slice_cuts(rows.limit(0), "t", 2) == [] and slice_cuts(rows.select(F.lit(3).alias("t")), "t", 4) == []


def test_upsert_table_reads_one_snapshot_and_few_versions(spark):
    table = UpsertTable(scratch_dir(spark, "upsert-test"), ["k"], merge_every=3)
    expected = {}
    for batch_id in range(8):
        changed = {k: 10 * batch_id + k for k in range(5) if (k + batch_id) % 3 == 0}
        expected |= changed
        table.merge_batch(spark.createDataFrame(list(changed.items()), "k long, v long"), batch_id)
        if batch_id == 4:
            # As after a stop: the same micro-batch comes again.
            table.merge_batch(spark.createDataFrame(list(changed.items()), "k long, v long"), batch_id)
        assert dict(table.current(spark).collect()) == expected
        snapshot, changes = table.parts(spark)
        assert len(snapshot) == (batch_id >= 2) and len(changes) <= 3


def test_upsert_table_ignores_a_snapshot_cut_short(spark):
    table = UpsertTable(scratch_dir(spark, "upsert-test"), ["k"], merge_every=2)
    for batch_id in range(3):
        table.merge_batch(spark.createDataFrame([(1, batch_id)], "k long, v long"), batch_id)
    # Made up for the test: a snapshot without the mark that Spark leaves when all files are written.
    spark.createDataFrame([(1, 99)], "k long, v long").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table.path}/snapshots/{table.VERSION}=3"
    )
    assert table.parts(spark) == ([1], [2])
    assert table.current(spark).collect() == [(1, 2)]


@pytest.mark.parametrize("rows", [0, 1])
def test_replay_of_hardly_any_rows(spark, rows):
    out = scratch_dir(spark, "replay-test")
    replay(spark.range(rows), "id", lambda s: append_to_folder(s, f"{out}/rows", f"{out}/checkpoint"))
    assert spark.read.schema("id long").parquet(f"{out}/rows").count() == rows
