"""Users' own functions over groups, windows and rows."""

from __future__ import annotations

import sys
from collections import defaultdict

import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tidemark.functions.groups import LargestValues, RowsAggregate, aggregate_rows, process_windows
from tidemark.functions.udfs import register_table_class
from tidemark.session import scratch_dir
from tidemark.streaming.jobs import append_to_folder, run_to_end


# Workers don't have this file, so its classes go to them as they are.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Ends(RowsAggregate):
    """The smallest and the largest value, and how many states went into them."""

    def create(self):
        return None

    def accumulate(self, state, rows):
        own = pc.min_max(rows.column(0)).as_py()
        return (own["min"], own["max"], 1) if state is None else (min(state[0], own["min"]), max(state[1], own["max"]), 1)

    def merge(self, one, other):
        return other if one is None else (min(one[0], other[0]), max(one[1], other[1]), one[2] + other[2])

    def emit(self, state):
        return [("least", state[0], state[2]), ("most", state[1], state[2])]


def test_a_busy_group_is_merged_from_partial_results(spark):
    rows = spark.range(0, 60_000, 1, 6).select(F.when(F.col("id") % 10 > 0, "busy").alias("k"), "id")
    found = {(r.k, r.end): (r.value, r.states) for r in aggregate_rows(rows, ["k"], Ends(), "end string, value long, states int").collect()}
    # One state per partition, although each has several batches.
    assert found == {
        ("busy", "least"): (1, 6), ("busy", "most"): (59_999, 6), (None, "least"): (0, 6), (None, "most"): (59_990, 6),
    }


def test_largest_values_of_small_and_empty_groups(spark):
    rows = spark.createDataFrame([("a", 3), ("a", 3), ("a", 1), ("b", None), ("c", None), ("c", 7)], "k string, v int")
    found = aggregate_rows(rows, ["k"], LargestValues(2), "v int, rank int")
    assert sorted(map(tuple, found.collect())) == [("a", 3, 1), ("a", 3, 2), ("c", 7, 1)]
    assert aggregate_rows(rows.limit(0), ["k"], LargestValues(2), "v int, rank int").count() == 0


def test_a_window_function_sees_all_rows_batch_by_batch(spark):
    def look(batches, start, end):
        sizes, total = [], 0
        for batch in batches:
            sizes.append(batch.num_rows)
            total += pc.sum(batch.column(0)).as_py()
        return [(start, end, sum(sizes), total, max(sizes))]

    # One window of 50,000 rows among small ones, and a null key.
    rows = spark.range(50_500).select(
        F.when(F.col("id") != 7, F.lit("k")).alias("k"), F.when(F.col("id") < 50_000, 20).otherwise(F.col("id")).alias("t"), "id"
    )
    found = process_windows(rows, "k", "t", 100, look, "start long, end long, n long, total long, largest long").collect()
    expected = defaultdict(list)
    for i in range(50_500):
        expected[None if i == 7 else "k", (20 if i < 50_000 else i) // 100 * 100].append(i)
    assert {(r.k, r.start): (r.end - r.start, r.n, r.total) for r in found} == {k: (100, len(v), sum(v)) for k, v in expected.items()}
    assert max(r.largest for r in found) <= 10_000


class Repeat:
    """Each word as often as it is long."""

    def eval(self, text: str):
        for word in (text or "").split():
            for place in range(len(word)):
                yield word, place


def test_a_table_class_is_called_by_name_on_tables_and_streams(spark):
    register_table_class(spark, "repeat_words", Repeat, "word string, place int")
    folder = scratch_dir(spark, "table-class")
    spark.createDataFrame([(1, "ab c"), (2, None), (3, "d")], "id long, line string").write.parquet(f"{folder}/in")
    expected = [(1, "ab", 0), (1, "ab", 1), (1, "c", 0), (3, "d", 0)]
    query = "SELECT t.id, w.word, w.place FROM {t} t, LATERAL repeat_words(t.line) w"
    assert sorted(map(tuple, spark.sql(query, t=spark.read.parquet(f"{folder}/in")).collect())) == expected
    stream = spark.sql(query, t=spark.readStream.schema("id long, line string").parquet(f"{folder}/in"))
    run_to_end(append_to_folder(stream, f"{folder}/out", f"{folder}/checkpoint"))
    assert sorted(map(tuple, spark.read.parquet(f"{folder}/out").collect())) == expected
