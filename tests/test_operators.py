"""Operators on small hand-worked inputs, including odd rows.

Times are given in seconds and converted to milliseconds; rows are listed in
arrival order and ``seq`` records it.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions.strings import jvm_split, scaled_string_hash, utf16_length
from tidemark.operators import basic, joins, patterns, running, text, windows
from tidemark.sources import lines, streams


def _rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def _series(spark, points, key="a"):
    data = [(key, i, t * 1000, float(v)) for i, (t, v) in enumerate(points)]
    return spark.createDataFrame(data, "k string, seq long, t long, v double")


F2 = [(1, 10), (2, 30), (2, 20), (5, -4), (7, 30)]


def test_running_max_and_frames(spark):
    d = _series(spark, F2)
    rm = running.running_max(d, "k", ["t", "seq"], "v", "mx", segment_ms=3000)
    assert [r[0] for r in rm.orderBy("seq").select("mx").collect()] == [10, 30, 30, 30, 30]
    rows = running.rows_frame_count(d, "k", ["t", "seq"], 2, segment_ms=3000)
    assert [r[0] for r in rows.orderBy("seq").select("cnt").collect()] == [1, 2, 3, 3, 3]
    rng = running.range_count(d, "k", "t", segment_ms=3000)
    assert [r[0] for r in rng.orderBy("seq").select("cnt").collect()] == [1, 3, 3, 4, 5]


def test_window_aggregates(spark):
    d = _series(spark, F2)
    agg = windows.tumbling_aggregate(d, ["k"], "t", 5000, [F.avg("v").alias("m"), F.min("v").alias("lo")])
    got = {r.window_start_ms: (round(r.m, 6), r.lo) for r in agg.collect()}
    assert got == {0: (20.0, 10.0), 5000: (13.0, -4.0)}
    sl = windows.sliding_aggregate(d, ["k"], "t", 10000, 5000, [F.count(F.lit(1)).alias("c")])
    assert {r.window_start_ms: r.c for r in sl.collect()} == {-5000: 3, 0: 5, 5000: 2}


def test_top_k_and_changelog(spark):
    d = _series(spark, F2)
    top = running.top_k_per_key(d, "k", "v", 2)
    assert sorted(_rows(top, "v", "rank")) == [(30.0, 1), (30.0, 2)]
    counts = d.groupBy("k").agg(F.count(F.lit(1)).alias("cnt"))
    log = running.retract_changelog_from_counts(counts, "k", chunk=2).orderBy("seq")
    assert _rows(log, "seq", "is_add", "cnt") == [
        (1, True, 1), (2, False, 1), (3, True, 2), (4, False, 2), (5, True, 3),
        (6, False, 3), (7, True, 4), (8, False, 4), (9, True, 5),
    ]


def test_running_max_keeps_null_only_keys_and_copies(spark):
    data = [("n", 1, 1000, None), ("n", 2, 2000, None), ("c", 3, 1000, 5.0), ("c", 3, 1000, 5.0)]
    d = spark.createDataFrame(data, "k string, seq long, t long, v double")
    rm = running.running_max(d, "k", ["t", "seq"], "v", "mx")
    assert sorted(_rows(rm, "k", "mx"), key=str) == sorted([("n", None), ("n", None), ("c", 5.0), ("c", 5.0)], key=str)


def test_three_failed_logins(spark):
    # ana's first two failures are cut off by a success, and her last one comes
    # too late; bo's failures are listed out of order. All made up for the test.
    ana = [(1, True), (3, True), (4, False), (5, True), (6, True), (9, True), (12, True)]
    bo = [(15, True), (11, True), (13, True)]
    data = [(u, 100 + t, t * 1000, fail, t) for u, events in (("ana", ana), ("bo", bo)) for t, fail in events]
    d = spark.createDataFrame(data, "user string, ip long, ms long, fail boolean, id long")
    fail = F.col("fail")
    m = patterns.consecutive_matches(d, "user", "ms", "id", [fail, fail, fail], 5000, ["ip", "ms", "id"],
                                     segment_ms=2000)
    assert sorted(_rows(m, "step1_ip", "step2_ip", "step3_ip")) == [(105, 106, 109), (111, 113, 115)]


def test_order_timeouts(spark):
    events = [
        ("slow", "create", 20), ("slow", "pay", 31), ("quick", "create", 40), ("quick", "pay", 43),
        ("unpaid", "create", 50), ("unknown", "pay", 52),
        ("stopped", "create", 60), ("stopped", "cancel", 61), ("stopped", "pay", 62),
    ]
    data = [(o, k, t * 1000, i) for i, (o, k, t) in enumerate(events)]
    d = spark.createDataFrame(data, "order_id string, kind string, ms long, id long")
    out = patterns.followed_within(d, "order_id", "ms", "id", F.col("kind") == "create", F.col("kind") == "pay",
                                   10000, segment_ms=10000)
    assert sorted(_rows(out, "order_id", "status", "event_ms")) == [
        ("quick", "matched", 43000), ("slow", "timeout", 30000), ("unpaid", "timeout", 60000)]


def test_window_and_interval_joins(spark):
    # Times lie on and next to the bounds of the 4 s windows and the 1 s interval.
    left = spark.createDataFrame([("p", 1, 4100), ("p", 2, 9000), ("q", 3, 7999)], "key string, lv long, lt long")
    right = spark.createDataFrame([("p", 7, 7900), ("p", 8, 8000), ("q", 9, 8000), ("q", 10, 4000)],
                                  "key string, rv long, rt long")
    wj = joins.window_join(left, right, "key", "lt", "rt", 4000)
    assert sorted(_rows(wj, "key", "lv", "rv")) == [("p", 1, 7), ("p", 2, 8), ("q", 3, 10)]
    clicks = spark.createDataFrame([("m", 50500)], "key string, ct long")
    looks = spark.createDataFrame([("m", 49499), ("m", 49500), ("m", 51500), ("m", 51501), ("n", 50500)],
                                  "key string, lt long")
    ij = joins.interval_join(clicks, looks, "key", "ct", "lt", -1000, 1000)
    assert sorted(_rows(ij, "key", "ct", "lt")) == [("m", 50500, 49500), ("m", 50500, 51500)]


def test_fan_outs_and_unions(spark):
    d = spark.createDataFrame([("once",), ("never",), ("twice",)], "c string")
    assert sorted(r.c for r in basic.fan_out_by_value(d, "c", {"once": 1, "twice": 2}).collect()) == [
        "once", "twice", "twice"]
    left = spark.createDataFrame([("u", 3), ("v", 4), ("w", 5)], "k string, n long")
    right = spark.createDataFrame([("u", 61), ("x", 62)], "k string, n long")
    cols = [F.col("k"), F.col("n")]
    assert basic.co_map(left, right, cols, cols).count() == 5
    assert basic.co_flat_map(left, right, cols, cols, 2, 1).count() == 8
    assert basic.union_tagged({"x": left, "y": left}).count() == 6


def test_numbers_with_a_line_end_do_not_parse(spark):
    d = spark.createDataFrame([("k 12",), ("k 12\r",), ("k 12\n",)], "line string")
    assert [r.ok for r in lines.parse_keyed_lines(d, tag_rejects=True).collect()] == [True, False, False]
    for column in ("key", "ts_ms"):
        with pytest.raises(Exception, match="unparseable keyed line"):
            lines.parse_keyed_lines(d).select(column).collect()


def test_a_table_in_a_folder_streams_all_its_files(spark, tmp_path):
    rows = spark.range(90).selectExpr("id AS line_id", "id AS arrival_ms", "'a' AS line")
    rows.repartition(3).write.parquet(f"{tmp_path}/text_lines.parquet")
    query = streams.table_stream(spark, str(tmp_path), "text_lines").writeStream.format("memory").queryName("folder_lines")
    query = query.option("checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_lines").count() == 90


def test_jvm_split_and_lateral(spark):
    # Four made-up lines, the last with an emoji outside the basic plane.
    d = spark.createDataFrame([("a;;b;;",), ("",), (";;",), ("hello;world",), ("x\U0001F600",)], "s string")
    got = {r.s: [w for w in r.toks] for r in d.select("s", jvm_split("s", ";").alias("toks")).collect()}
    assert got == {"a;;b;;": ["a", "", "b"], "": [""], ";;": [], "hello;world": ["hello", "world"],
                   "x\U0001F600": ["x\U0001F600"]}
    lens = dict(_rows(text.lateral_split(d, "s", ";"), "word", "word_len"))
    assert lens["x\U0001F600"] == 3 and lens["hello"] == 5


def test_scaled_hash_values(spark):
    d = spark.createDataFrame([("sensor_1",), ("sensor_2",), ("sensor_10",), ("\U0001F600",)], "s string")
    got = dict(_rows(d.select("s", scaled_string_hash("s", 5).alias("h")), "s", "h"))
    assert got == {"sensor_1": 2015607964, "sensor_2": 2015607969, "sensor_10": -1940662316,
                   "\U0001F600": 8864495}
    assert d.select(utf16_length(F.lit("\U0001F600")).alias("n")).first().n == 2


def _keyed(spark, times, key="a"):
    data = [(key, i, t * 1000, i) for i, t in enumerate(times)]
    return spark.createDataFrame(data, "key string, line_id long, ts long, arr long")


def test_word_counts(spark):
    d = spark.createDataFrame([("Hello, hello world", 4000)], "line string, t long")
    tumbling = text.word_count_tumbling(d, "line", "t", 1)
    assert sorted(_rows(tumbling, "word", "cnt")) == [("Hello,", 1), ("hello", 1), ("world", 1)]
    sliding = text.word_count_sliding(d, "line", "t", 6000, 3000)
    assert sorted(_rows(sliding, "word", "window_start_ms", "cnt")) == [
        ("hello", 0, 2), ("hello", 3000, 2), ("world", 0, 1), ("world", 3000, 1)]


def test_copies_collapse_and_expand(spark):
    d = spark.createDataFrame([("k", 1000, 7)] * 5 + [("k", 2000, 8)], "k string, t long, id long")
    collapsed = running.collapse_copies(d)
    assert sorted(_rows(collapsed, "t", "_copies")) == [(1000, 5), (2000, 1)]
    expanded = running.expand_copies(collapsed, index_col="i", chunk=2)
    assert sorted(_rows(expanded, "t", "i")) == [(1000, 1), (1000, 2), (1000, 3), (1000, 4), (1000, 5), (2000, 1)]
    counted = running.rows_frame_count(d, "k", ["t", "id"], 2)
    assert sorted(r.cnt for r in counted.collect()) == [1, 2, 3, 3, 3, 3]
    ranged = running.range_count(d, "k", "t")
    assert sorted(r.cnt for r in ranged.collect()) == [5, 5, 5, 5, 5, 6]


def test_consecutive_matches_over_copies(spark):
    # Five copies of one failed login, then another failure: 3 matches inside
    # the copies and one that ends on the last event.
    data = [("u", 1, 1000, True)] * 5 + [("u", 2, 1500, True)]
    d = spark.createDataFrame(data, "user string, id long, ms long, fail boolean")
    fail = F.col("fail")
    m = patterns.consecutive_matches(d, "user", "ms", "id", [fail, fail, fail], 5000, ["id", "ms"])
    got = sorted(_rows(m, "step1_id", "step2_id", "step3_id"))
    assert got == [(1, 1, 1), (1, 1, 1), (1, 1, 1), (1, 1, 2)]


def test_followed_within_over_copies(spark):
    # Made-up events: two copies of a create, then a pay; two copies of an
    # event that both starts and ends, then nothing.
    data = [("o", "create", 1000, 1), ("o", "create", 1000, 1), ("o", "pay", 3000, 2),
            ("p", "both", 1000, 3), ("p", "both", 1000, 3)]
    d = spark.createDataFrame(data, "order_id string, kind string, ms long, id long")
    start = F.col("kind").isin("create", "both")
    end = F.col("kind").isin("pay", "both")
    out = patterns.followed_within(d, "order_id", "ms", "id", start, end, 10000)
    got = sorted(_rows(out, "order_id", "status", "event_ms"))
    assert got == [("o", "matched", 3000), ("p", "matched", 1000), ("p", "timeout", 11000)]
