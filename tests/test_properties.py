"""Properties: results do not depend on segment widths, buckets or partitioning.

Random small inputs (with ties, nulls and repeated rows) are compared with
plain pandas computations of the same definitions.
"""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tidemark.operators import joins, patterns
from tidemark.operators.scan import keyed_prefix, watermark_by_arrival

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.integers(min_value=0, max_value=40),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
    ),
    min_size=1, max_size=40,
)


def _frame(spark, rows):
    data = [(k, i, t, None if v is None else float(v)) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, id long, t long, v double")


@SETTINGS
@given(rows=rows_strategy, width=st.integers(min_value=1, max_value=50))
def test_prefix_scan_ignores_segment_width(spark, rows, width):
    d = _frame(spark, rows)
    out = keyed_prefix(
        d, ["k"], ["t", "id"], F.floor(F.col("t") / F.lit(width)),
        {"mx": ("max", F.col("v")), "n": ("count", F.lit(1)), "s": ("sum", F.col("v")), "f": ("first", F.col("v"))},
    ).select("id", "mx", "n", "s", "f").toPandas()
    pdf = d.toPandas().sort_values(["k", "t", "id"])
    g = pdf.groupby("k", sort=False)
    exp = pd.DataFrame({
        "id": pdf["id"],
        "mx": g["v"].cummax().groupby(pdf["k"]).ffill(),
        "n": g.cumcount() + 1,
        "s": g["v"].transform(lambda x: x.cumsum().ffill() if x.notna().any() else x),
        "f": g["v"].transform(lambda x: pd.Series([x.iloc[0]] * len(x), index=x.index)),
    })
    exp["n"] = exp["n"].astype("int64")
    out["n"] = out["n"].astype("int64")
    assert_same_rows(out, exp)


@SETTINGS
@given(rows=rows_strategy, bucket=st.integers(min_value=1, max_value=30), delay=st.integers(min_value=0, max_value=5))
def test_watermark_ignores_buckets(spark, rows, bucket, delay):
    data = [(i, t, (i * 7) % 13) for i, (_, t, _) in enumerate(rows)]
    d = spark.createDataFrame(data, "id long, ts long, arr long")
    got = watermark_by_arrival(d, "ts", "arr", delay, bucket_ms=bucket).toPandas()
    pdf = d.toPandas()
    exp = []
    for a in sorted(pdf.arr.unique()):
        earlier = pdf[pdf.arr < a].ts
        exp.append((int(a), None if earlier.empty else int(earlier.max()) - delay))
    exp = pd.DataFrame(exp, columns=["arr", "watermark_ms"]).astype({"watermark_ms": "Int64"})
    got["watermark_ms"] = got["watermark_ms"].astype("Int64")
    assert_same_rows(got, exp)


@SETTINGS
@given(left=rows_strategy, right=rows_strategy, lo=st.integers(-6, 0), hi=st.integers(0, 6))
def test_interval_join_equals_pairs(spark, left, right, lo, hi):
    lf = spark.createDataFrame([(k, i, t) for i, (k, t, _) in enumerate(left)], "k string, lid long, lt long")
    rf = spark.createDataFrame([(k, i, t) for i, (k, t, _) in enumerate(right)], "k string, rid long, rt long")
    got = joins.interval_join(lf, rf, "k", "lt", "rt", lo, hi).select("lid", "rid").toPandas()
    exp = [(li, ri) for li, (lk, lt, _) in enumerate(left) for ri, (rk, rt, _) in enumerate(right)
           if lk == rk and lt + lo <= rt <= lt + hi]
    assert_same_rows(got, pd.DataFrame(exp, columns=["lid", "rid"]).astype("int64"))


@SETTINGS
@given(rows=rows_strategy, segment=st.integers(min_value=1, max_value=20), limit=st.integers(min_value=1, max_value=15))
def test_consecutive_matches_ignore_segments(spark, rows, segment, limit):
    data = [(k, i, t, v is not None and v < 0) for i, (k, t, v) in enumerate(rows)]
    data = data + [r for r in data if r[2] % 3 == 0]
    d = spark.createDataFrame(data, "k string, id long, t long, bad boolean")
    bad = F.col("bad")
    got = patterns.consecutive_matches(d, "k", "t", "id", [bad, bad, bad], limit, ["id", "t"],
                                       segment_ms=segment).select("step1_id", "step2_id", "step3_id").toPandas()
    exp = []
    pdf = pd.DataFrame(data, columns=["k", "id", "t", "bad"]).sort_values(["k", "t", "id"])
    for _, g in pdf.groupby("k"):
        recs = g.to_dict("records")
        for i in range(len(recs) - 2):
            a, b, c = recs[i:i + 3]
            if a["bad"] and b["bad"] and c["bad"] and c["t"] - a["t"] < limit:
                exp.append((a["id"], b["id"], c["id"]))
    assert_same_rows(got, pd.DataFrame(exp, columns=["step1_id", "step2_id", "step3_id"]).astype("int64"))


@SETTINGS
@given(rows=rows_strategy, width=st.integers(min_value=1, max_value=50))
def test_keyed_lag_ignores_segment_width(spark, rows, width):
    from tidemark.operators.scan import keyed_lag

    d = _frame(spark, rows)
    got = keyed_lag(d, ["k"], ["t", "id"], F.floor(F.col("t") / F.lit(width)), F.col("v"), "prev").select(
        "id", "prev").toPandas()
    pdf = d.toPandas().sort_values(["k", "t", "id"])
    exp = pd.DataFrame({"id": pdf["id"], "prev": pdf.groupby("k")["v"].shift(1)})
    assert_same_rows(got, exp)
