"""Timer-chain jobs against literal row-by-row simulations of their rules.

The simulations walk each key's rows in arrival order in plain Python; the
jobs compute the same results with Spark. Run on the ``odd`` tables (nulls,
exact copies) and on sf0.01.
"""

from __future__ import annotations

import math

import pandas as pd
import pytest

from helpers import assert_same_rows
from tidemark.plans import sensors
from tidemark.sources.tables import sensor_readings


def _rising_simulation(pdf: pd.DataFrame, delay: int = 1000) -> pd.DataFrame:
    out = []
    rows = pdf[pdf.temperature.notna()].sort_values(["sensor_id", "arrival_ms", "reading_id"], kind="mergesort")
    for sid, g in rows.groupby("sensor_id", sort=False):
        prev, due = None, None
        for a, t in zip(g.arrival_ms.tolist(), g.temperature.tolist()):
            if due is not None and due <= a:
                out.append((sid, due))
                due = None
            if prev is not None:
                if t > prev and due is None:
                    due = a + delay
                elif t < prev:
                    due = None
            prev = t
        if due is not None:
            out.append((sid, due))
    return pd.DataFrame(out, columns=["sensor_id", "alert_ms"]).astype({"alert_ms": "int64"})


def _periodic_simulation(pdf: pd.DataFrame, delay: int = 10000) -> pd.DataFrame:
    out = []
    rows = pdf.sort_values(["sensor_id", "arrival_ms", "reading_id"], kind="mergesort")
    for sid, g in rows.groupby("sensor_id", sort=False):
        due, n = None, 0
        for a in g.arrival_ms.tolist():
            if due is not None and due <= a:
                out.append((sid, due, n))
                due = None
            if due is None:
                due = a + delay
            n += 1
        if due is not None:
            out.append((sid, due, n))
    return pd.DataFrame(out, columns=["sensor_id", "fire_ms", "cnt"])


def _early_firing_simulation(events: pd.DataFrame, size: int = 10000, tick_ms: int = 1000) -> pd.DataFrame:
    windows: dict = {}
    out = []
    mx = None
    for _, grp in events.sort_values(["arrival_ms", "line_id"]).groupby("arrival_ms", sort=True):
        for key, ts in zip(grp.key.tolist(), grp.ts_ms.tolist()):
            s = ts - ts % size
            w = windows.get((key, s))
            if w is not None and w["final"]:
                continue
            if w is None:
                w = windows[(key, s)] = {"cnt": 0, "final": False, "tick": None}
            w["cnt"] += 1
        top = int(grp.ts_ms.max())
        mx = top if mx is None else max(mx, top)
        wm = mx - 1
        tick = math.floor(wm / tick_ms)
        for (key, s), w in windows.items():
            if w["final"]:
                continue
            if wm >= s + size - 1:
                out.append((key, s, "final", None, w["cnt"]))
                w["final"] = True
            elif w["tick"] is None or w["tick"] != tick:
                out.append((key, s, "early", tick, w["cnt"]))
                w["tick"] = tick
    for (key, s), w in windows.items():
        if not w["final"]:
            out.append((key, s, "final", None, w["cnt"]))
    df = pd.DataFrame(out, columns=["key", "window_start_ms", "kind", "tick", "cnt"])
    return df.astype({"tick": "Int64"})


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rising_alerts_match_simulation(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = sensors.rising_temperature_alerts(spark, base).toPandas()
    expected = _rising_simulation(sensor_readings(spark, base).toPandas())
    assert_same_rows(got, expected)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_periodic_counts_match_simulation(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = sensors.periodic_sensor_counts(spark, base).toPandas()
    expected = _periodic_simulation(sensor_readings(spark, base).toPandas())
    assert_same_rows(got, expected)
