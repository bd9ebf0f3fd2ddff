"""Stateful stream jobs equal their batch forms.

Each stream job replays its table in arrival-ordered slices, is stopped after
the first landing stage and resumed from its checkpoint, and keeps timers and
partial matches in state across the restart.
"""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd
import pytest

from helpers import assert_same_rows
from tidemark.plans import events, sensors
from tidemark.streaming import jobs
from tidemark.streaming.stateful import RunningStats

CASES = [
    (jobs.rising_alerts_streamed, sensors.rising_temperature_alerts),
    (jobs.periodic_counts_streamed, sensors.periodic_sensor_counts),
    (jobs.failed_login_triples_streamed, events.failed_login_triples),
    (jobs.order_outcomes_streamed, events.order_payment_outcomes),
]


@pytest.mark.parametrize("stream_job,batch_job", CASES, ids=[s.__name__ for s, _ in CASES])
def test_stream_equals_batch(spark, data_root, stream_job, batch_job):
    base = f"{data_root}/sf0.001"
    assert_same_rows(stream_job(spark, base).toPandas(), batch_job(spark, base).toPandas())


def test_keyed_process_reports_every_sensor(spark, data_root):
    base = f"{data_root}/sf0.001"
    out = jobs.keyed_process_running_stats(spark, base).toPandas()
    counts = sensors.count_per_sensor(spark, base).toPandas().set_index("sensor_id")["cnt"]
    final = out[out.kind == "update"].groupby("sensor_id")["cnt"].max()
    assert final.to_dict() == counts.to_dict()
    assert set(out[out.kind == "idle"].sensor_id) == set(counts.index)


def test_running_stats_report_every_idle_period():
    """Readings 200 s apart, in two batches, with a limit of 60 s."""
    kept, timers = [], set()
    state = SimpleNamespace(exists=lambda: bool(kept), get=lambda: kept[-1], update=kept.append)
    stats = RunningStats()
    stats.init(SimpleNamespace(getValueState=lambda *_: state, registerTimer=timers.add, deleteTimer=timers.remove))
    found = []
    for times in ([400_000, 0, 200_000], [600_000, 800_000]):
        rows = pd.DataFrame({"arrival_ms": times, "temperature": [1.0, None, 3.0][: len(times)]})
        found += [row for part in stats.handleInputRows(("s",), iter([rows]), None) for row in part.to_dict("records")]
    assert [(r["at_ms"], r["cnt"]) for r in found if r["kind"] == "idle"] == [(60_000, 1), (260_000, 2), (460_000, 3), (660_000, 4)]
    assert timers == {860_000}
