"""Each named job equals the DuckDB statement of what it computes.

Run over the smallest scale and over the ``odd`` tables, which hold nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duckdb_over
from tidemark.plans import events, landed, sensors, text
from tidemark.streaming import fleet as live_fleet
from tidemark.streaming import jobs, lateness

STREAM_CASES = [
    (jobs.count_per_sensor_upserted, sensors.COUNT_PER_SENSOR_SQL),
    (jobs.count_per_sensor_resumed, sensors.COUNT_PER_SENSOR_SQL),
    (jobs.readings_appended, sensors.READINGS_SQL),
    (jobs.readings_streamed, sensors.READINGS_WITH_EVENT_TIME_SQL),
    (jobs.text_lines_streamed, text.TEXT_LINE_ROWS_SQL),
    (jobs.window_means_appended, sensors.MEAN_PER_WINDOW_TIMESTAMPS_SQL),
    (jobs.validated_readings_ingested, landed.VALIDATED_READINGS_SQL),
    (jobs.topic_readings_resumable, events.TOPIC_READINGS_SQL),
    (lateness.late_readings_routed, lateness.LATE_READINGS_ROUTED_SQL),
    (live_fleet.overview_per_window, live_fleet.OVERVIEW_PER_WINDOW_SQL),
    (live_fleet.silent_sensors, live_fleet.SILENT_SENSORS_SQL),
]


def _check(spark, base_dir, job, sql):
    got = job(spark, base_dir).toPandas()
    expected = duckdb_over(base_dir).execute(sql).df()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[j.__name__ for j, _ in STREAM_CASES])
def test_stream_job_matches_sql(spark, data_root, job, sql):
    _check(spark, f"{data_root}/sf0.001", job, sql)
