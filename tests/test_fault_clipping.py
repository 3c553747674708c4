"""Fault injection clips the measurements of all events, through the whole job."""

from __future__ import annotations

from svcwatch.plans.telemetry_jobs import inject_faults_job
from tests.folders import data_folder, event, incident


def test_events_without_a_fault_are_clipped_too(spark):
    # Made-up measurements outside the bounds: a normal event, one of an incident without a severity, one without a CPU value.
    folder = data_folder(
        spark,
        [
            event(1, 0, response_time_ms=1e6, cpu_usage=0.25, memory_usage=1.0),
            event(2, 100, response_time_ms=5.0, cpu_usage=100.0, memory_usage=55.55555),
            event(3, 200, response_time_ms=1999.9996, status_code=503, log_level="ERROR"),
        ],
        [incident("I1", "a", 90, 110, severity=None)],
    )
    rows = {r.event_seq: r for r in inject_faults_job(spark, folder).collect()}
    assert (rows[1].response_time_ms, rows[1].cpu_usage, rows[1].memory_usage, rows[1].label) == (2000.0, 1.0, 5.0, 0)
    assert (rows[2].response_time_ms, rows[2].cpu_usage, rows[2].memory_usage, rows[2].label) == (40.0, 100.0, 55.556, 1)
    assert (rows[3].response_time_ms, rows[3].status_code, rows[3].log_level) == (2000.0, 503, "ERROR")
