"""Small made-up data folders for tests worked out by hand."""

from __future__ import annotations

import datetime as dt

from svcwatch.schemas import TELEMETRY_SCHEMA
from svcwatch.session import new_work_dir

START = dt.datetime(2026, 3, 2, 12)
INCIDENTS = (
    "incident_id string, service string, anomaly_type string, start_time timestamp, end_time timestamp, severity double, opened_by string, summary string"
)
SERVICES = "service string, tier string, owner_team string, region string, instances int, created_at timestamp, decommissioned_at timestamp"


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def event(seq: int, seconds: float, service: str = "a", delay: float = 0.0, **other) -> dict:
    """A valid telemetry row dated ``seconds`` after START and received ``delay`` seconds later."""
    row = {
        "event_seq": seq, "timestamp": at(seconds), "received_at": at(seconds + delay), "service": service, "instance": f"{service}-1",
        "event_type": "request", "response_time_ms": 100.0, "cpu_usage": 10.0, "memory_usage": 50.0, "status_code": 200, "log_level": "INFO", "message": "ok",
    }
    return row | other


def incident(name: str, service: str, start: float, end: float | None, kind: str = "latency_degradation", severity: float | None = 0.8) -> tuple:
    return (name, service, kind, at(start), None if end is None else at(end), severity, "on-call", None)


def data_folder(spark, telemetry: list[dict] = (), incidents: list[tuple] = (), services: list[tuple] = ()) -> str:
    """A folder with these rows as its tables."""
    folder = new_work_dir(spark, "test-folder")
    names = [f.name for f in TELEMETRY_SCHEMA]
    rows = [tuple(r[n] for n in names) for r in telemetry]
    spark.createDataFrame(rows, TELEMETRY_SCHEMA).write.parquet(f"{folder}/telemetry.parquet")
    spark.createDataFrame(list(incidents), INCIDENTS).write.parquet(f"{folder}/incidents.parquet")
    spark.createDataFrame([(*s, "eu", 1, START, None) for s in services], SERVICES).write.parquet(f"{folder}/services.parquet")
    return folder
