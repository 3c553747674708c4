"""Rows that must survive being written: saved results, quarantined events and the last windows of a stream."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from svcwatch.operators.evaluation import warn_without_positives
from svcwatch.plans import telemetry_jobs
from svcwatch.session import new_work_dir


def test_failing_events_are_quarantined_with_their_errors(spark, odd):
    path = new_work_dir(spark, "test-quarantine")
    checked = telemetry_jobs.validate_events_job(spark, odd, path)
    failing = sorted((r.event_seq, r.received_at, r.errors) for r in checked.collect() if r.errors)
    stored = spark.read.parquet(path).select("event_seq", "received_at", "errors").collect()
    assert failing and sorted((r.event_seq, r.received_at, r.errors) for r in stored) == failing


def test_every_run_without_positives_is_named(spark, caplog):
    runs = spark.createDataFrame([(i, i % 2) for i in range(60)], "run_id bigint, total_pos int")
    with caplog.at_level(logging.WARNING):
        warn_without_positives(runs)
    assert len(caplog.records) == 30
