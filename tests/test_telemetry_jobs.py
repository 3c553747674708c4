"""Telemetry jobs against their reference SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from svcwatch.plans import telemetry_jobs as tj
from svcwatch.plans import telemetry_sql as sql
from tests.frames import assert_same_rows

CASES = [
    ("load_telemetry_job", "LOAD_TELEMETRY_SQL", 1e-12),
    ("validate_events_job", "VALIDATE_EVENTS_SQL", 0),
    ("quarantine_summary_job", "QUARANTINE_SUMMARY_SQL", 0),
    ("clip_measurements_job", "CLIP_MEASUREMENTS_SQL", 1.5e-3),
    ("label_incidents_job", "LABEL_INCIDENTS_SQL", 1e-12),
    ("window_features_job", "WINDOW_FEATURES_SQL", 1e-9),
    ("window_truth_job", "WINDOW_TRUTH_SQL", 0),
    ("build_labelled_windows_job", "BUILD_LABELLED_WINDOWS_SQL", 1e-9),
    ("events_as_windows_job", "EVENTS_AS_WINDOWS_SQL", 0),
    ("select_features_job", "SELECT_FEATURES_SQL", 1e-9),
    ("temporal_split_job", "TEMPORAL_SPLIT_SQL", 0),
    ("normal_training_rows_job", "NORMAL_TRAINING_ROWS_SQL", 1e-9),
    ("event_split_job", "EVENT_SPLIT_SQL", 0),
    ("incident_conflicts_job", "INCIDENT_CONFLICTS_SQL", 1e-9),
    ("incident_split_audit_job", "INCIDENT_SPLIT_AUDIT_SQL", 0),
    ("parse_json_events_job", "PARSE_JSON_EVENTS_SQL", 1e-12),
    ("default_truth_job", "DEFAULT_TRUTH_SQL", 1e-12),
    ("catalog_coverage_job", "CATALOG_COVERAGE_SQL", 0),
    ("incident_coverage_job", "INCIDENT_COVERAGE_SQL", 0),
    ("incident_impact_job", "INCIDENT_IMPACT_SQL", 1e-9),
    ("feature_drift_job", "FEATURE_DRIFT_SQL", 1e-9),
    ("incident_log_patterns_job", "INCIDENT_LOG_PATTERNS_SQL", 1e-9),
]


@pytest.mark.parametrize("job,oracle,tol", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, oracle, tol):
    root = request.getfixturevalue(folder)
    df = getattr(tj, job)(spark, root)
    assert_same_rows(df, root, getattr(sql, oracle), tol=tol)
