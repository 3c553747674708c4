"""Jobs over saved detector runs against their brute-force reference SQL."""

from __future__ import annotations

import pytest

from svcwatch.plans import study_jobs as sj
from svcwatch.plans import study_sql as sql
from tests.frames import assert_same_rows, duck, spark_rows

CASES = [
    ("threshold_candidates_job", "THRESHOLD_CANDIDATES_SQL"),
    ("select_threshold_job", "SELECT_THRESHOLD_SQL"),
    ("apply_threshold_job", "APPLY_THRESHOLD_SQL"),
    ("classification_metrics_job", "CLASSIFICATION_METRICS_SQL"),
    ("average_precision_job", "AVERAGE_PRECISION_SQL"),
    ("incident_detections_job", "INCIDENT_DETECTIONS_SQL"),
    ("incident_metrics_job", "INCIDENT_METRICS_SQL"),
    ("evaluate_runs_job", "EVALUATE_RUNS_SQL"),
    ("refresh_study_metrics_job", "REFRESH_STUDY_METRICS_SQL"),
    ("alert_kpis_job", "ALERT_KPIS_SQL"),
    ("service_tier_alerts_job", "SERVICE_TIER_ALERTS_SQL"),
    ("tier_incident_recall_job", "TIER_INCIDENT_RECALL_SQL"),
    ("public_alerts_job", "PUBLIC_ALERTS_SQL"),
    ("alert_feed_job", "ALERT_FEED_SQL"),
    ("alert_episodes_job", "ALERT_EPISODES_SQL"),
    ("stack_runs_job", "STACK_RUNS_SQL"),
    ("read_saved_results_job", "READ_SAVED_RESULTS_SQL"),
    ("window_study_summary_job", "WINDOW_STUDY_SUMMARY_SQL"),
    ("event_study_summary_job", "EVENT_STUDY_SUMMARY_SQL"),
    ("recall_by_type_job", "RECALL_BY_TYPE_SQL"),
    ("recall_by_type_summary_job", "RECALL_BY_TYPE_SUMMARY_SQL"),
    ("metric_by_window_job", "METRIC_BY_WINDOW_SQL"),
    ("best_configuration_job", "BEST_CONFIGURATION_SQL"),
    ("delay_tradeoff_job", "DELAY_TRADEOFF_SQL"),
    ("representation_comparison_job", "REPRESENTATION_COMPARISON_SQL"),
    ("report_tables_job", "REPORT_TABLES_SQL"),
    ("pair_runs_job", "PAIR_RUNS_SQL"),
    ("paired_differences_job", "PAIRED_DIFFERENCES_SQL"),
    ("signed_rank_test_job", "SIGNED_RANK_TEST_SQL"),
    ("comparison_suite_job", "COMPARISON_SUITE_SQL"),
    ("scan_study_job", "SCAN_STUDY_SQL"),
    ("validate_run_configs_job", "VALIDATE_RUN_CONFIGS_SQL"),
]


@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, oracle):
    root = request.getfixturevalue(folder)
    df = getattr(sj, job)(spark, root)
    columns = [c for c in df.columns if c in duck(root).execute(getattr(sql, oracle) + " LIMIT 0").df().columns]
    assert_same_rows(df, root, getattr(sql, oracle), columns=columns, tol=1e-9)


def test_alert_feed_is_newest_first(spark, sf001):
    rows = spark_rows(sj.alert_feed_job(spark, sf001), ["window_end", "service"])
    assert rows == sorted(rows, key=lambda r: (-r[0].astype("int64"), r[1]))
