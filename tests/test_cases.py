"""Hand-worked cases on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from svcwatch.operators import comparisons as cmp
from svcwatch.operators import evaluation as ev
from svcwatch.operators import quality, splits
from svcwatch.operators.incidents import incident_conflicts, inject_faults, label_events
from svcwatch.operators.windows import TruthAsFeatureError, build_labelled_windows, select_features
from svcwatch.sources.telemetry import MissingColumnsError, load_telemetry

T0 = dt.datetime(2026, 1, 1, 9, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


LABELLED = "event_seq long, timestamp timestamp, service string, response_time_ms double, cpu_usage double, memory_usage double, status_code int, log_level string, label int, incident_id string, anomaly_type string"


def test_window_features_and_truth(spark):
    rows = [
        (1, at(0), "a", 100.0, 10.0, 50.0, 200, "INFO", 0, None, "normal"),
        (2, at(5), "b", 70.0, 7.0, 45.0, 404, "INFO", 0, None, "normal"),
        (3, at(10), "a", 200.0, 20.0, 60.0, 429, "WARN", 1, "I2", "resource_pressure"),
        (4, at(20), "a", 300.0, 30.0, 70.0, 500, "ERROR", 1, "I1", "latency_degradation"),
        (5, at(29), "a", 400.0, 60.0, 80.0, 503, "WARN", 0, None, "normal"),
        (6, at(30), "a", 50.0, 5.0, 40.0, 200, "INFO", 0, None, "normal"),
    ]
    windows = {(r["window_start"], r["service"]): r for r in build_labelled_windows(spark.createDataFrame(rows, LABELLED), 30).collect()}
    assert len(windows) == 3
    w = windows[(at(0), "a")]
    assert (w.avg_response_time, w.max_response_time, w.avg_cpu_usage, w.max_cpu_usage) == (250.0, 400.0, 30.0, 60.0)
    assert (w.avg_memory_usage, w.max_memory_usage) == (65.0, 80.0)
    assert (w.error_rate, w.warn_rate, w.error_log_rate, w.log_count) == (0.5, 0.5, 0.25, 4)
    assert (w.anomaly_label, w.incident_id, w.anomaly_type) == (1, "I2", "resource_pressure")
    assert w.window_end == at(30)
    assert windows[(at(30), "a")].anomaly_label == 0 and windows[(at(30), "a")].anomaly_type == "normal"


def _scores(spark, split, scores, labels, run_id=1, incidents=None, starts=None):
    incidents = incidents or [None] * len(scores)
    starts = starts or [0] * len(scores)
    rows = [
        (run_id, split, at(s), at(s + 30), "a", inc, "normal" if inc is None else "x", y, float(v))
        for v, y, inc, s in zip(scores, labels, incidents, starts)
    ]
    schema = "run_id long, split string, window_start timestamp, window_end timestamp, service string, incident_id string, anomaly_type string, anomaly_label int, anomaly_score double"
    return spark.createDataFrame(rows, schema)


def test_threshold_and_row_metrics(spark):
    scores, labels = [0.9, 0.8, 0.7, 0.7, 0.4, 0.1], [1, 0, 1, 0, 1, 0]
    rows = _scores(spark, "validation", scores, labels).unionByName(_scores(spark, "test", scores, labels))
    kept = spark.createDataFrame([(1, "random_forest")], "run_id long, model string")
    chosen = ev.select_threshold(rows, kept).first()
    assert math.isclose(chosen.threshold, 0.115, rel_tol=1e-12)
    assert math.isclose(chosen.validation_f1, 0.75, rel_tol=1e-12)
    fixed = spark.createDataFrame([(1, 0.7)], "run_id long, threshold double")
    m = ev.classification_metrics(ev.apply_threshold(rows, kept, fixed), kept, fixed).first()
    assert (m.true_positives, m.false_positives, m.false_negatives, m.true_negatives) == (2, 2, 1, 1)
    assert math.isclose(m.precision, 0.5) and math.isclose(m.recall, 2 / 3)
    assert math.isclose(m.f1, 4 / 7) and math.isclose(m.false_positive_rate, 2 / 3)
    assert math.isclose(ev.average_precision(rows, kept).first().pr_auc, 0.7, rel_tol=1e-12)


def test_single_class_and_empty_runs(spark):
    rows = _scores(spark, "validation", [0.2, 0.3], [0, 0]).unionByName(_scores(spark, "test", [0.2], [0]))
    kept = spark.createDataFrame([(1, "m"), (2, "m")], "run_id long, model string")
    t = {r.run_id: r for r in ev.select_threshold(rows, kept).collect()}
    assert t[1].validation_f1 == 0.0 and math.isclose(t[1].threshold, 0.201, rel_tol=1e-9)
    assert (t[2].threshold, t[2].validation_f1) == (0.5, 0.0)
    assert {r.run_id: r.pr_auc for r in ev.average_precision(rows, kept).collect()} == {1: 0.0, 2: 0.0}
    metrics = {r.run_id: r for r in ev.evaluate_runs(rows, kept).collect()}
    assert metrics[2].test_windows == 0 and metrics[2].mean_detection_delay_seconds is None


def test_incident_metrics(spark):
    preds = spark.createDataFrame(
        [(1, "I1", at(0), at(30), 0), (1, "I1", at(30), at(60), 1), (1, "I2", at(60), at(90), 1), (1, "I3", at(90), at(120), 0)],
        "run_id long, incident_id string, window_start timestamp, window_end timestamp, prediction int",
    )
    kept = spark.createDataFrame([(1,), (2,)], "run_id long")
    m = {r.run_id: r for r in ev.incident_metrics(ev.incident_detections(preds), kept).collect()}
    assert (m[1].incident_count, m[1].detected_incidents) == (3, 2)
    assert math.isclose(m[1].incident_recall, 2 / 3) and m[1].mean_detection_delay_seconds == 45.0
    assert (m[2].incident_count, m[2].detected_incidents, m[2].incident_recall, m[2].mean_detection_delay_seconds) == (0, 0, 0.0, None)


@pytest.mark.parametrize("n,sizes", [(3, (1, 1, 1)), (4, (2, 1, 1)), (5, (3, 1, 1)), (10, (6, 2, 2)), (120, (72, 24, 24))])
def test_split_sizes(spark, n, sizes):
    rows = [(at(30 * i), s) for i in range(n) for s in ("a", "b")]
    df = splits.temporal_split(spark.createDataFrame(rows, "window_start timestamp, service string"))
    counts = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    assert (counts.get("train", 0) // 2, counts.get("validation", 0) // 2, counts.get("test", 0) // 2) == sizes
    assert df.groupBy("window_start").agg(F.count_distinct("split").alias("k")).filter("k > 1").count() == 0


def test_split_errors(spark):
    two = spark.createDataFrame([(at(0),), (at(30),)], "window_start timestamp")
    with pytest.raises(splits.SplitError):
        splits.temporal_split(two)
    with pytest.raises(splits.SplitError):
        splits.check_fractions(0.7, 0.3)
    with pytest.raises(splits.SplitError):
        splits.event_split(spark.createDataFrame([(at(0),)], "timestamp timestamp"))


@pytest.mark.parametrize(
    "diffs,stat,p",
    [
        ([1, 2, 3, 4, 5], 0.0, 0.0625),
        ([1, -2, 3, 4, 5], 2.0, 0.1875),
        ([0, 0, 0, 0, 0], 0.0, 1.0),
        ([0, 1, 2, 3, 4], 0.0, 0.125),
        ([1, -1, 2, 3, 4], 1.5, 0.1875),
    ],
)
def test_signed_rank(spark, diffs, stat, p):
    rows = [("c", "s", i, float(d), 0.0, float(d)) for i, d in enumerate(diffs)]
    pairs = spark.createDataFrame(rows, "comparison string, study_id string, seed int, first_f1 double, second_f1 double, difference double")
    r = cmp.signed_rank_test(pairs).first()
    assert math.isclose(r.wilcoxon_statistic, stat) and math.isclose(r.p_value_two_sided, p)


def test_signed_rank_matches_enumeration(spark):
    import itertools

    diffs = [0.3, -0.1, 0.2, 0.2, -0.05, 0.4, 0.15]
    pairs = spark.createDataFrame(
        [("c", "s", i, d, 0.0, d) for i, d in enumerate(diffs)],
        "comparison string, study_id string, seed int, first_f1 double, second_f1 double, difference double",
    )
    got = cmp.signed_rank_test(pairs).first()
    absd = sorted(abs(d) for d in diffs)
    ranks = {v: (absd.index(v) + 1 + len(absd) - absd[::-1].index(v)) / 2 for v in absd}
    w_plus = sum(ranks[abs(d)] for d in diffs if d > 0)
    w_minus = sum(ranks[abs(d)] for d in diffs if d < 0)
    w = min(w_plus, w_minus)
    m = len(diffs)
    below = sum(1 for signs in itertools.product([0, 1], repeat=m) if sum(k + 1 for k in range(m) if signs[k]) <= math.ceil(w))
    assert math.isclose(got.wilcoxon_statistic, w)
    assert math.isclose(got.p_value_two_sided, min(1.0, 2 * below / 2**m))


RAW = "event_seq long, timestamp timestamp, received_at timestamp, service string, instance string, event_type string, response_time_ms double, cpu_usage double, memory_usage double, status_code int, log_level string, message string"


def test_validation_rules_on_odd_rows(spark):
    # Made-up rows with deliberately broken fields.
    rows = [
        (1, at(0), at(1), "a", "i", "request", 100.0, 50.0, 50.0, 200, "INFO", "ok"),
        (2, at(0), at(1), " a ", "i", "", float("nan"), 100.0, 0.0, 600, "INFO\n", "m"),
        (3, None, at(1), "", "i", None, -1.0, 100.5, -0.1, 99, " info", "m"),
        (4, at(0), at(1), "a", "i", " ", 0.0, float("nan"), None, 599, "WARN", "m"),
        (4, at(0), at(1), "a", "i", " ", 0.0, float("nan"), None, 599, "WARN", "m"),
    ]
    errors = {r.event_seq: r.errors for r in quality.validate_events(spark.createDataFrame(rows, RAW)).collect()}
    assert errors[1] == []
    assert errors[2] == ["event_type", "log_level", "response_time_ms", "status_code"]
    assert errors[3] == ["cpu_usage", "event_type", "log_level", "memory_usage", "response_time_ms", "service", "status_code", "timestamp"]
    assert errors[4] == ["cpu_usage", "memory_usage"]
    assert quality.validate_events(spark.createDataFrame(rows, RAW)).count() == 5


def test_load_telemetry_requires_columns_and_dedups(spark):
    rows = [
        (7, at(0), at(5), "a", "i", "t", float("nan"), 1.0, 1.0, 200, "INFO", "m"),
        (7, at(0), at(2), "a", "i", "t", float("nan"), 1.0, 1.0, 200, "INFO", "m"),
        (8, None, at(2), "a", "i", "t", 1.0, 1.0, 1.0, 200, "INFO", "m"),
    ]
    df = spark.createDataFrame(rows, RAW)
    out = load_telemetry(df).collect()
    assert len(out) == 1 and out[0].response_time_ms is None
    with pytest.raises(MissingColumnsError) as err:
        load_telemetry(df.drop("status_code", "cpu_usage"))
    assert err.value.missing == ["cpu_usage", "status_code"]
    assert "event_type" in load_telemetry(df.drop("event_type")).columns


def test_clip_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(1, None, float("nan"), 4.0), (2, 2500.0, 0.5, 50.12345)], "event_seq long, response_time_ms double, cpu_usage double, memory_usage double")
    out = {r.event_seq: r for r in quality.clip_measurements(df).collect()}
    assert out[1].response_time_ms is None and math.isnan(out[1].cpu_usage) and out[1].memory_usage == 5.0
    assert (out[2].response_time_ms, out[2].cpu_usage, out[2].memory_usage) == (2000.0, 1.0, 50.123)


MANIFEST = "incident_id string, service string, anomaly_type string, start_time timestamp, end_time timestamp, severity double"


def test_labels_prefer_latest_start_and_ignore_bad_rows(spark):
    incidents = spark.createDataFrame(
        [
            ("I1", "a", "latency_degradation", at(0), at(100), 0.9),
            ("I2", "a", "resource_pressure", at(50), at(150), 0.8),
            ("I2", "a", "resource_pressure", at(50), at(150), 0.8),
            ("I3", "a", "other", at(200), at(190), 0.7),
            ("I4", "A", "latency_degradation", at(0), at(1000), 0.7),
        ],
        MANIFEST,
    )
    events = spark.createDataFrame([(1, at(10), "a"), (2, at(60), "a"), (3, at(150), "a"), (4, at(195), "a")], "event_seq long, timestamp timestamp, service string")
    got = {r.event_seq: (r.label, r.incident_id) for r in label_events(events, incidents).collect()}
    assert got == {1: (1, "I1"), 2: (1, "I2"), 3: (0, None), 4: (0, None)}
    conflicts = incident_conflicts(incidents, 60).collect()
    assert [(r.incident_id_a, r.incident_id_b, r.overlap, r.gap_between_seconds) for r in conflicts] == [("I1", "I2", True, -50.0)]


def test_conflict_gap_is_exclusive(spark):
    incidents = spark.createDataFrame(
        [("A", "s", "t", at(0), at(100), 1.0), ("B", "s", "t", at(160), at(200), 1.0), ("C", "s", "t", at(259), at(300), 1.0)], MANIFEST
    )
    got = [(r.incident_id_a, r.incident_id_b, r.gap_between_seconds) for r in incident_conflicts(incidents, 60).collect()]
    assert got == [("B", "C", 59.0)]


def test_fault_effects_follow_their_distributions(spark):
    n = 4000
    types = ["latency_degradation", "resource_pressure", "error_rate_increase", "partial_service_degradation"]
    rows = [
        (i, at(i), "a", 500.0, 40.0, 40.0, 200, "INFO", 1, f"I{i % 4}", types[i % 4], 1.0) for i in range(n)
    ] + [(n + i, at(i), "b", 500.0, 40.0, 40.0, 200, "INFO", 0, None, "normal", None) for i in range(200)]
    schema = LABELLED + ", severity double"
    df = spark.createDataFrame(rows, schema)
    out = inject_faults(df, seed=42)
    stats = {
        r.anomaly_type: r
        for r in out.groupBy("anomaly_type").agg(
            F.avg(F.col("response_time_ms") - 500).alias("rt"),
            F.avg(F.col("cpu_usage") - 40).alias("cpu"),
            F.avg(F.col("memory_usage") - 40).alias("mem"),
            F.avg((F.col("log_level") == "WARN").cast("double")).alias("warn"),
            F.avg((F.col("status_code") != 200).cast("double")).alias("status"),
        ).collect()
    }

    def near(got, want):
        return abs(got - want) <= 0.1 * abs(want)

    assert near(stats["latency_degradation"].rt, 400) and near(stats["latency_degradation"].warn, 0.65)
    assert near(stats["resource_pressure"].cpu, 40) and near(stats["resource_pressure"].mem, 30) and near(stats["resource_pressure"].warn, 0.55)
    assert near(stats["error_rate_increase"].status, 0.75) and near(stats["error_rate_increase"].warn, 0.45)
    assert near(stats["partial_service_degradation"].rt, 270) and near(stats["partial_service_degradation"].cpu, 22)
    assert near(stats["partial_service_degradation"].status, 0.55)
    normal = out.filter("label = 0").select("response_time_ms", "cpu_usage", "memory_usage", "status_code", "log_level").distinct().collect()
    assert [tuple(r) for r in normal] == [(500.0, 40.0, 40.0, 200, "INFO")]
    again = inject_faults(df.repartition(7), seed=42)
    assert out.exceptAll(again).count() == 0
    assert inject_faults(df, seed=7).exceptAll(out).count() > 0


def test_truth_columns_are_refused_as_features(spark):
    df = spark.createDataFrame([(at(0), "a", 1)], "window_start timestamp, service string, anomaly_label int")
    with pytest.raises(TruthAsFeatureError):
        select_features(df, ("service", "anomaly_label"))


def test_score_timeline_means_by_service(spark):
    preds = spark.createDataFrame(
        [(1, at(30), "a", 0.2), (1, at(30), "a", 0.4), (1, at(30), "b", 0.9), (1, at(60), "a", 0.1), (2, at(30), "a", 0.5)],
        "run_id long, window_end timestamp, service string, anomaly_score double",
    )
    rows = {(r.run_id, r.window_end): r.mean_score_by_service for r in ev.score_timeline(preds).collect()}
    assert rows[(1, at(30))] == {"a": pytest.approx(0.3), "b": 0.9}
    assert rows[(1, at(60))] == {"a": 0.1} and rows[(2, at(30))] == {"a": 0.5}
    wide = {(r.run_id, r.window_end): (r.a, r.b) for r in ev.score_timeline(preds, ["a", "b"]).collect()}
    assert wide[(1, at(60))] == (0.1, None)


def test_service_tier_alerts_group_by_catalog(spark):
    preds = spark.createDataFrame(
        [
            (1, "a", "I1", 1, 1),
            (1, "a", "I1", 1, 1),
            (1, "a", None, 0, 0),
            (1, "b", "I2", 1, 0),
            (1, " a", "I3", 1, 1),
            (1, None, None, 1, 0),
            (2, "c", "I4", 0, 1),
        ],
        "run_id long, service string, incident_id string, anomaly_label int, prediction int",
    )
    # "a" is listed twice and "c" has no owner team; " a" is a spelling variant outside the catalog.
    catalog = spark.createDataFrame(
        [("a", "critical", "core"), ("a", "standard", "core"), ("b", "critical", "core"), ("c", "batch", None)],
        "service string, tier string, owner_team string",
    )
    rows = {
        (r.run_id, r.tier, r.owner_team, r.catalogued): (r.services, r.completed_windows, r.alerts, r.anomalous_windows, r.incidents_alerted)
        for r in ev.service_tier_alerts(preds, catalog).collect()
    }
    assert rows == {
        (1, "critical", "core", True): (2, 4, 2, 3, 1),
        (1, None, None, False): (1, 2, 1, 2, 1),
        (2, "batch", None, True): (1, 1, 1, 0, 1),
    }


def test_tier_incident_recall_by_catalog_tier(spark):
    preds = spark.createDataFrame(
        [
            (1, at(0), at(30), "a", "I1", 0),
            (1, at(30), at(60), "a", "I1", 1),
            (1, at(0), at(30), "b", "I2", 0),
            (1, at(0), at(30), " a", "I3", 1),
            (1, at(60), at(90), "a", None, 1),
            (2, at(0), at(30), "c", "I4", 1),
        ],
        "run_id long, window_start timestamp, window_end timestamp, service string, incident_id string, prediction int",
    )
    # " a" is a spelling variant outside the catalog.
    catalog = spark.createDataFrame([("a", "critical"), ("b", "critical"), ("c", "batch")], "service string, tier string")
    rows = {
        (r.run_id, r.tier, r.catalogued): (r.incident_count, r.detected_incidents, r.incident_recall, r.mean_detection_delay_seconds)
        for r in ev.tier_incident_recall(preds, catalog).collect()
    }
    assert rows == {
        (1, "critical", True): (2, 1, 0.5, 60.0),
        (1, None, False): (1, 1, 1.0, 30.0),
        (2, "batch", True): (1, 1, 1.0, 30.0),
    }
