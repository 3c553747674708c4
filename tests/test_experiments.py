"""End-to-end experiments on the smallest tables: exact data columns and count identities."""

from __future__ import annotations

import gc
import weakref

from pyspark.sql import functions as F

from svcwatch.models.detector import Detector
from svcwatch.plans import experiments as exp
from svcwatch.plans import telemetry_jobs as tj
from svcwatch.session import new_work_dir


def _identities(rows):
    for r in rows:
        assert r.true_positives + r.false_positives + r.false_negatives + r.true_negatives == r.test_windows
        assert r.true_positives + r.false_negatives == r.anomalous_windows
        assert r.detected_incidents <= r.incident_count
        if r.true_positives + r.false_positives:
            assert abs(r.precision - r.true_positives / (r.true_positives + r.false_positives)) < 1e-12


def test_window_experiment_writes_and_keeps_identities(spark, sf0001):
    out = new_work_dir(spark, "test-window-experiment")
    windows = tj.labelled_windows(spark, sf0001, 60)
    cfg = exp.ExperimentConfig(window_seconds=60, num_trees=30)
    rows = exp.window_experiment(spark, windows, cfg, out).collect()
    assert sorted(r.model for r in rows) == ["isolation_forest", "random_forest"]
    _identities(rows)
    split = tj.split_windows(spark, sf0001, 60).filter("split = 'test'")
    assert all(r.test_windows == split.count() for r in rows)
    assert all(r.anomalous_windows == split.filter("anomaly_label = 1").count() for r in rows)
    incidents = split.filter(F.col("incident_id").isNotNull()).select("incident_id").distinct().count()
    assert all(r.incident_count == incidents for r in rows)
    assert spark.read.parquet(f"{out}/predictions").count() == 2 * split.count()
    assert spark.read.text(f"{out}/config").count() == 1


def test_invalid_configuration_is_rejected(spark, sf0001):
    import pytest

    with pytest.raises(exp.InvalidConfigError):
        exp.validate_config(spark, exp.ExperimentConfig(train_fraction=0.9, validation_fraction=0.2))
    with pytest.raises(exp.InvalidConfigError):
        exp.validate_config(spark, exp.ExperimentConfig(window_seconds=7, tick_seconds=2))


def test_event_experiment_keeps_identities(spark, sf0001):
    rows = exp.event_experiment(spark, tj.labelled_events(spark, sf0001), exp.ExperimentConfig(num_trees=30)).collect()
    _identities(rows)
    assert len({r.test_windows for r in rows}) == 1


def test_study_is_extended_by_what_it_lacks(spark, sf0001):
    out = new_work_dir(spark, "test-study")
    events = tj.labelled_events(spark, sf0001)
    small = exp.ExperimentConfig(num_trees=5)
    keys = ("representation", "window_seconds", "seed", "model")

    def by_key(df):
        return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}

    first = by_key(exp.detection_study(spark, events, out, seeds=[42], window_lengths=[60], base=small))
    assert len(first) == 4
    rows = by_key(exp.extend_study(spark, events, out, seeds=[42, 7], window_lengths=[60], base=small))
    assert len(rows) == 8
    for key, row in rows.items():
        assert row.pop("added") == (key not in first)
        assert key not in first or row == first[key]
    for representation in ("service_window", "individual_event"):
        data = {(r["test_windows"], r["anomalous_windows"], r["incident_count"]) for k, r in rows.items() if k[0] == representation}
        assert len(data) == 1  # the seed drives the models only
    assert spark.read.parquet(f"{out}/window_summary").agg(F.sum("runs")).first()[0] == 4
    assert spark.read.parquet(f"{out}/predictions").count() == sum(r["test_windows"] for r in rows.values())
    again = exp.extend_study(spark, events, out, seeds=[42, 7], window_lengths=[60], base=small)
    assert again.filter("added").count() == 0 and again.count() == 8


def test_study_does_not_hold_the_detectors_of_all_runs(spark, sf0001, monkeypatch):
    fit, earlier, held = exp.fit_window_detectors, [], []

    def watched(*args):
        gc.collect()
        held.append(sum(ref() is not None for ref in earlier))
        detectors = fit(*args)
        earlier.extend(weakref.ref(d) for d in detectors.values())
        return detectors

    monkeypatch.setattr(exp, "fit_window_detectors", watched)
    out = new_work_dir(spark, "test-study-memory")
    runs = exp.detection_study(spark, tj.labelled_events(spark, sf0001), out, seeds=[42, 7], window_lengths=[60], base=exp.ExperimentConfig(num_trees=5), parallelism=1)
    assert held == [0, 0]
    stored = {(r.seed, r.model): r.threshold for r in runs.filter("window_seconds = 60").collect()}
    assert len(stored) == 4
    for (seed, model), threshold in stored.items():
        assert Detector.load(spark, f"{out}/detectors/window_60s/seed_{seed}/{model}").threshold == threshold
