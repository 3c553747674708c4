"""Feature importance, services left out of training, and jobs that use a saved detector."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from svcwatch.models.detector import Detector
from svcwatch.models.importance import feature_importance
from svcwatch.plans import experiments as exp
from svcwatch.plans import model_jobs
from svcwatch.plans import telemetry_jobs as tj
from svcwatch.session import materialize, new_work_dir

SMALL = exp.ExperimentConfig(window_seconds=60, num_trees=10)


@pytest.fixture(scope="module")
def experiment(spark, sf0001):
    out = new_work_dir(spark, "test-detectors")
    windows = materialize(tj.labelled_windows(spark, sf0001, 60), "test-windows")
    return out, exp.window_experiment(spark, windows, SMALL, out).collect(), windows


class ByCpu(Detector):
    """Made up for the test: the score is one feature."""

    def score(self, rows):
        return rows.withColumn("anomaly_score", F.col("max_cpu_usage"))


def test_only_features_that_a_detector_uses_matter(spark):
    rows = spark.range(40).selectExpr("timestamp_seconds(id) AS window_start", "'a' AS service", "double(id) AS max_cpu_usage", "double(id % 3) AS error_rate", "int(id >= 30) AS anomaly_label")
    detector = ByCpu("by_cpu", ("service",), ("max_cpu_usage", "error_rate"), 60, None)
    found = {r.feature: r for r in feature_importance({"m": detector}, rows).collect()}
    assert {r.pr_auc for r in found.values()} == {1.0} and len(found) == 3
    assert found["service"].importance == found["error_rate"].importance == 0.0
    assert 0.2 < found["max_cpu_usage"].importance < 0.9
    again = {r.feature: r.importance for r in feature_importance({"m": detector}, rows.repartition(3)).collect()}
    assert again == {f: r.importance for f, r in found.items()}


def test_importance_starts_from_the_experiments_precision(spark, sf0001, experiment):
    path, metrics, _ = experiment
    rows = model_jobs.feature_importance_job(spark, sf0001, f"{path}/detectors").collect()
    assert len(rows) == 22
    for m in metrics:
        assert [r.pr_auc for r in rows if r.model == m.model] == pytest.approx([m.pr_auc] * 11)
