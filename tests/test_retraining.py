"""Saved detectors: scoring by path, tests on later periods, replacement by a better one, and live decisions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from svcwatch.models.detector import MissingDetectorError
from svcwatch.plans import experiments as exp
from svcwatch.plans import model_jobs
from svcwatch.plans import telemetry_jobs as tj
from svcwatch.session import materialize, new_work_dir

SMALL = exp.ExperimentConfig(window_seconds=60, num_trees=10)


@pytest.fixture(scope="module")
def windows(spark, sf0001):
    return materialize(tj.labelled_windows(spark, sf0001, 60), "test-windows")


@pytest.fixture(scope="module")
def experiment(spark, windows):
    out = new_work_dir(spark, "test-saved")
    exp.window_experiment(spark, windows, SMALL, out)
    return out


def test_saved_detectors_score_as_in_their_experiment(spark, sf0001, experiment):
    paths = [f"{experiment}/detectors/{m}" for m in exp.MODEL_ORDER]
    decided = materialize(model_jobs.score_with_saved_detectors_job(spark, sf0001, paths), "test-decided")
    assert decided.count() == 2 * tj.window_features_job(spark, sf0001).count()
    stored = spark.read.parquet(f"{experiment}/predictions").select("model", "window_start", "service", F.col("anomaly_score").alias("s"), F.col("prediction").alias("p"))
    both = decided.join(stored, ["model", "window_start", "service"])
    assert both.count() == stored.count()
    assert both.where("abs(anomaly_score - s) > 1e-9 or prediction != p").count() == 0
    with pytest.raises(MissingDetectorError, match="nothing-here"):
        model_jobs.score_with_saved_detectors_job(spark, sf0001, [f"{experiment}/nothing-here"])
