"""Detectors, encoders and saved results, checked by property on rows built here."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from svcwatch.models import features as feats
from svcwatch.models.detector import Detector, MissingDetectorError, fit_forest_detector, fit_isolation_detector
from svcwatch.models.isolation_forest import IsolationSettings, fit_isolation_forest
from svcwatch.models.random_forest import ForestSettings, RandomForestModel, fit_random_forest
from svcwatch.schemas import WINDOW_MEASURES
from svcwatch.session import new_work_dir

T0 = dt.datetime(2026, 1, 1)
KEYS = ["window_start", "service"]


@pytest.fixture(scope="module")
def windows(spark):
    """Made-up windows: anomalous ones have high latency and error rates."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        for service in ("a", "b", "c"):
            bad = rng.random() < 0.08
            rt = rng.gauss(700 if bad else 250, 40)
            err = rng.uniform(0.3, 0.6) if bad else rng.uniform(0.0, 0.05)
            split = "train" if i < 360 else ("validation" if i < 480 else "test")
            rows.append(
                (T0 + dt.timedelta(seconds=30 * i), service, rt, rt * 1.5, rng.gauss(50, 5), 80.0, rng.gauss(60, 4), 70.0, err, err, err / 2,
                 rng.randint(1, 30), int(bad), split)
            )
    schema = "window_start timestamp, service string, " + ", ".join(f"{m} double" for m in WINDOW_MEASURES[:-1]) + ", log_count long, anomaly_label int, split string"
    return spark.createDataFrame(rows, schema).cache()


def test_forest_scores_are_probabilities_and_survive_save_and_load(spark, windows):
    train = windows.filter("split = 'train'")
    det = fit_forest_detector(train, ["service"], list(WINDOW_MEASURES), "anomaly_label", KEYS, 30, ForestSettings(num_trees=20))
    test = windows.filter("split = 'test'").union(windows.filter("split = 'test'").limit(5).withColumn("service", F.lit("unseen")))
    scored = det.score(test)
    stats = scored.groupBy("anomaly_label").agg(F.avg("anomaly_score").alias("m"), F.min("anomaly_score").alias("lo"), F.max("anomaly_score").alias("hi")).collect()
    by = {r.anomaly_label: r for r in stats}
    assert all(0.0 <= r.lo and r.hi <= 1.0 for r in stats)
    assert by[1].m > by[0].m + 0.3
    path = new_work_dir(spark, "test-forest")
    det.with_threshold(0.5).save(spark, path)
    loaded = Detector.load(spark, path)
    assert loaded.describe() == {"kind": "random_forest", "threshold": 0.5, "features": ["service", *WINDOW_MEASURES], "window_seconds": 30}
    again = loaded.score(test)
    assert scored.select(*KEYS, "anomaly_score").exceptAll(again.select(*KEYS, "anomaly_score")).count() == 0


def test_isolation_ranks_faults_above_normal_rows(spark, windows):
    train = windows.filter("split = 'train'")
    fit = train.filter("anomaly_label = 0")
    det = fit_isolation_detector(train, fit, ["service"], list(WINDOW_MEASURES), KEYS, 30, IsolationSettings(num_trees=50))
    scored = det.score(windows.filter("split != 'train'"))
    means = {r.anomaly_label: r.m for r in scored.groupBy("anomaly_label").agg(F.avg("anomaly_score").alias("m")).collect()}
    assert means[1] > means[0]
    above = det.score(fit).agg(F.avg((F.col("anomaly_score") > 0).cast("double"))).first()[0]
    assert 0.02 <= above <= 0.09
    path = new_work_dir(spark, "test-isolation")
    det.with_threshold(0.0).save(spark, path)
    again = Detector.load(spark, path).score(windows.filter("split != 'train'"))
    assert scored.select(*KEYS, "anomaly_score").exceptAll(again.select(*KEYS, "anomaly_score")).count() == 0


def test_missing_detector_is_an_error(spark):
    with pytest.raises(MissingDetectorError):
        Detector.load(spark, new_work_dir(spark, "absent"))


def test_encoding_uses_training_vocabulary(spark):
    df = spark.createDataFrame(
        [("b", "train"), ("a", "train"), (" a", "train"), ("z", "test"), ("a", "test")], "service string, split string"
    )
    out = {(r.service, r.split): r for r in feats.encode_categories(df).collect()}
    assert out[(" a", "train")].service_index == 0 and out[("a", "test")].service_index == 1
    assert out[("a", "test")].encoded == [0.0, 1.0, 0.0]
    assert out[("z", "test")].service_index is None and out[("z", "test")].encoded == [0.0, 0.0, 0.0]


def test_balanced_weights_give_classes_equal_mass(spark, windows):
    train = windows.filter("split = 'train'")
    out = feats.balanced_weights(train)
    mass = {r.anomaly_label: r.w for r in out.groupBy("anomaly_label").agg(F.sum("weight").alias("w")).collect()}
    n = train.count()
    assert abs(mass[0] - n / 2) < 1e-6 and abs(mass[1] - n / 2) < 1e-6


def test_scaling_uses_population_sd_and_guards_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x double, y double")
    stats = feats.standard_scaling(df, ["x", "y"])
    assert stats == {"x": (2.0, 1.0), "y": (5.0, 1.0)}
    z = [r.z for r in df.select(feats.standardized(stats).alias("z")).collect()]
    assert z == [[-1.0, 0.0], [1.0, 0.0]]


def test_isolation_forest_of_category_numbers_equals_one_hot_rows(spark):
    rng = random.Random(5)
    # Made-up rows: two categories of 40 and 3 values, numbered end to end, and two measures.
    rows = [(i, float(rng.randrange(40)), float(40 + rng.randrange(-1, 3)), rng.gauss(0, 1), rng.gauss(0, 2)) for i in range(800)]
    rows = [(i, a, -1.0 if b < 40 else b, x, y) for i, a, b, x, y in rows]
    hot = [(i, [float(f in (a, b)) for f in range(43)] + [x, y]) for i, a, b, x, y in rows]
    settings = IsolationSettings(num_trees=20)
    short = spark.createDataFrame([(i, list(values)) for i, *values in rows], "k long, x array<double>")
    model = fit_isolation_forest(short, "x", ["k"], settings, (40, 3))
    other = fit_isolation_forest(spark.createDataFrame(hot, "k long, x array<double>"), "x", ["k"], settings)
    assert model.nodes.equals(other.nodes) and set(model.nodes["feature"]) & set(range(43)) and model.offset == other.offset
    assert (model.raw_scores(np.array([r[1:] for r in rows])) == other.raw_scores(np.array([r[1] for r in hot]))).all()


def test_random_forest_of_category_numbers_equals_one_hot_rows(spark):
    rng = random.Random(6)
    # Made-up rows: two categories of 40 and 3 values, numbered end to end, a measure and labels that follow from them.
    rows = [(i, float(rng.randrange(40)), float(rng.choice([-1, 40, 41, 42])), rng.gauss(0, 1)) for i in range(3000)]
    rows = [(i, int((a < 4) != (x > 1) or b == 41 and x < -1), a, b, x) for i, a, b, x in rows]
    hot = [(i, y, [float(f in (a, b)) for f in range(43)] + [x]) for i, y, a, b, x in rows]
    settings, schema = ForestSettings(num_trees=30, max_depth=6), "k long, y int, x array<double>"
    short = spark.createDataFrame([(i, y, list(values)) for i, y, *values in rows], schema)
    model = fit_random_forest(short, "x", 1, "y", ["k"], settings, (40, 3))
    other = fit_random_forest(spark.createDataFrame(hot, schema), "x", 44, "y", ["k"], settings)
    again = fit_random_forest(short.repartition(5), "x", 1, "y", ["k"], settings, (40, 3))
    scores = model.scores(np.array([r[2:] for r in rows]))
    assert model.nodes.equals(again.nodes) and set(model.nodes["feature"]) & set(range(43))
    assert (scores == other.scores(np.array([r[2] for r in hot]))).all()
    label = np.array([r[1] for r in rows])
    assert ((scores >= 0.5) == label).mean() > 0.9


def test_random_forest_of_one_class_scores_nothing(spark):
    rows = spark.createDataFrame([(i, 1, [float(i)]) for i in range(5)], "k long, y int, x array<double>")
    assert fit_random_forest(rows, "x", 1, "y", ["k"]).scores(np.ones((2, 1))).tolist() == [0.0, 0.0]


def test_forest_saved_as_a_pipeline_still_scores(spark, windows):
    train = feats.with_category_text(windows.filter("split = 'train'"), ["service"]).withColumn("label", F.col("anomaly_label").cast("double"))
    forest = [VectorAssembler(inputCols=["service_vec", *WINDOW_MEASURES], outputCol="features"), RandomForestClassifier(numTrees=5)]
    pipeline = Pipeline(stages=feats.category_stages(["service"]) + forest).fit(train)
    path = new_work_dir(spark, "test-pipeline")
    Detector("random_forest", ("service",), tuple(WINDOW_MEASURES), 30, pipeline, 0.5).save(spark, path)
    means = {r.y: r.m for r in Detector.load(spark, path).score(windows).groupBy(F.col("anomaly_label").alias("y")).agg(F.avg("anomaly_score").alias("m")).collect()}
    assert means[1] > means[0] + 0.3


def test_rows_to_score_do_not_grow_with_the_number_of_categories(spark):
    rows = spark.createDataFrame([(f"s{i:03}", float(i)) for i in range(500)], "service string, m double")
    encoders = feats.fit_categories(rows.where("m < 499"), ["service"])
    found, numbers, sizes = feats.category_numbers(encoders, rows, ["service"])
    assert sizes == (499,) and len(numbers) == 1
    assert [r[0] for r in found.select(numbers[0]).collect()] == [*map(float, range(499)), -1.0]


def test_a_large_forest_is_loaded_without_an_object_for_each_value(spark, windows):
    inner, trees = 199, 300
    node, is_inner = np.tile(np.arange(2 * inner + 1), trees), np.tile(np.arange(2 * inner + 1) < inner, trees)
    columns = {"tree_id": np.repeat(np.arange(trees), 2 * inner + 1), "node_id": node, "feature": np.where(is_inner, node % 10, -1), "split": node / 7}
    columns |= {"left": np.where(is_inner, 2 * node + 1, -1), "right": np.where(is_inner, 2 * node + 2, -1), "path": node / 400}
    nodes, path = pd.DataFrame(columns), new_work_dir(spark, "large-forest")
    encoders = feats.fit_categories(windows, ["service"])
    forest = RandomForestModel(nodes, feats.vocabulary_sizes(encoders), ForestSettings())
    Detector("random_forest", ("service",), WINDOW_MEASURES, 30, encoders, 0.5, forest=forest, settings=ForestSettings().__dict__).save(spark, path)
    tracemalloc.start()
    loaded = Detector.load(spark, path).forest.nodes
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    pd.testing.assert_frame_equal(loaded.sort_values(["tree_id", "node_id"], ignore_index=True), nodes)
    assert peak < 200 * len(nodes)
