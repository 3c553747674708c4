"""Detector experiments: one window run, one event run, and the full study.

A run fits both detectors on the training split, picks each threshold on
validation scores and evaluates test scores with the same grouped evaluation
that re-scores saved studies. Labelled windows of each length and the
labelled events are built once and shared by every seed of a study.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcwatch.models.detector import Detector, fit_forest_detector, fit_isolation_detector, set_threshold
from svcwatch.models.isolation_forest import IsolationSettings
from svcwatch.models.random_forest import ForestSettings
from svcwatch.operators import evaluation as ev
from svcwatch.operators import splits, studies
from svcwatch.operators.configs import config_errors, parse_config
from svcwatch.operators.windows import build_labelled_windows, events_as_windows
from svcwatch.schemas import (
    EVENT_CATEGORICAL_FEATURES,
    EVENT_NUMERIC_FEATURES,
    INDIVIDUAL_EVENT,
    SERVICE_WINDOW,
    WINDOW_MEASURES,
)
from svcwatch.session import materialize, new_work_dir
from svcwatch.sources.results import scan_study, write_study

MODEL_ORDER = ("random_forest", "isolation_forest")


class InvalidConfigError(ValueError):
    """An experiment configuration breaks a rule."""


@dataclass(frozen=True)
class ExperimentConfig:
    """Settings of one run. The window length default is 30 s."""

    window_seconds: int = 30
    train_fraction: float = 0.6
    validation_fraction: float = 0.2
    seed: int = 42
    contamination: float = 0.05
    num_trees: int = 300
    max_depth: int = 10
    min_rows_per_leaf: int = 2
    duration_seconds: int = 86400
    tick_seconds: int = 1

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)


def validate_config(spark: SparkSession, config: ExperimentConfig) -> None:
    """Reject a configuration that breaks a run-configuration rule."""
    errors = spark.createDataFrame([(config.to_json(),)], "config_json string").select(config_errors(parse_config()).alias("e")).first()["e"]
    if config.window_seconds is None or config.window_seconds <= 0:
        errors = list(errors) + ["window_seconds"]
    if errors:
        raise InvalidConfigError("invalid configuration: " + ", ".join(errors))


def forest_settings(config: ExperimentConfig) -> ForestSettings:
    return ForestSettings(num_trees=config.num_trees, max_depth=config.max_depth, min_rows_per_leaf=config.min_rows_per_leaf, seed=config.seed)


def _isolation(config: ExperimentConfig) -> IsolationSettings:
    return IsolationSettings(num_trees=config.num_trees, contamination=config.contamination, seed=config.seed)


def _fit_both(fit_forest, fit_isolation) -> dict:
    """Fit both detectors at once.

    The fits are independent Spark jobs over the same training rows; the
    forest runs many small per-level stages, so submitting the isolation
    forest beside it keeps the cluster busy instead of idling between them.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        forest = pool.submit(fit_forest)
        isolation = pool.submit(fit_isolation)
        return {"random_forest": forest.result(), "isolation_forest": isolation.result()}


def fit_window_detectors(split: DataFrame, config: ExperimentConfig) -> dict[str, Detector]:
    """Both detectors, fitted on the training windows of ``split``."""
    train, normal = split.filter(F.col("split") == "train"), splits.normal_training_rows(split)
    keys, measures = ["window_start", "service"], list(WINDOW_MEASURES)
    return _fit_both(
        lambda: fit_forest_detector(train, ["service"], measures, "anomaly_label", keys, config.window_seconds, forest_settings(config)),
        lambda: fit_isolation_detector(train, normal, ["service"], measures, keys, config.window_seconds, _isolation(config)),
    )


def fit_event_detectors(split: DataFrame, config: ExperimentConfig) -> dict[str, Detector]:
    """Both detectors, fitted on the training events of ``split``."""
    train, normal = split.filter(F.col("split") == "train"), splits.normal_training_rows(split, "label")
    keys, cats, nums = ["event_seq"], list(EVENT_CATEGORICAL_FEATURES), list(EVENT_NUMERIC_FEATURES)
    return _fit_both(
        lambda: fit_forest_detector(train, cats, nums, "label", keys, None, forest_settings(config)),
        lambda: fit_isolation_detector(train, normal, cats, nums, keys, None, _isolation(config)),
    )


def score_rows(scored: DataFrame, run_id: int) -> DataFrame:
    """Scored windows as rows of the run ``run_id``."""
    return scored.select(F.lit(run_id).cast("bigint").alias("run_id"), *[c for c in ev.SCORE_COLUMNS if c != "run_id"])


def _evaluate(spark: SparkSession, scored_by_model: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Thresholds on validation, then test metrics, for each model's scores."""
    runs = spark.createDataFrame([(i, m) for i, m in enumerate(MODEL_ORDER) if m in scored_by_model], "run_id bigint, model string")
    rows = None
    for i, m in enumerate(MODEL_ORDER):
        if m in scored_by_model:
            part = score_rows(scored_by_model[m], i)
            rows = part if rows is None else rows.unionByName(part)
    rows = materialize(rows, "run-scores")
    thresholds = ev.select_threshold(rows, runs)
    predictions = ev.apply_threshold(rows, runs, thresholds)
    metrics = ev.evaluate_runs(rows, runs, thresholds).join(runs, "run_id")
    return metrics.select("model", *ev.RUN_METRICS), predictions, thresholds


def _write_outputs(metrics: DataFrame, predictions: DataFrame, config: ExperimentConfig, output_dir: str | None) -> DataFrame:
    if output_dir is None:
        return metrics
    metrics = materialize(metrics, "run-metrics")
    metrics.write.mode("overwrite").parquet(f"{output_dir}/metrics")
    predictions.select(*ev.PREDICTION_COLUMNS).write.mode("overwrite").partitionBy("model").parquet(f"{output_dir}/predictions")
    metrics.sparkSession.createDataFrame([(config.to_json(),)], "config string").coalesce(1).write.mode("overwrite").text(f"{output_dir}/config")
    return metrics


def window_experiment(
    spark: SparkSession, windows: DataFrame, config: ExperimentConfig, output_dir: str | None = None, save_detectors: bool = True
) -> DataFrame:
    """Fit, calibrate and evaluate both detectors on labelled windows of one length.

    Writes (when ``output_dir`` is given) the test predictions per model, the
    run metrics, the configuration as JSON and each detector with its
    threshold, feature list and window length.
    """
    validate_config(spark, config)
    split = materialize(splits.temporal_split(windows, config.train_fraction, config.validation_fraction), "window-split")
    detectors = fit_window_detectors(split, config)
    scored = {m: d.score(split.filter(F.col("split") != "train")) for m, d in detectors.items()}
    metrics, predictions, thresholds = _evaluate(spark, scored)
    if output_dir is not None and save_detectors:
        chosen = {r["run_id"]: r["threshold"] for r in thresholds.collect()}
        for i, m in enumerate(MODEL_ORDER):
            detectors[m].with_threshold(chosen[i]).save(spark, f"{output_dir}/detectors/{m}")
    return _write_outputs(metrics, predictions, config, output_dir)


def event_experiment(spark: SparkSession, labelled_events: DataFrame, config: ExperimentConfig, output_dir: str | None = None) -> DataFrame:
    """The same comparison on individual events as zero-length windows; saves no detector."""
    events = events_as_windows(labelled_events)
    split = materialize(splits.event_split(events, config.train_fraction, config.validation_fraction), "event-split")
    detectors = fit_event_detectors(split, config)
    scored = {m: d.score(split.filter(F.col("split") != "train")) for m, d in detectors.items()}
    metrics, predictions, _ = _evaluate(spark, scored)
    return _write_outputs(metrics, predictions, config, output_dir)


STUDY_SEEDS = (42, 7, 123, 2024, 99)
STUDY_WINDOWS = (15, 30, 60)


STUDY_KEYS = ("representation", "window_seconds", "seed", "model")


def _study_runs(seeds, window_lengths) -> list[tuple[str, int | None, int]]:
    """Representation, window length and seed of each fit of a study."""
    return [(SERVICE_WINDOW, n, s) for n in window_lengths for s in seeds] + [(INDIVIDUAL_EVENT, None, s) for s in seeds]


def _run_study(spark: SparkSession, labelled_events: DataFrame, output_dir: str, tasks, base: ExperimentConfig, parallelism: int, study_id: str) -> None:
    """Fit and evaluate ``tasks`` and store their metrics, configurations, test predictions and window detectors.

    Windows and splits depend on the data alone, so each is built once for all
    seeds. Fits are independent Spark jobs, a few at once; their scores are
    written to one table, which a single grouped evaluation then reads.
    Each window detector is saved as soon as it has scored and gets its
    threshold at the end, so the driver never holds those of all runs.
    """
    events = materialize(labelled_events, "study-events")
    split: dict[int | None, DataFrame] = {}
    for n in dict.fromkeys(n for _, n, _ in tasks):
        config = base if n is None else replace(base, window_seconds=n)
        validate_config(spark, config)
        part = (config.train_fraction, config.validation_fraction)
        split[n] = materialize(
            splits.event_split(events_as_windows(events), *part) if n is None else splits.temporal_split(build_labelled_windows(events, n), *part), "study-split"
        )
    configs = [replace(base, seed=seed) if n is None else replace(base, window_seconds=n, seed=seed) for _, n, seed in tasks]
    scores = new_work_dir(spark, "study-scores")

    def saved(i: int, model: str) -> str:
        return f"{output_dir}/detectors/window_{tasks[i][1]}s/seed_{tasks[i][2]}/{model}"

    def fit(i: int) -> None:
        n = tasks[i][1]
        detectors = (fit_event_detectors if n is None else fit_window_detectors)(split[n], configs[i])
        holdout = split[n].filter(F.col("split") != "train")
        for k, model in enumerate(MODEL_ORDER):
            score_rows(detectors[model].score(holdout), len(MODEL_ORDER) * i + k).write.parquet(f"{scores}/fit={i}/{model}")
            if n is not None:
                detectors[model].save(spark, saved(i, model))

    with ThreadPoolExecutor(max_workers=max(1, int(parallelism))) as pool:
        list(pool.map(fit, range(len(tasks))))
        runs = spark.createDataFrame(
            [(len(MODEL_ORDER) * i + k, *task, model, configs[i].to_json()) for i, task in enumerate(tasks) for k, model in enumerate(MODEL_ORDER)],
            "run_id bigint, representation string, window_seconds int, seed int, model string, config_json string",
        )
        rows = spark.read.option("recursiveFileLookup", "true").parquet(scores)
        thresholds = ev.select_threshold(rows, runs)
        chosen = {r["run_id"]: r["threshold"] for r in thresholds.collect()}

        def calibrate(i: int) -> None:
            for k, model in enumerate(MODEL_ORDER):
                if tasks[i][1] is not None:
                    set_threshold(spark, saved(i, model), chosen[len(MODEL_ORDER) * i + k])

        list(pool.map(calibrate, range(len(tasks))))
    keyed = runs.withColumn("study_id", F.lit(study_id))
    predictions = ev.apply_threshold(rows, runs, thresholds).select(*ev.PREDICTION_COLUMNS).drop("model")
    write_study(predictions.join(keyed.drop("config_json"), "run_id").drop("run_id"), f"{output_dir}/predictions")
    write_study(keyed.join(ev.evaluate_runs(rows, runs, thresholds), "run_id").drop("run_id"), f"{output_dir}/all_runs")


def _stored_runs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Metrics of all runs of a study, after rebuilding both summaries over them."""
    stored = scan_study(spark, f"{output_dir}/all_runs")
    studies.window_study_summary(stored).write.mode("overwrite").parquet(f"{output_dir}/window_summary")
    studies.event_study_summary(stored).write.mode("overwrite").parquet(f"{output_dir}/event_summary")
    return stored.select(*STUDY_KEYS, *ev.RUN_METRICS)


def detection_study(
    spark: SparkSession,
    labelled_events: DataFrame,
    output_dir: str,
    seeds=STUDY_SEEDS,
    window_lengths=STUDY_WINDOWS,
    base: ExperimentConfig = ExperimentConfig(),
    parallelism: int = 4,
    study_id: str = "study",
) -> DataFrame:
    """Every seed times (each window length plus individual events) times both models.

    The seed drives the models only; every run reads the same events, so runs
    paired by seed share their data. Metrics, each with its run's
    configuration, and test predictions are stored in folders by run keys, and
    a rerun replaces only its own keys. Both summaries cover all stored runs,
    which are also what is returned.
    """
    _run_study(spark, labelled_events, output_dir, _study_runs(seeds, window_lengths), base, parallelism, study_id)
    return _stored_runs(spark, output_dir)


def extend_study(
    spark: SparkSession,
    labelled_events: DataFrame,
    output_dir: str,
    seeds,
    window_lengths,
    base: ExperimentConfig = ExperimentConfig(),
    parallelism: int = 4,
    study_id: str = "study",
) -> DataFrame:
    """Add what a stored study lacks of these seeds and window lengths; ``added`` marks the new runs.

    Stored runs are neither fitted nor written again.
    """
    held = {(r[0], r[1], r[2]) for r in scan_study(spark, f"{output_dir}/all_runs").select(*STUDY_KEYS[:3]).distinct().collect()}
    lacking = [task for task in _study_runs(seeds, window_lengths) if task not in held]
    if lacking:
        _run_study(spark, labelled_events, output_dir, lacking, base, parallelism, study_id)
    new = spark.createDataFrame(lacking, "r string, w int, s int")
    same = (F.col("representation") == F.col("r")) & F.col("window_seconds").eqNullSafe(F.col("w")) & (F.col("seed") == F.col("s"))
    runs = _stored_runs(spark, output_dir).join(new, same, "left")
    return runs.select(*STUDY_KEYS, F.col("r").isNotNull().alias("added"), *ev.RUN_METRICS)
