"""Jobs that fit, save and apply detectors on the telemetry of a data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcwatch.models import features as feats
from svcwatch.models.detector import Detector, MissingDetectorError, deploy, fit_forest_detector, fit_isolation_detector
from svcwatch.models.importance import feature_importance
from svcwatch.models.random_forest import ForestSettings
from svcwatch.operators import splits
from svcwatch.operators.as_of import as_of_join
from svcwatch.operators.reports import reliability_report
from svcwatch.operators.sliding import sliding_features
from svcwatch.operators.windows import events_as_windows
from svcwatch.plans import experiments as exp
from svcwatch.plans import retraining
from svcwatch.plans import telemetry_jobs as tj
from svcwatch.schemas import EVENT_CATEGORICAL_FEATURES, EVENT_NUMERIC_FEATURES, WINDOW_MEASURES
from svcwatch.session import materialize, new_work_dir
from svcwatch.sources.tables import read_table
from svcwatch.streaming.scoring import decide

WINDOW_KEYS = ["window_start", "service"]


def _split_windows(spark: SparkSession, root: str, window_seconds: int = 60) -> DataFrame:
    return materialize(tj.split_windows(spark, root, window_seconds), "split-windows")


def _split_events(spark: SparkSession, root: str) -> DataFrame:
    events = events_as_windows(tj.labelled_events(spark, root))
    return materialize(splits.event_split(events), "split-events")


def encode_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Service one-hot vectors from the training vocabulary, for every window."""
    out = feats.encode_categories(_split_windows(spark, root))
    return out.select("window_start", "service", "split", "service_index", "encoded")


def standardize_job(spark: SparkSession, root: str) -> DataFrame:
    """Window measures z-scored with statistics of the normal training windows."""
    split = _split_windows(spark, root)
    stats = feats.standard_scaling(splits.normal_training_rows(split), WINDOW_MEASURES)
    return split.select("window_start", "service", "split", feats.standardized(stats).alias("z"))


def balanced_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """Class-balancing weights of the training windows."""
    train = _split_windows(spark, root).filter(F.col("split") == "train")
    return feats.balanced_weights(train).select("window_start", "service", "anomaly_label", "weight")


def _window_forest(spark: SparkSession, split: DataFrame, settings: ForestSettings = ForestSettings()) -> Detector:
    train = split.filter(F.col("split") == "train")
    return fit_forest_detector(train, ["service"], list(WINDOW_MEASURES), "anomaly_label", WINDOW_KEYS, 60, settings)


def window_random_forest_job(spark: SparkSession, root: str, detector_path: str | None = None) -> DataFrame:
    """Fit and save the window forest; score validation and test windows."""
    split = _split_windows(spark, root)
    detector = _window_forest(spark, split)
    detector.save(spark, detector_path or new_work_dir(spark, "window-forest"))
    return detector.score(split.filter(F.col("split") != "train")).select(*WINDOW_KEYS, "split", "anomaly_score")


def window_isolation_forest_job(spark: SparkSession, root: str, detector_path: str | None = None) -> DataFrame:
    """Fit and save the window isolation forest; score validation and test windows."""
    split = _split_windows(spark, root)
    train = split.filter(F.col("split") == "train")
    detector = fit_isolation_detector(train, splits.normal_training_rows(split), ["service"], list(WINDOW_MEASURES), WINDOW_KEYS, 60)
    detector.save(spark, detector_path or new_work_dir(spark, "window-isolation"))
    return detector.score(split.filter(F.col("split") != "train")).select(*WINDOW_KEYS, "split", "anomaly_score")


def event_random_forest_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the event forest on training events; score validation and test events."""
    split = _split_events(spark, root)
    train = split.filter(F.col("split") == "train")
    detector = fit_forest_detector(train, list(EVENT_CATEGORICAL_FEATURES), list(EVENT_NUMERIC_FEATURES), "label", ["event_seq"], None)
    return detector.score(split.filter(F.col("split") != "train")).select("event_seq", "split", "anomaly_score")


def event_isolation_forest_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the event isolation forest on normal training events; score the rest."""
    split = _split_events(spark, root)
    train = split.filter(F.col("split") == "train")
    detector = fit_isolation_detector(
        train, train.filter(F.col("label") == 0), list(EVENT_CATEGORICAL_FEATURES), list(EVENT_NUMERIC_FEATURES), ["event_seq"], None
    )
    return detector.score(split.filter(F.col("split") != "train")).select("event_seq", "split", "anomaly_score")


def _saved_window_detector(spark: SparkSession, root: str, kind: str, saved: str | None) -> tuple[str, DataFrame]:
    path = saved or new_work_dir(spark, f"detector-{kind}")
    if not saved:
        fit = window_random_forest_job if kind == "random_forest" else window_isolation_forest_job
        fit(spark, root, path)
    return path, tj.labelled_windows(spark, root, 60)


def score_random_forest_job(spark: SparkSession, root: str, detector_path: str | None = None) -> DataFrame:
    """Load a saved window forest, fitted here if no path is given, and score every window of the telemetry."""
    path, windows = _saved_window_detector(spark, root, "random_forest", detector_path)
    return Detector.load(spark, path).score(windows).select(*WINDOW_KEYS, "window_end", "anomaly_score")


def score_isolation_forest_job(spark: SparkSession, root: str, detector_path: str | None = None) -> DataFrame:
    """Load a saved isolation forest, fitted here if no path is given, and score every window of the telemetry."""
    path, windows = _saved_window_detector(spark, root, "isolation_forest", detector_path)
    return Detector.load(spark, path).score(windows).select(*WINDOW_KEYS, "window_end", "anomaly_score")


def detector_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Run a window experiment, then load and describe each saved detector.

    Also checks that a missing artifact is an error.
    """
    out = new_work_dir(spark, "detector-store")
    exp.window_experiment(spark, tj.labelled_windows(spark, root, 60), exp.ExperimentConfig(window_seconds=60), out)
    rows = []
    for model in exp.MODEL_ORDER:
        d = Detector.load(spark, f"{out}/detectors/{model}").describe()
        rows.append((model, d["kind"], float(d["threshold"]), d["features"], d["window_seconds"], f"{out}/detectors/{model}"))
    try:
        Detector.load(spark, f"{out}/detectors/absent")
        missing_is_error = False
    except MissingDetectorError:
        missing_is_error = True
    schema = "model string, kind string, threshold double, features array<string>, window_seconds int, path string"
    return spark.createDataFrame(rows, schema).withColumn("missing_artifact_is_error", F.lit(missing_is_error))


def window_experiment_job(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Both detectors on 60 s windows: one metrics row per model."""
    out = output_dir or new_work_dir(spark, "window-experiment")
    windows = tj.build_labelled_windows_job(spark, root, 60, f"{out}/windows")
    return exp.window_experiment(spark, windows, exp.ExperimentConfig(window_seconds=60), out)


def event_experiment_job(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Both detectors on individual events: one metrics row per model."""
    out = output_dir or new_work_dir(spark, "event-experiment")
    return exp.event_experiment(spark, tj.labelled_events(spark, root), exp.ExperimentConfig(), out)


def detection_study_job(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """The full study over the telemetry of the folder: one metrics row per run."""
    out = output_dir or new_work_dir(spark, "detection-study")
    return exp.detection_study(spark, tj.labelled_events(spark, root), out)


def extend_study_job(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """A study of one seed and window length, extended to two of each: one metrics row per run."""
    out = output_dir or new_work_dir(spark, "extended-study")
    events = materialize(tj.labelled_events(spark, root), "study-input")
    exp.detection_study(spark, events, out, seeds=[42], window_lengths=[30])
    return exp.extend_study(spark, events, out, seeds=[42, 7], window_lengths=[30, 60])


def score_with_saved_detectors_job(spark: SparkSession, root: str, detector_paths: list[str] | None = None) -> DataFrame:
    """Decisions of detectors given by their paths for all windows of the telemetry; the incident manifest isn't read.

    Without paths, a window experiment first saves the two that are used.
    """
    if detector_paths is None:
        out = new_work_dir(spark, "saved-detectors")
        window_experiment_job(spark, root, out)
        detector_paths = [f"{out}/detectors/{model}" for model in exp.MODEL_ORDER]
    detectors = [Detector.load(spark, path) for path in detector_paths]
    windows = {n: materialize(tj.window_features_job(spark, root, n), "windows") for n in {d.window_seconds for d in detectors}}
    columns = ["window_start", "window_end", "service", "anomaly_score", "threshold", "prediction"]
    decided = [decide(d, windows[d.window_seconds]).select(F.lit(d.kind).alias("model"), *columns) for d in detectors]
    return reduce(DataFrame.union, decided)


def saved_forest(spark: SparkSession, root: str, path: str | None) -> Detector:
    """The window forest saved at ``path``; without one, that of a window experiment on the folder's telemetry."""
    if path is None:
        out = new_work_dir(spark, "saved-detectors")
        window_experiment_job(spark, root, out)
        path = f"{out}/detectors/random_forest"
    return Detector.load(spark, path)


def sliding_detection_job(
    spark: SparkSession, root: str, detector_path: str | None = None, window_seconds: int = 60, slide_seconds: int = 15
) -> DataFrame:
    """Overlapping windows scored by a saved forest, so that a window boundary can't hide an incident."""
    detector = saved_forest(spark, root, detector_path)
    windows = sliding_features(tj.valid_telemetry(spark, root), window_seconds, slide_seconds)
    return decide(detector, windows).select(*windows.columns, "anomaly_score", "threshold", "prediction")


def event_alert_state_job(spark: SparkSession, root: str, detector_path: str | None = None) -> DataFrame:
    """Every event with the decision about its service that was in force when it happened."""
    detector = saved_forest(spark, root, detector_path)
    events = materialize(tj.valid_telemetry(spark, root).select("event_seq", "timestamp", "service", "status_code"), "events")
    decisions = decide(detector, tj.window_features_job(spark, root)).select("service", F.col("window_end").alias("decided_at"), "anomaly_score", "prediction")
    return as_of_join(events, materialize(decisions, "decisions"), "service", "timestamp", "decided_at", ["decided_at", "anomaly_score", "prediction"])


def reliability_report_job(spark: SparkSession, root: str, detector_path: str | None = None) -> DataFrame:
    """Traffic, failures, incidents and alerts of every service, team and tier, and overall."""
    detector = saved_forest(spark, root, detector_path)
    decided = materialize(decide(detector, tj.labelled_windows(spark, root)), "decided-windows")
    return reliability_report(decided, read_table(spark, root, "services"))


def feature_importance_job(spark: SparkSession, root: str, detectors_path: str | None = None) -> DataFrame:
    """What the two detectors saved under ``detectors_path`` lose on the test windows without each feature's order.

    Without a path, a window experiment first saves them.
    """
    if detectors_path is None:
        out = new_work_dir(spark, "saved-detectors")
        window_experiment_job(spark, root, out)
        detectors_path = f"{out}/detectors"
    detectors = {model: Detector.load(spark, f"{detectors_path}/{model}") for model in exp.MODEL_ORDER}
    return feature_importance(detectors, _split_windows(spark, root).where("split = 'test'"))


def unseen_service_evaluation_job(spark: SparkSession, root: str) -> DataFrame:
    """Both detectors tested on services left out of their training, one group of services after the other."""
    return retraining.unseen_services(spark, tj.build_labelled_windows_job(spark, root, 60))


def walk_forward_evaluation_job(spark: SparkSession, root: str) -> DataFrame:
    """Both detectors retrained on all windows so far and tested on the next period, four times."""
    return retraining.walk_forward(spark, tj.labelled_windows(spark, root, 60))


def retrain_detector_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Refit the detector deployed in ``store`` and keep the better one.

    Without a store, one is made with a detector that saw the telemetry up to two periods before the last.
    """
    windows = materialize(tj.labelled_windows(spark, root, 60), "labelled-windows")
    if store is None:
        store = new_work_dir(spark, "deployed")
        earlier = splits.fold_of_blocks(splits.time_blocks(windows, retraining.BLOCKS), retraining.BLOCKS - 3)
        deploy(spark, retraining.calibrated_forest(spark, earlier), store)
    return retraining.retrain_detector(spark, windows, store)
