"""Jobs over saved detector runs: evaluation, studies, comparisons and reports.

They read ``experiment_runs``, ``detector_scores`` and ``comparisons`` from a
data folder. Cleaned score rows and refreshed run metrics are written once to
the checkpoint folder and read back, because several steps read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcwatch.operators import comparisons as cmp
from svcwatch.operators import configs
from svcwatch.operators import evaluation as ev
from svcwatch.operators import reports
from svcwatch.operators import studies as st
from svcwatch.schemas import RUN_METRICS_SCHEMA, STACKED_SCORES_SCHEMA
from svcwatch.session import materialize, new_work_dir
from svcwatch.sources.results import read_results, scan_study, write_results, write_study
from svcwatch.sources.tables import read_table


def scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detector_scores")


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "experiment_runs")


def comparisons(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comparisons")


def evaluation_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Kept runs and their cleaned score rows (written once, read many times)."""
    kept = materialize(ev.kept_runs(runs(spark, root)), "kept-runs")
    rows = materialize(ev.score_rows(scores(spark, root), kept), "score-rows")
    return kept, rows


def predictions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    kept, rows = evaluation_inputs(spark, root)
    thresholds = ev.select_threshold(rows, kept)
    return kept, ev.apply_threshold(rows, kept, thresholds), thresholds


def threshold_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    """Candidate thresholds of each run."""
    _, rows = evaluation_inputs(spark, root)
    return ev.threshold_candidates(rows)


def select_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    """Chosen threshold and validation F1 of each run."""
    kept, rows = evaluation_inputs(spark, root)
    return ev.select_threshold(rows, kept)


def apply_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    """The prediction table of every run's test rows."""
    _, preds, _ = predictions(spark, root)
    return preds.select(*ev.PREDICTION_COLUMNS)


def classification_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Test outcome counts and ratios of every run."""
    kept, preds, thresholds = predictions(spark, root)
    return ev.classification_metrics(preds, kept, thresholds)


def average_precision_job(spark: SparkSession, root: str) -> DataFrame:
    """Average precision of every run's test scores."""
    kept, rows = evaluation_inputs(spark, root)
    return ev.average_precision(rows, kept)


def incident_detections_job(spark: SparkSession, root: str) -> DataFrame:
    """Per run and incident: detected and delay."""
    _, preds, _ = predictions(spark, root)
    return ev.incident_detections(preds)


def incident_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Per run: incident count, detected, recall and mean delay."""
    kept, preds, _ = predictions(spark, root)
    return ev.incident_metrics(ev.incident_detections(preds), kept)


def evaluate_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """All run metrics in one pass."""
    kept, rows = evaluation_inputs(spark, root)
    return ev.evaluate_runs(rows, kept)


def alert_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    """Headline alert counts per run."""
    kept, preds, _ = predictions(spark, root)
    return ev.alert_kpis(preds, kept)


def public_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Publishable decisions without truth columns."""
    _, preds, _ = predictions(spark, root)
    return ev.public_alerts(preds)


def alert_feed_job(spark: SparkSession, root: str, run_id: int | None = None, show_truth: bool = False) -> DataFrame:
    """One run's alert feed, newest first; by default the smallest kept run_id."""
    kept, preds, _ = predictions(spark, root)
    if run_id is None:
        run_id = kept.agg(F.min("run_id")).first()[0]
    return ev.alert_feed(preds, run_id, show_truth)


def alert_episodes_job(spark: SparkSession, root: str, gap_seconds: int = 300) -> DataFrame:
    """Neighbouring alerts of each run and service, merged into episodes."""
    _, preds, _ = predictions(spark, root)
    return reports.alert_episodes(preds, gap_seconds)


def stack_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Every score row tagged with its run keys."""
    return st.stack_runs(scores(spark, root), runs(spark, root))


def refreshed_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Refreshed run metrics, computed once and read back."""
    kept, rows = evaluation_inputs(spark, root)
    metrics = ev.evaluate_runs(rows, kept)
    keyed = kept.select("run_id", "study_id", "representation", "window_seconds", "seed", "model").join(metrics, "run_id")
    return materialize(keyed.select(*[f.name for f in RUN_METRICS_SCHEMA.fields]), "run-metrics")


def refresh_study_metrics_job(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Recompute run metrics from saved scores, write them and both summaries to a new folder."""
    out = output_path or new_work_dir(spark, "refreshed-study")
    metrics = refreshed_metrics(spark, root)
    metrics.write.mode("errorifexists").parquet(f"{out}/all_runs")
    st.window_study_summary(metrics).write.mode("errorifexists").parquet(f"{out}/window_summary")
    st.event_study_summary(metrics).write.mode("errorifexists").parquet(f"{out}/event_summary")
    return spark.read.parquet(f"{out}/all_runs")


def window_study_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return st.window_study_summary(refreshed_metrics(spark, root))


def event_study_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return st.event_study_summary(refreshed_metrics(spark, root))


def recall_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    kept, preds, _ = predictions(spark, root)
    return st.recall_by_type(preds, kept)


def recall_by_type_summary_job(spark: SparkSession, root: str) -> DataFrame:
    kept, preds, _ = predictions(spark, root)
    return st.recall_by_type_summary(st.recall_by_type(preds, kept))


def metric_by_window_job(spark: SparkSession, root: str) -> DataFrame:
    return st.metric_by_window(refreshed_metrics(spark, root))


def best_configuration_job(spark: SparkSession, root: str) -> DataFrame:
    return st.best_configuration(st.window_study_summary(refreshed_metrics(spark, root)))


def delay_tradeoff_job(spark: SparkSession, root: str, model: str = "random_forest") -> DataFrame:
    return st.delay_tradeoff(st.window_study_summary(refreshed_metrics(spark, root)), model)


def representation_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    metrics = refreshed_metrics(spark, root)
    return st.representation_comparison(st.window_study_summary(metrics), st.event_study_summary(metrics))


def report_tables_job(spark: SparkSession, root: str) -> DataFrame:
    metrics = refreshed_metrics(spark, root)
    return st.report_tables(st.window_study_summary(metrics), st.event_study_summary(metrics))


def pairs(spark: SparkSession, root: str) -> DataFrame:
    return cmp.pair_runs(refreshed_metrics(spark, root), comparisons(spark, root))


def pair_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return pairs(spark, root)


def paired_differences_job(spark: SparkSession, root: str) -> DataFrame:
    return cmp.paired_differences(pairs(spark, root))


def signed_rank_test_job(spark: SparkSession, root: str) -> DataFrame:
    return cmp.signed_rank_test(pairs(spark, root))


def comparison_suite_job(spark: SparkSession, root: str) -> DataFrame:
    return cmp.comparison_suite(pairs(spark, root))


def read_saved_results_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write stacked runs as CSV, then read them back with the declared schema."""
    path = path or new_work_dir(spark, "saved-results")
    write_results(stack_runs_job(spark, root), path)
    return read_results(spark, path, STACKED_SCORES_SCHEMA)


def scan_study_job(spark: SparkSession, root: str, study_root: str | None = None) -> DataFrame:
    """Write refreshed metrics in run folders, then scan them back."""
    study_root = study_root or new_work_dir(spark, "study")
    write_study(refreshed_metrics(spark, root), study_root)
    return scan_study(spark, study_root)


def validate_run_configs_job(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Check every stored run configuration; write the valid ones as JSON."""
    table = runs(spark, root)
    configs.write_valid_configs(table, output_path or new_work_dir(spark, "run-configs"))
    return configs.validate_run_configs(table)


def score_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean test score per run and window end, by service."""
    _, preds, _ = predictions(spark, root)
    return ev.score_timeline(preds)


def service_tier_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Alert counts of each run per catalog tier and owner team."""
    _, preds, _ = predictions(spark, root)
    return ev.service_tier_alerts(preds, read_table(spark, root, "services"))


def tier_incident_recall_job(spark: SparkSession, root: str) -> DataFrame:
    """Incident recall and detection delay of each run per catalog tier."""
    _, preds, _ = predictions(spark, root)
    return ev.tier_incident_recall(preds, read_table(spark, root, "services"))
