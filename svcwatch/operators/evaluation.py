"""Evaluation of detector runs from their saved validation and test scores.

Every operator is grouped by ``run_id``, so one pass evaluates a whole study.
Order-dependent steps (quantile candidates, threshold bins, average
precision) first collapse rows to one per ``(run, score)`` and then use the
range-partitioned running sums of ``svcwatch.operators.ordered``, so one run
holding most of the rows is still spread over many tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svcwatch.functions.expressions import safe_ratio, seconds_between
from svcwatch.operators.ordered import running_sums
from svcwatch.schemas import RUN_KEYS
from svcwatch.session import materialize

log = logging.getLogger(__name__)

SCORE_COLUMNS = (
    "run_id",
    "split",
    "window_start",
    "window_end",
    "service",
    "incident_id",
    "anomaly_type",
    "anomaly_label",
    "anomaly_score",
)

# Quantile probabilities of the threshold candidates: 199 evenly spaced
# values from 0.01 to 0.99.
N_CANDIDATES = 199
FIRST_PROBABILITY = 0.01
LAST_PROBABILITY = 0.99
PROBABILITY_STEP = (LAST_PROBABILITY - FIRST_PROBABILITY) / (N_CANDIDATES - 1)

# Threshold of a run that has no validation rows.
FALLBACK_THRESHOLD = 0.5


def kept_runs(runs: DataFrame) -> DataFrame:
    """Succeeded runs, one per run keys: the latest start, then the larger ``run_id``.

    ``window_seconds`` is null for event runs; window partitioning groups
    nulls together, so equal keys compare null-safely.
    """
    latest = Window.partitionBy(*RUN_KEYS).orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc())
    return (
        runs.filter(F.col("status") == "succeeded")
        .withColumn("_pick", F.row_number().over(latest))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
    )


def score_rows(scores: DataFrame, kept: DataFrame) -> DataFrame:
    """Score rows of kept runs: exact duplicates once, null or NaN scores dropped."""
    s = F.col("anomaly_score")
    return (
        scores.select(*SCORE_COLUMNS)
        .filter(s.isNotNull() & ~F.isnan(s))
        .join(kept.select("run_id"), "run_id", "left_semi")
        .distinct()
    )


def _positive() -> Column:
    return F.col("anomaly_label") == 1


def _score_counts(rows: DataFrame) -> DataFrame:
    """One row per (run, distinct score) with positive and negative counts."""
    return rows.groupBy("run_id", "anomaly_score").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_positive()).alias("pos"),
        F.count_if(~_positive()).alias("neg"),
    )


def _lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation computed from the nearer end, as NumPy does."""
    diff = b - a
    return F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def _probability(i: Column) -> Column:
    return F.when(i == N_CANDIDATES - 1, F.lit(LAST_PROBABILITY)).otherwise(i.cast("double") * F.lit(PROBABILITY_STEP) + F.lit(FIRST_PROBABILITY))


def threshold_candidates(rows: DataFrame) -> DataFrame:
    """Distinct interpolated quantiles of each run's validation scores.

    For ``p_i = 0.01 + i * 0.98 / 198`` the quantile sits at zero-based
    position ``(n - 1) * p_i`` of the sorted scores. Scores are collapsed to
    (run, score, count) and given running counts, so each row knows the
    positions it covers; a row only emits the few quantile indices whose
    neighbouring positions it holds.
    """
    counts = _score_counts(rows.filter(F.col("split") == "validation")).select("run_id", "anomaly_score", "n")
    ranked = running_sums(counts, ["run_id"], [F.col("anomaly_score").asc()], ["n"])
    sizes = counts.groupBy("run_id").agg(F.sum("n").alias("total"))
    ranked = ranked.join(sizes, "run_id")
    first = F.col("run_n") - F.col("n")
    last = F.col("run_n") - F.lit(1)
    span = (F.col("total") - 1).cast("double")
    # Quantile indices whose interpolation positions may touch [first - 1, last + 1].
    lo_i = F.floor((F.try_divide((first - 1).cast("double"), span) - FIRST_PROBABILITY) / PROBABILITY_STEP) - 1
    hi_i = F.ceil((F.try_divide((last + 1).cast("double"), span) - FIRST_PROBABILITY) / PROBABILITY_STEP) + 1
    lo_i = F.when(F.col("total") == 1, 0).otherwise(F.greatest(lo_i, F.lit(0)))
    hi_i = F.when(F.col("total") == 1, N_CANDIDATES - 1).otherwise(F.least(hi_i, F.lit(N_CANDIDATES - 1)))
    idx = F.when(lo_i <= hi_i, F.sequence(lo_i.cast("int"), hi_i.cast("int"))).otherwise(F.array().cast("array<int>"))
    exploded = ranked.select("run_id", "anomaly_score", "total", first.alias("first"), last.alias("last"), F.explode(idx).alias("i"))
    pos = span * _probability(F.col("i"))
    k = F.floor(pos)
    covers_k = (F.col("first") <= k) & (k <= F.col("last"))
    covers_next = (F.col("first") <= k + 1) & (k + 1 <= F.col("last"))
    marked = exploded.select(
        "run_id",
        "i",
        (pos - k).alias("g"),
        F.when(covers_k, F.col("anomaly_score")).alias("x_lo"),
        F.when(covers_next, F.col("anomaly_score")).alias("x_hi"),
    ).filter(F.col("x_lo").isNotNull() | F.col("x_hi").isNotNull())
    per_i = marked.groupBy("run_id", "i").agg(F.max("x_lo").alias("x_lo"), F.max("x_hi").alias("x_hi"), F.max("g").alias("g"))
    value = F.when(F.col("x_hi").isNull(), F.col("x_lo")).otherwise(_lerp(F.col("x_lo"), F.col("x_hi"), F.col("g")))
    return per_i.select("run_id", value.alias("threshold")).filter(F.col("threshold").isNotNull()).distinct()


def select_threshold(rows: DataFrame, kept: DataFrame, candidates: DataFrame | None = None, warn: bool = True) -> DataFrame:
    """The candidate with the best validation F1 per run; the lowest wins a tie.

    A row predicts 1 for every candidate at or below its score, so each
    distinct score is placed in the bin of the largest candidate not above it
    (a running count over candidates and scores merged in order), the bins are
    counted, and reverse running sums over at most 199 bins per run give the
    outcome counts of every candidate. Runs without validation rows get 0.5
    and F1 0.
    """
    candidates = candidates if candidates is not None else threshold_candidates(rows)
    val = _score_counts(rows.filter(F.col("split") == "validation"))
    merged = candidates.select(
        "run_id", F.col("threshold").alias("v"), F.lit(0).alias("kind"), F.lit(1).alias("is_cand"), F.lit(0).cast("bigint").alias("pos"), F.lit(0).cast("bigint").alias("neg")
    ).unionByName(
        val.select("run_id", F.col("anomaly_score").alias("v"), F.lit(1).alias("kind"), F.lit(0).alias("is_cand"), "pos", "neg")
    )
    binned = running_sums(merged, ["run_id"], [F.col("v").asc(), F.col("kind").asc()], ["is_cand"])
    bins = binned.filter(F.col("kind") == 1).groupBy("run_id", F.col("run_is_cand").alias("j")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    totals = val.groupBy("run_id").agg(F.sum("pos").alias("total_pos"))
    numbered = candidates.withColumn("j", F.row_number().over(Window.partitionBy("run_id").orderBy("threshold")))
    per_cand = numbered.join(bins, ["run_id", "j"], "left").fillna(0, subset=["pos", "neg"])
    from_top = Window.partitionBy("run_id").orderBy(F.col("j").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_cand = per_cand.withColumns({"tp": F.sum("pos").over(from_top), "fp": F.sum("neg").over(from_top)}).join(totals, "run_id")
    fn = F.col("total_pos") - F.col("tp")
    f1 = safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + fn)
    best = Window.partitionBy("run_id").orderBy(F.col("validation_f1").desc(), F.col("threshold").asc())
    chosen = (
        per_cand.select("run_id", "threshold", f1.alias("validation_f1"), "total_pos")
        .withColumn("_best", F.row_number().over(best))
        .filter(F.col("_best") == 1)
    )
    out = kept.select("run_id").join(chosen, "run_id", "left").select(
        "run_id",
        F.coalesce(F.col("threshold"), F.lit(FALLBACK_THRESHOLD)).alias("threshold"),
        F.coalesce(F.col("validation_f1"), F.lit(0.0)).alias("validation_f1"),
        "total_pos",
    )
    if warn:
        # Written once so the warning and the callers read the same result.
        out = materialize(out, "thresholds")
        warn_without_positives(out)
    return out.drop("total_pos")


def warn_without_positives(thresholds: DataFrame) -> None:
    """Log every run whose validation rows hold no positive, so that each F1 was 0; one partition of runs is read at a time."""
    for row in thresholds.filter(F.col("total_pos") == 0).select("run_id").toLocalIterator():
        log.warning("run %s has no positive validation rows: it keeps its lowest candidate threshold and alerts on almost everything", row["run_id"])


def apply_threshold(rows: DataFrame, kept: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Test rows with the run's model, threshold and 0/1 prediction (score >= threshold)."""
    test = rows.filter(F.col("split") == "test")
    joined = test.join(thresholds.select("run_id", "threshold"), "run_id").join(kept.select("run_id", "model"), "run_id")
    return joined.withColumn("prediction", (F.col("anomaly_score") >= F.col("threshold")).cast("int"))


PREDICTION_COLUMNS = (
    "run_id", "window_start", "window_end", "service", "incident_id", "anomaly_type", "anomaly_label", "model", "anomaly_score", "prediction",
)


def classification_metrics(predictions: DataFrame, kept: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Outcome counts and ratios per run; runs without test rows get zeros."""
    p, y = F.col("prediction") == 1, _positive()
    counts = predictions.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("test_windows"),
        F.count_if(y).alias("anomalous_windows"),
        F.count_if(~p & ~y).alias("true_negatives"),
        F.count_if(p & ~y).alias("false_positives"),
        F.count_if(~p & y).alias("false_negatives"),
        F.count_if(p & y).alias("true_positives"),
    )
    count_cols = ["test_windows", "anomalous_windows", "true_negatives", "false_positives", "false_negatives", "true_positives"]
    out = kept.select("run_id").join(thresholds.select("run_id", "threshold"), "run_id", "left").join(counts, "run_id", "left")
    out = out.fillna(0, subset=count_cols).withColumns({c: F.col(c).cast("bigint") for c in count_cols})
    tp, fp, fn, tn = (F.col(c) for c in ("true_positives", "false_positives", "false_negatives", "true_negatives"))
    return out.withColumns(
        {
            "precision": safe_ratio(tp, tp + fp),
            "recall": safe_ratio(tp, tp + fn),
            "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
            "false_positive_rate": safe_ratio(fp, fp + tn),
        }
    )


def average_precision(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Step-wise average precision of each run's test scores; 0 unless both labels occur.

    Over distinct scores in descending order, the sum of the recall gained at
    each score times the precision there: ``sum(pos_s * TP_s / (TP_s + FP_s)) / P``.
    """
    counts = _score_counts(rows.filter(F.col("split") == "test"))
    ranked = running_sums(counts, ["run_id"], [F.col("anomaly_score").desc()], ["pos", "neg"])
    per_run = ranked.groupBy("run_id").agg(
        F.sum("pos").alias("total_pos"),
        F.sum("neg").alias("total_neg"),
        F.sum(F.col("pos") * F.col("run_pos") / (F.col("run_pos") + F.col("run_neg"))).alias("weighted"),
    )
    ap = F.when((F.col("total_pos") > 0) & (F.col("total_neg") > 0), F.col("weighted") / F.col("total_pos")).otherwise(F.lit(0.0))
    return kept.select("run_id").join(per_run.select("run_id", ap.alias("pr_auc")), "run_id", "left").fillna(0.0, subset=["pr_auc"])


def incident_detections(predictions: DataFrame) -> DataFrame:
    """Per run and incident in the test rows: first window start, detected, delay."""
    flagged = F.col("prediction") == 1
    per = predictions.filter(F.col("incident_id").isNotNull()).groupBy("run_id", "incident_id").agg(
        F.min("window_start").alias("first_window_start"),
        F.max(flagged.cast("int")).alias("_any"),
        F.min(F.when(flagged, F.col("window_end"))).alias("_first_alert_end"),
    )
    return per.select(
        "run_id",
        "incident_id",
        "first_window_start",
        (F.col("_any") == 1).alias("detected"),
        seconds_between(F.col("first_window_start"), F.col("_first_alert_end")).alias("delay_seconds"),
    )


def incident_metrics(detections: DataFrame, kept: DataFrame) -> DataFrame:
    """Incident count, detected count, recall and mean delay of detected incidents."""
    per_run = detections.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_if("detected").alias("detected_incidents"),
        F.avg("delay_seconds").alias("mean_detection_delay_seconds"),
    )
    out = kept.select("run_id").join(per_run, "run_id", "left").fillna(0, subset=["incident_count", "detected_incidents"])
    return out.select(
        "run_id",
        F.col("incident_count").cast("bigint"),
        F.col("detected_incidents").cast("bigint"),
        safe_ratio(F.col("detected_incidents"), F.col("incident_count")).alias("incident_recall"),
        "mean_detection_delay_seconds",
    )


RUN_METRICS = (
    "threshold", "test_windows", "anomalous_windows", "true_negatives", "false_positives", "false_negatives", "true_positives",
    "precision", "recall", "f1", "false_positive_rate", "pr_auc", "incident_count", "detected_incidents", "incident_recall",
    "mean_detection_delay_seconds",
)


def evaluate_runs(rows: DataFrame, kept: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Threshold, row metrics, average precision and incident metrics of every run."""
    thresholds = thresholds if thresholds is not None else select_threshold(rows, kept)
    predictions = apply_threshold(rows, kept, thresholds)
    metrics = classification_metrics(predictions, kept, thresholds)
    ap = average_precision(rows, kept)
    incidents = incident_metrics(incident_detections(predictions), kept)
    return metrics.join(ap, "run_id").join(incidents, "run_id").select("run_id", *RUN_METRICS)


def alert_kpis(predictions: DataFrame, kept: DataFrame) -> DataFrame:
    """Per run: completed windows, alerts, distinct incidents alerted, anomalous windows."""
    flagged = F.col("prediction") == 1
    per = predictions.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("completed_windows"),
        F.count_if(flagged).alias("alerts"),
        F.count_distinct(F.when(flagged, F.col("incident_id"))).alias("incidents_alerted"),
        F.count_if(_positive()).alias("anomalous_windows"),
    )
    cols = ["completed_windows", "alerts", "incidents_alerted", "anomalous_windows"]
    out = kept.select("run_id").join(per, "run_id", "left").fillna(0, subset=cols)
    return out.select("run_id", *[F.col(c).cast("bigint") for c in cols])


def service_tier_alerts(predictions: DataFrame, services: DataFrame) -> DataFrame:
    """Per run, catalog tier and owner team: services, windows, alerts and incidents alerted.

    Services match the catalog by their name as written; windows of names the
    catalog lacks are kept under ``catalogued`` false with no tier or team, so
    every decided window is counted once. A service listed more than once in
    the catalog takes its smallest tier and team name. Window counts are
    partial aggregates per ``(run, service)`` before the catalog join, so the
    join sees runs x services rows, not windows; alerted incidents are a
    distinct ``(run, service, incident)`` list, exact even if an incident
    spans services.
    """
    flagged = F.col("prediction") == 1
    per_service = predictions.groupBy("run_id", "service").agg(
        F.count(F.lit(1)).alias("completed_windows"),
        F.count_if(flagged).alias("alerts"),
        F.count_if(_positive()).alias("anomalous_windows"),
    )
    alerted = predictions.filter(flagged & F.col("incident_id").isNotNull()).select("run_id", "service", "incident_id").distinct()
    catalog = services.filter(F.col("service").isNotNull()).groupBy("service").agg(
        F.min("tier").alias("tier"), F.min("owner_team").alias("owner_team"), F.lit(True).alias("catalogued")
    )
    keys = ["run_id", "tier", "owner_team", "catalogued"]

    def placed(df: DataFrame) -> DataFrame:
        return df.join(catalog, "service", "left").withColumn("catalogued", F.coalesce(F.col("catalogued"), F.lit(False)))

    counts = placed(per_service).groupBy(*keys).agg(
        F.count_distinct("service").alias("services"),
        F.sum("completed_windows").alias("completed_windows"),
        F.sum("alerts").alias("alerts"),
        F.sum("anomalous_windows").alias("anomalous_windows"),
    )
    incidents = placed(alerted).groupBy(*keys).agg(F.count_distinct("incident_id").alias("incidents_alerted"))
    out = counts.join(incidents, [counts[k].eqNullSafe(incidents[k]) for k in keys], "left")
    cols = ["services", "completed_windows", "alerts", "anomalous_windows"]
    return out.select(
        *[counts[k] for k in keys],
        *[counts[c].cast("bigint").alias(c) for c in cols],
        F.coalesce(incidents["incidents_alerted"], F.lit(0)).cast("bigint").alias("incidents_alerted"),
    )


def tier_incident_recall(predictions: DataFrame, services: DataFrame) -> DataFrame:
    """Per run and catalog tier: test incidents, those detected, recall and mean delay.

    Shows whether incidents on critical services are caught as often and as
    fast as those on others. An incident belongs to the smallest service name
    among its test rows; names the catalog lacks form the ``catalogued``
    false group. Detection and delay are as in ``incident_detections``, from
    one aggregation per (run, incident); the catalog join then sees one row
    per incident, not per window.
    """
    flagged = F.col("prediction") == 1
    per = predictions.filter(F.col("incident_id").isNotNull()).groupBy("run_id", "incident_id").agg(
        F.min("service").alias("service"),
        F.min("window_start").alias("_first_start"),
        (F.max(flagged.cast("int")) == 1).alias("detected"),
        F.min(F.when(flagged, F.col("window_end"))).alias("_first_alert_end"),
    )
    catalog = services.filter(F.col("service").isNotNull()).groupBy("service").agg(F.min("tier").alias("tier"), F.lit(True).alias("catalogued"))
    placed = per.join(catalog, "service", "left").withColumn("catalogued", F.coalesce(F.col("catalogued"), F.lit(False)))
    out = placed.groupBy("run_id", "tier", "catalogued").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_if("detected").alias("detected_incidents"),
        F.avg(seconds_between(F.col("_first_start"), F.col("_first_alert_end"))).alias("mean_detection_delay_seconds"),
    )
    return out.select(
        "run_id",
        "tier",
        "catalogued",
        F.col("incident_count").cast("bigint"),
        F.col("detected_incidents").cast("bigint"),
        safe_ratio(F.col("detected_incidents"), F.col("incident_count")).alias("incident_recall"),
        "mean_detection_delay_seconds",
    )


def public_alerts(predictions: DataFrame) -> DataFrame:
    """Decisions without truth columns, with a text label."""
    label = F.when(F.col("prediction") == 1, F.lit("ANOMALOUS")).otherwise(F.lit("NORMAL"))
    return predictions.select(
        "run_id", "window_start", "window_end", "service", "model", "anomaly_score", "threshold", "prediction", label.alias("label")
    )


def alert_feed(predictions: DataFrame, run_id: int, show_truth: bool = False) -> DataFrame:
    """One run's completed windows, newest first; truth only on request."""
    one = predictions.filter(F.col("run_id") == F.lit(run_id))
    cols = ["window_start", "window_end", "service", "model", "anomaly_score", "threshold", "prediction", "label"]
    alerts = one.withColumn("label", F.when(F.col("prediction") == 1, F.lit("ANOMALOUS")).otherwise(F.lit("NORMAL")))
    if show_truth:
        cols += ["anomaly_label", "incident_id", "anomaly_type"]
    return alerts.select(*cols).orderBy(F.col("window_end").desc(), F.col("service").asc())


def score_timeline(predictions: DataFrame, services=None) -> DataFrame:
    """Mean score per run and window end, by service.

    With ``services`` given, one column per listed service (a pivot with
    fixed values, so no extra pass to find them). Without it, one
    ``mean_score_by_service`` map per row, which stays narrow however many
    services there are. Both are partial aggregations keyed by
    ``(run_id, window_end, service)``.
    """
    per = predictions.groupBy("run_id", "window_end", "service").agg(F.avg("anomaly_score").alias("mean_score"))
    if services is not None:
        wide = per.groupBy("run_id", "window_end").pivot("service", list(services)).agg(F.first("mean_score"))
        return wide
    return per.groupBy("run_id", "window_end").agg(
        F.map_from_entries(F.collect_list(F.struct("service", "mean_score"))).alias("mean_score_by_service")
    )
