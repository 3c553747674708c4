"""Per-service tumbling windows: features and ground truth.

Windows are ``[start, start + length)`` aligned to the Unix epoch in UTC. The
feature aggregates are all algebraic (``avg``, ``max``, ``count_if``,
``count``), so Spark combines them map-side and only one partial row per
window and service crosses the shuffle, even for a service that holds a third
of all events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svcwatch.functions.expressions import safe_ratio
from svcwatch.schemas import NORMAL, TRUTH_COLUMNS, WINDOW_FEATURES

FEATURE_COLUMNS = (
    "avg_response_time",
    "max_response_time",
    "avg_cpu_usage",
    "max_cpu_usage",
    "avg_memory_usage",
    "max_memory_usage",
    "error_rate",
    "warn_rate",
    "error_log_rate",
    "log_count",
)


def window_of(window_seconds: int, time_col: str = "timestamp") -> Column:
    """The tumbling window struct of ``time_col``; usable in batch and streaming."""
    if window_seconds <= 0:
        raise ValueError("window_seconds must be positive")
    return F.window(time_col, f"{int(window_seconds)} seconds")


def feature_aggregations() -> list[Column]:
    """The ten window measures; shares divide by every event of the window."""
    n = F.count(F.lit(1))
    return [
        F.avg("response_time_ms").alias("avg_response_time"),
        F.max("response_time_ms").alias("max_response_time"),
        F.avg("cpu_usage").alias("avg_cpu_usage"),
        F.max("cpu_usage").alias("max_cpu_usage"),
        F.avg("memory_usage").alias("avg_memory_usage"),
        F.max("memory_usage").alias("max_memory_usage"),
        safe_ratio(F.count_if(F.col("status_code") >= 500), n).alias("error_rate"),
        safe_ratio(F.count_if(F.col("log_level") == "WARN"), n).alias("warn_rate"),
        safe_ratio(F.count_if(F.col("log_level") == "ERROR"), n).alias("error_log_rate"),
        n.cast("bigint").alias("log_count"),
    ]


def truth_aggregations() -> list[Column]:
    """Window truth: any anomalous event marks the window.

    The incident and the type are chosen independently, each from the
    earliest qualifying event by ``(timestamp, event_seq)``; ``min_by`` skips
    rows whose ordering key is null.
    """
    order = F.struct("timestamp", "event_seq")
    return [
        F.max("label").cast("int").alias("anomaly_label"),
        F.min_by("incident_id", F.when(F.col("incident_id").isNotNull(), order)).alias("incident_id"),
        F.min_by("anomaly_type", F.when(F.col("anomaly_type") != NORMAL, order)).alias("_first_type"),
    ]


def _keyed(df: DataFrame) -> DataFrame:
    return df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *[c for c in df.columns if c != "w"])


def window_features(events: DataFrame, window_seconds: int) -> DataFrame:
    """One row per (window_start, service) holding at least one event."""
    agg = events.groupBy(window_of(window_seconds).alias("w"), "service").agg(*feature_aggregations())
    return _keyed(agg).select("window_start", "window_end", "service", *FEATURE_COLUMNS)


def window_truth(labelled: DataFrame, window_seconds: int) -> DataFrame:
    """Truth per window: max label, first incident and first non-normal type."""
    return build_labelled_windows(labelled, window_seconds).select(
        "window_start", "service", "anomaly_label", "incident_id", "anomaly_type"
    )


def build_labelled_windows(labelled: DataFrame, window_seconds: int) -> DataFrame:
    """Window features and truth over the same labelled events.

    Features are a hash aggregation over every event. Truth needs ``min_by``
    on strings, which Spark runs as a sort aggregation, so it is computed only
    over the few anomalous events and joined back on the window key; both
    sides are already partitioned by that key.
    """
    w = window_of(window_seconds).alias("w")
    features = labelled.groupBy(w, "service").agg(*feature_aggregations())
    truth = (
        labelled.filter(F.col("label") == 1)
        .groupBy(window_of(window_seconds).alias("w"), "service")
        .agg(*truth_aggregations())
    )
    joined = features.join(truth, ["w", "service"], "left")
    out = _keyed(joined).withColumns(
        {
            "anomaly_label": F.coalesce(F.col("anomaly_label"), F.lit(0)).cast("int"),
            "anomaly_type": F.coalesce(F.col("_first_type"), F.lit(NORMAL)),
        }
    )
    return out.select(
        "window_start", "service", *FEATURE_COLUMNS, "anomaly_label", "incident_id", "anomaly_type", "window_end"
    )


def streaming_window_aggregations(labelled: bool) -> list[Column]:
    """Aggregates for a streaming window: features, plus truth when labelled."""
    aggs = feature_aggregations()
    return aggs + truth_aggregations() if labelled else aggs


def finish_streaming_windows(agg: DataFrame, labelled: bool) -> DataFrame:
    """Flatten the window struct and settle the truth columns of a stream."""
    out = _keyed(agg)
    if labelled:
        out = out.withColumn("anomaly_type", F.coalesce(F.col("_first_type"), F.lit(NORMAL))).drop("_first_type")
    return out


def events_as_windows(labelled: DataFrame) -> DataFrame:
    """Each event as a zero-length window, so window evaluators apply unchanged."""
    return labelled.withColumns(
        {
            "window_start": F.col("timestamp"),
            "window_end": F.col("timestamp"),
            "anomaly_label": F.col("label").cast("int"),
        }
    )


class TruthAsFeatureError(ValueError):
    """A ground-truth column was requested as a model input."""


def check_features(features) -> tuple[str, ...]:
    """Refuse truth columns as features; return the list unchanged."""
    bad = sorted(set(features) & set(TRUTH_COLUMNS))
    if bad:
        raise TruthAsFeatureError("truth columns cannot be features: " + ", ".join(bad))
    return tuple(features)


def select_features(df: DataFrame, features=WINDOW_FEATURES, keys=("window_start",)) -> DataFrame:
    """Project onto the key columns and the allowed model inputs."""
    features = check_features(features)
    return df.select(*keys, *features)
