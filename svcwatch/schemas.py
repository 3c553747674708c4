"""Column names, categories and schemas shared across the package."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns every telemetry table must carry; event_type is optional.
REQUIRED_TELEMETRY_COLUMNS = (
    "event_seq",
    "timestamp",
    "service",
    "response_time_ms",
    "cpu_usage",
    "memory_usage",
    "status_code",
    "log_level",
    "received_at",
)

# Typed event columns returned by load_telemetry, in order.
EVENT_COLUMNS = (
    "event_seq",
    "timestamp",
    "service",
    "event_type",
    "response_time_ms",
    "cpu_usage",
    "memory_usage",
    "status_code",
    "log_level",
)

MEASUREMENT_COLUMNS = ("response_time_ms", "cpu_usage", "memory_usage")

# The public event fields a client may send (no truth).
PUBLIC_EVENT_FIELDS = (
    "timestamp",
    "service",
    "event_type",
    "response_time_ms",
    "cpu_usage",
    "memory_usage",
    "status_code",
    "log_level",
)

# Accepted log levels, matched exactly.
LOG_LEVELS = ("INFO", "WARN", "ERROR")

# Columns that carry ground truth and must never be model inputs.
TRUTH_COLUMNS = ("anomaly_label", "label", "incident_id", "anomaly_type")

# The ten numeric window measures, in model-input order.
WINDOW_MEASURES = (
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

# Model inputs of a window detector: the service plus the ten measures.
WINDOW_FEATURES = ("service",) + WINDOW_MEASURES

# Model inputs of an event detector: four categories and three measurements.
EVENT_CATEGORICAL_FEATURES = ("service", "event_type", "status_code", "log_level")
EVENT_NUMERIC_FEATURES = MEASUREMENT_COLUMNS
EVENT_FEATURES = EVENT_CATEGORICAL_FEATURES + EVENT_NUMERIC_FEATURES

# The four fault types of the incident manifest.
ANOMALY_TYPES = (
    "latency_degradation",
    "resource_pressure",
    "error_rate_increase",
    "partial_service_degradation",
)

NORMAL = "normal"

MODELS = ("random_forest", "isolation_forest")
MODEL_DISPLAY_NAMES = {"random_forest": "Random Forest", "isolation_forest": "Isolation Forest"}

SERVICE_WINDOW = "service_window"
INDIVIDUAL_EVENT = "individual_event"

# Keys that identify one detector run inside a study.
RUN_KEYS = ("study_id", "representation", "window_seconds", "seed", "model")

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("service", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("response_time_ms", T.DoubleType()),
        T.StructField("cpu_usage", T.DoubleType()),
        T.StructField("memory_usage", T.DoubleType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("log_level", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

# JSON payload fields are read as text and converted afterwards, so that
# numeric strings and integers for doubles are accepted.
FEED_PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("event_seq",) + PUBLIC_EVENT_FIELDS]
)

# Run metrics in output order (after the run keys).
RUN_METRIC_COLUMNS = (
    "threshold",
    "test_windows",
    "anomalous_windows",
    "true_negatives",
    "false_positives",
    "false_negatives",
    "true_positives",
    "precision",
    "recall",
    "f1",
    "false_positive_rate",
    "pr_auc",
    "incident_count",
    "detected_incidents",
    "incident_recall",
    "mean_detection_delay_seconds",
)

# Saved score rows of detector runs, tagged with their run keys.
STACKED_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("study_id", T.StringType()),
        T.StructField("representation", T.StringType()),
        T.StructField("window_seconds", T.IntegerType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("service", T.StringType()),
        T.StructField("anomaly_score", T.DoubleType()),
    ]
)

RUN_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("study_id", T.StringType()),
        T.StructField("representation", T.StringType()),
        T.StructField("window_seconds", T.IntegerType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("test_windows", T.LongType()),
        T.StructField("anomalous_windows", T.LongType()),
        T.StructField("true_negatives", T.LongType()),
        T.StructField("false_positives", T.LongType()),
        T.StructField("false_negatives", T.LongType()),
        T.StructField("true_positives", T.LongType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("false_positive_rate", T.DoubleType()),
        T.StructField("pr_auc", T.DoubleType()),
        T.StructField("incident_count", T.LongType()),
        T.StructField("detected_incidents", T.LongType()),
        T.StructField("incident_recall", T.DoubleType()),
        T.StructField("mean_detection_delay_seconds", T.DoubleType()),
    ]
)
