"""Jobs over raw telemetry, the incident manifest and the JSON feed.

Each job takes a session and the folder holding the tables and returns a
DataFrame; only counts and the two split cut times reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcwatch.operators import incidents as inc
from svcwatch.operators import latency, quality, reports, splits, window_store, windows
from svcwatch.schemas import WINDOW_FEATURES
from svcwatch.session import materialize, new_work_dir
from svcwatch.sources.feed import parse_json_events
from svcwatch.sources.tables import read_table
from svcwatch.sources.telemetry import load_telemetry

DEFAULT_WINDOW_SECONDS = 60


def telemetry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry")


def incidents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incidents")


def valid_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Typed events, one per event_seq, that pass every public rule."""
    return quality.valid_events(load_telemetry(telemetry(spark, root)))


def labelled_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid events labelled against the manifest."""
    return inc.label_events(valid_telemetry(spark, root), incidents(spark, root))


def labelled_events_table(spark: SparkSession, root: str) -> DataFrame:
    """Labelled events written once, so that later steps scan them instead of recomputing the dedup shuffle and the join."""
    return materialize(labelled_events(spark, root), "labelled-events")


def labelled_windows(spark: SparkSession, root: str, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Labelled windows; features and truth both read the written labelled events."""
    return windows.build_labelled_windows(labelled_events_table(spark, root), window_seconds)


def split_windows(
    spark: SparkSession, root: str, window_seconds: int = DEFAULT_WINDOW_SECONDS, train_fraction: float = 0.6, validation_fraction: float = 0.2
) -> DataFrame:
    """Labelled windows (written once) with their chronological split."""
    lw = materialize(labelled_windows(spark, root, window_seconds), "labelled-windows")
    return splits.temporal_split(lw, train_fraction, validation_fraction)


def load_telemetry_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed telemetry, one row per event."""
    return load_telemetry(telemetry(spark, root))


def validate_events_job(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Every telemetry row with the sorted list of rules it breaks; failing rows are also written to a quarantine table."""
    raw = telemetry(spark, root)
    quality.quarantine_invalid(raw, quarantine_path or new_work_dir(spark, "quarantine"))
    return quality.validate_events(raw).select("event_seq", "received_at", "errors")


def quarantine_job(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Write failing rows with their errors to a quarantine table; return valid rows."""
    path = quarantine_path or new_work_dir(spark, "quarantine")
    return quality.quarantine_invalid(telemetry(spark, root), path)


def quarantine_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per service and rule."""
    return quality.quarantine_summary(telemetry(spark, root))


def clip_measurements_job(spark: SparkSession, root: str) -> DataFrame:
    """Measurements clipped to the default bounds and rounded to 3 places."""
    return quality.clip_measurements(load_telemetry(telemetry(spark, root))).select(
        "event_seq", "response_time_ms", "cpu_usage", "memory_usage"
    )


def label_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    """Each valid event with its incident label."""
    return labelled_events(spark, root).select(
        "event_seq", "timestamp", "service", "label", "incident_id", "anomaly_type", "severity"
    )


def window_features_job(spark: SparkSession, root: str, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per-service window features over valid telemetry."""
    return windows.window_features(valid_telemetry(spark, root), window_seconds)


def window_truth_job(spark: SparkSession, root: str, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per-service window truth."""
    return windows.window_truth(labelled_events(spark, root), window_seconds)


def write_labelled_windows(windows_df: DataFrame, path: str, window_seconds: int) -> None:
    """Write a labelled window table partitioned by window length.

    Only the partition of this window length is replaced, so tables of other
    lengths under the same path stay as they are.
    """
    (
        windows_df.withColumn("window_seconds", F.lit(int(window_seconds)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("window_seconds")
        .parquet(path)
    )


def read_labelled_windows(spark: SparkSession, path: str, window_seconds: int) -> DataFrame:
    return spark.read.parquet(path).filter(F.col("window_seconds") == int(window_seconds)).drop("window_seconds")


def build_labelled_windows_job(
    spark: SparkSession, root: str, window_seconds: int = DEFAULT_WINDOW_SECONDS, output_path: str | None = None
) -> DataFrame:
    """Build, write (partitioned by window length) and return the labelled window table."""
    path = output_path or new_work_dir(spark, "labelled-windows")
    write_labelled_windows(labelled_windows(spark, root, window_seconds), path, window_seconds)
    return read_labelled_windows(spark, path, window_seconds)


def refresh_labelled_windows_job(
    spark: SparkSession, root: str, window_seconds: int = DEFAULT_WINDOW_SECONDS, store: str | None = None, last_seconds: int = 6 * 3600
) -> DataFrame:
    """Store the windows of all telemetry but that received in the last hours, then bring the rest into the table.

    Returns the table with what the second load did to each window.
    """
    store = store or new_work_dir(spark, "window-store")
    raw, manifest = telemetry(spark, root), incidents(spark, root)
    latest = raw.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
    early = F.coalesce(F.unix_micros("received_at") < latest - last_seconds * 1_000_000, F.lit(False))
    window_store.add_telemetry(raw.where(early), manifest, store, window_seconds)
    changes = window_store.add_telemetry(raw.where(~early), manifest, store, window_seconds)
    table = window_store.read_windows(spark, store).join(changes, window_store.KEY, "left")
    return table.select(
        "window_start", "window_end", "service", *windows.FEATURE_COLUMNS, "anomaly_label", "incident_id", "anomaly_type",
        F.coalesce("change", F.lit("kept")).alias("change"),
    )


def latency_percentiles_job(spark: SparkSession, root: str, summaries_path: str | None = None) -> DataFrame:
    """Hourly and daily latency percentiles per service, from summaries stored for each minute."""
    path = summaries_path or new_work_dir(spark, "latency-summaries")
    latency.minute_summaries(valid_telemetry(spark, root)).write.mode("overwrite").parquet(path)
    return latency.latency_percentiles(spark.read.parquet(path))


def events_as_windows_job(spark: SparkSession, root: str) -> DataFrame:
    """Labelled events presented as zero-length windows."""
    return windows.events_as_windows(labelled_events(spark, root)).select(
        "event_seq", "window_start", "window_end", "service", "anomaly_label", "incident_id", "anomaly_type"
    )


def select_features_job(spark: SparkSession, root: str, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Labelled windows projected onto the model inputs."""
    return windows.select_features(labelled_windows(spark, root, window_seconds), WINDOW_FEATURES)


def temporal_split_job(spark: SparkSession, root: str, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Split of each labelled window."""
    return split_windows(spark, root, window_seconds).select("window_start", "service", "split")


def event_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Split of each labelled event, without clamps."""
    return splits.event_split(labelled_events_table(spark, root)).select("event_seq", "timestamp", "split")


def normal_training_rows_job(spark: SparkSession, root: str, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Normal training windows with every labelled-window column."""
    return splits.normal_training_rows(split_windows(spark, root, window_seconds)).drop("split")


def incident_conflicts_job(spark: SparkSession, root: str, gap_seconds: int = 60) -> DataFrame:
    """Same-service incident pairs that overlap or lie less than a gap apart."""
    return inc.incident_conflicts(incidents(spark, root), gap_seconds)


def incident_split_audit_job(spark: SparkSession, root: str, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Incidents per split and type, with the number crossing a cut."""
    windows_df = labelled_windows(spark, root, window_seconds)
    cut1, cut2 = splits.cut_times(windows_df, "window_start", 0.6, 0.2, clamp=True)
    # Only the two cut times leave the cluster.
    return inc.incident_split_audit(incidents(spark, root), cut1, cut2)


def inject_faults_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Labelled events with the manifest's fault effects applied."""
    return inc.inject_faults(labelled_events(spark, root), seed).select(
        "event_seq", "response_time_ms", "cpu_usage", "memory_usage", "status_code", "log_level", "label", "incident_id", "anomaly_type"
    )


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry_feed")


def parse_json_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed public fields of every feed payload."""
    return parse_json_events(feed(spark, root))


def default_truth_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed events with neutral truth columns."""
    parsed = quality.valid_events(parse_json_events(feed(spark, root)))
    return quality.default_truth(parsed).select(
        "feed_offset", "event_seq", "timestamp", "service", "event_type", "response_time_ms", "cpu_usage",
        "memory_usage", "status_code", "log_level", "label", "incident_id", "anomaly_type",
    )


def catalog_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Service names of telemetry and incidents checked against the service catalog."""
    return quality.catalog_coverage(telemetry(spark, root), incidents(spark, root), read_table(spark, root, "services"))


def incident_coverage_job(spark: SparkSession, root: str, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Events and windows labelled by each valid manifest incident."""
    return inc.incident_coverage(labelled_events(spark, root), incidents(spark, root), window_seconds)


def incident_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """Latency, load and errors during each incident and just before it."""
    return reports.incident_impact(valid_telemetry(spark, root), incidents(spark, root))


def incident_log_patterns_job(spark: SparkSession, root: str) -> DataFrame:
    """Patterns of log messages and how much they turn up during incidents."""
    raw = telemetry(spark, root).withColumn("pattern", reports.message_pattern())  # short, unlike the messages, before anything is shuffled
    events = quality.valid_events(load_telemetry(raw, keep=("pattern",)))
    return reports.incident_log_patterns(materialize(inc.label_events(events, incidents(spark, root)).select("pattern", "service", "label"), "patterns"))


def feature_drift_job(spark: SparkSession, root: str, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Each service's latest windows against those that detectors learn as normal."""
    return reports.feature_drift(split_windows(spark, root, window_seconds))
