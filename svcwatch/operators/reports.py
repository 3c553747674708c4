"""Reports for operators: alert episodes, the impact of incidents and drift from normal behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svcwatch.functions.expressions import safe_ratio
from svcwatch.operators.incidents import DEFAULT_BUCKET_SECONDS, bucketed_intervals, clean_manifest, label_events, time_bucket
from svcwatch.operators.ordered import quantiles
from svcwatch.schemas import WINDOW_MEASURES
from svcwatch.session import materialize

# Distance from the normal range that still counts as inside it.
DRIFT_TOLERANCE = 1e-9


def _merge_episodes(parts: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join episodes of equal ``keys`` that start at most a gap after the latest end before them."""
    in_order = Window.partitionBy(*keys).orderBy("episode_start")
    latest_end = F.max("episode_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("episode_start") > latest_end + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS"), F.lit(True))
    numbered = parts.withColumn("_apart", apart.cast("int"))
    numbered = numbered.withColumn("_episode", F.sum("_apart").over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_episode").agg(
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        F.sum("alerts").alias("alerts"),
        F.max("peak_score").alias("peak_score"),
        F.array_distinct(F.flatten(F.collect_set("incident_ids"))).alias("incident_ids"),
    ).drop("_episode")


def alert_episodes(predictions: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Neighbouring alerts of a run and service as one episode each, so that a problem gives one notice.

    An alert belongs to an episode if it starts at most ``gap_seconds`` after
    the episode's latest end. ``incidents`` counts the incidents it touches; 0
    is a false alarm. Alerts are merged by day first, so that a service with
    very many of them is spread over tasks and only its daily episodes meet.
    """
    alerts = predictions.filter(F.col("prediction") == 1).select(
        "run_id",
        "service",
        F.to_date("window_start").alias("_day"),
        F.col("window_start").alias("episode_start"),
        F.col("window_end").alias("episode_end"),
        F.lit(1).cast("bigint").alias("alerts"),
        F.col("anomaly_score").alias("peak_score"),
        F.array_compact(F.array("incident_id")).alias("incident_ids"),
    )
    daily = _merge_episodes(alerts, ["run_id", "service", "_day"], gap_seconds)
    merged = _merge_episodes(daily, ["run_id", "service"], gap_seconds)
    return merged.select("run_id", "service", "episode_start", "episode_end", "alerts", "peak_score", F.size("incident_ids").cast("bigint").alias("incidents"))


def incident_impact(events: DataFrame, incidents: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """How each incident changed its service, against the equally long time just before it.

    Takes valid events. Those of the time before that lie in another incident
    of the service are left out. Every valid incident has a row; measures of a
    period without events are null.
    """
    manifest = clean_manifest(incidents).select("incident_id", "service", "anomaly_type", "start_time", "end_time")
    length = F.col("end_time") - F.col("start_time")
    periods = manifest.select("incident_id", "service", F.lit(False).alias("before"), F.col("start_time").alias("since"), F.col("end_time").alias("until")).union(
        manifest.select("incident_id", "service", F.lit(True), F.col("start_time") - length, "start_time")
    )
    periods = bucketed_intervals(periods, bucket_seconds, start="since", end="until")
    measured = label_events(events, incidents, bucket_seconds).select(
        "service", "timestamp", "label", "response_time_ms", "cpu_usage", "memory_usage", "status_code", "log_level", time_bucket("timestamp", bucket_seconds).alias("_bucket")
    )
    inside = (F.col("timestamp") >= F.col("since")) & (F.col("timestamp") < F.col("until")) & (~F.col("before") | (F.col("label") == 0))
    found = materialize(measured.join(periods, ["service", "_bucket"]).filter(inside), "incident-events")
    keys, n = ["incident_id", "before"], F.count(F.lit(1))
    measures = found.groupBy(*keys).agg(
        n.alias("events"),
        F.avg("cpu_usage").alias("avg_cpu_usage"),
        F.avg("memory_usage").alias("avg_memory_usage"),
        safe_ratio(F.count_if(F.col("status_code") >= 500), n).alias("error_rate"),
        safe_ratio(F.count_if(F.col("log_level") == "ERROR"), n).alias("error_log_rate"),
    )
    measures = materialize(measures.join(quantiles(found, keys, "response_time_ms", {"median_response_time": 0.5}), keys, "left"), "incident-measures")
    names = ["median_response_time", "avg_cpu_usage", "avg_memory_usage", "error_rate", "error_log_rate"]
    during = measures.filter(~F.col("before")).drop("before")
    earlier = measures.filter("before").select("incident_id", *[F.col(c).alias(f"{c}_before") for c in ["events", *names]])
    out = manifest.join(during, "incident_id", "left").join(earlier, "incident_id", "left").fillna(0, ["events", "events_before"])
    return out.select("incident_id", "service", "anomaly_type", "events", "events_before", *[c for name in names for c in (name, f"{name}_before")])


def feature_drift(split_windows: DataFrame) -> DataFrame:
    """Each service's test windows against its normal training windows, one row per window measure.

    ``outside_share`` is the share of recent windows outside the central 98 %
    of the normal ones; a service without either kind has nulls there.
    """
    normal = (F.col("split") == "train") & (F.col("anomaly_label") == 0)
    used = split_windows.filter(normal | (F.col("split") == "test")).withColumn("recent", F.col("split") == "test")
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in WINDOW_MEASURES]))
    long = materialize(used.select("service", "recent", values.alias("m")).select("service", "recent", "m.*"), "window-measures")
    keys = ["service", "measure"]
    found = materialize(quantiles(long, [*keys, "recent"], "value", {"low": 0.01, "median": 0.5, "high": 0.99}), "measure-quantiles")
    reference = found.filter("not recent").select(*keys, *[F.col(c).alias(f"reference_{c}") for c in ("low", "median", "high")])
    recent = found.filter("recent").select(*keys, F.col("median").alias("recent_median"))
    outside = (F.col("value") < F.col("reference_low") - DRIFT_TOLERANCE) | (F.col("value") > F.col("reference_high") + DRIFT_TOLERANCE)
    counts = long.join(reference, keys, "left").groupBy(*keys).agg(
        F.count_if(~F.col("recent")).alias("reference_windows"),
        F.count_if("recent").alias("recent_windows"),
        F.avg(F.when(F.col("recent"), outside.cast("double"))).alias("outside_share"),
    )
    return counts.join(reference, keys, "left").join(recent, keys, "left").select(
        *keys, "reference_windows", "recent_windows", "reference_low", "reference_median", "reference_high", "recent_median", "outside_share"
    )


# Levels of the reliability report by the columns that they don't group by, as ``grouping_id`` numbers them.
REPORT_LEVELS = {0: "service", 1: "team", 3: "tier", 7: "all"}


def reliability_report(decided: DataFrame, services: DataFrame) -> DataFrame:
    """Traffic, failures, incidents and alerts per service, owner team, tier and overall, from one pass over decided windows.

    ``decided`` are labelled windows with a ``prediction``. Distinct counts are
    exact at every level: an incident or minute that two services share
    counts once in their team. Services that the catalog lacks have the tier
    'uncatalogued'. Columns that a level doesn't group by are null.
    """
    catalog = services.select("service", "tier", "owner_team").dropDuplicates(["service"])
    anomalous, alert = F.col("anomaly_label") == 1, F.col("prediction") == 1
    rows = decided.join(catalog, "service", "left").select(
        F.coalesce("tier", F.lit("uncatalogued")).alias("tier"), "owner_team", "service", F.col("service").alias("_name"), "log_count",
        F.round(F.col("error_rate") * F.col("log_count")).cast("bigint").alias("_failed"), "incident_id", alert.cast("bigint").alias("_alert"),
        F.when(anomalous, F.col("window_start")).alias("_minute"), F.when(alert, F.col("incident_id")).alias("_alerted"),
    )
    columns = ["tier", "owner_team", "service"]
    totals = rows.groupingSets([columns, columns[:2], columns[:1], []], *columns).agg(
        F.grouping_id().alias("_level"),
        F.count_distinct("_name").alias("services"),
        F.sum("log_count").alias("events"),
        F.sum("_failed").alias("failed_events"),
        F.count_distinct("incident_id").alias("incidents"),
        F.count_distinct("_minute").alias("incident_minutes"),
        F.sum("_alert").alias("alerts"),
        F.count_distinct("_alerted").alias("incidents_alerted"),
    )
    level = F.element_at(F.create_map(*[F.lit(x) for pair in REPORT_LEVELS.items() for x in pair]), F.col("_level").cast("int"))
    measures = ["services", "events", "failed_events", "incidents", "incident_minutes", "alerts", "incidents_alerted"]
    return totals.select(level.alias("level"), *columns, *measures)


def message_pattern(message: str = "message") -> Column:
    """The first line of a message with every run of digits as one '#'."""
    return F.regexp_replace(F.substring_index(message, "\n", 1), "[0-9]+", "#")


def incident_log_patterns(labelled: DataFrame) -> DataFrame:
    """How often each ``pattern`` of log messages occurs, and how much more often during incidents than all messages do.

    ``lift`` is null when no event belongs to an incident.
    """
    patterns = labelled.groupBy("pattern").agg(
        F.count("*").alias("events"), F.count_distinct("service").alias("services"), F.count_if(F.col("label") == 1).alias("incident_events")
    )
    share = labelled.agg((F.count_if(F.col("label") == 1) / F.count("*")).alias("_share"))
    lift = F.try_divide(F.col("incident_events") / F.col("events"), F.col("_share"))
    return patterns.join(F.broadcast(share)).select("pattern", "events", "services", "incident_events", lift.alias("lift"))
