"""Incident manifest: cleaning, interval labelling, audits and fault effects.

Labelling is an interval join: an event matches an incident of the same
service whose half-open interval ``[start_time, end_time)`` contains the event
time. The join is written as an equi-join on ``(service, time bucket)`` plus a
range filter, so it never compares an event with every incident of its
service, and hot services spread over many buckets. Spark broadcasts the
manifest side where its size in bytes allows; otherwise both sides shuffle on
the bucket key and adaptive execution splits skewed buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svcwatch.functions.expressions import normal_draw, seconds_between, uniform_draw
from svcwatch.operators.quality import clip_measurements
from svcwatch.schemas import NORMAL

MANIFEST_COLUMNS = ("incident_id", "service", "anomaly_type", "start_time", "end_time", "severity")

# Bucket width of the interval join, in seconds.
DEFAULT_BUCKET_SECONDS = 600


def clean_manifest(incidents: DataFrame) -> DataFrame:
    """Incidents with a valid half-open interval, exact duplicate rows once.

    Rows with a null start or end, or an end not after the start, are left
    out. Services and types are used exactly as written.
    """
    return (
        incidents.select(*MANIFEST_COLUMNS)
        .filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (F.col("end_time") > F.col("start_time")))
        .distinct()
    )


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Number of the time bucket that holds ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def bucketed_intervals(
    manifest: DataFrame, bucket_seconds: int, pad_seconds: int = 0, start: str = "start_time", end: str = "end_time"
) -> DataFrame:
    """One row per incident and time bucket its (padded) interval touches."""
    pad = F.expr(f"INTERVAL {int(pad_seconds)} SECONDS")
    lo = F.col(start) - pad
    # The interval is half-open, so its last instant is one microsecond before the end.
    hi = F.col(end) + pad - F.expr("INTERVAL 1 MICROSECOND")
    return manifest.withColumn("_bucket", F.explode(F.sequence(time_bucket(lo, bucket_seconds), time_bucket(hi, bucket_seconds))))


def label_events(
    events: DataFrame,
    incidents: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Attach ``label``, ``incident_id``, ``anomaly_type`` and ``severity`` to each event.

    When several incidents contain an event, the one with the greatest
    ``(start_time, incident_id)`` wins, so an overlapping manifest never
    duplicates an event. Overlaps are settled once on the manifest (see
    ``resolve_overlaps``), so each event matches at most one segment and no
    per-event sort is needed. Unmatched events get label 0, a null incident,
    type ``normal`` and null severity. Works on batch and streaming events.
    """
    return label_with_segments(events, resolve_overlaps(incidents, bucket_seconds), bucket_seconds)


def incident_conflicts(incidents: DataFrame, gap_seconds: int = 60, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Pairs of same-service incidents that overlap or lie less than a gap apart.

    ``a`` and ``b`` conflict when ``a.start < b.end + gap`` and
    ``a.end > b.start - gap``; exactly one gap apart is allowed. The condition
    is symmetric, so only ``a`` is padded by the gap, both sides are bucketed,
    and each pair is kept in the first bucket the two intervals share.
    """
    manifest = clean_manifest(incidents).select("incident_id", "service", "start_time", "end_time")
    a = bucketed_intervals(manifest, bucket_seconds, pad_seconds=gap_seconds).select(
        F.col("incident_id").alias("incident_id_a"),
        F.col("service").alias("service"),
        F.col("start_time").alias("a_start"),
        F.col("end_time").alias("a_end"),
        F.col("_bucket"),
    )
    b = bucketed_intervals(manifest, bucket_seconds).select(
        F.col("incident_id").alias("incident_id_b"),
        F.col("service").alias("b_service"),
        F.col("start_time").alias("b_start"),
        F.col("end_time").alias("b_end"),
        F.col("_bucket").alias("b_bucket"),
    )
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    pairs = a.join(
        b,
        (a["service"] == b["b_service"])
        & (a["_bucket"] == b["b_bucket"])
        & (a["incident_id_a"] < b["incident_id_b"])
        & (a["a_start"] < b["b_end"] + gap)
        & (a["a_end"] > b["b_start"] - gap),
    )
    first_shared = F.greatest(time_bucket(F.col("a_start") - gap, bucket_seconds), time_bucket(F.col("b_start"), bucket_seconds))
    pairs = pairs.filter(F.col("_bucket") == first_shared)
    return pairs.select(
        "incident_id_a",
        "incident_id_b",
        "service",
        ((F.col("a_start") < F.col("b_end")) & (F.col("a_end") > F.col("b_start"))).alias("overlap"),
        seconds_between(F.least("a_end", "b_end"), F.greatest("a_start", "b_start")).alias("gap_between_seconds"),
    )


def incident_split_audit(incidents: DataFrame, cut1, cut2) -> DataFrame:
    """Incidents per split and type, and how many straddle a split boundary.

    ``cut1`` and ``cut2`` are the first validation and first test window
    starts. An incident belongs to the split of its start; it crosses when a
    cut lies strictly inside its interval.
    """
    manifest = clean_manifest(incidents)
    c1 = F.lit(cut1).cast("timestamp")
    c2 = F.lit(cut2).cast("timestamp")
    start, end = F.col("start_time"), F.col("end_time")
    split = F.when(start < c1, "train").when(start < c2, "validation").otherwise("test")
    crosses = ((start < c1) & (c1 < end)) | ((start < c2) & (c2 < end))
    return (
        manifest.withColumn("split", split)
        .groupBy("split", "anomaly_type")
        .agg(F.count(F.lit(1)).alias("incidents"), F.count_if(crosses).alias("crossing"))
        .select("split", "anomaly_type", F.col("incidents").cast("bigint"), F.col("crossing").cast("bigint"))
    )


def inject_faults(labelled: DataFrame, seed: int = 42, bounds: dict | None = None) -> DataFrame:
    """Apply each incident's fault effects, scaled by severity, to its events.

    Every draw is derived from a hash of ``(seed, event_seq, draw name)``, so
    the output is the same for the same seed whatever the partitioning.
    An incident without a severity has no effect. Then the measurements of
    all events, normal ones included, are clipped and rounded, so that nothing
    but the faults tells them apart.

    ==============================  =============================================
    type                            effect (s is the severity)
    ==============================  =============================================
    latency_degradation             latency + N(170 + 230s, 45); WARN w.p. 0.65
    resource_pressure               CPU + N(16 + 24s, 5); memory + N(10 + 20s, 4);
                                    WARN w.p. 0.55
    error_rate_increase             status 429, 500 or 503 w.p. 0.30 + 0.45s;
                                    level redrawn INFO 0.20, WARN 0.45, ERROR 0.35
    partial_service_degradation     latency + N(100 + 170s, 40); CPU + N(8 + 14s, 4);
                                    status 429 or 500 w.p. 0.20 + 0.35s
    ==============================  =============================================
    """
    key = F.col("event_seq")
    s = F.col("severity")
    kind = F.col("anomaly_type")
    active = (F.col("label") == 1) & s.isNotNull()

    def draw(name: str) -> Column:
        return uniform_draw(seed, key, name)

    def normal(name: str, mean: Column, sd: float) -> Column:
        return normal_draw(seed, key, name, mean, sd)

    is_latency = active & (kind == "latency_degradation")
    is_resource = active & (kind == "resource_pressure")
    is_errors = active & (kind == "error_rate_increase")
    is_partial = active & (kind == "partial_service_degradation")

    rt, cpu, mem = F.col("response_time_ms"), F.col("cpu_usage"), F.col("memory_usage")
    new_rt = (
        F.when(is_latency, rt + normal("latency", 170 + 230 * s, 45.0))
        .when(is_partial, rt + normal("latency", 100 + 170 * s, 40.0))
        .otherwise(rt)
    )
    new_cpu = (
        F.when(is_resource, cpu + normal("cpu", 16 + 24 * s, 5.0))
        .when(is_partial, cpu + normal("cpu", 8 + 14 * s, 4.0))
        .otherwise(cpu)
    )
    new_mem = F.when(is_resource, mem + normal("memory", 10 + 20 * s, 4.0)).otherwise(mem)

    choice = draw("status_choice")
    new_status = (
        F.when(
            is_errors & (draw("status") < 0.30 + 0.45 * s),
            F.when(choice < 1.0 / 3.0, 429).when(choice < 2.0 / 3.0, 500).otherwise(503),
        )
        .when(is_partial & (draw("status") < 0.20 + 0.35 * s), F.when(choice < 0.5, 429).otherwise(500))
        .otherwise(F.col("status_code"))
        .cast("int")
    )
    level_draw = draw("level")
    new_level = (
        F.when(is_latency & (level_draw < 0.65), F.lit("WARN"))
        .when(is_resource & (level_draw < 0.55), F.lit("WARN"))
        .when(is_errors, F.when(level_draw < 0.20, "INFO").when(level_draw < 0.65, "WARN").otherwise("ERROR"))
        .otherwise(F.col("log_level"))
    )
    faulted = labelled.withColumns(
        {"response_time_ms": new_rt, "cpu_usage": new_cpu, "memory_usage": new_mem, "status_code": new_status, "log_level": new_level}
    )
    return clip_measurements(faulted, bounds)


def resolve_overlaps(incidents: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The manifest as disjoint segments, each owned by the incident that wins there.

    Within each (service, time bucket), every incident start and end and the
    bucket edges cut the time line into elementary segments; a segment
    belongs to the covering incident with the greatest
    ``(start_time, incident_id)``, the same rule as ``label_events``. Cutting
    per bucket keeps every sort bounded by one bucket, even for a service
    with a large share of the incidents. An event then matches at most one
    segment, which lets a stream join the manifest without a per-event
    tie-break.
    """
    width = F.expr(f"INTERVAL {int(bucket_seconds)} SECONDS")
    pieces = bucketed_intervals(clean_manifest(incidents), bucket_seconds).withColumn(
        "_b_start", F.timestamp_micros(F.col("_bucket") * F.lit(int(bucket_seconds) * 1_000_000))
    )
    pieces = pieces.withColumns(
        {"_lo": F.greatest("start_time", "_b_start"), "_hi": F.least("end_time", F.col("_b_start") + width)}
    )
    cuts = (
        pieces.select("service", "_bucket", F.col("_lo").alias("t"))
        .unionByName(pieces.select("service", "_bucket", F.col("_hi").alias("t")))
        .distinct()
    )
    following = Window.partitionBy("service", "_bucket").orderBy("t")
    segments = cuts.withColumn("t_next", F.lead("t").over(following)).filter(F.col("t_next").isNotNull())
    covering = pieces.select(
        F.col("service").alias("_m_service"), F.col("_bucket").alias("_m_bucket"), "incident_id", "anomaly_type", "start_time", "end_time", "severity"
    )
    joined = segments.join(
        covering,
        (segments["service"] == covering["_m_service"])
        & (segments["_bucket"] == covering["_m_bucket"])
        & (covering["start_time"] <= segments["t"])
        & (segments["t_next"] <= covering["end_time"]),
    )
    winner = Window.partitionBy("service", "_bucket", "t").orderBy(F.col("start_time").desc(), F.col("incident_id").desc())
    return (
        joined.withColumn("_rank", F.row_number().over(winner))
        .filter(F.col("_rank") == 1)
        .select("incident_id", "service", "anomaly_type", F.col("t").alias("start_time"), F.col("t_next").alias("end_time"), "severity")
    )


def label_with_segments(
    events: DataFrame, segments: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Label events against disjoint segments; works on streaming ``events``.

    Each event matches at most one segment, so the result has one row per
    input row. ``segments`` is static; Spark broadcasts it where its size in
    bytes allows, and otherwise shuffles both sides on the bucket key.
    """
    seg = bucketed_intervals(segments, bucket_seconds).select(
        F.col("service").alias("_m_service"),
        "_bucket",
        F.col("incident_id").alias("_m_incident_id"),
        F.col("anomaly_type").alias("_m_anomaly_type"),
        F.col("start_time").alias("_m_start"),
        F.col("end_time").alias("_m_end"),
        F.col("severity").alias("_m_severity"),
    )
    keyed = events.withColumn("_bucket", time_bucket(F.col("timestamp"), bucket_seconds))
    cond = (
        (keyed["service"] == seg["_m_service"])
        & (keyed["_bucket"] == seg["_bucket"])
        & (seg["_m_start"] <= keyed["timestamp"])
        & (keyed["timestamp"] < seg["_m_end"])
    )
    joined = keyed.join(seg, cond, "left")
    matched = F.col("_m_incident_id").isNotNull()
    out = joined.withColumns(
        {
            "label": F.when(matched, 1).otherwise(0).cast("int"),
            "incident_id": F.col("_m_incident_id"),
            "anomaly_type": F.when(matched, F.col("_m_anomaly_type")).otherwise(F.lit(NORMAL)),
            "severity": F.col("_m_severity"),
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def incident_coverage(labelled: DataFrame, incidents: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Per valid manifest incident: events it labels and windows those events fall in.

    An incident whose service is spelled differently from the telemetry, or
    whose interval misses every event, labels nothing and shows zero events.
    Events are counted after overlaps are settled, so an event counts for the
    one incident that labels it. The per-incident counts are a partial
    aggregation over labelled events only, joined to the manifest.
    """
    d = int(window_seconds) * 1_000_000
    micros = F.unix_micros("timestamp")
    per = (
        labelled.filter(F.col("label") == 1)
        .withColumn("_w", micros - F.pmod(micros, F.lit(d)))
        .groupBy("incident_id")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("_w").alias("windows"))
    )
    manifest = clean_manifest(incidents)
    return manifest.join(per, "incident_id", "left").select(
        "incident_id",
        "service",
        "anomaly_type",
        "start_time",
        "end_time",
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.col("windows"), F.lit(0)).cast("bigint").alias("windows"),
    )
