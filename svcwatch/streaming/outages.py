"""Stretches of failing requests in a stream, as session windows, and whether the incident manifest knows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcwatch.operators.incidents import DEFAULT_BUCKET_SECONDS, bucketed_intervals, clean_manifest, time_bucket
from svcwatch.session import read_if_present, settings
from svcwatch.streaming.replay import run_available
from svcwatch.streaming.windows import DEFAULT_LATENESS_SECONDS, counted_rows, watermark_delay

# Sessions are merged before the shuffle, so a service with very many failures sends few rows.
_MERGE_FIRST = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}
OUTAGE = "service string, outage_start timestamp, outage_end timestamp, failures long"


def outage_sessions(events: DataFrame, gap_seconds: int = 60, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Failures of a service at most ``gap_seconds`` apart, as one outage each (batch or stream)."""
    counted = counted_rows(events, lateness_seconds).withWatermark("timestamp", f"{watermark_delay(lateness_seconds)} seconds")
    failures = counted.where("status_code >= 500")
    once = failures.dropDuplicatesWithinWatermark(["event_seq"]) if events.isStreaming else failures.dropDuplicates(["event_seq"])
    sessions = once.groupBy("service", F.session_window("timestamp", f"{int(gap_seconds)} seconds")).agg(
        F.min("timestamp").alias("outage_start"), F.max("timestamp").alias("outage_end"), F.count("*").alias("failures")
    )
    return sessions.select("service", "outage_start", "outage_end", "failures")


def follow_outages(spark: SparkSession, events: DataFrame, out_dir: str, gap_seconds: int = 60, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> None:
    """Read the ``events`` stream to its end and append each outage to ``out_dir/outages`` once nothing can extend it any more."""
    with settings(spark, _MERGE_FIRST):
        sink = outage_sessions(events, gap_seconds, lateness_seconds).writeStream.format("parquet").option("path", f"{out_dir}/outages")
        run_available(sink.option("checkpointLocation", f"{out_dir}/checkpoint").outputMode("append").trigger(availableNow=True).start())


def read_outages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Outages that have ended; none as long as there is no such."""
    found = read_if_present(spark, f"{out_dir}/outages")
    return spark.createDataFrame([], OUTAGE) if found is None else found


def reported_incidents(outages: DataFrame, incidents: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``incidents``, how many valid ones of the manifest overlap each outage of their service; 0 is one that nobody reported."""
    buckets = F.sequence(time_bucket("outage_start", bucket_seconds), time_bucket("outage_end", bucket_seconds))
    manifest = bucketed_intervals(clean_manifest(incidents), bucket_seconds).select("service", "_bucket", "incident_id", "start_time", "end_time")
    spread = outages.withColumn("_bucket", F.explode(buckets))
    met = spread.join(manifest, ["service", "_bucket"]).where("start_time <= outage_end and end_time > outage_start")
    counts = met.groupBy("service", "outage_start").agg(F.count_distinct("incident_id").alias("incidents"))
    return outages.join(counts, ["service", "outage_start"], "left").select(
        "service", "outage_start", "outage_end", "failures", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents")
    )
