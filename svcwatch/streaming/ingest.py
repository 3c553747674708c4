"""Ingest the JSON event feed as a stream into a typed table and a quarantine.

Each micro-batch is parsed and validated once. Three outputs are written:

* ``decisions``: one row per feed row (offset, sequence number, accepted,
  errors), in a partition named by the batch id;
* ``quarantine``: rejected rows with the raw payload and errors, likewise;
* ``accepted``: the typed table, partitioned by event date, holding each
  accepted ``event_seq`` once, from its smallest feed offset.

Partitions named by batch id are overwritten on replay and accepted events
are anti-joined against the event-date partitions they could already be in,
so a restart from the checkpoint neither loses nor doubles anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from svcwatch.operators.quality import errors_column
from svcwatch.session import read_if_present
from svcwatch.sources.feed import FIELD_TYPES, parse_payload
from svcwatch.streaming.replay import file_stream, run_available

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

UNPARSABLE = "unparsable"


def check_feed(feed: DataFrame) -> DataFrame:
    """Parsed fields plus ``errors`` and ``accepted`` for every feed row (batch or stream)."""
    parsed = parse_payload(feed)
    unparsable = F.col("payload").isNull() | ~F.col("_is_object") | F.col("timestamp").isNull()
    errors = F.array_sort(F.array_distinct(F.concat(errors_column(), F.array_compact(F.array(F.when(unparsable, F.lit(UNPARSABLE)))))))
    return parsed.withColumn("errors", errors).withColumn("accepted", F.size("errors") == 0).drop("_is_object")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


def _event_key(df: DataFrame) -> DataFrame:
    """``_alone``: the feed offset of an event without a sequence number, which is its own event."""
    return df.withColumn("_alone", F.when(F.col("event_seq").isNull(), F.col("feed_offset")))


def _append_accepted(spark: SparkSession, checked: DataFrame, path: str) -> None:
    # Events are keyed by event_seq; one without it is keyed by its feed offset, so such
    # events are neither merged with each other nor gathered into one task.
    first = Window.partitionBy("event_seq", "_alone").orderBy("feed_offset")
    accepted = (
        _event_key(checked.filter(F.col("accepted")))
        .withColumn("_first", F.row_number().over(first))
        .filter(F.col("_first") == 1)
        .select("feed_offset", "received_at", *FIELD_TYPES.keys(), "_alone")
        .withColumn("event_date", F.to_date("timestamp"))
    )
    dates = [r[0] for r in accepted.select("event_date").distinct().collect()]
    stored = read_if_present(spark, path)
    if stored is not None:
        existing = _event_key(stored.filter(F.col("event_date").isin(dates)).select("event_seq", "feed_offset")).select("event_seq", "_alone")
        cond = accepted["event_seq"].eqNullSafe(existing["event_seq"]) & accepted["_alone"].eqNullSafe(existing["_alone"])
        accepted = accepted.join(existing, cond, "left_anti")
    accepted.drop("_alone").write.mode("append").partitionBy("event_date").parquet(path)


def ingest_feed(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int = 1) -> list[dict]:
    """Process every feed file now under ``source_dir``; resumable from ``out_dir/checkpoint``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        checked = check_feed(batch).persist()
        _write_batch(checked.select("feed_offset", "event_seq", "accepted", "errors"), f"{out_dir}/decisions", batch_id)
        _write_batch(
            checked.filter(~F.col("accepted")).select("feed_offset", "received_at", "source_partition", "payload", "errors"),
            f"{out_dir}/quarantine",
            batch_id,
        )
        _append_accepted(spark, checked, f"{out_dir}/accepted")
        checked.unpersist()

    stream = file_stream(spark, source_dir, FEED_SCHEMA, files_per_trigger)
    q = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start()
    return run_available(q)


def end_of_feed(feed: DataFrame, seconds_after: int) -> DataFrame:
    """One more feed row, received ``seconds_after`` the last, by which a stream learns that nothing else comes.

    It is a failed request of a service named 'end of input', which no report should hold.
    """
    latest = F.coalesce(F.max("received_at"), F.timestamp_seconds(F.lit(0)))
    end = feed.agg((latest + F.expr(f"INTERVAL {int(seconds_after)} SECONDS")).alias("received_at"))
    fields = {"service": "end of input", "event_type": "request", "log_level": "ERROR", "response_time_ms": 0.0, "cpu_usage": 0.0, "memory_usage": 0.0, "status_code": 599}
    moment = F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ssXXX")
    payload = F.to_json(F.struct(moment.alias("timestamp"), F.lit(-1).alias("event_seq"), *[F.lit(v).alias(k) for k, v in fields.items()]))
    return end.select(F.lit(None).cast("long").alias("feed_offset"), "received_at", F.lit(0).alias("source_partition"), payload.alias("payload"))


def feed_events(feed: DataFrame) -> DataFrame:
    """Typed events of a feed (batch or stream) with their arrival time, ready for windowing.

    An event without a sequence number gets one of its own from its feed
    offset, below zero, so that each of them counts.
    """
    parsed = parse_payload(feed).withColumn("event_seq", F.coalesce("event_seq", -1 - F.col("feed_offset")))
    return parsed.select(*FIELD_TYPES.keys(), "received_at", "feed_offset")
