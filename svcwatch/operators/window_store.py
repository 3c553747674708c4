"""A stored table of labelled windows that takes in further telemetry without being built anew.

The store holds every event once and the windows made of them, both in
partitions of one hour of event time. A load brings in the events that the
store lacks, finds the windows they fall in, and computes those windows again
from their events, old and new. Only partitions with such windows are
replaced; all other files stay as they are.

Windows are written before the events. If a load stops in between, the events
still count as new, and repeating it gives the same windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from svcwatch.operators.incidents import label_events, time_bucket
from svcwatch.operators.quality import valid_events
from svcwatch.operators.windows import build_labelled_windows
from svcwatch.session import materialize, read_if_present
from svcwatch.sources.telemetry import load_telemetry

KEY = ["window_start", "service"]


def _hour(moment: Column | str) -> Column:
    return time_bucket(moment, 3600)


def _stored(spark: SparkSession, path: str, hours: list[int]) -> DataFrame | None:
    """The stored rows of these hours; only their partitions are read."""
    table = read_if_present(spark, path)
    return None if table is None else table.where(F.col("hour").isin(hours)).withColumn("hour", F.col("hour").cast("long"))


def _hours(rows: DataFrame, hours: Column) -> list[int]:
    return [r.h for r in rows.select(F.explode(hours).alias("h")).distinct().collect()]


def add_telemetry(raw: DataFrame, incidents: DataFrame, store: str, window_seconds: int = 60) -> DataFrame:
    """Bring telemetry into the table under ``store`` and return the windows that changed.

    ``change`` is 'new' for a window that the table lacked and 'revised' for
    one that got further events. Events are known by ``event_seq``: one that is
    stored, or comes twice, counts once. A repeated event must have the event
    time that it had at first, as its hour is where it is looked for. The
    manifest labels only the windows computed now, so pass the same one each
    time. All windows of a store have one length.
    """
    spark = raw.sparkSession
    loaded = load_telemetry(raw).withColumn("hour", _hour("timestamp"))
    known = _stored(spark, f"{store}/events", _hours(loaded, F.array("hour")))
    if known is not None:
        loaded = loaded.join(known.select("hour", "event_seq"), ["hour", "event_seq"], "left_anti")
    new = materialize(loaded, "new-events")

    length = F.lit(int(window_seconds) * 1_000_000)
    start = F.timestamp_micros(F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), length))
    touched = materialize(valid_events(new).select(start.alias("window_start"), "service").distinct(), "touched-windows")
    window_end = F.timestamp_micros(F.unix_micros("window_start") + length - 1)
    events = new.drop("hour")
    earlier = _stored(spark, f"{store}/events", _hours(touched, F.sequence(_hour("window_start"), _hour(window_end))))
    if earlier is not None:
        events = events.unionByName(earlier.select(events.columns))
    events = valid_events(events).withColumn("window_start", start).join(touched, KEY, "left_semi").drop("window_start")
    windows = build_labelled_windows(label_events(events, incidents), window_seconds).withColumn("hour", _hour("window_start"))
    windows = materialize(windows, "changed-windows")

    before = _stored(spark, f"{store}/windows", _hours(touched, F.array(_hour("window_start"))))
    content, change = windows, F.lit("new")
    changed = windows.select(KEY)
    if before is not None:
        content = content.unionByName(before.join(touched, KEY, "left_anti").select(content.columns))
        changed = changed.join(before.select(*KEY, F.lit("revised").alias("had")), KEY, "left")
        change = F.coalesce("had", change)
    changes = materialize(changed.select(*KEY, change.alias("change")), "window-changes")
    _write(materialize(content, "window-partitions"), f"{store}/windows", "overwrite")
    _write(new, f"{store}/events", "append")
    return changes


def _write(rows: DataFrame, path: str, mode: str) -> None:
    """Write rows to their hours' partitions, with as few files as their size allows; other partitions aren't touched."""
    if rows.limit(1).count():
        rows.hint("rebalance", "hour").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(path)


def read_windows(spark: SparkSession, store: str) -> DataFrame:
    """The stored window table."""
    return spark.read.parquet(f"{store}/windows").drop("hour")
