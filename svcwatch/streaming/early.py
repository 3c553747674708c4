"""Decisions about windows as soon as an event of any service passes their end, revised when late events arrive.

The watermark of the window stream waits for every event that may still
count, which takes hours. Here a window is decided at the first arrival of an
event that lies beyond its end, on the events that had arrived by then. When
late events join it, a revision with the same time of decision is published.

Each micro-batch adds its events to a table, finds the windows that it closes
and scores those and the ones it revises, from the stored events of these
windows alone. All that a micro-batch writes lies in folders named by its id,
so one that is repeated after a failure replaces its own output. Input must
come in order of arrival, and events of one arrival time in one micro-batch;
then it doesn't matter how it is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svcwatch.models.detector import Detector
from svcwatch.operators.windows import feature_aggregations, window_of
from svcwatch.session import read_if_present
from svcwatch.sources.telemetry import first_arrivals
from svcwatch.streaming.replay import run_available
from svcwatch.streaming.scoring import decide
from svcwatch.streaming.windows import DEFAULT_LATENESS_SECONDS, counted_rows

KEY = ["window_start", "window_end", "service"]
DECISIONS = (
    "window_start timestamp, window_end timestamp, service string, decided_at timestamp, early_log_count bigint, early_score double, "
    "early_prediction int, log_count bigint, anomaly_score double, threshold double, prediction int"
)
END_OF_INPUT = -1  # batch id of decisions about windows that no event has closed

#: Microseconds of arrival that are searched at once, step by step: a minute of single arrivals, a day of summaries
#: of minutes, and summaries of all days. A group holds one row for each distinct time of arrival at most.
SPANS = (60_000_000, 86_400_000_000, None)


def next_at_least(values: np.ndarray, starts: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each start, the first position from there on whose value is ``least`` or more; ``len(values)`` where there is none."""
    size = 1 << max(len(values) - 1, 0).bit_length()
    maxima = [np.append(values, np.full(size - len(values), np.iinfo(np.int64).min))]
    while len(maxima[-1]) > 1:
        maxima.append(maxima[-1].reshape(-1, 2).max(axis=1))
    node, found = starts.astype(np.int64), np.full(len(starts), -1)
    for height, level in enumerate(maxima):
        # The parent of an even node covers nothing before it, so only odd nodes are looked at on their own.
        look = np.flatnonzero((found < 0) & (node < len(level)) & ((node % 2 == 1) | (len(level) == 1)))
        found[look[level[node[look]] >= least[look]]] = height
        node = np.where(found < 0, (node + 1) // 2, node)
    for height in range(len(maxima) - 1, 0, -1):
        down = np.flatnonzero(found == height)
        left = node[down] * 2
        node[down] = left + (maxima[height - 1][left] < least[down])
        found[down] = height - 1
    return np.where(found == 0, node, len(values))


def _search(waiting: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
    marks = marks.sort_values("at")
    at = marks["at"].to_numpy(np.int64)
    first = np.searchsorted(at, waiting["since"].to_numpy(np.int64))
    place = next_at_least(marks["passed"].to_numpy(np.int64), first, waiting["end"].to_numpy(np.int64))
    closed = pd.Series(np.append(at, 0)[place], dtype="Int64").mask(place == len(at))
    return pd.DataFrame({"since": waiting["since"].to_numpy(), "end": waiting["end"].to_numpy(), "closed": closed})


def closing_times(waiting: DataFrame, marks: DataFrame, spans: Sequence[int | None] = SPANS) -> DataFrame:
    """When each window closes: the first arrival from ``since`` on of an event that has passed its ``end``.

    ``waiting`` holds distinct pairs (since, end), ``marks`` what had been
    ``passed`` by the event that arrived ``at`` a time; all are in
    microseconds. Adds ``closed``, null where no arrival closes the window.
    Arrivals are searched within spans of time, then summaries of these spans
    within longer ones.
    """
    span, *longer = spans
    begin = lambda name: F.lit(0) if span is None else F.col(name) - F.pmod(F.col(name), F.lit(span))
    near = waiting.groupBy(begin("since").alias("span")).cogroup(marks.groupBy(begin("at").alias("span")))
    found = near.applyInPandas(_search, "since long, end long, closed long")
    if not longer:
        return found
    after = (begin("since") + span).alias("after")
    summary = marks.groupBy(begin("at").alias("span"), "passed").agg(F.min("at").alias("at")).select("at", "passed")
    later = closing_times(waiting.select(after, "end").distinct().withColumnRenamed("after", "since"), summary, longer)
    later = later.select(F.col("since").alias("after"), "end", F.col("closed").alias("closed_later"))
    return found.select("*", after).join(later, ["after", "end"], "left").select("since", "end", F.coalesce("closed", "closed_later").alias("closed"))


def _decisions(detector: Detector, rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Early and final decision on each of ``windows``, from their ``rows``; both are the same where nothing closed the window."""
    oldest = windows.agg(F.min(F.unix_micros("window_start"))).first()[0] or 0
    rows = rows.where(F.col("window_start") >= F.timestamp_micros(F.lit(oldest))).join(windows.select(*KEY, "decided_at"), KEY)
    early = F.col("decided_at").isNull() | (F.col("received_at") <= F.col("decided_at"))
    staged = rows.withColumn("early", F.explode(F.when(early, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))
    # Few bytes but much work for a detector, so windows are dealt to all cores whatever their size.
    features = staged.groupBy(*KEY, "decided_at", "early").agg(*feature_aggregations()).repartition(rows.sparkSession.sparkContext.defaultParallelism, *KEY)
    # Without late events both decisions are one, and it is scored once.
    count = F.max("log_count").over(Window.partitionBy(*KEY))
    scored = decide(detector, features.withColumn("_n", count).where(~F.col("early") | (F.col("log_count") < F.col("_n"))))
    of = lambda name, stage: F.max(F.when(F.col("early") == stage, F.col(name)))
    early_or_final = lambda name: F.coalesce(of(name, True), of(name, False))
    both = scored.groupBy(*KEY, "decided_at").agg(
        early_or_final("log_count").alias("early_log_count"),
        early_or_final("anomaly_score").alias("early_score"),
        early_or_final("prediction").alias("early_prediction"),
        *[of(name, False).alias(name) for name in ("log_count", "anomaly_score", "threshold", "prediction")],
    )
    return both.select(*[field.split()[0] for field in DECISIONS.split(", ")])


class EarlyDecisions:
    """Follows a stream of events and keeps its decisions under ``out_dir``."""

    def __init__(self, spark: SparkSession, detector: Detector, out_dir: str, window_seconds: int = 60, lateness_seconds: int = DEFAULT_LATENESS_SECONDS):
        self.spark, self.detector, self.out_dir = spark, detector, out_dir
        self.window_seconds, self.lateness_seconds = window_seconds, lateness_seconds

    def _stored(self, table: str) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.out_dir}/{table}")

    def _write(self, df: DataFrame, table: str, batch_id: int) -> DataFrame:
        path = f"{self.out_dir}/{table}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _add_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the events of a micro-batch that count and weren't delivered before."""
        counted = counted_rows(batch, self.lateness_seconds)
        oldest = counted.agg(F.min(F.unix_micros("timestamp"))).first()[0] or 0
        w = window_of(self.window_seconds)
        fresh = first_arrivals(counted).withColumn("w", w).select("*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).drop("w")
        stored = self._stored("rows")
        if stored is not None:
            # A redelivered event has the event time that it had at first.
            known = stored.where((F.col("batch_id") < batch_id) & (F.col("timestamp") >= F.timestamp_micros(F.lit(oldest))))
            fresh = fresh.join(known.select("event_seq"), "event_seq", "left_anti")
        return self._write(fresh, "rows", batch_id)

    def _settle(self, arrived: DataFrame, batch_id: int) -> DataFrame:
        """The windows that a micro-batch touches and those still open before it, with their time of decision if they have one."""
        state = arrived.groupBy(*KEY).agg(F.min("received_at").alias("first_arrival")).withColumn("decided_at", F.lit(None).cast("timestamp"))
        stored = self._stored("windows")
        if stored is not None:
            oldest = arrived.agg(F.min(F.unix_micros("window_start"))).first()[0] or 0
            before = stored.where(F.col("batch_id") < batch_id)
            decided = before.where(F.col("decided_at").isNotNull() & (F.col("window_start") >= F.timestamp_micros(F.lit(oldest))))
            touched = decided.join(state, KEY, "left_semi")
            still_open = before.where((F.col("batch_id") == batch_id - 1) & F.col("decided_at").isNull())
            state = state.unionByName(touched.drop("batch_id")).unionByName(still_open.drop("batch_id"))
            state = state.groupBy(*KEY).agg(F.min("first_arrival").alias("first_arrival"), F.max("decided_at").alias("decided_at"))
        state = state.withColumns({"since": F.unix_micros("first_arrival"), "end": F.unix_micros("window_end")})
        marks = arrived.groupBy(F.unix_micros("received_at").alias("at")).agg(F.max(F.unix_micros("window_start")).alias("passed"))
        closed = closing_times(state.where("decided_at is null").select("since", "end").distinct(), marks)
        state = state.join(closed, ["since", "end"], "left").withColumn("decided_at", F.coalesce("decided_at", F.timestamp_micros("closed")))
        return self._write(state.select(*KEY, "first_arrival", "decided_at"), "windows", batch_id)

    def _each_batch(self, batch: DataFrame, batch_id: int) -> None:
        windows = self._settle(self._add_rows(batch, batch_id), batch_id).where("decided_at is not null")
        rows = self._stored("rows").where(F.col("batch_id") <= batch_id)
        self._write(_decisions(self.detector, rows, windows), "decisions", batch_id)

    def follow(self, events: DataFrame) -> None:
        """Decide and revise windows until the input of the ``events`` stream is exhausted; a restart goes on from the checkpoint."""
        query = events.writeStream.foreachBatch(self._each_batch).option("checkpointLocation", f"{self.out_dir}/checkpoint")
        run_available(query.trigger(availableNow=True).start())

    def end_input(self) -> None:
        """Decide the windows that no event has closed; if more input comes after all, its decisions replace these."""
        windows = self._stored("windows")
        if windows is not None:
            last = windows.agg(F.max("batch_id")).first()[0]
            still_open = windows.where((F.col("batch_id") == last) & F.col("decided_at").isNull())
            self._write(_decisions(self.detector, self._stored("rows"), still_open), "decisions", END_OF_INPUT)

    def latest(self) -> DataFrame:
        """The last decision published for each window."""
        published = self._stored("decisions")
        if published is None:
            return self.spark.createDataFrame([], DECISIONS)
        newest = Window.partitionBy("window_start", "service").orderBy(F.desc("batch_id"))
        return published.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "batch_id")
