"""Latency percentiles of long periods from small summaries of each minute.

A minute's latencies are kept as a quantile sketch. Sketches can be merged, so
hours, days or any other period are made from the stored minutes and no event
is read again. Counts are exact; a percentile's rank is off by 0.005 at most
in nearly all cases, and not at all in periods of fewer events than
``SKETCH_SIZE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 1000
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def minute_summaries(events: DataFrame) -> DataFrame:
    """One row per service and minute with events: their number and a sketch of their latencies."""
    minute = F.date_trunc("minute", "timestamp")
    return events.groupBy(minute.alias("minute"), "service").agg(
        F.count("*").alias("events"), F.kll_sketch_agg_double("response_time_ms", SKETCH_SIZE).alias("latencies")
    )


def latency_percentiles(summaries: DataFrame, periods: tuple[str, ...] = ("hour", "day")) -> DataFrame:
    """``events`` and latency percentiles per service for each period, named as ``date_trunc`` knows it."""
    named = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "minute").alias("period_start")) for p in periods])
    merged = (
        summaries.select("service", "events", "latencies", F.inline(named))
        .groupBy("period", "period_start", "service")
        .agg(F.sum("events").alias("events"), F.kll_merge_agg_double("latencies", SKETCH_SIZE).alias("latencies"))
    )
    found = [F.kll_sketch_get_quantile_double("latencies", F.lit(q)).alias(name) for name, q in PERCENTILES.items()]
    return merged.select("period", "period_start", "service", "events", *found)
