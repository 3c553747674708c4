"""Features of overlapping windows, with each event aggregated once.

Events are first summed up in panes, the longest stretches that no window
begins or ends within. Windows are then put together from panes. Panes are
dealt to tasks by service and hour before they are copied to the windows that
contain them, so a greater overlap moves no more data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcwatch.functions.expressions import safe_ratio
from svcwatch.operators.windows import FEATURE_COLUMNS

# Window measure of each telemetry measurement.
_MEASURED = {"response_time_ms": "response_time", "cpu_usage": "cpu_usage", "memory_usage": "memory_usage"}
# Window rate of each test that an event can meet.
_COUNTED = {"error_rate": "status_code >= 500", "warn_rate": "log_level = 'WARN'", "error_log_rate": "log_level = 'ERROR'"}


def pane_totals(events: DataFrame, pane_seconds: int) -> DataFrame:
    """Sums, counts and maxima per service and pane; ``pane`` is its start in microseconds since 1970."""
    time = F.unix_micros("timestamp")
    totals = [F.count("*").alias("log_count")]
    for column, name in _MEASURED.items():
        totals += [F.sum(column).alias(f"sum_{name}"), F.count(column).alias(f"count_{name}"), F.max(column).alias(f"max_{name}")]
    totals += [F.count_if(F.expr(test)).alias(name) for name, test in _COUNTED.items()]
    return events.groupBy("service", (time - F.pmod(time, F.lit(pane_seconds * 1_000_000))).alias("pane")).agg(*totals)


def sliding_features(events: DataFrame, window_seconds: int = 60, slide_seconds: int = 15) -> DataFrame:
    """The window measures for every window of ``window_seconds`` that starts at a multiple of ``slide_seconds`` and holds an event."""
    if window_seconds <= 0 or slide_seconds <= 0:
        raise ValueError("window_seconds and slide_seconds must be positive")
    pane_seconds = math.gcd(window_seconds, slide_seconds)
    length, slide, pane = (n * 1_000_000 for n in (window_seconds, slide_seconds, pane_seconds))
    stretch = F.lit(max(3600 * 1_000_000, 10 * length))
    panes = pane_totals(events, pane_seconds)
    first = F.ceil((F.col("pane") + pane - length) / F.lit(slide)) * slide
    last = F.floor(F.col("pane") / F.lit(slide)) * slide
    panes = panes.withColumns({"first": first, "last": last}).where("first <= last")
    # A pane near the end of a stretch also belongs to windows that start in the one before.
    dealt = panes.withColumn("stretch", F.explode(F.sequence(F.floor(F.col("first") / stretch), F.floor(F.col("last") / stretch)))).repartition("service", "stretch")
    starts = F.filter(F.sequence("first", "last", F.lit(slide)), lambda s: F.floor(s / stretch) == F.col("stretch"))
    totals = [c for c in panes.columns if c not in ("service", "pane", "first", "last")]
    windows = dealt.withColumn("start", F.explode(starts)).groupBy("service", "stretch", "start").agg(
        *[(F.max(c) if c.startswith("max_") else F.sum(c)).alias(c) for c in totals]
    )
    measures = {f"avg_{name}": F.try_divide(f"sum_{name}", f"count_{name}") for name in _MEASURED.values()}
    measures |= {name: safe_ratio(F.col(name), F.col("log_count")) for name in _COUNTED}
    return windows.select(
        F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(F.col("start") + length).alias("window_end"),
        "service",
        *[measures.get(c, F.col(c)).alias(c) for c in FEATURE_COLUMNS],
    )
