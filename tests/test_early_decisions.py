"""Early decisions on windows, with the input cut in several ways, against a plain search over all events."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from svcwatch.streaming.early import closing_times, next_at_least
from tests.folders import START, at


class CountingDetector:
    """Stands in for a fitted detector: the score of a window is its greatest response time."""

    threshold = 150.0

    def score(self, rows):
        return rows.withColumn("anomaly_score", F.col("max_response_time"))


def plain_decisions(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r["received_at"]):
        if abs((r["received_at"] - r["timestamp"]).total_seconds()) <= 6 * 3600:
            first.setdefault(r["event_seq"], r)
    windows = {}
    for r in first.values():
        windows.setdefault(((r["timestamp"] - START).total_seconds() // 60 * 60, r["service"]), []).append(r)
    found = set()
    for (start, service), members in windows.items():
        since = min(r["received_at"] for r in members)
        closed = min((r["received_at"] for r in first.values() if r["timestamp"] >= at(start + 60) and r["received_at"] >= since), default=None)
        score = lambda part: (len(part), max(r["response_time_ms"] for r in part))
        (early, early_score), (count, last_score) = score([r for r in members if closed is None or r["received_at"] <= closed]), score(members)
        found.add((at(start), at(start + 60), service, closed, early, early_score, int(early_score >= 150), count, last_score, 150.0, int(last_score >= 150)))
    return found


def test_next_at_least_matches_a_scan():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 7, 8, 33):
        values, starts, least = rng.integers(0, 9, size), rng.integers(0, size + 1, 200), rng.integers(0, 11, 200)
        want = [next((i for i in range(s, size) if values[i] >= v), size) for s, v in zip(starts, least)]
        assert next_at_least(values, starts, least).tolist() == want


def test_closing_times_match_a_scan_over_spans(spark):
    rng = random.Random(2)
    marks = {rng.randrange(-3000, 3000): rng.randrange(100) for _ in range(300)}
    waiting = {(rng.randrange(-3100, 3100), rng.randrange(110)) for _ in range(300)}
    found = closing_times(spark.createDataFrame(list(waiting), "since long, end long"), spark.createDataFrame(list(marks.items()), "at long, passed long"), (10, 200, None))
    want = {(since, end, min((a for a, passed in marks.items() if a >= since and passed >= end), default=None)) for since, end in waiting}
    assert {tuple(r) for r in found.collect()} == want
