"""Latency summaries, sliding windows, as-of joins and the reliability report, by hand and by brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from svcwatch.operators.as_of import as_of_join
from svcwatch.operators.reports import reliability_report
from svcwatch.operators.sliding import sliding_features
from svcwatch.plans import telemetry_jobs as tj
from svcwatch.plans.telemetry_sql import WINDOW_FEATURES_SQL
from tests.folders import at, data_folder, event
from tests.frames import assert_same_rows


def test_latency_percentiles_lie_within_their_rank_error(spark, sf001):
    events = {}
    for r in tj.valid_telemetry(spark, sf001).select("timestamp", "service", "response_time_ms").collect():
        for period, start in (("hour", r.timestamp.replace(minute=0, second=0, microsecond=0)), ("day", r.timestamp.replace(hour=0, minute=0, second=0, microsecond=0))):
            events.setdefault((period, start, r.service), []).append(r.response_time_ms)
    found = tj.latency_percentiles_job(spark, sf001).collect()
    assert {(r.period, r.period_start, r.service): r.events for r in found} == {k: len(v) for k, v in events.items()}
    for r in found:
        values = sorted(events[r.period, r.period_start, r.service])
        n = len(values) - 1
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert values[math.floor(max(q - 0.01, 0) * n)] <= got <= values[math.ceil(min(q + 0.01, 1) * n)]


def test_sliding_windows_hold_each_event_as_often_as_they_overlap(spark):
    folder = data_folder(spark, [event(1, 59, status_code=500), event(2, 61, response_time_ms=300.0), event(3, 10, "b")])
    found = {(r.window_start, r.service): r for r in sliding_features(tj.valid_telemetry(spark, folder)).collect()}
    assert {(s, v): r.log_count for (s, v), r in found.items()} == {
        **{(at(s), "a"): n for s, n in ((0, 1), (15, 2), (30, 2), (45, 2), (60, 1))}, **{(at(s), "b"): 1 for s in (-45, -30, -15, 0)},
    }
    both = found[at(15), "a"]
    assert (both.avg_response_time, both.max_response_time, both.error_rate, both.window_end) == (200.0, 300.0, 0.5, at(75))


@pytest.mark.parametrize("window,slide", [(60, 60), (60, 15), (60, 45), (30, 60)])
def test_sliding_windows_equal_a_direct_aggregation(spark, sf0001, window, slide):
    events = tj.valid_telemetry(spark, sf0001)
    if (window, slide) == (60, 60):
        assert_same_rows(sliding_features(events, window, slide), sf0001, WINDOW_FEATURES_SQL)
    w = F.window("timestamp", f"{window} seconds", f"{slide} seconds") if slide <= window else None
    if w is not None:
        want = events.groupBy(w.alias("w"), "service").agg(F.count("*").alias("n"), F.max("cpu_usage").alias("m")).select("w.start", "service", "n", "m")
        got = sliding_features(events, window, slide).select("window_start", "service", "log_count", "max_cpu_usage")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    else:
        assert sliding_features(events, window, slide).where("unix_seconds(window_start) % 60 != 0").count() == 0


def test_overlap_moves_no_more_data(spark, sf0001):
    events = tj.valid_telemetry(spark, sf0001)
    plans = [sliding_features(events, 60, slide)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for slide in (60, 15)]
    assert plans[0] == plans[1]


def test_as_of_join_finds_the_latest_earlier_row(spark):
    rng = random.Random(4)
    left = [(i, rng.choice("aab") if i % 9 else None, at(60 * rng.randrange(400)) if i % 7 else None, "old") for i in range(400)]
    right = [(rng.choice("aac"), at(60 * rng.randrange(100, 300)), rng.randrange(5)) for _ in range(80)] + [("a", None, 9), (None, at(0), 9)]
    frames = spark.createDataFrame(left, "id int, name string, time timestamp, value string"), spark.createDataFrame(right, "name string, seen timestamp, value int")
    want = {}
    for i, name, time, _ in left:
        earlier = [(s, v) for n, s, v in right if n == name and None not in (name, time, s) and s <= time]
        want[i] = max(earlier, default=(None, None))
    for seconds in (600, 3600, 10**6):
        got = as_of_join(*frames, "name", "time", "seen", ["seen", "value"], seconds).collect()
        assert len(got) == len(left) and {r.id: (r.seen, r.value) for r in got} == want


def test_shared_incidents_and_minutes_count_once_at_each_level(spark):
    windows = spark.createDataFrame(
        [
            (at(0), "a", 10, 0.1, 1, "I1", 1), (at(0), "b", 20, 0.5, 1, "I1", 1), (at(60), "a", 10, 0.0, 1, "I2", 0), (at(60), "b", 5, 0.0, 0, None, 1),
            (at(0), "c", 1, 1.0, 1, "I3", 1), (at(0), "d", 3, 1 / 3, 0, None, 0), (at(0), " a", 7, 0.0, 0, None, 0),
        ],
        "window_start timestamp, service string, log_count long, error_rate double, anomaly_label int, incident_id string, prediction int",
    )
    catalog = spark.createDataFrame([("a", "gold", "core"), ("b", "gold", "core"), ("c", "gold", None), ("d", "base", None)], "service string, tier string, owner_team string")
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in reliability_report(windows, catalog).collect()}
    assert rows["all", None, None, None] == (5, 56, 13, 3, 2, 4, 2)
    assert rows["tier", "gold", None, None] == (3, 46, 12, 3, 2, 4, 2)
    assert rows["team", "gold", "core", None] == (2, 45, 11, 2, 2, 3, 1)
    assert rows["team", "gold", None, None] == (1, 1, 1, 1, 1, 1, 1)
    assert rows["service", "gold", "core", "a"] == (1, 20, 1, 2, 2, 1, 1)
    assert rows["service", "uncatalogued", None, " a"] == (1, 7, 0, 0, 0, 0, 0)
    assert len(rows) == 5 + 4 + 3 + 1
