"""The stored window table after further loads: equal to a full build, with untouched files left alone."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from svcwatch.operators.window_store import add_telemetry, read_windows
from svcwatch.plans import telemetry_jobs as tj
from svcwatch.plans.telemetry_sql import BUILD_LABELLED_WINDOWS_SQL
from svcwatch.session import new_work_dir
from tests.folders import at, data_folder, event, incident
from tests.frames import assert_same_rows


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_only_touched_hours_are_replaced(spark):
    # Made-up telemetry: the second load has a late event of the first hour, a redelivered one, an invalid one and a new service.
    first = [event(1, 0), event(2, 30, status_code=500), event(3, 3600), event(4, 7200), event(5, 7210, "b")]
    second = [event(6, 59, delay=9000, log_level="WARN"), event(3, 3600, delay=9000), event(7, 3601, cpu_usage=-1.0), event(8, 7230, "c")]
    folder = data_folder(spark, first + second, [incident("I1", "a", 20, 70)])
    raw, manifest = tj.telemetry(spark, folder), tj.incidents(spark, folder)
    store = new_work_dir(spark, "test-store")
    late = F.col("received_at") > F.lit(at(7210))
    made = add_telemetry(raw.where(~late), manifest, store)
    assert {(r.window_start, r.service, r.change) for r in made.collect()} == {(at(s), v, "new") for s, v in ((0, "a"), (3600, "a"), (7200, "a"), (7200, "b"))}
    before = files(store)

    changes = add_telemetry(raw.where(late), manifest, store)
    assert {(r.window_start, r.service, r.change) for r in changes.collect()} == {(at(0), "a", "revised"), (at(7200), "c", "new")}
    window = read_windows(spark, store).where(F.col("window_start") == F.lit(at(0))).first()
    assert (window.log_count, window.error_rate, window.warn_rate, window.incident_id) == (3, 1 / 3, 1 / 3, "I1")
    after = files(store)
    kept = {path for path in before if after.get(path) == before[path]}
    hours = lambda paths: {p.split("/")[-2] for p in paths if "/windows/" in p}
    assert len(hours(before)) == 3 and len(hours(kept)) == 1  # the hour from 13:00, with only a repeat and an invalid event
    assert all(p in kept for p in before if "/events/" in p)

    assert add_telemetry(raw.where(late), manifest, store).count() == 0 and files(store) == after


def test_two_loads_equal_a_full_build(spark, sf001):
    store = new_work_dir(spark, "test-store")
    found = tj.refresh_labelled_windows_job(spark, sf001, store=store)
    assert_same_rows(found.drop("change"), sf001, BUILD_LABELLED_WINDOWS_SQL)
    counts = {r.change: r["count"] for r in found.groupBy("change").count().collect()}
    assert min(counts[c] for c in ("new", "revised", "kept")) > 0
    # Other cuts give the same table.
    other = tj.refresh_labelled_windows_job(spark, sf001, last_seconds=15 * 3600)
    assert_same_rows(other.drop("change"), sf001, BUILD_LABELLED_WINDOWS_SQL)
