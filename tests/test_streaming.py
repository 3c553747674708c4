"""Streaming jobs: stream plus flush equals batch, restarts, resets and feed ingestion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from svcwatch.operators.incidents import resolve_overlaps
from svcwatch.session import new_work_dir
from svcwatch.streaming import ingest
from tests.frames import spark_rows


def test_labelled_stream_uses_disjoint_segments(spark, odd):
    segments = resolve_overlaps(spark.read.parquet(f"{odd}/incidents.parquet"))
    rows = spark_rows(segments, ["service", "start_time", "end_time"])
    by_service = {}
    for service, start, end in rows:
        by_service.setdefault(service, []).append((start, end))
    for spans in by_service.values():
        spans.sort()
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_feed_events_without_sequence_number_are_each_appended_once(spark, odd):
    feed = spark.read.parquet(f"{odd}/telemetry_feed.parquet")
    offsets = [r[0] for r in ingest.check_feed(feed).filter("accepted").select("feed_offset").orderBy("feed_offset").limit(4).collect()]
    picked = feed.filter(F.col("feed_offset").isin(offsets))

    # Made-up deliveries: accepted payloads with the sequence number removed, at new offsets.
    def unkeyed(shift, chosen):
        rows = picked.filter(F.col("feed_offset").isin(chosen))
        return rows.withColumns(
            {
                "payload": F.regexp_replace("payload", r'"event_seq"\s*:\s*-?[0-9]+\s*,?', ""),
                "feed_offset": F.col("feed_offset") + F.lit(shift),
            }
        )

    early = unkeyed(10**12, offsets[:2])
    work = new_work_dir(spark, "test-ingest-unkeyed")
    picked.unionByName(early).coalesce(1).write.parquet(f"{work}/input", mode="append")
    ingest.ingest_feed(spark, f"{work}/input", f"{work}/out")
    # The second file repeats the early offsets, as a source re-sending after a restart would.
    unkeyed(2 * 10**12, offsets).unionByName(early).coalesce(1).write.parquet(f"{work}/input", mode="append")
    ingest.ingest_feed(spark, f"{work}/input", f"{work}/out")
    decisions = spark.read.parquet(f"{work}/out/decisions")
    assert decisions.filter(F.col("accepted") & F.col("event_seq").isNull()).count() == 8
    accepted = spark.read.parquet(f"{work}/out/accepted")
    assert accepted.filter(F.col("event_seq").isNull()).count() == 6
    assert accepted.filter(F.col("event_seq").isNotNull()).count() == 4
    assert accepted.count() == accepted.select("feed_offset").distinct().count()
