"""Event validation, quarantine, cleaning and neutral truth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svcwatch.functions.expressions import clip_round
from svcwatch.schemas import LOG_LEVELS, NORMAL

# Default clipping bounds for measurements: (lower, upper).
DEFAULT_CLIP_BOUNDS = {
    "response_time_ms": (40.0, 2000.0),
    "cpu_usage": (1.0, 100.0),
    "memory_usage": (5.0, 100.0),
}


def _missing_double(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def rule_failures() -> list[tuple[str, Column]]:
    """The public event rules as (column name, failure test), sorted by name.

    Bounds are inclusive. ``NaN >= 0`` is true in Spark, so NaN is tested
    explicitly; log levels are compared exactly with ``isin`` because a
    regular expression anchored with ``$`` would accept a trailing newline.
    """
    def percent_fails(name: str) -> Column:
        c = F.col(name)
        return _missing_double(c) | (c < 0) | (c > 100)

    rt = F.col("response_time_ms")
    status = F.col("status_code")
    return [
        ("cpu_usage", percent_fails("cpu_usage")),
        ("event_type", F.col("event_type").isNull() | (F.length("event_type") == 0)),
        ("log_level", F.col("log_level").isNull() | ~F.col("log_level").isin(*LOG_LEVELS)),
        ("memory_usage", percent_fails("memory_usage")),
        ("response_time_ms", _missing_double(rt) | (rt < 0)),
        ("service", F.col("service").isNull() | (F.length("service") == 0)),
        ("status_code", status.isNull() | (status < 100) | (status > 599)),
        ("timestamp", F.col("timestamp").isNull()),
    ]


def errors_column() -> Column:
    """Sorted array of the names of the rules a row breaks; empty when valid."""
    checks = [F.when(test, F.lit(name)) for name, test in rule_failures()]
    return F.array_compact(F.array(*checks))


def is_valid_column() -> Column:
    """True when a row passes every rule (cheaper than building the array)."""
    fails = None
    for _, test in rule_failures():
        fails = test if fails is None else (fails | test)
    return ~fails


def validate_events(events: DataFrame) -> DataFrame:
    """Add ``errors``: the sorted names of failing columns, one row per input row."""
    return events.withColumn("errors", errors_column())


def valid_events(events: DataFrame) -> DataFrame:
    """Rows that pass every public event rule, unchanged."""
    return events.filter(is_valid_column())


def quarantine_invalid(events: DataFrame, quarantine_path: str, mode: str = "append") -> DataFrame:
    """Write failing rows with their errors to ``quarantine_path``; return the valid rows."""
    checked = validate_events(events)
    checked.filter(F.size("errors") > 0).write.mode(mode).parquet(quarantine_path)
    return checked.filter(F.size("errors") == 0).drop("errors")


def quarantine_summary(events: DataFrame) -> DataFrame:
    """Rows rejected per (service, rule), with the service's total row count.

    A row that breaks two rules counts under both. Every row is counted, so
    repeats count again; the service is grouped exactly as written and a null
    service forms its own group. Both counts come from one partial
    aggregation keyed by service, then a small explode of rule counters.
    """
    rules = [name for name, _ in rule_failures()]
    per_service = events.groupBy("service").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(test).alias(f"_rej_{name}") for name, test in rule_failures()],
    )
    stacked = per_service.select(
        "service",
        "total_rows",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"_rej_{r}").alias("rejected_rows")) for r in rules])).alias("r"),
    )
    return stacked.select(
        "service",
        F.col("r.rule").alias("rule"),
        F.col("r.rejected_rows").cast("bigint").alias("rejected_rows"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
    ).filter(F.col("rejected_rows") > 0)


def clip_measurements(events: DataFrame, bounds: dict | None = None, places: int = 3) -> DataFrame:
    """Clip each measurement to its bounds and round to ``places`` decimals."""
    bounds = {**DEFAULT_CLIP_BOUNDS, **(bounds or {})}
    for name, (lo, hi) in bounds.items():
        if lo > hi:
            raise ValueError(f"lower bound above upper bound for {name}")
    return events.withColumns({name: clip_round(name, lo, hi, places) for name, (lo, hi) in bounds.items()})


def default_truth(events: DataFrame) -> DataFrame:
    """Neutral truth for unlabelled events: label 0, no incident, type ``normal``."""
    return events.withColumns(
        {
            "label": F.lit(0).cast("int"),
            "incident_id": F.lit(None).cast("string"),
            "anomaly_type": F.lit(NORMAL),
        }
    )


def catalog_coverage(telemetry: DataFrame, incidents: DataFrame, services: DataFrame) -> DataFrame:
    """Service names used by telemetry or incidents, and whether the catalog knows them.

    One row per distinct service string (exactly as written) with its
    telemetry row count, incident row count and ``in_catalog``. Spelling
    variants such as upper-cased names or surrounding spaces show up as
    names outside the catalog. Both counts are partial aggregations; the
    catalog side is a distinct list of names joined on the service key.
    """
    events = telemetry.filter(F.col("service").isNotNull()).groupBy("service").agg(F.count(F.lit(1)).alias("telemetry_rows"))
    manifest = incidents.filter(F.col("service").isNotNull()).groupBy("service").agg(F.count(F.lit(1)).alias("incident_rows"))
    catalog = services.select("service").distinct().withColumn("in_catalog", F.lit(True))
    used = events.join(manifest, "service", "full_outer")
    return used.join(catalog, "service", "left").select(
        "service",
        F.coalesce(F.col("telemetry_rows"), F.lit(0)).cast("bigint").alias("telemetry_rows"),
        F.coalesce(F.col("incident_rows"), F.lit(0)).cast("bigint").alias("incident_rows"),
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
    )
