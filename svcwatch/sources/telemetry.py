"""Telemetry scans: typed events, one row per event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from svcwatch.functions.expressions import nan_to_null
from svcwatch.schemas import EVENT_COLUMNS, MEASUREMENT_COLUMNS, REQUIRED_TELEMETRY_COLUMNS


class MissingColumnsError(ValueError):
    """A table lacks columns that a job requires."""

    def __init__(self, missing):
        self.missing = sorted(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def require_columns(df: DataFrame, required) -> None:
    """Fail, naming the missing columns in sorted order, when any is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing)


def typed_telemetry(raw: DataFrame) -> DataFrame:
    """Cast the telemetry columns to their declared types.

    ``event_type`` is optional and becomes null when absent. Extra columns are
    kept so later steps can still reach them.
    """
    require_columns(raw, REQUIRED_TELEMETRY_COLUMNS)
    df = raw if "event_type" in raw.columns else raw.withColumn("event_type", F.lit(None).cast("string"))
    return df.withColumns(
        {
            "event_seq": F.col("event_seq").cast("bigint"),
            "timestamp": F.col("timestamp").cast("timestamp"),
            "received_at": F.col("received_at").cast("timestamp"),
            "service": F.col("service").cast("string"),
            "event_type": F.col("event_type").cast("string"),
            "response_time_ms": F.col("response_time_ms").cast("double"),
            "cpu_usage": F.col("cpu_usage").cast("double"),
            "memory_usage": F.col("memory_usage").cast("double"),
            "status_code": F.col("status_code").cast("int"),
            "log_level": F.col("log_level").cast("string"),
        }
    )


def first_arrivals(df: DataFrame) -> DataFrame:
    """Keep one row per ``event_seq``: the one received first.

    Redelivered events repeat a row with a later ``received_at``. The window is
    partitioned by ``event_seq`` and filtered to the first row, which Spark
    plans with a partial group limit before the shuffle, so repeats are
    dropped map-side.
    """
    order = Window.partitionBy("event_seq").orderBy(F.col("received_at").asc_nulls_last())
    return df.withColumn("_arrival", F.row_number().over(order)).filter(F.col("_arrival") == 1).drop("_arrival")


def load_telemetry(raw: DataFrame, keep_received_at: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed telemetry with one row per event.

    Requires the columns of ``REQUIRED_TELEMETRY_COLUMNS`` and raises
    ``MissingColumnsError`` naming the absent ones in sorted order. Among rows
    sharing an ``event_seq`` the first received is kept. Rows with a null time
    or service are dropped, NaN measurements become null and text is kept as
    written. Columns named in ``keep`` come along as they are.
    """
    df = typed_telemetry(raw)
    cols = list(EVENT_COLUMNS) + (["received_at"] if keep_received_at else []) + list(keep)
    df = df.select(*EVENT_COLUMNS, "received_at", *keep)
    df = first_arrivals(df.filter(F.col("timestamp").isNotNull() & F.col("service").isNotNull()))
    df = df.withColumns({c: nan_to_null(c) for c in MEASUREMENT_COLUMNS})
    return df.select(*cols)
