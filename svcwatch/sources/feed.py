"""The JSON event feed: parse payloads into typed public event fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svcwatch.schemas import FEED_PAYLOAD_SCHEMA

# Target type of each payload field; text is converted with try_cast.
FIELD_TYPES = {
    "event_seq": "bigint",
    "timestamp": "timestamp",
    "service": "string",
    "event_type": "string",
    "response_time_ms": "double",
    "cpu_usage": "double",
    "memory_usage": "double",
    "status_code": "int",
    "log_level": "string",
}


def _convert(field: str, kind: str) -> Column:
    text = F.col("_p").getField(field)
    if kind == "string":
        return text
    if kind == "int":
        # Accept "200" and 200 but also integral doubles such as 200.0.
        as_int = text.try_cast("int")
        as_double = text.try_cast("double")
        integral = F.when(as_double == F.floor(as_double), as_double.try_cast("int"))
        return F.coalesce(as_int, integral)
    if kind == "timestamp":
        # ISO text: 'Z' or an offset is converted to UTC, and a space may
        # replace the 'T'. Text without a zone is UTC whatever the session
        # time zone, so 'Z' is appended to it before the cast.
        trimmed = F.trim(text)
        has_zone = trimmed.rlike(r"(?i)\d{2}:\d{2}(:\d{2}(\.\d*)?)?\s*(z|[+-]\d{2}(:?\d{2})?)$")
        return F.when(has_zone, trimmed).otherwise(F.concat(trimmed, F.lit("Z"))).try_cast("timestamp")
    return text.try_cast(kind)


def parse_payload(feed: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the nine typed event fields parsed from the JSON ``payload_col``.

    Fields are read by name, so order and extra fields do not matter. Every
    field is read as text and converted, so numeric strings and integers for
    doubles are accepted; anything absent, null or not convertible is null.
    A null, truncated or non-object payload gives nulls everywhere, and
    ``_is_object`` is false for it.
    """
    parsed = feed.withColumns(
        {
            "_p": F.from_json(F.col(payload_col), FEED_PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"}),
            "_is_object": F.json_object_keys(F.col(payload_col)).isNotNull(),
        }
    )
    fields = [F.when(F.col("_is_object"), _convert(name, kind)).alias(name) for name, kind in FIELD_TYPES.items()]
    # As rows of a generator, the fields are settled before any filter on them. Spark would
    # otherwise move the filter below the parsing and parse the payload again for each field.
    return parsed.drop(*FIELD_TYPES).select("*", F.inline(F.array(F.struct(*fields)))).drop("_p")


def parse_json_events(feed: DataFrame) -> DataFrame:
    """One row per feed row: offset, arrival time, sequence number and typed fields."""
    return parse_payload(feed).select(
        "feed_offset",
        "received_at",
        *FIELD_TYPES.keys(),
    )
