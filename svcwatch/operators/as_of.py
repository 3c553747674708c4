"""As-of join: each row with the latest earlier row of another table.

Both tables are merged in time order within slices of time, so one key with
very many rows is spread over tasks. What was last known before a slice is
carried into it from one row per key and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svcwatch.operators.incidents import time_bucket

_KNOWN, _ASKED = 0, 1  # at equal times, what is known comes first


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, values: list[str], slice_seconds: int = 3600) -> DataFrame:
    """``left`` with the ``values`` of the latest row of ``right`` of the same key, at or before its time, however long ago.

    The values are null where there is none, and for rows without a key or
    time. Among rows of ``right`` of one key and time, the greatest values
    count, in the order of their columns. Every row of ``left`` stays, once.
    Columns of ``left`` with the name of a value are replaced.
    """
    left = left.select(*[F.col(f"`{c}`") for c in left.columns if c not in values])
    right = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    value, row = F.struct(*values), F.struct(*[F.col(f"`{c}`") for c in left.columns])
    value_type, row_type = right.select(value.alias("v")).schema["v"].dataType, left.select(row.alias("r")).schema["r"].dataType

    def entries(df: DataFrame, time: Column, side: int, value: Column, row: Column, part: Column | None = None) -> DataFrame:
        part = time_bucket(time, slice_seconds) if part is None else part
        return df.select(F.col(key).alias("key"), part.alias("slice"), time.alias("time"), F.lit(side).alias("side"), value.alias("value"), row.alias("row"))

    nothing = F.lit(None).cast(row_type)
    known = entries(right, F.col(right_time), _KNOWN, value, nothing)
    asked = entries(left, F.col(left_time), _ASKED, F.lit(None).cast(value_type), row)
    complete = F.col("key").isNotNull() & F.col("time").isNotNull()

    last = known.groupBy("key", "slice").agg(F.max(F.struct("time", "value")).alias("last"))
    needed = asked.where(complete).select("key", "slice").distinct().join(last, ["key", "slice"], "full_outer")
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = needed.withColumn("last", F.last("last", ignorenulls=True).over(before)).where("last is not null")
    carried = carried.select("key", "slice", "last.time", F.lit(_KNOWN).alias("side"), "last.value", nothing.alias("row"))

    order = Window.partitionBy("key", "slice").orderBy("time", "side", "value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = known.union(carried).union(asked.where(complete)).withColumn("value", F.last("value", ignorenulls=True).over(order))
    found = merged.where(F.col("side") == _ASKED).union(asked.where(~complete))
    return found.select(*[F.col("row")[c].alias(c) for c in left.columns], *[F.col("value")[c].alias(c) for c in values])
