"""Chronological train, validation and test splits.

A split is defined by the rank of distinct times, so every row sharing a time
lands in the same split. Only the two cut times are found (by a distributed
rank search) and then every row is labelled with a comparison, which keeps
the split a map-only step over the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcwatch.operators.ordered import ranked_slices, values_at_ranks


class SplitError(ValueError):
    """A split would be empty, shared or is badly configured."""


def check_fractions(train_fraction: float, validation_fraction: float) -> None:
    """Both fractions in (0, 1) and their sum below 1."""
    f, v = float(train_fraction), float(validation_fraction)
    if not (0.0 < f < 1.0) or not (0.0 < v < 1.0) or not (f + v < 1.0):
        raise SplitError("train and validation fractions must lie in (0, 1) and sum to less than 1")


def split_ranks(n: int, train_fraction: float, validation_fraction: float, clamp: bool) -> tuple[int, int]:
    """First validation rank ``a`` and first test rank ``b`` among ``n`` distinct times."""
    f, v = float(train_fraction), float(validation_fraction)
    a = math.floor(n * f)
    b = math.floor(n * (f + v))
    if clamp:
        if n < 3:
            raise SplitError(f"need at least 3 distinct times to split, got {n}")
        a = max(1, a)
        b = min(max(a + 1, b), n - 1)
    if a <= 0 or b <= a or b >= n:
        raise SplitError(f"a split would be empty: {n} distinct times give train {a}, validation {b - a}, test {n - b}")
    return a, b


def cut_times(df: DataFrame, time_col: str, train_fraction: float, validation_fraction: float, clamp: bool):
    """The first validation time and the first test time."""
    check_fractions(train_fraction, validation_fraction)
    sliced, starts = ranked_slices(df, time_col)
    n = sum(size for _, _, size in starts)
    a, b = split_ranks(n, train_fraction, validation_fraction, clamp)
    values = values_at_ranks(sliced, starts, time_col, [a, b])
    return values[a], values[b]


def assign_split(df: DataFrame, time_col: str, cut1, cut2) -> DataFrame:
    """Label rows ``train`` before ``cut1``, ``validation`` before ``cut2``, else ``test``."""
    t = F.col(time_col)
    c1, c2 = F.lit(cut1).cast("timestamp"), F.lit(cut2).cast("timestamp")
    return df.withColumn("split", F.when(t < c1, "train").when(t < c2, "validation").otherwise("test"))


def temporal_split(windows: DataFrame, train_fraction: float = 0.6, validation_fraction: float = 0.2, time_col: str = "window_start") -> DataFrame:
    """Split windows by the rank of distinct window starts, with small-input clamps."""
    cut1, cut2 = cut_times(windows, time_col, train_fraction, validation_fraction, clamp=True)
    return assign_split(windows, time_col, cut1, cut2)


def event_split(events: DataFrame, train_fraction: float = 0.6, validation_fraction: float = 0.2, time_col: str = "timestamp") -> DataFrame:
    """Split events by the rank of distinct event times, without clamps."""
    cut1, cut2 = cut_times(events, time_col, train_fraction, validation_fraction, clamp=False)
    return assign_split(events, time_col, cut1, cut2)


def normal_training_rows(split_rows: DataFrame, label_col: str = "anomaly_label") -> DataFrame:
    """Training rows with label 0, on which the isolation detector is fitted."""
    return split_rows.filter((F.col("split") == "train") & (F.col(label_col) == 0))


def time_blocks(rows: DataFrame, blocks: int, time_col: str = "window_start") -> DataFrame:
    """Number ``rows`` from block 0 on, with equally many distinct times in each ``block`` as far as possible."""
    at = F.unix_micros(time_col)
    sliced, starts = ranked_slices(rows.select(at.alias("at")), "at")
    n = sum(size for _, _, size in starts)
    if n < blocks:
        raise SplitError(f"need at least {blocks} distinct times for {blocks} blocks, got {n}")
    first = values_at_ranks(sliced, starts, "at", [-(-b * n // blocks) for b in range(1, blocks)])
    return rows.withColumn("block", sum((at >= F.lit(v)).cast("int") for v in first.values()))


def fold_of_blocks(blocked: DataFrame, validation: int) -> DataFrame:
    """Train on the blocks before ``validation``, choose thresholds on it, and test on the one after; later rows are left out."""
    split = F.when(F.col("block") < validation, "train").when(F.col("block") == validation, "validation").otherwise("test")
    return blocked.filter(F.col("block") <= validation + 1).withColumn("split", split).drop("block")
