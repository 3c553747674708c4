"""Whole rows in ascending id order over many partitions, each range of ids in a partition of its own."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

LAST = 2**63 - 1


def id_key(name: str) -> Column:
    """The id to sort by; rows without one come last."""
    return F.coalesce(F.col(f"`{name}`").cast("long"), F.lit(LAST))


def first_ids(ids: DataFrame, name: str, parts: int) -> list[int]:
    """The first id of each of about ``parts`` equal ranges, all of them ids of the table; empty for an empty table.

    Only this list, at most one id for each partition, reaches the driver.
    """
    shares = [i / parts for i in range(1, parts)]
    low, cuts = ids.select(id_key(name).alias("k")).agg(F.min("k"), F.percentile_approx("k", shares or [0.5], 100 * parts)).first()
    return [] if low is None else sorted({low, *(cuts if parts > 1 else [])})


def range_of(name: str, firsts: list[int]) -> Column:
    """The number of the range that holds a row's id."""
    starts = np.array(firsts, np.int64)

    @pandas_udf("int")
    def find(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids.to_numpy(), side="right") - 1).clip(lower=0)

    return find(id_key(name))
