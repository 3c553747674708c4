"""Order-dependent computations that stay distributed.

A window function ordered over a whole group runs that group in one task. A
group can hold a large share of all rows (one detector run, or every distinct
event time of a table), so these helpers range-partition the rows on
``(group, order)`` first: each task then sorts one contiguous slice, and the
slices are stitched together with small per-slice totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svcwatch.session import materialize


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_sums(
    df: DataFrame,
    group_cols,
    order: list[Column],
    value_cols,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``run_<v>``: the inclusive running sum of each ``v`` in ``order`` within each group.

    ``order`` must make rows of a group distinct (aggregate ties first, or add a
    tie-breaking column). Rows are range-partitioned on ``group + order``, so a
    large group spans several slices; each slice's running sums are offset by
    the totals of the slices before it.
    """
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    n = _partitions(df, num_partitions)
    sliced = df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order).withColumn("_slice", F.spark_partition_id())
    local_w = Window.partitionBy("_slice", *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Written once, so the slices seen by the totals and by the join agree.
    local = materialize(sliced.withColumns({f"_loc_{v}": F.sum(v).over(local_w) for v in value_cols}), "running-sums")
    totals = local.groupBy("_slice", *group_cols).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before_w = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice", *group_cols, *[F.coalesce(F.sum(f"_tot_{v}").over(before_w), F.lit(0)).alias(f"_off_{v}") for v in value_cols]
    )
    joined = local.join(offsets, on=["_slice", *group_cols], how="inner")
    out = joined.withColumns({f"run_{v}": F.col(f"_loc_{v}") + F.col(f"_off_{v}") for v in value_cols})
    return out.drop("_slice", *[f"_loc_{v}" for v in value_cols], *[f"_off_{v}" for v in value_cols])


def ranked_slices(values: DataFrame, col: str) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Distinct values of ``col`` range-partitioned into written slices.

    Returns the slices and, per non-empty slice in order, ``(slice, first
    rank, size)``. Only these per-slice counts reach the driver.
    """
    distinct = values.select(col).filter(F.col(col).isNotNull()).distinct()
    n = _partitions(values, None)
    sliced = materialize(distinct.repartitionByRange(n, F.col(col)).withColumn("_slice", F.spark_partition_id()), "ranks")
    counts = {r["_slice"]: r["n"] for r in sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("n")).collect()}
    starts, offset = [], 0
    for s in sorted(counts):
        starts.append((s, offset, counts[s]))
        offset += counts[s]
    return sliced, starts


def values_at_ranks(sliced: DataFrame, starts, col: str, ranks) -> dict[int, object]:
    """The values at zero-based ``ranks``; only the slices holding them are sorted."""
    result = {}
    for rank in sorted(set(int(r) for r in ranks)):
        for s, first, size in starts:
            if first <= rank < first + size:
                row = sliced.filter(F.col("_slice") == s).select(col).orderBy(col).offset(rank - first).limit(1).collect()
                result[rank] = row[0][0]
                break
    return result


def distinct_values_at_ranks(values: DataFrame, col: str, ranks) -> dict[int, object]:
    """The values at zero-based ``ranks`` among the distinct values of ``col``."""
    sliced, starts = ranked_slices(values, col)
    return values_at_ranks(sliced, starts, col, ranks)


def count_distinct(values: DataFrame, col: str) -> int:
    """Number of distinct non-null values of ``col``."""
    return values.select(col).filter(F.col(col).isNotNull()).distinct().count()


def quantiles(df: DataFrame, group_cols, value: str, probabilities: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per group, one column per name in ``probabilities``.

    Values between two positions are interpolated linearly. Equal values are
    counted before they are ranked, and a large group is ranked in slices.
    Null values are left out; group columns must not be null.
    """
    group_cols = list(group_cols)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_sums(counts, group_cols, [F.col(value).asc()], ["n"])
    ranked = ranked.join(ranked.groupBy(*group_cols).agg(F.sum("n").alias("total")), group_cols)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("run_n") - F.col("n") <= rank) & (rank < F.col("run_n")), F.col(value)))

    found = []
    for name, p in probabilities.items():
        position = (F.col("total") - 1) * F.lit(float(p))
        low = F.floor(position)
        found += [at(low).alias(f"_low_{name}"), at(F.ceil(position)).alias(f"_high_{name}"), F.max(position - low).alias(f"_part_{name}")]
    between = [(F.col(f"_low_{n}") + (F.col(f"_high_{n}") - F.col(f"_low_{n}")) * F.col(f"_part_{n}")).alias(n) for n in probabilities]
    return ranked.groupBy(*group_cols).agg(*found).select(*group_cols, *between)
