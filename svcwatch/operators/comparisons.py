"""Paired comparisons of configurations across seeds, with an exact signed-rank test.

The comparison plan is a small table; adaptive execution broadcasts it where its
size in bytes allows. The signed-rank null distribution is built with ``aggregate`` and
``zip_with`` over arrays, so the whole test stays a JVM expression per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-8


def _side(metrics: DataFrame, plan: DataFrame, side: str, metric: str) -> DataFrame:
    cond = (
        (metrics["representation"] == plan[f"{side}_representation"])
        & metrics["window_seconds"].eqNullSafe(plan[f"{side}_window_seconds"])
        & (metrics["model"] == plan[f"{side}_model"])
    )
    return metrics.join(plan, cond).select("comparison", "study_id", "seed", F.col(metric).alias(f"{side}_{metric}"))


def pair_runs(metrics: DataFrame, comparisons: DataFrame, metric: str = "f1") -> DataFrame:
    """Per comparison, study and seed: the metric on both sides, null where a side is missing."""
    plan = comparisons
    first = _side(metrics, plan, "first", metric)
    second = _side(metrics, plan, "second", metric)
    paired = first.join(second, ["comparison", "study_id", "seed"], "full_outer")
    return paired.withColumn("difference", F.col(f"first_{metric}") - F.col(f"second_{metric}"))


def _both(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("first_f1").isNotNull() & F.col("second_f1").isNotNull())


def paired_differences(pairs: DataFrame) -> DataFrame:
    """Pair count, both means, and mean and median difference per comparison and study."""
    return _both(pairs).groupBy("comparison", "study_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.avg("first_f1").alias("first_mean"),
        F.avg("second_f1").alias("second_mean"),
        F.avg("difference").alias("mean_paired_difference"),
        F.median("difference").alias("median_paired_difference"),
    )


def signed_rank_test(pairs: DataFrame) -> DataFrame:
    """Exact two-sided Wilcoxon signed-rank test per comparison and study.

    If every ``|d| <= 1e-8`` the statistic is 0 and p is 1. Otherwise zero
    differences are dropped, absolute differences get mid-ranks, and
    ``W = min(W+, W-)``. With ``m`` remaining pairs,
    ``p = min(1, 2 * P(T <= ceil(W)))`` where ``T`` is the sum of a uniformly
    random subset of ``{1..m}``; the subset-sum counts are built by
    multiplying the polynomials ``(1 + x^k)`` for ``k = 1..m``.
    """
    group = ["comparison", "study_id"]
    d = _both(pairs).select(*group, F.col("difference").alias("d"))
    flags = d.groupBy(*group).agg(F.max(F.abs("d")).alias("_max_abs"))
    nonzero = d.filter(F.col("d") != 0).withColumn("_abs", F.abs("d"))
    by_abs = Window.partitionBy(*group).orderBy("_abs")
    ties = Window.partitionBy(*group, "_abs")
    ranked = nonzero.withColumns({"_rank": F.rank().over(by_abs), "_ties": F.count(F.lit(1)).over(ties)})
    ranked = ranked.withColumn("_mid", F.col("_rank") + (F.col("_ties") - 1) / 2.0)
    sums = ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("m"),
        F.sum(F.when(F.col("d") > 0, F.col("_mid")).otherwise(0.0)).alias("w_plus"),
        F.sum(F.when(F.col("d") < 0, F.col("_mid")).otherwise(0.0)).alias("w_minus"),
    )
    out = flags.join(sums, group, "left")
    w = F.least("w_plus", "w_minus")
    counts = F.aggregate(
        F.sequence(F.lit(1), F.col("m").cast("int")),
        F.array(F.lit(1.0)),
        lambda acc, k: F.zip_with(
            F.concat(acc, F.array_repeat(F.lit(0.0), k)),
            F.concat(F.array_repeat(F.lit(0.0), k), acc),
            lambda a, b: a + b,
        ),
    )
    limit = F.ceil(w).cast("int")
    below = F.aggregate(F.slice(counts, 1, limit + 1), F.lit(0.0), lambda acc, x: acc + x)
    p = F.least(F.lit(1.0), 2.0 * below / F.pow(F.lit(2.0), F.col("m")))
    all_zero = F.col("_max_abs") <= ZERO_TOLERANCE
    return out.select(
        *group,
        F.when(all_zero, F.lit(0.0)).otherwise(w).alias("wilcoxon_statistic"),
        F.when(all_zero, F.lit(1.0)).otherwise(p).alias("p_value_two_sided"),
    )


def comparison_suite(pairs: DataFrame) -> DataFrame:
    """Paired statistics, unmatched seeds and the signed-rank test in one table."""
    group = ["comparison", "study_id"]
    unmatched = pairs.groupBy(*group).agg(
        F.count_if(F.col("first_f1").isNull() | F.col("second_f1").isNull()).cast("bigint").alias("unmatched_seeds")
    )
    stats = paired_differences(pairs)
    test = signed_rank_test(pairs)
    return stats.join(unmatched, group, "left").join(test, group, "left").select(
        *group, "pairs", "unmatched_seeds", "first_mean", "second_mean", "mean_paired_difference", "median_paired_difference",
        "wilcoxon_statistic", "p_value_two_sided",
    )
