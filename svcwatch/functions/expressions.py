"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never crosses into Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes null; other values pass through.

    Spark propagates NaN through ``avg`` and ``max`` and ranks it above every
    number, so measurements are normalised to null before aggregation.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def clip_round(col: str | Column, lower: float, upper: float, places: int = 3) -> Column:
    """Clip to ``[lower, upper]`` and round half away from zero.

    Null stays null and NaN stays NaN: ``greatest`` skips nulls and ranks NaN
    highest, so both are guarded explicitly.
    """
    c = F.col(col) if isinstance(col, str) else col
    clipped = F.round(F.least(F.greatest(c, F.lit(float(lower))), F.lit(float(upper))), places)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(F.isnan(c), c).otherwise(clipped)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1e6)


def uniform_draw(seed: int, key: Column, name: str) -> Column:
    """A repeatable uniform draw in (0, 1) derived from ``seed:key:name``.

    The first 8 hex digits of the MD5 digest, plus one half, divided by 2**32.
    Unlike ``rand(seed)`` the value does not depend on partitioning, so a
    recomputed partition after an executor loss gives the same result.
    """
    text = F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit(name))
    as_int = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (as_int + F.lit(0.5)) / F.lit(4294967296.0)


def normal_draw(seed: int, key: Column, name: str, mean: Column | float, sd: Column | float) -> Column:
    """A repeatable normal draw ``N(mean, sd)`` by the Box-Muller formula."""
    u1 = uniform_draw(seed, key, name + ".u1")
    u2 = uniform_draw(seed, key, name + ".u2")
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
    mean_c = mean if isinstance(mean, Column) else F.lit(float(mean))
    sd_c = sd if isinstance(sd, Column) else F.lit(float(sd))
    return mean_c + sd_c * z
