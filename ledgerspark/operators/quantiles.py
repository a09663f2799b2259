"""Exact interpolated medians that no single group can overload.

The values are first counted per (group, value) with map-side partial
aggregation, so repeated values shrink before the shuffle. The running count
over a group's distinct values, which locates the two middle ranks, is a
block-split prefix sum (``operators.prefix``) over ranges of values, so a group
with a huge number of distinct values is spread over several tasks instead of
one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.prefix import running_total

# Values this close share a block; amounts in cents have at most 10,000 distinct ones in it.
VALUE_RANGE = 100


def median_bounds(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """Per group: ``n`` non-NULL values and the two middle values ``lo`` and ``hi``.

    The interpolated median (``PERCENTILE_CONT(0.5)``) is ``(lo + hi) / 2``;
    for an odd ``n`` both are the middle value. ``weight`` names a column that
    says how often a row's value counts; without it every row counts once.
    """
    times = F.sum(weight) if weight else F.count(F.lit(1))
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(times.alias("_c")))
    ranked = running_total(counted, keys, [F.col(value).asc()], "_c", F.floor(F.col(value) / VALUE_RANGE), out="_upto", total_out="_n")
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    first = F.col("_upto") - F.col("_c") + 1
    covers_lo = (first <= lo_rank) & (lo_rank <= F.col("_upto"))
    covers_hi = (first <= hi_rank) & (hi_rank <= F.col("_upto"))
    return (ranked.where(covers_lo | covers_hi)
            .groupBy(*keys)
            .agg(F.max("_n").alias("n"),
                 F.max(F.when(covers_lo, F.col(value))).alias("lo"),
                 F.max(F.when(covers_hi, F.col(value))).alias("hi")))


def median_value(lo: str = "lo", hi: str = "hi"):
    """The interpolated median as a double, computed exactly before the cast."""
    return ((F.col(lo) + F.col(hi)) / 2).cast("double")
