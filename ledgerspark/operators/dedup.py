"""Keeping one row per key, and counting rows per key, without hot-key windows.

Both are aggregates that combine map-side, so a key held by a large share of
all rows (for example millions of copies of one delivery) is reduced inside
each map task before anything is shuffled, instead of landing whole in one
window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the smallest in ``order`` (ascending, NULLs first).

    Ties on ``order`` are broken by the remaining columns, so the result is
    deterministic; rows that tie on every column are copies. The minimum of a
    struct depends on every field, so Catalyst keeps the aggregate whole and
    several consumers of the result share one shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    firsts = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return firsts.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns])


def with_key_count(df: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: how many rows of ``df`` share this row's ``key`` (NULL counted as a value).

    The counts are aggregated map-side and joined back; a skewed key is then
    a skewed join partition, which adaptive execution can split.
    """
    counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias(out))
    return df.join(counts, df[key].eqNullSafe(counts["_k"]), "left").drop("_k")
