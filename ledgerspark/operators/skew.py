"""Joins to one-row-per-key values that never gather a busy key in one task.

Adaptive execution can split a skewed join side only when both sides were
shuffled for the join itself. A side that was aggregated on the join key was
not, so the rows of a busy key would all meet in one task. Here each key is
divided over sub-keys first: the value goes to every (key, sub-key) pair that
occurs, at most ``SUB_KEYS`` per key, and the rows join on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUB_KEYS = 64


def attach_by_key(rows: DataFrame, values: DataFrame, keys: list[str], spread_by: list[str],
                  how: str = "left") -> DataFrame:
    """Join ``rows`` to ``values`` (at most one row per key) on ``keys``.

    ``spread_by`` names columns of ``rows`` that differ within a key; they
    decide the sub-key of a row. ``how`` is "left" or "inner". A NULL key
    matches nothing. ``rows`` is read twice, so pass a stored table or a cheap
    plan.
    """
    divided = rows.withColumn("_sub", F.pmod(F.xxhash64(*spread_by), F.lit(SUB_KEYS)))
    pairs = divided.select(*keys, "_sub").distinct().join(values, keys)
    return divided.join(pairs, [*keys, "_sub"], how).drop("_sub")
