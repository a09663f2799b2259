"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a
grouped minimum and a join, and emits at most one edge per input edge, so a
node with a huge neighbourhood costs linear work, is shared by many tasks and
never forms pairs of its neighbours. The edge set shrinks to one star per component, centred on
the component's smallest id, in O(log^2 n) rounds. Lineage is cut every
round by a reliable checkpoint under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.skew import SUB_KEYS
from ledgerspark.session import checkpoint_root


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct (u, v) with u > v: one row per undirected edge, no self-loops."""
    return (edges.where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .distinct())


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add ``m``, the smallest ``v`` of the row's ``u``; a hub's edges stay spread over sub-keys."""
    divided = edges.withColumn("s", F.pmod(F.xxhash64("v"), F.lit(SUB_KEYS)))
    parts = divided.groupBy("u", "s").agg(F.min("v").alias("m"))
    whole = parts.groupBy("u").agg(F.min("m").alias("m"))
    return divided.join(parts.select("u", "s").join(whole, "u"), ["u", "s"]).drop("s")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _oriented(_with_smallest(both).where(F.col("v") > F.col("u"))
                     .select(F.col("v").alias("u"), F.least("m", "u").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them.

    The edge that leads to the smallest neighbour stays; every other one moves there.
    """
    moved = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
    return _oriented(_with_smallest(edges).select(moved.alias("u"), F.col("m").alias("v")))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when no node is both a larger endpoint (leaf) and a smaller one (centre).

    Then every component of ``edges`` is a star whose centre is smaller than all
    its leaves, i.e. each leaf already points at its component's smallest id.
    """
    leaves = edges.select("u").distinct()
    centres = edges.select(F.col("v").alias("u")).distinct()
    return leaves.join(centres, "u", "left_semi").limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node that has an edge to the smallest node id of its component.

    ``edges`` has columns ``u`` and ``v`` (non-NULL ids). Returns (node, component).
    The rounds preserve connectivity, so they can stop as soon as the edge set
    is a forest of stars centred on each component's minimum.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    current = _oriented(edges).checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.unionByName(centres)
