"""The transfer graph between bank customers.

An edge is one 'Transfer' ledger row whose sender and destination are both
bank customers and differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.components import connected_components
from ledgerspark.session import checkpoint_root


def transfer_edges(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Transfer rows between two different bank customers, as (sender, destination)."""
    ids = customers.select("customer_id").distinct()
    rows = ledger.where(F.col("is_transfer") & F.col("customer_id").isNotNull()
                        & F.col("destination_customer").isNotNull()
                        & (F.col("customer_id") != F.col("destination_customer")))
    senders = rows.join(ids, "customer_id", "left_semi")
    return senders.join(ids.select(F.col("customer_id").alias("destination_customer")),
                        "destination_customer", "left_semi").select(
        F.col("customer_id").alias("sender"), F.col("destination_customer").alias("destination"))


def transfer_rings(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers in groups of two or more linked by transfers in either direction.

    The transfer edges are read twice (for the components and for counting
    transfers per ring), so they are checkpointed once instead of deduplicating
    the ledger twice.
    """
    checkpoint_root(ledger.sparkSession)
    edges = transfer_edges(ledger, customers).checkpoint()
    comps = connected_components(edges.select(F.col("sender").alias("u"),
                                              F.col("destination").alias("v")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    inside = (edges.join(comps.select(F.col("node").alias("sender"), "component"), "sender")
              .groupBy("component").agg(F.count(F.lit(1)).alias("ring_transfers")))
    return (comps.join(sizes, "component").join(inside, "component", "left")
            .where(F.col("ring_size") >= 2)
            .select(F.col("node").alias("customer_id"), F.col("component").alias("ring_id"),
                    F.col("ring_size").cast("bigint").alias("ring_size"),
                    F.coalesce(F.col("ring_transfers"), F.lit(0)).cast("bigint").alias("ring_transfers")))


REACH_LG_K = 12


def transfer_reach_estimate(ledger: DataFrame, customers: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    """Per sending customer: distinct direct destinations (exact) and sketched counts of
    customers reachable by directed chains of at most two and three transfers.

    Reach sets are HyperLogLog sketches: a node's sketch for k hops is the union
    of its direct destinations and its destinations' sketches for k - 1 hops,
    so each hop joins one sketch per edge and never forms (sender, reachable)
    pairs. The sender is never counted: its own id goes into its final sketch and
    is taken off again.
    The relative error is about 1.04 / sqrt(2 ** lg_k) (1.6% for lg_k = 12).
    """
    edges = (transfer_edges(ledger, customers)
             .select(F.col("sender").alias("u"), F.col("destination").alias("v")).distinct())
    one = edges.groupBy("u").agg(F.count(F.lit(1)).alias("direct"),
                                 F.hll_sketch_agg("v", lg_k).alias("s1"),
                                 F.hll_sketch_agg("u", lg_k).alias("self"))

    def hop(previous: DataFrame, name: str) -> DataFrame:
        reached = (edges.join(previous.select(F.col("u").alias("v"), F.col("s").alias("sv")), "v")
                   .groupBy("u").agg(F.hll_union_agg("sv").alias("far")))
        return (one.select("u", "s1").join(reached, "u", "left")
                .select("u", F.when(F.col("far").isNull(), F.col("s1"))
                        .otherwise(F.hll_union("s1", "far")).alias(name)))

    s2 = hop(one.select("u", F.col("s1").alias("s")), "s2")
    s3 = hop(s2.select("u", F.col("s2").alias("s")), "s3")
    return (one.join(s2, "u").join(s3, "u").select(
        F.col("u").alias("customer_id"), F.col("direct").cast("bigint").alias("direct"),
        (F.round(F.hll_sketch_estimate(F.hll_union("s2", "self"))) - 1).cast("bigint").alias("reach_2"),
        (F.round(F.hll_sketch_estimate(F.hll_union("s3", "self"))) - 1).cast("bigint").alias("reach_3")))
