"""Approximate statistics for ledgers too large for exact answers.

Each aggregate keeps a fixed-size sketch per group (quantile summaries,
HyperLogLog registers), so a group's memory does not grow with its rows and
the busiest account costs no more than any other. Counts stay exact.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.rules import AS_OF, months_before
from ledgerspark.plans.ledger import customer_rows

# Quantile sketches answer within rank ``n / QUANTILE_ACCURACY`` of the exact rank.
QUANTILE_ACCURACY = 10_000
# log2 of the HyperLogLog sketch size: 2**16 slots, relative error about 0.4%.
HLL_LG_K = 16
QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
HEAVY_SHARE = Decimal("0.01")


def approx_median_amounts(ledger: DataFrame, as_of: dt.date = AS_OF, months: int = 6) -> DataFrame:
    """Per customer with a period row: exact counts and sketched medians of deposits and withdrawals."""
    start = months_before(as_of, months)
    rows = customer_rows(ledger).where(F.col("day") >= F.lit(start))
    dep = F.when(F.col("is_deposit"), F.col("amount"))
    wd = F.when(F.col("is_withdrawal"), F.col("amount"))
    return rows.groupBy("customer_id").agg(
        F.count(dep).alias("deposits"),
        F.percentile_approx(dep, 0.5, QUANTILE_ACCURACY).cast("double").alias("median_deposit"),
        F.count(wd).alias("withdrawals"),
        F.percentile_approx(wd, 0.5, QUANTILE_ACCURACY).cast("double").alias("median_withdrawal"))


def approx_daily_active_customers(ledger: DataFrame) -> DataFrame:
    """Distinct active customers per day and per month, sketched.

    One pass builds a HyperLogLog sketch of customer ids per day; months are
    unions of their days' sketches, so the rows are read once. A sketch of this
    size holds small sets as they are, so small counts are exact.
    """
    dated = ledger.where(F.col("day").isNotNull())
    days = dated.groupBy("day").agg(
        F.hll_sketch_agg("customer_id", HLL_LG_K).alias("sketch"),
        F.count(F.lit(1)).alias("transactions"))
    per_day = days.select(F.lit("day").alias("grain"), F.col("day").alias("period_start"),
                          "sketch", "transactions")
    per_month = (days.groupBy(F.trunc("day", "month").alias("period_start"))
                 .agg(F.hll_union_agg("sketch").alias("sketch"),
                      F.sum("transactions").alias("transactions"))
                 .select(F.lit("month").alias("grain"), "period_start", "sketch", "transactions"))
    sketched = per_day.unionByName(per_month).select(
        "grain", "period_start", F.hll_sketch_estimate("sketch").alias("estimate"), "transactions")
    return sketched.select("grain", "period_start",
                           F.round("estimate").cast("bigint").alias("active_customers"),
                           F.col("transactions").cast("bigint").alias("transactions"))


def approx_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Sketched amount quantiles per transaction type as stored (NULL is one group)."""
    q = F.percentile_approx("amount", QUANTILES, QUANTILE_ACCURACY)
    per = ledger.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count("amount").alias("amounts"), q.alias("q"))
    cols = [F.col("q")[i].cast("decimal(18,2)").alias(f"p{int(round(p * 100)):02d}")
            for i, p in enumerate(QUANTILES)]
    return per.select("transaction_type", "rows", "amounts", *cols)


def approx_heavy_customers(ledger: DataFrame, share: Decimal = HEAVY_SHARE) -> DataFrame:
    """Customers holding at least ``share`` of all ledger rows.

    Per-customer counts are combined map-side, so the count of the busiest
    account is as cheap as any; the ledger total is a scalar subquery.
    """
    total = ledger.select(F.count(F.lit(1))).scalar()
    per = customer_rows(ledger).groupBy("customer_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return per.where(F.col("approx_rows") >= F.lit(share) * total).select(
        "customer_id", "approx_rows", (F.col("approx_rows") / total).cast("double").alias("share"))
