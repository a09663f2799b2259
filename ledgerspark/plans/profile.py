"""One row per customer combining activity, risk and claims."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.rules import AS_OF, money, trimmed_lower
from ledgerspark.plans.banking import activity_report
from ledgerspark.plans.fraud import risk_levels


def customer_profile(customers: DataFrame, ledger: DataFrame, claims: DataFrame,
                     as_of: dt.date = AS_OF) -> DataFrame:
    """Activity report balance, tier and suspicious days; fraud risk level; claims filed."""
    activity = activity_report(customers, ledger, as_of).select(
        "customer_id", "final_balance", "customer_category", "suspicious_activity_count")
    filed = claims.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        money(F.sum("claim_amount")).alias("claimed_total"),
        F.count_if(F.coalesce(trimmed_lower("status") == "pending", F.lit(False))).alias("pending_claims"))
    joined = (activity.join(risk_levels(customers, ledger, as_of), "customer_id", "left")
              .join(filed, "customer_id", "left"))
    return joined.select(
        "customer_id", "final_balance", "customer_category", "suspicious_activity_count",
        "risk_level", F.coalesce(F.col("claim_count"), F.lit(0)).cast("bigint").alias("claim_count"),
        "claimed_total",
        F.coalesce(F.col("pending_claims"), F.lit(0)).cast("bigint").alias("pending_claims"))
