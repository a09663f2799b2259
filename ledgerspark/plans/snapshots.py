"""Summary tables derived from the ledger instead of being filled by hand.

Each snapshot keeps only customers of ``bank_customers``; the filter is a
semi-join applied after aggregation, when there is one row per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.rules import AS_OF, money, months_before
from ledgerspark.plans.ledger import customer_rows


def _known(df: DataFrame, customers: DataFrame) -> DataFrame:
    return df.join(customers.select("customer_id"), "customer_id", "left_semi")


def account_balance_snapshot(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Current balance and last active day per known customer with ledger rows."""
    per = customer_rows(ledger).groupBy("customer_id").agg(
        money(F.sum("signed")).alias("balance"), F.max("day").alias("last_update"))
    return _known(per, customers)


def daily_balance_snapshot(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Closing balance of each known customer on each of its active days."""
    days = (customer_rows(ledger).where(F.col("day").isNotNull())
            .groupBy("customer_id", "day")
            .agg(F.sum(F.coalesce(F.col("signed"), F.lit(0))).alias("net")))
    w = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = days.select("customer_id", F.col("day").alias("balance_date"),
                      money(F.sum("net").over(w)).alias("balance"))
    return _known(out, customers)


def transaction_stats_snapshot(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Row count, unsigned amount total and last active day per known customer."""
    per = customer_rows(ledger).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money(F.sum("amount")).alias("total_amount"), F.max("day").alias("last_updated"))
    return _known(per, customers)


def transaction_summary_snapshot(ledger: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF,
                                 months: int = 12) -> DataFrame:
    """Trailing-period deposits and withdrawals per known customer, stamped with ``as_of``."""
    start = months_before(as_of, months)
    per = (customer_rows(ledger).where(F.col("day") >= F.lit(start)).groupBy("customer_id").agg(
        money(F.sum(F.when(F.col("is_deposit"), F.col("amount")).otherwise(F.lit(0)))).alias("total_deposits"),
        money(F.sum(F.when(F.col("is_withdrawal"), F.col("amount")).otherwise(F.lit(0)))).alias("total_withdrawals"))
        .withColumn("summary_date", F.lit(as_of)))
    return _known(per, customers)
