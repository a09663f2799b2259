"""Customer activity: cash flow, balances, value tiers and suspicious days.

All jobs take the cleaned ledger (``plans.ledger.clean_ledger``) and work on
two aggregation levels: first per (customer, day), which splits even the
busiest account across many groups and shrinks the data before the shuffle,
then per customer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.rules import (AS_OF, DAILY_THRESHOLD, customer_category, money,
                                         months_before)
from ledgerspark.operators.prefix import running_total, time_blocks
from ledgerspark.plans.ledger import customer_rows


def customer_days(ledger: DataFrame, period_start: dt.date | None = None, by: Collection[str] = ()) -> DataFrame:
    """Per (customer, day, ``by``), NULL day included: deposits, withdrawals, balance and rows.

    ``deposits``/``withdrawals`` are NULL when the day has no such amount.
    ``period_deposits``/``period_withdrawals`` sum the day's rows on or after
    ``period_start`` with other types adding 0, so they are NULL only when the
    day is outside the period or holds no amount at all.
    """
    amount = F.col("amount")
    if period_start is None:
        in_period = F.col("day").isNotNull()
    else:
        in_period = F.col("day") >= F.lit(period_start)
    return (customer_rows(ledger).groupBy("customer_id", "day", *by).agg(
        F.sum(F.when(in_period, F.when(F.col("is_deposit"), amount).otherwise(F.lit(0))))
         .alias("period_deposits"),
        F.sum(F.when(in_period, F.when(F.col("is_withdrawal"), amount).otherwise(F.lit(0))))
         .alias("period_withdrawals"),
        F.count(F.when(in_period, F.lit(1))).alias("period_rows"),
        F.sum(F.when(F.col("is_deposit"), amount)).alias("deposits"),
        F.sum(F.when(F.col("is_withdrawal"), amount)).alias("withdrawals"),
        F.sum("signed").alias("balance"),
        F.count(F.lit(1)).alias("rows")))


def is_suspicious_day(threshold: Decimal = DAILY_THRESHOLD):
    """A dated customer-day whose deposit sum and withdrawal sum both exceed the threshold."""
    return (F.col("day").isNotNull()
            & F.coalesce((F.col("deposits") > F.lit(threshold))
                         & (F.col("withdrawals") > F.lit(threshold)), F.lit(False)))


def customer_activity(ledger: DataFrame, period_start: dt.date | None,
                      threshold: Decimal = DAILY_THRESHOLD) -> DataFrame:
    """Per customer with ledger rows: period and lifetime totals and suspicious counts."""
    suspicious = is_suspicious_day(threshold)
    return (customer_days(ledger, period_start).groupBy("customer_id").agg(
        F.sum("period_deposits").alias("period_deposits"),
        F.sum("period_withdrawals").alias("period_withdrawals"),
        F.sum("period_rows").alias("period_rows"),
        F.sum("deposits").alias("deposits"),
        F.sum("withdrawals").alias("withdrawals"),
        F.sum("balance").alias("final_balance"),
        F.sum("rows").alias("rows"),
        F.count_if(suspicious).alias("suspicious_days"),
        F.sum(F.when(suspicious, F.col("rows")).otherwise(F.lit(0))).alias("suspicious_rows")))


def activity_report(customers: DataFrame, ledger: DataFrame, as_of: dt.date = AS_OF,
                    months: int = 12, threshold: Decimal = DAILY_THRESHOLD) -> DataFrame:
    """The customer activity report, one row per customer.

    12-month deposit and withdrawal totals (other types add 0, NULL without
    period rows), their difference, the lifetime balance, the value tier and
    the number of suspicious days over all history.
    """
    per = customer_activity(ledger, months_before(as_of, months), threshold)
    joined = customers.select("customer_id", "full_name", "account_type").join(
        per, "customer_id", "left")
    return joined.select(
        "customer_id", "full_name", "account_type",
        money("period_deposits").alias("total_deposits"),
        money("period_withdrawals").alias("total_withdrawals"),
        money(F.col("period_deposits") - F.col("period_withdrawals")).alias("net_difference"),
        money("final_balance").alias("final_balance"),
        customer_category("final_balance").alias("customer_category"),
        F.coalesce(F.col("suspicious_days"), F.lit(0)).cast("bigint").alias("suspicious_activity_count"))


def activity_report_lifetime(customers: DataFrame, ledger: DataFrame,
                             threshold: Decimal = DAILY_THRESHOLD) -> DataFrame:
    """The naive activity report: all-history totals, NULL instead of zero, and
    the number of transactions (not days) on suspicious days."""
    per = customer_activity(ledger, None, threshold)
    joined = customers.select("customer_id", "full_name", "account_type").join(
        per, "customer_id", "left")
    return joined.select(
        "customer_id", "full_name", "account_type",
        money("deposits").alias("total_deposits"),
        money("withdrawals").alias("total_withdrawals"),
        money(F.col("deposits") - F.col("withdrawals")).alias("net_difference"),
        money("final_balance").alias("final_balance"),
        customer_category("final_balance").alias("customer_category"),
        F.coalesce(F.col("suspicious_rows"), F.lit(0)).cast("bigint").alias("suspicious_activity_count"))


def cash_flow_totals(ledger: DataFrame, as_of: dt.date = AS_OF, months: int = 12) -> DataFrame:
    """Per customer with a row in the trailing period: deposits, withdrawals, count and net."""
    start = months_before(as_of, months)
    amount = F.col("amount")
    rows = customer_rows(ledger).where(F.col("day") >= F.lit(start))
    per = rows.groupBy("customer_id").agg(
        F.sum(F.when(F.col("is_deposit"), amount).otherwise(F.lit(0))).alias("d"),
        F.sum(F.when(F.col("is_withdrawal"), amount).otherwise(F.lit(0))).alias("w"),
        F.count(F.lit(1)).alias("transaction_count"))
    return per.select(
        "customer_id", money("d").alias("total_deposits"), money("w").alias("total_withdrawals"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        money(F.col("d") - F.col("w")).alias("net_difference"))


def final_balance(ledger: DataFrame) -> DataFrame:
    """Per customer in the ledger: lifetime signed balance and row count."""
    return customer_rows(ledger).groupBy("customer_id").agg(
        money(F.sum("signed")).alias("final_balance"),
        F.count(F.lit(1)).alias("transaction_count"))


def suspicious_days(ledger: DataFrame, threshold: Decimal = DAILY_THRESHOLD) -> DataFrame:
    """Customer-days over all history whose deposit and withdrawal sums both exceed the threshold."""
    days = customer_days(ledger).where(is_suspicious_day(threshold))
    return days.select(
        "customer_id", "day",
        money("deposits").alias("daily_deposits"),
        money("withdrawals").alias("daily_withdrawals"),
        F.col("rows").cast("bigint").alias("transactions"))


def running_balance(ledger: DataFrame) -> DataFrame:
    """The customer's balance after every ledger row, ordered by time then id (undated last)."""
    rows = customer_rows(ledger).select(
        "transaction_id", "customer_id", "transaction_date", "signed")
    order = [F.col("transaction_date").asc_nulls_last(), F.col("transaction_id").asc()]
    with_total = running_total(rows, "customer_id", order, "signed",
                               time_blocks("transaction_date", "transaction_id"), out="running_balance")
    return with_total.select(
        "transaction_id", "customer_id", "transaction_date",
        money("signed").alias("signed_amount"), money("running_balance").alias("running_balance"))


def last_days(ledger: DataFrame) -> DataFrame:
    """Per customer with a dated row: its latest day."""
    return (customer_rows(ledger).where(F.col("day").isNotNull())
            .groupBy("customer_id").agg(F.max("day").alias("day")))


def last_day_transactions(ledger: DataFrame) -> DataFrame:
    """Every ledger row on its customer's latest day.

    The join key is (customer, day), so the busiest account's rows are spread
    by day and only its last day meets in one task.
    """
    rows = customer_rows(ledger).where(F.col("day").isNotNull())
    return rows.join(last_days(ledger), ["customer_id", "day"], "left_semi").select(
        "transaction_id", "customer_id", "day", "transaction_type", "amount")


def last_activity_dates(ledger: DataFrame) -> DataFrame:
    """Per customer: first and latest active day and number of distinct active days."""
    days = customer_rows(ledger).groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("_n"))
    return days.groupBy("customer_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count("day").alias("active_days"))
