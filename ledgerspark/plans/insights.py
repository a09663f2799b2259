"""Bank-wide and per-customer views of the cleaned ledger.

Aggregates are taken on the ledger first and joined to customers after, so
the busiest account is combined map-side instead of dragged through a join.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.rules import AS_OF, DAILY_THRESHOLD, money, months_before
from ledgerspark.operators.skew import attach_by_key
from ledgerspark.operators.quantiles import median_bounds
from ledgerspark.plans.ledger import customer_rows

HIGH_VALUE_AMOUNT = Decimal("5000")


def _sum_or_zero(cond: Column, value: Column | None = None) -> Column:
    v = F.col("amount") if value is None else value
    return money(F.coalesce(F.sum(F.when(cond, v)), F.lit(0)))


def _other_type() -> Column:
    return ~F.col("is_deposit") & ~F.col("is_withdrawal")


def activity_ranking(ledger: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most rows; ties at the cut go to the lower id,
    and equal counts share a rank."""
    counts = customer_rows(ledger).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"))
    top = counts.orderBy(F.col("transaction_count").desc(), F.col("customer_id")).limit(k)
    # The window sees at most k rows, so one partition is bounded by design.
    rank = F.rank().over(Window.orderBy(F.col("transaction_count").desc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "transaction_count")


def _top_totals(ledger: DataFrame, flag: str, out: str, as_of: dt.date, months: int,
                k: int) -> DataFrame:
    start = months_before(as_of, months)
    per = (customer_rows(ledger).where(F.col("day") >= F.lit(start)).groupBy("customer_id")
           .agg(F.sum(F.when(F.col(flag), F.col("amount")).otherwise(F.lit(0))).alias("total")))
    top = (per.where(F.col("total").isNotNull())
           .orderBy(F.col("total").desc(), F.col("customer_id")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("customer_id")))
    return top.select(rank.cast("int").alias("rank"), "customer_id", money("total").alias(out))


def top_depositors(ledger: DataFrame, as_of: dt.date = AS_OF, months: int = 12,
                   k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest deposits over the trailing period."""
    return _top_totals(ledger, "is_deposit", "total_deposits", as_of, months, k)


def top_withdrawers(ledger: DataFrame, as_of: dt.date = AS_OF, months: int = 12,
                    k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest withdrawals over the trailing period."""
    return _top_totals(ledger, "is_withdrawal", "total_withdrawals", as_of, months, k)


def balance_swings(ledger: DataFrame, threshold: Decimal = DAILY_THRESHOLD) -> DataFrame:
    """Daily closing balance per customer, change from the previous active day, and a swing flag.

    The window runs over per-day totals, at most one row per calendar day and customer.
    """
    days = (customer_rows(ledger).where(F.col("day").isNotNull())
            .groupBy("customer_id", "day")
            .agg(F.sum(F.coalesce(F.col("signed"), F.lit(0))).alias("day_net")))
    w = Window.partitionBy("customer_id").orderBy("day")
    closing = F.sum("day_net").over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = (days.withColumn("closing_balance", closing)
           .withColumn("previous_balance", F.lag("closing_balance").over(w))
           .withColumn("change", F.col("closing_balance") - F.col("previous_balance")))
    return out.select(
        "customer_id", "day", money("day_net").alias("day_net"),
        money("closing_balance").alias("closing_balance"),
        money("previous_balance").alias("previous_balance"), money("change").alias("change"),
        F.coalesce(F.abs(F.col("change")) > F.lit(threshold), F.lit(False)).alias("swing"))


def vip_high_value(customers: DataFrame, ledger: DataFrame,
                   amount: Decimal = HIGH_VALUE_AMOUNT) -> DataFrame:
    """Rows, rows above ``amount``, their total and share, by the customer's VIP flag."""
    high = F.col("amount") > F.lit(amount)
    per = customer_rows(ledger).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(high).alias("hv"),
        F.sum(F.when(high, F.col("amount"))).alias("hv_total"))
    joined = per.join(customers.select("customer_id", "is_vip"), "customer_id", "inner")
    out = joined.groupBy("is_vip").agg(
        F.sum("n").alias("transactions"), F.sum("hv").alias("high_value_transactions"),
        money(F.sum("hv_total")).alias("high_value_total"))
    return out.select(
        "is_vip", F.col("transactions").cast("bigint").alias("transactions"),
        F.col("high_value_transactions").cast("bigint").alias("high_value_transactions"),
        "high_value_total",
        (F.col("high_value_transactions").cast("double") / F.col("transactions")).alias("high_value_share"))


def anomalous_amounts(ledger: DataFrame, as_of: dt.date = AS_OF, months: int = 6,
                      factor: int = 2) -> DataFrame:
    """Period deposits and withdrawals above ``factor`` times the customer's median for the type."""
    start = months_before(as_of, months)
    kind = (F.when(F.col("is_deposit"), F.lit("D")).when(F.col("is_withdrawal"), F.lit("W")))
    rows = (customer_rows(ledger).where(F.col("day") >= F.lit(start))
            .withColumn("kind", kind).where(F.col("kind").isNotNull()))
    bounds = median_bounds(rows.select("customer_id", "kind", "amount"), ["customer_id", "kind"], "amount")
    joined = attach_by_key(rows, bounds, ["customer_id", "kind"], ["transaction_id"], "inner")
    # amount > factor * (lo + hi) / 2, kept exact in decimals.
    exceeds = F.col("amount") * 2 > F.lit(factor) * (F.col("lo") + F.col("hi"))
    return joined.where(exceeds).select(
        "transaction_id", "customer_id", "transaction_type", "amount",
        ((F.col("lo") + F.col("hi")) / 2).cast("double").alias("median_amount"))


def monthly_cash_flow(ledger: DataFrame) -> DataFrame:
    """Bank-wide cash flow per calendar month over dated rows of every customer id."""
    rows = ledger.where(F.col("day").isNotNull()).withColumn("month", F.trunc("day", "month"))
    return rows.groupBy("month").agg(
        _sum_or_zero(F.col("is_deposit")).alias("deposits"),
        _sum_or_zero(F.col("is_withdrawal")).alias("withdrawals"),
        _sum_or_zero(_other_type()).alias("other_debits"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("active_customers"))


def monthly_statements(ledger: DataFrame) -> DataFrame:
    """Per customer and active month: opening balance, flows and closing balance."""
    rows = (customer_rows(ledger).where(F.col("day").isNotNull())
            .withColumn("month", F.trunc("day", "month"))
            .withColumn("amt", F.coalesce(F.col("amount"), F.lit(0))))
    months = rows.groupBy("customer_id", "month").agg(
        F.sum(F.when(F.col("is_deposit"), F.col("amt")).otherwise(F.lit(0))).alias("deposits"),
        F.sum(F.when(F.col("is_withdrawal"), F.col("amt")).otherwise(F.lit(0))).alias("withdrawals"),
        F.sum(F.when(_other_type(), F.col("amt")).otherwise(F.lit(0))).alias("other_debits"))
    net = F.col("deposits") - F.col("withdrawals") - F.col("other_debits")
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(net).over(w), F.lit(0))
    out = months.withColumn("opening_balance", opening)
    return out.select(
        "customer_id", "month", money("opening_balance").alias("opening_balance"),
        money("deposits").alias("deposits"), money("withdrawals").alias("withdrawals"),
        money("other_debits").alias("other_debits"),
        money(F.col("opening_balance") + net).alias("closing_balance"))


def bank_daily_totals(ledger: DataFrame) -> DataFrame:
    """Bank-wide totals per day over dated rows of every customer id."""
    return ledger.where(F.col("day").isNotNull()).groupBy("day").agg(
        _sum_or_zero(F.col("is_deposit")).alias("deposits"),
        _sum_or_zero(F.col("is_withdrawal")).alias("withdrawals"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"))


def country_cash_flow(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Cash flow per transaction location, with rows made outside the customer's home country."""
    per = ledger.groupBy("location", "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("is_deposit"), F.col("amount"))).alias("d"),
        F.sum(F.when(F.col("is_withdrawal"), F.col("amount"))).alias("w"))
    home = customers.select("customer_id", "country")
    joined = per.join(home, "customer_id", "left")
    foreign = F.coalesce(F.col("country") != F.col("location"), F.lit(False))
    return joined.groupBy("location").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        money(F.coalesce(F.sum("d"), F.lit(0))).alias("deposits"),
        money(F.coalesce(F.sum("w"), F.lit(0))).alias("withdrawals"),
        F.count("customer_id").alias("customers"),
        F.coalesce(F.sum(F.when(foreign, F.col("n"))), F.lit(0)).cast("bigint").alias("foreign_transactions"))


def latest_customer_scores(evaluates: DataFrame) -> DataFrame:
    """Every scoring on its customer's latest evaluation date."""
    rows = evaluates.where(F.col("customer_id").isNotNull() & F.col("evaluation_date").isNotNull())
    latest = rows.groupBy("customer_id").agg(F.max("evaluation_date").alias("evaluation_date"))
    return rows.join(latest, ["customer_id", "evaluation_date"], "left_semi").select(
        "evaluator_id", "customer_id", "evaluation_date", "score")


def flagged_transaction_details(notes: DataFrame, ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Analyst notes joined to the noted transaction and its customer."""
    tx = ledger.select("transaction_id", "customer_id", "transaction_type", "amount", "day")
    joined = (notes.join(tx, "transaction_id", "inner")
              .join(customers.select("customer_id", "full_name"), "customer_id", "left"))
    return joined.select(
        "suspicious_id", "transaction_id", "customer_id", "full_name", "transaction_type", "amount",
        "day", "reason", "flagged_on",
        F.datediff(F.col("flagged_on"), F.col("day")).cast("int").alias("days_to_flag"))


def incoming_transfers(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Per bank customer, transfers received from other senders."""
    rows = ledger.where(F.col("is_transfer") & F.col("destination_customer").isNotNull()
                        & ~F.coalesce(F.col("destination_customer") == F.col("customer_id"), F.lit(False)))
    per = rows.groupBy(F.col("destination_customer").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("customer_id").alias("senders"),
        money(F.sum("amount")).alias("amount_received"))
    return per.join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", F.col("transfers").cast("bigint").alias("transfers"),
        F.col("senders").cast("bigint").alias("senders"), "amount_received")


def transfer_counterparties(ledger: DataFrame) -> DataFrame:
    """Transfer volume per (sender, destination account), outside accounts included."""
    rows = ledger.where(F.col("is_transfer") & F.col("customer_id").isNotNull()
                        & F.col("destination_customer").isNotNull()
                        & (F.col("customer_id") != F.col("destination_customer")))
    return rows.groupBy("customer_id", "destination_customer").agg(
        F.count(F.lit(1)).alias("transfers"), money(F.sum("amount")).alias("total_amount"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def dormant_customers(customers: DataFrame, ledger: DataFrame, as_of: dt.date = AS_OF,
                      months: int = 12) -> DataFrame:
    """Customers without a ledger row dated in the trailing year up to ``as_of``."""
    start = months_before(as_of, months)
    in_window = F.col("day").between(F.lit(start), F.lit(as_of))
    per = customer_rows(ledger).groupBy("customer_id").agg(
        F.count_if(in_window).alias("recent"),
        F.max(F.when(F.col("day") < F.lit(start), F.col("day"))).alias("last_day"),
        money(F.sum("signed")).alias("final_balance"))
    joined = customers.select("customer_id").join(per, "customer_id", "left")
    return joined.where(F.coalesce(F.col("recent"), F.lit(0)) == 0).select(
        "customer_id", "last_day", "final_balance")


def suspicious_report_counts(activity: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF,
                             months: int = 12) -> DataFrame:
    """Per customer named in analyst reports: reports, recent reports, first and last."""
    start = months_before(as_of, months)
    per = activity.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("report_date").between(F.lit(start), F.lit(as_of))).alias("recent_reports"),
        F.min("report_date").alias("first_report"), F.max("report_date").alias("last_report"))
    known = customers.select("customer_id").distinct().withColumn("known_customer", F.lit(True))
    return per.join(known, "customer_id", "left").select(
        "customer_id", "reports", "recent_reports", "first_report", "last_report",
        F.coalesce(F.col("known_customer"), F.lit(False)).alias("known_customer"))
