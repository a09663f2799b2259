"""Reports over the stored claims, policies and payment history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.rules import AS_OF, money, trimmed_lower
from ledgerspark.operators.skew import attach_by_key
from ledgerspark.plans.claims import REJECTED, decide, single_claims


def double_payments(payments: DataFrame) -> DataFrame:
    """Claims paid more than once, every stored payment row counting."""
    per = payments.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        money(F.sum("amount_payment")).alias("total_paid"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"))
    return per.where(F.col("payment_count") >= 2)


def payment_reconciliation(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Payment problems per claim id: unknown or ambiguous claim, claim not
    approved, paid amount differing from the claim, or paid more than once."""
    paid = payments.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("amount_payment").alias("total_paid"))
    per_claim = claims.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.max("claim_amount").alias("_amount"),
        F.max("status").alias("_status"))
    j = paid.join(per_claim, "claim_id", "left")
    one = F.coalesce(F.col("matches") == 1, F.lit(False))
    status = F.lower(F.trim(F.col("_status")))
    issues = F.array(
        F.when(F.col("matches").isNull(), F.lit("unknown claim")),
        F.when(F.col("matches") > 1, F.lit("ambiguous claim")),
        F.when(one & ~F.coalesce(status.isin("approved", "processed"), F.lit(False)),
               F.lit("not approved")),
        F.when(one & ~F.coalesce(F.col("total_paid") == F.col("_amount"), F.lit(False)),
               F.lit("amount mismatch")),
        F.when(F.col("payment_count") > 1, F.lit("paid twice")))
    return (j.select("*", F.explode(issues).alias("issue")).where(F.col("issue").isNotNull())
            .select("claim_id", "issue", F.col("payment_count").cast("bigint").alias("payment_count"),
                    money("total_paid").alias("total_paid"),
                    F.when(one, F.col("_amount")).cast("decimal(10,2)").alias("claim_amount")))


def policy_claim_summary(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Per policy: its claims rows, total claimed, pending ones and other claimants."""
    holder = policies.select("policy_id", F.col("customer_id").alias("_holder"))
    rows = claims.where(F.col("policy_id").isNotNull()).join(holder, "policy_id", "inner")
    per = rows.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claim_amount").alias("claimed_total"),
        F.count_if(F.coalesce(trimmed_lower("status") == "pending", F.lit(False))).alias("pending"),
        F.count_if(F.coalesce(F.col("customer_id") != F.col("_holder"), F.lit(False))).alias("other_claimant"))
    j = policies.select("policy_id", "insured_amount", "policy_status").join(per, "policy_id", "left")
    return j.select("policy_id", "insured_amount", "policy_status",
                    F.coalesce(F.col("claims"), F.lit(0)).cast("bigint").alias("claims"),
                    money("claimed_total").alias("claimed_total"),
                    F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending"),
                    F.coalesce(F.col("other_claimant"), F.lit(0)).cast("bigint").alias("other_claimant"))


def policy_payout_totals(payments: DataFrame, policies: DataFrame) -> DataFrame:
    """Per paid policy: payments, total paid and whether it exceeds the insured amount."""
    per = (payments.where(F.col("policy_id").isNotNull()).groupBy("policy_id")
           .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount_payment").alias("paid_total")))
    j = per.join(policies.select("policy_id", "insured_amount"), "policy_id", "left")
    return j.select("policy_id", F.col("payments").cast("bigint").alias("payments"),
                    money("paid_total").alias("paid_total"), "insured_amount",
                    F.coalesce(F.col("paid_total") > F.col("insured_amount"), F.lit(False)).alias("over_insured"))


def monthly_claim_volume(claims: DataFrame) -> DataFrame:
    """Claims filed per calendar month, amounts and counts by stored status."""
    status = trimmed_lower("status")
    return (claims.where(F.col("claim_date").isNotNull())
            .groupBy(F.trunc("claim_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("claims"),
                 money(F.sum("claim_amount")).alias("claimed_total"),
                 F.count_if(F.coalesce(status == "pending", F.lit(False))).alias("pending"),
                 F.count_if(F.coalesce(status.isin("approved", "processed"), F.lit(False))).alias("approved"),
                 F.count_if(F.coalesce(status == "rejected", F.lit(False))).alias("rejected"),
                 F.count_distinct("customer_id").alias("claimants")))


def claim_payment_lag(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Per paid claim with exactly one claims row and a claim date: days from the
    claim date to its first payment, and whether that was within 30 days.

    Payments are reduced to their earliest date per claim before the join, so
    a claim paid many times is one row on each side.
    """
    first_paid = (payments.groupBy("claim_id")
                  .agg(F.min("payment_date").alias("first_payment"), F.count(F.lit(1)).alias("payments")))
    single = (claims.groupBy("claim_id")
              .agg(F.count(F.lit(1)).alias("_rows"), F.max("claim_date").alias("claim_date"),
                   F.max("customer_id").alias("customer_id"))
              .where((F.col("_rows") == 1) & F.col("claim_date").isNotNull()))
    joined = first_paid.join(single, "claim_id", "inner")
    days = F.datediff(F.to_date("first_payment"), F.col("claim_date"))
    return joined.select("claim_id", "customer_id", "claim_date", "first_payment",
                         F.col("payments").cast("bigint").alias("payments"),
                         days.cast("int").alias("days_to_first_payment"),
                         (days <= 30).alias("paid_within_30_days"))


def outstanding_claims(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Approved or processed claims that were never paid, or not in full, with what is still owed."""
    single = claims.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct("customer_id", "policy_id", "claim_amount", "resolution_date", "status")).alias("claim"))
    owed = (single.where(F.col("rows") == 1).select("claim_id", "claim.*")
            .where(trimmed_lower("status").isin("approved", "processed") & F.col("claim_amount").isNotNull()))
    paid = payments.groupBy("claim_id").agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount_payment").alias("paid"))
    total = F.coalesce(F.col("paid"), F.lit(0))
    return owed.join(paid, "claim_id", "left").where(total < F.col("claim_amount")).select(
        "claim_id", "customer_id", "policy_id", "claim_amount", "resolution_date",
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"), money(total).alias("paid"),
        money(F.col("claim_amount") - total).alias("outstanding"))


def payout_triangle(claims: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per month with claims: their number, its age in months by ``as_of``, and what was paid by each age.

    ``paid_by_age`` has one total for each age from 0 to the month's own.
    Claims count if their id has a single row, with a date; payments before
    the claim's month count at age 0, those after ``as_of`` not at all.
    """
    def month(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    now = as_of.year * 12 + as_of.month
    known = (claims.groupBy("claim_id").agg(F.count(F.lit(1)).alias("rows"), F.min("claim_date").alias("claim_date"))
             .where((F.col("rows") == 1) & (F.col("claim_date") <= F.lit(as_of)))
             .select("claim_id", F.trunc("claim_date", "month").alias("claim_month")))
    # Payments are added up per claim and month before they meet the claims.
    paid = (payments.where(F.to_date("payment_date") <= F.lit(as_of))
            .groupBy("claim_id", month(F.to_date("payment_date")).alias("paid_month"))
            .agg(F.sum("amount_payment").alias("amount")))
    by_age = (known.join(paid, "claim_id")
              .groupBy("claim_month", F.greatest(F.col("paid_month") - month(F.col("claim_month")), F.lit(0)).alias("age"))
              .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")))
    months = known.groupBy("claim_month").agg(F.count(F.lit(1)).alias("claims")).withColumn(
        "months", F.lit(now) - month(F.col("claim_month")))
    # From here on there is one row per claim month and age.
    ages = months.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("months"))))
    upto = Window.partitionBy("claim_month").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    totals = (ages.join(by_age, ["claim_month", "age"], "left")
              .withColumn("paid", money(F.coalesce(F.sum("amount").over(upto), F.lit(0)))))
    return totals.groupBy("claim_month", "claims", "months").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("age", "paid"))), lambda x: x["paid"]).alias("paid_by_age"))


def claim_reserves(claims: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per claim month, what will still have to be paid, if it develops as earlier months did (chain ladder).

    The development factor of age j is what all months old enough had paid by
    age j + 1, divided by what they had paid by age j.
    """
    triangle = payout_triangle(claims, payments, as_of)
    steps = triangle.where(F.col("months") > 0).select(F.explode(F.expr(
        "transform(sequence(0, months - 1), j -> struct(j AS age, paid_by_age[j] AS paid, paid_by_age[j + 1] AS later))")).alias("s"))
    factor = F.when(F.sum("s.paid") != 0, F.sum("s.later").cast("double") / F.sum("s.paid").cast("double")).otherwise(F.lit(1.0))
    factors = steps.groupBy("s.age").agg(factor.alias("factor"))
    # The factors are one array, with an entry for each month of the oldest claims' age.
    ladder = factors.agg(F.sort_array(F.collect_list(F.struct("age", "factor"))).alias("ladder"))
    paid = F.element_at("paid_by_age", -1)
    growth = F.expr("aggregate(filter(ladder, f -> f.age >= months), 1.0D, (product, f) -> product * f.factor)")
    return triangle.crossJoin(F.broadcast(ladder)).withColumn("ultimate", paid.cast("double") * growth).select(
        "claim_month", F.col("claims").cast("bigint").alias("claims"), money(paid).alias("paid"), "ultimate",
        F.round(F.col("ultimate") - paid.cast("double"), 2).alias("reserve"))


def claims_in_year_before(claims: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` (customer_id, day; distinct) with the customer's claims rows filed from one year before the day up to it."""
    filed = (claims.where(F.col("customer_id").isNotNull() & F.col("claim_date").isNotNull())
             .groupBy("customer_id", F.col("claim_date").alias("day")).agg(F.count(F.lit(1)).alias("filed")))
    # A customer has at most one row per calendar day here, however many claims it filed.
    both = days.withColumn("asked", F.lit(True)).join(filed, ["customer_id", "day"], "full")
    year = "sum(filed) OVER (PARTITION BY customer_id ORDER BY day RANGE BETWEEN INTERVAL '1' YEAR PRECEDING AND CURRENT ROW)"
    return (both.withColumn("claim_count", F.coalesce(F.expr(year), F.lit(0))).where("asked")
            .select("customer_id", "day", "claim_count"))


def claim_decision_review(claims: DataFrame, policies: DataFrame, payments: DataFrame) -> DataFrame:
    """Every decision on a claim next to what the adjudication rules say as of the day it was made.

    A claim id with several rows has no decision of its own and is left out.
    ``agrees`` is false where a claim was turned down against the rules, or
    passed against them; ``paid`` says how much money that moved.
    """
    outcome = trimmed_lower("status")
    decided = (single_claims(claims)
               .where(F.col("resolution_date").isNotNull() & outcome.isin("approved", "processed", "rejected"))
               .withColumn("decided_on", F.to_date("resolution_date"))
               .withColumnsRenamed({"status": "stored_status", "resolution_date": "resolved_at"}))
    days = decided.where(F.col("customer_id").isNotNull()).select("customer_id", F.col("decided_on").alias("day")).distinct()
    counts = claims_in_year_before(claims, days).withColumnRenamed("day", "decided_on")
    policy = policies.select("policy_id", "insured_amount", "policy_status", F.lit(True).alias("policy_found"))
    context = (attach_by_key(decided, counts, ["customer_id", "decided_on"], ["claim_id"]).join(policy, "policy_id", "left")
               .withColumn("claim_count", F.coalesce("claim_count", F.lit(0))))
    paid = payments.groupBy("claim_id").agg(F.sum("amount_payment").alias("paid"))
    turned_down = trimmed_lower("stored_status") == REJECTED.lower()
    return (decide(context, F.col("resolved_at"), keep=("stored_status", "decided_on")).join(paid, "claim_id", "left")
            .select("claim_id", "decided_on", F.col("stored_status").alias("status"), F.col("status").alias("rule_status"),
                    (turned_down == (F.col("status") == REJECTED)).alias("agrees"), F.col("claim_count").cast("bigint").alias("claim_count"),
                    "fraud_flag", money(F.coalesce("paid", F.lit(0))).alias("paid")))
