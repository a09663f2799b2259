"""Fraud risk: amount statistics, three fraud signals and a risk level.

The report's counts are built from aggregates rather than self-joins or
per-customer windows:

* duplicates: rows per (customer, day, amount); a group of two or more
  contributes all its rows;
* cross-country: rows per (customer, day, location) with the day's lowest
  and highest withdrawal location; a located row is flagged when some
  withdrawal that day has a different location, i.e. when its location
  differs from either bound;
* medians: counts per (customer, type, amount), see ``operators.quantiles``.

Each aggregate combines map-side before its shuffle, so a customer holding
a large share of the ledger never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.rules import (AS_OF, DAILY_THRESHOLD, HIGH_RISK, LOW_RISK,
                                         MODERATE_RISK, mean_exceeds_twice_median, money,
                                         months_before, risk_level)
from ledgerspark.operators.prefix import running_total, time_blocks
from ledgerspark.operators.quantiles import median_bounds, median_value
from ledgerspark.plans.banking import customer_activity
from ledgerspark.plans.ledger import customer_rows

_KINDS = {"deposit": "is_deposit", "withdrawal": "is_withdrawal"}


def _self_transfer() -> Column:
    return F.col("is_transfer") & F.coalesce(
        F.col("destination_customer") == F.col("customer_id"), F.lit(False))


def amount_stats(ledger: DataFrame, period_start: dt.date | None) -> DataFrame:
    """Per customer with rows: counts and sums of deposit and withdrawal amounts in
    the period (all history when ``period_start`` is None), dated signed sum,
    lifetime signed sum, self-transfers and row count."""
    amount = F.col("amount")
    in_period = F.lit(True) if period_start is None else F.col("day") >= F.lit(period_start)
    aggs = []
    for kind, flag in _KINDS.items():
        sel = F.when(in_period & F.col(flag), amount)
        aggs += [F.count(sel).alias(f"{kind}_n"), F.sum(sel).alias(f"{kind}_sum")]
    return customer_rows(ledger).groupBy("customer_id").agg(
        *aggs,
        F.sum(F.when(F.col("day").isNotNull(), F.col("signed"))).alias("dated_balance"),
        F.sum("signed").alias("lifetime_balance"),
        F.count_if(_self_transfer()).alias("self_transfers"),
        F.count(F.lit(1)).alias("rows"))


def amount_medians(ledger: DataFrame, period_start: dt.date | None) -> DataFrame:
    """Per customer: middle deposit and withdrawal amounts (``*_lo``, ``*_hi``) in the period."""
    rows = customer_rows(ledger)
    if period_start is not None:
        rows = rows.where(F.col("day") >= F.lit(period_start))
    kind = (F.when(F.col("is_deposit"), F.lit("deposit"))
            .when(F.col("is_withdrawal"), F.lit("withdrawal")))
    typed = rows.select("customer_id", kind.alias("kind"), "amount").where(F.col("kind").isNotNull())
    bounds = median_bounds(typed, ["customer_id", "kind"], "amount")
    aggs = []
    for k in _KINDS:
        aggs += [F.max(F.when(F.col("kind") == k, F.col("lo"))).alias(f"{k}_lo"),
                 F.max(F.when(F.col("kind") == k, F.col("hi"))).alias(f"{k}_hi")]
    return bounds.groupBy("customer_id").agg(*aggs)


def duplicate_counts(ledger: DataFrame) -> DataFrame:
    """Per customer: rows that share a non-NULL day and amount with another of its rows."""
    groups = (customer_rows(ledger)
              .where(F.col("day").isNotNull() & F.col("amount").isNotNull())
              .groupBy("customer_id", "day", "amount").agg(F.count(F.lit(1)).alias("n")))
    return (groups.where(F.col("n") > 1).groupBy("customer_id")
            .agg(F.sum("n").alias("duplicate_transactions")))


def cross_country_groups(ledger: DataFrame) -> DataFrame:
    """Per (customer, day, location), both non-NULL: rows, and whether some withdrawal
    of that customer-day has another location (``flagged``)."""
    groups = (customer_rows(ledger)
              .where(F.col("day").isNotNull() & F.col("location").isNotNull())
              .groupBy("customer_id", "day", "location")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("is_withdrawal")).alias("w")))
    same_day = Window.partitionBy("customer_id", "day")
    lo = F.min(F.when(F.col("w") > 0, F.col("location"))).over(same_day)
    hi = F.max(F.when(F.col("w") > 0, F.col("location"))).over(same_day)
    return (groups.withColumn("_lo", lo).withColumn("_hi", hi)
            .withColumn("flagged", F.col("_lo").isNotNull()
                        & ((F.col("location") != F.col("_lo")) | (F.col("location") != F.col("_hi"))))
            .drop("_lo", "_hi"))


def cross_country_counts(ledger: DataFrame) -> DataFrame:
    """Per customer: dated rows whose day holds a withdrawal at another location."""
    return (cross_country_groups(ledger).where("flagged").groupBy("customer_id")
            .agg(F.sum("n").alias("cross_country_withdrawals")))


def _mean(total: str, n: str) -> Column:
    return F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n))


def _signals(customers: DataFrame, ledger: DataFrame, period_start: dt.date | None) -> DataFrame:
    """Customers joined to the statistics shared by the report forms."""
    base = customers.select("customer_id", "full_name", "account_type", "country", "is_vip")
    return (base.join(amount_stats(ledger, period_start), "customer_id", "left")
            .join(amount_medians(ledger, period_start), "customer_id", "left")
            .join(duplicate_counts(ledger), "customer_id", "left"))


def _count_or_zero(col: str) -> Column:
    """A signal count: 0 for a customer with rows but no hit, NULL without rows."""
    return F.when(F.col("rows").isNotNull(), F.coalesce(F.col(col), F.lit(0))).cast("bigint")


def _statistics() -> list[Column]:
    return [_mean("deposit_sum", "deposit_n").alias("avg_deposit"),
            median_value("deposit_lo", "deposit_hi").alias("median_deposit"),
            _mean("withdrawal_sum", "withdrawal_n").alias("avg_withdrawal"),
            median_value("withdrawal_lo", "withdrawal_hi").alias("median_withdrawal")]


def _moderate() -> Column:
    return mean_exceeds_twice_median(F.col("withdrawal_sum"), F.col("withdrawal_n"),
                                     F.col("withdrawal_lo"), F.col("withdrawal_hi"))


def order_by_risk(report: DataFrame) -> DataFrame:
    """Risk level, duplicates and VIP flag descending with NULLs first, then customer id."""
    return report.orderBy(F.col("risk_level").desc_nulls_first(),
                          F.col("duplicate_transactions").desc_nulls_first(),
                          F.col("is_vip").desc_nulls_first(),
                          F.col("customer_id").asc())


def _fraud_columns(joined: DataFrame, latest_balance: Column) -> DataFrame:
    cross = _count_or_zero("cross_country_withdrawals")
    dups = _count_or_zero("duplicate_transactions")
    selfs = _count_or_zero("self_transfers")
    return joined.select(
        "customer_id", "full_name", "account_type", "country", "is_vip", *_statistics(),
        latest_balance.alias("latest_balance"),
        cross.alias("cross_country_withdrawals"), dups.alias("duplicate_transactions"),
        selfs.alias("self_transfers"),
        risk_level(cross, dups, selfs, _moderate()).alias("risk_level"))


def fraud_report(customers: DataFrame, ledger: DataFrame, as_of: dt.date = AS_OF,
                 months: int = 6) -> DataFrame:
    """The fraud risk report, one row per customer, ordered by risk.

    Means and medians cover the six months to ``as_of`` (no upper bound); the
    closing balance and the three signals cover all history.
    """
    joined = (_signals(customers, ledger, months_before(as_of, months))
              .join(cross_country_counts(ledger), "customer_id", "left"))
    return order_by_risk(_fraud_columns(joined, money("dated_balance")))


def fraud_report_fan_out(customers: DataFrame, ledger: DataFrame, as_of: dt.date = AS_OF,
                         months: int = 6) -> DataFrame:
    """The fraud report with one row per transaction on the customer's latest day,
    each carrying the running balance after that transaction."""
    joined = (_signals(customers, ledger, months_before(as_of, months))
              .join(cross_country_counts(ledger), "customer_id", "left")
              .join(last_day_balances(ledger), "customer_id", "left"))
    return order_by_risk(_fraud_columns(joined, money("last_day_balance")))


def last_day_balances(ledger: DataFrame) -> DataFrame:
    """Per ledger row on its customer's latest day: the running balance after it.

    The running balance covers dated rows, ordered by ``transaction_date`` then
    ``transaction_id``. The last day's opening balance comes from a window over
    per-day totals (bounded by the calendar); the last day's own rows get a
    block-split running sum (``operators.prefix``), so even a day holding most
    of a customer's rows is spread over several tasks.
    """
    dated = customer_rows(ledger).where(F.col("day").isNotNull())
    per_day = dated.groupBy("customer_id", "day").agg(F.sum("signed").alias("day_total"))
    history = Window.partitionBy("customer_id").orderBy("day")
    last = (per_day
            .withColumn("opening", F.sum("day_total").over(history.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_last", F.max("day").over(Window.partitionBy("customer_id")))
            .where(F.col("day") == F.col("_last"))
            .select("customer_id", "day", "opening"))
    rows = dated.join(last, ["customer_id", "day"], "inner").select(
        "customer_id", "transaction_date", "transaction_id", "signed", "opening")
    in_day = running_total(rows, "customer_id",
                           [F.col("transaction_date").asc(), F.col("transaction_id").asc()],
                           "signed", time_blocks("transaction_date", "transaction_id"), out="_in_day")
    balance = F.when(F.col("opening").isNull(), F.col("_in_day")).otherwise(
        F.col("opening") + F.coalesce(F.col("_in_day"), F.lit(0)))
    return in_day.select("customer_id", balance.alias("last_day_balance"))


def fraud_report_lifetime(customers: DataFrame, ledger: DataFrame,
                          threshold=DAILY_THRESHOLD) -> DataFrame:
    """The naive fraud report: all-history statistics, lifetime balance, the
    transactions on suspicious days under the cross-country label, 0 counts for
    customers without rows, and a risk rule on duplicates alone. No order."""
    suspicious = customer_activity(ledger, None, threshold).select(
        "customer_id", F.col("suspicious_rows").alias("cross_country_withdrawals"))
    joined = _signals(customers, ledger, None).join(suspicious, "customer_id", "left")
    cross = F.coalesce(F.col("cross_country_withdrawals"), F.lit(0)).cast("bigint")
    dups = F.coalesce(F.col("duplicate_transactions"), F.lit(0)).cast("bigint")
    selfs = F.coalesce(F.col("self_transfers"), F.lit(0)).cast("bigint")
    risk = (F.when(dups > 2, F.lit(HIGH_RISK))
            .when(F.coalesce(_moderate(), F.lit(False)), F.lit(MODERATE_RISK))
            .otherwise(F.lit(LOW_RISK)))
    return joined.select(
        "customer_id", "full_name", "account_type", "country", "is_vip", *_statistics(),
        money("lifetime_balance").alias("latest_balance"),
        cross.alias("cross_country_withdrawals"), dups.alias("duplicate_transactions"),
        selfs.alias("self_transfers"), risk.alias("risk_level"))


def transaction_fraud_flags(ledger: DataFrame) -> DataFrame:
    """Per ledger row of a customer: which of the three fraud signals it raises.

    The flags come from the same grouped tables as the report's counts
    (flagged (customer, day, location) groups and repeated (customer, day,
    amount) groups), joined back to the rows. Those tables are far smaller
    than the ledger, and a skewed join partition can be split by adaptive
    execution, unlike a window over one busy customer-day.
    """
    rows = customer_rows(ledger)
    cross = (cross_country_groups(ledger).where("flagged")
             .select("customer_id", "day", "location", F.lit(True).alias("_cross")))
    repeated = (rows.where(F.col("day").isNotNull() & F.col("amount").isNotNull())
                .groupBy("customer_id", "day", "amount").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("customer_id", "day", "amount", F.lit(True).alias("_dup")))
    joined = (rows.join(cross, ["customer_id", "day", "location"], "left")
              .join(repeated, ["customer_id", "day", "amount"], "left"))
    return joined.select(
        "transaction_id", "customer_id", "day",
        F.coalesce(F.col("_cross"), F.lit(False)).alias("cross_country"),
        F.coalesce(F.col("_dup"), F.lit(False)).alias("duplicate"),
        _self_transfer().alias("self_transfer"))


def risk_levels(customers: DataFrame, ledger: DataFrame, as_of: dt.date = AS_OF,
                months: int = 6) -> DataFrame:
    """Per customer: the fraud report's risk level, without the report's sort."""
    joined = (_signals(customers, ledger, months_before(as_of, months))
              .join(cross_country_counts(ledger), "customer_id", "left"))
    return _fraud_columns(joined, money("dated_balance")).select("customer_id", "risk_level")


def customer_risk_trend(ledger: DataFrame) -> DataFrame:
    """Per customer and calendar month with dated rows: the fraud report's signals
    and risk rule applied to that month alone.

    Duplicates and cross-country rows are same-day signals, so a month's count
    is the sum over its days of the same grouped counts the report uses; the
    withdrawal mean and exact median are taken over the month's withdrawals.
    """
    dated = customer_rows(ledger).where(F.col("day").isNotNull()).withColumn("month", F.trunc("day", "month"))
    base = dated.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(_self_transfer()).alias("self_transfers"),
        F.count(F.when(F.col("is_withdrawal"), F.col("amount"))).alias("withdrawal_n"),
        F.sum(F.when(F.col("is_withdrawal"), F.col("amount"))).alias("withdrawal_sum"))
    dups = (dated.where(F.col("amount").isNotNull())
            .groupBy("customer_id", "month", "day", "amount").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).groupBy("customer_id", "month")
            .agg(F.sum("n").alias("duplicate_transactions")))
    cross = (cross_country_groups(ledger).where("flagged")
             .groupBy("customer_id", F.trunc("day", "month").alias("month"))
             .agg(F.sum("n").alias("cross_country_withdrawals")))
    wd = dated.where(F.col("is_withdrawal")).select("customer_id", "month", "amount")
    med = median_bounds(wd, ["customer_id", "month"], "amount").select(
        "customer_id", "month", F.col("lo").alias("withdrawal_lo"), F.col("hi").alias("withdrawal_hi"))
    keys = ["customer_id", "month"]
    joined = (base.join(dups, keys, "left").join(cross, keys, "left").join(med, keys, "left"))
    c = F.coalesce(F.col("cross_country_withdrawals"), F.lit(0)).cast("bigint")
    d = F.coalesce(F.col("duplicate_transactions"), F.lit(0)).cast("bigint")
    s = F.col("self_transfers").cast("bigint")
    return joined.select(
        "customer_id", "month", F.col("transactions").cast("bigint").alias("transactions"),
        c.alias("cross_country_withdrawals"), d.alias("duplicate_transactions"), s.alias("self_transfers"),
        _mean("withdrawal_sum", "withdrawal_n").alias("avg_withdrawal"),
        median_value("withdrawal_lo", "withdrawal_hi").alias("median_withdrawal"),
        risk_level(c, d, s, _moderate()).alias("risk_level"))


def signal_accuracy(ledger: DataFrame, notes: DataFrame) -> DataFrame:
    """How well each fraud signal, and any of them, agrees with the analysts' notes on transactions."""
    noted = notes.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct().withColumn("noted", F.lit(True))
    signals = ["cross_country", "duplicate", "self_transfer"]
    rows = transaction_fraud_flags(ledger).join(noted, "transaction_id", "left").withColumn("any", F.greatest(*signals))
    names = [*signals, "any"]
    counts = rows.agg(F.count("noted").alias("noted"), *[F.count_if(F.col(s)).alias(f"{s}_raised") for s in names],
                      *[F.count_if(F.col(s) & F.col("noted")).alias(f"{s}_hits") for s in names])
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(f"{s}_raised").alias("raised"),
                                        F.col(f"{s}_hits").alias("hits")) for s in names]))

    def share(of: str) -> Column:
        return F.when(F.col(of) > 0, F.col("hits").cast("double") / F.col(of))

    return counts.select("noted", each.alias("s")).select("noted", "s.*").select(
        "signal", "raised", "noted", "hits", share("raised").alias("precision"), share("noted").alias("recall"))
