"""The core system's stored balances against the balances of the ledger.

The two keep different time. The ledger counts a transaction on the day it took
place, with its first delivery. The core system posts it on the day it arrives
and replaces the amount when a correction does. Balances of the same day can
therefore differ although no posting was lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.rules import day_of, money, signed_amount
from ledgerspark.operators.asof import latest_event
from ledgerspark.plans.ledger import customer_rows


# Days of customers that one task sorts; they take little room once compressed, so Spark would put too many in a task.
DAYS_PER_TASK = 500_000


def tasks_for(*tables: DataFrame) -> int:
    """Into how many tasks the customers of stored ``tables`` are divided, so that none has to sort more as they grow."""
    parallel = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(parallel, 1 + sum(t.count() for t in tables) // DAYS_PER_TASK)


def _value() -> Column:
    """What a delivery adds to the balance; unknown amounts add nothing."""
    return F.coalesce(signed_amount(), F.lit(0)).cast("decimal(18,2)")


def _counted_and_posted(balances: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    """Per transaction of a customer with a dated balance: its counted and its posted value at the end of that day.

    Almost every transaction has one version, whose value is known from the
    first aggregate. Only the others are looked up in the feed again.
    """
    version = F.struct("recorded_at", "customer_id", day_of("transaction_date").alias("day"), _value().alias("value"))
    transactions = (ledger_entries.groupBy("transaction_id")
                    .agg(F.min(version).alias("first"), F.max("recorded_at").alias("last_recorded"))
                    .select("transaction_id", "last_recorded", "first.*"))
    dates = balances.where(F.col("last_update").isNotNull()).select("customer_id", "last_update")
    known = transactions.join(dates, "customer_id").withColumn(
        "counted", F.when(F.col("day") <= F.col("last_update"), F.col("value")).otherwise(F.lit(0)))
    arrived = F.to_date("recorded_at") <= F.col("last_update")
    once = known.where(F.col("last_recorded") == F.col("recorded_at")).withColumn(
        "posted", F.when(arrived, F.col("value")).otherwise(F.lit(0)))
    corrected = known.where(F.col("last_recorded") > F.col("recorded_at")).select(
        "customer_id", "transaction_id", "counted", "last_update")
    versions = ledger_entries.select("transaction_id", "recorded_at", _value().alias("value"))
    newest = F.max(F.when(arrived, F.struct("recorded_at", "value")))
    posted = (corrected.join(versions, "transaction_id").groupBy("customer_id", "transaction_id", "counted")
              .agg(F.coalesce(newest["value"], F.lit(0)).alias("posted")))
    columns = ["customer_id", "transaction_id", "counted", "posted"]
    return once.select(*columns).unionByName(posted.select(*columns))


def balance_reconciliation(balances: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    """Each stored balance with the ledger's balance of the same day and the transactions that explain the difference.

    ``balances`` has customer_id (unique), balance and last_update. A
    transaction explains the difference if the core system had posted another
    value for it by the end of that day than the ledger counts: it came late,
    was corrected, or has no date.
    """
    differs = F.col("posted") != F.col("counted")
    per = _counted_and_posted(balances, ledger_entries).groupBy("customer_id").agg(
        F.sum("counted").alias("counted"), F.sum(F.col("posted") - F.col("counted")).alias("explained"),
        F.sort_array(F.collect_list(F.when(differs, F.col("transaction_id")))).alias("explaining"))

    def dated(value: Column) -> Column:
        return F.when(F.col("last_update").isNotNull(), value)

    counted, explained = (F.coalesce(c, F.lit(0)) for c in ("counted", "explained"))
    difference = F.col("balance") - counted
    return balances.join(per, "customer_id", "left").select(
        "customer_id", "last_update", F.col("balance").alias("stored_balance"),
        money(dated(counted)).alias("ledger_balance"), money(dated(difference)).alias("difference"),
        money(dated(explained)).alias("explained"), money(dated(difference - explained)).alias("unexplained"),
        dated(F.coalesce("explaining", F.array().cast("array<bigint>"))).alias("explaining_transactions"))


def stored_day_differences(daily_balances: DataFrame, ledger: DataFrame, tasks: int) -> DataFrame:
    """Per customer and stored day: the stored balance less the ledger's closing balance of that day.

    Of several records for a day the one with the highest record_id counts;
    incomplete records do not. Customers are divided into ``tasks`` parts.
    """
    stored = (daily_balances.dropna().groupBy("customer_id", F.col("balance_date").alias("day"))
              .agg(F.max(F.struct("record_id", "balance")).alias("_newest"))
              .select("customer_id", "day", F.col("_newest.balance").alias("stored")).repartition(tasks, "customer_id"))
    per_day = (customer_rows(ledger).where(F.col("day").isNotNull()).groupBy("customer_id", "day")
               .agg(F.coalesce(F.sum("signed"), F.lit(0)).alias("total")).repartition(tasks, "customer_id"))
    # A customer has at most one row per calendar day from here on.
    so_far = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    closings = per_day.select("customer_id", "day", F.sum("total").over(so_far).alias("closing"))
    found = latest_event(stored, closings, ["customer_id"], "day", ["closing"])
    return found.select("customer_id", "day", money(F.col("stored") - F.coalesce("closing", F.lit(0))).alias("difference"))


def balance_break_periods(daily_balances: DataFrame, ledger: DataFrame, tasks: int) -> DataFrame:
    """Runs of successive stored days on which a customer's stored balance is off by the same amount.

    ``change`` is the step from the stored day before the run, and ``healed``
    says that the stored day after it is right again. ``tasks`` comes from
    ``tasks_for`` the tables behind the arguments.
    """
    days = Window.partitionBy("customer_id").orderBy("day")
    before, after = F.lag("difference").over(days), F.lead("difference").over(days)
    marked = (stored_day_differences(daily_balances, ledger, tasks).withColumn("before", before).withColumn("after", after)
              .withColumn("begins", F.coalesce(F.col("difference") != F.col("before"), F.lit(True)))
              .withColumn("run", F.sum(F.col("begins").cast("int")).over(days)))
    ends = F.col("difference") != F.col("after")
    runs = marked.where(F.col("difference") != 0).groupBy("customer_id", "run", "difference").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("stored_days"),
        F.max(F.when(F.col("begins"), F.col("before"))).alias("before"), F.max(F.when(ends, F.col("after"))).alias("after"))
    return runs.select(
        "customer_id", "first_day", "last_day", "stored_days", "difference",
        money(F.col("difference") - F.coalesce("before", F.lit(0))).alias("change"),
        F.coalesce(F.col("after") == 0, F.lit(False)).alias("healed"))
