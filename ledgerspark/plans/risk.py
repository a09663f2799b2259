"""When the fraud signals made a customer high risk.

A signal is raised by single rows: a row counts as cross-country once its day
has a withdrawal elsewhere, and as a duplicate once its day has another row of
the same amount. Rows that are raised stay so, so the counts only grow, and a
customer is high risk from the moment a count passes its limit.

The functions take rows in two lots, those known before and new ones, and
return what the new ones changed. A stream calls them for every micro-batch,
a report once with all rows as new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.rules import CROSS_COUNTRY_LIMIT, DUPLICATE_LIMIT, SELF_TRANSFER_LIMIT
from ledgerspark.operators.skew import attach_by_key
from ledgerspark.plans.ledger import customer_rows

# Signal count column and the largest count that is not yet high risk.
SIGNALS = {"cross_country_withdrawals": CROSS_COUNTRY_LIMIT, "duplicate_transactions": DUPLICATE_LIMIT,
           "self_transfers": SELF_TRANSFER_LIMIT}


def day_rows(ledger: DataFrame) -> DataFrame:
    """What the same-day signals need to know of a customer's dated rows."""
    return customer_rows(ledger).where(F.col("day").isNotNull()).select(
        "transaction_id", "customer_id", "day", "amount", "location", "is_withdrawal", "recorded_at")


def raised_signals(known: DataFrame, new: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows (customer_id, signal, raised_at) for each signal of a row that the ``new`` rows raise.

    ``known`` and ``new`` are ``day_rows``, ``ledger`` has the new rows in full.
    ``known`` must hold all earlier rows of the new rows' customer-days and may hold others.
    """
    # Earlier rows sort before new ones, also when both were recorded at the same moment.
    arrival = F.struct("new", "recorded_at")
    days = ["customer_id", "day"]
    rows = (known.join(new.select(*days).distinct(), days, "left_semi").withColumn("new", F.lit(False))
            .unionByName(new.withColumn("new", F.lit(True))).withColumn("arrival", arrival))

    same = [*days, "amount"]
    priced = rows.where(F.col("amount").isNotNull())
    nth = F.row_number().over(Window.partitionBy(*same).orderBy("arrival", "transaction_id"))
    second = (priced.withColumn("nth", nth).where(F.col("nth") <= 2).groupBy(*same).agg(
        F.min_by("transaction_id", "nth").alias("first_id"), F.max("arrival").alias("second"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 2).drop("n"))
    repeated = attach_by_key(priced, second, same, ["transaction_id"], "inner").select("customer_id", F.lit("duplicate_transactions").alias("signal"),
                                                F.when(F.col("transaction_id") == F.col("first_id"), F.col("second"))
                                                .otherwise(F.col("arrival")).alias("raised"))

    located = rows.where(F.col("location").isNotNull())
    # One row per customer-day and location from here to the join.
    first = located.where("is_withdrawal").groupBy(*days, "location").agg(F.min("arrival").alias("at"))
    in_turn = Window.partitionBy(*days).orderBy("at", "location")
    firsts = (first.withColumn("nth", F.row_number().over(in_turn)).where(F.col("nth") <= 2).groupBy(*days).agg(
        F.min_by("location", "nth").alias("first_location"), F.min("at").alias("first_at"),
        F.max(F.when(F.col("nth") == 2, F.col("at"))).alias("second_at")))
    elsewhere = F.when(F.col("location") == F.col("first_location"), F.col("second_at")).otherwise(F.col("first_at"))
    abroad = attach_by_key(located, firsts, days, ["transaction_id"], "inner").withColumn("elsewhere", elsewhere).where(F.col("elsewhere").isNotNull()).select(
        "customer_id", F.lit("cross_country_withdrawals").alias("signal"),
        F.when(F.col("elsewhere") > F.col("arrival"), F.col("elsewhere")).otherwise(F.col("arrival")).alias("raised"))

    own = customer_rows(ledger).where(F.col("is_transfer") & (F.col("destination_customer") == F.col("customer_id"))).select(
        "customer_id", F.lit("self_transfers").alias("signal"), F.col("recorded_at").alias("raised_at"))
    return (repeated.unionByName(abroad).where("raised.new")
            .select("customer_id", "signal", F.col("raised.recorded_at").alias("raised_at")).unionByName(own))


def updated_risk(risk: DataFrame, raised: DataFrame) -> DataFrame:
    """The customers with newly raised signals: their counts, since when they are high risk (NULL: they are not), and whether that is ``news``.

    ``risk`` holds the earlier result, at most one row per customer; it may hold other customers.
    """
    counts = raised.groupBy("customer_id").agg(*[F.count_if(F.col("signal") == s).alias(f"new_{s}") for s in SIGNALS])
    # Only the first few signals can be the one that passes a limit.
    nth = F.row_number().over(Window.partitionBy("customer_id", "signal").orderBy("raised_at"))
    first = (raised.withColumn("nth", nth).where(F.col("nth") <= max(SIGNALS.values()) + 1)
             .groupBy("customer_id").pivot("signal", list(SIGNALS)).agg(F.sort_array(F.collect_list("raised_at"))))
    first = first.select("customer_id", *[F.col(s).alias(f"times_{s}") for s in SIGNALS])
    joined = counts.join(first, "customer_id").join(risk, "customer_id", "left")
    # The signal that passes the limit is as far into the new ones as earlier ones leave room.
    passed = [F.when(F.coalesce(F.col(s), F.lit(0)) <= limit,
                     F.get(f"times_{s}", (F.lit(limit) - F.coalesce(F.col(s), F.lit(0))).cast("int")))
              for s, limit in SIGNALS.items()]
    return joined.select("customer_id", *[(F.coalesce(F.col(s), F.lit(0)) + F.col(f"new_{s}")).alias(s) for s in SIGNALS],
                         F.coalesce("high_risk_since", F.least(*passed)).alias("high_risk_since"),
                         (F.col("high_risk_since").isNull() & F.least(*passed).isNotNull()).alias("news"))
