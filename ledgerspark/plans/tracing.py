"""Which money out of an account was which money in: first in, first out.

A customer's money in and money out are each laid end to end on a line of
their own, in order of time. Where an incoming and an outgoing transaction
cover the same stretch, the one paid for the other. Both lines together are cut
at every transaction's end, so each piece belongs to the next end on either
line, and the work grows with the transactions, not with their pairs. The line
is divided into sections, so that a busy customer is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.rules import money
from ledgerspark.operators.prefix import running_total, time_blocks
from ledgerspark.plans.ledger import customer_rows

# Length of a section, in money.
SECTION = 10_000_000


def transaction_ends(ledger: DataFrame) -> DataFrame:
    """(customer_id, upto, money_in, money_out): where each transaction ends on its customer's line.

    One of ``money_in`` and ``money_out`` holds the transaction, the other is NULL.
    """
    rows = customer_rows(ledger).where(F.col("signed") != 0).select(
        "customer_id", "transaction_id", "transaction_date", "day", (F.col("signed") > 0).alias("incoming"),
        F.abs("signed").alias("size"))
    order = [F.col("transaction_date").asc_nulls_last(), F.col("transaction_id")]
    lines = running_total(rows, ["customer_id", "incoming"], order, "size",
                          time_blocks("transaction_date", "transaction_id"), out="upto")
    transaction = F.struct("transaction_id", "day")
    return lines.select("customer_id", money("upto").alias("upto"), F.when(F.col("incoming"), transaction).alias("money_in"),
                        F.when(~F.col("incoming"), transaction).alias("money_out"))


def deposit_tracing(ledger: DataFrame, section: int = SECTION) -> DataFrame:
    """One row per incoming and outgoing transaction that share money, with the amount and the days between them.

    ``days_held`` is negative where the money went out first (an overdraft paid
    back later) and NULL where a transaction has no date. Money without a
    counterpart gives no row. ``section`` changes how the work is divided, never the result.
    """
    ends = transaction_ends(ledger).withColumn("section", F.floor(F.col("upto") / section))
    sides = ["money_in", "money_out"]
    # From the far end, the last transaction seen is the next one to end. Equal ends see each other.
    down = Window.partitionBy("customer_id", "section").orderBy(F.desc("upto"))
    seen = down.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = ends.select("customer_id", "section", "upto", F.lead("upto").over(down).alias("since"),
                         *[F.last(s, ignorenulls=True).over(seen).alias(s) for s in sides])
    # A section goes on with the first ends of the sections after it, and starts at the last end before it.
    sections = ends.groupBy("customer_id", "section").agg(
        F.max("upto").alias("last"), *[F.min(F.when(F.col(s).isNotNull(), F.struct("upto", s))).alias(s) for s in sides])
    later = Window.partitionBy("customer_id").orderBy(F.desc("section"))
    beyond = later.rowsBetween(Window.unboundedPreceding, -1)
    openings = sections.select("customer_id", "section", F.lead("last").over(later).alias("opening"),
                               *[F.last(s, ignorenulls=True).over(beyond)[s].alias(f"next_{s}") for s in sides])
    pieces = inside.join(openings, ["customer_id", "section"]).select(
        "customer_id", *[F.coalesce(s, f"next_{s}").alias(s) for s in sides],
        (F.col("upto") - F.coalesce("since", "opening", F.lit(0))).alias("amount"))
    return pieces.where((F.col("amount") > 0) & F.col("money_in").isNotNull() & F.col("money_out").isNotNull()).select(
        "customer_id", F.col("money_in.transaction_id").alias("in_transaction"),
        F.col("money_out.transaction_id").alias("out_transaction"), money("amount").alias("amount"),
        F.date_diff("money_out.day", "money_in.day").alias("days_held"))
