"""The cleaned ledger every banking job starts from.

The feed can deliver a transaction more than once: exact repeats, and
corrected re-sends with a later ``recorded_at``. A transaction counts once,
as its earliest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.rules import DEPOSIT, TRANSFER, WITHDRAWAL, day_of, is_type, signed_amount
from ledgerspark.operators.dedup import first_per_key


def first_deliveries(ledger_entries: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the delivery with the earliest ``recorded_at``.

    Deliveries with the same id and ``recorded_at`` are exact copies, so the
    first in that order is the earliest delivery. The aggregate combines
    map-side, and all aggregates of one report share its single shuffle by
    transaction id (see ``operators.dedup.first_per_key``).
    """
    return first_per_key(ledger_entries, ["transaction_id"], ["recorded_at"])


def enrich(ledger: DataFrame) -> DataFrame:
    """Add the business day, the signed amount and exact type flags."""
    return (ledger
            .withColumn("day", day_of("transaction_date"))
            .withColumn("signed", signed_amount())
            .withColumn("is_deposit", is_type(DEPOSIT))
            .withColumn("is_withdrawal", is_type(WITHDRAWAL))
            .withColumn("is_transfer", is_type(TRANSFER)))


def clean_ledger(ledger_entries: DataFrame) -> DataFrame:
    """First deliveries with day, signed amount and type flags."""
    return enrich(first_deliveries(ledger_entries))


def customer_rows(ledger: DataFrame) -> DataFrame:
    """Rows that belong to a customer (non-NULL ``customer_id``)."""
    return ledger.where(F.col("customer_id").isNotNull())
