"""The ledger load's ordering rules on rows built here (all made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerspark.plans import quality
from ledgerspark.sources.schemas import RAW_SCHEMAS


def _row(tid, cust, kind, amount, recorded_day):
    return (tid, cust, kind, Decimal(amount), dt.datetime(2024, 5, 1, 9), "US", None,
            dt.datetime(2024, 5, recorded_day))


def test_ledger_load_rules(spark):
    rows = [
        _row(1, 7, "Deposit", "10.00", 1),
        _row(1, 7, "Deposit", "10.00", 1),          # exact copy of the accepted delivery
        _row(1, 7, "Deposit", "11.00", 2),          # later correction of an accepted id
        _row(2, 999, "Deposit", "10.00", 1),        # unknown customer
        _row(2, 7, "Deposit", "10.00", 3),          # later valid version of a rejected id
        _row(3, 7, "X" * 21, "10.00", 1),           # type over 20 characters
        _row(4, 7, "Deposit", "10000000000.00", 1),  # beyond NUMBER(12,2)
        _row(5, None, "Deposit", "1.00", 1),        # NULL customer passes
    ]
    ledger = spark.createDataFrame(rows, RAW_SCHEMAS["ledger_entries"])
    customers = spark.createDataFrame([(7, "Made Up Name", "Savings", "US", None)],
                                      RAW_SCHEMAS["bank_customers"])
    accepted, rejected = quality.ledger_load(ledger, customers)
    acc = {r.transaction_id: r for r in accepted.collect()}
    assert set(acc) == {1, 2, 5}
    assert acc[1].amount == Decimal("10.00") and acc[1].transaction_date == dt.date(2024, 5, 1)
    assert acc[2].customer_id == 7
    rej = sorted((r.transaction_id, r.reject_reason, r.deliveries, str(r.amount)) for r in rejected.collect())
    assert rej == [(1, "duplicate key", 1, "10.00"), (1, "duplicate key", 1, "11.00"),
                   (2, "unknown customer", 1, "10.00"), (3, "type too long", 1, "10.00"),
                   (4, "amount out of range", 1, "10000000000.00")]
