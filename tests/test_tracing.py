"""Money traced through accounts, against small cases and a plain walk over every cent."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerspark.plans.ledger import clean_ledger
from ledgerspark.plans.tracing import deposit_tracing
from ledgerspark.sources.schemas import RAW_SCHEMAS

FIELDS = RAW_SCHEMAS["ledger_entries"].fieldNames()


def _traced(spark, rows, **options):
    entries = [tuple({"transaction_id": i, "customer_id": c, "transaction_type": kind, "recorded_at": dt.datetime(2024, 1, 1),
                      "amount": None if amount is None else Decimal(amount),
                      "transaction_date": at}.get(f) for f in FIELDS) for i, c, kind, amount, at in rows]
    got = deposit_tracing(clean_ledger(spark.createDataFrame(entries, RAW_SCHEMAS["ledger_entries"])), **options).collect()
    return sorted((r.in_transaction, r.out_transaction, float(r.amount), r.days_held) for r in got)


def _day(n):
    return dt.datetime(2024, 3, n, 9)


def test_first_in_first_out_by_hand(spark):
    rows = [(1, 7, "Deposit", "100", _day(1)), (2, 7, "Deposit", "50", _day(3)), (3, 7, "Withdrawal", "30", _day(2)),
            (4, 7, "Transfer", "90", _day(5)), (5, 7, "Deposit", None, _day(1)), (6, 7, "Withdrawal", "0", _day(1)),
            (7, 8, "Withdrawal", "20", _day(1)), (8, 8, "Deposit", "20", _day(4)),          # an overdraft paid back
            (9, 9, "Deposit", "-5", _day(2)), (10, 9, "Withdrawal", "-8", None),           # signs decide, not types
            (11, None, "Deposit", "10", _day(1)), (12, None, "Withdrawal", "10", _day(1))]
    assert _traced(spark, rows) == [(1, 3, 30.0, 1), (1, 4, 70.0, 4), (2, 4, 20.0, 2), (8, 7, 20.0, -3), (10, 9, 5.0, None)]


@pytest.mark.parametrize("section", [3, 1000])
def test_sections_change_nothing(spark, section):
    rng = random.Random(section)
    rows = [(i, rng.choice([1, 1, 1, 2]), rng.choice(["Deposit", "Withdrawal"]), str(rng.randint(1, 9)), _day(rng.randint(1, 28)))
            for i in range(200)]
    expected = {}
    for customer in (1, 2):
        line = {kind: [(i, at) for i, c, k, amount, at in sorted(rows, key=lambda r: (r[4], r[0]))
                       if (c, k) == (customer, kind) for _ in range(int(amount))] for kind in ("Deposit", "Withdrawal")}
        for (i, came), (o, went) in zip(line["Deposit"], line["Withdrawal"], strict=False):
            expected.setdefault((i, o), [0, (went - came).days])[0] += 1
    assert _traced(spark, rows, section=section) == sorted((i, o, float(n), days) for (i, o), (n, days) in expected.items())
