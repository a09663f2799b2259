"""Setting up the bank: rejections pass down, counts add up, and a stopped run continues."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from ledgerspark.plans import setup
from ledgerspark.sources.schemas import RAW_SCHEMAS

DAY = dt.date(2024, 5, 1)


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 5, 1, hour)


def _entry(transaction_id, customer, recorded, kind="Deposit", amount="5.00"):
    return (transaction_id, customer, kind, Decimal(amount), _at(8), "US", None, _at(recorded))


# Rows made up for the test.
FEEDS = {
    "bank_customers": [(1, "Ana", "Savings", "US", True), (2, "B" * 101, "Savings", "US", False), (3, None, None, None, None)],
    "ledger_entries": [
        _entry(10, 1, 9), _entry(10, 1, 9), _entry(10, 1, 11, amount="7.00"),                 # copy and later correction
        _entry(11, 2, 9), _entry(12, 1, 9, kind="x" * 21), _entry(12, 1, 10),                   # corrected after a rejection
        _entry(12, 9, 12), _entry(13, None, 9, amount="99999999999.00"), _entry(14, None, 9)],
    "account_balance": [(1, Decimal("5.00"), DAY), (2, Decimal("5.00"), DAY)],
    "daily_balance": [(1, 1, Decimal("99999999999.00"), DAY), (2, None, None, None)],
    "evaluates": [(1, 1, 1000, DAY), (2, 1, -999, DAY)],
    "suspicious_activity": [(1, 1, "d" * 256, DAY), (2, 3, "d" * 255, DAY)],
    "suspicious_transactions": [(1, 10, "r", DAY), (2, 11, "r", DAY), (3, 12, "r", DAY), (4, None, None, None)],
}
EXPECTED = {
    ("bank_customers", "accepted"): 2, ("bank_customers", "too long"): 1,
    ("ledger_entries", "accepted"): 3, ("ledger_entries", "duplicate key"): 3, ("ledger_entries", "unknown reference"): 1,
    ("ledger_entries", "too long"): 1, ("ledger_entries", "out of range"): 1,
    ("account_balance", "accepted"): 1, ("account_balance", "unknown reference"): 1,
    ("daily_balance", "accepted"): 1, ("daily_balance", "out of range"): 1,
    ("evaluates", "accepted"): 1, ("evaluates", "out of range"): 1,
    ("suspicious_activity", "accepted"): 1, ("suspicious_activity", "too long"): 1,
    ("suspicious_transactions", "accepted"): 3, ("suspicious_transactions", "unknown reference"): 1,
}


@pytest.fixture(scope="module")
def feeds(spark):
    return {name: spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in FEEDS.items()}


def _outcomes(rows):
    return {(r.table_name, r.outcome): r.row_count for r in rows.collect()}


def test_a_stopped_run_continues_and_readers_see_all_tables_or_none(spark, feeds, monkeypatch):
    path = tempfile.mkdtemp(prefix="ledgerspark-setup-")
    judge = setup.judge

    def stops_at_notes(rows, table, *rest):
        if table.name == "suspicious_transactions":
            raise RuntimeError("stopped")
        return judge(rows, table, *rest)

    monkeypatch.setattr(setup, "judge", stops_at_notes)
    with pytest.raises(RuntimeError, match="stopped"):
        setup.set_up_bank(spark, feeds, path, "first")
    assert all(rows.count() == 0 for rows in setup.bank_tables(spark, path).values())
    monkeypatch.setattr(setup, "judge", judge)
    assert _outcomes(setup.set_up_bank(spark, feeds, path, "first")) == EXPECTED
    assert _outcomes(setup.set_up_bank(spark, feeds, path, "first")) == EXPECTED
    tables = setup.bank_tables(spark, path)
    amounts = {r.transaction_id: (r.amount, r.transaction_date) for r in tables["transactions"].collect()}
    assert amounts == {10: (Decimal("5.00"), DAY), 12: (Decimal("5.00"), DAY), 14: (Decimal("5.00"), DAY)}

    # The same feeds again as a new run: whatever was accepted is taken.
    again = _outcomes(setup.set_up_bank(spark, feeds, path, "second"))
    assert all(outcome != "accepted" for _, outcome in again)
    totals = {name: sum(n for (table, _), n in again.items() if table == name) for name in FEEDS}
    assert totals == {name: len(rows) for name, rows in FEEDS.items()}
    assert {n: t.count() for n, t in setup.bank_tables(spark, path).items()} == {n: t.count() for n, t in tables.items()}
