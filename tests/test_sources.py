"""Scans and schema conformance."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark import jobs
from ledgerspark.sources.schemas import RAW_SCHEMAS, SUMMARY_SCHEMAS
from ledgerspark.sources.tables import conform, scan


def test_scan_uses_declared_schema(spark, sf0001):
    assert scan(spark, sf0001, "ledger_entries").schema == RAW_SCHEMAS["ledger_entries"]


def test_conform_orders_casts_and_fills(spark):
    # Made-up feed rows with text-typed columns, a different order, an extra
    # column, a missing column and one value that does not parse.
    df = spark.createDataFrame(
        [("12.50", "7", "Deposit", "2024-05-01 10:00:00", "x"),
         ("abc", "8", "Withdrawal", "2024-05-02 00:00:00", "y")],
        "AMOUNT string, customer_id string, transaction_type string, transaction_date string, extra string")
    out = conform(df, "ledger_entries")
    assert out.schema == RAW_SCHEMAS["ledger_entries"]
    rows = out.collect()
    assert rows[0].amount == Decimal("12.50") and rows[0].customer_id == 7
    assert rows[0].transaction_date == dt.datetime(2024, 5, 1, 10)
    assert rows[1].amount is None and rows[0].transaction_id is None


def test_text_feeds_round_trip(spark, sf0001):
    import tempfile

    from ledgerspark.sources.tables import read_feed
    original = scan(spark, sf0001, "claims")
    work = tempfile.mkdtemp(prefix="ledgerspark-feed-")
    original.write.option("header", True).csv(f"{work}/csv")
    original.write.json(f"{work}/json")
    want = sorted(original.collect())
    for fmt in ("csv", "json"):
        back = read_feed(spark, f"{work}/{fmt}", "claims", fmt)
        assert back.schema == RAW_SCHEMAS["claims"]
        assert sorted(back.collect()) == want


@pytest.mark.parametrize("table", SUMMARY_SCHEMAS)
def test_summary_tables_match_their_declared_schemas(spark, sf0001, table):
    rows = getattr(jobs, f"{table}_snapshot_job")(spark, sf0001)
    assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in SUMMARY_SCHEMAS[table]]
    assert conform(rows, table).dtypes == rows.dtypes
