"""Nightly closes: one run per close, several days at once, and closes that stop halfway give the same books."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans.banking import activity_report
from ledgerspark.plans.closing import Books, close_books
from ledgerspark.plans.ledger import clean_ledger
from ledgerspark.sources.sinks import RunTable
from ledgerspark.sources.tables import scan

# Several closes in one run, single days, and a day without news.
CLOSES = [dt.date(2023, 9, 30), dt.date(2023, 10, 1), dt.date(2023, 10, 1), dt.date(2024, 6, 30), None]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def feeds(spark, sf0001):
    return scan(spark, sf0001, "ledger_entries"), scan(spark, sf0001, "bank_customers")


@pytest.fixture(scope="module")
def at_once(spark, feeds):
    return close_books(spark, *feeds, tempfile.mkdtemp(prefix="ledgerspark-books-"))


def test_closes_in_turn_equal_one_run(spark, feeds, at_once, monkeypatch):
    path = tempfile.mkdtemp(prefix="ledgerspark-books-")
    entries, customers = feeds
    for upto in CLOSES[:-1]:
        books = close_books(spark, entries, customers, path, upto)
        known = entries.where(F.to_date("recorded_at") <= F.lit(upto))
        assert _rows(books.read_last(books.report)) == _rows(activity_report(customers, clean_ledger(known), upto))
    assert len(books.finished()) == 3

    # The next close stops before its last table is written.
    before, write = _rows(books.read(books.changes)), RunTable.write

    def stop(table, rows, run_id):
        if table.path.endswith("activity_report"):
            raise InterruptedError
        return write(table, rows, run_id)

    monkeypatch.setattr(RunTable, "write", stop)
    with pytest.raises(InterruptedError):
        close_books(spark, entries, customers, path)
    monkeypatch.undo()
    assert _rows(books.read(books.changes)) == before
    books = close_books(spark, entries, customers, path, CLOSES[-1])
    for name in ("changes", "ledger"):
        assert _rows(books.read(getattr(books, name))) == _rows(at_once.read(getattr(at_once, name)))
    for name in ("standings", "report"):
        assert _rows(books.read_last(getattr(books, name))) == _rows(at_once.read_last(getattr(at_once, name)))


def test_last_change_is_the_current_standing(at_once):
    last = {}
    for r in at_once.read(at_once.changes).orderBy("close_date").collect():
        last[r.customer_id] = (r.customer_category, r.suspicious_activity_count)
    report = at_once.read_last(at_once.report).collect()
    assert last
    assert all(last.get(r.customer_id, ("Low Value Customer", 0)) == (r.customer_category, r.suspicious_activity_count) for r in report)


def test_empty_feed_closes_nothing(spark, feeds):
    entries, customers = feeds
    books = close_books(spark, entries.limit(0), customers, tempfile.mkdtemp(prefix="ledgerspark-books-"))
    assert isinstance(books, Books) and books.finished() == []
    assert books.read(books.changes).count() == 0
