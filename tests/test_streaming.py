"""Streaming jobs over several micro-batches and a restart equal the batch answers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerspark.plans.banking import final_balance, suspicious_days
from ledgerspark.plans.ledger import clean_ledger
from ledgerspark.sources.schemas import RAW_SCHEMAS
from ledgerspark.streaming import ledger as streams

ARROW = pa.schema([("transaction_id", pa.int64()), ("customer_id", pa.int64()),
                   ("transaction_type", pa.string()), ("amount", pa.decimal128(18, 2)),
                   ("transaction_date", pa.timestamp("us")), ("location", pa.string()),
                   ("destination_customer", pa.int64()), ("recorded_at", pa.timestamp("us"))])


def _ts(day, hour=0):
    return dt.datetime(2024, 5, day, hour)


def _row(tid, cust, kind, amount, day, recorded):
    return (tid, cust, kind, None if amount is None else Decimal(amount), day, "US", None, recorded)


# Rows made up for the test, in arrival order, split into three deliveries.
SLICES = [
    [_row(1, 7, "Deposit", "6000.00", _ts(1), _ts(1, 1)),
     _row(2, 7, "Withdrawal", "3000.00", _ts(1), _ts(1, 2)),
     _row(3, 8, "Deposit", "100.00", _ts(1), _ts(1, 3)),
     _row(3, 8, "Deposit", "100.00", _ts(1), _ts(1, 3))],          # exact repeat
    [_row(3, 8, "Deposit", "999.00", _ts(1), _ts(2, 1)),            # later correction: ignored
     _row(4, 7, "Withdrawal", "2500.01", _ts(1), _ts(2, 2)),        # crosses both thresholds
     _row(5, 8, "Deposit", "100.00", _ts(1), _ts(20, 0)),           # late row, repeats id 3's amount
     _row(6, None, "Deposit", "5.00", _ts(2), _ts(20, 1))],
    [_row(7, 7, "Withdrawal", None, _ts(1), _ts(21, 0)),
     _row(8, 8, "Deposit", "100.00", _ts(1), _ts(21, 1)),
     _row(9, 8, "Fee", "1.00", None, _ts(21, 2))],
]


def _write(folder, i, rows):
    cols = list(zip(*rows))
    cols[3] = [None if a is None else Decimal(a) for a in cols[3]]
    table = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, ARROW)], schema=ARROW)
    pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))


def _rows(df, order):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in (r[i] for i in order)))


def test_streams_survive_restarts(spark):
    work = tempfile.mkdtemp(prefix="ledgerspark-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    clean, ckpt = os.path.join(work, "clean"), os.path.join(work, "ckpt")
    for i, rows in enumerate(SLICES):
        _write(landing, i, rows)
        # Each run is a restart of the same queries from their checkpoints.
        streams.dedup_ledger(spark, landing, clean, f"{ckpt}/dedup", max_files_per_trigger=1)
        streams.balances(spark, clean, f"{work}/bal", f"{ckpt}/bal")
        streams.suspicious_day_alerts(spark, clean, f"{work}/sus", f"{ckpt}/sus")
        streams.duplicate_alerts(spark, clean, f"{work}/dup", f"{ckpt}/dup")
        streams.daily_cash_flow(spark, clean, f"{work}/daily", f"{ckpt}/daily")
    # A run with no new input adds nothing.
    streams.dedup_ledger(spark, landing, clean, f"{ckpt}/dedup")

    everything = spark.createDataFrame([r for s in SLICES for r in s], RAW_SCHEMAS["ledger_entries"])
    batch = clean_ledger(everything)

    got_clean = streams.read_clean(spark, clean)
    assert got_clean.count() == 9
    assert {r.transaction_id: r.amount for r in got_clean.collect()}[3] == Decimal("100.00")

    want_bal = {r.customer_id: r.final_balance for r in final_balance(batch).collect()}
    got_bal = {r.customer_id: r.balance for r in streams.read_balances(spark, f"{work}/bal").collect()}
    assert got_bal == want_bal

    alerts = streams.read_suspicious_day_alerts(spark, f"{work}/sus").collect()
    raised = streams.read_raised_alerts(spark, f"{work}/sus").collect()
    assert [(a.customer_id, a.first_alert_at) for a in raised] == [(7, _ts(2, 2))]
    assert [(a.customer_id, a.first_alert_at) for a in alerts] == [(7, _ts(2, 2))]
    want_days = {(r.customer_id, r.day): (r.daily_deposits, r.daily_withdrawals)
                 for r in suspicious_days(batch).collect()}
    assert {(a.customer_id, a.day): (a.daily_deposits, a.daily_withdrawals) for a in alerts} == want_days

    dups = sorted((r.transaction_id, r.first_transaction_id)
                  for r in streams.read_duplicate_alerts(spark, f"{work}/dup").collect())
    assert dups == [(5, 3), (8, 3)]

    daily = {(r.customer_id, r.day): (r.transactions, r.late_rows)
             for r in streams.read_daily_cash_flow(spark, f"{work}/daily").collect()}
    assert daily[(7, dt.date(2024, 5, 1))] == (4, 2)
    assert daily[(8, dt.date(2024, 5, 1))] == (3, 2)


def test_replayed_batch_is_taken_once(spark):
    work = tempfile.mkdtemp(prefix="ledgerspark-replay-")
    landing, clean = os.path.join(work, "landing"), os.path.join(work, "clean")
    os.makedirs(landing)
    _write(landing, 0, SLICES[0])
    streams.dedup_ledger(spark, landing, clean, f"{work}/dedup")
    streams.balances(spark, clean, f"{work}/bal", f"{work}/bal-ckpt")
    before = _rows(streams.read_balances(spark, f"{work}/bal"), [0])
    # Stopped after the write but before the commit: the next run repeats the batch.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(work, "dedup", "commits", name))
    streams.dedup_ledger(spark, landing, clean, f"{work}/dedup")
    streams.balances(spark, clean, f"{work}/bal", f"{work}/bal-ckpt")
    assert _rows(streams.read_balances(spark, f"{work}/bal"), [0]) == before


def test_alerts_follow_current_sums_and_ties(spark):
    work = tempfile.mkdtemp(prefix="ledgerspark-alerts-")
    landing, clean = os.path.join(work, "landing"), os.path.join(work, "clean")
    os.makedirs(landing)
    # Customer 1 falls below the threshold later, customer 2 within one moment; customer 3 stays above.
    _write(landing, 0, [_row(1, 1, "Deposit", "6000", _ts(1), _ts(1, 1)), _row(2, 1, "Withdrawal", "6000", _ts(1), _ts(1, 2)),
                        _row(3, 1, "Deposit", "-2000", _ts(1), _ts(1, 3)),
                        _row(4, 2, "Deposit", "6000", _ts(1), _ts(1, 1)), _row(5, 2, "Withdrawal", "6000", _ts(1), _ts(1, 1)),
                        _row(6, 2, "Deposit", "-2000", _ts(1), _ts(1, 1)),
                        _row(7, 3, "Deposit", "6000", _ts(1), _ts(1, 1)), _row(8, 3, "Withdrawal", "6000", _ts(1), _ts(1, 2))])
    streams.dedup_ledger(spark, landing, clean, f"{work}/dedup")
    streams.suspicious_day_alerts(spark, clean, f"{work}/sus", f"{work}/sus-ckpt")
    assert [r.customer_id for r in streams.read_suspicious_day_alerts(spark, f"{work}/sus").collect()] == [3]
    assert {r.customer_id for r in streams.read_raised_alerts(spark, f"{work}/sus").collect()} == {1, 3}
