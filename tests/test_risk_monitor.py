"""The risk monitor over many deliveries and stops, and the state it looks up."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.plans.fraud import fraud_report
from ledgerspark.plans.ledger import clean_ledger
from ledgerspark.sources.schemas import RAW_SCHEMAS
from ledgerspark.sources.tables import scan
from ledgerspark.streaming import ledger as streams
from ledgerspark.streaming import risk, sinks
from ledgerspark.streaming import state as states
from ledgerspark.streaming.jobs import streaming_risk_monitor_job
from tests.test_streaming import _write


def _deliveries(seed: int, count: int) -> list[list[tuple]]:
    """Ledger rows made up for the test: few customers, days and amounts, so that signals are common."""
    rng = random.Random(seed)
    moment, slices = dt.datetime(2024, 5, 1), []
    for _ in range(count):
        rows = []
        for _ in range(6):
            moment += dt.timedelta(minutes=rng.choice([0, 0, 7]))
            customer = rng.choice([1, 2, 3, 4, 5, None])
            rows.append((rng.randrange(60), customer, rng.choice(["Withdrawal", "Deposit", "Transfer", None]),
                         rng.choice([None, 5, 6, 7]), rng.choice([None, dt.datetime(2024, rng.choice([4, 5]), rng.randint(1, 6))]),
                         rng.choice(["US", "US", "US", "FR", None]), rng.choice([None, 9, 9, 9, customer]), moment))
        slices.append(rows)
    return slices


def _expected(rows: list[tuple]) -> dict[int, tuple]:
    """Counts per customer after every moment, from the signals' definitions."""
    firsts: dict[int, tuple] = {}
    for r in rows:
        firsts.setdefault(r[0], r)
    found: dict[int, tuple] = {}
    for moment in sorted({r[7] for r in rows}):
        known = [r for r in firsts.values() if r[7] <= moment and r[1] is not None]
        for customer in {r[1] for r in known}:
            own = [r for r in known if r[1] == customer]
            pairs = [(r, [o for o in own if o is not r and o[4] == r[4]] if r[4] else []) for r in own]
            counts = (sum(any(o[2] == "Withdrawal" and None not in (o[5], r[5]) and o[5] != r[5] for o in same) for r, same in pairs),
                      sum(any(r[3] is not None and o[3] == r[3] for o in same) for r, same in pairs),
                      sum(r[2] == "Transfer" and r[6] == customer for r in own))
            if customer in found or counts[0] > 1 or counts[1] > 2 or counts[2] > 0:
                found[customer] = (*counts, found[customer][3] if customer in found else moment)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_monitor_over_deliveries_and_stops(spark, monkeypatch, seed):
    monkeypatch.setattr(states, "MERGE_AFTER", 2)
    work = tempfile.mkdtemp(prefix="ledgerspark-risk-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    slices = _deliveries(seed, 5)
    move = sinks._move
    for i, rows in enumerate(slices):
        _write(landing, i, rows)
        if i == 2:
            # The clean ledger's files are written, but the batch is stopped before they are handed over.
            monkeypatch.setattr(sinks, "_move", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
            with pytest.raises(Exception, match="stopped"):
                risk.run_monitor(spark, landing, f"{work}/out")
            monkeypatch.setattr(sinks, "_move", move)
            before = {r.customer_id: tuple(r)[1:] for r in risk.read_high_risk(spark, f"{work}/out").collect()}
            assert before == _expected([r for s in slices[:2] for r in s])
        risk.run_monitor(spark, landing, f"{work}/out")
    expected = _expected([r for s in slices for r in s])
    assert {r.customer_id: tuple(r)[1:] for r in risk.read_high_risk(spark, f"{work}/out").collect()} == expected
    alerts = [(r.customer_id, r.high_risk_since) for r in risk.read_risk_alerts(spark, f"{work}/out").collect()]
    assert sorted(alerts) == sorted((c, x[3]) for c, x in expected.items())


def test_high_risk_customers_are_those_of_the_fraud_report(spark, sf0001):
    customers = scan(spark, sf0001, "bank_customers")
    report = fraud_report(customers, clean_ledger(scan(spark, sf0001, "ledger_entries"))).where("risk_level = 'High Risk'")
    columns = ["customer_id", "cross_country_withdrawals", "duplicate_transactions", "self_transfers"]
    found = streaming_risk_monitor_job(spark, sf0001).join(customers, "customer_id", "left_semi")
    assert sorted(found.select(*columns).collect()) == sorted(report.select(*columns).collect())


def test_followers_never_see_an_unfinished_write(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="ledgerspark-handover-")
    os.makedirs(f"{work}/landing")
    _write(f"{work}/landing", 0, _deliveries(5, 1)[0])
    monkeypatch.setattr(sinks, "_move", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(Exception, match="stopped"):
        streams.dedup_ledger(spark, f"{work}/landing", f"{work}/clean", f"{work}/dedup")
    monkeypatch.undo()
    assert any(f.endswith(".parquet") for _, _, files in os.walk(f"{work}/clean") for f in files)
    assert streams.read_clean(spark, f"{work}/clean").count() == 0
    streams.balances(spark, f"{work}/clean", f"{work}/bal", f"{work}/bal-ckpt")
    streams.dedup_ledger(spark, f"{work}/landing", f"{work}/clean", f"{work}/dedup")
    streams.balances(spark, f"{work}/clean", f"{work}/bal", f"{work}/bal-ckpt")
    total = sum(r.transactions for r in streams.read_balances(spark, f"{work}/bal").collect())
    assert total == streams.read_clean(spark, f"{work}/clean").where("customer_id IS NOT NULL").count() > 0


def test_state_is_found_by_part_and_merged(spark, monkeypatch):
    monkeypatch.setattr(states, "MERGE_AFTER", 3)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.LongType())])
    store = states.KeyedState(tempfile.mkdtemp(prefix="ledgerspark-state-"), schema, ["id"], F.floor(F.col("id") / 10))
    rows = {}
    for batch in range(9):
        changed = {batch: batch, 11: batch} if batch % 2 else {batch: batch, 3: 100 + batch}
        store.write(spark.createDataFrame(list(changed.items()), schema), batch)
        store.write(spark.createDataFrame(list(changed.items()), schema), batch)  # the batch runs again
        rows |= changed
        found = store.find(spark.createDataFrame([(12, 0)], schema), batch + 1)
        assert {r.id: r.value for r in found.collect()} == {k: v for k, v in rows.items() if k >= 10}
        # What a batch has to read does not grow with the number of batches.
        assert len(store._batches(spark, "0", None)) <= 3 + 1
    assert {r.id: r.value for r in store.all(spark).collect()} == rows
