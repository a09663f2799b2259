"""The as-of join against a plain search, and its plan for a busy key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerspark.operators.asof import latest_event
from ledgerspark.plans import reconciliation


def test_latest_event_equals_plain_search(spark):
    rng = random.Random(4)
    # Key 1 holds most rows; times repeat, and keys, times and values can be NULL.
    keys = [1] * 8 + [2, 3, None]
    rows = [(i, rng.choice(keys), rng.choice([None, *range(40)])) for i in range(400)]
    events = [(rng.choice(keys), rng.choice([None, *range(0, 40, 3)]), rng.choice([None, 1, 2, 3]), i) for i in range(120)]
    got = latest_event(spark.createDataFrame(rows, "id int, key int, at int"),
                       spark.createDataFrame(events, "key int, at int, value int, serial int"),
                       ["key"], "at", ["value", "serial"], F.floor(F.col("at") / 7), tie=["serial"])
    expected = {}
    for i, key, at in rows:
        known = [(t, s, v) for k, t, v, s in events if None not in (k, t, key, at) and k == key and t <= at]
        _, serial, value = max(known, key=lambda x: x[:2], default=(None, None, None))
        expected[i] = (key, at, value, serial)
    assert {r.id: tuple(r)[1:] for r in got.collect()} == expected
    assert got.count() == len(rows)
    whole = latest_event(spark.createDataFrame(rows, "id int, key int, at int"),
                         spark.createDataFrame(events, "key int, at int, value int, serial int"),
                         ["key"], "at", ["value", "serial"], tie=["serial"])
    assert sorted(whole.collect(), key=lambda r: r.id) == sorted(got.collect(), key=lambda r: r.id)


def test_no_window_holds_a_whole_key(spark):
    rows = spark.range(10).selectExpr("1 AS key", "id AS at")
    plan = latest_event(rows, rows.withColumn("value", F.lit(1)), ["key"], "at", ["value"], F.floor(F.col("at") / 2))
    found = plan._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in found.splitlines() if "Window [last" in line]
    # One window per block over rows, one per key over the blocks' last events.
    assert len(windows) == 2
    assert sum("_block#" in line.split("],")[1] for line in windows) == 1


def test_tasks_that_look_for_breaks_do_not_grow(spark, monkeypatch):
    monkeypatch.setattr(reconciliation, "DAYS_PER_TASK", 20)
    balances = spark.range(1000).selectExpr("id AS record_id", "id AS customer_id", "CAST(1 AS decimal(18,2)) AS balance",
                                            "DATE'2024-01-01' AS balance_date")
    ledger = spark.createDataFrame([], "customer_id long, day date, signed decimal(18,2)")
    tasks = reconciliation.tasks_for(balances, ledger)
    assert tasks == 51
    found = reconciliation.balance_break_periods(balances, ledger, tasks).withColumn("task", F.spark_partition_id())
    sizes = [r["count"] for r in found.groupBy("task").count().collect()]
    assert sum(sizes) == 1000
    assert max(sizes) < 60
