"""Block-split running totals equal a plain ordered cumulative sum."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerspark.operators.prefix import running_total, time_blocks


def test_running_total_matches_cumulative_sum(spark):
    rnd = random.Random(7)
    rows = []
    # One customer holds most rows; NULL values and NULL order keys included.
    for i in range(3000):
        cust = 1 if i % 10 else rnd.randint(2, 6)
        value = None if i % 97 == 0 else Decimal(rnd.randint(-5000, 5000)) / 100
        ts = None if i % 131 == 0 else rnd.randint(0, 50)
        rows.append((i, cust, ts, value))
    df = spark.createDataFrame(rows, "id bigint, cust bigint, ts int, v decimal(18,2)")
    order = [F.col("ts").asc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.total for r in running_total(df, "cust", order, "v", F.floor(F.coalesce("ts", F.lit(60)) / 7), "total").collect()}
    want = {}
    by_cust = {}
    for r in rows:
        by_cust.setdefault(r[1], []).append(r)
    for cust, rs in by_cust.items():
        rs.sort(key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0, r[0]))
        acc = None
        for r in rs:
            if r[3] is not None:
                acc = r[3] if acc is None else acc + r[3]
            want[r[0]] = acc
    assert got == want


def test_median_bounds_match_sorted_lists(spark):
    from ledgerspark.operators.quantiles import median_bounds
    rnd = random.Random(11)
    rows = []
    for i in range(2000):
        g = 1 if i % 5 else rnd.randint(2, 9)
        kind = "a" if i % 3 else "b"
        value = None if i % 53 == 0 else Decimal(rnd.randint(0, 400)) / 4
        rows.append((g, kind, value))
    df = spark.createDataFrame(rows, "g bigint, kind string, v decimal(18,2)")
    got = {(r.g, r.kind): (r.n, r.lo, r.hi) for r in median_bounds(df, ["g", "kind"], "v").collect()}
    groups = {}
    for g, kind, v in rows:
        if v is not None:
            groups.setdefault((g, kind), []).append(v)
    want = {}
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        want[k] = (n, vals[(n + 1) // 2 - 1], vals[n // 2])
    assert got == want


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_running_total_on_many_rows_with_a_carried_column(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        # Customer 0 holds half of the rows, many of them exactly at midnight.
        rows = spark.range(1_000_000).selectExpr(
            "id", "IF(id % 2 = 0, 0, id % 1000) AS customer", "id * 3 AS carried", "CAST(1 AS decimal(18,2)) AS v",
            "IF(id % 3 = 0, CAST(DATE'2024-01-01' + CAST(id DIV 10000 AS int) AS timestamp_ntz), "
            "CAST(DATE'2024-01-01' AS timestamp_ntz) + make_dt_interval(CAST(id DIV 10000 AS int), CAST(id % 24 AS int))) AS at")
        order = [F.col("at").asc_nulls_last(), F.col("id").asc()]
        total = running_total(rows, "customer", order, "v", time_blocks("at", "id"), "total")
        plain = F.row_number().over(Window.partitionBy("customer").orderBy(*order))
        wrong = total.withColumn("want", plain).where("total <> want OR total IS NULL OR carried <> id * 3")
        assert total.count() == 1_000_000
        assert wrong.count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
