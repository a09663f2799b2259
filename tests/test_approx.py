"""The sketched statistics stay within their stated error of exact answers."""

from __future__ import annotations

import math
import os

import pytest

from ledgerspark import jobs
from tests.compare import duck
from tests.conftest import data_dir

LEDGER = """WITH ledger AS (
  SELECT *, CAST(transaction_date AS DATE) AS day FROM ledger_entries
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at) = 1)"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    root = os.path.join(data_dir(), request.param)
    return root, duck(root)


def _sorted_values(con, where):
    rows = con.execute(f"{LEDGER} SELECT customer_id, amount FROM ledger WHERE {where} "
                       "AND amount IS NOT NULL ORDER BY customer_id, amount").fetchall()
    out = {}
    for cid, amount in rows:
        out.setdefault(cid, []).append(amount)
    return out


def test_median_ranks(spark, dataset):
    root, con = dataset
    got = {r.customer_id: r for r in jobs.approx_median_amounts_job(spark, root).collect()}
    period = "customer_id IS NOT NULL AND day >= DATE '2023-12-31'"
    customers = {r[0] for r in con.execute(f"{LEDGER} SELECT DISTINCT customer_id FROM ledger WHERE {period}").fetchall()}
    assert set(got) == customers
    for kind, count_col, med_col in [("Deposit", "deposits", "median_deposit"),
                                     ("Withdrawal", "withdrawals", "median_withdrawal")]:
        values = _sorted_values(con, f"{period} AND transaction_type = '{kind}'")
        for cid, row in got.items():
            vals = values.get(cid, [])
            n = len(vals)
            assert getattr(row, count_col) == n
            med = getattr(row, med_col)
            if n == 0:
                assert med is None
                continue
            lo = vals[max(1, math.floor(0.49 * n)) - 1]
            hi = vals[min(n, math.ceil(0.51 * n)) - 1]
            assert float(lo) <= med <= float(hi)


def test_daily_active_customers(spark, dataset):
    root, con = dataset
    exact = {(g, p): (a, t) for g, p, a, t in con.execute(f"""{LEDGER}
      SELECT 'day', day, COUNT(DISTINCT customer_id), COUNT(*) FROM ledger WHERE day IS NOT NULL GROUP BY day
      UNION ALL
      SELECT 'month', CAST(date_trunc('month', day) AS DATE), COUNT(DISTINCT customer_id), COUNT(*)
      FROM ledger WHERE day IS NOT NULL GROUP BY 2""").fetchall()}
    got = {(r.grain, r.period_start): (r.active_customers, r.transactions)
           for r in jobs.approx_daily_active_customers_job(spark, root).collect()}
    assert set(got) == set(exact)
    for key, (a, t) in exact.items():
        ga, gt = got[key]
        assert gt == t
        if a < 100:
            assert ga == a
        else:
            assert abs(ga - a) <= 0.02 * a


def test_amount_quantiles(spark, dataset):
    root, con = dataset
    rows = con.execute(f"{LEDGER} SELECT transaction_type, amount FROM ledger").fetchall()
    groups = {}
    for t, a in rows:
        groups.setdefault(t, []).append(a)
    got = {r.transaction_type: r for r in jobs.approx_amount_quantiles_job(spark, root).collect()}
    assert set(got) == set(groups)
    for t, vals in groups.items():
        amounts = sorted(v for v in vals if v is not None)
        n = len(amounts)
        r = got[t]
        assert r.rows == len(vals) and r.amounts == n
        for q, col in [(0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = getattr(r, col)
            if n == 0:
                assert v is None
                continue
            lo = amounts[max(1, math.ceil((q - 0.001) * n)) - 1]
            hi = amounts[min(n, math.ceil((q + 0.001) * n)) - 1]
            assert lo <= v <= hi


def test_heavy_customers(spark, dataset):
    root, con = dataset
    counts = dict(con.execute(f"{LEDGER} SELECT customer_id, COUNT(*) FROM ledger "
                              "WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    total = con.execute(f"{LEDGER} SELECT COUNT(*) FROM ledger").fetchone()[0]
    got = {r.customer_id: r for r in jobs.approx_heavy_customers_job(spark, root).collect()}
    for cid, c in counts.items():
        if c >= 0.01 * total:
            assert cid in got
        if c < 0.009 * total:
            assert cid not in got
    for cid, r in got.items():
        assert abs(r.approx_rows - counts[cid]) <= 0.001 * total
        assert r.share == pytest.approx(r.approx_rows / total)
