"""Outlier scores match a direct pandas computation on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd

from ledgerspark.plans.ledger import clean_ledger
from ledgerspark.plans.outliers import transaction_outlier_scores
from ledgerspark.sources.schemas import RAW_SCHEMAS

FIT_UNTIL = dt.date(2024, 1, 1)


def _rows():
    ts = dt.datetime
    rows = []
    tid = 0
    # Customer 1: a stable deposit history, then one huge and one normal deposit.
    for i, amt in enumerate(["100.00", "110.00", "90.00", "105.00", "95.00", "100.00"]):
        tid += 1
        rows.append((tid, 1, "Deposit", Decimal(amt), ts(2023, 3, 1 + i), "US", None, ts(2023, 3, 1 + i)))
    for amt in ["5000.00", "101.00"]:
        tid += 1
        rows.append((tid, 1, "Deposit", Decimal(amt), ts(2024, 3, 1), "US", None, ts(2024, 3, 1)))
    # Customer 2: identical past amounts (MAD 0), so the bank-wide baseline applies.
    for i in range(3):
        tid += 1
        rows.append((tid, 2, "Deposit", Decimal("50.00"), ts(2023, 5, 1 + i), "US", None, ts(2023, 5, 1 + i)))
    tid += 1
    rows.append((tid, 2, "Deposit", Decimal("60.00"), ts(2024, 2, 1), "US", None, ts(2024, 2, 1)))
    # Odd rows: NULL amount, NULL type, undated row, NULL customer.
    tid += 1
    rows.append((tid, 3, None, Decimal("10.00"), ts(2023, 1, 1), None, None, ts(2023, 1, 1)))
    tid += 1
    rows.append((tid, 3, None, None, ts(2024, 1, 5), None, None, ts(2024, 1, 5)))
    tid += 1
    rows.append((tid, 3, "Deposit", Decimal("10.00"), None, None, None, ts(2024, 1, 5)))
    tid += 1
    rows.append((tid, None, "Deposit", Decimal("10.00"), ts(2024, 1, 5), None, None, ts(2024, 1, 5)))
    return rows


def _brute(pdf: pd.DataFrame) -> dict[int, tuple]:
    pdf = pdf[pdf.customer_id.notna() & pdf.transaction_date.notna()].copy()
    pdf["day"] = pdf.transaction_date.dt.date
    pdf["tk"] = pdf.transaction_type.fillna("\0")
    past = pdf[(pdf.day < FIT_UNTIL) & pdf.amount.notna()]

    def fit(g):
        a = np.array([float(x) for x in g.amount])
        med = float(np.median(a))
        return med, float(np.median(np.abs(a - med)))

    own = {k: fit(g) for k, g in past.groupby(["customer_id", "tk"])}
    bank = {k: fit(g) for k, g in past.groupby("tk")}
    out = {}
    for r in pdf.itertuples():
        m = own.get((r.customer_id, r.tk))
        b = bank.get(r.tk)
        if m and m[1] > 0:
            base = m
        elif b and b[1] > 0:
            base = b
        else:
            base = None
        score = None
        if base is not None and r.amount is not None and not pd.isna(r.amount):
            score = 0.6745 * abs(float(r.amount) - base[0]) / base[1]
        out[r.transaction_id] = score
    return out


def test_scores_match_direct_computation(spark):
    schema = RAW_SCHEMAS["ledger_entries"]
    rows = _rows()
    df = spark.createDataFrame(rows, schema)
    got = {r.transaction_id: r for r in
           transaction_outlier_scores(clean_ledger(df), fit_until=FIT_UNTIL).collect()}
    want = _brute(pd.DataFrame(rows, columns=schema.fieldNames()))
    assert set(got) == set(want)
    for tid, score in want.items():
        if score is None:
            assert got[tid].score is None
        else:
            assert abs(got[tid].score - score) < 1e-9
    big = [r for r in got.values() if r.amount == Decimal("5000.00")][0]
    assert big.is_outlier and big.baseline == "customer"
    assert got[10].baseline == "bank"
