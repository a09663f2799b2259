"""Claim reserves against triangles worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark.plans.claim_history import claim_reserves, outstanding_claims
from ledgerspark.sources.schemas import RAW_SCHEMAS

AS_OF = dt.date(2024, 4, 30)


def _claim(claim_id, date, amount="100.00", status="Approved"):
    return (claim_id, 1, 1, Decimal(amount), date, status, None)


def _payment(claim_id, date, amount):
    return (claim_id, 1, 1, dt.datetime.combine(date, dt.time(12)), None if amount is None else Decimal(amount))


def _reserves(spark, claims, payments):
    rows = claim_reserves(spark.createDataFrame(claims, RAW_SCHEMAS["claims"]),
                          spark.createDataFrame(payments, RAW_SCHEMAS["payments"]), AS_OF).collect()
    return {r.claim_month: (r.claims, r.paid, round(r.ultimate, 6), r.reserve) for r in rows}


def test_triangle_by_hand(spark):
    jan, feb, apr = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1)
    claims = [_claim(1, dt.date(2024, 1, 20)), _claim(2, dt.date(2024, 2, 3)), _claim(3, dt.date(2024, 4, 9)),
              _claim(4, dt.date(2024, 5, 1)),                                    # not known yet
              _claim(5, jan), _claim(5, jan, "7.00"), _claim(6, None)]           # ambiguous, undated
    payments = [_payment(1, dt.date(2023, 12, 5), "10"), _payment(1, dt.date(2024, 1, 31), "30"),  # age 0: 40
                _payment(1, dt.date(2024, 2, 1), "40"), _payment(1, dt.date(2024, 4, 2), "20"),    # age 1: 80, 2: 80, 3: 100
                _payment(2, dt.date(2024, 2, 9), "20"), _payment(2, dt.date(2024, 3, 9), "10"),    # age 0: 20, 1: 30, 2: 30
                _payment(2, dt.date(2024, 5, 9), "99"), _payment(2, dt.date(2024, 4, 9), None),
                _payment(3, dt.date(2024, 4, 30), "6"), _payment(5, jan, "50")]
    # Factors: (80 + 30) / (40 + 20), (80 + 30) / (80 + 30), 100 / 80.
    assert _reserves(spark, claims, payments) == {
        jan: (1, Decimal("100.00"), 100.0, 0.0),
        feb: (1, Decimal("30.00"), 37.5, 7.5),
        apr: (1, Decimal("6.00"), 13.75, 7.75)}


def test_months_without_payments(spark):
    claims = [_claim(1, dt.date(2024, 2, 20)), _claim(2, dt.date(2024, 3, 3)), _claim(3, dt.date(2024, 4, 3))]
    payments = [_payment(1, dt.date(2024, 4, 5), "10"), _payment(3, dt.date(2024, 4, 5), "8")]
    # Nothing was paid at ages 0 and 1, so both factors are 1.
    assert _reserves(spark, claims, payments) == {
        dt.date(2024, 2, 1): (1, Decimal("10.00"), 10.0, 0.0), dt.date(2024, 3, 1): (1, Decimal("0.00"), 0.0, 0.0),
        dt.date(2024, 4, 1): (1, Decimal("8.00"), 8.0, 0.0)}
    assert _reserves(spark, [_claim(6, None)], payments) == {}


@pytest.mark.parametrize(("paid", "owed"), [([], "100.00"), (["40", None, "40"], "20.00"), (["100"], None), (["120"], None)])
def test_outstanding_claims(spark, paid, owed):
    claims = [_claim(1, AS_OF, status=" PROCESSED"), _claim(2, AS_OF, status="Rejected"), _claim(3, AS_OF), _claim(3, AS_OF)]
    rows = outstanding_claims(spark.createDataFrame(claims, RAW_SCHEMAS["claims"]),
                              spark.createDataFrame([_payment(1, AS_OF, p) for p in paid], RAW_SCHEMAS["payments"])).collect()
    assert [(r.claim_id, r.payment_count, r.outstanding) for r in rows] == ([(1, len(paid), Decimal(owed))] if owed else [])
