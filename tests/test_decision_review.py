"""The review of past claim decisions against cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerspark.plans.claim_history import claim_decision_review
from ledgerspark.sources.schemas import RAW_SCHEMAS


def _rows(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def test_decisions_as_of_their_day(spark):
    leap, noon = dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 12)

    def claim(claim_id, customer, policy, amount, filed, status, resolved):
        return (claim_id, customer, policy, Decimal(amount), filed, status, resolved)

    claims = [claim(1, 5, 1, "10", dt.date(2023, 2, 28), " processed", noon),        # the first day that counts
              claim(2, 5, 1, "10", dt.date(2023, 2, 27), "Pending", None),           # a day too early
              claim(3, 5, 2, "10", leap, "APPROVED", noon),                          # its policy is inactive
              claim(4, 5, 1, "81", leap, "Rejected", noon),                          # within the insured amount
              claim(5, 5, 1, "10", dt.date(2024, 3, 1), "Rejected", None),           # undecided
              claim(6, 5, 1, "10", leap, "Approved", noon), claim(6, 5, 1, "10", leap, "Approved", noon),
              claim(7, None, 9, "500", None, "Approved", noon)]                      # no customer, no policy
    names = RAW_SCHEMAS["policies"].fieldNames()
    policies = [tuple({"policy_id": i, "insured_amount": Decimal("100"), "policy_status": s}.get(n) for n in names)
                for i, s in ((1, "active"), (2, "Lapsed"))]
    names = RAW_SCHEMAS["payments"].fieldNames()
    payments = [tuple({"claim_id": 3, "payment_date": noon, "amount_payment": p}.get(n) for n in names)
                for p in (Decimal("4"), None, Decimal("5"))]
    got = claim_decision_review(_rows(spark, "claims", claims), _rows(spark, "policies", policies), _rows(spark, "payments", payments))
    assert sorted((r.claim_id, r.status, r.rule_status, r.agrees, r.claim_count, r.fraud_flag, int(r.paid)) for r in got.collect()) == [
        (1, " processed", "Approved", True, 5, True, 0), (3, "APPROVED", "Rejected", False, 5, True, 9),
        (4, "Rejected", "Approved", False, 5, True, 0), (7, "Approved", "Approved", True, 0, False, 0)]
    assert {r.decided_on for r in got.collect()} == {leap}
