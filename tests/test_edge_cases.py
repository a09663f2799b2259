"""Hand-derived expectations on small ledgers and claim batches built here.

Each customer or claim isolates one rule: tier boundaries, NULL against zero,
the trailing-period cutoffs, same-day sums, duplicates, cross-country rows,
self-transfers, the strict mean-versus-median test, and the claim rules that
fail open on unknowns. All names and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark.plans import banking, claims, fraud
from ledgerspark.plans.ledger import clean_ledger
from ledgerspark.sources.schemas import RAW_SCHEMAS

D0 = dt.datetime(2024, 5, 1)
D1 = dt.datetime(2024, 5, 2)


def _ledger_rows():
    rows = []

    def add(cust, kind, amount, when=D0, location="US", dest=None):
        tid = len(rows) + 1
        rows.append((tid, cust, kind, None if amount is None else Decimal(amount), when, location,
                     dest, dt.datetime(2024, 7, 1)))

    add(11, "Deposit", "50000.00")
    add(12, "Deposit", "50000.01")
    add(13, "Deposit", "10000.00")
    add(14, "Deposit", "9999.99")
    for kind, amount in [("Deposit", "3000"), ("Deposit", "2500"), ("Withdrawal", "5000.01")]:
        add(15, kind, amount)
    add(15, "Deposit", "6000", D1)
    add(15, "Withdrawal", "5000", D1)
    for kind in ["Deposit", "Withdrawal", "Fee"]:
        add(16, kind, "100")
    add(17, "Withdrawal", "40")
    add(17, "Withdrawal", "40")
    add(18, "Withdrawal", "10")
    add(18, "Withdrawal", "20", location="MX")
    add(19, "Withdrawal", "10")
    add(19, "Deposit", "20", location="MX")
    add(19, "Deposit", "30", location=None)
    add(20, "Transfer", "50", dest=20)
    add(20, "Transfer", "60", dest=10)
    for amount in ["10", "20", "90.01"]:
        add(21, "Withdrawal", amount)
    for amount in ["10", "20", "90"]:
        add(22, "Withdrawal", amount)
    add(23, "Withdrawal", "900", dt.datetime(2023, 12, 30))
    add(23, "Withdrawal", "100", dt.datetime(2023, 12, 31))
    add(24, "Deposit", "70", None)
    add(24, "Deposit", "70", None)
    add(24, "Deposit", "5")
    add(25, "Deposit", "6000", dt.datetime(2020, 1, 1))
    add(25, "Withdrawal", "7000", dt.datetime(2020, 1, 1))
    add(26, "Deposit", "1.01", dt.datetime(2025, 1, 1))
    add(26, "Deposit", "2.02", dt.datetime(2025, 1, 1))
    add(27, "Deposit", "6000", dt.datetime(2024, 5, 1, 9))
    add(27, "Withdrawal", "7000", dt.datetime(2024, 5, 1, 17))
    # A corrected re-send of customer 11's deposit arrives later and must not count.
    rows.append((1, 11, "Deposit", Decimal("1.00"), D0, "US", None, dt.datetime(2024, 8, 1)))
    return rows


@pytest.fixture(scope="module")
def bank(spark):
    customers = spark.createDataFrame(
        [(c, f"Customer {c}", "Savings", "US", None) for c in range(10, 28)],
        RAW_SCHEMAS["bank_customers"])
    ledger = clean_ledger(spark.createDataFrame(_ledger_rows(), RAW_SCHEMAS["ledger_entries"]))
    return customers, ledger


def _by_id(df):
    return {r.customer_id: r for r in df.collect()}


def test_activity_report(bank):
    customers, ledger = bank
    rep = _by_id(banking.activity_report(customers, ledger))
    assert rep[10].total_deposits is None and rep[10].final_balance is None
    assert rep[10].customer_category == "Low Value Customer" and rep[10].suspicious_activity_count == 0
    tiers = {c: rep[c].customer_category for c in (11, 12, 13, 14)}
    assert tiers == {11: "Medium Value Customer", 12: "High Value Customer",
                     13: "Medium Value Customer", 14: "Low Value Customer"}
    assert rep[15].suspicious_activity_count == 1 and rep[15].final_balance == Decimal("1499.99")
    assert rep[16].net_difference == 0 and rep[16].final_balance == Decimal("-100")
    assert rep[20].final_balance == Decimal("-110")
    assert rep[24].final_balance == Decimal("145")
    assert rep[25].total_deposits is None and rep[25].final_balance == Decimal("-1000")
    assert rep[25].suspicious_activity_count == 1
    assert rep[26].total_deposits == Decimal("3.03")
    assert rep[27].suspicious_activity_count == 1
    # Deposits only: withdrawals are 0, not NULL, in the revised report.
    assert rep[11].total_withdrawals == 0


def test_activity_report_lifetime(bank):
    customers, ledger = bank
    rep = _by_id(banking.activity_report_lifetime(customers, ledger))
    assert rep[11].total_withdrawals is None and rep[11].net_difference is None
    assert rep[15].suspicious_activity_count == 3
    assert rep[25].total_deposits == Decimal("6000")


def test_fraud_report(bank):
    customers, ledger = bank
    rows = fraud.fraud_report(customers, ledger).collect()
    rep = {r.customer_id: r for r in rows}
    assert rep[10].duplicate_transactions is None and rep[10].risk_level == "Low Risk"
    assert rep[16].duplicate_transactions == 3 and rep[16].risk_level == "High Risk"
    assert rep[17].duplicate_transactions == 2 and rep[17].risk_level == "Low Risk"
    assert rep[18].cross_country_withdrawals == 2 and rep[18].risk_level == "High Risk"
    assert rep[19].cross_country_withdrawals == 1 and rep[19].risk_level == "Low Risk"
    assert rep[20].self_transfers == 1 and rep[20].risk_level == "High Risk"
    assert rep[21].risk_level == "Moderate Risk"
    assert rep[22].risk_level == "Low Risk" and rep[22].median_withdrawal == 20.0
    assert rep[23].avg_withdrawal == 100.0
    assert rep[24].duplicate_transactions == 0 and rep[24].latest_balance == Decimal("5")
    assert rep[26].median_deposit == 1.515
    assert rep[15].latest_balance == Decimal("1499.99")
    # Alphabetical descending: Moderate, then Low (NULL duplicates first), then High.
    assert rows[0].customer_id == 21
    assert rows[1].customer_id == 10
    high = [r.customer_id for r in rows if r.risk_level == "High Risk"]
    assert high[0] == 16 and rows[-len(high)].customer_id == 16


def test_fraud_report_fan_out(bank):
    customers, ledger = bank
    rows = [r for r in fraud.fraud_report_fan_out(customers, ledger).collect() if r.customer_id == 15]
    assert sorted(r.latest_balance for r in rows) == [Decimal("1499.99"), Decimal("6499.99")]


def test_fraud_report_lifetime(bank):
    customers, ledger = bank
    rep = _by_id(fraud.fraud_report_lifetime(customers, ledger))
    assert rep[10].duplicate_transactions == 0 and rep[10].cross_country_withdrawals == 0
    assert rep[18].risk_level == "Low Risk"
    assert rep[16].risk_level == "High Risk"
    assert rep[15].cross_country_withdrawals == 3


POLICIES = [(1, 100, Decimal("1000.00"), "Active"), (2, 101, Decimal("1000.00"), "Lapsed"),
            (3, 102, Decimal("1000.00"), None), (4, 103, Decimal("1000.00"), "active")]


def _claims():
    day = dt.date(2024, 6, 1)
    rows = [(1, 201, 1, "800.00"), (2, 202, 1, "800.01"), (3, 203, 1, "1000.00"), (4, 204, 1, "1000.01"),
            (5, 205, 2, "100.00"), (6, 206, 3, "100.00"), (7, 207, 99, "100.00"), (8, 208, 4, "100.00"),
            (9, 209, 1, None)]
    out = [(c, cust, pol, None if a is None else Decimal(a), day, "Pending", None) for c, cust, pol, a in rows]
    for c in range(10, 14):
        out.append((c, 300, 1, Decimal("100.00"), dt.date(2023, 6, 30) if c == 10 else day, "Pending", None))
    for c in range(14, 18):
        out.append((c, 301, 1, Decimal("100.00"), dt.date(2023, 6, 29) if c == 14 else day, "Pending", None))
    return out


@pytest.fixture(scope="module")
def desk(spark):
    policies = spark.createDataFrame(POLICIES, RAW_SCHEMAS["policies"])
    claim_rows = spark.createDataFrame(_claims(), RAW_SCHEMAS["claims"])
    requests = spark.createDataFrame(
        [(i, c, dt.datetime(2024, 6, 10)) for i, c in enumerate(list(range(1, 18)) + [999, 3])],
        RAW_SCHEMAS["claim_requests"])
    return requests, claim_rows, policies


def test_claim_decisions(desk):
    requests, claim_rows, policies = desk
    dec = {r.claim_id: r for r in claims.process_claims(requests, claim_rows, policies).collect()}
    assert set(dec) == set(range(1, 18))
    rejected = {c for c, r in dec.items() if r.status == "Rejected"}
    assert rejected == {4, 5}
    flagged = {c for c, r in dec.items() if r.fraud_flag}
    assert flagged == {2, 3, 4, 10, 11, 12, 13}
    assert not dec[7].policy_found and dec[7].insured_amount is None
    assert dec[10].claim_count == 4 and dec[14].claim_count == 3
    decisions = claims.process_claims(requests, claim_rows, policies)
    pays = {r.claim_id: r.amount_payment for r in claims.claim_payments(decisions).collect()}
    assert len(pays) == 15 and pays[9] is None
    assert claims.claim_fraud_cases(decisions).count() == 7
    errors = claims.claim_errors(requests, claim_rows).collect()
    assert [(e.claim_id, e.reason, e.sqlstate) for e in errors] == [(999, "unknown claim", "45000")]
    summary = {r.reason: r.claims for r in claims.rejection_reason_summary(decisions).collect()}
    assert summary == {"approved": 15, "inactive policy": 1, "over insured amount": 1}


def test_claims_already_decided_are_skipped(desk):
    requests, claim_rows, policies = desk
    first = claims.process_claims(requests, claim_rows, policies)
    again = claims.process_claims(requests, claim_rows, policies, decided=first)
    assert again.count() == 0


def test_unchecked_procedure(desk):
    requests, claim_rows, policies = desk
    rows = claims.process_claims_unchecked(requests, claim_rows).collect()
    # Every request row (claim 3 twice, unknown 999 with NULL values) is processed.
    assert len(rows) == 19
    assert all(r.status == "Processed" for r in rows)
    unknown = [r for r in rows if r.claim_id == 999][0]
    assert unknown.customer_id is None and unknown.claim_count == 0 and not unknown.fraud_flag
    assert {r.claim_id for r in rows if r.fraud_flag} == set(range(10, 18))


def test_unchecked_side_effects(desk):
    requests, claim_rows, policies = desk
    unchecked = claims.process_claims_unchecked(requests, claim_rows)
    updated = claims.unchecked_claim_updates(claim_rows, unchecked).collect()
    assert len(updated) == claim_rows.count()
    assert all(r.status == "Processed" for r in updated)
    payments, cases = claims.unchecked_outputs(unchecked)
    assert payments.count() == 19 and cases.count() == 19


def test_small_seed_ledger(spark):
    # Five made-up customers with one transaction each; one name is non-ASCII.
    customers = spark.createDataFrame(
        [(1, "Ana", "Savings", "US", None), (2, "Bo", "Checking", "US", None),
         (3, "Céline", "Savings", "US", None), (4, "Dev", "Checking", "US", None),
         (5, "Eun", "Savings", "US", None)], RAW_SCHEMAS["bank_customers"])
    tx = [(101, 1, "Deposit", "1000.00", (2024, 1, 10)), (102, 2, "Withdrawal", "200.00", (2024, 2, 15)),
          (103, 3, "Deposit", "1500.00", (2024, 3, 20)), (104, 4, "Withdrawal", "300.00", (2024, 4, 25)),
          (105, 5, "Deposit", "500.00", (2024, 6, 1))]
    ledger = clean_ledger(spark.createDataFrame(
        [(t, c, k, Decimal(a), dt.datetime(*d), "US", None, dt.datetime(2024, 6, 2)) for t, c, k, a, d in tx],
        RAW_SCHEMAS["ledger_entries"]))
    rep = _by_id(banking.activity_report(customers, ledger, as_of=dt.date(2024, 6, 1)))
    want = {1: (1000, 0, 1000, 1000), 2: (0, 200, -200, -200), 3: (1500, 0, 1500, 1500),
            4: (0, 300, -300, -300), 5: (500, 0, 500, 500)}
    for c, (d, w, n, b) in want.items():
        r = rep[c]
        assert (r.total_deposits, r.total_withdrawals, r.net_difference, r.final_balance) == (d, w, n, b)
        assert r.customer_category == "Low Value Customer" and r.suspicious_activity_count == 0
    assert rep[3].full_name == "Céline"
    naive = _by_id(banking.activity_report_lifetime(customers, ledger))
    assert naive[1].total_withdrawals is None and naive[1].net_difference is None
    later = _by_id(banking.activity_report(customers, ledger, as_of=dt.date(2025, 3, 1)))
    assert later[1].total_deposits is None and later[2].net_difference is None
    assert later[1].final_balance == 1000
    risk = _by_id(fraud.fraud_report(customers, ledger, as_of=dt.date(2024, 6, 1)))
    assert {r.risk_level for r in risk.values()} == {"Low Risk"}
