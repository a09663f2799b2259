"""Loads and claim runs: reruns add nothing, and outputs agree with each other."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ledgerspark.plans import claims as claim_rules
from ledgerspark.plans import publishing, quality
from ledgerspark.sources.schemas import RAW_SCHEMAS
from ledgerspark.sources.sinks import RunTable
from ledgerspark.sources.tables import scan


def _tables(spark, root):
    return {t: scan(spark, root, t) for t in RAW_SCHEMAS}


def test_ledger_load_is_idempotent(spark, sf001):
    t = _tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="ledgerspark-load-")
    target, quarantine = f"{work}/transactions", f"{work}/quarantine"
    publishing.load_ledger(t["ledger_entries"], t["bank_customers"], target, quarantine, "r1")
    first = RunTable(target, publishing.TRANSACTIONS_SCHEMA).read(spark)
    n_accepted = first.count()
    accepted, _ = quality.ledger_load(t["ledger_entries"], t["bank_customers"])
    assert n_accepted == accepted.count()
    assert first.select("transaction_id").distinct().count() == n_accepted
    # Same run again: nothing written. A new run over the same feed: all duplicates.
    publishing.load_ledger(t["ledger_entries"], t["bank_customers"], target, quarantine, "r1")
    publishing.load_ledger(t["ledger_entries"], t["bank_customers"], target, quarantine, "r2")
    after = RunTable(target, publishing.TRANSACTIONS_SCHEMA).read(spark)
    assert after.count() == n_accepted
    q = RunTable(quarantine, publishing._quarantine_schema(RAW_SCHEMAS["ledger_entries"], True)).read(spark)
    raw = t["ledger_entries"].count()
    # Run 1 quarantined raw - accepted rows; run 2 quarantined every raw row.
    assert q.agg(F.sum("deliveries")).first()[0] == (raw - n_accepted) + raw


def test_keyed_load_splits_every_row(spark, sf001):
    t = _tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="ledgerspark-load-")
    for name, (raw, key, _) in publishing.KEYED_LOADS.items():
        publishing.load_keyed(name, t, f"{work}/{name}", f"{work}/{name}_q", "r1")
        schema = RAW_SCHEMAS[raw]
        acc = RunTable(f"{work}/{name}", schema).read(spark)
        rej = RunTable(f"{work}/{name}_q", publishing._quarantine_schema(schema)).read(spark)
        assert acc.count() + rej.count() == t[raw].count()
        assert acc.select(key).distinct().count() == acc.count()


def test_claim_runs_publish_once(spark, sf001):
    t = _tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="ledgerspark-claims-") + "/outcomes"
    assert publishing.run_claims(spark, t["claim_requests"], t["claims"], t["policies"], out, "r1")
    assert not publishing.run_claims(spark, t["claim_requests"], t["claims"], t["policies"], out, "r1")
    # A new run over the same requests decides nothing again.
    publishing.run_claims(spark, t["claim_requests"], t["claims"], t["policies"], out, "r2")
    tables = publishing.claim_tables(spark, t["claims"], out)
    batch = claim_rules.process_claims(t["claim_requests"], t["claims"], t["policies"])
    assert tables["decisions"].count() == batch.count()
    assert tables["payments"].count() == batch.where(F.col("status") == "Approved").count()
    assert tables["fraud_cases"].count() == batch.where("fraud_flag").count()
    assert tables["claims"].count() == t["claims"].count()
    audit = {r.action: r["count"] for r in tables["audit_log"].groupBy("action").count().collect()}
    assert audit.get("resolved") == batch.count()


def test_unchecked_claim_runs_pay_each_request_once(spark, sf001):
    t = _tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="ledgerspark-unchecked-") + "/outcomes"
    batch = (spark, t["claim_requests"], t["claims"], t["policies"], out)
    assert publishing.run_unchecked_claims(*batch, "r1")
    assert not publishing.run_unchecked_claims(*batch, "r1")
    publishing.run_unchecked_claims(*batch, "r2")
    tables = publishing.unchecked_claim_tables(spark, t["claims"], out)
    processed = claim_rules.process_claims_unchecked(t["claim_requests"], t["claims"])
    assert tables["payments"].count() == tables["fraud_cases"].count() == processed.count()
    assert tables["claims"].count() == t["claims"].count()
    assert tables["claims"].join(processed, "claim_id", "left_semi").where("status != 'Processed'").isEmpty()
    assert tables["claims"].join(processed, "claim_id", "left_anti").exceptAll(t["claims"]).isEmpty()
