"""Runs that write tables: loads with quarantine, claim runs, snapshots.

A load run appends its accepted rows to the target and its rejected rows to
a quarantine, both under the run's id; rows whose key an earlier run already
accepted are quarantined as duplicates, so a rerun appends no row twice.

A claim run publishes one ``outcomes`` dataset holding both its decisions
and its quarantined requests. Claims, payments, fraud cases and the audit
log are all read from completed outcomes, so they appear together or not
at all, and a claim decided by a completed run is never decided again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.plans import claims as claim_rules
from ledgerspark.plans import quality
from ledgerspark.sources.schemas import RAW_SCHEMAS, TRANSACTIONS_SCHEMA
from ledgerspark.sources.sinks import RunTable, SnapshotTable


def _quarantine_schema(schema: T.StructType, counted: bool = False) -> T.StructType:
    fields = schema.fields + [T.StructField("reject_reason", T.StringType())]
    if counted:
        fields.append(T.StructField("deliveries", T.LongType()))
    return T.StructType(fields)


def load_run(raw: DataFrame, loader, key: str, target: RunTable, quarantine: RunTable,
             run_id: str) -> None:
    """Split ``raw`` with ``loader`` and append both parts under ``run_id``.

    Raw rows whose key an earlier run already accepted are quarantined as
    duplicates before the loader sees the rest. The earlier runs exclude this
    run itself, so repeating a stopped run computes the same split and only
    writes the part that did not complete.
    """
    spark = raw.sparkSession
    prior = target.read(spark, exclude_run=run_id).select(key).where(F.col(key).isNotNull()).distinct()
    repeats = raw.join(prior, key, "left_semi").withColumn("reject_reason", F.lit(quality.DUPLICATE_KEY))
    accepted, rejected = loader(raw.join(prior, key, "left_anti"))
    if "deliveries" in rejected.columns:
        repeats = repeats.groupBy(*raw.columns, "reject_reason").agg(F.count(F.lit(1)).alias("deliveries"))
    target.write(accepted, run_id)
    quarantine.write(rejected.unionByName(repeats.select(*rejected.columns)), run_id)


def load_ledger(ledger_entries: DataFrame, customers: DataFrame, target_path: str,
                quarantine_path: str, run_id: str) -> None:
    """Load the ledger feed into the declared transactions table."""
    load_run(ledger_entries, lambda raw: quality.ledger_load(raw, customers), "transaction_id",
             RunTable(target_path, TRANSACTIONS_SCHEMA),
             RunTable(quarantine_path, _quarantine_schema(RAW_SCHEMAS["ledger_entries"], counted=True)),
             run_id)


# Loaders of the keyed tables: (raw table name, key, split function taking the
# raw rows and the reference tables it checks against).
KEYED_LOADS = {
    "customers": ("bank_customers", "customer_id", lambda raw, refs: quality.customer_load(raw)),
    "evaluations": ("evaluates", "evaluator_id",
                    lambda raw, refs: quality.evaluation_load(raw, refs["bank_customers"])),
    "claims": ("claims", "claim_id", lambda raw, refs: quality.claim_load(raw, refs["policies"])),
    "transaction_notes": ("suspicious_transactions", "suspicious_id",
                          lambda raw, refs: quality.suspicious_note_load(raw, refs["ledger_entries"])),
}


def load_keyed(name: str, tables: dict[str, DataFrame], target_path: str, quarantine_path: str,
               run_id: str) -> None:
    """Load one of the keyed tables of ``KEYED_LOADS`` under ``run_id``."""
    raw_name, key, split = KEYED_LOADS[name]
    schema = RAW_SCHEMAS[raw_name]
    load_run(tables[raw_name], lambda raw: split(raw, tables), key, RunTable(target_path, schema),
             RunTable(quarantine_path, _quarantine_schema(schema)), run_id)


OUTCOME_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("outcome", T.StringType()), ("claim_id", T.LongType()), ("customer_id", T.LongType()),
    ("policy_id", T.LongType()), ("claim_amount", T.DecimalType(10, 2)),
    ("insured_amount", T.DecimalType(10, 2)), ("policy_status", T.StringType()),
    ("policy_found", T.BooleanType()), ("claim_count", T.LongType()), ("fraud_flag", T.BooleanType()),
    ("status", T.StringType()), ("resolution_date", T.TimestampNTZType()),
    ("reason", T.StringType()), ("sqlstate", T.StringType()), ("message", T.StringType()),
    ("requests", T.LongType())]])


def _null(name: str) -> F.Column:
    return F.lit(None).cast(OUTCOME_SCHEMA[name].dataType).alias(name)


def run_claims(spark: SparkSession, requests: DataFrame, claims: DataFrame, policies: DataFrame,
               outcomes_path: str, run_id: str, run_ts: dt.datetime = claim_rules.RUN_TS) -> bool:
    """Adjudicate a request batch as run ``run_id``; returns False if the run had completed."""
    table = RunTable(outcomes_path, OUTCOME_SCHEMA)
    if table.has_run(spark, run_id):
        return False
    earlier = decisions_of(table.read(spark, exclude_run=run_id))
    decided = claim_rules.process_claims(requests, claims, policies, run_ts, decided=earlier)
    errors = claim_rules.claim_errors(requests, claims)
    decided_rows = decided.select(F.lit("decided").alias("outcome"), *claim_rules.DECISION_COLUMNS,
                                  _null("reason"), _null("sqlstate"), _null("message"), _null("requests"))
    error_rows = errors.select(F.lit("error").alias("outcome"), "claim_id",
                               *[_null(c) for c in claim_rules.DECISION_COLUMNS if c != "claim_id"],
                               "reason", "sqlstate", "message", "requests")
    return table.write(decided_rows.unionByName(error_rows), run_id)


def read_outcomes(spark: SparkSession, outcomes_path: str) -> DataFrame:
    return RunTable(outcomes_path, OUTCOME_SCHEMA).read(spark)


def decisions_of(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == "decided").select(*claim_rules.DECISION_COLUMNS)


def errors_of(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == "error").select(
        "claim_id", "reason", "sqlstate", "message", "requests")


def claim_tables(spark: SparkSession, claims: DataFrame, outcomes_path: str) -> dict[str, DataFrame]:
    """Claims, payments, fraud cases, errors and audit log of all completed runs."""
    decisions = decisions_of(read_outcomes(spark, outcomes_path))
    return {
        "decisions": decisions,
        "claims": claim_rules.resolved_claims(claims, decisions),
        "payments": claim_rules.claim_payments(decisions),
        "fraud_cases": claim_rules.claim_fraud_cases(decisions),
        "errors": errors_of(read_outcomes(spark, outcomes_path)),
        "audit_log": claim_rules.claim_audit_log(decisions),
    }


UNCHECKED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("request_id", T.LongType()), ("claim_id", T.LongType()), ("customer_id", T.LongType()),
    ("policy_id", T.LongType()), ("claim_amount", T.DecimalType(10, 2)), ("claim_count", T.LongType()),
    ("fraud_flag", T.BooleanType()), ("status", T.StringType()), ("resolution_date", T.TimestampNTZType()),
    ("insured_amount", T.DecimalType(10, 2)), ("policy_status", T.StringType())]])


def run_unchecked_claims(spark: SparkSession, requests: DataFrame, claims: DataFrame, policies: DataFrame,
                         outcomes_path: str, run_id: str, run_ts: dt.datetime = claim_rules.RUN_TS) -> bool:
    """Process a request batch by the naive procedure as run ``run_id``; returns False if the run had completed.

    The policy's terms are stored with each outcome and decide nothing.
    Requests that an earlier run processed are left out, so none is paid twice.
    """
    table = RunTable(outcomes_path, UNCHECKED_SCHEMA)
    if table.has_run(spark, run_id):
        return False
    earlier = table.read(spark, exclude_run=run_id).select("request_id")
    outcomes = claim_rules.process_claims_unchecked(requests.join(earlier, "request_id", "left_anti"), claims, run_ts)
    terms = policies.select("policy_id", "insured_amount", "policy_status")
    return table.write(outcomes.join(terms, "policy_id", "left"), run_id)


def unchecked_claim_tables(spark: SparkSession, claims: DataFrame, outcomes_path: str) -> dict[str, DataFrame]:
    """Claims, payments and fraud cases after all completed runs of the naive procedure."""
    outcomes = RunTable(outcomes_path, UNCHECKED_SCHEMA).read(spark)
    payments, cases = claim_rules.unchecked_outputs(outcomes)
    return {"claims": claim_rules.unchecked_claim_updates(claims, outcomes), "payments": payments, "fraud_cases": cases}


def write_snapshot(rows: DataFrame, path: str) -> str:
    """Replace the snapshot table at ``path`` with ``rows``."""
    return SnapshotTable(path).write(rows)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return SnapshotTable(path).read(spark)
