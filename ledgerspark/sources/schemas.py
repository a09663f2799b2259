"""Declared schemas of the raw tables and of the load targets.

Raw schemas describe the tables exactly as the feeds deliver them, so a scan
never infers anything. Declared limits (lengths, precision, digit counts) are
the constraints the bank's table definitions state; the load and validation
jobs enforce them.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "bank_customers": _struct(
        ("customer_id", L), ("full_name", S), ("account_type", S),
        ("country", S), ("is_vip", B)),
    "ledger_entries": _struct(
        ("transaction_id", L), ("customer_id", L), ("transaction_type", S),
        ("amount", T.DecimalType(18, 2)), ("transaction_date", TS),
        ("location", S), ("destination_customer", L), ("recorded_at", TS)),
    "policies": _struct(
        ("policy_id", L), ("customer_id", L),
        ("insured_amount", T.DecimalType(10, 2)), ("policy_status", S)),
    "claims": _struct(
        ("claim_id", L), ("customer_id", L), ("policy_id", L),
        ("claim_amount", T.DecimalType(10, 2)), ("claim_date", D),
        ("status", S), ("resolution_date", TS)),
    "claim_requests": _struct(
        ("request_id", L), ("claim_id", L), ("requested_at", TS)),
    "payments": _struct(
        ("claim_id", L), ("customer_id", L), ("policy_id", L),
        ("payment_date", TS), ("amount_payment", T.DecimalType(10, 2))),
    "evaluates": _struct(
        ("evaluator_id", L), ("customer_id", L), ("score", T.ShortType()),
        ("evaluation_date", D)),
    "suspicious_activity": _struct(
        ("activity_id", L), ("customer_id", L), ("description", S),
        ("report_date", D)),
    "suspicious_transactions": _struct(
        ("suspicious_id", L), ("transaction_id", L), ("reason", S),
        ("flagged_on", D)),
    # Balances as the core system stores them; ``SUMMARY_SCHEMAS`` has those derived from the ledger.
    "account_balance": _struct(
        ("customer_id", L), ("balance", T.DecimalType(18, 2)), ("last_update", D)),
    "daily_balance": _struct(
        ("record_id", L), ("customer_id", L), ("balance", T.DecimalType(18, 2)), ("balance_date", D)),
}

# Primary key of each keyed table: its first column.
PRIMARY_KEYS: dict[str, str] = {
    "bank_customers": "customer_id",
    "ledger_entries": "transaction_id",
    "policies": "policy_id",
    "claims": "claim_id",
    "claim_requests": "request_id",
    "evaluates": "evaluator_id",
    "suspicious_activity": "activity_id",
    "suspicious_transactions": "suspicious_id",
}

# References between tables: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("ledger_entries", "customer_id", "bank_customers", "customer_id"),
    ("policies", "customer_id", "bank_customers", "customer_id"),
    ("claims", "customer_id", "bank_customers", "customer_id"),
    ("evaluates", "customer_id", "bank_customers", "customer_id"),
    ("suspicious_activity", "customer_id", "bank_customers", "customer_id"),
    ("claims", "policy_id", "policies", "policy_id"),
    ("claim_requests", "claim_id", "claims", "claim_id"),
    ("payments", "claim_id", "claims", "claim_id"),
    ("suspicious_transactions", "transaction_id", "ledger_entries", "transaction_id"),
]

# Declared text lengths, in characters (Unicode code points as stored).
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "bank_customers": {"full_name": 100, "account_type": 20},
    "ledger_entries": {"transaction_type": 20},
    "policies": {"policy_status": 50},
    "claims": {"status": 20},
    "suspicious_activity": {"description": 255},
    "suspicious_transactions": {"reason": 255},
}

# Largest magnitude a declared NUMBER(12,2) holds.
MAX_LEDGER_AMOUNT = "9999999999.99"
# A declared NUMBER(3) score holds -999..999.
SCORE_RANGE = (-999, 999)

# Target table of the ledger load: the declared transactions table.
TRANSACTIONS_SCHEMA = _struct(
    ("transaction_id", L), ("customer_id", L), ("transaction_type", S),
    ("amount", T.DecimalType(12, 2)), ("transaction_date", D),
    ("location", S), ("destination_customer", L))

MONEY = T.DecimalType(38, 2)

# Summary tables derived from the ledger; daily_balance has a row per customer and day, the others one per customer.
SUMMARY_SCHEMAS: dict[str, T.StructType] = {
    "account_balance": _struct(("customer_id", L), ("balance", MONEY), ("last_update", D)),
    "daily_balance": _struct(("customer_id", L), ("balance_date", D), ("balance", MONEY)),
    "transaction_stats": _struct(
        ("customer_id", L), ("total_transactions", L), ("total_amount", MONEY), ("last_updated", D)),
    "transaction_summary": _struct(
        ("customer_id", L), ("total_deposits", MONEY), ("total_withdrawals", MONEY), ("summary_date", D)),
}
