"""Streaming jobs run over a data root until its input is exhausted.

Each function reads the raw table as a stream, keeps its checkpoints and
outputs in a fresh folder under ``spark.checkpoint.dir``, runs with an
``availableNow`` trigger and returns the final result table. In production
the same stream functions run continuously against the landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.session import scratch_path
from ledgerspark.sources.tables import scan, table_path
from ledgerspark.streaming import claims as claim_streams
from ledgerspark.streaming import ledger as ledger_streams
from ledgerspark.streaming import risk as risk_streams


def _clean(spark: SparkSession, root: str, base: str) -> str:
    clean = f"{base}/clean_ledger"
    ledger_streams.dedup_ledger(spark, table_path(root, "ledger_entries"), clean, f"{base}/ckpt/dedup")
    return clean


def streaming_ledger_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """The clean ledger: each transaction once, first delivery winning."""
    base = scratch_path(spark, "streaming_ledger_dedup")
    return ledger_streams.read_clean(spark, _clean(spark, root, base))


def streaming_balances_job(spark: SparkSession, root: str) -> DataFrame:
    """Current balance per customer from the streamed ledger."""
    base = scratch_path(spark, "streaming_balances")
    out = f"{base}/balances"
    ledger_streams.balances(spark, _clean(spark, root, base), out, f"{base}/ckpt/balances")
    return ledger_streams.read_balances(spark, out)


def streaming_daily_cash_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer daily totals maintained from the streamed ledger."""
    base = scratch_path(spark, "streaming_daily_cash_flow")
    out = f"{base}/daily"
    ledger_streams.daily_cash_flow(spark, _clean(spark, root, base), out, f"{base}/ckpt/daily")
    return ledger_streams.read_daily_cash_flow(spark, out)


def streaming_suspicious_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious customer-day alerts raised from the streamed ledger."""
    base = scratch_path(spark, "streaming_suspicious_days")
    out = f"{base}/alerts"
    ledger_streams.suspicious_day_alerts(spark, _clean(spark, root, base), out, f"{base}/ckpt/alerts")
    return ledger_streams.read_suspicious_day_alerts(spark, out)


def streaming_duplicate_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated-charge alerts raised from the streamed ledger."""
    base = scratch_path(spark, "streaming_duplicate_alerts")
    out = f"{base}/alerts"
    ledger_streams.duplicate_alerts(spark, _clean(spark, root, base), out, f"{base}/ckpt/alerts")
    return ledger_streams.read_duplicate_alerts(spark, out)


def streaming_risk_monitor_job(spark: SparkSession, root: str) -> DataFrame:
    """High-risk customers found as the ledger streams in, and since when they are."""
    base = scratch_path(spark, "streaming_risk_monitor")
    risk_streams.run_monitor(spark, table_path(root, "ledger_entries"), base)
    return risk_streams.read_high_risk(spark, base)


def streaming_claim_decisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Claim decisions made as requests stream in."""
    base = scratch_path(spark, "streaming_claim_decisions")
    out = f"{base}/outcomes"
    claim_streams.decide_claims(spark, table_path(root, "claim_requests"), scan(spark, root, "claims"),
                                scan(spark, root, "policies"), out, f"{base}/ckpt/claims")
    return claim_streams.decisions(claim_streams.read_outcomes(spark, out))
