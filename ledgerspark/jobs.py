"""One function per named job: ``job(spark, data_root) -> DataFrame``.

``data_root`` is a folder with one Parquet table per raw table
(``bank_customers.parquet``, ``ledger_entries.parquet``, ...). Each function
reads the tables it needs under their declared schemas and returns the
job's result as a lazy DataFrame; ``ledgerspark.cli`` writes results as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plans import (approx, banking, claim_history, claims, closing, fraud, insights, outliers,
                               profile, quality, reconciliation, setup, snapshots, tracing, transfers)
from ledgerspark.plans.ledger import first_deliveries
from ledgerspark.session import scratch_path
from ledgerspark.sources.schemas import RAW_SCHEMAS
from ledgerspark.plans.ledger import clean_ledger
from ledgerspark.sources.tables import scan
from ledgerspark.streaming.jobs import (streaming_balances_job, streaming_claim_decisions_job,
                                        streaming_daily_cash_flow_job, streaming_duplicate_alerts_job,
                                        streaming_ledger_dedup_job, streaming_risk_monitor_job,
                                        streaming_suspicious_days_job)

# The streaming jobs live in ``ledgerspark.streaming.jobs`` and are listed here
# with the batch jobs so that every job is reachable from one module.
STREAMING_JOBS = (streaming_ledger_dedup_job, streaming_balances_job, streaming_daily_cash_flow_job,
                  streaming_suspicious_days_job, streaming_duplicate_alerts_job,
                  streaming_claim_decisions_job, streaming_risk_monitor_job)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return clean_ledger(scan(spark, root, "ledger_entries"))


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "bank_customers")


# Customer activity -----------------------------------------------------------

def activity_report_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer: 12-month deposits and withdrawals, net, lifetime balance, value
    tier, suspicious days; the bank's customer review."""
    return banking.activity_report(_customers(spark, root), _ledger(spark, root))


def activity_report_lifetime_job(spark: SparkSession, root: str) -> DataFrame:
    """The naive form of the same report: all-history totals (NULL, not 0, when absent) and
    transactions on suspicious days."""
    return banking.activity_report_lifetime(_customers(spark, root), _ledger(spark, root))


def cash_flow_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """12-month deposits, withdrawals, count and net per customer with activity."""
    return banking.cash_flow_totals(_ledger(spark, root))


def final_balance_job(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime balance per customer (every non-deposit debits)."""
    return banking.final_balance(_ledger(spark, root))


def suspicious_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer-days whose deposits and withdrawals both exceed 5000."""
    return banking.suspicious_days(_ledger(spark, root))


def running_balance_job(spark: SparkSession, root: str) -> DataFrame:
    """Balance after every ledger row, in time order."""
    return banking.running_balance(_ledger(spark, root))


def last_day_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """All rows on each customer's latest active day."""
    return banking.last_day_transactions(_ledger(spark, root))


def last_activity_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """First and latest active day and active-day count per customer."""
    return banking.last_activity_dates(_ledger(spark, root))


# Fraud -------------------------------------------------------------------------

def fraud_report_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer: 6-month mean and exact median amounts, closing balance, cross-
    country, duplicate and self-transfer counts, risk level; ordered by risk."""
    return fraud.fraud_report(_customers(spark, root), _ledger(spark, root))


def fraud_report_fan_out_job(spark: SparkSession, root: str) -> DataFrame:
    """The fraud report with one row per transaction on the customer's latest day, each with
    the running balance after it."""
    return fraud.fraud_report_fan_out(_customers(spark, root), _ledger(spark, root))


def fraud_report_lifetime_job(spark: SparkSession, root: str) -> DataFrame:
    """The naive fraud report: all-history statistics and a duplicates-only risk rule."""
    return fraud.fraud_report_lifetime(_customers(spark, root), _ledger(spark, root))


def transaction_fraud_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction, which fraud signals it raises, so analysts can see the rows behind a
    count."""
    return fraud.transaction_fraud_flags(_ledger(spark, root))


# Claims ------------------------------------------------------------------------

def _decisions(spark: SparkSession, root: str) -> DataFrame:
    return claims.process_claims(scan(spark, root, "claim_requests"), scan(spark, root, "claims"),
                                 scan(spark, root, "policies"))


def process_claims_job(spark: SparkSession, root: str) -> DataFrame:
    """Adjudication decisions for the requested claims: status, recent-claim count, fraud flag."""
    return _decisions(spark, root)


def resolved_claims_job(spark: SparkSession, root: str) -> DataFrame:
    """The claims table after a run, decided claims updated."""
    return claims.resolved_claims(scan(spark, root, "claims"), _decisions(spark, root))


def claim_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Payments made by the run."""
    return claims.claim_payments(_decisions(spark, root))


def claim_fraud_cases_job(spark: SparkSession, root: str) -> DataFrame:
    """Fraud cases recorded by the run."""
    return claims.claim_fraud_cases(_decisions(spark, root))


def claim_errors_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests that cannot be processed (unknown or ambiguous claim ids), with the procedure's
    error."""
    return claims.claim_errors(scan(spark, root, "claim_requests"), scan(spark, root, "claims"))


def claim_audit_log_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per action of a run: resolved, paid, flagged."""
    return claims.claim_audit_log(_decisions(spark, root))


def rejection_reason_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Run outcome by reason, with amounts and fraud flags."""
    return claims.rejection_reason_summary(_decisions(spark, root))


def process_claims_unchecked_job(spark: SparkSession, root: str) -> DataFrame:
    """The naive procedure: every request processed, paid and recorded as fraud."""
    return claims.process_claims_unchecked(scan(spark, root, "claim_requests"),
                                           scan(spark, root, "claims"))


def double_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Claims paid more than once in the payment history."""
    return claim_history.double_payments(scan(spark, root, "payments"))


def payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Payments for unknown, ambiguous or unapproved claims, repeated payments and amount
    mismatches."""
    return claim_history.payment_reconciliation(scan(spark, root, "payments"),
                                                scan(spark, root, "claims"))


def policy_claim_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per policy: claims, amount, pending and claims by someone other than the holder."""
    return claim_history.policy_claim_summary(scan(spark, root, "policies"),
                                              scan(spark, root, "claims"))


def policy_payout_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Per policy: paid total against the insured amount."""
    return claim_history.policy_payout_totals(scan(spark, root, "payments"),
                                              scan(spark, root, "policies"))


def monthly_claim_volume_job(spark: SparkSession, root: str) -> DataFrame:
    """Claims filed per month by stored status."""
    return claim_history.monthly_claim_volume(scan(spark, root, "claims"))


# Loads and validation ------------------------------------------------------------

def _all_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: scan(spark, root, t) for t in RAW_SCHEMAS}


def ledger_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows of the ledger load."""
    return quality.ledger_load(scan(spark, root, "ledger_entries"), _customers(spark, root))[0]


def customer_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows of the customer load."""
    return quality.customer_load(_customers(spark, root))[0]


def evaluation_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows of the evaluation load."""
    return quality.evaluation_load(scan(spark, root, "evaluates"), _customers(spark, root))[0]


def suspicious_note_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows of the transaction-note load."""
    return quality.suspicious_note_load(scan(spark, root, "suspicious_transactions"),
                                        scan(spark, root, "ledger_entries"))[0]


def claim_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows of the claims load."""
    return quality.claim_load(scan(spark, root, "claims"), scan(spark, root, "policies"))[0]


def primary_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """NULL and repeated primary keys."""
    return quality.primary_key_violations(_all_tables(spark, root))


def orphan_references_job(spark: SparkSession, root: str) -> DataFrame:
    """Dangling references."""
    return quality.orphan_references(_all_tables(spark, root))


def type_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Values beyond declared lengths and precision."""
    return quality.type_violations(_all_tables(spark, root))


def bank_setup_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each bank table that were accepted or rejected when all seven were loaded together."""
    feeds = {t.feed: scan(spark, root, t.feed) for t in setup.BANK_TABLES}
    return setup.set_up_bank(spark, feeds, scratch_path(spark, "bank"), "setup")


def balance_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored balances against the ledger's, with the transactions that explain the difference."""
    return reconciliation.balance_reconciliation(scan(spark, root, "account_balance"), scan(spark, root, "ledger_entries"))


def balance_break_periods_job(spark: SparkSession, root: str) -> DataFrame:
    """When stored daily balances were off, by how much, for how long and whether it healed."""
    entries = scan(spark, root, "ledger_entries").drop("location", "destination_customer")
    balances = scan(spark, root, "daily_balance")
    return reconciliation.balance_break_periods(balances, clean_ledger(entries), reconciliation.tasks_for(balances, entries))


def outstanding_claims_job(spark: SparkSession, root: str) -> DataFrame:
    """Claims that the desk still owes money on."""
    return claim_history.outstanding_claims(scan(spark, root, "claims"), scan(spark, root, "payments"))


def claim_reserves_job(spark: SparkSession, root: str) -> DataFrame:
    """What must still be set aside for the claims of each month."""
    return claim_history.claim_reserves(scan(spark, root, "claims"), scan(spark, root, "payments"))


def fraud_signal_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    """How well each fraud signal agrees with the analysts' notes."""
    return fraud.signal_accuracy(_ledger(spark, root), scan(spark, root, "suspicious_transactions"))


def ledger_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Transactions delivered in several versions."""
    return quality.ledger_conflicts(scan(spark, root, "ledger_entries"))


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    """Transactions recorded more than a day late."""
    return quality.late_arrivals(first_deliveries(scan(spark, root, "ledger_entries")))


# Insights ------------------------------------------------------------------------

def activity_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most active customers."""
    return insights.activity_ranking(_ledger(spark, root))


def top_depositors_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest depositors of the trailing year."""
    return insights.top_depositors(_ledger(spark, root))


def top_withdrawers_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest withdrawers of the trailing year."""
    return insights.top_withdrawers(_ledger(spark, root))


def balance_swings_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily balance changes per customer."""
    return insights.balance_swings(_ledger(spark, root))


def vip_high_value_job(spark: SparkSession, root: str) -> DataFrame:
    """Large transactions by VIP flag."""
    return insights.vip_high_value(_customers(spark, root), _ledger(spark, root))


def anomalous_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Amounts far above the customer's median."""
    return insights.anomalous_amounts(_ledger(spark, root))


def monthly_cash_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """Bank-wide monthly cash flow."""
    return insights.monthly_cash_flow(_ledger(spark, root))


def monthly_statements_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statements per customer."""
    return insights.monthly_statements(_ledger(spark, root))


def bank_daily_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Bank-wide daily totals."""
    return insights.bank_daily_totals(_ledger(spark, root))


def country_cash_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """Cash flow by transaction location."""
    return insights.country_cash_flow(_ledger(spark, root), _customers(spark, root))


def latest_customer_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Scorings on each customer's latest evaluation date."""
    return insights.latest_customer_scores(scan(spark, root, "evaluates"))


def flagged_transaction_details_job(spark: SparkSession, root: str) -> DataFrame:
    """Analyst notes with their transaction and customer; only noted transactions are cleaned."""
    notes = scan(spark, root, "suspicious_transactions")
    noted = scan(spark, root, "ledger_entries").join(notes, "transaction_id", "left_semi")
    return insights.flagged_transaction_details(notes, clean_ledger(noted), _customers(spark, root))


def incoming_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Transfers received per bank customer."""
    return insights.incoming_transfers(_ledger(spark, root), _customers(spark, root))


def transfer_counterparties_job(spark: SparkSession, root: str) -> DataFrame:
    """Transfer volume per sender and destination."""
    return insights.transfer_counterparties(_ledger(spark, root))


def dormant_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers inactive over the trailing year."""
    return insights.dormant_customers(_customers(spark, root), _ledger(spark, root))


def suspicious_report_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Analyst reports per customer."""
    return insights.suspicious_report_counts(scan(spark, root, "suspicious_activity"),
                                             _customers(spark, root))


def customer_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Activity, risk and claims per customer."""
    return profile.customer_profile(_customers(spark, root), _ledger(spark, root),
                                    scan(spark, root, "claims"))


def account_balance_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Derived current-balance table."""
    return snapshots.account_balance_snapshot(_ledger(spark, root), _customers(spark, root))


def daily_balance_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Derived dated-balance table."""
    return snapshots.daily_balance_snapshot(_ledger(spark, root), _customers(spark, root))


def transaction_stats_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Derived transaction statistics table."""
    return snapshots.transaction_stats_snapshot(_ledger(spark, root), _customers(spark, root))


def transaction_summary_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Derived deposit and withdrawal summary table."""
    return snapshots.transaction_summary_snapshot(_ledger(spark, root), _customers(spark, root))


# Approximate statistics -------------------------------------------------------

def approx_median_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketched six-month medians per customer."""
    return approx.approx_median_amounts(_ledger(spark, root))


def approx_daily_active_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct active customers per day and month."""
    return approx.approx_daily_active_customers(_ledger(spark, root))


def approx_amount_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketched amount quantiles per type."""
    return approx.approx_amount_quantiles(_ledger(spark, root))


def approx_heavy_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers holding at least 1% of the ledger."""
    return approx.approx_heavy_customers(_ledger(spark, root))


def transaction_outlier_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Robust z-scores of each transaction against the customer's past amounts."""
    return outliers.transaction_outlier_scores(_ledger(spark, root))


def transfer_rings_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of customers linked by transfers."""
    return transfers.transfer_rings(_ledger(spark, root), _customers(spark, root))


def ledger_feed_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """What the ledger feed delivered per arrival day."""
    return quality.ledger_feed_quality(scan(spark, root, "ledger_entries"), _customers(spark, root))


def customer_risk_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """The fraud signals and risk rule per customer and month, to see when risk appeared."""
    return fraud.customer_risk_trend(_ledger(spark, root))


def transfer_reach_estimate_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketched number of customers reached through chains of transfers."""
    return transfers.transfer_reach_estimate(_ledger(spark, root), _customers(spark, root))


def claim_payment_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """Days from claim to first payment, to watch the desk's turnaround."""
    return claim_history.claim_payment_lag(scan(spark, root, "payments"), scan(spark, root, "claims"))


def claim_decision_review_job(spark: SparkSession, root: str) -> DataFrame:
    """Each decision of the claims desk against the rules as of that day, to find money wrongly paid or withheld."""
    return claim_history.claim_decision_review(scan(spark, root, "claims"), scan(spark, root, "policies"),
                                               scan(spark, root, "payments"))


def deposit_tracing_job(spark: SparkSession, root: str) -> DataFrame:
    """Which deposit paid for which withdrawal, to find accounts that only pass money through."""
    return tracing.deposit_tracing(_ledger(spark, root))


def nightly_close_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose value tier or suspicious days changed, per nightly close of the books."""
    books = closing.close_books(spark, scan(spark, root, "ledger_entries"), _customers(spark, root), scratch_path(spark, "books"))
    return books.read(books.changes)
