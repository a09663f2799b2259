"""Claim adjudication in bulk: decisions, claim updates, payments and fraud cases.

A batch is the set of distinct requested claim ids that match exactly one
claims row. Each batch claim is approved unless its policy is known to be
inactive or the amount exceeds the insured amount (unknowns never reject),
and is flagged as possible fraud when its customer filed more than three
claims in the year before the run or the amount exceeds 80% of the insured
amount. All outputs are projections of one ``decisions`` DataFrame, so they
cannot disagree with each other.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.rules import years_before
from ledgerspark.operators.dedup import with_key_count

APPROVED = "Approved"
REJECTED = "Rejected"
PROCESSED = "Processed"
ACTIVE = "active"
POSSIBLE_FRAUD = "Possible Fraud"
# Error raised by the claim procedure for a request it cannot process.
ERROR_SQLSTATE = "45000"
ERROR_MESSAGE = "Error processing claim"
UNKNOWN_CLAIM = "unknown claim"
SEVERAL_ROWS = "several matching rows"

FRAUD_SHARE = Decimal("0.8")
FREQUENT_CLAIMS = 3
RUN_TS = dt.datetime(2024, 6, 30, 12, 0, 0)

DECISION_COLUMNS = ["claim_id", "customer_id", "policy_id", "claim_amount", "insured_amount",
                    "policy_status", "policy_found", "claim_count", "fraud_flag", "status",
                    "resolution_date"]


def _ts(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal; parsed from text so no time zone can shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def with_match_count(claims: DataFrame) -> DataFrame:
    """Claims rows with ``matches``: how many rows share their claim id."""
    return with_key_count(claims, "claim_id", "matches")


def single_claims(claims: DataFrame) -> DataFrame:
    """Claims rows whose claim id occurs exactly once."""
    return with_match_count(claims).where(F.col("matches") == 1).drop("matches")


def recent_claim_counts(claims: DataFrame, since: dt.date | None) -> DataFrame:
    """Claims rows per customer filed on or after ``since`` (all history when None)."""
    rows = claims.where(F.col("customer_id").isNotNull())
    if since is not None:
        rows = rows.where(F.col("claim_date") >= F.lit(since))
    return rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("claim_count"))


def rejected_for_policy() -> Column:
    """The policy is known and, ignoring case only, not active."""
    return F.coalesce(F.col("policy_status").isNotNull()
                      & (F.lower(F.col("policy_status")) != F.lit(ACTIVE)), F.lit(False))


def rejected_for_amount() -> Column:
    """The claimed amount exceeds the insured amount (unknown amounts never reject)."""
    return F.coalesce(F.col("claim_amount") > F.col("insured_amount"), F.lit(False))


def claim_context(batch: DataFrame, policies: DataFrame, claims: DataFrame,
                  since: dt.date | None) -> DataFrame:
    """Batch claims joined to their policy and their customer's recent claim count."""
    policy = policies.select("policy_id", "insured_amount", "policy_status",
                             F.lit(True).alias("policy_found"))
    return (batch.join(policy, "policy_id", "left")
            .join(recent_claim_counts(claims, since), "customer_id", "left")
            .withColumn("policy_found", F.coalesce(F.col("policy_found"), F.lit(False)))
            .withColumn("claim_count", F.coalesce(F.col("claim_count"), F.lit(0)).cast("bigint")))


def decide(context: DataFrame, resolution: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Status, fraud flag and resolution time for each claim in context.

    ``keep`` names extra context columns to carry in front of the decision columns.
    """
    rejected = rejected_for_policy() | rejected_for_amount()
    fraud = F.coalesce((F.col("claim_count") > FREQUENT_CLAIMS)
                       | (F.col("claim_amount") > F.col("insured_amount") * F.lit(FRAUD_SHARE)),
                       F.lit(False))
    return (context
            .withColumn("status", F.when(rejected, F.lit(REJECTED)).otherwise(F.lit(APPROVED)))
            .withColumn("fraud_flag", fraud)
            .withColumn("resolution_date", resolution)
            .select(*keep, *DECISION_COLUMNS))


def batch_claims(requests: DataFrame, claims: DataFrame,
                 decided: DataFrame | None = None) -> DataFrame:
    """Claims rows for the distinct requested ids that match exactly one row,
    less ids already decided in earlier completed runs."""
    requested = requests.where(F.col("claim_id").isNotNull()).select("claim_id")
    if decided is not None:
        requested = requested.join(decided.select("claim_id"), "claim_id", "left_anti")
    return single_claims(claims).join(requested, "claim_id", "left_semi").select(
        "claim_id", "customer_id", "policy_id", "claim_amount")


def process_claims(requests: DataFrame, claims: DataFrame, policies: DataFrame,
                   run_ts: dt.datetime = RUN_TS, decided: DataFrame | None = None) -> DataFrame:
    """Decisions for a batch of claim requests, one row per batch claim.

    Recent claims are counted from one year before the run date, with no upper
    bound, over every stored row and status. ``decided`` holds decisions of
    completed earlier runs; their claim ids are not decided again.
    """
    since = years_before(run_ts.date(), 1)
    context = claim_context(batch_claims(requests, claims, decided), policies, claims, since)
    return decide(context, _ts(run_ts))


def resolved_claims(claims: DataFrame, decisions: DataFrame) -> DataFrame:
    """Every claims row; decided claims carry the decision's status and time."""
    new = decisions.select("claim_id", F.col("status").alias("_status"),
                           F.col("resolution_date").alias("_resolved"), F.lit(True).alias("_hit"))
    joined = claims.join(new, "claim_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "claim_id", "customer_id", "policy_id", "claim_amount", "claim_date",
        F.when(hit, F.col("_status")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_resolved")).otherwise(F.col("resolution_date")).alias("resolution_date"))


def claim_payments(decisions: DataFrame) -> DataFrame:
    """One payment of the full claimed amount per approved claim, flagged or not."""
    return decisions.where(F.col("status") == APPROVED).select(
        "claim_id", "customer_id", "policy_id",
        F.col("resolution_date").alias("payment_date"),
        F.col("claim_amount").alias("amount_payment"))


def claim_fraud_cases(decisions: DataFrame) -> DataFrame:
    """One 'Possible Fraud' record per flagged claim, approved or rejected."""
    return decisions.where(F.col("fraud_flag")).select(
        "customer_id", "claim_id", F.lit(POSSIBLE_FRAUD).alias("fraud_type"),
        F.col("resolution_date").alias("detection_date"))


def claim_errors(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Requested claim ids (NULL as one value) that do not match exactly one claims row."""
    asked = requests.groupBy("claim_id").agg(F.count(F.lit(1)).alias("requests"))
    matches = claims.groupBy("claim_id").agg(F.count(F.lit(1)).alias("matches"))
    joined = asked.join(matches, "claim_id", "left")
    return (joined.where(F.col("matches").isNull() | (F.col("matches") != 1))
            .select("claim_id",
                    F.when(F.col("matches").isNull(), F.lit(UNKNOWN_CLAIM))
                     .otherwise(F.lit(SEVERAL_ROWS)).alias("reason"),
                    F.lit(ERROR_SQLSTATE).alias("sqlstate"),
                    F.lit(ERROR_MESSAGE).alias("message"),
                    F.col("requests").cast("bigint").alias("requests")))


def claim_audit_log(decisions: DataFrame) -> DataFrame:
    """One row per action of a run: every claim resolved, approved ones paid, flagged ones flagged."""
    null_amount = F.lit(None).cast("decimal(10,2)")
    resolved = decisions.select("claim_id", F.lit("resolved").alias("action"), "status",
                                null_amount.alias("amount"),
                                F.col("resolution_date").alias("action_ts"))
    paid = decisions.where(F.col("status") == APPROVED).select(
        "claim_id", F.lit("paid").alias("action"), "status",
        F.col("claim_amount").alias("amount"), F.col("resolution_date").alias("action_ts"))
    flagged = decisions.where(F.col("fraud_flag")).select(
        "claim_id", F.lit("flagged").alias("action"), "status",
        null_amount.alias("amount"), F.col("resolution_date").alias("action_ts"))
    return resolved.unionByName(paid).unionByName(flagged)


def rejection_reason_summary(decisions: DataFrame) -> DataFrame:
    """Batch outcome by reason: the policy rule wins over the amount rule."""
    reason = (F.when(rejected_for_policy(), F.lit("inactive policy"))
              .when(rejected_for_amount(), F.lit("over insured amount"))
              .otherwise(F.lit("approved")))
    return decisions.withColumn("reason", reason).groupBy("reason").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claim_amount").cast("decimal(38,2)").alias("claimed_total"),
        F.count_if(F.col("fraud_flag")).alias("flagged"),
        F.count_if(~F.col("policy_found")).alias("without_policy"))


def process_claims_unchecked(requests: DataFrame, claims: DataFrame,
                             run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The naive procedure: every request with a claim id is marked Processed.

    Repeated requests each give a row; ids matching several claims rows fail
    and give none; unknown ids give NULL claim values. The frequency flag
    counts the customer's claims over all history and changes nothing.
    """
    counted = with_match_count(claims)
    several = counted.where(F.col("matches") > 1).select("claim_id").distinct()
    single = counted.where(F.col("matches") == 1).select(
        "claim_id", "customer_id", "policy_id", "claim_amount")
    rows = (requests.where(F.col("claim_id").isNotNull())
            .join(several, "claim_id", "left_anti")
            .join(single, "claim_id", "left")
            .join(recent_claim_counts(claims, None), "customer_id", "left"))
    count = F.coalesce(F.col("claim_count"), F.lit(0)).cast("bigint")
    return rows.select(
        "request_id", "claim_id", "customer_id", "policy_id", "claim_amount",
        count.alias("claim_count"), (count > FREQUENT_CLAIMS).alias("fraud_flag"),
        F.lit(PROCESSED).alias("status"), _ts(run_ts).alias("resolution_date"))


def unchecked_claim_updates(claims: DataFrame, unchecked: DataFrame) -> DataFrame:
    """The claims table after the naive procedure: every requested claim is Processed.

    A claim requested several times is updated once; ids matching no claims
    row change nothing.
    """
    decided = unchecked.select("claim_id", "status", "resolution_date").dropDuplicates(["claim_id"])
    return resolved_claims(claims, decided)


def unchecked_outputs(unchecked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payments and fraud cases of the naive procedure: one of each per output row."""
    payments = unchecked.select("claim_id", "customer_id", "policy_id",
                                F.col("resolution_date").alias("payment_date"),
                                F.col("claim_amount").alias("amount_payment"))
    cases = unchecked.select("customer_id", "claim_id", F.lit(POSSIBLE_FRAUD).alias("fraud_type"),
                             F.col("resolution_date").alias("detection_date"))
    return payments, cases
