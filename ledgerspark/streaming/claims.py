"""Deciding claims as requests arrive.

Requests are a stream; claims and policies are fixed tables joined to it.
Each claim id is decided once, at its first request, with the batch
adjudication rules and the request time as resolution time. The claim ids
already handled are the state; a micro-batch looks up those it asks for. Decisions and quarantined requests of a micro-batch
are written as one folder, and payments and fraud cases are read from the
decisions, so a batch's outputs appear together or not at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.rules import years_before
from ledgerspark.operators.dedup import first_per_key
from ledgerspark.plans import claims as rules
from ledgerspark.sources.schemas import RAW_SCHEMAS
from ledgerspark.streaming.ledger import ID_PARTS, read_stream
from ledgerspark.streaming.sinks import BatchLog, run_to_completion
from ledgerspark.streaming.state import KeyedState

L, D, S = T.LongType(), T.DecimalType(10, 2), T.StringType()
OUTCOME_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("request_id", L), ("outcome", S), ("claim_id", L), ("customer_id", L), ("policy_id", L),
    ("claim_amount", D), ("insured_amount", D), ("policy_status", S), ("policy_found", T.BooleanType()),
    ("claim_count", L), ("fraud_flag", T.BooleanType()), ("status", S),
    ("resolution_date", T.TimestampNTZType())]])

def claim_context_table(claims: DataFrame, policies: DataFrame, as_of: dt.date) -> DataFrame:
    """Per claim id: its match count and, for single matches, the decision inputs."""
    per_id = claims.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("matches"), F.first("customer_id").alias("customer_id"),
        F.first("policy_id").alias("policy_id"), F.first("claim_amount").alias("claim_amount"))
    since = years_before(as_of, 1)
    return rules.claim_context(per_id, policies, claims, since)


def decide_batch(firsts: DataFrame, context: DataFrame) -> DataFrame:
    """First requests joined to the fixed claim context, decided or quarantined."""
    outcome = (F.when(F.col("matches").isNull(), F.lit(rules.UNKNOWN_CLAIM))
               .when(F.col("matches") > 1, F.lit(rules.SEVERAL_ROWS))
               .otherwise(F.lit("decided")))
    joined = firsts.join(context, "claim_id", "left").withColumn("outcome", outcome)
    return rules.decide(joined, F.col("requested_at"), keep=("request_id", "outcome"))


def decide_claims(spark: SparkSession, requests_source: str, claims: DataFrame, policies: DataFrame,
                  out_path: str, checkpoint: str, as_of: dt.date = rules.RUN_TS.date()) -> None:
    """Run the request stream to the end of its input.

    Each micro-batch keeps the earliest request per claim id, drops ids handled
    by earlier batches, and writes decisions and quarantined requests as one
    folder, replaced rather than duplicated if the batch is replayed.
    """
    context = claim_context_table(claims, policies, as_of)
    log = BatchLog(out_path, OUTCOME_SCHEMA)
    # A request without a claim id is handled once as well.
    handled = KeyedState(f"{checkpoint}-claims", T.StructType([T.StructField("claim_id", L)]), [],
                         F.coalesce(F.pmod(F.xxhash64("claim_id"), F.lit(ID_PARTS)), F.lit(0)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        firsts = first_per_key(batch, ["claim_id"], ["requested_at", "request_id"])
        done = handled.find(batch, batch_id).select(F.col("claim_id").alias("_done"))
        fresh = firsts.join(done, firsts["claim_id"].eqNullSafe(done["_done"]), "left_anti").persist()
        log.write(decide_batch(fresh, context), batch_id)
        handled.write(fresh, batch_id)
        fresh.unpersist()

    requests = read_stream(spark, requests_source, RAW_SCHEMAS["claim_requests"])
    query = (requests.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_completion(query)


def read_outcomes(spark: SparkSession, out_path: str) -> DataFrame:
    """Outcomes of every published micro-batch."""
    return BatchLog(out_path, OUTCOME_SCHEMA).all(spark)


def decisions(outcomes: DataFrame) -> DataFrame:
    """Decided claims, in the columns of the batch decisions."""
    return outcomes.where(F.col("outcome") == "decided").select(*rules.DECISION_COLUMNS)


def quarantine(outcomes: DataFrame) -> DataFrame:
    """First requests of unknown or ambiguous claim ids, with the procedure's error."""
    return outcomes.where(F.col("outcome") != "decided").select(
        "claim_id", "request_id", F.col("outcome").alias("reason"),
        F.lit(rules.ERROR_SQLSTATE).alias("sqlstate"), F.lit(rules.ERROR_MESSAGE).alias("message"))


def payments(outcomes: DataFrame) -> DataFrame:
    """Payments of the streamed decisions."""
    return rules.claim_payments(decisions(outcomes))


def fraud_cases(outcomes: DataFrame) -> DataFrame:
    """Fraud cases of the streamed decisions."""
    return rules.claim_fraud_cases(decisions(outcomes))
