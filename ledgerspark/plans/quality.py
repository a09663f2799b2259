"""Loading raw feeds into declared tables, and reporting what breaks the declarations.

The bank's table definitions declare keys, references, text lengths and
numeric precision; the raw feeds do not respect them. The load jobs split a
feed into accepted rows (values as stored) and a quarantine with the first
failing rule per row. The report jobs list every violation without loading.
Text length is counted in Unicode code points as stored: no trimming and no
normalisation.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.skew import attach_by_key
from ledgerspark.operators.dedup import with_key_count
from ledgerspark.sources.schemas import (FOREIGN_KEYS, MAX_LEDGER_AMOUNT, PRIMARY_KEYS,
                                         SCORE_RANGE, TEXT_LIMITS)

DUPLICATE_KEY = "duplicate key"


def first_reason(*rules: tuple[Column, str]) -> Column:
    """The label of the first rule that holds, else NULL (the row is accepted)."""
    expr = None
    for cond, label in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _too_long(col: str, limit: int) -> Column:
    return F.char_length(F.col(col)) > limit


def _known(df: DataFrame, col: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    """Add ``flag``: the non-NULL value of ``col`` names a row of ``parent`` (NULL stays unknown=False)."""
    ids = parent.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias(col)).distinct() \
        .withColumn(flag, F.lit(True))
    others = [c for c in df.columns if c != col]
    return attach_by_key(df, ids, [col], others).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def split_rejects(df: DataFrame, reason: Column, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with ``columns``, rejected rows with ``columns`` and ``reject_reason``)."""
    tagged = df.withColumn("reject_reason", reason)
    accepted = tagged.where(F.col("reject_reason").isNull()).select(*columns)
    rejected = tagged.where(F.col("reject_reason").isNotNull()).select(*columns, "reject_reason")
    return accepted, rejected


def _repeated() -> Column:
    """The row's key is held by another row too (``_key_rows`` from ``with_key_count``)."""
    return F.col("_key_rows") > 1


def ledger_load(ledger_entries: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accept the first valid delivery of each transaction id, in ``recorded_at`` order.

    A delivery is valid when its customer is known (or NULL), its type fits 20
    characters and its amount fits NUMBER(12,2). Deliveries after the accepted
    one, and further copies of it, are duplicates; earlier invalid ones keep
    their own reason, so a later corrected delivery of a rejected id can
    still be accepted.

    Exact copies are first collapsed into distinct versions with a
    ``deliveries`` count (combined map-side), so the per-id ordering sees a
    handful of versions however many copies the feed repeated. The quarantine
    holds one row per rejected version and reason, with its ``deliveries``.
    """
    versions = ledger_entries.groupBy(*ledger_entries.columns).agg(F.count(F.lit(1)).alias("deliveries"))
    rows = _known(versions, "customer_id", customers, "customer_id", "_known")
    invalid = first_reason(
        (F.col("customer_id").isNotNull() & ~F.col("_known"), "unknown customer"),
        (_too_long("transaction_type", TEXT_LIMITS["ledger_entries"]["transaction_type"]),
         "type too long"),
        (F.abs(F.col("amount")) > F.lit(Decimal(MAX_LEDGER_AMOUNT)), "amount out of range"))
    rows = rows.withColumn("_invalid", invalid)
    first_valid = F.min(F.when(F.col("_invalid").isNull(), F.col("recorded_at"))).over(
        Window.partitionBy("transaction_id"))
    rows = rows.withColumn("_first_valid", first_valid)
    accepted_version = F.col("_invalid").isNull() & (F.col("recorded_at") == F.col("_first_valid"))
    later = F.coalesce(F.col("recorded_at") > F.col("_first_valid"), F.lit(False))
    rows = rows.withColumn("_accepted", F.coalesce(accepted_version, F.lit(False)))
    accepted = rows.where(F.col("_accepted")).select(
        "transaction_id", "customer_id", "transaction_type",
        F.col("amount").cast("decimal(12,2)").alias("amount"),
        F.to_date("transaction_date").alias("transaction_date"),
        "location", "destination_customer")
    raw_cols = ledger_entries.columns
    copies = rows.where(F.col("_accepted") & (F.col("deliveries") > 1)).select(
        *raw_cols, F.lit(DUPLICATE_KEY).alias("reject_reason"),
        (F.col("deliveries") - 1).alias("deliveries"))
    others = rows.where(~F.col("_accepted")).select(
        *raw_cols, F.when(later, F.lit(DUPLICATE_KEY)).otherwise(F.col("_invalid")).alias("reject_reason"),
        "deliveries")
    return accepted, others.unionByName(copies)


def customer_load(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reject every row of a repeated customer id, then over-long names and account types."""
    limits = TEXT_LIMITS["bank_customers"]
    customers = with_key_count(customers, "customer_id", "_key_rows")
    reason = first_reason(
        (_repeated(), DUPLICATE_KEY),
        (_too_long("full_name", limits["full_name"]), "name too long"),
        (_too_long("account_type", limits["account_type"]), "account type too long"))
    return split_rejects(customers, reason, [c for c in customers.columns if c != "_key_rows"])


def evaluation_load(evaluates: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reject repeated evaluator ids, unknown customers and scores beyond three digits."""
    rows = with_key_count(_known(evaluates, "customer_id", customers, "customer_id", "_known"),
                          "evaluator_id", "_key_rows")
    lo, hi = SCORE_RANGE
    reason = first_reason(
        (_repeated(), DUPLICATE_KEY),
        (F.col("customer_id").isNotNull() & ~F.col("_known"), "unknown customer"),
        ((F.col("score") < lo) | (F.col("score") > hi), "score out of range"))
    return split_rejects(rows, reason, evaluates.columns)


def suspicious_note_load(notes: DataFrame, ledger_entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reject repeated note ids, notes on unknown transactions and over-long reasons."""
    rows = with_key_count(_known(notes, "transaction_id", ledger_entries, "transaction_id", "_known"),
                          "suspicious_id", "_key_rows")
    reason = first_reason(
        (_repeated(), DUPLICATE_KEY),
        (F.col("transaction_id").isNotNull() & ~F.col("_known"), "unknown transaction"),
        (_too_long("reason", TEXT_LIMITS["suspicious_transactions"]["reason"]), "reason too long"))
    return split_rejects(rows, reason, notes.columns)


def claim_load(claims: DataFrame, policies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reject every row of a repeated claim id, unknown policies and over-long statuses."""
    rows = with_key_count(_known(claims, "policy_id", policies, "policy_id", "_known"),
                          "claim_id", "_key_rows")
    reason = first_reason(
        (_repeated(), DUPLICATE_KEY),
        (F.col("policy_id").isNotNull() & ~F.col("_known"), "unknown policy"),
        (_too_long("status", TEXT_LIMITS["claims"]["status"]), "status too long"))
    return split_rejects(rows, reason, claims.columns)


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated and NULL first-column keys of every keyed table."""
    parts = []
    for name, key in PRIMARY_KEYS.items():
        if name not in tables:
            continue
        counted = tables[name].groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
            F.lit(name).alias("table_name"), "key_value",
            F.when(F.col("key_value").isNull(), F.lit("null")).otherwise(F.lit("repeated")).alias("reason"),
            "row_count"))
    return reduce(DataFrame.unionByName, parts)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL reference values that name no row of the referenced table."""
    parts = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        refs = (tables[child].where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("row_count")))
        keys = tables[parent].select(F.col(parent_col).alias("value"))
        parts.append(refs.join(keys, "value", "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), "value", "row_count"))
    return reduce(DataFrame.unionByName, parts)


def type_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored row and failing length, precision or digit check.

    All checks of a table run in one scan of it.
    """
    checks: dict[str, list[Column]] = {}

    def check(table: str, column: str, cond: Column, length: Column):
        failure = F.struct(F.lit(column).alias("column_name"), length.cast("bigint").alias("length"))
        checks.setdefault(table, []).append(F.when(cond, failure))

    for table, limits in TEXT_LIMITS.items():
        for column, limit in limits.items():
            check(table, column, _too_long(column, limit), F.char_length(F.col(column)))
    check("ledger_entries", "amount",
          F.abs(F.col("amount")) > F.lit(Decimal(MAX_LEDGER_AMOUNT)), F.lit(None))
    lo, hi = SCORE_RANGE
    check("evaluates", "score", (F.col("score") < lo) | (F.col("score") > hi), F.lit(None))
    parts = [tables[table].select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("row_key"),
                                  F.inline(F.array_compact(F.array(*failures))))
             for table, failures in checks.items()]
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "row_key", "length")


def ledger_conflicts(ledger_entries: DataFrame) -> DataFrame:
    """Transaction ids delivered in more than one distinct version."""
    versions = ledger_entries.groupBy(*ledger_entries.columns).agg(F.count(F.lit(1)).alias("_n"))
    per = versions.groupBy("transaction_id").agg(
        F.sum("_n").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.count_distinct("amount").alias("_amounts"),
        F.max(F.col("amount").isNull().cast("int")).alias("_null_amount"))
    return per.where(F.col("versions") > 1).select(
        "transaction_id", F.col("deliveries").cast("bigint").alias("deliveries"),
        F.col("versions").cast("bigint").alias("versions"), "first_recorded_at", "last_recorded_at",
        ((F.col("_amounts") + F.col("_null_amount")) > 1).alias("amount_changed"))


def late_arrivals(ledger: DataFrame, hours: int = 24) -> DataFrame:
    """First deliveries recorded more than ``hours`` after the transaction time."""
    delay = F.timestamp_diff("MICROSECOND", F.col("transaction_date"), F.col("recorded_at"))
    return (ledger.where(F.col("transaction_date").isNotNull())
            .where(delay > F.lit(hours * 3_600_000_000))
            .select("transaction_id", "customer_id", "transaction_date", "recorded_at",
                    (delay / F.lit(3_600_000_000.0)).alias("delay_hours")))


def ledger_feed_quality(ledger_entries: DataFrame, customers: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per day of arrival (date part of ``recorded_at``), what the ledger feed delivered.

    ``deliveries``: rows that arrived. ``new_transactions``: first arrivals of
    a transaction's earliest version. ``exact_repeats``: rows identical in
    every column to another row (all but one of each identical group; copies
    share ``recorded_at`` and so their arrival day). ``corrections``: first
    arrivals of a version that differs from the transaction's earliest one.
    ``late_rows``: recorded more than ``late_hours`` after ``transaction_date``.
    The last three counts are rows failing a load rule on their own: unknown
    customer, type longer than 20 characters, amount beyond NUMBER(12,2).

    Copies are collapsed into distinct versions first (combined map-side);
    the only per-id window runs over those versions.
    """
    cols = [c for c in ledger_entries.columns if c not in ("transaction_id", "recorded_at")]
    versions = ledger_entries.groupBy(*ledger_entries.columns).agg(F.count(F.lit(1)).alias("_n"))
    content = F.struct("recorded_at", *cols)
    rows = _known(versions, "customer_id", customers, "customer_id", "_known")
    rows = rows.withColumn("_earliest", F.coalesce(
        F.min(content).over(Window.partitionBy("transaction_id")) == content, F.lit(False)))
    late = F.timestamp_diff("MICROSECOND", F.col("transaction_date"), F.col("recorded_at")) \
        > F.lit(late_hours * 3_600_000_000)
    limit = TEXT_LIMITS["ledger_entries"]["transaction_type"]

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("_n"))), F.lit(0)).cast("bigint")

    return rows.groupBy(F.to_date("recorded_at").alias("recorded_day")).agg(
        F.sum("_n").cast("bigint").alias("deliveries"),
        F.count_if(F.col("_earliest")).alias("new_transactions"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
        F.count_if(~F.col("_earliest")).alias("corrections"),
        rows_where(late).alias("late_rows"),
        rows_where(F.col("customer_id").isNotNull() & ~F.col("_known")).alias("unknown_customer"),
        rows_where(_too_long("transaction_type", limit)).alias("type_too_long"),
        rows_where(F.abs(F.col("amount")) > F.lit(Decimal(MAX_LEDGER_AMOUNT))).alias("amount_out_of_range"))
