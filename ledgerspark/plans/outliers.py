"""Per-transaction outlier scores against the customer's own past behaviour.

The model is a robust location and scale per (customer, transaction type),
fitted on the rows dated before ``fit_until``: the median amount and the
median absolute deviation (MAD). Every dated row is then scored with the
modified z-score ``0.6745 * |amount - median| / MAD`` (Iglewicz and Hoaglin),
and flagged above ``threshold``. A customer whose fitted MAD is missing or
zero falls back to the bank-wide baseline of the type. Both medians are exact
(``operators.quantiles``), so the fit is reproducible and insensitive to how
rows are partitioned.

The ledger is counted once per (customer, type, amount). Both baselines are
fitted on those counts, and rows only meet the finished baselines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.rules import AS_OF, months_before
from ledgerspark.operators.quantiles import median_bounds
from ledgerspark.operators.skew import attach_by_key
from ledgerspark.plans.ledger import customer_rows

Z_SCALE = 0.6745
THRESHOLD = 3.5


def _robust_fit(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: n, median and MAD of ``amount``, which counts ``past_rows`` times."""
    middle = (F.col("lo") + F.col("hi")) / 2
    centre = median_bounds(counts, keys, "amount", "past_rows").select(*keys, "n", middle.alias("median"))
    deviations = attach_by_key(counts, centre.select(*keys, "median"), keys, ["amount"], "inner").select(
        *keys, "past_rows", F.abs(F.col("amount") - F.col("median")).alias("dev"))
    spread = median_bounds(deviations, keys, "dev", "past_rows").select(*keys, middle.alias("mad"))
    return centre.join(spread, keys, "inner")


def _type_key() -> Column:
    return F.coalesce(F.col("transaction_type"), F.lit("\u0000"))


def _baselines(rows: DataFrame, fit_until: dt.date) -> DataFrame:
    """One row per (customer_id, type_key) of ``rows``: the baseline that applies, and the past rows behind it."""
    counts = rows.groupBy("customer_id", "type_key", "amount").agg(
        F.count_if(F.col("day") < F.lit(fit_until)).alias("past_rows"))
    past = counts.where((F.col("past_rows") > 0) & F.col("amount").isNotNull())
    own = _robust_fit(past, ["customer_id", "type_key"]).select(
        "customer_id", "type_key", F.col("n").alias("own_n"),
        F.col("median").alias("own_median"), F.col("mad").alias("own_mad"))
    by_type = past.groupBy("type_key", "amount").agg(F.sum("past_rows").alias("past_rows"))
    bank = _robust_fit(by_type, ["type_key"]).select(
        "type_key", F.col("median").alias("bank_median"), F.col("mad").alias("bank_mad"))
    kinds = counts.select("customer_id", "type_key").distinct().join(own, ["customer_id", "type_key"], "left")
    use_own = F.coalesce(F.col("own_mad") > 0, F.lit(False))
    use_bank = ~use_own & F.coalesce(F.col("bank_mad") > 0, F.lit(False))
    return attach_by_key(kinds, bank, ["type_key"], ["customer_id"]).select(
        "customer_id", "type_key", F.coalesce("own_n", F.lit(0)).cast("bigint").alias("history_rows"),
        F.when(use_own, F.lit("customer")).when(use_bank, F.lit("bank")).alias("baseline"),
        F.when(use_own, F.col("own_median")).when(use_bank, F.col("bank_median")).alias("median"),
        F.when(use_own, F.col("own_mad")).when(use_bank, F.col("bank_mad")).alias("mad"))


def transaction_outlier_scores(ledger: DataFrame, fit_until: dt.date | None = None,
                               threshold: float = THRESHOLD) -> DataFrame:
    """Score every dated ledger row of a customer against the fitted baselines."""
    fit_until = fit_until or months_before(AS_OF, 6)
    rows = (customer_rows(ledger).where(F.col("day").isNotNull())
            .select("transaction_id", "customer_id", "transaction_type", "amount", "day",
                    _type_key().alias("type_key")))
    scored = attach_by_key(rows, _baselines(rows, fit_until), ["customer_id", "type_key"], ["transaction_id"])
    score = F.lit(Z_SCALE) * F.abs(F.col("amount") - F.col("median")).cast("double") / F.col("mad").cast("double")
    return scored.select(
        "transaction_id", "customer_id", "transaction_type", "amount", "day", "baseline",
        F.col("median").cast("double").alias("baseline_median"), F.col("mad").cast("double").alias("baseline_mad"),
        "history_rows", score.alias("score"),
        F.coalesce(score > threshold, F.lit(False)).alias("is_outlier"))
