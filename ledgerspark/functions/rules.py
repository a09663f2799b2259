"""Column rules shared by every job.

Each business rule is written once, as a Column expression, so that the
standalone jobs and the full reports cannot drift apart.
"""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.sources.schemas import MONEY

# Transaction type codes the balance and report rules depend on. Matching is
# exact: case and surrounding spaces count, so ' Deposit' is not a deposit.
DEPOSIT = "Deposit"
WITHDRAWAL = "Withdrawal"
TRANSFER = "Transfer"

# Value tiers of the activity report.
HIGH_VALUE = "High Value Customer"
MEDIUM_VALUE = "Medium Value Customer"
LOW_VALUE = "Low Value Customer"
HIGH_VALUE_ABOVE = Decimal("50000")
MEDIUM_VALUE_FROM = Decimal("10000")

# Risk levels of the fraud report.
HIGH_RISK = "High Risk"
MODERATE_RISK = "Moderate Risk"
LOW_RISK = "Low Risk"

# The largest signal counts that are not yet high risk.
CROSS_COUNTRY_LIMIT, DUPLICATE_LIMIT, SELF_TRANSFER_LIMIT = 1, 2, 0

# Default report date and the daily threshold for large deposits and withdrawals.
AS_OF = dt.date(2024, 6, 30)
DAILY_THRESHOLD = Decimal("5000")


def months_before(as_of: dt.date, months: int) -> dt.date:
    """``as_of`` moved back by whole months; a month-end date stays a month end.

    2024-06-30 less 6 months is 2023-12-31, and less 12 months 2023-06-30.
    """
    total = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    is_month_end = as_of.day == calendar.monthrange(as_of.year, as_of.month)[1]
    return dt.date(year, month, last if is_month_end else min(as_of.day, last))


def years_before(as_of: dt.date, years: int) -> dt.date:
    """``as_of`` moved back by whole years; only an invalid day (29 February) is clamped."""
    year = as_of.year - years
    last = calendar.monthrange(year, as_of.month)[1]
    return dt.date(year, as_of.month, min(as_of.day, last))


def day_of(ts: Column | str) -> Column:
    """The business day of a transaction timestamp (its date part)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def is_type(kind: str, col: str = "transaction_type") -> Column:
    """Exact type match; NULL types never match."""
    return F.coalesce(F.col(col) == F.lit(kind), F.lit(False))


def signed_amount(amount: str = "amount", kind: str = "transaction_type") -> Column:
    """A deposit credits the account; every other type, NULL included, debits it.

    Transfers debit the sender and never credit the destination.
    """
    return F.when(is_type(DEPOSIT, kind), F.col(amount)).otherwise(-F.col(amount))


def money(col: Column | str) -> Column:
    """Cast a money total to the reports' ``decimal(38,2)``."""
    return (F.col(col) if isinstance(col, str) else col).cast(MONEY)


def customer_category(balance: Column | str) -> Column:
    """Value tier: above 50000 high, 10000 to 50000 inclusive medium, else low (NULL too)."""
    b = F.col(balance) if isinstance(balance, str) else balance
    return (F.when(b > F.lit(HIGH_VALUE_ABOVE), F.lit(HIGH_VALUE))
            .when(b.between(F.lit(MEDIUM_VALUE_FROM), F.lit(HIGH_VALUE_ABOVE)), F.lit(MEDIUM_VALUE))
            .otherwise(F.lit(LOW_VALUE)))


def mean_exceeds_twice_median(total: Column, count: Column, median_lo: Column,
                              median_hi: Column) -> Column:
    """``total / count > 2 * median`` evaluated exactly in decimals.

    The interpolated median of an even count is ``(lo + hi) / 2``, so twice the
    median is ``lo + hi`` and the test needs no division or floating point.
    """
    return total > (median_lo + median_hi) * count


def risk_level(cross_country: Column, duplicates: Column, self_transfers: Column,
               moderate: Column) -> Column:
    """High if any fraud signal fires, else moderate on a skewed withdrawal mean, else low."""
    high = (F.coalesce(cross_country > CROSS_COUNTRY_LIMIT, F.lit(False))
            | F.coalesce(duplicates > DUPLICATE_LIMIT, F.lit(False))
            | F.coalesce(self_transfers > SELF_TRANSFER_LIMIT, F.lit(False)))
    return (F.when(high, F.lit(HIGH_RISK))
            .when(F.coalesce(moderate, F.lit(False)), F.lit(MODERATE_RISK))
            .otherwise(F.lit(LOW_RISK)))


def trimmed_lower(col: str) -> Column:
    """Status text compared after trimming and ignoring case."""
    return F.lower(F.trim(F.col(col)))
