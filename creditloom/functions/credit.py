"""Loan delinquency metrics and applicant credit ratios."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    datediff,
    greatest,
    lit,
    try_divide,
    when,
)

# A longer lookback would overflow Spark's date type.
_MAX_LOOKBACK_MONTHS = 70_000_000

# Lower bound on credit history length, so that short histories don't inflate the loans-per-year ratio.
_MIN_CREDIT_YEARS = 0.5


def installments_missed(overdue_amount: Column, due_amount: Column) -> Column:
    """Return the number of overdue instalments, rounded up, or 0 if the ratio is undefined or overflows."""
    return coalesce(
        ceil(try_divide(overdue_amount, due_amount)).try_cast("int"), lit(0)
    )


def first_missed_date(snapshot_date: Column, n_missed: Column) -> Column:
    """Return the due date of the oldest unpaid instalment, or null if none was missed."""
    return when(
        n_missed.between(1, _MAX_LOOKBACK_MONTHS), add_months(snapshot_date, -n_missed)
    )


def days_past_due(
    snapshot_date: Column, first_missed: Column, overdue_amount: Column
) -> Column:
    """Return calendar days since the first missed payment: 0 if not in arrears, null if in arrears with nothing due."""
    return when(overdue_amount > 0, datediff(snapshot_date, first_missed)).otherwise(0)


def delinquency_flag(dpd: Column, dpd_threshold: int | Column) -> Column:
    """Return 1 if days past due is at least ``dpd_threshold``, else 0. Null is treated as not delinquent."""
    return when(dpd >= dpd_threshold, 1).otherwise(0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def loans_per_credit_year(n_loans: Column, history_months: Column) -> Column:
    """Return the number of loans per year of credit history. A null history defaults to the minimum length."""
    return n_loans / greatest(history_months / 12, lit(_MIN_CREDIT_YEARS))
