"""Delinquency analyses of the cleaned loan ledger that support the label definition."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from creditloom.functions.credit import delinquency_flag
from creditloom.operators.features import APPLICATION_KEYS
from creditloom.operators.labels import STANDARD_LABEL, outcomes_by_application
from creditloom.runtime.small import report_grid
from creditloom.schemas import INT, schema_of

# A typical loan has ten instalments, so its outcome is known by then.
FINAL_INSTALLMENT = 10


def _with_dpd_flag(loans: DataFrame, dpd_threshold: int) -> DataFrame:
    return loans.withColumn("dpd_flag", delinquency_flag(col("dpd"), dpd_threshold))


def _bad_rate_aggregates() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        F.sum("dpd_flag").alias("n_bad"),
        avg("dpd_flag").alias("bad_rate"),
    ]


def filter_seasoned_loans(
    loans: DataFrame, started_before: date, dpd_threshold: int = STANDARD_LABEL.dpd
) -> DataFrame:
    """Filter to loans old enough to have reached maturity, and add ``dpd_flag`` (1 if delinquent)."""
    return _with_dpd_flag(
        loans.filter(col("loan_start_date") < started_before), dpd_threshold
    )


def bad_rate_curve(seasoned_loans: DataFrame) -> DataFrame:
    """Compute the delinquency rate at each month on book."""
    return seasoned_loans.groupBy("mob").agg(*_bad_rate_aggregates())


def final_outcomes(
    seasoned_loans: DataFrame, installment: int = FINAL_INSTALLMENT
) -> DataFrame:
    return seasoned_loans.filter(col("installment_num") == installment).select(
        "loan_id", "customer_id", "loan_start_date", "snapshot_date", "dpd", "dpd_flag"
    )


def vintage_curves(
    loans: DataFrame, dpd_threshold: int = STANDARD_LABEL.dpd
) -> DataFrame:
    """Compute the bad rate and balance at risk per origination month and month on book."""
    return (
        _with_dpd_flag(loans.filter("loan_start_date IS NOT NULL"), dpd_threshold)
        .groupBy(trunc("loan_start_date", "month").alias("vintage"), "mob")
        .agg(
            *_bad_rate_aggregates(),
            F.sum("balance").alias("total_balance"),
            expr("sum(if(dpd_flag = 1, balance, 0)) AS bad_balance"),
        )
    )


def label_definition_sweep(
    seasoned_loans: DataFrame,
    dpd_thresholds: Sequence[int] = (30, 60, 90),
    final_mob: int = FINAL_INSTALLMENT,
) -> DataFrame:
    """Measure how well each days-past-due threshold at each earlier month on book predicts the final outcome.

    Each loan is aggregated to one row with its maximum days past due per month, so the ledger is shuffled once.
    """
    mobs = range(1, final_mob)
    max_dpd_entries = ", ".join(
        f"{mob}, max(if(mob = {mob}, coalesce(dpd, -1), NULL))" for mob in mobs
    )
    histories = (
        seasoned_loans.filter(
            col("loan_id").isNotNull() & col("mob").between(1, final_mob)
        )
        .groupBy("loan_id")
        .agg(
            expr(f"map({max_dpd_entries}) AS worst_by_mob"),
            expr(f"max(if(mob = {final_mob}, dpd_flag = 1, NULL)) AS final_bad"),
        )
    )
    counts = (
        histories.selectExpr("final_bad", "explode(worst_by_mob) AS (mob, worst_dpd)")
        .filter("final_bad IS NOT NULL AND worst_dpd IS NOT NULL")
        .withColumn("dpd_limit", explode(lit(list(dpd_thresholds))))
        .groupBy("dpd_limit", "mob")
        .agg(
            expr("count(*) AS n_loans"),
            expr("count_if(worst_dpd >= dpd_limit) AS n_flagged"),
            expr("count_if(final_bad) AS n_final_bad"),
            expr("count_if(worst_dpd >= dpd_limit AND final_bad) AS n_both"),
        )
    )
    grid = report_grid(
        seasoned_loans.sparkSession,
        schema_of(dpd_limit=INT, mob=INT),
        dpd_thresholds,
        mobs,
    )
    return (
        grid.join(counts, grid.columns, "left")
        .fillna(0)
        .withColumn("hit_rate", try_divide("n_both", "n_flagged"))
        .withColumn("capture_rate", try_divide("n_both", "n_final_bad"))
    )


def roll_rates(loans: DataFrame, max_level: int = 4) -> DataFrame:
    """Compute loan counts and roll rates for transitions between arrears levels in consecutive months."""
    level = least(greatest(F.max("installments_missed"), lit(0)), lit(max_level))
    levels = (
        loans.filter("loan_id IS NOT NULL")
        .groupBy("loan_id", "snapshot_date")
        .agg(level.alias("from_level"))
    )
    loan_window = Window.partitionBy("loan_id").orderBy("snapshot_date")
    transitions = (
        levels.withColumns(
            {
                "to_level": lead("from_level").over(loan_window),
                "next_date": lead("snapshot_date").over(loan_window),
            }
        )
        .filter("next_date = add_months(snapshot_date, 1)")
        .groupBy("snapshot_date", "from_level", "to_level")
        .agg(count("*").alias("n_loans"))
    )
    from_level_total = F.sum("n_loans").over(
        Window.partitionBy("snapshot_date", "from_level")
    )
    return transitions.withColumn("roll_rate", col("n_loans") / from_level_total)


def default_rate_by_segment(
    labels: DataFrame,
    attributes: DataFrame,
    segment_col: str,
    lag: int = STANDARD_LABEL.mob,
) -> DataFrame:
    """Compute the default rate per application month and value of ``segment_col``.

    Both sides are pre-aggregated per application and their counts multiplied, which avoids join fan-out.
    """
    segments = attributes.groupBy(*APPLICATION_KEYS, segment_col).agg(
        count("*").alias("copies")
    )
    return (
        outcomes_by_application(labels, lag)
        .join(segments, APPLICATION_KEYS, "left")
        .groupBy(col("snapshot_date").alias("application_date"), segment_col)
        .agg(
            expr("sum((n_bad + n_good) * coalesce(copies, 1)) AS n_loans"),
            expr("sum(n_bad * coalesce(copies, 1)) AS n_defaults"),
        )
        .withColumn("default_rate", col("n_defaults") / col("n_loans"))
    )


def loan_status(loans: DataFrame, dpd_threshold: int = STANDARD_LABEL.dpd) -> DataFrame:
    """Return each loan's latest and maximum days past due and first delinquency date (batch or streaming)."""
    return (
        loans.filter("loan_id IS NOT NULL")
        .groupBy("loan_id")
        .agg(
            count("*").alias("n_rows"),
            F.max("snapshot_date").alias("latest_date"),
            F.max(struct("snapshot_date", "dpd"))["dpd"].alias("current_dpd"),
            F.max("dpd").alias("worst_dpd"),
            F.min(when(col("dpd") >= dpd_threshold, col("snapshot_date"))).alias(
                "first_bad_date"
            ),
        )
    )
