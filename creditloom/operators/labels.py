"""Loan default labels, and the mapping from label month to application month."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit

from creditloom.functions.credit import delinquency_flag


@dataclass(frozen=True)
class LabelDefinition:
    """A loan has defaulted if it is at least ``dpd`` days past due in month ``mob`` on book."""

    dpd: int = 30
    mob: int = 6

    @property
    def name(self) -> str:
        return f"{self.dpd}dpd_{self.mob}mob"


STANDARD_LABEL = LabelDefinition()


def filter_label_rows(
    ledger: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Filter the raw ledger to the rows used for labels.

    Unlike a filter on the cleaned ``mob`` column, this predicate is pushed down to the scan.
    """
    installment_num = col("installment_num")
    return ledger.filter(
        (installment_num == definition.mob)
        | (installment_num.isNull() & lit(definition.mob == 0))
    )


def label_store(
    loans: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Build one label per cleaned ledger row at ``definition.mob``. Arrears repaid before that month are ignored."""
    return loans.filter(col("mob") == definition.mob).select(
        "loan_id",
        "customer_id",
        delinquency_flag(col("dpd"), definition.dpd).alias("label"),
        lit(definition.name).alias("label_def"),
        "snapshot_date",
    )


def with_application_date(
    labels: DataFrame, lag_months: int = STANDARD_LABEL.mob
) -> DataFrame:
    """Labels under both of their dates: ``label_snapshot_date`` and, ``lag`` months before, the application."""
    return labels.select(
        "loan_id",
        "customer_id",
        col("snapshot_date").alias("label_snapshot_date"),
        "label",
        add_months("snapshot_date", -lag_months).alias("application_date"),
    )


def outcomes_by_application(
    labels: DataFrame, lag_months: int = STANDARD_LABEL.mob
) -> DataFrame:
    """Count ``n_bad`` and ``n_good`` labels per ``customer_id`` and application month (``snapshot_date``).

    Joining these counts instead of the labels preserves the weight of duplicate labels without join fan-out.
    """
    return labels.groupBy(
        "customer_id", add_months("snapshot_date", -lag_months).alias("snapshot_date")
    ).agg(F.sum("label").alias("n_bad"), F.sum(1 - col("label")).alias("n_good"))
