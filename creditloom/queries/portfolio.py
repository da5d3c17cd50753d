"""Loan portfolio performance reports."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import portfolio
from creditloom.queries.book import SECOND_YEAR, LoanBook
from creditloom.schemas import ATTRIBUTES, LEDGER


def _load_seasoned_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.filter_seasoned_loans(
        LoanBook(spark, data_dir).silver(LEDGER), started_before=SECOND_YEAR
    )


def default_rate_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-6 default rate by application month and occupation."""
    book = LoanBook(spark, data_dir)
    return portfolio.default_rate_by_segment(
        book.labels(), book.silver(ATTRIBUTES), "occupation"
    )


def bad_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delinquency rate by month on book for loans originated in the first year."""
    return portfolio.bad_rate_curve(_load_seasoned_loans(spark, data_dir))


def seasoned_loan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome at instalment 10 for each loan originated in the first year."""
    return portfolio.final_outcomes(_load_seasoned_loans(spark, data_dir))


def label_definition_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well 27 candidate label definitions predict the outcome at instalment 10."""
    return portfolio.label_definition_sweep(_load_seasoned_loans(spark, data_dir))


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bad rates per origination month and month on book, by loan count and by balance."""
    return portfolio.vintage_curves(LoanBook(spark, data_dir).silver(LEDGER))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month roll rates between delinquency buckets."""
    return portfolio.roll_rates(LoanBook(spark, data_dir).silver(LEDGER))
