"""Data profiling and quality audits for the raw sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.operators import audits, profiling
from creditloom.operators.cleaning import RULES, parse_numeric_columns
from creditloom.operators.relational import union_all, union_tagged
from creditloom.queries.book import MONTHS, LoanBook
from creditloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LEDGER,
    SILVER_SCHEMAS,
    SOURCES,
    TEXT_FEATURES,
)


def _filter_silver_columns(source: str, columns: list[str]) -> list[str]:
    return [name for name in columns if name in SILVER_SCHEMAS[source].names]


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column and customer counts for each source."""
    sources = LoanBook(spark, data_dir).sources()
    return union_tagged(
        {name: profiling.table_profile(df) for name, df in sources.items()},
        "table_name",
    )


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts for each source."""
    return profiling.approx_customer_counts(LoanBook(spark, data_dir).sources())


def dirty_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw applicant values that contain underscores, are placeholders, or are out of range."""
    book = LoanBook(spark, data_dir)
    counts = {
        name: profiling.dirty_value_counts(book.raw(name), rules)
        for name, rules in RULES.items()
    }
    return union_tagged(counts, "table_name")


def dirty_row_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first few records that fail each check: a garbled SSN, or an underscore in annual income."""
    book = LoanBook(spark, data_dir)
    is_garbled_ssn = col("ssn") == RULES[ATTRIBUTES].placeholders["ssn"]
    has_underscore = col("annual_income").contains("_")
    examples = {
        "garbled_ssn": profiling.find_invalid_examples(
            book.raw(ATTRIBUTES), "ssn", is_garbled_ssn, 3
        ),
        "income_underscore": profiling.find_invalid_examples(
            book.raw(FINANCIALS), "annual_income", has_underscore, 5
        ),
    }
    return union_tagged(examples, "check_name")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and exact 99th percentile of each numeric column in the raw applicant data."""
    book = LoanBook(spark, data_dir)
    return profiling.numeric_profile(
        {
            name: parse_numeric_columns(book.raw(name), rules)
            for name, rules in RULES.items()
        }
    )


def top_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent raw occupation values."""
    return profiling.top_values(
        LoanBook(spark, data_dir).raw(ATTRIBUTES), "occupation", 20
    )


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each raw categorical column."""
    book = LoanBook(spark, data_dir)
    return union_all(
        profiling.category_domains(
            book.raw(name), _filter_silver_columns(name, TEXT_FEATURES)
        )
        for name in RULES
    )


def clickstream_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many applicants have clickstream history and how many snapshots it covers."""
    book = LoanBook(spark, data_dir)
    return profiling.history_coverage(book.raw(ATTRIBUTES), book.raw(CLICKSTREAM))


def customers_without_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicants with no clickstream history."""
    book = LoanBook(spark, data_dir)
    return profiling.customers_without_history(
        book.raw(ATTRIBUTES), book.raw(CLICKSTREAM)
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type that schema inference would assign to each raw string column, per month."""
    book = LoanBook(spark, data_dir)
    return union_tagged(
        {name: profiling.infer_column_types(book.monthly(name)) for name in RULES},
        "table_name",
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values each cleaning rule sets to null per month, alongside those already missing in the source."""
    book = LoanBook(spark, data_dir)
    return union_all(
        profiling.cleaning_impact(
            book.monthly(name), rules, _filter_silver_columns(name, rules.columns)
        )
        for name, rules in RULES.items()
    )


def source_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all sources arrived on time each month, and the late rows a monthly run would miss."""
    return audits.source_readiness(LoanBook(spark, data_dir).sources(), MONTHS)


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans and customers with more than one row in a month."""
    book = LoanBook(spark, data_dir)
    entity_keys = dict.fromkeys(SOURCES, "customer_id") | {LEDGER: "loan_id"}
    violations = {
        name: audits.grain_violations(book.monthly(name), key)
        for name, key in entity_keys.items()
    }
    return union_tagged(violations, "table_name")


def unmatched_keys_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications that are missing an attributes or financials record."""
    book = LoanBook(spark, data_dir)
    return audits.find_unmatched_applications(
        book.monthly(ATTRIBUTES), book.monthly(FINANCIALS), book.labels()
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much clickstream history the point-in-time filter excludes, and how much only a backfill includes."""
    book = LoanBook(spark, data_dir)
    return audits.leakage_audit(book.monthly(ATTRIBUTES), book.monthly(CLICKSTREAM))
