"""The point-in-time feature store: each applicant's features as of the application month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from creditloom.functions.credit import loans_per_credit_year, safe_ratio
from creditloom.operators.behaviour import (
    behaviour_at_application,
    behaviour_from_clicks,
    packed_behaviour,
)
from creditloom.operators.relational import double_array, map_doubles, quoted
from creditloom.operators.skew import ROWS_PER_TASK, skew_join
from creditloom.schemas import (
    CLICKSTREAM,
    CREDIT_RATIOS,
    FEATURE_STORE_SCHEMA,
    FINANCIAL_NUMERIC_FEATURES,
    FINANCIALS,
    LATEST_MEASURES,
    MEASURE_STDDEVS,
    MEASURE_MEANS,
    SILVER_SCHEMAS,
    TEXT,
    TEXT_FEATURES,
    find_undeclared_columns,
)

APPLICATION_KEYS = ["customer_id", "snapshot_date"]


def with_credit_ratios(financials: DataFrame) -> DataFrame:
    """Add debt-to-income, EMI-to-salary, loans per credit year and the number of credit products held."""
    n_loans = col("num_of_loan")
    return financials.withColumns(
        {
            "debt_to_income": safe_ratio(col("outstanding_debt"), col("annual_income")),
            "emi_to_salary": safe_ratio(
                col("total_emi_per_month"), col("monthly_inhand_salary")
            ),
            "loans_per_credit_year": loans_per_credit_year(
                n_loans, col("credit_history_months")
            ),
            "num_credit_products": col("num_bank_accounts")
            + col("num_credit_card")
            + n_loans,
        }
    )


def build_applicant_profiles(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Left join cleaned attributes to the same month's financials and credit ratios."""
    return skew_join(
        attributes, with_credit_ratios(financials), APPLICATION_KEYS, "left"
    )


def feature_store(
    attributes: DataFrame,
    financials: DataFrame,
    clicks: DataFrame,
    rows_per_task: int = ROWS_PER_TASK,
    known_from: str | Column = "snapshot_date",
) -> DataFrame:
    """Build the feature table from the silver tables for all months in ``attributes``.

    The output has 89 columns plus any undeclared financial columns. Each row excludes data dated after its
    application. ``known_from`` is the earliest application date for which a click is included.
    """
    return _with_behaviour(
        attributes,
        financials,
        behaviour_from_clicks(attributes, clicks, known_from),
        rows_per_task,
    )


def features_from_summaries(
    attributes: DataFrame,
    financials: DataFrame,
    summaries: DataFrame,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Build the same table as :func:`feature_store` from pre-aggregated monthly click summaries."""
    return _with_behaviour(
        attributes,
        financials,
        behaviour_at_application(attributes, summaries),
        rows_per_task,
    )


def _with_behaviour(
    attributes: DataFrame,
    financials: DataFrame,
    behaviour: DataFrame,
    rows_per_task: int,
) -> DataFrame:
    features = skew_join(
        attributes,
        with_credit_ratios(financials),
        APPLICATION_KEYS,
        "left",
        lookup=behaviour,
        rows_per_task=rows_per_task,
    )
    flagged = features.withColumn(
        "has_clickstream", col("fe_1_mean").isNotNull().cast("int")
    )
    return flagged.selectExpr(
        *map(
            quoted,
            FEATURE_STORE_SCHEMA.names + find_undeclared_columns(financials.columns),
        )
    )


def feature_columns(features: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric and string column names of a feature table, excluding the application keys."""
    fields = [field for field in features.schema if field.name not in APPLICATION_KEYS]
    numeric_columns = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    return numeric_columns, [field.name for field in fields if field.dataType == TEXT]


def mask_source_features(features: DataFrame, source: str) -> DataFrame:
    """Simulate a financials or clickstream outage by setting the features derived from ``source`` to null."""
    columns = {
        FINANCIALS: [
            *SILVER_SCHEMAS[FINANCIALS].names,
            *CREDIT_RATIOS,
            *find_undeclared_columns(features.columns),
        ],
        CLICKSTREAM: [*MEASURE_MEANS, *MEASURE_STDDEVS, *LATEST_MEASURES],
    }[source]
    dtypes = dict(features.dtypes)
    masked = features.withColumns(
        {
            name: lit(None).cast(dtypes[name])
            for name in columns
            if name not in APPLICATION_KEYS
        }
    )
    return masked.withColumn(
        "has_clickstream", col("fe_1_mean").isNotNull().cast("int")
    )


def packed_features() -> list[Column | str]:
    """Pack the 87 features into 14 columns, with the numeric financial and behaviour features as arrays."""
    financial_array = double_array(FINANCIAL_NUMERIC_FEATURES).alias(
        "financial_numbers"
    )
    return [
        "age",
        *TEXT_FEATURES,
        financial_array,
        *packed_behaviour(),
        "has_clickstream",
        *CREDIT_RATIOS,
    ]


def round_doubles(df: DataFrame) -> DataFrame:
    """Round doubles to nine decimal places, so values that differ only by summation order rank as ties.

    Uses ``rint`` because ``round`` converts every value to a decimal string. Large doubles lack nine decimal
    places of precision and are left unchanged.
    """
    return map_doubles(df, "if(abs({0}) < 9e6, rint({0} * 1e9) / 1e9, {0})")
