"""The silver layer: typed, cleaned versions of the four sources. Rows are never dropped for invalid values."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, when

from creditloom.functions import credit
from creditloom.functions.parsing import (
    parse_duration_months,
    count_list_items,
    parse_dirty_number,
)
from creditloom.operators.relational import enforce_schema, map_doubles
from creditloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LEDGER,
    SILVER_SCHEMAS,
    find_undeclared_columns,
)


@dataclass(frozen=True)
class ValidRange:
    low: float
    high: float
    low_is_valid: bool = True

    def holds(self, value: Column) -> Column:
        return (value >= self.low if self.low_is_valid else value > self.low) & (
            value <= self.high
        )


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules for a source, shared by its cleaning step and its data quality reports."""

    text_numbers: tuple[str, ...]
    ranges: Mapping[str, ValidRange]
    placeholders: Mapping[str, str]
    floored_before_check: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(
            dict.fromkeys([*self.text_numbers, *self.ranges, *self.placeholders])
        )


# Rules per applicant source: numeric columns delivered as strings, valid ranges, and the placeholder
# tokens that represent missing values.
RULES = {
    ATTRIBUTES: CleaningRules(
        text_numbers=("age",),
        ranges={"age": ValidRange(18, 100)},
        placeholders={"ssn": "#F%$D@*&8", "occupation": "_______"},
        floored_before_check=("age",),
    ),
    FINANCIALS: CleaningRules(
        text_numbers=(
            "annual_income",
            "num_of_loan",
            "num_of_delayed_payment",
            "changed_credit_limit",
            "outstanding_debt",
            "amount_invested_monthly",
            "monthly_balance",
        ),
        ranges={
            "annual_income": ValidRange(0, 300_000, low_is_valid=False),
            "num_bank_accounts": ValidRange(0, 20),
            "num_credit_card": ValidRange(0, 20),
            "interest_rate": ValidRange(1, 40),
            "num_of_loan": ValidRange(0, 20),
            "num_of_delayed_payment": ValidRange(0, 50),
            "monthly_balance": ValidRange(-100_000, 100_000),
        },
        placeholders={"credit_mix": "_", "payment_behaviour": "!@9#%8"},
    ),
}


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    return map_doubles(df, "if(abs({0}) < double('inf'), {0}, NULL)")


def parse_numeric_columns(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Parse numeric strings as doubles. Unparseable, NaN and infinite values become null."""
    parsed = df.withColumns(
        {name: parse_dirty_number(df[name]) for name in rules.text_numbers}
    )
    return null_non_finite(parsed)


def null_out_of_range(df: DataFrame, ranges: Mapping[str, ValidRange]) -> DataFrame:
    return df.withColumns(
        {name: when(ranges[name].holds(df[name]), df[name]) for name in ranges}
    )


def null_placeholders(df: DataFrame, placeholders: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {name: when(df[name] != placeholders[name], df[name]) for name in placeholders}
    )


def apply_rules(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Clean the columns listed in ``rules``. Other columns pass through, with non-finite doubles set to null."""
    parsed = parse_numeric_columns(df, rules)
    parsed = parsed.withColumns(
        {name: floor(name) for name in rules.floored_before_check}
    )
    return null_placeholders(
        null_out_of_range(parsed, rules.ranges), rules.placeholders
    )


def clean_attributes(attributes: DataFrame) -> DataFrame:
    """Clean age and occupation. The silver schema acts as an allow-list, which drops name and SSN."""
    return enforce_schema(
        apply_rules(attributes, RULES[ATTRIBUTES]), SILVER_SCHEMAS[ATTRIBUTES]
    )


def clean_financials(financials: DataFrame) -> DataFrame:
    """Clean numeric and categorical columns, and derive credit history months and the number of loan types.

    Undeclared columns pass through unchanged.
    """
    cleaned = apply_rules(financials, RULES[FINANCIALS]).withColumns(
        {
            "credit_history_months": parse_duration_months(col("credit_history_age")),
            "num_loan_types": count_list_items(col("type_of_loan")),
        }
    )
    return enforce_schema(
        cleaned,
        SILVER_SCHEMAS[FINANCIALS],
        also=find_undeclared_columns(financials.columns),
    )


def clean_clickstream(clickstream: DataFrame) -> DataFrame:
    return enforce_schema(clickstream, SILVER_SCHEMAS[CLICKSTREAM])


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Fill null and non-finite numbers with 0, and derive month on book, missed instalments and days past due."""
    snapshot_date = col("snapshot_date")
    overdue = col("overdue_amt")
    loans = (
        null_non_finite(ledger)
        .fillna(0)
        .withColumn("mob", col("installment_num"))
        .withColumn(
            "installments_missed", credit.installments_missed(overdue, col("due_amt"))
        )
        .withColumn(
            "first_missed_date",
            credit.first_missed_date(snapshot_date, col("installments_missed")),
        )
        .withColumn(
            "dpd",
            credit.days_past_due(snapshot_date, col("first_missed_date"), overdue),
        )
    )
    return enforce_schema(loans, SILVER_SCHEMAS[LEDGER])


CLEANERS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    LEDGER: clean_ledger,
    ATTRIBUTES: clean_attributes,
    FINANCIALS: clean_financials,
    CLICKSTREAM: clean_clickstream,
}
