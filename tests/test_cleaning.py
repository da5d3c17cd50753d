"""Edge case tests for the cleaning rules. The malformed values and personal details are synthetic test data."""

import math
from datetime import date

import pytest

from creditloom.months import add_months, as_date, month_starts
from creditloom.operators.cleaning import (
    clean_attributes,
    clean_financials,
    clean_ledger,
)
from creditloom.operators.feed import FEED_FIELDS, parse_feed
from creditloom.operators.labels import LabelDefinition, label_store
from creditloom.schemas import ATTRIBUTES, FINANCIALS, LEDGER
from tests.support import FEB, JAN, JUL, JUN, MAR, MAY, column, raw_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_age_is_truncated_before_range_check(any_mode):
    ages = {
        "41_": 41,
        " 3_7 ": 37,
        "100.5": 100,
        "101": None,
        "17.9": None,
        "18": 18,
        "2e1": 20,
        "1e300": None,
    }
    ages |= dict.fromkeys(
        ["", "_", "NaN", "Infinity", "4 1", "30d", "30\n", "٣٠", None]
    )
    cleaned_df = clean_attributes(
        raw_rows(any_mode, ATTRIBUTES, *[{"age": text} for text in ages])
    )
    assert column(cleaned_df, "age") == list(ages.values())


def test_clean_attributes_drops_pii_and_nulls_only_exact_placeholder(spark):
    rows = [
        dict(customer_name="A Name", ssn="000-00-0000", occupation=text)
        for text in ("_" * 7, "_" * 6, "")
    ]
    cleaned_df = clean_attributes(raw_rows(spark, ATTRIBUTES, *rows))
    assert cleaned_df.columns == ["customer_id", "age", "occupation", "snapshot_date"]
    assert column(cleaned_df, "occupation") == [None, "_" * 6, ""]


@pytest.mark.parametrize(
    ("source", "target", "cases"),
    [
        (
            "annual_income",
            "annual_income",
            {"0": None, "__5000__": 5000, "300000": 300000, "1,250": None},
        ),
        (
            "num_of_loan",
            "num_of_loan",
            {"20": 20, "20.5": None, "-0.5": None, "3.7_": 3},
        ),
        (
            "outstanding_debt",
            "outstanding_debt",
            {"-1.5E2": -150, "+.5": 0.5, "1e999": None},
        ),
        ("interest_rate", "interest_rate", {0: None, 1: 1, 40: 40, 41: None}),
        (
            "total_emi_per_month",
            "total_emi_per_month",
            {math.nan: None, -math.inf: None, -2.0: -2},
        ),
        (
            "type_of_loan",
            "num_loan_types",
            {"A, B, and C": 3, "A, A": 2, "": 1, ",": 2, None: 0},
        ),
        (
            "credit_history_age",
            "credit_history_months",
            {
                "10 Years and 9 Months": 129,
                "5 Months and 1 Year": 17,
                "2.5 Years": 60,
                "6 years": 0,
                "999999999 Years and 3 Months": 3,
                None: None,
            },
        ),
    ],
)
def test_clean_financials_parses_and_validates_values(any_mode, source, target, cases):
    cleaned_df = clean_financials(
        raw_rows(any_mode, FINANCIALS, *[{source: value} for value in cases])
    )
    assert column(cleaned_df, target) == list(cases.values())


def test_derives_delinquency_columns_and_label(any_mode):
    cases = [
        ((JUL, 1000.0, 0.0), (0, None, 0, 0)),
        ((JUL, 1000.0, 1000.0), (1, JUN, 30, 1)),
        ((JUL, 1000.0, 1500.0), (2, MAY, 61, 1)),
        ((MAR, 1000.0, 1000.0), (1, FEB, 28, 0)),
        ((date(2024, 3, 1), 1000.0, 1000.0), (1, date(2024, 2, 1), 29, 0)),
        ((JUL, 0.0, 500.0), (0, None, None, 0)),
        ((JUL, 1000.0, -2500.0), (-2, None, 0, 0)),
        ((JUL, -1000.0, -1000.0), (1, JUN, 0, 0)),
        ((JUL, 1000.0, math.nan), (0, None, 0, 0)),
        ((JUL, 1e-300, 1e300), (0, None, None, 0)),
        ((JUL, 1.0, 2e9), (2_000_000_000, None, None, 0)),
    ]
    rows = [
        dict(installment_num=6, snapshot_date=day, due_amt=due, overdue_amt=overdue)
        for (day, due, overdue), _ in cases
    ]
    loans_df = clean_ledger(raw_rows(any_mode, LEDGER, *rows))
    derived = loans_df.select(
        "installments_missed", "first_missed_date", "dpd"
    ).collect()
    labels = column(label_store(loans_df), "label")
    assert [(*row, label) for row, label in zip(derived, labels, strict=True)] == [
        expected for _, expected in cases
    ]


def test_label_definition_is_configurable(spark):
    rows = [
        dict(installment_num=mob, due_amt=1.0, overdue_amt=overdue)
        for mob in (3, 6)
        for overdue in (1.0, 2.0)
    ]
    labels_df = label_store(
        clean_ledger(raw_rows(spark, LEDGER, *rows)), LabelDefinition(dpd=60, mob=3)
    )
    assert labels_df.select("label", "label_def").collect() == [
        (0, "60dpd_3mob"),
        (1, "60dpd_3mob"),
    ]


def test_parse_feed_extracts_fields_and_flags_invalid_lines(spark):
    long_name = '"x,' * 50_000
    null_fields = [None] * 6
    lines = {
        'c1,"Doe, ""J""", 4_ ,,"",2023-01-01': [
            "ok",
            "c1",
            'Doe, "J"',
            " 4_ ",
            None,
            None,
            JAN,
        ],
        f'c1,"{long_name.replace('"', '""')}",a\\,b,c,"2023-01-01"': [
            "ok",
            "c1",
            long_name,
            "a\\",
            "b",
            "c",
            JAN,
        ],
        "a,b,c,d,e,2023-02-29": ["bad_date", *"abcde", None],
        "a,b,c,d,e,2023-1-01": ["bad_date", *"abcde", None],
        "a,b,c,d,e,2023-01-01,": ["malformed", *null_fields],
        'a,b"b,c,d,e,2023-01-01': ["malformed", *null_fields],
        'a,"b,c,d,e,2023-01-01': ["malformed", *null_fields],
        "": ["malformed", *null_fields],
    }
    feed_df = raw_rows(
        spark,
        "attribute_feed",
        *[{"line_text": line} for line in [",".join(FEED_FIELDS), *lines]],
    )
    assert [
        list(row)
        for row in parse_feed(feed_df).select("status", *FEED_FIELDS).collect()
    ] == list(lines.values())


def test_month_ranges_and_arithmetic():
    assert month_starts("2023-01-15", "2023-03-01") == [JAN, FEB, MAR]
    assert month_starts("2023-03-01", "2023-01-01") == []
    assert month_starts("2023-02-01") == [FEB]
    assert add_months(date(2024, 8, 31), -6) == date(2024, 2, 29)


@pytest.mark.parametrize(
    "text", ["20230101", "2023-1-1", "2023-02-30", "2023-01-01 ", ""]
)
def test_malformed_dates_are_rejected(text):
    with pytest.raises(ValueError):
        as_date(text)
