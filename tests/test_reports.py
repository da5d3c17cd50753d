"""Check profiles, audits and reports against hand-computed results on a small synthetic loan book."""

import math
from datetime import date, datetime

import pytest

from creditloom.models.alignment import compute_input_shift
from creditloom.operators import drift, monitoring, performance
from creditloom.queries.catalog import all_queries
from creditloom.runtime.small import literal_table
from creditloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEATURE_STORE_SCHEMA,
    FINANCIALS,
    LEDGER,
    MONITORING_SCHEMA,
    RAW_SCHEMAS,
)
from tests.support import (
    AUG,
    FEB,
    JAN,
    JUL,
    MAR,
    assert_same_rows,
    raw_rows,
    sparse_rows,
    table,
    write_table,
)

NOV = date(2023, 11, 1)


def make_instalment(loan_id, customer_id, month, n_missed):
    amounts = dict(due_amt=10.0, overdue_amt=10.0 * n_missed, balance=100.0)
    dates = dict(
        loan_start_date=JAN, snapshot_date=month, installment_num=month.month - 1
    )
    return dict(loan_id=loan_id, customer_id=customer_id, **dates, **amounts)


BOOK = {
    LEDGER: [
        make_instalment("bad", "a", JUL, 1),
        make_instalment("bad", "a", AUG, 2),
        make_instalment("bad", "a", NOV, 5),
        make_instalment("good", "z", JUL, 0),
        make_instalment("good", "z", JUL, 0),
        make_instalment("good", "z", NOV, 0),
    ],
    ATTRIBUTES: [
        dict(customer_id="a", age="30_", occupation="Baker"),
        dict(customer_id="b", age="500", occupation="_______"),
        dict(customer_id="b", age="40", occupation="Baker"),
        dict(customer_id=None),
    ],
    FINANCIALS: [dict(customer_id="a", annual_income="1.5")],
    CLICKSTREAM: [
        dict(customer_id="a"),
        dict(customer_id="a", received_at=datetime(2023, 2, 1)),
        dict(customer_id="a", snapshot_date=FEB),
        dict(customer_id="visitor", snapshot_date=date(2023, 1, 15)),
    ],
}

# Test cases: (query name, filter applied to the result, expected rows).
EXPECTED = [
    ("source_profile", "n_columns < 20", [(LEDGER, 6, 12, 2), (ATTRIBUTES, 4, 7, 2)]),
    (
        "dirty_value_counts",
        "n_dirty > 0",
        [
            (ATTRIBUTES, "age", "underscore", 1, 4),
            (ATTRIBUTES, "age", "out_of_range", 1, 4),
            (ATTRIBUTES, "occupation", "placeholder", 1, 4),
        ],
    ),
    (
        "numeric_profile",
        "n_values > 1",
        [(ATTRIBUTES, "age", 3, 30.0, 500.0, 40 + 0.98 * 460)],
    ),
    ("top_occupations", "true", [(1, "Baker", 2), (2, "_______", 1)]),
    (
        "category_domains",
        "category IS NULL AND column_name < 'p'",
        [("occupation", None, 1), ("credit_mix", None, 1)],
    ),
    ("clickstream_coverage", "true", [(2, 2, 1, 100.0, 1, 2)]),
    ("customers_without_clickstream", "true", [("b",)]),
    (
        "csv_type_inference",
        "n_integer + n_decimal > 0",
        [
            (ATTRIBUTES, "age", JAN, 1, 2, 0, 1, "text"),
            (FINANCIALS, "annual_income", JAN, 0, 0, 1, 0, "decimal"),
        ],
    ),
    (
        "cleaning_impact",
        "n_nulled > 0",
        [("age", JAN, 1, 1, 2, 0.25), ("occupation", JAN, 1, 1, 2, 0.25)],
    ),
    ("source_readiness", "n_late > 0", [(CLICKSTREAM, JAN, 1, 1, 1, False)]),
    (
        "grain_violations",
        "true",
        [
            (LEDGER, "good", JUL, 2, 1),
            (ATTRIBUTES, "b", JAN, 2, 2),
            (CLICKSTREAM, "a", JAN, 2, 1),
        ],
    ),
    (
        "unmatched_keys_audit",
        "true",
        [("b", JAN, True, False, False), ("z", JAN, False, False, True)],
    ),
    ("leakage_audit", "true", [(JAN, 2, 2, 1, 1, 1, 1, 1)]),
    ("bad_rate_curve", "true", [(6, 3, 1, 1 / 3), (7, 1, 1, 1.0), (10, 2, 1, 0.5)]),
    (
        "seasoned_loan_outcomes",
        "true",
        [("bad", "a", JAN, NOV, 153, 1), ("good", "z", JAN, NOV, 0, 0)],
    ),
    ("vintage_curves", "mob = 6", [(JAN, 6, 3, 1, 1 / 3, 300.0, 100.0)]),
    ("delinquency_roll_rates", "true", [(JUL, 1, 2, 1, 1.0)]),
    (
        "default_rate_by_occupation",
        "true",
        [(JAN, "Baker", 1, 1, 1.0), (JAN, None, 2, 0, 0.0)],
    ),
    (
        "label_definition_sweep",
        "dpd_limit = 60 AND n_loans > 0",
        [(60, 6, 2, 0, 1, 0, None, 0.0), (60, 7, 1, 1, 1, 1, 1.0, 1.0)],
    ),
]


def psi(*bin_proportions):
    return sum(
        (p_curr - p_base) * math.log((p_curr + 1e-6) / (p_base + 1e-6))
        for p_curr, p_base in bin_proportions
    )


@pytest.fixture(scope="module")
def book_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    defaults = dict(snapshot_date=JAN, received_at=datetime(2023, 1, 31))
    for name, rows in BOOK.items():
        write_table(data_dir, name, [defaults | row for row in rows])
    return data_dir


@pytest.mark.parametrize(
    ("name", "condition", "rows"), EXPECTED, ids=[case[0] for case in EXPECTED]
)
def test_report(spark, book_dir, name, condition, rows):
    assert_same_rows(all_queries()[name](spark, str(book_dir)).filter(condition), rows)


def test_feature_and_category_drift(spark):
    rows = [(JAN, 1.0, "x"), (JAN, 3.0, "y"), (FEB, 2.0, "x"), (FEB, None, "new")]
    features = table(spark, "snapshot_date date, amount double, kind string", rows)
    expected_psi = psi((0, 0.5), (1, 0.5))
    assert_same_rows(
        drift.feature_drift(features, ["amount"], JAN, n_bins=2),
        [("amount", FEB, 1, 0.5, expected_psi)],
    )
    assert_same_rows(
        drift.category_drift(features, ["kind"], JAN),
        [("kind", FEB, 2, 0.5, psi((0, 0.5), (0.5, 0)))],
    )


def test_information_value(spark):
    df = table(
        spark,
        "label int, amount double",
        [(1, 0.0), (1, 9.0), (0, 0.0), *[(0, 9.0)] * 3],
    )
    assert_same_rows(
        performance.information_value(df, ["amount"]),
        [("amount", 6, psi((0.5, 0.25), (0.5, 0.75)))],
    )


def test_new_model_version_resets_drift_baseline(spark):
    rows = [("m", "old", JAN, 0.9), ("m", "new", FEB, 0.5), ("m", "new", MAR, 0.1)]
    scores = table(
        spark,
        "model_id string, model_name string, snapshot_date date, score double",
        rows,
    )
    actual = drift.version_drift(scores).select("snapshot_date", "psi")
    assert_same_rows(actual, [(JAN, 0.0), (FEB, 0.0), (MAR, psi((1, 0), (0, 1)))])


def test_input_alignment(spark):
    applicants = [
        dict(age=99),
        dict(snapshot_date=FEB, age=20, occupation="Baker"),
        dict(snapshot_date=FEB),
    ]
    inputs = [
        (1, "m", "age", None, 40.0, 20.0, 5.0, 0.0),
        (2, "m", "occupation", "Baker", 0.0, 0.25, 0.0, 0.0),
        (3, "m", "retired_feature", None, 7.0, 2.0, 2.0, 0.0),
    ]
    models = raw_rows(spark, "model_bank", dict(model_name="m", train_date=FEB))
    columns = literal_table(spark, inputs, RAW_SCHEMAS["model_columns"])
    shift_df = compute_input_shift(
        sparse_rows(spark, FEATURE_STORE_SCHEMA, *applicants),
        models,
        columns,
        [JAN, FEB],
    )
    assert_same_rows(
        shift_df.select(
            "column_id", "in_store", "n_rows", "n_filled", "mean_input", "shift"
        ),
        [
            (1, True, 2, 1, 30.0, 2.0),
            (2, True, 2, 0, 0.5, 0.25),
            (3, False, 2, 0, 0.0, -1.0),
        ],
    )


def test_chart_series(spark):
    metrics = dict(
        auc=0.8, psi_vs_deployment=0.2, avg_predicted_prob=0.5, actual_default_rate=0.25
    )
    monitoring_df = sparse_rows(
        spark,
        MONITORING_SCHEMA,
        dict(model_id="m", auc_oot_at_training=0.9),
        dict(model_id="m", snapshot_date=MAR, auc_oot_at_training=0.7, **metrics),
        dict(model_id="n", snapshot_date=MAR, avg_predicted_prob=0.125),
    )
    assert_same_rows(
        monitoring.metric_series(monitoring_df).filter("point_no = 2"),
        [
            ("m", MAR, "auc", 2, 0.8, 0.9, 0.85, 0.85),
            ("m", MAR, "psi", 2, 0.2, None, 0.1, 0.25),
        ],
    )
    assert_same_rows(
        monitoring.calibration_series(monitoring_df),
        [
            ("m", JAN, None, None, None),
            ("m", MAR, 0.5, 0.25, 0.25),
            ("n", MAR, 0.125, 0.25, -0.125),
        ],
    )
