import statistics

import pytest

from creditloom.operators.behaviour import monthly_behaviour, summarise_behaviour
from creditloom.operators.features import feature_store
from creditloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEATURE_STORE_SCHEMA,
    FINANCIALS,
    SILVER_SCHEMAS,
)
from tests.support import (
    FEB,
    JAN,
    MAR,
    assert_same_rows,
    column,
    get_executed_plan,
    sparse_rows,
)


def make_clicks(spark, *rows):
    return sparse_rows(spark, SILVER_SCHEMAS[CLICKSTREAM], *rows)


def build_features(spark, attributes, financials=(), clicks=()):
    return feature_store(
        sparse_rows(spark, SILVER_SCHEMAS[ATTRIBUTES], *attributes),
        sparse_rows(spark, SILVER_SCHEMAS[FINANCIALS], *financials),
        make_clicks(spark, *clicks),
    )


def test_features_exclude_clicks_after_application_date(spark):
    clicks = [
        dict(snapshot_date=JAN, fe_1=10, fe_2=5),
        dict(snapshot_date=FEB, fe_1=20),
        dict(snapshot_date=MAR, fe_1=99),
    ]
    [row] = build_features(spark, [{"snapshot_date": FEB}], clicks=clicks).collect()
    assert (row.fe_1_mean, row.fe_1_std, row.fe_1_latest, row.has_clickstream) == (
        15,
        pytest.approx(50**0.5),
        20,
        1,
    )
    assert (row.fe_2_mean, row.fe_2_std, row.fe_2_latest) == (5, None, None)


def test_latest_measures_come_from_one_row(spark):
    clicks = make_clicks(
        spark, dict(fe_2=9, fe_3=9), dict(fe_1=-1, fe_3=8), dict(fe_1=-1, fe_2=0)
    )
    latest = summarise_behaviour(clicks, "customer_id").select(
        "fe_1_latest", "fe_2_latest", "fe_3_latest"
    )
    assert latest.collect() == [(-1, 0, None)]


def test_duplicate_join_keys_fan_out_and_null_keys_do_not_match(spark):
    attributes = [{}, {}, {"customer_id": None}]
    financials = [
        dict(num_of_loan=3, credit_history_months=24),
        dict(num_of_loan=3),
        dict(customer_id=None, num_of_loan=1),
    ]
    features = build_features(
        spark, attributes, financials, clicks=[dict(customer_id=None, fe_1=1)]
    )
    assert features.schema.simpleString() == FEATURE_STORE_SCHEMA.simpleString()
    assert_same_rows(
        features.select("customer_id", "loans_per_credit_year", "has_clickstream"),
        [("c1", 1.5, 0), ("c1", 6.0, 0)] * 2 + [(None, None, 0)],
    )


def test_stddev_is_numerically_stable_near_int_max(spark):
    int_max = 2**31 - 1
    by_month = {
        JAN: [int_max, int_max - 1, int_max - 1],
        FEB: [int_max - 2] * 7,
        MAR: [int_max] * 13,
    }
    rows = [
        dict(snapshot_date=month, fe_1=int_max - 4, fe_2=value)
        for month in by_month
        for value in by_month[month]
    ]
    clicks = make_clicks(spark, *rows)
    expected = pytest.approx(statistics.stdev(row["fe_2"] for row in rows), rel=1e-6)

    running_stats = monthly_behaviour(clicks).orderBy("snapshot_date")
    assert column(running_stats, "fe_1_std") == [0, 0, 0]
    assert column(running_stats, "fe_2_std")[-1] == expected
    assert summarise_behaviour(clicks, "customer_id").select(
        "fe_1_std", "fe_2_std"
    ).first() == (0, expected)


def test_salting_hot_keys_does_not_change_features(rough_book):
    silver = [
        rough_book.silver(name).repartition(5)
        for name in (ATTRIBUTES, FINANCIALS, CLICKSTREAM)
    ]
    salted_df = feature_store(*silver, rows_per_task=1)
    assert "_left_slice" in get_executed_plan(salted_df)
    assert_same_rows(salted_df, rough_book.features())


def test_large_clickstream_is_partially_aggregated_before_shuffle(
    rough_book, monkeypatch
):
    clicks = rough_book.silver(CLICKSTREAM)
    single_shuffle_df = monthly_behaviour(clicks)
    monkeypatch.setattr("creditloom.runtime.small.input_bytes", lambda df: 2**27)
    preaggregated_df = monthly_behaviour(clicks)
    assert get_executed_plan(single_shuffle_df).count("Exchange") == 1
    assert (
        "partial_var_pop"
        in get_executed_plan(preaggregated_df).rpartition("Exchange")[2]
    )
    assert_same_rows(preaggregated_df, single_shuffle_df)
