"""The approximate queries stay within their error bounds of the exact answers."""

import math

import numpy as np
import pytest

from creditloom.operators.performance import compute_performance_metrics, approx_auc
from creditloom.queries import features, quality, scores
from creditloom.queries.definitions import sql_definitions
from creditloom.schemas import NUMERIC_FEATURES
from tests.support import run_sql


def run_reference_sql(name, data_dir):
    return run_sql(sql_definitions()[name], data_dir).to_pandas()


def assert_near_in_rank(estimate, values, q, rel_tol=1e-9):
    ordered, n = np.sort(values), len(values)
    low = ordered[max(math.floor((q - 0.001) * n), 1) - 1]
    high = ordered[min(math.ceil((q + 0.001) * n) + 1, n) - 1]
    assert low - rel_tol * abs(low) <= estimate <= high + rel_tol * abs(high)


def test_approx_customer_counts(spark, medium_dir):
    rows = run_reference_sql("source_rows", medium_dir).dropna(subset="snapshot_date")
    rows["month"] = [day.replace(day=1) for day in rows.snapshot_date]
    estimates = quality.approx_customer_counts(spark, medium_dir).collect()

    assert len(estimates) == rows.groupby(["table_name", "month"]).ngroups
    for estimate in estimates:
        to_date = rows[
            (rows.table_name == estimate.table_name)
            & (rows.month <= estimate.month_start)
        ]
        in_month = to_date[to_date.month == estimate.month_start]
        assert estimate.n_rows == len(in_month)
        assert estimate.approx_customers == pytest.approx(
            in_month.customer_id.nunique(), rel=0.05, abs=2
        )
        assert estimate.approx_customers_to_date == pytest.approx(
            to_date.customer_id.nunique(), rel=0.05, abs=2
        )


def test_approx_feature_quantiles(spark, medium_dir):
    values = dict(
        list(
            run_reference_sql("feature_values", medium_dir)
            .dropna(subset="number")
            .groupby("feature")
            .number
        )
    )
    estimates = features.approx_feature_quantiles(spark, medium_dir).collect()

    assert sorted(row.feature for row in estimates) == sorted(NUMERIC_FEATURES)
    for row in estimates:
        series = values[row.feature]
        assert (row.n_values, row.min_value, row.max_value) == pytest.approx(
            (len(series), series.min(), series.max())
        )
        for q, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert_near_in_rank(estimate, series, q)


def test_approx_population_stability(spark, medium_dir):
    logged = dict(
        list(
            run_reference_sql("logged_scores", medium_dir)
            .groupby(["model_id", "snapshot_date"])
            .score
        )
    )
    estimates = scores.approx_population_stability(spark, medium_dir).collect()

    assert sorted((row.model_id, row.snapshot_date) for row in estimates) == sorted(
        logged
    )
    for row in estimates:
        baseline, current = (
            logged[row.model_id, row.baseline_date],
            logged[row.model_id, row.snapshot_date],
        )
        edges = [row[f"edge_{decile}"] for decile in range(1, 10)]
        for decile, edge in enumerate(edges, start=1):
            assert_near_in_rank(edge, baseline, decile / 10)
        p_base, p_curr = (
            np.histogram(s, [-np.inf, *edges, np.inf])[0] / len(s) + 1e-6
            for s in (baseline, current)
        )
        assert (row.n_scores, row.psi) == (
            len(current),
            pytest.approx(np.sum((p_curr - p_base) * np.log(p_curr / p_base))),
        )


def test_approx_roc_auc(spark, medium_dir):
    expected = (
        run_reference_sql("roc_auc", medium_dir)
        .query("cohort == 'all'")
        .set_index("model_id")
    )
    estimates = scores.approx_roc_auc(spark, medium_dir).collect()

    assert len(estimates) == len(expected)
    for model_id, *metrics in estimates:
        assert metrics == pytest.approx(
            list(expected.loc[model_id, ["n_pairs", "n_defaults", "auc"]]), abs=0.002
        )


def test_approx_auc_handles_tightly_clustered_scores(spark):
    outcomes = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 'crowded', 'spread') AS model_id",
        "if(id % 2 = 0, 0.3D + id * 1e-12, id / 4000) AS score",
        "int(pmod(hash(id), 4000) < id) AS n_bad",
        "1 - n_bad AS n_good",
    )
    expected = dict(
        compute_performance_metrics(outcomes, ["model_id"])
        .select("model_id", "auc")
        .collect()
    )
    assert expected["crowded"] > 0.7
    assert dict(
        approx_auc(outcomes).select("model_id", "approx_auc").collect()
    ) == pytest.approx(expected, abs=0.002)
