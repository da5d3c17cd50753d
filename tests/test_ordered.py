"""Check ranks, quantiles and AUC against brute-force results, with groups spanning multiple range partitions."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from creditloom.functions.governance import governance_status
from creditloom.operators.drift import score_drift
from creditloom.operators.ordered import exact_quantiles, labelled_auc, with_rank
from tests.support import FEB, JAN, column, pairwise_auc, table

RNG = np.random.default_rng(3)
GROUPS = {
    "smooth": RNG.normal(size=700),
    "tied": RNG.integers(0, 4, 500) / 10,
    "one third equal": np.where(RNG.random(600) < 1 / 3, 0.25, RNG.random(600)),
    "single": np.array([0.7]),
    "pair": np.array([1.0, 2.0]),
}


@pytest.fixture(scope="module")
def many_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "13")
    return session


def test_quantiles_match_numpy(many_ranges):
    rows = [
        (name, value) for name, values in GROUPS.items() for value in [*values, None]
    ] + [("empty", None)]
    probabilities = [
        Fraction(0),
        Fraction(1, 10),
        Fraction(1, 2),
        Fraction(99, 100),
        Fraction(1),
    ]
    actual = exact_quantiles(
        table(many_ranges, "name string, x double", rows), "name", "x", probabilities
    ).collect()

    assert {row.name for row in actual} == set(GROUPS)
    for row in actual:
        assert row.n_values == len(GROUPS[row.name])
        assert row.quantiles == pytest.approx(
            np.quantile(GROUPS[row.name], [float(q) for q in probabilities])
        )


def test_auc_matches_pairwise_reference(many_ranges):
    labels = {
        name: (RNG.random(len(values)) < 0.3 + values / 4).astype(int)
        for name, values in GROUPS.items()
    }
    rows = [
        (name, *pair)
        for name in GROUPS
        for pair in zip(GROUPS[name], labels[name], strict=True)
    ]
    rows += [
        (None, 0.1, 0),
        (None, 0.4, 0),
        (None, 0.4, 1),
        (None, 0.8, 1),
        (None, None, 1),
    ]
    actual = labelled_auc(
        table(many_ranges, "name string, score double, label int", rows), ["name"]
    )

    expected = {name: pairwise_auc(GROUPS[name], labels[name]) for name in GROUPS} | {
        None: 0.875
    }
    assert dict(actual.select("name", "auc").collect()) == pytest.approx(expected)


def test_ranks_are_consecutive_with_many_ties(many_ranges):
    df = many_ranges.range(3000, numPartitions=9).selectExpr(
        "id % 2 AS side", "if(id % 3 = 0, 50, id % 97) AS x"
    )
    ranked = with_rank(df, "side", ["x"]).orderBy("side", "rank").collect()
    assert [row.rank for row in ranked] == [*range(1500)] * 2
    assert [(row.side, row.x) for row in ranked] == sorted(df.collect())
    assert {row.group_size for row in ranked} == {1500}


@pytest.mark.parametrize("name", ["smooth", "tied", "single"])
def test_psi_matches_numpy(many_ranges, name):
    baseline = GROUPS[name]
    current = GROUPS["one third equal"]
    rows = [("m", JAN, score) for score in baseline] + [
        ("m", FEB, score) for score in current
    ]
    drift = score_drift(
        table(many_ranges, "model_id string, snapshot_date date, score double", rows)
    )

    edges = [-np.inf, *np.quantile(baseline, np.arange(1, 10) / 10), np.inf]
    p_base, p_curr = (
        np.histogram(scores, edges)[0] / len(scores) + 1e-6
        for scores in (baseline, current)
    )
    expected = np.sum((p_curr - p_base) * np.log(p_curr / p_base))
    assert column(drift.orderBy("snapshot_date"), "psi") == [0, pytest.approx(expected)]


def test_governance_status_at_thresholds(spark):
    expected_statuses = {
        (0.85, 0.80, 0.10): "ok",
        (0.84, None, 0.0): "watch",
        (0.84, 0.84, 0.0): "retrain",
        (0.90, 0.90, 0.25): "watch",
        (None, None, 0.26): "retrain",
        (None, 0.80, 0.0): "ok",
    }
    metrics = table(spark, "auc double, previous double, psi double", expected_statuses)
    status = governance_status(col("auc"), col("previous"), col("psi"))
    assert column(metrics.withColumn("status", status), "status") == list(
        expected_statuses.values()
    )
