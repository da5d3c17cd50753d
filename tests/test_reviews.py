"""Tests for batched model scoring and live feature replay, using hand-computed cases."""

import math
from datetime import datetime

import pytest

from creditloom.models import scoring
from creditloom.models.bank import ModelTables
from creditloom.operators.cleaning import CLEANERS
from creditloom.operators.features import feature_store
from creditloom.operators.replay import replay_live_features, replay_differences
from creditloom.plans.serving import Roster
from creditloom.runtime.small import literal_table
from creditloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEATURE_STORE_SCHEMA,
    FINANCIALS,
    LABEL_STORE_SCHEMA,
    RAW_SCHEMAS,
)
from tests.support import (
    FEB,
    JAN,
    JUL,
    assert_same_rows,
    get_executed_plan,
    raw_rows,
    sparse_rows,
)


def sigmoid(margin):
    return 1 / (1 + math.exp(-margin))


@pytest.fixture(scope="module")
def bank(spark):
    """Build a small model bank.

    ``linear`` scores higher for higher interest rates and for bakers. ``tree`` has a margin of 2 when the interest
    rate is at least 20 and the age is at least 50.
    """
    columns = [
        (1, "linear", "interest_rate", None, 10.0, 10.0, 10.0, 1.0),
        (2, "linear", "occupation", "Baker", 0.0, 0.0, 1.0, 1.0),
        (3, "tree", "interest_rate", None, 10.0, 10.0, 10.0, 0.0),
        (4, "tree", "age", None, 60.0, 40.0, 10.0, 0.0),
        (5, "tree", "retired_feature", None, 0.0, -1.0, 1.0, 0.5),
    ]
    nodes = [
        (1, 3, 1.0, None),
        (2, None, None, -2.5),
        (3, 4, 1.0, None),
        (6, None, None, -1.5),
        (7, None, None, 1.5),
    ]
    records = [
        dict(model_name=name, model_type="forest", intercept=0.0)
        for name in ("linear", "tree", "stump")
    ]
    trees = [("stump", 0, 1, None, None, 0.0), *(("tree", 0, *node) for node in nodes)]
    return ModelTables(
        raw_rows(spark, "model_bank", *records),
        literal_table(spark, columns, RAW_SCHEMAS["model_columns"]),
        literal_table(spark, trees, RAW_SCHEMAS["model_trees"]),
    )


@pytest.fixture(scope="module")
def features(spark):
    """Build three feature rows with margins of 2, 2 and -1 under ``linear``, and 2, -1 and -2 under ``tree``."""
    return sparse_rows(
        spark,
        FEATURE_STORE_SCHEMA,
        dict(customer_id="a", interest_rate=20, occupation="Baker"),
        dict(customer_id="b", interest_rate=30, age=30),
        dict(customer_id=None, interest_rate=0, age=70),
    )


@pytest.fixture(scope="module")
def labels(spark):
    outcomes = [("a", 1), ("b", 0), ("b", 0), ("b", 1), (None, 1)]
    return sparse_rows(
        spark,
        LABEL_STORE_SCHEMA,
        *(dict(customer_id=c, label=y, snapshot_date=JUL) for c, y in outcomes)
    )


def test_linear_models_avoid_python_udfs_and_large_bank_is_scored_in_batches(
    bank, features, monkeypatch
):
    assert "Arrow" not in get_executed_plan(
        scoring.score_rows(features, bank.load(["linear"]), [])
    )
    unbatched = scoring.score_rows(features, bank.load(), ["customer_id"])
    monkeypatch.setattr(scoring, "NODES_PER_GROUP", 2)
    batched = scoring.score_rows(features, bank.load(), ["customer_id"])
    assert (
        get_executed_plan(unbatched).count("MapInArrow"),
        get_executed_plan(batched).count("MapInArrow"),
    ) == (1, 2)
    assert_same_rows(batched, unbatched)


def test_live_replay_drops_late_applications_and_defers_late_clicks(spark):
    late = {"received_at": datetime(2023, 2, 1)}
    rows_by_table = {
        ATTRIBUTES: [
            dict(occupation="Baker"),
            dict(occupation="Cook", **late),
            dict(customer_id="c2", **late),
            dict(snapshot_date=FEB, **late),
        ],
        FINANCIALS: [dict(interest_rate=5, **late)],
        CLICKSTREAM: [dict(fe_1=10), dict(fe_1=30, **late)],
    }
    sources = {
        name: raw_rows(spark, name, *rows) for name, rows in rows_by_table.items()
    }
    backfilled = feature_store(*(CLEANERS[name](df) for name, df in sources.items()))
    report = replay_differences(backfilled, replay_live_features(sources)).collect()
    assert len(report) == 2 * 87 and {
        row[2:] for row in report if row.snapshot_date == FEB
    } == {(1, 0, 0, 0, None)}
    jan_diffs = {row.feature: row[2:] for row in report if row.snapshot_date == JAN}
    assert jan_diffs["occupation"] == (2, 1, 0, 1, None)
    assert jan_diffs["interest_rate"] == jan_diffs["fe_1_std"] == (2, 1, 1, 0, None)
    assert (jan_diffs["fe_1_mean"], jan_diffs["fe_1_latest"]) == (
        (2, 1, 0, 1, 10.0),
        (2, 1, 0, 1, 20.0),
    )
    assert jan_diffs["age"] == (2, 1, 0, 0, None)
