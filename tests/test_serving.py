"""Tests for scoring rules, model selection, the champion registry and monitoring."""

import math
import re
from datetime import date

import pytest

from creditloom.models.bank import ModelTables
from creditloom.models.registry import Registry
from creditloom.models.scoring import score_rows
from creditloom.models.selection import CHAMPION, resolve_models, selections
from creditloom.plans import serving
from creditloom.queries.book import MONTHS
from creditloom.runtime.small import literal_table
from creditloom.schemas import RAW_SCHEMAS
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    MAY,
    column,
    raw_rows,
    get_scan_filters,
    sparse_rows,
    table,
)


def make_model_bank_rows(spark, *models):
    fields = ["model_name", "train_date", "auc_train", "auc_test", "auc_oot"]
    return raw_rows(
        spark,
        "model_bank",
        *[dict(zip(fields, model, strict=True), intercept=0.5) for model in models]
    )


def test_scoring_rules(spark):
    columns = [
        (1, "m", "age", None, 30.0, 20.0, 10.0, 1.0),
        (2, "m", "occupation", "Baker", 0.0, 0.0, 0.0, 0.25),
        (3, "m", "occupation", None, 0.0, 0.0, 1.0, -0.25),
        (4, "m", "retired_feature", None, 99.0, 1.0, 2.0, 1.0),
    ]
    valid_tree = [
        (0, 1, 1, 1.0, None),
        (0, 2, None, None, -1.0),
        (0, 3, None, None, 1.0),
    ]
    malformed_trees = [
        (1, 1, 1, 1.0, None),
        (2, 1, 77, 0.0, 5.0),
        (3, 1, 1, None, 5.0),
        (4, 2, None, None, 5.0),
    ]
    bank = ModelTables(
        make_model_bank_rows(spark, ("m", JAN, 0.9, 0.9, 0.9)),
        literal_table(spark, columns, RAW_SCHEMAS["model_columns"]),
        literal_table(
            spark,
            [("m", *node) for node in valid_tree + malformed_trees],
            RAW_SCHEMAS["model_trees"],
        ),
    )
    margins = {
        (20, "Baker"): -0.75,
        (None, None): 1.75,
        (30, "baker"): 2.0,
        (2**31 - 1, ""): math.inf,
        (-(2**31), ""): -math.inf,
    }
    scores = score_rows(
        table(spark, "age int, occupation string", margins),
        bank.load(["m", "absent"]),
        [],
    )
    assert column(scores, "score") == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins.values()]
    )


def test_selection_rule(spark):
    models = make_model_bank_rows(
        spark,
        ("at the gap limit", JAN, 0.9, 0.8, 0.7),
        ("over the gap limit", JAN, 0.9001, 0.8, 0.9),
        ("worse overfitted", FEB, 1.0, 0.8, 0.7),
        ("better overfitted", FEB, 1.0, 0.7, 0.8),
        ("b", MAR, 0.8, 0.8, 0.80004),
        ("a", MAR, 0.8, 0.8, 0.8),
        ("unmeasured", MAR, None, None, None),
    )
    selected_models = (
        selections(models)
        .orderBy("train_date")
        .select("model_name", "n_eligible")
        .collect()
    )
    assert selected_models == [
        ("at the gap limit", 1),
        ("better overfitted", 0),
        ("a", 2),
    ]


def test_replacing_champion_requires_approval(spark, tmp_path):
    models = make_model_bank_rows(
        spark, ("first", FEB, 0.8, 0.8, 0.8), ("second", MAR, 0.9, 0.9, 0.9)
    )
    registry = Registry(spark, str(tmp_path))

    registry.select(models, JAN)
    assert registry.state() == {}
    registry.select(models, FEB)
    registry.select(models, MAR)
    assert registry.state() == {"champion": "first", "proposal": "second"}
    registry.select(models, MAR, promote=True, approved_on="2023-04-10")
    registry.select(models, FEB)
    assert registry.state() == {"champion": "second"}

    resolved = resolve_models(
        {CHAMPION: CHAMPION}, [JAN, FEB, APR, MAY], models, registry.history()
    )
    assert column(resolved.orderBy("snapshot_date"), "model_name") == [
        None,
        "first",
        "first",
        "second",
    ]


@pytest.fixture(scope="module")
def monitored(rough_book):
    """Build a mart with champion predictions and monitoring results from incremental runs, rerunning the last one."""
    mart = rough_book.mart_with_gold()
    bank = rough_book.bank()
    for months in (MONTHS[:3], MONTHS[3:-1], MONTHS[-1:], MONTHS[-1:]):
        roster = serving.Roster.resolve(
            bank, rough_book.promotions(), {CHAMPION: CHAMPION, "x": "absent"}, months
        )
        serving.publish_predictions(mart.features.read(), roster, mart.predictions)
        serving.monitor_models(mart, bank, [CHAMPION, "x"], months)
    return mart


def test_monitoring_reads_only_requested_and_first_nonempty_months(rough_book):
    predictions = rough_book.new_mart().predictions
    rows = [
        dict(model_id="m", snapshot_date=month) for month in (JAN, FEB, MAR, APR, MAY)
    ]
    predictions.replace(sparse_rows(rough_book.spark, predictions.schema, *rows))
    predictions.empty([("m", JAN)])
    df = serving.read_monitored_predictions(predictions, ["m", "absent"], [APR])
    assert sorted(column(df, "snapshot_date")) == [FEB, APR]
    assert set(re.findall(r"\d{4}-\d\d-01", get_scan_filters(df)["predictions"])) == {
        str(FEB),
        str(APR),
    }


def test_summary_writes_one_sorted_file_or_none_when_empty(rough_book, monitored):
    for _ in range(2):
        report = serving.write_summary(monitored)
        assert len(report.inputFiles()) == 1
        assert column(report, "snapshot_date") == sorted(
            column(monitored.monitoring.read(), "snapshot_date")
        )
    assert serving.write_summary(rough_book.new_mart()).inputFiles() == []
