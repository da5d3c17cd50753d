from collections import Counter
from datetime import date

import numpy as np
import pytest

from creditloom.operators.training_sets import SplitRule, TrainingWindows, assign_splits
from creditloom.queries import preparation
from creditloom.queries.definitions import sql_definitions
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def labelled(spark):
    """Return labelled rows, a third of which are exact duplicates with null IDs."""
    return spark.range(3001).selectExpr(
        "if(id % 3 = 0, NULL, lpad(id, 4, '0')) AS loan_id",
        "loan_id AS customer_id",
        "DATE'2024-01-01' AS label_snapshot_date",
        "int(id % 3 > 0 AND id % 4 = 0) AS label",
        "if(id % 3 > 0 AND id > 2800, 'oot', 'train_test') AS period",
    )


def assert_quotas(rows, test_share=0.2, n_folds=3):
    for label in (0, 1):
        split_counts = Counter(row.split for row in rows if row.label == label)
        fold_counts = Counter(
            row.fold for row in rows if row.label == label and row.split == "train"
        )
        assert split_counts["test"] == int(
            (split_counts["train"] + split_counts["test"]) * test_share + 0.5
        )
        assert sorted(fold_counts) == list(range(n_folds))
        assert max(fold_counts.values()) - min(fold_counts.values()) <= 1
    assert all(row.fold is None for row in rows if row.split != "train")


def test_training_window_boundaries():
    windows = TrainingWindows(date(2024, 9, 1))
    assert (windows.train_test_start, windows.train_test_end) == (
        date(2023, 7, 1),
        date(2024, 6, 30),
    )
    assert (windows.oot_start, windows.oot_end) == (date(2024, 7, 1), date(2024, 8, 31))


def test_splits_are_stratified_and_uncorrelated_with_loan_id(labelled):
    rows = assign_splits(labelled).collect()
    assert_quotas(rows)
    assert all((row.split == "oot") == (row.period == "oot") for row in rows)
    assert len({(row.period, row.row_no) for row in rows}) == len(rows)
    in_time = [
        (int(row.loan_id), row.split == "test")
        for row in rows
        if row.loan_id and row.period != "oot"
    ]
    assert abs(np.corrcoef(np.transpose(in_time))[0, 1]) < 0.1


def test_splits_respect_split_rule_and_are_independent_of_partitioning(labelled):
    assert_same_rows(
        assign_splits(labelled.repartition(7).sortWithinPartitions("label")),
        assign_splits(labelled),
    )
    assert_quotas(
        assign_splits(
            labelled, SplitRule(test_share=0.35, n_folds=5, seed=1)
        ).collect(),
        0.35,
        5,
    )


def test_split_and_fold_queries_are_consistent_and_cover_training_set(spark, rough_dir):
    splits = preparation.stratified_split(spark, rough_dir)
    folds = preparation.stratified_folds(spark, rough_dir)
    training_set = run_sql(sql_definitions()["training_set"], rough_dir)
    assert_same_rows(splits.drop("split"), training_set.select(splits.columns[:-1]))
    assert_same_rows(
        folds.drop("fold"), splits.filter("period = 'train_test'").drop("period")
    )
    assert_quotas(folds.collect())
