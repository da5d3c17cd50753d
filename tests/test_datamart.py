import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from creditloom.plans import datamart
from creditloom.plans.corrections import (
    CurrentLedger,
    GoldMonths,
    ScoreStore,
    find_stale_months,
)
from creditloom.plans.datamart import DataMart
from creditloom.plans.feed import ACCEPTED, QUARANTINE, FeedStore
from creditloom.queries.definitions import sql_definitions
from creditloom.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LEDGER
from tests.support import (
    APR,
    AUG,
    FEB,
    JAN,
    JUL,
    MAR,
    assert_same_rows,
    get_executed_plan,
    raw_rows,
    run_sql,
    get_scan_filters,
)


@pytest.fixture(scope="module")
def sources(rough_book):
    return rough_book.as_csv()


@pytest.fixture(scope="module")
def backfilled(spark, sources, tmp_path_factory):
    mart = DataMart(spark, str(tmp_path_factory.mktemp("mart")))
    datamart.backfill(sources, mart, JAN, AUG)
    return mart


def data_files(mart):
    return set(Path(mart.root).rglob("part-*"))


def assert_same_marts(mart, expected):
    for name, table in mart.data_tables().items():
        assert_same_rows(table.read(), expected.data_tables()[name].read())


def test_refresh_matches_backfill_and_preserves_other_partitions(
    spark, sources, backfilled, tmp_path
):
    mart = DataMart(spark, str(tmp_path))
    datamart.backfill(sources, mart, JAN, JUL)
    existing_files = data_files(mart)

    counts = [datamart.refresh_month(sources, mart, "2023-08-01") for _ in range(2)]
    assert counts[0] == counts[1]
    assert (
        counts[0]["gold/feature_store"]
        == backfilled.features.read_months([AUG]).count()
        > 0
    )
    assert existing_files < data_files(mart)
    assert_same_marts(mart, backfilled)


def test_interrupted_backfill_resumes_from_incomplete_table(
    spark, sources, backfilled, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    mart = DataMart(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(mart, "build_features", raise_interrupted)
        datamart.backfill(sources, mart, JAN, AUG, run_id="first")
    completed_files = data_files(mart)

    datamart.backfill(sources, mart, JAN, AUG, run_id="first")
    assert completed_files < data_files(mart)
    assert_same_marts(mart, backfilled)


def test_invalid_dates_write_no_output(spark, sources, tmp_path):
    mart = DataMart(spark, str(tmp_path))
    for invalid_date in ("2023-13-01", "01/02/2023", "2023-02-15"):
        with pytest.raises(ValueError):
            datamart.refresh_month(sources, mart, invalid_date)
    assert datamart.backfill(sources, mart, MAR, JAN).isEmpty()
    assert not list(tmp_path.iterdir())


def test_reads_use_pruning_and_predicate_pushdown(backfilled, rough_book):
    assert "PartitionFilters: [snapshot_date" in get_executed_plan(
        backfilled.features.read_months([JAN, FEB])
    )
    assert "ssn" not in get_executed_plan(rough_book.features())
    assert "loan_amt" not in get_executed_plan(rough_book.labels())
    assert "EqualTo(installment_num,6)" in get_scan_filters(rough_book.labels())[LEDGER]


def test_clickstream_is_filtered_and_aggregated_before_joins(rough_book):
    training_df = rough_book.training_rows()
    assert (
        max(re.findall(r"\d{4}-\d\d-01", get_scan_filters(training_df)[CLICKSTREAM]))
        == "2024-02-01"
    )
    plan_above_scan = re.split(
        r"FileScan parquet \[[^]]*fe_1#", get_executed_plan(training_df)
    )[0]
    assert "partial_var_pop" in plan_above_scan.rpartition("Join")[2]


def test_older_scoring_run_does_not_overwrite_newer_run(spark, tmp_path):
    def make_runs(*run_dates):
        rows = (
            dict(model_id="m", snapshot_date=month, scored_at=datetime(2023, 3, day))
            for month, day in run_dates
        )
        return raw_rows(spark, "score_log", *rows)

    store = ScoreStore(spark, str(tmp_path / "scores"))
    store.apply_runs(make_runs((JAN, 5), (JAN, 5), (JAN, 2), (FEB, 2)))
    store.apply_runs(make_runs((JAN, 3), (FEB, 3)))
    assert_same_rows(store.read(), make_runs((JAN, 5), (JAN, 5), (FEB, 3)))


def test_late_clicks_make_all_later_feature_months_stale(spark):
    late_arrivals = {
        LEDGER: raw_rows(
            spark, LEDGER, {"snapshot_date": FEB}, {"snapshot_date": MAR.replace(day=2)}
        ),
        ATTRIBUTES: raw_rows(spark, ATTRIBUTES),
        FINANCIALS: raw_rows(spark, FINANCIALS, {"snapshot_date": JAN}),
        CLICKSTREAM: raw_rows(
            spark, CLICKSTREAM, {"snapshot_date": MAR}, {"snapshot_date": None}
        ),
    }
    assert find_stale_months(late_arrivals, [JAN, FEB, MAR, APR]) == GoldMonths(
        labels=[FEB], features=[JAN, MAR, APR]
    )


def test_ledger_upsert_is_idempotent_and_order_independent(
    spark, rough_book, rough_dir, tmp_path
):
    ledger_df = rough_book.raw(LEDGER)
    current_ledger = CurrentLedger(spark, str(tmp_path))
    for batch_id in (1, 0, 1):
        current_ledger.merge(
            ledger_df.filter(f"day(received_at) % 2 = {batch_id}"),
            delivery_id=str(batch_id),
        )

    assert_same_rows(
        current_ledger.table.read(),
        run_sql(sql_definitions()["ledger_upsert"], rough_dir),
    )
    null_key_df = ledger_df.filter("loan_id IS NULL OR snapshot_date IS NULL")
    assert_same_rows(
        spark.read.parquet(current_ledger.quarantine_path).drop("delivery_id"),
        null_key_df,
    )


def test_quarantine_preserves_raw_text_of_rejected_lines(spark, rough_book, tmp_path):
    lines_df = rough_book.raw("attribute_feed")
    store = FeedStore(spark, str(tmp_path))
    store.load(lines_df)
    rejected_df = store.read(QUARANTINE)
    assert Counter(row.status for row in rejected_df.collect()).keys() == {
        "malformed",
        "bad_date",
    }
    assert rejected_df.select(*lines_df.columns).exceptAll(lines_df).isEmpty()

    accepted_ids = [row.line_id for row in store.read(ACCEPTED).collect()]
    store.load(lines_df.filter(lines_df.line_id.isin(accepted_ids)))
    assert store.read(QUARANTINE).isEmpty()
    assert store.read(ACCEPTED).count() == len(accepted_ids)
