"""Test that streaming jobs match their batch results after out-of-order input and a mid-batch restart."""

import itertools

import pytest

from creditloom.operators.behaviour import monthly_summaries, packed_behaviour
from creditloom.queries.book import MONTHS
from creditloom.queries.definitions import sql_definitions
from creditloom.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LEDGER
from creditloom.sources.extracts import Extracts
from creditloom.streaming import jobs
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def replay(spark, rough_book, tmp_path, monkeypatch):
    """Return a runner that streams tables as three CSV micro-batches.

    After two batches, the second commit is deleted from the checkpoint to simulate a mid-batch failure.
    """
    monkeypatch.setattr("creditloom.streaming.sinks.BATCHES_PER_MERGE", 2)

    def run(make_job, *table_names):
        source = Extracts(spark, str(tmp_path / "arrivals"), single_line=())
        checkpoint = tmp_path / "checkpoint"

        def write_and_process_batches(*batch_ids):
            for name, batch_id in itertools.product(table_names, batch_ids):
                batch_df = rough_book.raw(name).filter(f"pmod(hash(*), 3) = {batch_id}")
                source.file_format.writer(batch_df).mode("append").save(
                    source.path(name)
                )
            streams = [source.stream(name, files_per_batch=1) for name in table_names]
            return make_job(*streams, str(tmp_path / "table")).catch_up(str(checkpoint))

        write_and_process_batches(0, 1)
        for commit_file in [
            *checkpoint.glob("commits/1*"),
            *checkpoint.glob("commits/.1*"),
        ]:
            commit_file.unlink()
        return write_and_process_batches(2)

    return run


@pytest.fixture
def expected(rough_dir):
    return lambda name: run_sql(sql_definitions()[name], rough_dir)


def test_bronze_ingestion_matches_batch(replay, expected):
    bronze_df = replay(
        lambda df, path: jobs.ingest_bronze(df, MONTHS, path), ATTRIBUTES
    )
    assert_same_rows(bronze_df, expected("bronze_attributes_ingest"))


def test_labels_match_batch(replay, expected):
    labels_df = replay(
        lambda ledger, path: jobs.emit_labels(ledger, MONTHS, path), LEDGER
    )
    assert_same_rows(labels_df, expected("stream_label_store"))


def test_profile_join_matches_batch(replay, expected):
    profiles_df = replay(
        lambda left, right, path: jobs.join_profiles(left, right, MONTHS, path),
        ATTRIBUTES,
        FINANCIALS,
    )
    assert_same_rows(profiles_df, expected("stream_profile_join"))


def test_clickstream_stats_match_batch(replay, expected):
    stats_df = replay(
        lambda clicks, path: jobs.track_behaviour(clicks, MONTHS, path), CLICKSTREAM
    )
    packed_df = stats_df.select(
        "customer_id", "n_rows", "latest_date", *packed_behaviour()
    )
    assert_same_rows(packed_df, expected("stream_clickstream_stats"))


def test_loan_status_matches_batch(replay, expected):
    status_df = replay(
        lambda ledger, path: jobs.track_loans(ledger, MONTHS, path), LEDGER
    )
    assert_same_rows(status_df, expected("stream_loan_status"))


def test_champion_scoring_matches_batch(replay, expected, rough_book):
    roster = rough_book.champion_roster()
    static_dfs = rough_book.silver(FINANCIALS), monthly_summaries(
        rough_book.silver(CLICKSTREAM)
    )
    predictions_df = replay(
        lambda df, path: jobs.score_applications(df, *static_dfs, roster, path),
        ATTRIBUTES,
    )
    assert_same_rows(predictions_df, expected("stream_champion_scoring"))


def test_score_drift_matches_batch(replay, expected, rough_book):
    drift_df = replay(
        lambda scores, path: jobs.monitor_drift(
            scores, rough_book.raw("score_log"), path
        ),
        "score_log",
    )
    assert_same_rows(drift_df, expected("stream_score_drift"))


def test_drift_reports_volume_for_model_without_baseline(
    rough_book, expected, tmp_path
):
    batch_rows = expected("stream_score_drift").to_pylist()
    new_model_id = batch_rows[0]["model_id"]
    baseline_df = rough_book.raw("score_log")
    job = jobs.monitor_drift(
        rough_book.extracts.stream("score_log"),
        baseline_df[baseline_df.model_id != new_model_id],
        f"{tmp_path}/table",
    )
    expected_rows = [
        row | {"psi": None, "alert": None} if row["model_id"] == new_model_id else row
        for row in batch_rows
    ]
    assert_same_rows(
        job.catch_up(f"{tmp_path}/checkpoint"),
        [tuple(row.values()) for row in expected_rows],
    )


def test_sink_is_readable_while_query_is_active(rough_book, expected, tmp_path):
    job = jobs.track_loans(
        rough_book.extracts.stream(LEDGER), MONTHS, str(tmp_path / "table")
    )
    query = job.start(str(tmp_path / "checkpoint"), every="1 second")
    try:
        query.processAllAvailable()
        assert_same_rows(job.read(), expected("stream_loan_status"))
    finally:
        query.stop()
