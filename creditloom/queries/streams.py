"""Queries that run each streaming job over all available loan book files and read the results from its sink."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.behaviour import monthly_summaries, packed_behaviour
from creditloom.operators.profiling import monthly_counts
from creditloom.queries.book import MONTHS, LoanBook
from creditloom.runtime.session import run_concurrently
from creditloom.runtime.workspace import new_workspace
from creditloom.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LEDGER, SOURCES
from creditloom.streaming import jobs


def _new_table_path(spark: SparkSession) -> str:
    return new_workspace(spark, "stream-table")


def _run_stream_job(spark: SparkSession, job: jobs.StreamJob) -> DataFrame:
    return job.catch_up(new_workspace(spark, "stream-checkpoint"))


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the four CSV streams into bronze and return row and customer counts per source and month."""
    extracts = LoanBook(spark, data_dir).as_csv()
    ingest_jobs = [
        jobs.ingest_bronze(
            extracts.stream(name, typed=False), MONTHS, _new_table_path(spark)
        )
        for name in SOURCES
    ]
    bronze_dfs = run_concurrently(
        spark, [partial(_run_stream_job, spark, job) for job in ingest_jobs]
    )
    return monthly_counts(dict(zip(SOURCES, bronze_dfs, strict=True)))


def stream_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct labels emitted from the ledger stream."""
    ledger = LoanBook(spark, data_dir).extracts.stream(LEDGER)
    return _run_stream_job(
        spark, jobs.emit_labels(ledger, MONTHS, _new_table_path(spark))
    )


def stream_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the attributes and financials streams into applicant profiles."""
    extracts = LoanBook(spark, data_dir).extracts
    job = jobs.join_profiles(
        extracts.stream(ATTRIBUTES),
        extracts.stream(FINANCIALS),
        MONTHS,
        _new_table_path(spark),
    )
    return _run_stream_job(spark, job)


def stream_clickstream_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest behaviour features for each customer."""
    clicks = LoanBook(spark, data_dir).extracts.stream(CLICKSTREAM)
    latest_df = _run_stream_job(
        spark, jobs.track_behaviour(clicks, MONTHS, _new_table_path(spark))
    )
    return latest_df.select("customer_id", "n_rows", "latest_date", *packed_behaviour())


def stream_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and worst delinquency for each loan."""
    ledger = LoanBook(spark, data_dir).extracts.stream(LEDGER)
    return _run_stream_job(
        spark, jobs.track_loans(ledger, MONTHS, _new_table_path(spark))
    )


def stream_champion_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the application stream with the champion model."""
    book = LoanBook(spark, data_dir)
    summaries_path = _new_table_path(spark)
    monthly_summaries(book.silver(CLICKSTREAM)).write.parquet(summaries_path)
    static_dfs = book.silver(FINANCIALS), spark.read.parquet(summaries_path)
    job = jobs.score_applications(
        book.extracts.stream(ATTRIBUTES),
        *static_dfs,
        book.champion_roster(),
        _new_table_path(spark)
    )
    return _run_stream_job(spark, job)


def stream_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly drift and alert status from the score log stream."""
    book = LoanBook(spark, data_dir)
    job = jobs.monitor_drift(
        book.extracts.stream("score_log"), book.raw("score_log"), _new_table_path(spark)
    )
    return _run_stream_job(spark, job)
