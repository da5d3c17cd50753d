"""Build and maintain the bronze, silver and gold tables. Results are read back from storage."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditloom.operators.cleaning import CLEANERS
from creditloom.operators.features import APPLICATION_KEYS, packed_features
from creditloom.plans import corrections, datamart
from creditloom.plans.feed import ACCEPTED, QUARANTINE, FeedStore
from creditloom.queries.book import (
    FIRST_MONTH,
    LAST_MONTH,
    MONTHS,
    SECOND_YEAR,
    LoanBook,
)
from creditloom.runtime.small import literal_table
from creditloom.runtime.workspace import materialize, new_workspace
from creditloom.schemas import (
    ATTRIBUTES,
    BOOLEAN,
    CLICKSTREAM,
    DATE,
    FINANCIALS,
    LEDGER,
    SOURCES,
    TEXT,
    schema_of,
)

# Rows received on or after this date are late: they missed the loan book's last monthly run.
YEAR_END_CLOSE = date(2025, 1, 1)


def datamart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all ten tables for all months from CSV and return row and customer counts per table and month."""
    book = LoanBook(spark, data_dir)
    return datamart.backfill(book.as_csv(), book.new_mart(), FIRST_MONTH, LAST_MONTH)


def datamart_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the earlier months, load the last month incrementally and return its stored features."""
    book = LoanBook(spark, data_dir)
    sources, mart = book.as_csv(), book.new_mart()
    datamart.build_months(sources, mart, MONTHS[:-1])
    datamart.refresh_month(sources, mart, LAST_MONTH)
    return mart.features.read_months([LAST_MONTH]).select(
        *APPLICATION_KEYS, *packed_features()
    )


def label_mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the label store from ledger CSVs and return monthly row counts, label counts and default rates."""
    book = LoanBook(spark, data_dir)
    return datamart.backfill_labels(
        book.as_csv([LEDGER]), book.new_mart(), FIRST_MONTH, LAST_MONTH
    )


def _ingest_bronze(book: LoanBook, source: str) -> DataFrame:
    mart = book.new_mart()
    datamart.ingest(book.extracts, mart, source, FIRST_MONTH, LAST_MONTH)
    return mart.bronze[source].read().select(book.raw(source).columns)


def bronze_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ledger's monthly snapshots into bronze as raw CSV."""
    return _ingest_bronze(LoanBook(spark, data_dir), LEDGER)


def bronze_attributes_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest applicants' raw personal records into bronze as CSV, preserving all text."""
    return _ingest_bronze(LoanBook(spark, data_dir), ATTRIBUTES)


def _build_silver(book: LoanBook, source: str) -> DataFrame:
    table = book.new_mart().silver[source]
    table.replace_months(book.silver(source), MONTHS)
    return table.read()


def silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver ledger with month on book, missed instalments and days past due."""
    return _build_silver(LoanBook(spark, data_dir), LEDGER)


def silver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of applicants' cleaned age and occupation, with PII removed."""
    return _build_silver(LoanBook(spark, data_dir), ATTRIBUTES)


def silver_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of applicants' cleaned financial records."""
    return _build_silver(LoanBook(spark, data_dir), FINANCIALS)


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the clickstream into bronze as CSV, then build its typed silver table."""
    book = LoanBook(spark, data_dir)
    mart = book.new_mart()
    mart.land(CLICKSTREAM, book.raw(CLICKSTREAM), MONTHS)
    mart.clean(CLICKSTREAM, MONTHS)
    return mart.silver[CLICKSTREAM].read()


def gold_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label store, which flags whether each loan was 30 days past due in its sixth month on book."""
    book = LoanBook(spark, data_dir)
    table = book.new_mart().labels
    table.replace_months(book.labels(), MONTHS)
    return table.read()


def gold_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the point-in-time feature store as flat columns and return it with numeric features packed into arrays."""
    book = LoanBook(spark, data_dir)
    table = book.new_mart().features
    table.replace_months(book.features(), MONTHS)
    return table.read().select(*APPLICATION_KEYS, *packed_features())


def attribute_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the broker feed and return the status and parsed fields of every accepted or quarantined line."""
    store = FeedStore(spark, new_workspace(spark, "feed"))
    store.load(LoanBook(spark, data_dir).raw("attribute_feed"))
    return store.read(ACCEPTED, QUARANTINE).drop("line_text")


def prediction_store_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the initial scoring run and then any reruns for each model and month, and return the stored scores."""
    store = corrections.ScoreStore(spark, new_workspace(spark, "scores"))
    store.apply_runs(LoanBook(spark, data_dir).raw("score_log"))
    return store.read()


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ledger in yearly batches by ``received_at`` and return the current row per loan and date."""
    ledger = LoanBook(spark, data_dir).raw(LEDGER)
    current = corrections.CurrentLedger(spark, new_workspace(spark, "ledger"))
    arrived_since = [
        lit(True),
        *[col("received_at") >= day for day in (SECOND_YEAR, YEAR_END_CLOSE)],
        lit(False),
    ]
    for batch_index, (since_start, since_end) in enumerate(pairwise(arrived_since)):
        current.merge(
            ledger.filter(since_start & ~since_end), delivery_id=str(batch_index)
        )
    return current.table.read()


def late_rows_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold months made stale by rows received since year-end close; return all months' before/after totals."""
    book = LoanBook(spark, data_dir)
    mart = book.new_mart()
    source_dfs = {name: book.monthly(name) for name in SOURCES}
    is_late = col("received_at") >= YEAR_END_CLOSE

    silver_at_close = {
        name: CLEANERS[name](source_dfs[name].filter(~is_late)) for name in SOURCES
    }
    corrections.rebuild_gold(
        mart, corrections.GoldMonths(MONTHS, MONTHS), silver_at_close
    )
    totals_before = materialize(corrections.gold_totals(mart))

    stale_months = corrections.find_stale_months(
        {name: source_dfs[name].filter(is_late) for name in SOURCES}, MONTHS
    )
    corrections.rebuild_gold(
        mart, stale_months, {name: book.silver(name) for name in SOURCES}
    )

    join_keys = ["table_name", "snapshot_date"]
    rebuilt_months = {
        "label_store": stale_months.labels,
        "feature_store": stale_months.features,
    }
    grid = literal_table(
        spark,
        [
            (table, month, month in rebuilt_months[table])
            for table in rebuilt_months
            for month in MONTHS
        ],
        schema_of(table_name=TEXT, snapshot_date=DATE, rebuilt=BOOLEAN),
    )
    return (
        grid.join(totals_before.alias("before"), join_keys, "left")
        .join(corrections.gold_totals(mart).alias("after"), join_keys, "left")
        .selectExpr(
            *grid.columns,
            "coalesce(before.n_rows, 0) AS rows_before",
            "coalesce(after.n_rows, 0) AS rows_after",
            "before.mean AS mean_before",
            "after.mean AS mean_after",
        )
    )
