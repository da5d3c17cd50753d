"""The data mart: bronze (raw CSV), silver (clean Parquet) and gold (labels and features), partitioned by month.

Months are processed together rather than in a loop, so any set of months is built in one pass over each input.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from creditloom import schemas
from creditloom.months import DateLike, is_on_dates, month_starts
from creditloom.operators.cleaning import CLEANERS
from creditloom.operators.features import feature_store
from creditloom.operators.labels import STANDARD_LABEL, LabelDefinition, label_store
from creditloom.operators.profiling import (
    monthly_counts,
    detect_numeric_columns,
    reconcile_columns,
)
from creditloom.operators.relational import enforce_schema, union_all, union_tagged
from creditloom.operators.skew import ROWS_PER_TASK, prefilter_for_split, plan_tasks
from creditloom.plans.progress import ProgressTracker
from creditloom.runtime.session import run_concurrently
from creditloom.runtime.small import report_grid, rough_row_count
from creditloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    DATE,
    DOUBLE,
    FINANCIALS,
    LEDGER,
    SOURCES,
    TEXT,
    schema_of,
)
from creditloom.sources.csv_files import with_snapshot_date
from creditloom.sources.extracts import Extracts
from creditloom.sources.tables import (
    BY_MODEL_AND_MONTH,
    PartitionedTable,
    RawTable,
    SchemaEvolvingTable,
)

log = logging.getLogger(__name__)


class DataMart:
    """The tables under one root directory and their build steps. Each step overwrites whole monthly partitions."""

    def __init__(
        self, spark: SparkSession, root: str, label: LabelDefinition = STANDARD_LABEL
    ):
        self.spark = spark
        self.root = root
        self.label = label
        self.bronze = {
            name: RawTable(spark, f"{root}/bronze/{name}", schemas.RAW_SCHEMAS[name])
            for name in SOURCES
        }
        classes = {
            name: SchemaEvolvingTable if name == FINANCIALS else PartitionedTable
            for name in SOURCES
        }
        self.silver = {
            name: classes[name](
                spark, f"{root}/silver/{name}", schemas.SILVER_SCHEMAS[name]
            )
            for name in SOURCES
        }
        gold = f"{root}/gold"
        self.labels = PartitionedTable(
            spark, f"{gold}/label_store", schemas.LABEL_STORE_SCHEMA
        )
        self.features = SchemaEvolvingTable(
            spark, f"{gold}/feature_store", schemas.FEATURE_STORE_SCHEMA
        )
        self.predictions = PartitionedTable(
            spark, f"{gold}/predictions", schemas.PREDICTIONS_SCHEMA, BY_MODEL_AND_MONTH
        )
        self.monitoring = PartitionedTable(
            spark, f"{gold}/monitoring", schemas.MONITORING_SCHEMA, BY_MODEL_AND_MONTH
        )

    def data_tables(self) -> dict[str, PartitionedTable]:
        """Return the ten tables that a build writes, keyed by path relative to the root."""
        tables = [
            *self.bronze.values(),
            *self.silver.values(),
            self.labels,
            self.features,
        ]
        return {table.path.removeprefix(f"{self.root}/"): table for table in tables}

    def land(self, name: str, source_df: DataFrame, months: Sequence[date]) -> None:
        """Copy source rows to bronze unchanged if their snapshot date exactly matches one of ``months``."""
        self.bronze[name].replace_months(with_snapshot_date(source_df), months)

    def clean(self, name: str, months: Sequence[date]) -> None:
        cleaned = CLEANERS[name](self.bronze[name].read_months(months))
        typed = self._type_new_columns(cleaned) if name == FINANCIALS else cleaned
        self.silver[name].replace_months(typed, months, clustered=True)

    def build_labels(
        self, months: Sequence[date], silver: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Build labels for the given months, using ``silver`` if provided and the stored silver layer otherwise."""
        loans = self._cleaned(LEDGER, silver).filter(is_on_dates(months))
        self.labels.replace_months(label_store(loans, self.label), months)

    def build_features(
        self, months: Sequence[date], silver: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Build features, with inputs as in :meth:`build_labels`. Clickstream after the last month is pruned."""
        if not months:
            return
        attributes = self._cleaned(ATTRIBUTES, silver).filter(is_on_dates(months))
        financials = self._cleaned(FINANCIALS, silver).filter(is_on_dates(months))
        clicks = self._cleaned(CLICKSTREAM, silver).filter(
            col("snapshot_date") <= max(months)
        )
        if len(months) == 1:
            # Prefilter, since one month's applicants account for a small fraction of the clickstream history.
            clicks = prefilter_for_split(clicks, attributes.select("customer_id"))
        self.features.replace_months(
            feature_store(attributes, financials, clicks), months
        )

    def progress(self, run_id: str | None) -> ProgressTracker:
        return ProgressTracker(self.spark, run_id and f"{self.root}/progress/{run_id}")

    def _type_new_columns(self, financials: DataFrame) -> DataFrame:
        """Infer types for new undeclared columns: double if all values are numeric, otherwise string.

        A column is omitted until it has values, and keeps its inferred type in later loads.
        """
        known = self.silver[FINANCIALS].added_columns()
        new = [
            name
            for name in schemas.find_undeclared_columns(financials.columns)
            if name not in known
        ]
        types = {
            name: DOUBLE if numeric else TEXT
            for name, numeric in detect_numeric_columns(financials, new).items()
        }
        return enforce_schema(
            financials, schema_of(**types), also=financials.drop(*new).columns
        )

    def _cleaned(self, name: str, silver: Mapping[str, DataFrame] | None) -> DataFrame:
        return silver[name] if silver else self.silver[name].read()


def build_months(
    sources: Extracts,
    mart: DataMart,
    months: Sequence[date],
    run_id: str | None = None,
    *,
    features: bool = True,
) -> None:
    """Build all layers for the given months, each from the stored upstream layer.

    Independent tables are built concurrently. A rerun overwrites the months, but skips completed tables if it uses
    the same ``run_id``. All headers are validated before anything is written.
    """
    if not months:
        return
    progress = mart.progress(run_id and f"{run_id}/{months[0]}_{months[-1]}")
    source_dfs = _read_sources(sources, SOURCES if features else [LEDGER], months)

    def build_silver(name: str) -> None:
        progress.run_once(
            f"bronze_{name}", partial(mart.land, name, source_dfs[name], months)
        )
        progress.run_once(f"silver_{name}", partial(mart.clean, name, months))

    def build_label_store() -> None:
        build_silver(LEDGER)
        progress.run_once("label_store", partial(mart.build_labels, months))

    def build_feature_store() -> None:
        run_concurrently(
            mart.spark,
            [
                partial(build_silver, name)
                for name in (CLICKSTREAM, FINANCIALS, ATTRIBUTES)
            ],
        )
        progress.run_once("feature_store", partial(mart.build_features, months))

    run_concurrently(
        mart.spark,
        [build_feature_store, build_label_store] if features else [build_label_store],
    )


def backfill(
    sources: Extracts,
    mart: DataMart,
    start: DateLike,
    end: DateLike,
    run_id: str | None = None,
) -> DataFrame:
    """Backfill a range of months and return the stored row and customer counts per table and month."""
    months = month_starts(start, end)
    build_months(sources, mart, months, run_id)
    tables = mart.data_tables()
    stored = run_concurrently(
        mart.spark, [partial(table.read_months, months) for table in tables.values()]
    )
    counts = _count_stored_rows(dict(zip(tables, stored, strict=True)))
    grid = report_grid(
        mart.spark, schema_of(table_name=TEXT, snapshot_date=DATE), tables, months
    )
    return (
        grid.join(counts, grid.columns, "left")
        .fillna(0)
        .selectExpr(
            "split_part(table_name, '/', 1) AS layer",
            "split_part(table_name, '/', 2) AS table_name",
            "snapshot_date",
            "n_rows",
            "n_customers",
        )
    )


def refresh_month(
    sources: Extracts, mart: DataMart, snapshot_date: DateLike
) -> dict[str, int]:
    """Build one month incrementally on the stored history and return the number of rows written per table."""
    months = month_starts(snapshot_date)
    build_months(sources, mart, months)
    tables = mart.data_tables()
    stored = union_tagged(
        {path: table.read_months(months).select() for path, table in tables.items()},
        "table",
    )
    counts = _count_rows(stored, "table", tables)
    log.info("refreshed %s: %s", months[0], counts)
    return counts


def ingest(
    sources: Extracts,
    mart: DataMart,
    name: str,
    start: DateLike,
    end: DateLike | None = None,
) -> dict[date, int]:
    """Ingest one source into bronze for a snapshot date or date range and return the row count per month."""
    months = month_starts(start, end)
    mart.land(name, sources.delivered(name, months), months)
    counts = _count_rows(mart.bronze[name].read_months(months), "snapshot_date", months)
    log.info(
        "landed %s: %s", name, {str(month): n_rows for month, n_rows in counts.items()}
    )
    return counts


def load_and_reconcile(
    sources: Extracts, mart: DataMart, start: DateLike, end: DateLike | None = None
) -> DataFrame:
    """Ingest and clean all sources for a range of months and return a per-column bronze/silver reconciliation."""
    months = month_starts(start, end)
    source_dfs = _read_sources(sources, SOURCES, months)

    def load_and_reconcile_source(name: str) -> DataFrame:
        mart.land(name, source_dfs[name], months)
        mart.clean(name, months)
        return reconcile_columns(
            mart.bronze[name].read_text(months), mart.silver[name].read_months(months)
        )

    reports = run_concurrently(
        mart.spark, [partial(load_and_reconcile_source, name) for name in SOURCES]
    )
    return union_tagged(dict(zip(SOURCES, reports, strict=True)), "table_name")


def backfill_labels(
    sources: Extracts,
    mart: DataMart,
    start: DateLike,
    end: DateLike,
    run_id: str | None = None,
) -> DataFrame:
    """Backfill only the ledger tables and labels, using the mart's label definition, and return monthly totals."""
    months = month_starts(start, end)
    build_months(sources, mart, months, run_id, features=False)
    stored = {
        "bronze": mart.bronze[LEDGER]
        .read_months(months)
        .selectExpr("snapshot_date", "int(NULL) AS label"),
        "silver": mart.silver[LEDGER]
        .read_months(months)
        .selectExpr("snapshot_date", "int(NULL) AS label"),
        "gold": mart.labels.read_months(months).select("snapshot_date", "label"),
    }
    counts = (
        union_tagged(stored, "layer")
        .groupBy("snapshot_date")
        .agg(
            expr("count_if(layer = 'bronze') AS bronze_rows"),
            expr("count_if(layer = 'silver') AS silver_rows"),
            count("label").alias("n_labels"),
            F.sum("label").alias("n_defaults"),
        )
    )
    grid = report_grid(mart.spark, schema_of(snapshot_date=DATE), months)
    default_rate = try_divide("n_defaults", "n_labels")
    return (
        grid.join(counts, "snapshot_date", "left")
        .fillna(0)
        .withColumn("default_rate", default_rate)
    )


def _read_sources(
    sources: Extracts, names: Sequence[str], months: Sequence[date]
) -> dict[str, DataFrame]:
    source_dfs = run_concurrently(
        sources.spark, [partial(sources.delivered, name, months) for name in names]
    )
    return dict(zip(names, source_dfs, strict=True))


def _count_stored_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return monthly counts per table. Tasks are sized by row count if the data exceeds a few tasks per core."""
    silver = union_all(
        tables[f"silver/{name}"].select("customer_id") for name in SOURCES
    )
    if (
        rough_row_count(silver)
        <= 2 * ROWS_PER_TASK * silver.sparkSession.sparkContext.defaultParallelism
    ):
        return monthly_counts(tables)
    # Plan from silver, where customer_id is cheap to scan. Bronze has the same rows and customers, so double the tasks.
    n_tasks, hot_keys = plan_tasks(silver, "customer_id")
    return monthly_counts(tables, 2 * n_tasks, hot_keys)


def _count_rows[K](df: DataFrame, column: str, values: Iterable[K]) -> dict[K, int]:
    """Count rows per value of ``column``. ``values`` lists all possible values; those with no rows count as zero."""
    return dict.fromkeys(values, 0) | dict(df.groupBy(column).count().collect())
