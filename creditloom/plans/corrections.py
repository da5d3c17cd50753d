"""Apply late-arriving rows, restatements and rescoring runs to stored tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, row_number, year

from creditloom.months import is_on_dates
from creditloom.operators.relational import union_tagged
from creditloom.plans.datamart import DataMart
from creditloom.runtime.session import run_concurrently
from creditloom.runtime.small import broadcast_if_small, collect_small
from creditloom.runtime.workspace import materialize
from creditloom.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LEDGER, RAW_SCHEMAS
from creditloom.sources.tables import BY_MODEL_AND_MONTH, KeyedTable, PartitionedTable


@dataclass(frozen=True)
class GoldMonths:
    """A selection of monthly partitions in the label store and the feature store."""

    labels: Sequence[date]
    features: Sequence[date]


def find_stale_months(
    late_rows: Mapping[str, DataFrame], months: Sequence[date]
) -> GoldMonths:
    """Return the gold months invalidated by late rows. Late clickstream rows also invalidate all later months."""
    dates = {
        name: df.filter(is_on_dates(months)).select("snapshot_date")
        for name, df in late_rows.items()
    }
    affected = set(union_tagged(dates, "source").distinct().collect())
    first_click = min(
        (month for source, month in affected if source == CLICKSTREAM), default=date.max
    )
    return GoldMonths(
        labels=[month for month in months if (LEDGER, month) in affected],
        features=[
            month
            for month in months
            if month >= first_click
            or affected & {(ATTRIBUTES, month), (FINANCIALS, month)}
        ],
    )


def rebuild_gold(
    mart: DataMart, months: GoldMonths, silver: Mapping[str, DataFrame] | None = None
) -> None:
    """Overwrite only the given gold months, using ``silver`` if provided and the stored silver layer otherwise."""
    run_concurrently(
        mart.spark,
        [
            partial(mart.build_features, months.features, silver),
            partial(mart.build_labels, months.labels, silver),
        ],
    )


def gold_totals(mart: DataMart) -> DataFrame:
    """Return ``n_rows`` per gold table and month, plus the ``mean`` of one column for change detection."""
    values = {
        "label_store": mart.labels.read().selectExpr(
            "snapshot_date", "double(label) AS value"
        ),
        "feature_store": mart.features.read().selectExpr(
            "snapshot_date", "fe_1_mean AS value"
        ),
    }
    return (
        union_tagged(values, "table_name")
        .groupBy("table_name", "snapshot_date")
        .agg(count("*").alias("n_rows"), avg("value").alias("mean"))
    )


class CurrentLedger:
    """The ledger deduplicated by loan and date, keeping the latest ``received_at``, then highest ``overdue_amt``."""

    def __init__(self, spark: SparkSession, root: str):
        self.quarantine_path = f"{root}/quarantine"
        self.table = KeyedTable(
            spark,
            root,
            RAW_SCHEMAS[LEDGER],
            keys=["loan_id", "snapshot_date"],
            precedence=["received_at", "overdue_amt"],
            bucket=year("snapshot_date") * 100 + F.month("snapshot_date"),
        )

    def merge(self, batch_df: DataFrame, delivery_id: str) -> None:
        """Upsert a batch. Rows with a null key are quarantined under ``delivery_id``, overwriting any prior attempt."""
        has_key = expr("loan_id IS NOT NULL AND snapshot_date IS NOT NULL")
        quarantine_writer = (
            batch_df.filter(~has_key).hint("rebalance").write.mode("overwrite")
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(self.table.merge, batch_df.filter(has_key)),
                partial(
                    quarantine_writer.parquet,
                    f"{self.quarantine_path}/delivery_id={delivery_id}",
                ),
            ],
        )


class ScoreStore:
    """Logged scores partitioned by model id and month, with one scoring run per partition."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = PartitionedTable(
            spark, root, RAW_SCHEMAS["score_log"], BY_MODEL_AND_MONTH
        )

    def read(self) -> DataFrame:
        # Empty partition values are read back as null. Model ids are never null, so restore the empty string.
        return self._table.read().fillna({"model_id": ""})

    def apply_runs(self, scores: DataFrame) -> None:
        """Apply each partition's scoring runs in ``scored_at`` order, skipping runs older than the stored one.

        Writes are batched across partitions: all first runs together, then all second runs, and so on.
        """
        runs = scores.select(*BY_MODEL_AND_MONTH, "scored_at").distinct()
        months = [
            row.snapshot_date
            for row in collect_small(runs.select("snapshot_date").distinct(), "months")
        ]
        stored = (
            self.read()
            .filter(is_on_dates(months))
            .groupBy(*BY_MODEL_AND_MONTH)
            .agg(expr("max(scored_at) stored"))
        )
        pending = runs.join(stored, list(BY_MODEL_AND_MONTH), "left").filter(
            "stored IS NULL OR scored_at >= stored"
        )
        run_number = row_number().over(
            Window.partitionBy(*BY_MODEL_AND_MONTH).orderBy("scored_at")
        )
        ranked_runs = materialize(
            pending.select(*runs.columns, run_number.alias("turn"))
        )
        for batch_index in range(ranked_runs.agg(F.max("turn")).first()[0] or 0):
            next_runs = broadcast_if_small(
                ranked_runs.filter(col("turn") == batch_index + 1)
            )
            self._table.replace(scores.join(next_runs, runs.columns, "left_semi"))
