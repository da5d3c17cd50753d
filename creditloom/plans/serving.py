"""Batch scoring of applicants with stored models, plus model monitoring and reporting."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from itertools import islice
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from creditloom.models.bank import ModelTables
from creditloom.models.scoring import score_rows
from creditloom.models.selection import resolve_models
from creditloom.months import add_months, is_on_dates
from creditloom.operators.drift import N_BINS, score_drift
from creditloom.operators.features import APPLICATION_KEYS
from creditloom.operators.labels import STANDARD_LABEL
from creditloom.operators.monitoring import (
    MODEL_MONTH,
    SUMMARY_COLUMNS,
    backtest_ranking,
    build_monitoring_rows,
)
from creditloom.operators.performance import with_outcomes
from creditloom.plans.datamart import DataMart
from creditloom.runtime.session import run_concurrently
from creditloom.runtime.small import collect_small, literal_table
from creditloom.schemas import DATE, TEXT, schema_of
from creditloom.sources.formats import CSV
from creditloom.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

_ASSIGNMENT_SCHEMA = schema_of(model_id=TEXT, snapshot_date=DATE, model_name=TEXT)
_OUTCOME_COLUMNS = ["snapshot_date", "n_bad", "n_good"]


class Roster:
    """Model assignments for each model id and month, together with the loaded models."""

    def __init__(self, bank: ModelTables, assignments: Iterable[tuple[str, date, str]]):
        self.assignments = list(assignments)
        self.models = bank.load({name for _, _, name in self.assignments})

    @classmethod
    def resolve(
        cls,
        bank: ModelTables,
        promotions: DataFrame,
        requests: Mapping[str, str],
        months: Sequence[date],
    ) -> "Roster":
        """Resolve ``requests`` (model id to model name or ``champion``) by month, skipping models not yet available."""
        available = resolve_models(requests, months, bank.models, promotions).filter(
            "available"
        )
        return cls(
            bank,
            collect_small(available.select(*_ASSIGNMENT_SCHEMA.names), "model months"),
        )

    @property
    def partitions(self) -> list[tuple[str, date]]:
        return [(model_id, month) for model_id, month, _ in self.assignments]

    @property
    def model_ids(self) -> list[str]:
        return sorted({model_id for model_id, _, _ in self.assignments})

    @property
    def months(self) -> list[date]:
        return sorted({month for _, month, _ in self.assignments})

    def serving_conditions(self, months_back: int = 0) -> dict[str, Column]:
        """Return a predicate per model that matches rows dated ``months_back`` months before a month it serves."""
        dates_by_model = defaultdict(set)
        for _, month, name in self.assignments:
            dates_by_model[name].add(add_months(month, -months_back))
        return {name: is_on_dates(dates) for name, dates in dates_by_model.items()}

    def score(
        self, df: DataFrame, passthrough_columns: Sequence[str], months_back: int = 0
    ) -> DataFrame:
        """Apply each model to the rows that match its predicate from :meth:`serving_conditions`."""
        eligible = df.filter(
            is_on_dates(add_months(month, -months_back) for month in self.months)
        )
        return score_rows(
            eligible,
            self.models,
            passthrough_columns,
            self.serving_conditions(months_back),
        )

    def predictions(self, features: DataFrame) -> DataFrame:
        """Return predictions for each model id. A model assigned to multiple ids scores each row only once."""
        assignments_df = broadcast(
            literal_table(features.sparkSession, self.assignments, _ASSIGNMENT_SCHEMA)
        )
        return (
            self.score(features, APPLICATION_KEYS)
            .join(assignments_df, ["snapshot_date", "model_name"])
            .selectExpr(
                "model_id",
                *APPLICATION_KEYS,
                "model_name",
                "score AS model_predictions",
            )
        )


def publish_predictions(
    features: DataFrame, roster: Roster, table: PartitionedTable
) -> None:
    """Score the roster's months and overwrite only the matching (model id, month) partitions."""
    if not roster.assignments:
        log.info("no requested model exists yet; nothing is scored")
        return
    table.replace(roster.predictions(features), roster.partitions)


def monitor_models(
    mart: DataMart,
    bank: ModelTables,
    model_ids: Sequence[str],
    months: Sequence[date],
    n_bins: int = N_BINS,
) -> None:
    """Write a monitoring result for each requested model id and month that has stored predictions."""
    scores = read_monitored_predictions(
        mart.predictions, model_ids, months
    ).withColumnRenamed("model_predictions", "score")
    served = collect_small(
        scores.groupBy(*MODEL_MONTH).agg(F.max("model_name")), "model months"
    )
    assignments = [row for row in served if row.snapshot_date in months]
    if not assignments:
        log.info(
            "no predictions for the requested models and months; nothing is monitored"
        )
        return

    def rescore_matured_cohorts() -> DataFrame:
        roster = Roster(bank, assignments)
        lag = mart.label.mob
        applications = mart.features.read_months(
            add_months(month, -lag) for month in roster.months
        )
        cohorts = with_outcomes(
            applications, mart.labels.read_months(roster.months), lag
        )
        return roster.score(cohorts, _OUTCOME_COLUMNS, months_back=lag)

    measure_drift = partial(score_drift, scores, n_bins=n_bins)
    drift, rescored = run_concurrently(
        mart.spark, [measure_drift, rescore_matured_cohorts]
    )
    active = literal_table(mart.spark, assignments, _ASSIGNMENT_SCHEMA)
    other_results = mart.monitoring.read().join(active, MODEL_MONTH, "left_anti")
    results = build_monitoring_rows(
        active.join(bank.models, "model_name"),
        drift,
        rescored,
        other_results,
        mart.label.mob,
    )
    mart.monitoring.replace(
        results.repartition(mart.spark.sparkContext.defaultParallelism), clustered=True
    )


def read_monitored_predictions(
    table: PartitionedTable, model_ids: Sequence[str], months: Sequence[date]
) -> DataFrame:
    """Read each model id's predictions for ``months`` and its first non-empty month, pruning other partitions."""
    predictions = table.read()
    partitions = sorted(table.partitions())

    def build_partition_filter(model_id: str) -> Column:
        is_model = col("model_id") == model_id
        dates = (
            date.fromisoformat(day)
            for partition_model_id, day in partitions
            if partition_model_id == model_id
        )
        # A rerun may have left a partition empty.
        baseline = islice(
            (
                day
                for day in dates
                if not predictions.filter(is_model & is_on_dates([day])).isEmpty()
            ),
            1,
        )
        return is_model & is_on_dates(sorted({*months, *baseline}))

    filters = run_concurrently(
        table.spark,
        [partial(build_partition_filter, model_id) for model_id in model_ids],
    )
    return predictions.filter(reduce(or_, filters, lit(False)))


def write_summary(mart: DataMart) -> DataFrame:
    """Overwrite the CSV report of all monitoring results and read it back. Skip the write if there are no results.

    The report has one row per model id and month, so it always fits in a single sorted file.
    """
    summary = mart.monitoring.read().select(*SUMMARY_COLUMNS)
    if summary.isEmpty():
        return summary
    path = f"{mart.root}/reports/monitoring_summary"
    CSV.writer(summary.repartition(1).sortWithinPartitions(*MODEL_MONTH)).mode(
        "overwrite"
    ).save(path)
    return CSV.reader(mart.spark, summary.schema).load(path)


def backtest(
    labels: DataFrame,
    features: DataFrame,
    bank: ModelTables,
    lag: int = STANDARD_LABEL.mob,
) -> DataFrame:
    """Score every matured cohort with every model in the model bank, and rank the models in each label month."""
    outcomes, models = run_concurrently(
        labels.sparkSession, [partial(with_outcomes, features, labels, lag), bank.load]
    )
    return backtest_ranking(score_rows(outcomes, models, _OUTCOME_COLUMNS), lag)
