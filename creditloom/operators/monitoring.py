"""Monthly governance status of live models, and the monitoring reports derived from it.

These tables hold one row per model id and month, so their window partitions stay small at any data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, first, lag, lit, row_number

from creditloom.functions.governance import (
    AUC_FLOOR,
    PSI_RETRAIN,
    PSI_WATCH,
    gini,
    governance_status,
)
from creditloom.operators.drift import score_drift
from creditloom.operators.labels import STANDARD_LABEL
from creditloom.operators.performance import compute_performance_metrics, with_outcomes

MODEL_MONTH = ["model_id", "snapshot_date"]

SUMMARY_COLUMNS = [
    "snapshot_date",
    "model_id",
    "cohort_application_month",
    "n_labels_matured",
    "auc",
    "gini",
    "actual_default_rate",
    "avg_predicted_prob",
    "n_scored_this_month",
    "psi_vs_deployment",
    "auc_drop",
    "status",
]


def _over_model_window(window_function: Column) -> Column:
    return window_function.over(Window.partitionBy("model_id").orderBy("snapshot_date"))


def _with_status(metrics: DataFrame) -> DataFrame:
    """Add ``status`` and ``previous_auc``, the AUC of the model id's previous row even if months are missing."""
    status = governance_status(col("auc"), col("previous_auc"), col("psi"))
    return metrics.withColumn(
        "previous_auc", _over_model_window(lag("auc"))
    ).withColumn("status", status)


def _matured_cohort_metrics(
    outcomes: DataFrame, model_column: str, lag_months: int
) -> DataFrame:
    """Compute performance metrics per model and cohort, keyed by the month in which the labels matured."""
    matured = outcomes.withColumn(
        "snapshot_date", add_months("snapshot_date", lag_months)
    )
    return compute_performance_metrics(matured, [model_column, "snapshot_date"])


def evaluate_logged_scores(
    scores: DataFrame, labels: DataFrame, lag_months: int = STANDARD_LABEL.mob
) -> DataFrame:
    """Compute the governance status of models that can't be rerun, from the scores logged at application time."""
    cohort_metrics = _matured_cohort_metrics(
        with_outcomes(scores, labels, lag_months), "model_id", lag_months
    )
    metrics = score_drift(scores).join(cohort_metrics, MODEL_MONTH, "left")
    return _with_status(metrics).select(
        *MODEL_MONTH, "auc", "previous_auc", "psi", "status"
    )


def build_monitoring_rows(
    live_models: DataFrame,
    drift: DataFrame,
    rescored_outcomes: DataFrame,
    monitoring_history: DataFrame,
    lag_months: int = STANDARD_LABEL.mob,
) -> DataFrame:
    """Build a monitoring table row for each model id and month in ``live_models``.

    ``live_models`` also provides each id's ``model_name`` and ``auc_oot``. ``rescored_outcomes`` holds the
    matured cohorts, rescored by those models. ``monitoring_history`` holds the stored rows for other months,
    which supply the previous AUC. The status is computed from unrounded metrics.
    """
    volume = drift.selectExpr(
        *MODEL_MONTH,
        "n_rows AS n_scored_this_month",
        "avg_value AS avg_score_this_month",
        "psi",
    )
    cohort_metrics = _matured_cohort_metrics(
        rescored_outcomes, "model_name", lag_months
    )
    metrics = live_models.join(volume, MODEL_MONTH).join(
        cohort_metrics, ["model_name", "snapshot_date"], "left"
    )
    timeline = metrics.unionByName(
        monitoring_history.select(*MODEL_MONTH, "auc"), allowMissingColumns=True
    )
    auc = col("auc")
    return (
        _with_status(timeline)
        .filter("model_name IS NOT NULL")
        .select(
            *MODEL_MONTH,
            "model_name",
            add_months("snapshot_date", -lag_months).alias("cohort_application_month"),
            coalesce("n_rows", lit(0)).alias("n_labels_matured"),
            auc,
            F.round(gini(auc), 4).alias("gini"),
            col("default_rate").alias("actual_default_rate"),
            col("avg_score").alias("avg_predicted_prob"),
            "n_scored_this_month",
            "avg_score_this_month",
            F.round("psi", 4).alias("psi_vs_deployment"),
            F.round("auc_oot", 4).alias("auc_oot_at_training"),
            F.round(col("auc_oot") - auc, 4).alias("auc_drop"),
            "status",
        )
    )


def backtest_ranking(
    rescored_outcomes: DataFrame, lag_months: int = STANDARD_LABEL.mob
) -> DataFrame:
    """Compute each model's performance metrics and AUC rank per label month. Equal AUCs share a rank."""
    return _matured_cohort_metrics(
        rescored_outcomes, "model_name", lag_months
    ).selectExpr(
        "model_name",
        "snapshot_date",
        "n_rows AS n_labels",
        "default_rate AS actual_default_rate",
        "avg_score AS avg_predicted_prob",
        "auc",
        "if(auc IS NULL, NULL, rank() OVER (PARTITION BY snapshot_date ORDER BY auc DESC)) AS auc_rank",
    )


def metric_series(monitoring: DataFrame) -> DataFrame:
    """Return the values, reference lines and thresholds for the AUC and PSI charts, per model id, month and metric."""
    points = monitoring.withColumns(
        {
            "point_no": _over_model_window(row_number()),
            "auc_at_deployment": _over_model_window(first("auc_oot_at_training")),
        }
    )
    value_columns = ["metric_value", "reference_value", "watch_limit", "retrain_limit"]
    unpivot_sql = f"""stack(2,
        'auc', auc, auc_at_deployment, {AUC_FLOOR}D, {AUC_FLOOR}D,
        'psi', psi_vs_deployment, double(NULL), {PSI_WATCH}D, {PSI_RETRAIN}D
    ) AS (metric, {", ".join(value_columns)})"""
    return points.selectExpr("*", unpivot_sql).select(
        *MODEL_MONTH, "metric", "point_no", *value_columns
    )


def calibration_series(monitoring: DataFrame) -> DataFrame:
    """Compare each model id's mean prediction for the matured cohort with the month's actual default rate."""
    actual_rate = first("actual_default_rate").over(
        Window.partitionBy("snapshot_date").orderBy("model_id")
    )
    series = monitoring.select(
        *MODEL_MONTH, "avg_predicted_prob", actual_rate.alias("actual_default_rate")
    )
    return series.withColumn(
        "calibration_gap", col("avg_predicted_prob") - col("actual_default_rate")
    )
