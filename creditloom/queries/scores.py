"""Performance and drift metrics for external scorecards, computed from their logged scores."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import drift, performance
from creditloom.operators.monitoring import MODEL_MONTH, evaluate_logged_scores
from creditloom.queries.book import LoanBook
from creditloom.schemas import ATTRIBUTES

_VOLUME_COLUMNS = [*MODEL_MONTH, "baseline_date", "n_rows AS n_scores"]


def _load_scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    book = LoanBook(spark, data_dir)
    return performance.with_outcomes(book.scores(), book.labels())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC and Gini, per cohort and across all cohorts."""
    return performance.cohort_auc(_load_scored_outcomes(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC over its full history to within 0.002."""
    return performance.approx_auc(_load_scored_outcomes(spark, data_dir))


def score_band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual default rates by score band and at each approval cut-off."""
    return performance.band_calibration(_load_scored_outcomes(spark, data_dir))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's predictive performance and calibration by occupation."""
    book = LoanBook(spark, data_dir)
    return performance.segment_performance(
        book.scores(), book.labels(), book.silver(ATTRIBUTES), "occupation"
    )


def score_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's monthly scoring volume and mean score with its deployment month."""
    return drift.score_volume(LoanBook(spark, data_dir).scores())


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each month's scores using the deciles of the model's deployment month."""
    return drift.score_histogram(drift.score_drift(LoanBook(spark, data_dir).scores()))


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's score drift since deployment with the population stability index (PSI)."""
    return drift.score_drift(LoanBook(spark, data_dir).scores()).selectExpr(
        *_VOLUME_COLUMNS, "psi"
    )


def version_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI against each model version's first month, excluding shifts caused by version changes."""
    return drift.version_drift(LoanBook(spark, data_dir).scores()).selectExpr(
        *_VOLUME_COLUMNS, "model_name", "psi"
    )


def approx_population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI using approximate baseline deciles, and return it with the bin edges."""
    edges = [f"edges[{i - 1}] AS edge_{i}" for i in range(1, drift.N_BINS)]
    return drift.score_drift(
        LoanBook(spark, data_dir).scores(), approximate=True
    ).selectExpr(*_VOLUME_COLUMNS, *edges, "psi")


def governance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's monthly governance status: ok, watch or retrain."""
    book = LoanBook(spark, data_dir)
    return evaluate_logged_scores(book.scores(), book.labels())
