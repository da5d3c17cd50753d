"""Reports on feature history, distribution, drift and predictive power."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.alignment import compute_input_shift
from creditloom.operators import drift, performance, replay
from creditloom.operators.behaviour import monthly_behaviour, packed_behaviour
from creditloom.operators.features import APPLICATION_KEYS
from creditloom.operators.profiling import approx_quantile_profile
from creditloom.queries.book import MONTHS, SECOND_YEAR, LoanBook
from creditloom.runtime.workspace import materialize, new_workspace
from creditloom.schemas import (
    CLICKSTREAM,
    FEATURE_STORE_SCHEMA,
    NUMERIC_FEATURES,
    SOURCES,
    TEXT_FEATURES,
)
from creditloom.sources.tables import PartitionedTable

_BASELINE_END = SECOND_YEAR - timedelta(days=1)


def clickstream_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's behaviour features as of each month in which they were active."""
    history = monthly_behaviour(LoanBook(spark, data_dir).silver(CLICKSTREAM))
    return history.select(*APPLICATION_KEYS, "n_history", *packed_behaviour())


def live_feature_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare backfilled features with features replayed from the data available at each monthly run."""
    book = LoanBook(spark, data_dir)
    live_table = PartitionedTable(
        spark, new_workspace(spark, "live-features"), FEATURE_STORE_SCHEMA
    )
    live_table.replace_months(
        replay.replay_live_features({name: book.monthly(name) for name in SOURCES}),
        MONTHS,
    )
    return replay.replay_differences(materialize(book.features()), live_table.read())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of each numeric feature."""
    return approx_quantile_profile(
        LoanBook(spark, data_dir).features(), NUMERIC_FEATURES
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's monthly drift against the baseline of first-year applications."""
    return drift.feature_drift(
        LoanBook(spark, data_dir).features(), NUMERIC_FEATURES, _BASELINE_END
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical feature's drift and share of unseen values against first-year applications."""
    return drift.category_drift(
        LoanBook(spark, data_dir).profiles(), TEXT_FEATURES, _BASELINE_END
    )


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information value of each numeric feature in the train/test window."""
    train_test_df = (
        LoanBook(spark, data_dir).training_rows().filter("period = 'train_test'")
    )
    return performance.information_value(train_test_df, NUMERIC_FEATURES)


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate AUC for predicting default, both in-time and out-of-time."""
    return performance.feature_auc_screen(
        LoanBook(spark, data_dir).training_rows(), NUMERIC_FEATURES
    )


def model_input_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in each stored model's inputs relative to its training data."""
    book = LoanBook(spark, data_dir)
    return compute_input_shift(
        book.features(), book.raw("model_bank"), book.raw("model_columns"), MONTHS
    )
