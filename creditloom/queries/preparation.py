"""Training set queries and preprocessing steps for the first training date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.models import preprocessing, sanity
from creditloom.models.model import ModelInput
from creditloom.operators import training_sets
from creditloom.operators.features import APPLICATION_KEYS, packed_features
from creditloom.operators.training_sets import LABEL_COLUMNS
from creditloom.queries.book import SECOND_YEAR, WINDOWS, LoanBook
from creditloom.runtime.workspace import materialize, new_workspace
from creditloom.schemas import NUMERIC_FEATURES, TEXT_FEATURES

_BASE_COLUMNS = [*LABEL_COLUMNS, "period"]


def _training_set_with_profile(
    spark: SparkSession, data_dir: str, features: Sequence[str] = ()
) -> DataFrame:
    """Build the training set with only the given profile features."""
    book = LoanBook(spark, data_dir)
    profiles = book.profiles().select(*APPLICATION_KEYS, *features)
    return training_sets.training_set(book.labels(), profiles, WINDOWS).select(
        *_BASE_COLUMNS, *features
    )


def _save_and_reload_inputs(
    spark: SparkSession, inputs: Sequence[ModelInput]
) -> list[ModelInput]:
    """Save the fitted model inputs for later scoring and return the reloaded copy."""
    path = new_workspace(spark, "inputs")
    preprocessing.save_inputs(spark, inputs, path)
    return preprocessing.load_inputs(spark, path)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label with its period and its features as of the application date."""
    training_df = LoanBook(spark, data_dir).training_rows()
    return training_df.select(
        *_BASE_COLUMNS, "application_date", "has_features", *packed_features()
    )


def sanity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join numeric features to labels on customer only, and split by application year."""
    book = LoanBook(spark, data_dir)
    features = materialize(book.features())
    return sanity.sanity_matrix(
        training_sets.join_labels_by_customer(features, book.labels(), SECOND_YEAR)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training set 80/20, stratified by the default label."""
    return training_sets.assign_splits(
        _training_set_with_profile(spark, data_dir)
    ).select(*_BASE_COLUMNS, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign three cross-validation folds within the train/test window, stratified by the default label."""
    train_test_df = _training_set_with_profile(spark, data_dir).filter(
        "period = 'train_test'"
    )
    return training_sets.assign_splits(train_test_df).select(
        *LABEL_COLUMNS, "split", "fold"
    )


def split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, row count and default rate of the train, test and out-of-time splits."""
    return training_sets.split_stats(
        _training_set_with_profile(spark, data_dir), WINDOWS
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the four categorical features."""
    df = materialize(_training_set_with_profile(spark, data_dir, TEXT_FEATURES))
    path = new_workspace(spark, "vocabulary")
    preprocessing.fit_vocabulary(df, TEXT_FEATURES).write.parquet(path)
    return preprocessing.with_indicators(
        df, TEXT_FEATURES, spark.read.parquet(path)
    ).drop(*TEXT_FEATURES)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null numeric features with the exact medians of the train/test window."""
    df = materialize(LoanBook(spark, data_dir).training_rows())
    inputs = _save_and_reload_inputs(
        spark,
        preprocessing.fit_medians(df.filter("period = 'train_test'"), NUMERIC_FEATURES),
    )
    return df.select(
        *_BASE_COLUMNS, preprocessing.numeric_inputs(inputs).alias("features")
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the imputed numeric features using statistics from the train/test window."""
    df = materialize(LoanBook(spark, data_dir).training_rows())
    fit_df = df.filter("period = 'train_test'")
    inputs = _save_and_reload_inputs(
        spark,
        preprocessing.fit_scaling(
            fit_df, preprocessing.fit_medians(fit_df, NUMERIC_FEATURES)
        ),
    )
    return df.select(
        *_BASE_COLUMNS, preprocessing.numeric_inputs(inputs).alias("features")
    )
