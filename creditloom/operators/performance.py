"""Model performance and calibration metrics, computed by comparing scores with matured labels."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, when

from creditloom.functions.governance import bin_index, gini, population_stability_index
from creditloom.operators.drift import count_feature_bins
from creditloom.operators.features import APPLICATION_KEYS, round_doubles
from creditloom.operators.labels import STANDARD_LABEL, outcomes_by_application
from creditloom.operators.ordered import exact_auc, labelled_auc
from creditloom.operators.relational import melt_numbers, column_name_at_position
from creditloom.operators.skew import skew_join
from creditloom.operators.training_sets import PERIODS
from creditloom.runtime.small import broadcast_if_small, report_grid
from creditloom.runtime.workspace import materialize
from creditloom.schemas import INT, TEXT, schema_of


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the rows whose ``score`` is between 0 and 1, inclusive."""
    return score_log.filter("score BETWEEN 0 AND 1")


def with_outcomes(
    applications: DataFrame,
    labels: DataFrame,
    lag: int = STANDARD_LABEL.mob,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Add the matured label counts ``n_bad`` and ``n_good``. A left join keeps unlabelled applications."""
    return skew_join(
        applications,
        outcomes_by_application(labels, lag),
        APPLICATION_KEYS,
        how,
        right_is_aggregated=True,
    )


def compute_performance_metrics(
    outcomes: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute the count, default rate, mean score and exact AUC per group of scored :func:`with_outcomes` rows."""
    return exact_auc(outcomes, group_keys, "score", col("n_bad"), col("n_good"))


def cohort_auc(outcomes: DataFrame) -> DataFrame:
    """Compute each model's AUC and Gini per application month, plus an ``all`` cohort covering every month."""
    cohorts = outcomes.selectExpr("*", "explode(array(snapshot_date, NULL)) AS cohort")
    return compute_performance_metrics(cohorts, ["model_id", "cohort"]).select(
        "model_id",
        expr("coalesce(string(cohort), 'all') AS cohort"),
        col("n_rows").alias("n_pairs"),
        "n_defaults",
        "auc",
        gini(col("auc")).alias("gini"),
    )


def approx_auc(
    outcomes: DataFrame, tolerance: float = 0.002, n_bins: int = 8192
) -> DataFrame:
    """Approximate each model's AUC within ``tolerance``, using fixed-width score bins instead of a sort.

    Pairs within a bin are treated as ties, so the error is at most half their share of all pairs. Falls back to
    the exact AUC for a model whose scores are so concentrated that this bound exceeds the tolerance.
    """
    bin_counts = outcomes.groupBy(
        "model_id", floor(col("score") * n_bins).alias("cell")
    ).agg(
        F.sum("n_bad").alias("bad"),
        F.sum("n_good").alias("good"),
        expr("min(score) < max(score) AS mixed"),
    )
    cumulative_good = F.sum("good").over(Window.partitionBy("model_id").orderBy("cell"))
    estimates = broadcast_if_small(
        bin_counts.withColumn("good_up_to_here", cumulative_good)
        .groupBy("model_id")
        .agg(
            expr("sum(bad + good) AS n_pairs"),
            expr("sum(bad) AS n_defaults"),
            expr(
                "try_divide(sum(bad * (good_up_to_here - good / 2)), double(sum(bad)) * sum(good)) AS estimate"
            ),
            expr(
                "try_divide(sum(if(mixed, bad * (good / 2), 0)), double(sum(bad)) * sum(good)) AS most_error"
            ),
        )
    )
    over_tolerance = estimates.filter(col("most_error") > tolerance)
    if not over_tolerance.isEmpty():
        exact = compute_performance_metrics(
            outcomes.join(over_tolerance, "model_id", "left_semi"), ["model_id"]
        ).select("model_id", "auc")
        estimates = exact.join(estimates, "model_id", "right").withColumn(
            "estimate", coalesce("auc", "estimate")
        )
    return estimates.selectExpr(
        "model_id", "n_pairs", "n_defaults", "estimate AS approx_auc"
    )


def segment_performance(
    scores: DataFrame,
    labels: DataFrame,
    attributes: DataFrame,
    segment_col: str,
    lag: int = STANDARD_LABEL.mob,
) -> DataFrame:
    """Compute each model's performance per segment. An application with conflicting values uses the minimum."""
    segments = attributes.groupBy(*APPLICATION_KEYS).agg(
        F.min(segment_col).alias(segment_col)
    )
    applications = outcomes_by_application(labels, lag).join(
        segments, APPLICATION_KEYS, "left"
    )
    outcomes = skew_join(
        scores, applications, APPLICATION_KEYS, right_is_aggregated=True
    )
    return compute_performance_metrics(outcomes, ["model_id", segment_col]).selectExpr(
        "model_id", segment_col, "n_rows AS n_pairs", "default_rate", "avg_score", "auc"
    )


def band_calibration(outcomes: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compare predicted and actual default rates per score band, with cumulative approval and default rates."""
    band = bin_index("score", [f"{edge / n_bands}D" for edge in range(1, n_bands)])
    bands = outcomes.groupBy("model_id", band.alias("band")).agg(
        expr("sum(n_bad + n_good) AS n_pairs"),
        expr("sum(n_bad) AS n_defaults"),
        expr("sum(score * (n_bad + n_good)) AS score_sum"),
    )
    cumulative_window = "OVER (PARTITION BY model_id ORDER BY band)"
    return bands.selectExpr(
        "model_id",
        "band",
        "n_pairs",
        "score_sum / n_pairs AS avg_score",
        "n_defaults / n_pairs AS default_rate",
        f"sum(n_pairs) {cumulative_window} / sum(n_pairs) OVER (PARTITION BY model_id) AS approval_rate",
        f"sum(n_defaults) {cumulative_window} / sum(n_pairs) {cumulative_window} AS approved_default_rate",
    )


def feature_auc_screen(training_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's univariate AUC per period. Near 0 or 1 suggests leakage; near 0.5, no signal."""
    melted = melt_numbers(round_doubles(training_df), ["period", "label"], features)
    feature_aucs = labelled_auc(melted, ["position", "period"], "value")
    grid = report_grid(
        feature_aucs.sparkSession,
        schema_of(position=INT, period=TEXT),
        range(len(features)),
        PERIODS,
    )
    return grid.join(feature_aucs, grid.columns, "left").select(
        column_name_at_position(features).alias("feature"),
        "period",
        expr("coalesce(n_rows, 0) AS n_values"),
        expr("coalesce(n_defaults, 0) AS n_defaults"),
        "auc",
    )


def information_value(training_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's information value (IV) over decile bins, excluding nulls.

    Unlike AUC, IV also captures non-monotonic relationships with risk. It is null unless both classes
    have non-null values.
    """
    rounded = materialize(round_doubles(training_df.select("label", *features)))
    melted = melt_numbers(rounded, ["label"], features)
    bad_shares, good_shares = (
        F.max(when(col("label") == label, col("shares"))) for label in (1, 0)
    )
    return (
        count_feature_bins(melted, melted, "label")
        .groupBy(column_name_at_position(features).alias("feature"))
        .agg(
            F.sum("n_values").alias("n_values"),
            population_stability_index(bad_shares, good_shares).alias(
                "information_value"
            ),
        )
    )
