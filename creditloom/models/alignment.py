"""Alignment and drift of current features against each stored model's frozen input list."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    when,
)

from creditloom.schemas import FEATURES, TEXT_FEATURES


def _aggregate_monthly_stats(features: DataFrame) -> DataFrame:
    """Return the row count, non-null count and sum per month, feature and category. Feature ``*`` counts all rows."""
    stack_args = [
        (
            f"'{name}', {name}, 1D"
            if name in TEXT_FEATURES
            else f"'{name}', string(NULL), double({name})"
        )
        for name in FEATURES
    ] + ["'*', string(NULL), 1D"]
    return (
        features.selectExpr(
            "snapshot_date",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (name, text, value)",
        )
        .groupBy("snapshot_date", "name", "text")
        .agg(
            count("*").alias("n"),
            count("value").alias("n_values"),
            F.sum("value").alias("total"),
        )
    )


def compute_input_shift(
    features: DataFrame,
    models: DataFrame,
    model_inputs: DataFrame,
    months: Sequence[date],
) -> DataFrame:
    """Return each model input's mean since training, and its ``shift`` standardized by the training ``spread``.

    Features are aggregated once per month, regardless of the number of models. Each input then joins to two
    aggregates per month: its own statistics and the total row count.
    """
    feature = col("feature")
    key_cols = ["column_id", "model_name", "feature", "category", "in_store"]
    month_array = lit(list(months)).cast("array<date>")
    lookups = (
        model_inputs.join(models.select("model_name", "train_date"), "model_name")
        .withColumn("in_store", feature.isin(FEATURES))
        .withColumn(
            "month",
            explode_outer(
                F.filter(month_array, lambda month: month >= col("train_date"))
            ),
        )
        .withColumn("wanted", explode(array(when(col("in_store"), feature), lit("*"))))
        .withColumn(
            "wanted_text", when(col("wanted").isin(TEXT_FEATURES), col("category"))
        )
    )
    totals = (
        lookups.join(
            _aggregate_monthly_stats(features),
            expr("month = snapshot_date AND wanted = name AND wanted_text <=> text"),
            "left",
        )
        .groupBy(*key_cols, "center", "spread")
        .agg(
            expr("sum(if(name = '*', n, 0)) AS n_rows"),
            expr("coalesce(sum(n - n_values), 0) AS n_filled"),
            expr(
                "sum(if(name <> '*', coalesce(total, 0) + (n - n_values) * fill_value, 0)) AS total"
            ),
        )
    )
    return totals.selectExpr(
        *key_cols,
        "n_rows",
        "n_filled",
        "try_divide(total, n_rows) AS mean_input",
        "(mean_input - center) / if(spread = 0, 1, spread) AS shift",
    )
