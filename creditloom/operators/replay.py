"""Point-in-time replay of live features, and comparison with the backfilled features."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    lit,
    map_from_arrays,
    posexplode,
    trunc,
    when,
)

from creditloom.operators.cleaning import clean_attributes, clean_financials
from creditloom.operators.features import (
    APPLICATION_KEYS,
    feature_columns,
    feature_store,
)
from creditloom.operators.relational import union_all, union_tagged
from creditloom.operators.skew import split_frequent_keys
from creditloom.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS

# Tolerance for numeric comparisons: relative to the backfilled value, or absolute if its magnitude is below 1.
TOLERANCE = 1e-6


def replay_live_features(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Rebuild the feature store from raw data, limiting each month to rows received before the next one began.

    Late-arriving applications are dropped. Late clickstream rows are included from their arrival month onward.
    """
    received_month = trunc(col("received_at").cast("date"), "month")
    is_on_time = received_month <= col("snapshot_date")
    return feature_store(
        clean_attributes(sources[ATTRIBUTES].filter(is_on_time)),
        clean_financials(sources[FINANCIALS].filter(is_on_time)),
        sources[CLICKSTREAM],
        known_from=greatest("snapshot_date", received_month),
    )


def replay_differences(backfilled: DataFrame, live: DataFrame) -> DataFrame:
    """Count applications per month and feature: in total, missing from the live run, and with mismatched values.

    Applications with multiple rows are compared by mean for numeric features and by value set for string features.
    """
    numeric_cols, string_cols = feature_columns(backfilled)
    key_split = split_frequent_keys(
        union_tagged({"backfilled": backfilled, "live": live}, "side"), "customer_id"
    )
    comparisons = union_all(
        _compare_numeric_features(df, numeric_cols).unionByName(
            _compare_text_features(df, string_cols), allowMissingColumns=True
        )
        for df in (key_split.ordinary, key_split.frequent)
    )
    in_live_run = col("seen")
    has_old = col("has_old")
    has_new = col("has_new")
    is_changed = has_old & has_new & col("differs")
    return comparisons.groupBy("snapshot_date", "feature").agg(
        count("*").alias("n_applications"),
        count_if(~in_live_run).alias("n_unseen"),
        count_if(in_live_run & (has_old != has_new)).alias("n_null_mismatch"),
        count_if(is_changed).alias("n_changed"),
        avg(when(is_changed, col("change"))).alias("mean_abs_change"),
    )


def _value_for_side(side: str, value: Column) -> Column:
    return when(col("side") == side, value)


def _compare_numeric_features(df: DataFrame, features: list[str]) -> DataFrame:
    means = df.groupBy(*APPLICATION_KEYS, "side").agg(
        array(*map(avg, features)).alias("means")
    )
    side_aggs = [
        first(_value_for_side(side, col("means")), ignorenulls=True).alias(side)
        for side in ("backfilled", "live")
    ]
    exploded_features = posexplode(lit(features)).alias("place", "feature")
    paired = (
        means.groupBy(*APPLICATION_KEYS).agg(*side_aggs).select("*", exploded_features)
    )
    old, new = (col(side)[col("place")] for side in ("backfilled", "live"))
    return paired.select(
        "snapshot_date",
        "feature",
        col("live").isNotNull().alias("seen"),
        old.isNotNull().alias("has_old"),
        new.isNotNull().alias("has_new"),
        (F.abs(new - old) > TOLERANCE * greatest(F.abs(old), lit(1))).alias("differs"),
        F.abs(new - old).alias("change"),
    )


def _compare_text_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Compare value sets without collecting them, by checking for values present on only one side."""
    side_aggs = [
        bool_or(col("side") == side).alias(side) for side in ("backfilled", "live")
    ]
    # Unlike ``unpivot``, ``explode`` preserves the input partitioning.
    exploded_features = explode(map_from_arrays(lit(features), array(*features))).alias(
        "feature", "value"
    )
    melted = df.select(*APPLICATION_KEYS, "side", exploded_features)
    distinct_values = melted.groupBy(*APPLICATION_KEYS, "feature", "value").agg(
        *side_aggs
    )
    in_old, in_new = (
        col(side) & col("value").isNotNull() for side in ("backfilled", "live")
    )
    return distinct_values.groupBy(*APPLICATION_KEYS, "feature").agg(
        bool_or("live").alias("seen"),
        bool_or(in_old).alias("has_old"),
        bool_or(in_new).alias("has_new"),
        bool_or(in_old != in_new).alias("differs"),
    )
