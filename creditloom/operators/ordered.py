"""Exact ranks, quantiles and AUC for groups that are too large for a single task.

A window function sorts each group in a single task. These operators range-partition the rows instead, so
a large group spans many partitions. Each partition is processed independently, and only the per-partition
subtotals are combined across the group.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
    try_divide,
)

from creditloom.runtime.workspace import materialize


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )


def _exclusive_prefix_sum(
    column: Column | str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def _ranges_and_offsets(
    df: DataFrame, key: str, order_by: Sequence[str], weight: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the range-partitioned rows, tagged with their partition id (``_range``), and an offsets table.

    The offsets table has ``_range_start``, ``_range_size`` and ``group_size`` for each key and partition.
    """
    # Range boundaries are non-deterministic, so materialize to give both results the same partitioning.
    partitioned = materialize(_partition_by_range(df, [key], order_by))
    subtotals = partitioned.groupBy(key, "_range").agg(
        F.sum(weight).alias("_range_size")
    )
    return partitioned, subtotals.withColumns(
        {
            "_range_start": _exclusive_prefix_sum("_range_size", [key], ["_range"]),
            "group_size": F.sum("_range_size").over(Window.partitionBy(key)),
        }
    )


def with_rank(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``group_size`` and ``rank``, the zero-based row number within each non-null ``key`` by ``order_by``."""
    # Break ties by input partition id, so that many equal rows can still be split across range partitions.
    order_by = [*order_by, "_origin"]
    partitioned, offsets = _ranges_and_offsets(
        df.withColumn("_origin", spark_partition_id()), key, order_by, lit(1)
    )
    local_rank = row_number().over(Window.partitionBy(key, "_range").orderBy(*order_by))
    ranked = partitioned.join(offsets, [key, "_range"]).withColumn(
        "rank", col("_range_start") + local_rank - 1
    )
    return ranked.drop("_origin", "_range", "_range_start", "_range_size")


def exact_quantiles(
    df: DataFrame, key: str, value_column: str, fractions: Sequence[Fraction]
) -> DataFrame:
    """Compute ``n_values`` and the ``quantiles`` array for each non-null ``key`` that has non-null values.

    Quantile q is the value at position q * (n - 1) in ascending order, with linear interpolation. Positions use
    integer arithmetic, so a quantile that falls on a value returns exactly that value. Duplicate values are
    pre-aggregated into counts, and only the partitions that contain a target position are sorted.
    """
    n_steps = math.lcm(*(fraction.denominator for fraction in fractions))
    value_counts = (
        df.filter(col(value_column).isNotNull())
        .groupBy(key, col(value_column).alias("_value"))
        .count()
    )
    partitioned, offsets = _ranges_and_offsets(
        value_counts, key, ["_value"], col("count")
    )
    spans = (
        partitioned.join(
            offsets.filter(
                _overlaps_quantile_sql("_range_start", "_range_size", n_steps)
            ),
            [key, "_range"],
        )
        .withColumn(
            "_first",
            col("_range_start")
            + _exclusive_prefix_sum("count", [key, "_range"], ["_value"]),
        )
        .filter(_overlaps_quantile_sql("_first", "count", n_steps))
        .groupBy(key, col("group_size").alias("n_values"))
        .agg(expr("sort_array(collect_list(struct(_first, _value))) AS _spans"))
    )

    def value_at_sql(position: str) -> str:
        return (
            f"element_at(filter(_spans, span -> span._first <= {position}), -1)._value"
        )

    steps = ", ".join(str(fraction * n_steps) for fraction in fractions)
    low = value_at_sql(f"step * (n_values - 1) DIV {n_steps}")
    high = value_at_sql(f"(step * (n_values - 1) + {n_steps - 1}) DIV {n_steps}")
    weight = f"step * (n_values - 1) % {n_steps} / {n_steps}"
    bounds_sql = f"transform(array({steps}), step -> struct({low} AS low, {high} AS high, {weight} AS weight))"
    interpolation_sql = "if(q.low = q.high, q.low, q.low + q.weight * (q.high - q.low))"
    return spans.selectExpr(
        key,
        "n_values",
        f"transform({bounds_sql}, q -> {interpolation_sql}) AS quantiles",
    )


def _overlaps_quantile_sql(start: str, size: str, n_steps: int) -> str:
    """Build a SQL predicate that checks whether ``size`` positions from ``start`` overlap a quantile boundary.

    The boundaries divide the group into ``n_steps`` equal intervals. Each falls on one position or between two,
    so at most ``2 * n_steps`` spans per group match.
    """
    last_position = "greatest(group_size - 1, 1)"
    next_step = f"(({start} - 1) * {n_steps} DIV {last_position} + 1)"
    return (
        f"{start} = 0 OR {next_step} * {last_position} < ({start} + {size}) * {n_steps}"
    )


def exact_auc(
    df: DataFrame, keys: Sequence[str], score_column: str, n_bad: Column, n_good: Column
) -> DataFrame:
    """Compute ``n_rows``, ``n_defaults``, ``default_rate``, ``avg_score`` and the exact ROC ``auc`` per group.

    Each row represents ``n_bad`` defaults and ``n_good`` non-defaults with its score; null scores are skipped.
    The AUC is the probability that a default scores higher than a non-default, with ties counted as 0.5. It is
    null unless both classes are present.
    """
    score_counts = (
        df.filter(col(score_column).isNotNull())
        .groupBy(*keys, score_column)
        .agg(F.sum(n_bad).alias("_bad"), F.sum(n_good).alias("_good"))
    )
    bad_count = col("_bad")
    good_count = col("_good")
    subtotals = (
        _partition_by_range(score_counts, keys, [score_column])
        .withColumn(
            "_good_below",
            _exclusive_prefix_sum(good_count, [*keys, "_range"], [score_column]),
        )
        .groupBy(*keys, "_range")
        .agg(
            F.sum(bad_count * (col("_good_below") + good_count / 2)).alias("_wins"),
            F.sum(col(score_column) * (bad_count + good_count)).alias("_score_sum"),
            F.sum(bad_count).alias("_bad"),
            F.sum(good_count).alias("_good"),
        )
        .withColumn(
            "_good_below",
            _exclusive_prefix_sum(good_count, keys, ["_range"]).cast("double"),
        )
    )
    n_rows = F.sum(bad_count + good_count)
    mann_whitney_u = F.sum(col("_wins") + bad_count * col("_good_below"))
    return subtotals.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        F.sum(bad_count).alias("n_defaults"),
        try_divide(F.sum(bad_count), n_rows).alias("default_rate"),
        try_divide(F.sum("_score_sum"), n_rows).alias("avg_score"),
        try_divide(
            mann_whitney_u, F.sum(bad_count).cast("double") * F.sum(good_count)
        ).alias("auc"),
    )


def labelled_auc(
    df: DataFrame, keys: Sequence[str], score_column: str = "score"
) -> DataFrame:
    """Compute :func:`exact_auc` for rows with a binary (0/1) ``label`` column."""
    return exact_auc(df, keys, score_column, col("label"), 1 - col("label"))
