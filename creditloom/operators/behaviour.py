"""Online behaviour features: the mean, standard deviation and latest value of each clickstream measure.

Clicks from skewed customers (hot keys) are pre-aggregated into monthly summaries, so no join or window processes a
large number of rows for one customer. A summary is five times as wide as a click, so all other clicks are shuffled
once, unaggregated. The hundreds of expressions are SQL strings because each string takes only one JVM call.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr

from creditloom.operators.relational import double_array
from creditloom.operators.skew import split_frequent_keys
from creditloom.runtime.small import fits_one_task
from creditloom.schemas import LATEST_MEASURES, MEASURE_STDDEVS, MEASURE_MEANS, MEASURES

# Structs compare field by field with nulls first, so date ties are broken by the largest measure values.
_LATEST_ROW_SQL = f"max(struct(snapshot_date, {', '.join(MEASURES)})) AS newest"

# Per-customer window with the same ordering, and its cumulative frame up to the current row.
_CUSTOMER_WINDOW_SQL = (
    f"PARTITION BY customer_id ORDER BY snapshot_date, {', '.join(MEASURES)}"
)
_CUMULATIVE_WINDOW_SQL = f"OVER ({_CUSTOMER_WINDOW_SQL} ROWS UNBOUNDED PRECEDING)"

# Collect a customer's summaries in month order. There is at most one per month.
_SORTED_SUMMARIES_SQL = (
    "sort_array(collect_list(struct(month, n_rows, newest, moments)))"
)

# Merge moments with the parallel variance algorithm (Chan et al., 1979), which stays accurate near the 32-bit limit.
_MERGE_MOMENTS_SQL = """(so_far, month) -> zip_with(so_far, month.moments, (a, b) ->
    CASE WHEN b.n = 0 THEN a WHEN a.n = 0 THEN b ELSE named_struct(
        'n', a.n + b.n,
        'total', a.total + b.total,
        'squares', a.squares + b.squares + pow(a.total / a.n - b.total / b.n, 2) * a.n * b.n / (a.n + b.n)
    ) END)"""


def _expand_measure_templates(*templates: str) -> list[str]:
    return [
        template.format(m=measure, i=index)
        for template in templates
        for index, measure in enumerate(MEASURES)
    ]


# Merging partial variances of equal values can leave floating-point error in the mean's last bit; treat it as 0.
_FEATURE_EXPRS = _expand_measure_templates(
    "{m}_mean",
    "if({m}_std < abs({m}_mean) * 1e-15, 0D, {m}_std) AS {m}_std",
    "newest.{m} AS {m}_latest",
)


def summarise_behaviour(clicks: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_rows``, ``latest_date`` and the 60 behaviour features per key, from batch or streaming input."""
    stat_exprs = _expand_measure_templates(
        "avg({m}) AS {m}_mean", "stddev_samp({m}) AS {m}_std"
    )
    summary = clicks.groupBy(*keys).agg(
        *map(expr, ["count(*) AS n_rows", _LATEST_ROW_SQL, *stat_exprs])
    )
    return summary.selectExpr(
        *keys, "n_rows", "newest.snapshot_date AS latest_date", *_FEATURE_EXPRS
    )


def monthly_summaries(
    clicks: DataFrame, known_from: str | Column = "snapshot_date"
) -> DataFrame:
    """Aggregate clicks by ``customer_id`` and effective ``month``, as given by ``known_from``.

    Each summary has ``n_rows``, the latest row (``newest``) and ``moments``, which holds each measure's non-null
    count, sum and sum of squared deviations.
    """
    dated = _with_month(clicks, known_from)
    if fits_one_task(dated):
        return _summarise_months(
            dated.repartition(
                dated.sparkSession.sparkContext.defaultParallelism, "customer_id"
            )
        )
    non_skewed, skewed, n_tasks = split_frequent_keys(dated, "customer_id")
    # A union of co-partitioned inputs preserves their partitioning, which avoids a downstream shuffle by customer.
    return _summarise_months(non_skewed).unionByName(
        _summarise_months(skewed).repartition(n_tasks, "customer_id")
    )


def behaviour_from_clicks(
    applications: DataFrame,
    clicks: DataFrame,
    known_from: str | Column = "snapshot_date",
) -> DataFrame:
    """Compute point-in-time behaviour features for each ``customer_id`` and ``snapshot_date`` with click history.

    If the clickstream fits in one task, skew detection is skipped and all customers are pre-aggregated.
    """
    if fits_one_task(clicks):
        return behaviour_at_application(
            applications, monthly_summaries(clicks, known_from)
        )
    non_skewed, skewed, _ = split_frequent_keys(
        _with_month(clicks, known_from), "customer_id"
    )
    spine = (
        applications.select("customer_id", "snapshot_date")
        .distinct()
        .toDF("customer_id", "applied")
    )
    history = non_skewed.join(spine.hint("shuffle_hash"), "customer_id").filter(
        "month <= applied"
    )
    non_skewed_features = summarise_behaviour(
        history, *spine.columns
    ).withColumnRenamed("applied", "snapshot_date")
    skewed_features = behaviour_at_application(applications, _summarise_months(skewed))
    return non_skewed_features.drop("n_rows", "latest_date").unionByName(
        skewed_features
    )


def behaviour_at_application(
    applications: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Compute behaviour features for each ``customer_id`` and ``snapshot_date`` with summaries up to that date."""
    spine = applications.select("customer_id", "snapshot_date").distinct()
    # Build the hash table on the narrow two-column spine to avoid sorting the wide summaries.
    joined = summaries.join(spine.hint("shuffle_hash"), "customer_id").filter(
        "month <= snapshot_date"
    )
    return _merge_summaries(
        joined.groupBy(*spine.columns).agg(expr(f"{_SORTED_SUMMARIES_SQL} AS known"))
    ).drop("n_history")


def monthly_behaviour(clicks: DataFrame) -> DataFrame:
    """Compute ``n_history`` and the cumulative behaviour features as of each month a customer was active."""
    if fits_one_task(clicks):
        return _history_from_summaries(monthly_summaries(clicks))
    non_skewed, skewed, _ = split_frequent_keys(
        _with_month(clicks, "snapshot_date"), "customer_id"
    )
    return _history_from_clicks(non_skewed).unionByName(
        _history_from_summaries(_summarise_months(skewed))
    )


def packed_behaviour() -> list[Column]:
    """Pack the 60 behaviour columns into the arrays ``fe_mean``, ``fe_std`` and ``fe_latest``."""
    return [
        double_array(MEASURE_MEANS).alias("fe_mean"),
        double_array(MEASURE_STDDEVS).alias("fe_std"),
        array(*LATEST_MEASURES).alias("fe_latest"),
    ]


def _with_month(clicks: DataFrame, known_from: str | Column) -> DataFrame:
    identified_clicks = clicks.filter(col("customer_id").isNotNull())
    return identified_clicks.select(
        "customer_id", coalesce(known_from).alias("month"), "snapshot_date", *MEASURES
    )


def _summarise_months(clicks: DataFrame) -> DataFrame:
    moments = _expand_measure_templates(
        "struct(count({m}) AS n, sum(double({m})) AS total, var_pop({m}) * count({m}) AS squares)"
    )
    agg_exprs = [
        "count(*) AS n_rows",
        _LATEST_ROW_SQL,
        f"array({', '.join(moments)}) AS moments",
    ]
    return clicks.groupBy("customer_id", "month").agg(*map(expr, agg_exprs))


def _history_from_clicks(clicks: DataFrame) -> DataFrame:
    """Compute cumulative statistics per customer in a single pass and keep the latest row of each month."""
    cumulative = clicks.selectExpr(
        "customer_id",
        "snapshot_date",
        f"struct({', '.join(MEASURES)}) AS newest",
        # The struct distinguishes a next row with a null date from the end of the partition.
        f"lead(struct(snapshot_date)) OVER ({_CUSTOMER_WINDOW_SQL}) AS next",
        f"count(*) {_CUMULATIVE_WINDOW_SQL} AS n_history",
        *_expand_measure_templates(
            f"avg({{m}}) {_CUMULATIVE_WINDOW_SQL} AS {{m}}_mean",
            f"stddev_samp({{m}}) {_CUMULATIVE_WINDOW_SQL} AS {{m}}_std",
        ),
    )
    month_ends = cumulative.filter("next IS DISTINCT FROM struct(snapshot_date)")
    return month_ends.selectExpr(
        "customer_id", "snapshot_date", "n_history", *_FEATURE_EXPRS
    )


def _history_from_summaries(summaries: DataFrame) -> DataFrame:
    histories = summaries.groupBy("customer_id").agg(
        expr(f"{_SORTED_SUMMARIES_SQL} AS history")
    )
    months = histories.selectExpr(
        "*", "posexplode(history.month) AS (place, snapshot_date)"
    )
    return _merge_summaries(
        months.withColumn("known", expr("slice(history, 1, place + 1)"))
    )


def _merge_summaries(histories: DataFrame) -> DataFrame:
    """Merge the monthly summaries in the ``known`` array into features for each customer and date."""
    merged = histories.selectExpr(
        "customer_id",
        "snapshot_date",
        "aggregate(known, 0L, (n, summary) -> n + summary.n_rows) AS n_history",
        "array_max(known.newest) AS newest",
        f"aggregate(slice(known, 2, size(known)), known[0].moments, {_MERGE_MOMENTS_SQL}) AS moments",
    )
    stat_exprs = _expand_measure_templates(
        "try_divide(moments[{i}].total, moments[{i}].n) AS {m}_mean",
        "sqrt(try_divide(moments[{i}].squares, moments[{i}].n - 1)) AS {m}_std",
    )
    base_columns = ["customer_id", "snapshot_date", "n_history"]
    return merged.selectExpr(*base_columns, "newest", *stat_exprs).selectExpr(
        *base_columns, *_FEATURE_EXPRS
    )
