"""Data profiling of the raw sources, used to justify the cleaning rules."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
    when,
)

from creditloom.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, is_full_match
from creditloom.operators.cleaning import (
    CleaningRules,
    apply_rules,
    parse_numeric_columns,
)
from creditloom.operators.ordered import exact_quantiles
from creditloom.operators.relational import (
    melt_numbers,
    quoted,
    top_k,
    union_all,
    union_tagged,
)
from creditloom.runtime.small import literal_table
from creditloom.schemas import INT, TEXT, schema_of

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def table_profile(df: DataFrame) -> DataFrame:
    """Return a single row with the row, column and distinct customer counts."""
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        count_distinct("customer_id").alias("n_customers"),
    )


def detect_numeric_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, bool]:
    """Return whether each string column holds only numeric values. All-null columns are omitted."""
    checks = [
        bool_and(is_full_match(col(name), f"{DECIMAL_PATTERN}|NaN|-?Infinity"))
        for name in columns
    ]
    results = df.agg(*checks).first() if columns else ()
    return {
        name: is_numeric
        for name, is_numeric in zip(columns, results, strict=True)
        if is_numeric is not None
    }


def reconcile_columns(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare bronze and silver non-null counts per month and shared column, with silver's mean or distinct count."""
    shared_cols = [
        name
        for name in silver.columns
        if name in bronze.columns and name != "snapshot_date"
    ]
    numeric_cols = [
        name for name in shared_cols if dict(silver.dtypes)[name] in ("int", "double")
    ]
    keys = ["snapshot_date", "column_name"]

    def aggregate_columns(
        df: DataFrame, columns: Sequence[str], template: str
    ) -> DataFrame:
        structs = ", ".join(
            f"struct('{name}' AS column_name, {template.format(quoted(name))})"
            for name in columns
        )
        monthly_stats = df.groupBy("snapshot_date").agg(
            expr(f"array({structs}) AS cells")
        )
        return monthly_stats.select("snapshot_date", inline("cells"))

    means = aggregate_columns(
        silver, numeric_cols, "count({0}) AS n_silver, avg({0}) AS mean_value"
    )
    string_cols = [
        col(name).cast("string") for name in shared_cols if name not in numeric_cols
    ]
    melted = silver.select("snapshot_date", *string_cols).unpivot(
        "snapshot_date", None, "column_name", "value"
    )
    counts = melted.groupBy(*keys).agg(
        count("value").alias("n_silver"), expr("count(DISTINCT value) n_distinct")
    )
    bronze_counts = aggregate_columns(bronze, shared_cols, "count({0}) AS n_bronze")
    return bronze_counts.join(means.unionByName(counts, allowMissingColumns=True), keys)


def monthly_counts(
    tables: Mapping[str, DataFrame],
    n_tasks: int | None = None,
    hot_keys: Sequence[str] = (),
) -> DataFrame:
    """Count rows and distinct customers for each ``table_name`` and ``snapshot_date`` that has data.

    Snapshots have about one row per customer and month, so map-side aggregation only wastes memory. If ``n_tasks``
    is set, rows are repartitioned into that many tasks before aggregating. Rows whose customer ID is null or in
    ``hot_keys`` are then salted with their input partition ID to avoid skew.
    """
    key_dfs = {
        name: df.select("snapshot_date", "customer_id") for name, df in tables.items()
    }
    tagged = union_tagged(key_dfs, "table_name")
    customer_id = col("customer_id")
    if n_tasks is None:
        by_month = tagged.groupBy("table_name", "snapshot_date")
        return by_month.agg(
            count("*").alias("n_rows"), count_distinct(customer_id).alias("n_customers")
        )

    table_names = lit(list(tables))
    salted = tagged.select(
        (array_position(table_names, col("table_name")) - 1).alias("position"),
        "snapshot_date",
        customer_id,
        when(
            customer_id.isNull() | customer_id.isin(*hot_keys), spark_partition_id()
        ).alias("share"),
    )
    partial_counts = (
        salted.repartition(n_tasks, *salted.columns).groupBy(*salted.columns).count()
    )
    is_unsalted = col("share").isNull()
    return partial_counts.groupBy(
        table_names[col("position")].alias("table_name"), "snapshot_date"
    ).agg(
        F.sum("count").alias("n_rows"),
        (count_if(is_unsalted) + count_distinct(when(~is_unsalted, customer_id))).alias(
            "n_customers"
        ),
    )


def approx_customer_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per table. Only HyperLogLog sketches are shuffled."""
    month_start = trunc("snapshot_date", "month").alias("month_start")
    key_dfs = {
        name: df.filter("snapshot_date IS NOT NULL").select(month_start, "customer_id")
        for name, df in tables.items()
    }
    sketches = (
        union_tagged(key_dfs, "table_name")
        .groupBy("table_name", "month_start")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("table_name").orderBy("month_start")
    )
    return sketches.select(
        "table_name",
        "month_start",
        "n_rows",
        hll_sketch_estimate("sketch").alias("approx_customers"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_customers_to_date"),
    )


def dirty_value_counts(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count rows with underscores, placeholders and out-of-range numbers per column, in a single scan."""
    flagged = df.withColumns(
        {f"{name}_underscore": df[name].contains("_") for name in rules.text_numbers}
    )
    checks = [
        *[
            (name, "underscore", col(f"{name}_underscore"))
            for name in rules.text_numbers
        ],
        *[
            (name, "placeholder", col(name) == token)
            for name, token in rules.placeholders.items()
        ],
        *[
            (name, "out_of_range", ~valid_range.holds(col(name)))
            for name, valid_range in rules.ranges.items()
        ],
    ]
    metrics = [
        struct(lit(name), lit(issue), count_if(is_dirty))
        for name, issue, is_dirty in checks
    ]
    counts = parse_numeric_columns(flagged, rules).agg(
        array(*metrics).alias("found"), count("*").alias("n_rows")
    )
    return counts.select(
        inline("found").alias("column_name", "issue", "n_dirty"), "n_rows"
    )


def find_invalid_examples(
    df: DataFrame, column: str, is_invalid: Column, k: int
) -> DataFrame:
    """Return the first ``k`` invalid rows by ``received_at``, with the raw value of ``column``."""
    invalid_df = df.filter(is_invalid).select(
        "received_at", "customer_id", "snapshot_date", column
    )
    order_by = [col(name).asc_nulls_last() for name in invalid_df.columns]
    return (
        top_k(invalid_df, order_by, k, "example_no")
        .drop("received_at")
        .withColumnRenamed(column, "raw_value")
    )


def numeric_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, min, max and exact 99th percentile of every numeric column in the tables."""
    profiled_cols, melted_dfs = [], []
    for table_name, df in tables.items():
        columns = [
            name for name, dtype in df.dtypes if dtype in ("int", "bigint", "double")
        ]
        melted_dfs.append(
            melt_numbers(df, [], columns).withColumn(
                "position", col("position") + len(profiled_cols)
            )
        )
        profiled_cols += [(table_name, column) for column in columns]

    stats = exact_quantiles(
        union_all(melted_dfs),
        "position",
        "value",
        [Fraction(0), Fraction(99, 100), Fraction(1)],
    )
    column_lookup = literal_table(
        stats.sparkSession,
        [(position, *name) for position, name in enumerate(profiled_cols)],
        schema_of(position=INT, table_name=TEXT, column_name=TEXT),
    )
    return column_lookup.join(stats, "position", "left").selectExpr(
        "table_name",
        "column_name",
        "coalesce(n_values, 0) AS n_values",
        "quantiles[0] AS min_value",
        "quantiles[2] AS max_value",
        "quantiles[1] AS p99",
    )


def approx_quantile_profile(
    df: DataFrame, columns: Sequence[str], accuracy: int = 4000
) -> DataFrame:
    """Compute each column's exact count, min and max, plus p01, p50 and p99 within ``1 / accuracy`` rank error."""
    stats = (
        melt_numbers(df, [], columns)
        .groupBy("position")
        .agg(
            count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            percentile_approx("value", [0.01, 0.5, 0.99], accuracy).alias("quantiles"),
            F.max("value").alias("max_value"),
        )
    )
    column_lookup = literal_table(
        df.sparkSession, enumerate(columns), schema_of(position=INT, feature=TEXT)
    )
    return column_lookup.join(stats, "position", "left").selectExpr(
        "feature",
        "coalesce(n_values, 0) AS n_values",
        "min_value",
        "quantiles[0] AS p01",
        "quantiles[1] AS p50",
        "quantiles[2] AS p99",
        "max_value",
    )


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values, breaking ties by ascending byte order."""
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("n_rows"))
    )
    return top_k(counts, [desc("n_rows"), asc(column)], k)


def category_domains(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct value of each string column, including null."""
    melted = df.unpivot([], list(columns), "column_name", "category")
    return melted.groupBy("column_name", "category").agg(count("*").alias("n_rows"))


def customers_without_history(applicants: DataFrame, history: DataFrame) -> DataFrame:
    """Return distinct applicants absent from ``history``. Uses an aggregate instead of an anti-join to avoid skew."""
    customer_ids = {
        "applicants": applicants.select("customer_id"),
        "history": history.select("customer_id"),
    }
    return (
        union_tagged(customer_ids, "origin")
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(expr("bool_or(origin = 'history') AS has_history"))
        .filter("NOT has_history")
        .select("customer_id")
    )


def history_coverage(applicants: DataFrame, history: DataFrame) -> DataFrame:
    """Return a one-row summary of how many customers have history, and their min and max snapshot counts.

    Coverage is all customers with history divided by applicants, so non-applicant visitors can push it above 100%.
    """
    key_dfs = {
        "applicants": applicants.selectExpr(
            "customer_id", "date(NULL) AS snapshot_date"
        ),
        "history": history.select("customer_id", "snapshot_date"),
    }
    customers = (
        union_tagged(key_dfs, "origin")
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            expr("bool_or(origin = 'applicants') AS applied"),
            expr("bool_or(origin = 'history') AS has_history"),
            count_distinct("snapshot_date").alias("n_snapshots"),
        )
    )
    return customers.selectExpr(
        "count_if(applied) AS n_applicants",
        "count_if(has_history) AS n_with_clickstream",
        "count_if(NOT has_history) AS n_without_clickstream",
        "round(try_divide(100 * count_if(has_history), count_if(applied)), 1) AS coverage_pct",
        "min(n_snapshots) FILTER (WHERE has_history) AS min_snapshots",
        "max(n_snapshots) FILTER (WHERE has_history) AS max_snapshots",
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer each string column's type per month as a CSV reader would, with value counts for each type."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    value = col("value")
    value_type = (
        when(value.isNull() | (value == ""), "empty")
        .when(~is_full_match(value, DECIMAL_PATTERN), "text")
        .when(is_full_match(value, INTEGER_PATTERN), "integer")
        .otherwise("decimal")
    )
    counts = (
        df.unpivot("snapshot_date", string_cols, "column_name", "value")
        .withColumn("kind", value_type)
        .groupBy("column_name", "snapshot_date")
        .agg(
            *[
                expr(f"count_if(kind = '{k}') AS n_{k}")
                for k in ("empty", "integer", "decimal", "text")
            ]
        )
    )
    return counts.selectExpr(
        "*",
        """CASE WHEN n_text > 0 THEN 'text' WHEN n_decimal > 0 THEN 'decimal'
                WHEN n_integer > 0 THEN 'integer' ELSE 'text' END AS inferred_type""",
    )


def cleaning_impact(
    df: DataFrame, rules: CleaningRules, columns: Sequence[str]
) -> DataFrame:
    """Count the values that were null at source, nulled by the cleaning rules or retained, per column and month."""
    flagged = df.selectExpr(
        "*", *[f"{name} IS NULL AS {name}_missing" for name in columns]
    )
    count_structs = ", ".join(
        f"('{name}', count_if({name}_missing), count({name}))" for name in columns
    )
    monthly_stats = (
        apply_rules(flagged, rules)
        .groupBy("snapshot_date")
        .agg(count("*").alias("n_rows"), expr(f"array({count_structs}) AS tallies"))
    )
    return monthly_stats.selectExpr(
        "*", "inline(tallies) AS (column_name, n_missing, n_kept)"
    ).selectExpr(
        "column_name",
        "snapshot_date",
        "n_missing",
        "n_rows - n_missing - n_kept AS n_nulled",
        "n_kept",
        "(n_rows - n_missing - n_kept) / n_rows AS nulled_share",
    )
