"""Data quality audits for the data mart's assumptions: on-time delivery, unique keys and no data leakage."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from creditloom.months import is_on_dates
from creditloom.operators.labels import STANDARD_LABEL, with_application_date
from creditloom.operators.relational import union_tagged
from creditloom.runtime.small import report_grid
from creditloom.schemas import DATE, TEXT, schema_of


def source_readiness(
    sources: Mapping[str, DataFrame], months: Sequence[date]
) -> DataFrame:
    """Count on-time, late and off-cycle rows per source and month.

    Late rows arrived after their snapshot month; off-cycle rows are not dated on the first of the month.
    A month is ready when every source has at least one on-time row.
    """
    arrivals = {
        name: df.select("snapshot_date", "received_at") for name, df in sources.items()
    }
    classified = union_tagged(arrivals, "table_name").selectExpr(
        "table_name",
        "day(snapshot_date) = 1 AS on_cycle",
        "trunc(date(received_at), 'month') > snapshot_date AS late",
        "trunc(snapshot_date, 'month') AS snapshot_date",
    )
    counts = (
        classified.filter(is_on_dates(months))
        .groupBy("table_name", "snapshot_date")
        .agg(
            expr("count_if(on_cycle AND NOT late) AS n_on_time"),
            expr("count_if(on_cycle AND late) AS n_late"),
            expr("count_if(NOT on_cycle) AS n_off_cycle"),
        )
    )
    grid = report_grid(
        counts.sparkSession,
        schema_of(table_name=TEXT, snapshot_date=DATE),
        sources,
        months,
    )
    min_on_time = F.min("n_on_time").over(Window.partitionBy("snapshot_date"))
    return (
        grid.join(counts, grid.columns, "left")
        .fillna(0)
        .withColumn("month_ready", min_on_time > 0)
    )


def grain_violations(df: DataFrame, entity_column: str) -> DataFrame:
    """Find duplicate entity and date keys, and count their rows and distinct versions, ignoring ``received_at``."""
    content_columns = [name for name in df.columns if name != "received_at"]
    versions = (
        df.filter(col(entity_column).isNotNull()).groupBy(*content_columns).count()
    )
    return (
        versions.groupBy(col(entity_column).alias("entity_id"), "snapshot_date")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .filter("n_rows > 1")
    )


def find_unmatched_applications(
    attributes: DataFrame,
    financials: DataFrame,
    labels: DataFrame,
    lag_months: int = STANDARD_LABEL.mob,
) -> DataFrame:
    """Find applications that appear in any of the three tables but are missing from attributes or financials."""
    key_exprs = ["customer_id", "snapshot_date AS application_date"]
    keys_by_source = {
        "attributes": attributes.selectExpr(*key_exprs),
        "financials": financials.selectExpr(*key_exprs),
        "labels": with_application_date(labels, lag_months).select(
            "customer_id", "application_date"
        ),
    }
    return (
        union_tagged(keys_by_source, "origin")
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "application_date")
        .agg(
            *[
                expr(f"bool_or(origin = '{name}') AS in_{name}")
                for name in keys_by_source
            ]
        )
        .filter("NOT (in_attributes AND in_financials)")
    )


def leakage_audit(applications: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count historical, future-dated and late-arriving raw clickstream rows per application month.

    ``hindsight`` rows are historical rows that arrived after the application month: a backfill sees them, but
    the live run did not. Clicks are pre-aggregated by customer, month and arrival month, so even heavily skewed
    customers contribute few rows to the join.
    """
    has_customer_id = col("customer_id").isNotNull()
    click_counts = (
        clicks.filter(has_customer_id)
        .selectExpr(
            "customer_id",
            "snapshot_date AS click_date",
            "trunc(date(received_at), 'month') AS arrived",
        )
        .groupBy("customer_id", "click_date", "arrived")
        .count()
    )
    categories = {
        "history": "click_date <= snapshot_date",
        "future": "click_date > snapshot_date",
        "hindsight": "click_date <= snapshot_date AND arrived > snapshot_date",
    }
    per_application = (
        applications.filter(has_customer_id)
        .select("customer_id", "snapshot_date")
        .distinct()
        .join(click_counts, "customer_id", "left")
        .groupBy("customer_id", "snapshot_date")
        .agg(
            *[
                expr(f"sum(if({condition}, count, 0)) AS {category}")
                for category, condition in categories.items()
            ]
        )
    )
    return per_application.groupBy("snapshot_date").agg(
        count("*").alias("n_applications"),
        *[F.sum(category).alias(f"n_{category}_rows") for category in categories],
        *[
            count_if(col(category) > 0).alias(f"n_with_{category}")
            for category in categories
        ],
    )
