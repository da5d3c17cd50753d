"""Streaming jobs. Each takes raw source streams and applies the same operators as its batch version."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

from creditloom.functions.governance import drift_alert
from creditloom.months import is_on_dates
from creditloom.operators import drift
from creditloom.operators.behaviour import summarise_behaviour
from creditloom.operators.cleaning import (
    clean_attributes,
    clean_clickstream,
    clean_financials,
    clean_ledger,
)
from creditloom.operators.features import (
    APPLICATION_KEYS,
    features_from_summaries,
    with_credit_ratios,
)
from creditloom.operators.labels import (
    STANDARD_LABEL,
    LabelDefinition,
    filter_label_rows,
    label_store,
)
from creditloom.operators.monitoring import MODEL_MONTH
from creditloom.operators.performance import filter_valid_scores
from creditloom.operators.portfolio import loan_status
from creditloom.plans.serving import Roster
from creditloom.runtime.small import broadcast_if_small, narrow_to_keys
from creditloom.schemas import CREDIT_RATIOS, LABEL_STORE_SCHEMA, PREDICTIONS_SCHEMA
from creditloom.sources.csv_files import with_snapshot_date
from creditloom.sources.tables import BY_MODEL_AND_MONTH, PartitionedTable, RawTable
from creditloom.streaming.sinks import (
    FILES_PER_PARTITION,
    N_BUCKETS,
    StreamJob,
    append_distinct,
    append_to,
    append_transformed,
    upsert_into,
)


def ingest_bronze(
    source: DataFrame,
    months: Sequence[date],
    path: str,
    files_per_month: int = FILES_PER_PARTITION,
) -> StreamJob:
    """Append source rows, unchanged, to the bronze partition for their snapshot month."""
    df = with_snapshot_date(source)
    table = RawTable(source.sparkSession, path, df.schema)
    return append_to(df.filter(is_on_dates(months)), table, files_per_month)


def emit_labels(
    ledger: DataFrame,
    months: Sequence[date],
    path: str,
    definition: LabelDefinition = STANDARD_LABEL,
) -> StreamJob:
    """Append deduplicated labels. A restatement that changes a label is appended as a new row."""
    labels = label_store(
        clean_ledger(filter_label_rows(ledger.filter(is_on_dates(months)), definition)),
        definition,
    )
    return append_distinct(
        labels, PartitionedTable(ledger.sparkSession, path, LABEL_STORE_SCHEMA)
    )


def join_profiles(
    attributes: DataFrame,
    financials: DataFrame,
    months: Sequence[date],
    path: str,
    n_salts: int = 3,
) -> StreamJob:
    """Append a profile with credit ratios once an application's attributes and financials have both arrived.

    Both sides are cleaned and projected before the join, so its state holds no PII. A stream's hot keys aren't known
    in advance, so each row is hashed to one of ``n_salts`` salts and replicated for every salt of the other side.
    This spreads an application over ``n_salts`` squared tasks. Don't change ``n_salts`` across restarts.
    """

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salted_df = df.withColumn(salt_col, pmod(F.hash(*df.columns), lit(n_salts)))
        return salted_df.withColumn(
            other_salt_col, explode(sequence(lit(0), lit(n_salts - 1)))
        )

    salt_cols = ["person_slice", "ratio_slice"]
    salted_attributes = add_salts(
        clean_attributes(attributes.filter(is_on_dates(months))), *salt_cols
    )
    ratios = with_credit_ratios(
        clean_financials(financials.filter(is_on_dates(months)))
    )
    joined_df = salted_attributes.join(
        add_salts(
            ratios.select(*APPLICATION_KEYS, *CREDIT_RATIOS), *reversed(salt_cols)
        ),
        APPLICATION_KEYS + salt_cols,
    )
    profiles = joined_df.drop(*salt_cols)
    return append_to(
        profiles, PartitionedTable(attributes.sparkSession, path, profiles.schema)
    )


def track_behaviour(
    clicks: DataFrame, months: Sequence[date], path: str, n_buckets: int = N_BUCKETS
) -> StreamJob:
    """Upsert each customer's behaviour features. The state per customer has a fixed size."""
    valid_clicks = clean_clickstream(clicks.filter(is_on_dates(months))).filter(
        "customer_id IS NOT NULL"
    )
    return upsert_into(
        summarise_behaviour(valid_clicks, "customer_id"),
        path,
        ["customer_id"],
        "n_rows",
        n_buckets,
    )


def track_loans(
    ledger: DataFrame, months: Sequence[date], path: str, n_buckets: int = N_BUCKETS
) -> StreamJob:
    """Upsert each loan's current and worst delinquency."""
    status = loan_status(clean_ledger(ledger.filter(is_on_dates(months))))
    return upsert_into(status, path, ["loan_id"], "n_rows", n_buckets)


def score_applications(
    attributes: DataFrame,
    financials: DataFrame,
    summaries: DataFrame,
    roster: Roster,
    path: str,
) -> StreamJob:
    """Score incoming applications with the model for their month, using stored financials and click summaries.

    ``summaries`` is pre-aggregated by month, so micro-batches never read or aggregate the raw clickstream.
    """

    def score_batch(batch_df: DataFrame) -> DataFrame:
        batch_financials = narrow_to_keys(
            financials, batch_df.select(*APPLICATION_KEYS)
        )
        batch_summaries = narrow_to_keys(summaries, batch_df.select("customer_id"))
        return roster.predictions(
            features_from_summaries(batch_df, batch_financials, batch_summaries)
        )

    applications = clean_attributes(attributes.filter(is_on_dates(roster.months)))
    table = PartitionedTable(
        attributes.sparkSession, path, PREDICTIONS_SCHEMA, BY_MODEL_AND_MONTH
    )
    return append_transformed(applications, score_batch, table)


def monitor_drift(
    scores: DataFrame, stored_scores: DataFrame, path: str, n_bins: int = drift.N_BINS
) -> StreamJob:
    """Upsert each model id's monthly PSI and alert, using its first month in ``stored_scores`` as the baseline.

    A model id with no stored scores still reports its volume, with a null PSI and alert. The state per model month
    is one counter per bin.
    """
    baseline_stats = drift.score_drift(
        drift.get_baseline_scores(filter_valid_scores(stored_scores)), n_bins=n_bins
    )
    baselines = broadcast_if_small(
        baseline_stats.select("model_id", "edges", "baseline_shares")
    )
    bin_counts = drift.count_bins(
        filter_valid_scores(scores).join(baselines, "model_id", "left"),
        [*MODEL_MONTH, "baseline_shares"],
        "score",
        n_bins,
    )
    monthly_drift = bin_counts.withColumn("psi", drift.psi()).select(
        *MODEL_MONTH,
        col("n_rows").alias("n_scores"),
        col("avg_value").alias("avg_score"),
        "psi",
        when(col("psi").isNotNull(), drift_alert(col("psi"))).alias("alert"),
    )
    return upsert_into(monthly_drift, path, MODEL_MONTH, "n_scores")
