"""Score and feature drift against a baseline, binned by the baseline's quantiles (deciles by default).

Only the baseline is sorted. All other rows are joined to a few bin edges per model or feature and then counted.
"""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    percentile_approx,
    struct,
    when,
)

from creditloom.functions.governance import (
    bin_index,
    population_stability_index,
    stability_term,
)
from creditloom.operators.features import round_doubles
from creditloom.operators.ordered import exact_quantiles
from creditloom.operators.relational import melt_numbers, column_name_at_position
from creditloom.runtime.small import broadcast_if_small, collect_small, literal_table
from creditloom.runtime.workspace import materialize
from creditloom.schemas import DATE, LONG, schema_of

N_BINS = 10


def _edge_fractions(n_bins: int) -> list[Fraction]:
    if n_bins < 2:
        raise ValueError("drift needs at least two bins")
    return [Fraction(edge, n_bins) for edge in range(1, n_bins)]


def count_bins(
    df: DataFrame, keys: Sequence[str], value_column: str, n_bins: int = N_BINS
) -> DataFrame:
    """Compute ``n_rows``, ``n_values``, ``avg_value`` and the per-bin arrays ``counts`` and ``shares`` for each key.

    Each row must have an ascending ``edges`` array; a value's bin index is the number of edges at or below it.
    Supports batch and streaming input.
    """
    edges = [f"get(edges, {index})" for index in range(n_bins - 1)]
    counts_sql = ", ".join(f"count_if(bin_no = {bin_no})" for bin_no in range(n_bins))
    return (
        df.withColumn("bin_no", bin_index(value_column, edges))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            count(value_column).alias("n_values"),
            avg(value_column).alias("avg_value"),
            expr(f"array({counts_sql}) AS counts"),
        )
        .withColumn("shares", expr("transform(counts, n -> try_divide(n, n_values))"))
    )


def psi() -> Column:
    """Return the population stability index (PSI) of a row's ``shares`` against its ``baseline_shares``."""
    return population_stability_index(col("shares"), col("baseline_shares"))


def _first_month_value(column: str) -> Column:
    return first(column).over(Window.partitionBy("model_id").orderBy("snapshot_date"))


def get_baseline_scores(scores: DataFrame) -> DataFrame:
    """Return the scores from each model id's earliest month, which remains its baseline across versions."""
    first_months = scores.groupBy("model_id").agg(
        F.min("snapshot_date").alias("snapshot_date")
    )
    return scores.join(broadcast_if_small(first_months), ["model_id", "snapshot_date"])


def bin_edges(baseline: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Compute the exact inner ``edges`` that split each model id's scores into equal-frequency bins."""
    quantiles = exact_quantiles(baseline, "model_id", "score", _edge_fractions(n_bins))
    return quantiles.selectExpr("model_id", "quantiles AS edges")


def approx_bin_edges(
    baseline: DataFrame, n_bins: int = N_BINS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate :func:`bin_edges` without a sort, with a relative rank error of at most ``1 / accuracy``."""
    edges = percentile_approx(
        "score", [float(fraction) for fraction in _edge_fractions(n_bins)], accuracy
    )
    # The quantile sketch depends on merge order, so materialize it to give every consumer the same edges.
    return materialize(baseline.groupBy("model_id").agg(edges.alias("edges")))


def score_drift(
    scores: DataFrame, *, n_bins: int = N_BINS, approximate: bool = False
) -> DataFrame:
    """Apply :func:`count_bins` per model id and month, adding ``edges``, ``psi`` and the baseline date and shares."""
    compute_edges = approx_bin_edges if approximate else bin_edges
    edges = broadcast_if_small(compute_edges(get_baseline_scores(scores), n_bins))
    monthly_counts = count_bins(
        scores.join(edges, "model_id"), ["model_id", "snapshot_date"], "score", n_bins
    )
    return (
        monthly_counts.join(edges, "model_id")
        .withColumn("baseline_date", _first_month_value("snapshot_date"))
        .withColumn("baseline_shares", _first_month_value("shares"))
        .withColumn("psi", psi())
    )


def score_histogram(drift: DataFrame) -> DataFrame:
    """Explode each :func:`score_drift` row into one row per bin, including empty bins."""
    return drift.selectExpr("*", "posexplode(counts) AS (bin_no, n_scores)").selectExpr(
        "model_id",
        "snapshot_date",
        "bin_no",
        "get(edges, bin_no - 1) AS lower_edge",
        "get(edges, bin_no) AS upper_edge",
        "n_scores",
        "shares[bin_no] AS share",
        "baseline_shares[bin_no] AS baseline_share",
    )


def score_volume(scores: DataFrame) -> DataFrame:
    """Compute the score count and mean per model id and month, along with the baseline month's mean."""
    return (
        scores.groupBy("model_id", "snapshot_date")
        .agg(count("*").alias("n_scored"), avg("score").alias("avg_score"))
        .withColumn("baseline_date", _first_month_value("snapshot_date"))
        .withColumn("baseline_avg_score", _first_month_value("avg_score"))
    )


def version_drift(scores: DataFrame) -> DataFrame:
    """Compute :func:`score_drift` per model version (``model_name``), each with its own first month as baseline."""
    drift = score_drift(scores.withColumn("model_id", struct("model_id", "model_name")))
    return drift.select("model_id.*", *drift.drop("model_id").columns)


def count_feature_bins(
    melted: DataFrame, baseline: DataFrame, group_column: str, n_bins: int = N_BINS
) -> DataFrame:
    """Apply :func:`count_bins` to melted features per ``position`` and ``group_column``, using baseline quantiles."""
    quantiles = exact_quantiles(baseline, "position", "value", _edge_fractions(n_bins))
    edges = broadcast_if_small(quantiles.selectExpr("position", "quantiles AS edges"))
    return count_bins(
        melted.join(edges, "position", "left"),
        ["position", group_column],
        "value",
        n_bins,
    )


def feature_drift(
    features: DataFrame,
    columns: Sequence[str],
    baseline_end: date,
    n_bins: int = N_BINS,
) -> DataFrame:
    """Compute each feature's null rate and PSI per month after ``baseline_end``, against all months up to it."""
    rounded = materialize(
        round_doubles(features.select(_post_baseline_month(baseline_end), *columns))
    )
    in_baseline = col("snapshot_date").isNull()
    melted = melt_numbers(rounded, ["snapshot_date"], columns)
    baseline_shares = F.max(when(in_baseline, col("shares"))).over(
        Window.partitionBy("position")
    )
    return (
        count_feature_bins(melted, melted.filter(in_baseline), "snapshot_date", n_bins)
        .withColumn("baseline_shares", baseline_shares)
        .filter(~in_baseline)
        .select(
            column_name_at_position(columns).alias("feature"),
            "snapshot_date",
            "n_values",
            expr("(n_rows - n_values) / n_rows AS null_share"),
            psi().alias("psi"),
        )
    )


def category_drift(
    features: DataFrame, columns: Sequence[str], baseline_end: date
) -> DataFrame:
    """Compute the PSI and the share of values unseen in the baseline, per categorical feature and later month.

    Each distinct value, including null, is its own bin. Both metrics are null if the baseline is empty.
    """
    counts = materialize(
        features.select(_post_baseline_month(baseline_end), *columns)
        .unpivot("snapshot_date", list(columns), "feature", "category")
        .groupBy("feature", "category", "snapshot_date")
        .count()
    )
    month_sizes = (
        counts.filter(col("feature") == columns[0])
        .groupBy("snapshot_date")
        .sum("count")
    )
    row_counts = dict(collect_small(month_sizes, "months"))
    n_baseline = row_counts.pop(None, None)
    months = literal_table(
        features.sparkSession,
        row_counts.items(),
        schema_of(snapshot_date=DATE, n_rows=LONG),
    )

    in_baseline = col("snapshot_date").isNull()
    eval_months = when(in_baseline, lit(list(row_counts))).otherwise(
        array("snapshot_date")
    )
    share = col("now") / col("n_rows")
    baseline_share = col("then") / lit(n_baseline)
    return (
        counts.select(
            "feature",
            "category",
            "count",
            in_baseline.alias("old"),
            explode(eval_months).alias("month"),
        )
        .groupBy("feature", "category", col("month").alias("snapshot_date"))
        .agg(
            expr("sum(if(old, count, 0))").alias("then"),
            expr("sum(if(old, 0, count))").alias("now"),
        )
        .join(broadcast(months), "snapshot_date")
        .groupBy("feature", "snapshot_date", "n_rows")
        .agg(
            F.sum(share * (baseline_share == 0).cast("int")).alias("unseen_share"),
            F.sum(stability_term(share, baseline_share)).alias("psi"),
        )
    )


def _post_baseline_month(baseline_end: date) -> Column:
    """Return ``snapshot_date`` for rows after the baseline period, and null for baseline rows."""
    return when(col("snapshot_date") > baseline_end, col("snapshot_date")).alias(
        "snapshot_date"
    )
