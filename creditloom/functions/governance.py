"""Model quality metrics and the thresholds that determine a model's governance status."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, log, when, zip_with

# Governance thresholds: the minimum acceptable AUC, and the score drift levels that trigger review or retraining.
AUC_FLOOR = 0.85
PSI_WATCH = 0.10
PSI_RETRAIN = 0.25

# Added to every bin share to avoid log(0) for empty bins.
_PSI_EPSILON = 1e-6


def gini(auc: Column) -> Column:
    return 2 * auc - 1


def bin_index(value: str, edges: Sequence[str]) -> Column:
    """Return the number of ascending bin edges at or below the value. The value and edges are SQL expressions."""
    when_clauses = " ".join(
        f"WHEN {value} < {edge} THEN {index}" for index, edge in enumerate(edges)
    )
    return expr(
        f"CASE {when_clauses} WHEN {value} >= {edges[-1]} THEN {len(edges)} END"
    )


def stability_term(share: Column, baseline_share: Column) -> Column:
    """Return one bin's contribution to the population stability index (PSI)."""
    actual = share + _PSI_EPSILON
    expected = baseline_share + _PSI_EPSILON
    return (actual - expected) * log(actual / expected)


def population_stability_index(shares: Column, baseline_shares: Column) -> Column:
    """Compute the PSI between two arrays of bin shares."""
    terms = zip_with(shares, baseline_shares, stability_term)
    return aggregate(terms, lit(0.0), lambda total, term: total + term)


def drift_alert(psi: Column) -> Column:
    """Return the alert level based on score drift alone, for use before labels have matured."""
    return (
        when(psi > PSI_RETRAIN, "retrain")
        .when(psi > PSI_WATCH, "watch")
        .otherwise("ok")
    )


def governance_status(auc: Column, previous_auc: Column, psi: Column) -> Column:
    """Return ``retrain`` for two consecutive low AUCs or severe drift, ``watch`` for a low AUC or mild drift, else ``ok``.

    A null AUC does not count as low.
    """
    is_low_auc = auc < AUC_FLOOR
    return (
        when((is_low_auc & (previous_auc < AUC_FLOOR)) | (psi > PSI_RETRAIN), "retrain")
        .when(is_low_auc | (psi > PSI_WATCH), "watch")
        .otherwise("ok")
    )
