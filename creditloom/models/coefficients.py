"""Coefficient report for the logistic regression baseline at each regularisation strength."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from creditloom.models.learners import Penalty, TrainingRows
from creditloom.models.mllib import fit_logistic
from creditloom.models.preprocessing import Preprocessing
from creditloom.operators.cleaning import null_non_finite
from creditloom.runtime.small import literal_table
from creditloom.runtime.workspace import materialize
from creditloom.schemas import DOUBLE, TEXT, schema_of

_REPORT_SCHEMA = schema_of(
    c_value=TEXT, term=TEXT, coefficient=DOUBLE, objective=DOUBLE
)

# Tighter than scoring requires, because the coefficients themselves are published.
_TOLERANCE = 1e-10


def coefficient_report(
    df: DataFrame, features: Sequence[str], c_values: Sequence[float]
) -> DataFrame:
    """Return the intercept, coefficients and final objective for each C, fitted on imputed, scaled features.

    The report is empty unless both label classes are present.
    """
    indexed_df = df.select(
        monotonically_increasing_id().alias("row_no"),
        lit(0).alias("fold"),
        "label",
        *features,
    )
    df = materialize(null_non_finite(indexed_df))
    train = TrainingRows(df, Preprocessing.fit(df, features, []))
    penalties = map(Penalty, c_values) if train.has_both_labels() else []
    fits = train.fit_each(
        penalties,
        lambda vectors, task: fit_logistic(vectors, train.count(), task.c, _TOLERANCE),
    )
    terms = [
        (f"{penalty.c:g}", term, coefficient, fit.objective)
        for penalty, fit in fits.items()
        for term, coefficient in zip(
            [*features, "intercept"], [*fit.weights, fit.intercept], strict=True
        )
    ]
    return literal_table(df.sparkSession, terms, _REPORT_SCHEMA)
