"""One-hot encoding, median imputation and scaling. Fitting runs in Spark; only the statistics are collected."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate
from typing import Self

import numpy as np
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    element_at,
    lit,
    posexplode,
    sequence,
    transform,
)

from creditloom.models.model import ModelInput
from creditloom.operators.ordered import exact_quantiles, with_rank
from creditloom.operators.profiling import category_domains
from creditloom.operators.relational import melt_numbers
from creditloom.runtime.session import run_concurrently
from creditloom.runtime.small import broadcast_if_small, collect_small, literal_table
from creditloom.runtime.workspace import materialize
from creditloom.schemas import DOUBLE, LONG, TEXT, schema_of

INPUT_SCHEMA = schema_of(
    column_id=LONG,
    feature=TEXT,
    category=TEXT,
    fill_value=DOUBLE,
    center=DOUBLE,
    spread=DOUBLE,
)
VOCABULARY_SCHEMA = schema_of(column_id=LONG, feature=TEXT, category=TEXT)

# Maximum number of bins per numeric input for tree splits.
N_BINS = 40


def fit_medians(rows: DataFrame, features: Sequence[str]) -> list[ModelInput]:
    """Return one input per numeric feature with its exact median as the fill value, or None if it has no values."""
    quantiles_df = exact_quantiles(
        melt_numbers(rows, [], features), "position", "value", [Fraction(1, 2)]
    )
    medians = {row.position: row.quantiles[0] for row in quantiles_df.collect()}
    return [
        ModelInput(feature, fill_value=medians.get(position))
        for position, feature in enumerate(features)
    ]


def fit_scaling(rows: DataFrame, inputs: Sequence[ModelInput]) -> list[ModelInput]:
    """Fit the mean and population standard deviation of imputed numeric inputs. Constant inputs get a spread of 1."""
    is_constant = "min(value) = max(value)"
    moments = (
        rows.select(posexplode(numeric_inputs(inputs)).alias("position", "value"))
        .groupBy("position")
        .agg(
            F.expr(f"if({is_constant}, min(value), avg(value)) AS center"),
            F.expr(f"if({is_constant}, 1D, stddev_pop(value)) AS spread"),
        )
    )
    scaled_inputs = list(inputs)
    for row in moments.filter("center IS NOT NULL").collect():
        scaled_inputs[row.position] = inputs[row.position]._replace(
            center=row.center, spread=row.spread
        )
    return scaled_inputs


def fit_indicators(rows: DataFrame, features: Sequence[str]) -> list[ModelInput]:
    """Return scaled one-hot inputs for each categorical feature: one per category in byte order, then one for null."""
    counts: dict[str, dict] = {feature: {None: 0} for feature in features}
    for row in category_domains(rows, features).collect() if features else []:
        counts[row.column_name][row.category] = row.n_rows

    inputs = []
    for feature, category_counts in counts.items():
        total = max(sum(category_counts.values()), 1)
        for category in [*sorted(category_counts.keys() - {None}), None]:
            freq = category_counts[category] / total
            inputs.append(
                ModelInput(
                    feature,
                    category,
                    center=freq,
                    spread=(freq - freq**2) ** 0.5 or 1.0,
                )
            )
    return inputs


def fit_vocabulary(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build the one-hot vocabulary in :func:`fit_indicators` order, without collecting it to the driver."""
    values = category_domains(rows, features).filter("category IS NOT NULL")
    ranked = materialize(
        with_rank(
            values.selectExpr("column_name AS feature", "category"),
            "feature",
            ["category"],
        )
    )
    cardinalities = dict(ranked.groupBy("feature").count().collect())
    offsets = list(
        accumulate(
            (cardinalities.get(feature, 0) + 1 for feature in features), initial=0
        )
    )
    offset = element_at(
        lit(offsets), array_position(lit(list(features)), F.col("feature")).cast("int")
    )
    null_entries = [
        (end - 1, feature, None)
        for feature, end in zip(features, offsets[1:], strict=True)
    ]
    indexed_df = ranked.select(
        (offset + F.col("rank")).alias("column_id"), "feature", "category"
    )
    return indexed_df.unionByName(
        literal_table(rows.sparkSession, null_entries, VOCABULARY_SCHEMA)
    )


def with_indicators(
    rows: DataFrame, features: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Add a one-hot ``indicators`` array. An out-of-vocabulary value is encoded as all zeros for its feature."""
    index_cols = [f"_place_{i}" for i in range(len(features))]
    for feature, col in zip(features, index_cols, strict=True):
        vocab = vocabulary.filter(F.col("feature") == feature).selectExpr(
            "category AS _category", f"column_id AS {col}"
        )
        rows = rows.join(
            broadcast_if_small(vocab), F.expr(f"`{feature}` <=> _category"), "left"
        ).drop("_category")
    indices = sequence(lit(0), lit(vocabulary.count() - 1))
    indicators = transform(
        indices,
        lambda index: index.isin(*map(F.col, index_cols)).eqNullSafe(True).cast("int"),
    )
    return rows.withColumn("indicators", indicators).drop(*index_cols)


def _scaled_sql(expr: str, model_input: ModelInput) -> str:
    if (model_input.center, model_input.spread) == (0, 1):
        return expr
    return f"({expr} - double('{model_input.center}')) / double('{model_input.spread or 1.0}')"


def numeric_inputs(inputs: Sequence[ModelInput]) -> Column:
    """Build an array column of imputed, scaled numeric inputs. An input with no fill value is always null."""
    exprs = [
        (
            "double(NULL)"
            if spec.fill_value is None
            else _scaled_sql(
                f"coalesce(`{spec.feature}`, double('{spec.fill_value}'))", spec
            )
        )
        for spec in inputs
    ]
    return F.expr(f"array({', '.join(exprs)})")


def save_inputs(spark: SparkSession, inputs: Sequence[ModelInput], path: str) -> None:
    """Write the inputs to Parquet, using each input's list index as ``column_id``."""
    inputs_df = literal_table(
        spark, [(index, *spec) for index, spec in enumerate(inputs)], INPUT_SCHEMA
    )
    inputs_df.coalesce(1).write.mode("overwrite").parquet(path)


def load_inputs(spark: SparkSession, path: str) -> list[ModelInput]:
    records = collect_small(
        spark.read.schema(INPUT_SCHEMA).parquet(path), "model inputs"
    )
    return [ModelInput(*row[1:]) for row in sorted(records)]


@dataclass(frozen=True)
class Preprocessing:
    """A model's fitted inputs and the number of bins used for tree splits on numeric inputs."""

    numeric: Sequence[ModelInput]
    categorical: Sequence[ModelInput] = ()
    n_bins: int = N_BINS

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        text_cols: Sequence[str],
        n_bins: int = N_BINS,
    ) -> Self:
        """Fit median imputation, one-hot encoding and standard scaling using only the training data in ``df``."""

        def fit_numeric() -> list[ModelInput]:
            medians = fit_medians(df, numeric_cols)
            return fit_scaling(
                df,
                [spec._replace(fill_value=spec.fill_value or 0.0) for spec in medians],
            )

        return cls(
            *run_concurrently(
                df.sparkSession, [fit_numeric, partial(fit_indicators, df, text_cols)]
            ),
            n_bins,
        )

    @cached_property
    def inputs(self) -> list[ModelInput]:
        return [*self.numeric, *self.categorical]

    @cached_property
    def text_features(self) -> list[str]:
        return list(dict.fromkeys(spec.feature for spec in self.categorical))

    @cached_property
    def vector_offsets(self) -> np.ndarray:
        """Offsets to add to :meth:`vectors` to get the model inputs, since it leaves indicators uncentred."""
        return np.array(
            [0.0] * len(self.numeric) + [spec.scale(0.0) for spec in self.categorical]
        )

    def vectors(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and an MLlib ``features`` vector, which is sparse if there are many categories."""
        tokens = [
            concat(lit(name), F.expr(f"coalesce('=' || `{name}`, '')"))
            for name in self.text_features
        ]
        numeric_vector = array_to_vector(numeric_inputs(self.numeric))
        if not tokens:
            return rows.select(*keep_cols, numeric_vector.alias("features"))
        vocab = [
            spec.feature + ("" if spec.category is None else f"={spec.category}")
            for spec in self.categorical
        ]
        scales = [1.0] * len(self.numeric) + [
            1 / spec.spread for spec in self.categorical
        ]
        features_df = rows.select(
            *keep_cols, numeric_vector.alias("numbers"), array(*tokens).alias("values")
        )
        for stage in (
            VectorSizeHint(
                inputCol="numbers", size=len(self.numeric), handleInvalid="optimistic"
            ),
            CountVectorizerModel.from_vocabulary(vocab, "values", "flags"),
            VectorAssembler(inputCols=["numbers", "flags"], outputCol="unscaled"),
            ElementwiseProduct(
                scalingVec=scales, inputCol="unscaled", outputCol="features"
            ),
        ):
            features_df = stage.transform(features_df)
        return features_df.select(*keep_cols, "features")
