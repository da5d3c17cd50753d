"""Batch scoring. Multiple models are scored in each pass, without shuffling the feature rows."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    explode,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from creditloom.models.model import IDENTITY, Model
from creditloom.operators.relational import double_array, union_all
from creditloom.runtime.small import literal_table
from creditloom.runtime.workspace import materialize, ship_package
from creditloom.schemas import DOUBLE, INT, TEXT, schema_of, types_of

# Maximum tree nodes (36 bytes each) per batch of models loaded or broadcast. A larger model gets its own batch.
NODES_PER_GROUP = 4_000_000

_ENCODED_VALUES_PER_BATCH = 2_000_000

_TERM_SCHEMA = schema_of(
    position=INT, fill_value=DOUBLE, center=DOUBLE, spread=DOUBLE, weight=DOUBLE
)
_LINEAR_MODEL_SCHEMA = schema_of(
    model_name=TEXT, _link=TEXT, _constant=DOUBLE, _terms=ArrayType(_TERM_SCHEMA)
)
_CATEGORY_EFFECT_SCHEMA = schema_of(_model=TEXT, _category=TEXT, _effect=DOUBLE)

type Conditions = Mapping[str, Column] | None


def score_rows(
    df: DataFrame,
    models: Sequence[Model],
    keep_cols: Sequence[str],
    filters: Conditions = None,
) -> DataFrame:
    """Return ``keep_cols``, ``model_name`` and ``score`` for each row and model.

    ``filters`` maps a model name to a predicate selecting the rows it should score. Linear models are evaluated as
    column expressions. Tree ensembles are far too large for that, so they are applied to Arrow batches. The input
    is materialised if it needs more than one pass.
    """
    linear, ensembles = (
        [model for model in models if model.has_trees == has_trees]
        for has_trees in (False, True)
    )
    if ensembles and (linear or len(batch_by_node_count(ensembles, _count_nodes)) > 1):
        df = materialize(df)
    scores = (
        [_score_linear(df, linear, keep_cols, filters)]
        if linear or not ensembles
        else []
    )
    if ensembles:
        scores.append(
            _apply_models(
                df,
                ensembles,
                keep_cols,
                filters,
                lambda model, x: [model.predict(x)],
                score=DOUBLE,
            )
        )
    return union_all(scores)


def explain_rows(
    df: DataFrame,
    models: Sequence[Model],
    keep_cols: Sequence[str],
    filters: Conditions = None,
    n_reasons: int = 4,
) -> DataFrame:
    """Score like :func:`score_rows`, adding the top margin-raising features as ``reasons``, with their ``effects``.

    Effects are relative to the feature's training centre and rounded to nine decimals. Ties are broken by feature name.
    """
    available_cols = set(df.columns)

    def explain(model: Model, encoded: np.ndarray) -> list:
        names = sorted({spec.feature for spec in model.inputs} & available_cols)
        effects = np.reshape(
            [model.effect(encoded, name) for name in names],
            (len(names), encoded.shape[1]),
        ).T
        effects = np.where(np.abs(effects) < 9e6, effects.round(9), effects)
        top_indices = np.argsort(-effects, kind="stable")[:, :n_reasons]
        top_effects = np.take_along_axis(effects, top_indices, axis=1)
        offsets = np.concatenate([[0], np.cumsum((top_effects > 0).sum(axis=1))])
        arrays = pa.array(names, pa.string()).take(
            top_indices[top_effects > 0]
        ), pa.array(top_effects[top_effects > 0])
        return [
            model.predict(encoded),
            *(pa.ListArray.from_arrays(offsets, values) for values in arrays),
        ]

    return _apply_models(
        df,
        models,
        keep_cols,
        filters,
        explain,
        score=DOUBLE,
        reasons=ArrayType(TEXT),
        effects=ArrayType(DOUBLE),
    )


def batch_by_node_count[T](
    items: Iterable[T], count_nodes: Callable[[T], int]
) -> list[list[T]]:
    """Batch consecutive items up to the node limit. Always return at least one batch, which may be empty."""
    batches = [[]]
    remaining_capacity = NODES_PER_GROUP
    for item in items:
        if batches[-1] and count_nodes(item) > remaining_capacity:
            batches.append([])
            remaining_capacity = NODES_PER_GROUP
        batches[-1].append(item)
        remaining_capacity -= count_nodes(item)
    return batches


def _count_nodes(model: Model) -> int:
    return len(model.nodes)


def _should_score(model: Model, filters: Conditions) -> Column:
    return (filters or {}).get(model.name, lit(True)).eqNullSafe(True)


def _get_required_features(
    df: DataFrame, models: Sequence[Model]
) -> tuple[list[str], list[str]]:
    """Return the numeric and text columns of ``df`` used by any of the models."""
    types = types_of(df.schema)
    used_cols = sorted(
        {spec.feature for model in models for spec in model.inputs} & types.keys()
    )
    return [name for name in used_cols if types[name] != TEXT], [
        name for name in used_cols if types[name] == TEXT
    ]


def _score_linear(
    df: DataFrame,
    models: Sequence[Model],
    keep_cols: Sequence[str],
    filters: Conditions,
) -> DataFrame:
    """Score linear models, broadcast-joining the weights so the plan doesn't grow with model or category count."""
    numeric_cols, text_cols = _get_required_features(df, models)
    records = []
    effects = {name: defaultdict(float) for name in text_cols}
    for model in models:
        constant, terms = model.intercept, []
        for input_no in np.flatnonzero(model.weights):
            spec = model.inputs[input_no]
            coef = model.weights[input_no]
            if spec.feature in numeric_cols:
                terms.append(
                    (
                        numeric_cols.index(spec.feature),
                        spec.fill_value,
                        spec.center,
                        spec.spread or 1.0,
                        coef,
                    )
                )
            else:
                constant += coef * spec.scale(0.0)
            if spec.feature in text_cols:
                effects[spec.feature][model.name, spec.category] += coef / (
                    spec.spread or 1.0
                )
        records.append((model.name, model.link, constant, terms))

    spark = df.sparkSession
    names = array(
        *(when(_should_score(model, filters), model.name) for model in models)
    ).cast("array<string>")
    input_df = df.select(
        *keep_cols,
        double_array(numeric_cols).cast("array<double>").alias("_numbers"),
        array(*text_cols).alias("_texts"),
        explode(array_compact(names)).alias("model_name"),
    )
    scored = input_df.join(
        broadcast(literal_table(spark, records, _LINEAR_MODEL_SCHEMA)), "model_name"
    )
    for position, name in enumerate(text_cols):
        lookup = literal_table(
            spark,
            [(*key, value) for key, value in effects[name].items()],
            _CATEGORY_EFFECT_SCHEMA,
        )
        join_condition = expr(
            f"_model = model_name AND _category <=> _texts[{position}]"
        )
        scored = scored.join(broadcast(lookup), join_condition, "left")
        scored = scored.withColumn(
            "_constant", expr("_constant + coalesce(_effect, 0)")
        ).drop(*lookup.columns)

    scaled = "(coalesce(nanvl(_numbers[term.position], NULL), term.fill_value) - term.center) / term.spread"
    link = f"if(_link = '{IDENTITY}', least(greatest(margin, 0), 1), 1 / (1 + exp(-margin)))"
    score = f"aggregate(_terms, _constant, (margin, term) -> margin + term.weight * ({scaled}), margin -> {link})"
    return scored.select(*keep_cols, "model_name", expr(score).alias("score"))


def _apply_models(
    df: DataFrame,
    models: Sequence[Model],
    keep_cols: Sequence[str],
    filters: Conditions,
    compute: Callable[[Model, np.ndarray], list],
    **output_types: DataType,
) -> DataFrame:
    """Apply ``compute`` to encoded rows in one pass per model batch, adding ``model_name`` and the output columns."""
    ship_package(df.sparkSession)
    numeric_cols, text_cols = _get_required_features(df, models)
    features = struct(*(expr(f"double(`{name}`)") for name in numeric_cols), *text_cols)
    schema = schema_of(
        **types_of(df.select(*keep_cols).schema), model_name=TEXT, **output_types
    )

    def apply_model_batch(model_batch: list[Model]) -> DataFrame:
        broadcast_models = df.sparkSession.sparkContext.broadcast(model_batch)

        def score_record_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                arrays = (
                    column.to_numpy(zero_copy_only=False)
                    for column in batch["_features"].flatten()
                )
                values = dict(zip(numeric_cols + text_cols, arrays, strict=True))
                masks = (
                    batch["_due"]
                    .flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(len(batch), -1)
                    .T
                )
                for model, indices in zip(
                    broadcast_models.value, map(np.flatnonzero, masks), strict=True
                ):
                    chunk_size = 1 + _ENCODED_VALUES_PER_BATCH // (
                        1 + len(model.inputs)
                    )
                    for chunk in (
                        indices[start : start + chunk_size]
                        for start in range(0, len(indices), chunk_size)
                    ):
                        encoded = model.encode(
                            {name: column[chunk] for name, column in values.items()},
                            len(chunk),
                        )
                        base_cols = [
                            *batch.select(keep_cols).take(chunk).columns,
                            pa.repeat(model.name, len(chunk)),
                        ]
                        yield pa.record_batch(
                            [*base_cols, *compute(model, encoded)], names=schema.names
                        )

        model_mask = array(
            *(_should_score(model, filters) for model in model_batch)
        ).cast("array<boolean>")
        input_df = df.select(
            *keep_cols, model_mask.alias("_due"), features.alias("_features")
        )
        return input_df.filter(array_contains("_due", True)).mapInArrow(
            score_record_batches, schema
        )

    return union_all(map(apply_model_batch, batch_by_node_count(models, _count_nodes)))
