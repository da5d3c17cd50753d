"""The model bank, which stores models in three tables: metrics, inputs and tree nodes."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from creditloom.models.model import LOGIT, Model, ModelInput
from creditloom.models.scoring import batch_by_node_count
from creditloom.models.training import TrainedModel
from creditloom.models.trees import LEAF, link, create_nodes
from creditloom.operators.training_sets import SPLITS
from creditloom.runtime.session import run_concurrently
from creditloom.runtime.small import collect_small, literal_table
from creditloom.schemas import (
    DATE,
    DOUBLE,
    LONG,
    RAW_SCHEMAS,
    TEXT,
    schema_of,
    types_of,
)
from creditloom.sources.tables import PartitionedTable

_WINDOW_BOUNDS = ("train_test_start", "train_test_end", "oot_start", "oot_end")
_SPLIT_METRICS = {"n_rows": LONG, "label_rate": DOUBLE, "auc": DOUBLE, "gini": DOUBLE}

MODEL_RECORD_SCHEMA = schema_of(
    **{
        **types_of(RAW_SCHEMAS["model_bank"]),
        "link": TEXT,
        **dict.fromkeys(_WINDOW_BOUNDS, DATE),
        **{
            f"{name}_{split}": dtype
            for name, dtype in _SPLIT_METRICS.items()
            for split in SPLITS
        },
    }
)


@dataclass(frozen=True)
class ModelTables:
    """The model bank tables, with one row per model, model input and tree node respectively."""

    models: DataFrame
    columns: DataFrame
    trees: DataFrame

    def load(self, names: Iterable[str] | None = None) -> list[Model]:
        """Load the named models for scoring, or all models by default. Unknown names are skipped.

        Tree nodes are collected one batch of models at a time. A missing link function defaults to logit.
        """
        name_filter = (
            lit(True) if names is None else col("model_name").isin(list(names))
        )
        trees = self.trees.where(name_filter & (col("node_no") > 0))
        records, columns, node_counts = run_concurrently(
            self.models.sparkSession,
            [
                lambda: collect_small(self.models.where(name_filter), "models"),
                lambda: sorted(
                    self.columns.where(name_filter).collect(),
                    key=lambda row: row.column_id or 0,
                ),
                lambda: dict(trees.groupBy("model_name").count().collect()),
            ],
        )
        models = []
        for batch in batch_by_node_count(
            records, lambda record: node_counts.get(record.model_name, 0)
        ):
            nodes = trees.where(
                col("model_name").isin([record.model_name for record in batch])
            ).toArrow()
            models += [_build_model(record, columns, nodes) for record in batch]
        return models


def _build_model(record: Row, all_columns: list[Row], all_nodes: pa.Table) -> Model:
    """Build a model from its record. Nodes missing their column, threshold or leaf value become zero-valued leaves."""
    columns = [row for row in all_columns if row.model_name == record.model_name]
    nodes_pdf = (
        all_nodes.filter(pc.field("model_name") == record.model_name)
        .drop_columns("model_name")
        .to_pandas()
    )
    input_no = nodes_pdf.column_id.map(
        {row.column_id: index for index, row in enumerate(columns)}
    )
    nodes = create_nodes(
        tree_no=nodes_pdf.tree_no,
        node_no=nodes_pdf.node_no,
        input_no=input_no.where(nodes_pdf.threshold.notna()).fillna(LEAF),
        threshold=nodes_pdf.threshold,
        value=nodes_pdf.leaf_value.where(nodes_pdf.column_id.isna()).fillna(0.0),
    )
    return Model(
        record.model_name,
        record.model_type,
        inputs=[
            ModelInput(*(row[name] for name in ModelInput._fields)) for row in columns
        ],
        intercept=record.intercept,
        weights=np.array([row.weight for row in columns]),
        nodes=link(nodes),
        link=record.asDict().get("link") or LOGIT,
    )


class ModelBank:
    """A directory-backed model store, partitioned by model name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        partition_by = ("model_name",)
        self._models = PartitionedTable(
            spark, f"{root}/models", MODEL_RECORD_SCHEMA, partition_by
        )
        self._columns = PartitionedTable(
            spark, f"{root}/columns", RAW_SCHEMAS["model_columns"], partition_by
        )
        self._trees = PartitionedTable(
            spark, f"{root}/trees", RAW_SCHEMAS["model_trees"], partition_by
        )

    def tables(self) -> ModelTables:
        return ModelTables(
            self._models.read(), self._columns.read(), self._trees.read()
        )

    def store(self, trained: TrainedModel) -> None:
        """Store a model, overwriting any existing model with the same name.

        The model record is deleted first and written last, so a partially written model is never listed.
        """
        model = trained.model
        partition = [(model.name,)]
        self._models.empty(partition)
        run_concurrently(
            self.spark,
            [
                lambda: self._columns.replace(self._column_rows(model), partition),
                lambda: self._trees.replace(self._node_rows(model), partition),
            ],
        )
        self._models.replace(self._record(trained))

    def _record(self, trained: TrainedModel) -> DataFrame:
        record = {
            "model_name": trained.model.name,
            "model_type": trained.model.model_type,
            "train_date": trained.windows.train_date,
            "hp_params": json.dumps(dict(trained.settings)),
            "intercept": trained.model.intercept,
            "link": trained.model.link,
            **{bound: getattr(trained.windows, bound) for bound in _WINDOW_BOUNDS},
        }
        for split, metrics in trained.metrics.items():
            record |= {
                f"{name}_{split}": getattr(metrics, name) for name in _SPLIT_METRICS
            }
        return literal_table(
            self.spark,
            [[record[name] for name in MODEL_RECORD_SCHEMA.names]],
            MODEL_RECORD_SCHEMA,
        )

    def _column_rows(self, model: Model) -> DataFrame:
        rows = [
            (index, model.name, *spec, model.weights[index])
            for index, spec in enumerate(model.inputs)
        ]
        return literal_table(self.spark, rows, RAW_SCHEMAS["model_columns"])

    def _node_rows(self, model: Model) -> DataFrame:
        nodes = model.nodes[model.nodes["node_no"] > 0]
        is_leaf = nodes["input_no"] == LEAF
        columns = {
            "tree_no": nodes["tree_no"],
            "node_no": nodes["node_no"],
            "column_id": pa.array(nodes["input_no"].astype(np.int64), mask=is_leaf),
            "threshold": pa.array(nodes["threshold"], mask=is_leaf),
            "leaf_value": pa.array(nodes["value"], mask=~is_leaf),
        }
        return self.spark.createDataFrame(pa.table(columns)).withColumn(
            "model_name", lit(model.name)
        )
