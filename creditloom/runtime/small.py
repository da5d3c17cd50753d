"""Helpers to build small tables from literals, and to collect or broadcast them with a size check."""

import itertools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SMALL_TABLE_ROWS = 100_000

_MAX_BROADCAST_KEYS = 2_000_000
_MIN_SPLIT_BYTES = 4 * 2**20


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame as a local relation, so that its size is known and reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def report_grid(
    spark: SparkSession, schema: StructType, *dimensions: Iterable
) -> DataFrame:
    """Build the Cartesian product of the dimensions, so that reports include combinations with no data."""
    return literal_table(spark, itertools.product(*dimensions), schema)


def input_bytes(rows: DataFrame) -> int:
    """Estimate the input size in bytes from the statistics of the plan's leaf nodes. Runs no Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def rough_row_count(rows: DataFrame) -> int:
    """Estimate the row count of the input files, assuming one byte per stored value. Runs no Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    relations = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(
        relation.stats().sizeInBytes() // relation.output().size()
        for relation in relations
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input is below the minimum file split size, so that key skew can't overload a task."""
    return input_bytes(rows) < _MIN_SPLIT_BYTES


def collect_small(
    rows: DataFrame, description: str, most_rows: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect a small table, raising ``ValueError`` above ``most_rows`` rows to avoid exhausting driver memory."""
    collected = rows.take(most_rows + 1)
    if len(collected) > most_rows:
        raise ValueError(f"expected at most {most_rows} {description}")
    return collected


def broadcast_if_small(rows: DataFrame, most_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Broadcast the DataFrame if it has at most ``most_rows`` rows; otherwise return it as is for a shuffle join."""
    collected = rows.take(most_rows + 1)
    if len(collected) > most_rows:
        return rows
    return broadcast(literal_table(rows.sparkSession, collected, rows.schema))


def narrow_to_keys(
    rows: DataFrame, keys: DataFrame, most_keys: int = _MAX_BROADCAST_KEYS
) -> DataFrame:
    """Pre-filter with a broadcast semi join so that a later join with ``keys`` doesn't shuffle unmatched rows.

    If ``keys`` has more than ``most_keys`` rows, return the input unchanged and leave the filtering to that join.
    """
    if keys.count() > most_keys:
        return rows
    return rows.join(broadcast(keys.distinct()), keys.columns, "left_semi")
