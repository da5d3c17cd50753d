"""Shared test helpers. All rows they build are synthetic test data."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.runtime.small import literal_table
from creditloom.schemas import RAW_SCHEMAS

JAN, FEB, MAR, APR, MAY, JUN, JUL, AUG = (date(2023, month, 1) for month in range(1, 9))

_DEFAULTS = {
    "customer_id": "c1",
    "snapshot_date": JAN,
    "received_at": datetime(2023, 1, 2),
}


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return literal_table(spark, rows, StructType.fromDDL(ddl))


def sparse_rows(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    """Build a DataFrame from partial rows. Omitted columns are null unless they have a value in `_DEFAULTS`."""
    return literal_table(
        spark,
        [[(_DEFAULTS | row).get(name) for name in schema.names] for row in rows],
        schema,
    )


def raw_rows(spark: SparkSession, source: str, *rows: dict) -> DataFrame:
    return sparse_rows(spark, RAW_SCHEMAS[source], *rows)


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMAS[name])),
        data_dir / f"{name}.parquet",
    )


def read_table(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return connection.sql(statement).to_arrow_table()


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_filters(df: DataFrame) -> dict[str, str]:
    """Return the untruncated partition and pushed filters of each file scan, keyed by table name."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return {
        scan.relation()
        .location()
        .rootPaths()
        .head()
        .getName()
        .removesuffix(".parquet"): " ".join(
            scan.metadata().apply(filter_type)
            for filter_type in ("PartitionFilters", "PushedFilters")
        )
        for scan in scans
    }


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute AUC by comparing every positive-negative pair. Return None if either class is missing."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    differences = scores[labels == 1, None] - scores[labels == 0]
    return float(np.mean((np.sign(differences) + 1) / 2)) if differences.size else None


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(map(_flatten, _as_rows(data)), key=_sort_key)
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        mismatches = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _is_close(*pair)
        ]
        assert not mismatches, f"{mismatches[:5]} in row {actual_row[:5]}"


def _as_rows(data: DataFrame | pa.Table | list) -> list:
    if isinstance(data, DataFrame):
        data = data.toArrow()
    return (
        [tuple(row.values()) for row in data.to_pylist()]
        if isinstance(data, pa.Table)
        else data
    )


def _flatten(row: Sequence) -> list:
    return [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]


def _sort_key(row: list) -> tuple:
    exact_key = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_key, [
        f"{round(value, 9) + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
