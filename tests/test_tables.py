"""Tests for table storage. The edge-case strings are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from creditloom.runtime.small import (
    broadcast_if_small,
    collect_small,
    literal_table,
    narrow_to_keys,
)
from creditloom.runtime.workspace import new_workspace, get_checkpoint_dir
from creditloom.schemas import ATTRIBUTES, DATE, DOUBLE, INT, TEXT, TIMESTAMP, schema_of
from creditloom.sources.extracts import Extracts
from creditloom.sources.formats import CSV, PARQUET
from creditloom.sources.tables import BY_MODEL_AND_MONTH, KeyedTable, PartitionedTable
from tests.support import FEB, JAN, MAR, assert_same_rows

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a,"b"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#a",
    "\0",
    "null",
    "é😀",
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema = schema_of(
        first=TEXT, amount=DOUBLE, at=TIMESTAMP, last=TEXT, snapshot_date=DATE
    )
    rows = [
        (text, 0.1 + 0.2, datetime(2023, 3, 26, 2, 30, 0, 123456), text, JAN)
        for text in EDGE_CASE_STRINGS
    ]
    rows += [
        (None, amount, None, None, FEB)
        for amount in (None, math.nan, math.inf, -math.inf, 5e-324)
    ]
    table = PartitionedTable(spark, str(tmp_path / "t"), schema, file_format=CSV)
    table.replace(literal_table(spark, rows, schema))
    assert sorted(map(repr, map(tuple, table.read().collect()))) == sorted(
        map(repr, rows)
    )


def test_reads_external_csv_extract(spark, tmp_path):
    (tmp_path / f"{ATTRIBUTES}.csv").write_bytes(
        b"customer_id,customer_name,age,ssn,occupation,snapshot_date,received_at\r\n"
        b'c1,"Doe, ""J""",41,,"",2023-01-01,2023-01-02 03:04:05\r\n'
    )
    extracts = Extracts(spark, str(tmp_path))
    [row] = extracts.read(ATTRIBUTES).collect()
    assert row == ("c1", 'Doe, "J"', "41", None, "", JAN, datetime(2023, 1, 2, 3, 4, 5))
    assert (
        dict(CSV.reader(spark, None).load(extracts.path(ATTRIBUTES)).dtypes)["age"]
        == "int"
    )


@pytest.mark.parametrize(
    "file_format", [PARQUET, CSV], ids=lambda file_format: file_format.name
)
def test_rerun_overwrites_target_partitions_even_without_new_rows(
    spark, tmp_path, file_format
):
    schema = schema_of(x=INT, snapshot_date=DATE)
    table = PartitionedTable(
        spark, str(tmp_path / "t"), schema, file_format=file_format
    )
    assert table.read().isEmpty()

    table.replace_months(
        literal_table(spark, [(1, JAN), (1, FEB), (1, MAR)], schema), [JAN, FEB, MAR]
    )
    for _ in range(2):
        table.replace_months(
            literal_table(spark, [(2, JAN), (2, FEB)], schema), [FEB, MAR]
        )
        assert_same_rows(table.read(), [(1, JAN), (2, FEB)])


def test_partition_values_support_special_characters(spark, tmp_path):
    schema = schema_of(model_id=TEXT, snapshot_date=DATE, x=INT)
    table = PartitionedTable(spark, str(tmp_path / "t"), schema, BY_MODEL_AND_MONTH)
    table.replace(
        literal_table(
            spark, [("a/b=c %", JAN, 1), ("a/b=c %", FEB, 2), ("007", JAN, 3)], schema
        )
    )
    table.empty([("a/b=c %", JAN)])
    assert_same_rows(table.read(), [("a/b=c %", FEB, 2), ("007", JAN, 3)])


def test_merge_recovers_from_interrupted_bucket_overwrite_without_data_loss(
    spark, tmp_path, monkeypatch
):
    schema = schema_of(key=INT, version=INT, note=TEXT)
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], ["version"], col("key") % 2
    )
    initial_df = literal_table(
        spark, [(1, 1, "old"), (2, 1, "kept"), (3, 1, "kept")], schema
    )
    updates_df = literal_table(spark, [(1, 2, None), (5, 1, "new")], schema)
    table.merge(initial_df)

    def fail_during_replace(partitioned_table, *args, **kwargs):
        partitioned_table.empty([(1,)])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", fail_during_replace)
        table.merge(updates_df)
    table.merge(updates_df)
    table.merge(initial_df)
    assert_same_rows(
        table.read(), [(1, 2, None), (2, 1, "kept"), (3, 1, "kept"), (5, 1, "new")]
    )


def test_collect_and_broadcast_respect_size_limits(spark):
    df = spark.range(11)
    assert broadcast_if_small(df, most_rows=10) is df
    assert_same_rows(broadcast_if_small(df, most_rows=11), df)
    assert narrow_to_keys(df, spark.range(3), most_keys=2) is df
    assert_same_rows(narrow_to_keys(df, spark.range(3), most_keys=3), spark.range(3))
    with pytest.raises(ValueError, match="at most 10 things"):
        collect_small(df, "things", most_rows=10)


def test_workspaces_are_unique_paths_under_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    assert checkpoint_dir == spark.conf.get(
        "spark.checkpoint.dir", checkpoint_dir
    ).rstrip("/")
    assert new_workspace(spark, "a").startswith(checkpoint_dir)
    assert new_workspace(spark, "a") != new_workspace(spark, "a")
