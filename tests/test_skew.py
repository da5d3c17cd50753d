import pytest
from pyspark.sql.functions import spark_partition_id

from creditloom.operators.skew import skew_join
from tests.support import assert_same_rows, column


def make_keyed_rows(spark, n_rows, key_sql, value_col):
    return spark.range(n_rows, numPartitions=16).selectExpr(
        f"{key_sql} AS key", f"id % 7 AS {value_col}"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join(spark, how):
    left_key = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 = 0 THEN NULL WHEN id < 200 THEN -1 ELSE id END"
    left = make_keyed_rows(spark, 900, left_key, "a")
    right = make_keyed_rows(
        spark, 600, "CASE WHEN id < 60 THEN 0 WHEN id < 400 THEN 202 ELSE id END", "b"
    )
    assert_same_rows(
        skew_join(left, right, ["key"], how, rows_per_task=20),
        left.join(right, "key", how),
    )


def test_skew_join_with_lookup_matches_chained_joins(spark):
    left = make_keyed_rows(spark, 300, "nullif(id % 4, 3)", "a")
    right = make_keyed_rows(spark, 40, "id % 2", "b")
    lookup = make_keyed_rows(spark, 2, "id + 1", "c")
    joined = skew_join(left, right, ["key"], "left", lookup=lookup, rows_per_task=20)
    assert_same_rows(
        joined, left.join(right, "key", "left").join(lookup, "key", "left")
    )


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def get_partition_sizes(df):
    return column(df.groupBy(spark_partition_id()).count(), "count")


def test_hot_key_is_spread_across_partitions(session):
    left = make_keyed_rows(session, 300_000, "if(id % 3 = 0, 0, id)", "a")
    right = make_keyed_rows(session, 300_000, "id", "b")
    sizes = get_partition_sizes(
        skew_join(left, right, ["key"], right_is_aggregated=True, rows_per_task=5_000)
    )
    assert sum(sizes) == 300_000
    assert max(sizes) < 300_000 / 8


def test_hot_key_is_detected_by_join_output_size(session):
    left, right = (
        make_keyed_rows(session, 100_000, "if(id < 4000, 0, id)", value_col)
        for value_col in "ab"
    )
    sizes = get_partition_sizes(skew_join(left, right, ["key"]))
    assert sum(sizes) == 4000 * 4000 + 96_000
    assert max(sizes) < 3 * sum(sizes) / 32


def test_identical_rows_in_one_partition_are_redistributed(session):
    left = session.range(1_000_000, numPartitions=1).selectExpr("id DIV 1000000 AS key")
    sizes = get_partition_sizes(
        skew_join(left, make_keyed_rows(session, 10, "id", "b"), ["key"])
    )
    assert sum(sizes) == 1_000_000
    assert max(sizes) < 3 * sum(sizes) / 32
