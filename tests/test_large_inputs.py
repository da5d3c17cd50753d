"""Force the large-input query plans on small data to check that results match and shuffles and writes stay small."""

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from creditloom.operators.behaviour import monthly_behaviour
from creditloom.operators.features import feature_store
from creditloom.operators.profiling import monthly_counts
from creditloom.operators.replay import replay_differences
from creditloom.operators.skew import (
    prefilter_for_split,
    plan_tasks,
    split_frequent_keys,
)
from creditloom.plans import datamart
from creditloom.queries.book import MONTHS, LoanBook
from creditloom.queries.catalog import all_queries
from creditloom.queries.definitions import sql_definitions
from creditloom.runtime.small import narrow_to_keys
from creditloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    MEASURES,
    SILVER_SCHEMAS,
)
from tests.support import (
    FEB,
    JAN,
    assert_same_rows,
    column,
    get_executed_plan,
    run_sql,
    sparse_rows,
    table,
)


@pytest.fixture(autouse=True)
def every_input_is_large(monkeypatch):
    for module in ("runtime.small", "sources.tables"):
        monkeypatch.setattr(f"creditloom.{module}.input_bytes", lambda df: 2**40)


def run_and_check_against_sql(spark, name, data_dir):
    result = all_queries()[name](spark, str(data_dir))
    assert_same_rows(result.collect(), run_sql(sql_definitions()[name], data_dir))
    return result


def get_shuffle_metrics(df):
    """Return (estimated row width in bytes, row count) for each shuffle. The query must already have run."""
    metrics = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            metrics.append(
                (
                    node.schema().defaultSize(),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        children = node.children()
        stack += (
            [node.plan()]
            if node.nodeName().endswith("QueryStage")
            else map(children.apply, range(children.size()))
        )
    return metrics


def count_wide_rows_shuffled(df, width_threshold=200):
    return sum(
        n_rows for width, n_rows in get_shuffle_metrics(df) if width > width_threshold
    )


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    n_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), n_read


def test_frequent_key_is_excluded_from_shuffle(spark):
    df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    regular_df, frequent_df, n_tasks = split_frequent_keys(df, "key")
    sizes = column(regular_df.groupBy(spark_partition_id()).count(), "count")
    assert frequent_df.filter("key = 0").count() == 10_000
    assert sum(sizes) + frequent_df.count() == 20_000
    assert max(sizes) < 2 * 10_000 / n_tasks


@pytest.mark.parametrize("n_rows", [0, 30_000])
def test_split_scans_input_once_when_no_keys_are_frequent(spark, n_rows):
    keys = spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, NULL, string(id DIV 3)) AS key"
    )
    instrumented_df, n_read = with_read_counter(keys)
    regular_df, frequent_df, _ = split_frequent_keys(instrumented_df, "key")
    assert frequent_df.count() == 0
    assert n_read.value == n_rows
    assert_same_rows(regular_df, keys.dropna())


@pytest.mark.parametrize(("own_split", "n_readers"), [(None, 2), ("128m", 1)])
def test_large_files_use_small_splits_unless_max_partition_bytes_is_set(
    spark, tmp_path, own_split, n_readers
):
    session = spark.newSession()
    path = str(tmp_path / "rows")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    if own_split:
        session.conf.set("spark.sql.files.maxPartitionBytes", own_split)
    df = session.range(0, 50_000, 1, 1).selectExpr(
        "id % 2 * id AS key", "rpad(string(id), 1000, 'x') AS padding"
    )
    df.write.option("parquet.block.size", 2**22).parquet(path, compression="none")

    regular_df, frequent_df, _ = split_frequent_keys(session.read.parquet(path), "key")
    assert frequent_df.rdd.getNumPartitions() == n_readers
    assert regular_df.count() + frequent_df.count() == 50_000


@pytest.mark.parametrize(
    "name",
    [
        "model_input_alignment",
        "approx_feature_quantiles",
        "feature_drift",
        "sanity_matrix",
        "gold_feature_store",
        "live_feature_replay",
    ],
)
def test_feature_query_uses_small_splits_and_returns_same_rows(
    spark, rough_dir, monkeypatch, name
):
    monkeypatch.setattr("creditloom.operators.skew.input_bytes", lambda df: 2**40)
    query = all_queries()[name]
    definition = sql_definitions().get(name)
    session = spark.newSession()
    rows = query(session, str(rough_dir)).collect()
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(32 * 2**20)
    monkeypatch.undo()
    assert_same_rows(
        rows,
        run_sql(definition, rough_dir) if definition else query(spark, str(rough_dir)),
    )


def test_features_shuffle_clicks_instead_of_wide_aggregates(rough_book, monkeypatch):
    features = rough_book.features()
    rows = features.collect()
    assert (
        count_wide_rows_shuffled(features) < rough_book.silver(CLICKSTREAM).count() / 2
    )
    monkeypatch.undo()
    assert_same_rows(rows, rough_book.features())


def test_replay_shuffles_feature_rows_instead_of_partial_aggregates(spark):
    def make_features(n_rows, offset_sql):
        numeric_exprs = [f"double(id + {offset_sql}) AS number_{i}" for i in range(20)]
        keys = "string(id) AS customer_id", "DATE'2023-01-01' AS snapshot_date"
        return spark.range(n_rows).selectExpr(
            *keys, f"string({offset_sql}) AS text", *numeric_exprs
        )

    replay = replay_differences(
        make_features(1000, "0"), make_features(900, "int(id % 3 = 0)")
    )
    assert [row[2:6] for row in replay.collect()] == [(1000, 100, 0, 300)] * 21
    assert count_wide_rows_shuffled(replay, 300) < 100


def test_monthly_history_shuffles_clicks_instead_of_wide_aggregates(
    spark, rough_dir, rough_book
):
    history = run_and_check_against_sql(spark, "clickstream_monthly_history", rough_dir)
    assert (
        sum(n_rows for _, n_rows in get_shuffle_metrics(history))
        < 1.5 * rough_book.silver(CLICKSTREAM).count()
    )


def test_monthly_history_uses_one_window_and_matches_merged_aggregates(
    spark, monkeypatch
):
    clicks = spark.range(3000).selectExpr(
        "CASE id % 10 WHEN 0 THEN 'busy' WHEN 1 THEN NULL ELSE string(id DIV 20) END AS customer_id",
        "add_months(DATE'2023-01-01', nullif(pmod(hash(id), int(1 + id DIV 20 % 4)), 0)) AS snapshot_date",
        *(f"nullif(hash(id, '{name}') % 3, 1) AS {name}" for name in MEASURES[:-1]),
        f"{2**31 - 1} AS {MEASURES[-1]}",
    )
    history = monthly_behaviour(clicks)
    assert get_executed_plan(history).count("Window [") == 1
    monkeypatch.undo()
    assert_same_rows(history, monthly_behaviour(clicks))


def test_large_source_round_trips_through_gzipped_export_and_bronze(rough_book):
    sources = rough_book.as_csv([ATTRIBUTES])
    mart = rough_book.new_mart()
    mart.land(ATTRIBUTES, sources.delivered(ATTRIBUTES), MONTHS)
    for output_dir in (sources.folder, mart.root):
        assert {
            path.suffix
            for path in Path(output_dir.removeprefix("file:")).rglob("part-*")
        } == {".gz"}
    assert_same_rows(mart.bronze[ATTRIBUTES].read(), rough_book.monthly(ATTRIBUTES))


def test_large_table_is_written_with_zstd(rough_book):
    silver_table = rough_book.new_mart().silver[CLICKSTREAM]
    clicks = rough_book.silver(CLICKSTREAM)
    silver_table.replace_months(clicks, MONTHS)
    assert {
        path.suffixes[-2]
        for path in Path(silver_table.path.removeprefix("file:")).rglob("part-*")
    } == {".zstd"}
    assert_same_rows(silver_table.read(), clicks)


def test_large_partitioned_write_skips_sort_to_avoid_spill(spark, rough_dir):
    book = LoanBook(spark.newSession(), rough_dir)
    book.spark.sql(
        "CREATE TABLE by_month (id long, month long) USING csv PARTITIONED BY (month)"
    )

    def write_plan_has_sort():
        return (
            "Sort"
            in book.spark.sql(
                "EXPLAIN INSERT INTO by_month SELECT id, id % 24 FROM range(99)"
            )
            .first()
            .plan
        )

    assert write_plan_has_sort()
    mart = book.new_mart()
    for _ in range(2):
        mart.land(CLICKSTREAM, book.raw(CLICKSTREAM), MONTHS)
    assert not write_plan_has_sort()
    assert_same_rows(mart.bronze[CLICKSTREAM].read(), book.monthly(CLICKSTREAM))


def test_plan_tasks_scales_with_row_count_and_returns_only_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("creditloom.operators.skew.ROWS_PER_TASK", 100)
    df = spark.range(30_000).selectExpr(
        "CASE id % 5 WHEN 0 THEN 'busy' WHEN 1 THEN NULL ELSE string(id) END AS key"
    )
    assert plan_tasks(df, "key") == (301, ["busy"])
    for no_keys_df in (df.limit(0), df.filter("key IS NULL").limit(9)):
        assert plan_tasks(no_keys_df, "key") == (
            spark.sparkContext.defaultParallelism,
            [],
        )


def test_backfill_customer_count_parallelism_scales_with_mart_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("creditloom.operators.skew.ROWS_PER_TASK", 1000)
    monkeypatch.setattr(datamart, "build_months", lambda *args: None)
    mart = datamart.DataMart(spark, str(tmp_path))
    applicants = spark.range(20_000).selectExpr(
        "CASE id % 5 WHEN 0 THEN 'busy' WHEN 1 THEN NULL ELSE string(id DIV 5) END AS customer_id",
        "DATE'2023-01-01' AS snapshot_date",
        "30 AS age",
        "'Baker' AS occupation",
    )
    mart.silver[ATTRIBUTES].replace_months(applicants, [JAN], clustered=True)

    monkeypatch.setattr(datamart, "rough_row_count", lambda df: 2**40)
    report = datamart.backfill(None, mart, JAN, FEB)
    assert re.search(
        r"hashpartitioning\(.*customer_id#\d+, share#\d+, 42\)",
        get_executed_plan(report),
    )
    assert "= busy" in get_executed_plan(report)
    rows = report.collect()
    assert len(rows) == 20
    assert [row for row in rows if row[3:] != (0, 0)] == [
        ("silver", ATTRIBUTES, JAN, 20_000, 4001)
    ]


@pytest.mark.parametrize("tasks", [(), (3,), (3, ["a", "", "absent"])])
def test_monthly_counts_are_independent_of_partitioning(spark, tasks):
    ddl = "customer_id string, snapshot_date date"
    rows = [("a", JAN)] * 9 + [
        ("A", JAN),
        ("", JAN),
        ("", JAN),
        (None, JAN),
        (None, FEB),
        (None, FEB),
        ("a", None),
    ]
    tables = {
        "none": table(spark, ddl, []),
        "odd": table(spark, ddl, rows),
        "one": table(spark, ddl, rows[:1]),
    }
    expected = [
        ("odd", JAN, 13, 3),
        ("odd", FEB, 2, 0),
        ("odd", None, 1, 1),
        ("one", JAN, 1, 1),
    ]
    assert_same_rows(monthly_counts(tables, *tasks), expected)


@pytest.mark.parametrize(
    "applicants", [["busy", "7", "7", "", None, "without clicks"], []]
)
def test_single_month_feature_build_scans_clickstream_at_most_once(
    spark, tmp_path, applicants
):
    clicks = spark.range(3000).selectExpr(
        "CASE id % 5 WHEN 0 THEN 'busy' WHEN 1 THEN NULL ELSE string(id DIV 20) END AS customer_id",
        "add_months(DATE'2022-12-01', nullif(int(id % 4), 0)) AS snapshot_date",
        *(f"nullif(hash(id, '{name}') % 3, 1) AS {name}" for name in MEASURES),
    )
    applications = [
        dict(customer_id=customer, snapshot_date=FEB) for customer in applicants
    ]
    silver = {
        name: sparse_rows(spark, SILVER_SCHEMAS[name], *applications)
        for name in (ATTRIBUTES, FINANCIALS)
    }
    instrumented_df, n_read = with_read_counter(clicks)

    mart = datamart.DataMart(spark, str(tmp_path))
    mart.build_features([FEB], silver | {CLICKSTREAM: instrumented_df})
    assert n_read.value <= 3000
    assert_same_rows(
        mart.features.read(),
        feature_store(silver[ATTRIBUTES], silver[FINANCIALS], clicks),
    )


def test_prefilter_returns_input_unchanged_when_key_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "creditloom.operators.skew.narrow_to_keys", partial(narrow_to_keys, most_keys=2)
    )
    df = spark.range(9)
    assert prefilter_for_split(df, spark.range(3)) is df
