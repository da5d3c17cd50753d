"""Tests for reading CSV extracts written by external tools. All customer data is synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from creditloom.plans import datamart
from creditloom.plans.datamart import DataMart
from creditloom.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LEDGER, RAW_SCHEMAS
from creditloom.sources.extracts import Extracts
from creditloom.streaming import jobs
from tests.support import FEB, JAN, JUL, assert_same_rows, column

PERSON = dict(
    customer_id="c1",
    customer_name="Ann",
    age="41_",
    ssn="000-00-0001",
    occupation="Baker",
)
LATE_LOAN = dict(
    loan_id="l1",
    customer_id="c1",
    installment_num="6.0",
    tenure="n/a",
    due_amt="10",
    overdue_amt="20",
)


def write_extract(base_dir, table, month, values, header=None, file_name=None):
    header = header or list(dict.fromkeys([*RAW_SCHEMAS[table].names, *values]))
    line = ",".join(
        ({"snapshot_date": str(month)} | values).get(name.lower(), "")
        for name in header
    )
    path = Path(base_dir, f"{table}.csv", file_name or f"{month}.csv")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(f"{','.join(header)}\n{line}\n")
    return path


@pytest.fixture
def sources(spark, tmp_path):
    write_extract(tmp_path / "in", LEDGER, JUL, LATE_LOAN)
    write_extract(tmp_path / "in", ATTRIBUTES, JAN, PERSON)
    for table in (FINANCIALS, CLICKSTREAM):
        write_extract(tmp_path / "in", table, JAN, {"customer_id": "c1"})
    return Extracts(spark, str(tmp_path / "in"))


@pytest.fixture
def mart(spark, tmp_path):
    return DataMart(spark, str(tmp_path / "mart"))


def test_headers_are_resolved_per_file_and_bronze_preserves_raw_text(sources, mart):
    reordered_header = ["SNAPSHOT_DATE", "Customer_ID", "Occupation", "SSN", "Age"]
    csv_path = write_extract(
        sources.folder, ATTRIBUTES, FEB, PERSON, reordered_header, "with space [1].csv"
    )
    csv_path.with_name("packed.csv.gz").write_bytes(
        gzip.compress(csv_path.read_bytes())
    )
    report = datamart.load_and_reconcile(sources, mart, JAN, JUL)
    mart.build_labels([JUL])

    assert_same_rows(
        mart.silver[ATTRIBUTES].read(),
        [("c1", 41, "Baker", month) for month in (JAN, FEB, FEB)],
    )
    assert mart.bronze[LEDGER].read_text().select(
        "installment_num", "tenure"
    ).collect() == [("6.0", "n/a")]
    assert column(mart.labels.read(), "label") == [1]
    assert_same_rows(
        report.filter("column_name IN ('tenure', 'balance', 'occupation', 'ssn')"),
        [
            (LEDGER, JUL, "tenure", 1, 1, 0.0, None),
            (LEDGER, JUL, "balance", 0, 1, 0.0, None),
            (ATTRIBUTES, JAN, "occupation", 1, 1, None, 1),
            (ATTRIBUTES, FEB, "occupation", 2, 2, None, 1),
        ],
    )


def test_missing_column_fails_backfill_before_any_write(sources, mart):
    write_extract(
        sources.folder, ATTRIBUTES, FEB, PERSON, ["customer_id", "age", "snapshot_date"]
    )
    with pytest.raises(ValueError, match="lacks the columns occupation"):
        datamart.backfill(sources, mart, JAN, JUL)
    assert not Path(mart.root).exists()


def test_stream_parses_external_number_formats_and_rejects_reordered_columns(
    sources, tmp_path
):
    label_job = jobs.emit_labels(
        sources.stream(LEDGER), [JUL], str(tmp_path / "labels")
    )
    assert column(label_job.catch_up(str(tmp_path / "first")), "label") == [1]

    write_extract(
        sources.folder, ATTRIBUTES, JAN, PERSON, RAW_SCHEMAS[ATTRIBUTES].names[::-1]
    )
    bronze_job = jobs.ingest_bronze(
        sources.stream(ATTRIBUTES, typed=False), [JAN], str(tmp_path / "bronze")
    )
    with pytest.raises(StreamingQueryException):
        bronze_job.catch_up(str(tmp_path / "second"))
    assert bronze_job.read().isEmpty()


def test_large_clickstream_file_is_split_across_partitions(sources):
    path = Path(sources.path(CLICKSTREAM), f"{JAN}.csv")
    header, line = path.read_text().splitlines(keepends=True)
    path.write_text(header + line * 300_000)
    clicks = sources.read(CLICKSTREAM)
    assert (
        clicks.rdd.getNumPartitions() > 1
        and clicks.filter("customer_id = 'c1'").count() == 300_000
    )


def test_reads_only_requested_month_partitions(spark, tmp_path):
    write_extract(
        tmp_path, ATTRIBUTES, JAN, PERSON, ["unreadable"], f"snapshot_date={JAN}/a.csv"
    )
    write_extract(
        tmp_path, ATTRIBUTES, FEB, PERSON, list(PERSON), f"snapshot_date={FEB}/a.csv"
    )
    write_extract(
        tmp_path,
        ATTRIBUTES,
        FEB,
        PERSON,
        ["snapshot_date", *PERSON],
        f"snapshot_date={FEB}/b.csv",
    )
    df = Extracts(spark, str(tmp_path)).delivered(ATTRIBUTES, [FEB])
    assert (
        df.select("occupation", "snapshot_date").collect() == [("Baker", str(FEB))] * 2
    )
