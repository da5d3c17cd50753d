"""Read CSV files as string columns, resolving column names from each file's header."""

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditloom.runtime import filesystem
from creditloom.runtime.small import literal_table
from creditloom.schemas import text_schema
from creditloom.sources.formats import CSV, FileFormat

_MAX_CONCURRENT_HEADER_READS = 16


def column_name(raw_name: str) -> str:
    """Normalize a column name to lowercase, replacing runs of special characters with an underscore."""
    name = re.sub(r"[^a-z0-9]+", "_", raw_name.lower()).strip("_")
    return name if name[:1].isalpha() else f"column_{name}"


def read_by_header(
    spark: SparkSession,
    path: str,
    declared_columns: Sequence[str],
    required_columns: Iterable[str] = (),
    months: Iterable[date] | None = None,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Read CSV columns as strings, matched by name in any order or case. Declared ones come first; absent ones are null.

    Raises ``ValueError`` before reading any rows if a file is missing a required column. Partition directories named
    ``snapshot_date=yyyy-MM-dd`` supply that column if present, and partitions outside ``months`` are pruned.
    """
    files_df = spark.read.format("binaryFile").load(path)
    partition_columns = {"snapshot_date"}.intersection(files_df.columns)
    partition_filter = lit(True)
    if partition_columns and months is not None:
        partition_filter = (
            col("snapshot_date").cast("string").isin([str(month) for month in months])
        )
    uris = [
        row.file_path
        for row in files_df.filter(partition_filter)
        .select("_metadata.file_path")
        .collect()
    ]

    uris_by_header = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        for uri, line in zip(
            uris, pool.map(filesystem.make_first_line_reader(spark), uris), strict=True
        ):
            if line:
                [raw_names] = csv.reader([line.lstrip("\N{BYTE ORDER MARK}")])
                uris_by_header[tuple(map(column_name, raw_names))].append(uri)

    dfs = [literal_table(spark, [], text_schema(declared_columns))]
    for header, group_uris in uris_by_header.items():
        if missing := set(required_columns) - set(header) - partition_columns:
            raise ValueError(
                f"{group_uris[0]} lacks the columns {', '.join(sorted(missing))}"
            )
        if len(set(header)) < len(header):
            raise ValueError(f"{group_uris[0]} names a column twice")
        # Rename data columns that collide with a partition column, or Spark assumes they are absent from the files.
        file_columns = [
            f"_{name}" if name in partition_columns else name for name in header
        ]
        df = (
            file_format.reader(spark, text_schema([*file_columns, *partition_columns]))
            .load(path)
            .filter(partition_filter)
        )
        if len(uris_by_header) > 1:
            df = df.filter(col("_metadata.file_path").isin(group_uris))
        dfs.append(df.drop("_snapshot_date"))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def with_snapshot_date(df: DataFrame) -> DataFrame:
    """Cast ``snapshot_date`` to a date, setting invalid values to null."""
    return df.withColumn("snapshot_date", col("snapshot_date").try_cast("date"))
