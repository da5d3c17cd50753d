"""Partitioned tables with idempotent writes: a retry neither loses nor duplicates rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from creditloom.months import is_on_dates
from creditloom.operators.relational import enforce_schema, max_row_per_key, quoted
from creditloom.runtime import filesystem
from creditloom.runtime.small import collect_small, input_bytes, literal_table
from creditloom.schemas import INT, schema_of, types_of, find_undeclared_columns
from creditloom.sources.csv_files import read_by_header, with_snapshot_date
from creditloom.sources.formats import CSV, PARQUET, FileFormat

BY_MONTH = ("snapshot_date",)
BY_MODEL_AND_MONTH = ("model_id", "snapshot_date")

_SMALL_INPUT_BYTES = 32 * 2**20

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_PER_TASK = 32


@dataclass(frozen=True)
class PartitionedTable:
    """A table that is written by overwriting whole partitions."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = BY_MONTH
    file_format: FileFormat = PARQUET

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""
        if not filesystem.exists(self.spark, self.path):
            return self._no_rows()
        # CSV columns are matched by position, so the partition columns must come last.
        read_schema = StructType(
            sorted(self.schema, key=lambda field: field.name in self.partition_by)
        )
        df = self.file_format.reader(self.spark, read_schema).load(self.path)
        return df.selectExpr(*map(quoted, self.schema.names))

    def read_months(self, months: Iterable[date]) -> DataFrame:
        return self.read().filter(is_on_dates(months))

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[tuple] = (),
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite every partition present in ``df``, and truncate any of ``partitions`` absent from it.

        Set ``clustered`` to skip the shuffle when ``df`` was read from a table with the same partitioning.
        """
        old_files = self._one_file_of_each(partitions)
        df = self._stored_columns(df)
        if input_bytes(df) >= _SMALL_INPUT_BYTES:
            self._write_without_sorting()
        writer = self.file_format.bulk_writer(
            df if clustered else self._cluster(df)
        ).mode("overwrite")
        writer.partitionBy(*self.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)
        # Dynamic overwrite skips partitions with no new rows. A surviving old file identifies such a partition.
        self._empty_folders_of(
            path for path in old_files if filesystem.exists(self.spark, path)
        )

    def replace_months(
        self, df: DataFrame, months: Sequence[date], *, clustered: bool = False
    ) -> None:
        """Overwrite each of ``months`` with its rows from ``df``, if any, leaving other months unchanged."""
        self.replace(
            df.filter(is_on_dates(months)),
            [(month,) for month in months],
            clustered=clustered,
        )

    def empty(self, partitions: Iterable[tuple]) -> None:
        """Truncate the given partitions."""
        self._empty_folders_of(self._one_file_of_each(partitions))

    def partitions(self) -> dict[tuple[str, ...], str]:
        """Return the directory of each existing partition, keyed by its partition values as strings."""
        partition_dirs = {(): self.path}
        for column in self.partition_by:
            partition_dirs = {
                (
                    *values,
                    unquote(name.removeprefix(f"{column}=")),
                ): f"{parent_dir}/{name}"
                for values, parent_dir in partition_dirs.items()
                for name in filesystem.list_names(self.spark, parent_dir)
                if name.startswith(f"{column}=")
            }
        return partition_dirs

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*map(quoted, self.schema.names))

    def _cluster(self, df: DataFrame) -> DataFrame:
        """Shuffle by the partition columns to avoid small files. The rebalance hint splits large partitions.

        Small inputs use repartition, as rebalancing would coalesce them into one task that writes every file serially.
        """
        if input_bytes(df) < _SMALL_INPUT_BYTES:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        return df.hint("rebalance", *self.partition_by)

    def _write_without_sorting(self) -> None:
        """Enable concurrent output file writers to skip the pre-write sort, which makes large tasks spill.

        Spark only exposes this as a session config. An existing value is not overridden.
        """
        if self.spark.conf.get(_OPEN_FILES_SETTING, None) is None:
            self.spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES_PER_TASK)

    def _no_rows(self) -> DataFrame:
        return literal_table(self.spark, [], self.schema)

    def _one_file_of_each(self, partitions: Iterable[tuple]) -> list[str]:
        requested = {tuple(map(str, values)) for values in partitions}
        existing = self.partitions() if requested else {}
        files = (
            filesystem.find_data_file(self.spark, existing[values])
            for values in requested & existing.keys()
        )
        return [path for path in files if path]

    def _empty_folders_of(self, files: Iterable[str]) -> None:
        for path in files:
            empty_df = self._no_rows().drop(*self.partition_by)
            self.file_format.writer(empty_df).mode("overwrite").save(
                path.rpartition("/")[0]
            )


@dataclass(frozen=True)
class RawTable(PartitionedTable):
    """A CSV table of raw source data, partitioned by month, that preserves every column and value as received."""

    file_format: FileFormat = CSV

    def read_text(self, months: Iterable[date] | None = None) -> DataFrame:
        """Read all stored columns. Every column except ``snapshot_date`` is read as a string."""
        if not filesystem.exists(self.spark, self.path):
            return self._no_rows()
        return with_snapshot_date(
            read_by_header(self.spark, self.path, self.schema.names, months=months)
        )

    def read(self) -> DataFrame:
        return self.read_months(None)

    def read_months(self, months: Iterable[date] | None) -> DataFrame:
        """Read the declared columns cast to their types (null if the cast fails), then any others as strings."""
        df = self.read_text(months)
        return enforce_schema(df, self.schema, also=df.columns[len(self.schema) :])

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        return df

    def _cluster(self, df: DataFrame) -> DataFrame:
        """Repartition only small inputs, since shuffling a large raw input would cost more than writing it."""
        return super()._cluster(df) if input_bytes(df) < _SMALL_INPUT_BYTES else df


class SchemaEvolvingTable(PartitionedTable):
    """A Parquet table that also stores undeclared columns. A new column reads as null in previously written months.

    Each new column is registered as an empty marker file, ``_added/<name>.<type>``, before its data is written.
    """

    def added_columns(self) -> dict[str, DataType]:
        markers = (
            name.split(".")
            for name in sorted(filesystem.list_names(self.spark, f"{self.path}/_added"))
        )
        return {name: DataType.fromDDL(type_ddl) for name, type_ddl in markers}

    def read(self) -> DataFrame:
        evolved_schema = schema_of(**types_of(self.schema), **self.added_columns())
        return PartitionedTable(
            self.spark, self.path, evolved_schema, self.partition_by
        ).read()

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        known_types = self.added_columns()
        input_types = types_of(df.schema)
        for name in find_undeclared_columns(input_types.keys() - known_types.keys()):
            filesystem.write_file(
                self.spark,
                f"{self.path}/_added/{name}.{input_types[name].simpleString()}",
            )
        added_types = {
            name: known_types.get(name, input_types[name])
            for name in find_undeclared_columns(input_types)
        }
        return enforce_schema(df, schema_of(**added_types), also=self.schema.names)


class KeyedTable:
    """A Parquet table with one current row per key. A merge rewrites only the affected buckets.

    ``bucket`` maps a key to an integer. For each key, the row with the highest ``precedence`` values is kept, with
    ties broken by the highest values of the other columns, so merges are idempotent and order-independent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        precedence: Sequence[str],
        bucket: Column,
    ):
        self.spark = spark
        self.keys = keys
        self._columns = schema.names
        self._precedence = precedence
        self._bucket = bucket
        bucketed_schema = schema_of(**types_of(schema), bucket=INT)
        self._current = PartitionedTable(
            spark, f"{path}/current", bucketed_schema, ("bucket",)
        )
        self._staged = f"{path}/staged"

    def read(self) -> DataFrame:
        return self._current.read().drop("bucket")

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df`` into the table.

        All merged buckets are staged before any is overwritten. If the overwrite is interrupted,
        the next merge completes it from the staged copy, so rows from earlier merges are never lost.
        """
        self._publish_staged()
        changes_df = changes_df.select(
            *self._columns, self._bucket.cast("int").alias("bucket")
        )
        affected_buckets = [
            row.bucket
            for row in collect_small(changes_df.select("bucket").distinct(), "buckets")
        ]
        if not affected_buckets:
            return
        candidates_df = (
            self._current.read()
            .filter(col("bucket").isin(affected_buckets))
            .unionByName(changes_df)
        )
        merged_df = max_row_per_key(
            candidates_df, [*self.keys, "bucket"], self._precedence
        )
        merged_df.hint("rebalance", "bucket").write.mode("overwrite").parquet(
            self._staged
        )
        filesystem.write_file(self.spark, f"{self._staged}/_COMPLETE")
        self._publish_staged()

    def _publish_staged(self) -> None:
        complete_marker = f"{self._staged}/_COMPLETE"
        published_marker = f"{self._staged}/_PUBLISHED"
        if filesystem.exists(self.spark, complete_marker) and not filesystem.exists(
            self.spark, published_marker
        ):
            staged_df = PARQUET.reader(self.spark, self._current.schema).load(
                self._staged
            )
            self._current.replace(staged_df, clustered=True)
            filesystem.write_file(self.spark, published_marker)
