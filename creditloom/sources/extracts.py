"""Read and export source extracts, stored as one file or directory per table."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.relational import enforce_schema
from creditloom.runtime.session import run_concurrently
from creditloom.schemas import (
    CLICKSTREAM,
    LEDGER,
    OPTIONAL_COLUMNS,
    RAW_SCHEMAS,
    text_schema,
)
from creditloom.sources.csv_files import column_name, read_by_header
from creditloom.sources.formats import CSV, PARQUET, SINGLE_LINE_CSV, FileFormat

# The large sources contain only IDs, dates and numbers.
SOURCES_WITHOUT_FREE_TEXT = (LEDGER, CLICKSTREAM)


@dataclass(frozen=True)
class Extracts:
    """Source tables stored at ``<folder>/<table>.csv`` or ``<folder>/<table>.parquet``.

    ``single_line`` lists the CSV tables with no multiline fields, whose files Spark can split across tasks.
    """

    spark: SparkSession
    folder: str
    file_format: FileFormat = CSV
    single_line: Collection[str] = SOURCES_WITHOUT_FREE_TEXT

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.{self.file_format.name}"

    def delivered(self, table: str, months: Sequence[date] | None = None) -> DataFrame:
        """Read all columns without casting (as strings for CSV). ``months`` is only used to prune CSV partitions.

        Columns are matched by name. Raises ``ValueError`` if a column required for cleaning is missing.
        """
        declared = RAW_SCHEMAS[table].names
        required = set(RAW_SCHEMAS[table].names) - OPTIONAL_COLUMNS
        if self.file_format != PARQUET:
            return read_by_header(
                self.spark,
                self.path(table),
                declared,
                required,
                months,
                self._format_of(table),
            )
        df = self.spark.read.parquet(self.path(table), mergeSchema=True)
        normalized_names = [column_name(name) for name in df.columns]
        if missing := required - set(normalized_names):
            raise ValueError(
                f"{self.path(table)} lacks the columns {', '.join(sorted(missing))}"
            )
        return df.toDF(*normalized_names)

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema. CSV values that can't be cast become null."""
        if self.file_format == PARQUET:
            return PARQUET.reader(self.spark, RAW_SCHEMAS[table]).load(self.path(table))
        return enforce_schema(self.delivered(table), RAW_SCHEMAS[table])

    def stream(
        self, table: str, files_per_batch: int | None = None, *, typed: bool = True
    ) -> DataFrame:
        """Read the table as a file stream. A CSV header that doesn't match the declared schema fails the stream."""
        schema = (
            RAW_SCHEMAS[table]
            if self.file_format == PARQUET
            else text_schema(RAW_SCHEMAS[table].names)
        )
        reader = (
            self._format_of(table)
            .stream_reader(self.spark, schema)
            .option("enforceSchema", False)
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory, so use a single-alternative glob that also matches a single file.
        df = reader.load(f"{self.folder}/{{{table}.{self.file_format.name}}}")
        return enforce_schema(df, RAW_SCHEMAS[table]) if typed else df

    def export(
        self, tables: Iterable[str], output_dir: str, file_format: FileFormat = CSV
    ) -> "Extracts":
        """Copy tables to a new directory in the given format, preserving all values, including multiline ones."""
        target = Extracts(self.spark, output_dir, file_format, single_line=())

        def export_table(table: str) -> None:
            file_format.bulk_writer(self.read(table)).save(target.path(table))

        run_concurrently(self.spark, [partial(export_table, table) for table in tables])
        return target

    def _format_of(self, table: str) -> FileFormat:
        return (
            SINGLE_LINE_CSV
            if self.file_format == CSV and table in self.single_line
            else self.file_format
        )
