"""File formats with reader and writer options for lossless round trips."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from creditloom.runtime.small import fits_one_task


@dataclass(frozen=True, eq=False)
class FileFormat:
    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)
    bulk_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: StructType | None) -> DataFrameReader:
        """Return a batch reader. If ``schema`` is ``None``, it is inferred, which takes an extra pass for CSV."""
        reader = spark.read.format(self.name).options(**self.read_options)
        return (
            reader.option("inferSchema", True)
            if schema is None
            else reader.schema(schema)
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.write_options)

    def bulk_writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for full source copies, applying the bulk compression options unless the input is small."""
        return self.writer(df).options(
            **({} if fits_one_task(df) else self.bulk_options)
        )

    def stream_reader(
        self, spark: SparkSession, schema: StructType
    ) -> DataStreamReader:
        return (
            spark.readStream.format(self.name)
            .options(**self.read_options)
            .schema(schema)
        )

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format(self.name).options(**self.write_options)


_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Nulls are written as unquoted empty fields and empty strings as "". The reader can only distinguish them
# if nullValue is non-empty, so use a sentinel built with Unicode noncharacters.
_UNUSED_NULL_MARKER = "\ufdd0null\ufdd0"

PARQUET = FileFormat("parquet", bulk_options={"compression": "zstd"})

# Multiline CSV is not splittable, so one task reads each file. Large extracts should be delivered as many files.
CSV = FileFormat(
    "csv",
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "nullValue": _UNUSED_NULL_MARKER,
    },
    write_options={
        **_CSV_DIALECT,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    bulk_options={"compression": "gzip", "zlib.compress.level": "BEST_SPEED"},
)

# For extracts known to have no multiline fields. Spark can split these files across tasks.
SINGLE_LINE_CSV = FileFormat(
    "csv", {**CSV.read_options, "multiLine": "false"}, CSV.write_options
)
