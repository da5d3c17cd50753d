"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible filesystem."""

from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's entry names non-recursively, or return an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of one data file, skipping hidden and metadata files, or ``None`` if there is none."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return next(
        (f"{directory}/{name}" for name in names if not name.startswith(("_", "."))),
        None,
    )


def make_first_line_reader(spark: SparkSession) -> Callable[[str], str | None]:
    """Return a function that reads the first line at a file URI (``None`` if empty), decompressing as needed."""
    hadoop = spark._jvm.org.apache.hadoop
    java = spark._jvm.java
    conf = spark._jsc.hadoopConfiguration()
    Path = hadoop.fs.Path
    URI = java.net.URI
    InputStreamReader = java.io.InputStreamReader
    BufferedReader = java.io.BufferedReader
    codec_factory = hadoop.io.compress.CompressionCodecFactory(conf)

    def read_first_line(uri: str) -> str | None:
        hadoop_path = Path(URI(uri))
        stream = hadoop_path.getFileSystem(conf).open(hadoop_path)
        codec = codec_factory.getCodec(hadoop_path)
        with closing(
            BufferedReader(
                InputStreamReader(
                    codec.createInputStream(stream) if codec else stream, "UTF-8"
                )
            )
        ) as reader:
            return reader.readLine()

    return read_first_line


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)
