"""Exactly-once streaming sinks: a restart neither loses nor duplicates rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditloom.operators.relational import max_row_per_key
from creditloom.schemas import INT, LONG, schema_of, types_of
from creditloom.sources.tables import KeyedTable, PartitionedTable

BATCHES_PER_MERGE = 16

# Maximum number of files a micro-batch appends to a partition, which also caps that partition's write parallelism.
FILES_PER_PARTITION = 4

# An upsert rewrites whole buckets. A large bucket is still read and written by many tasks.
N_BUCKETS = 16


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, checkpoint_dir: str, every: str = "1 minute") -> StreamingQuery:
        """Start the query on a processing-time trigger. Reuse ``checkpoint_dir`` to resume a previous run."""
        return (
            self.writer.option("checkpointLocation", checkpoint_dir)
            .trigger(processingTime=every)
            .start()
        )

    def catch_up(self, checkpoint_dir: str) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.writer.option("checkpointLocation", checkpoint_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
        return self.read()


def append_to(
    df: DataFrame,
    table: PartitionedTable,
    files_per_partition: int = FILES_PER_PARTITION,
) -> StreamJob:
    """Append using Spark's file sink, whose metadata log hides uncommitted files from readers."""
    salt = pmod(xxhash64(*df.columns), lit(files_per_partition))
    writer = table.file_format.stream_writer(df.repartition(*table.partition_by, salt))
    return StreamJob(
        writer.partitionBy(*table.partition_by).option("path", table.path), table.read
    )


def upsert_into(
    agg_df: DataFrame,
    path: str,
    keys: list[str],
    count_col: str,
    n_buckets: int = N_BUCKETS,
) -> StreamJob:
    """Upsert the changed rows of a streaming aggregate into a table with one current row per key.

    Each micro-batch writes only its changes, to the next slot of a circular changelog that is merged on read. Once
    per cycle, the changelog is compacted into the table by rewriting the affected buckets. Don't change ``n_buckets``
    across restarts. ``count_col`` increases monotonically per key, so the highest value identifies the latest row,
    and replaying a batch or merging a slot again is idempotent.
    """
    spark = agg_df.sparkSession
    bucket = pmod(xxhash64(*keys), lit(n_buckets))
    table = KeyedTable(spark, path, agg_df.schema, keys, [count_col], bucket)
    changelog = PartitionedTable(
        spark,
        f"{path}/changes",
        schema_of(**types_of(agg_df.schema), slot=INT),
        ("slot",),
    )

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        slot = batch_id % BATCHES_PER_MERGE
        changelog.replace(changes_df.withColumn("slot", lit(slot)), clustered=True)
        if slot == BATCHES_PER_MERGE - 1:
            table.merge(changelog.read())

    def read_merged() -> DataFrame:
        return max_row_per_key(
            table.read().unionByName(changelog.read().drop("slot")), keys, [count_col]
        )

    return StreamJob(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch), read_merged
    )


def append_transformed(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: PartitionedTable,
    mode: str = "append",
) -> StreamJob:
    """Apply ``transform`` to each micro-batch and append the result.

    Each micro-batch writes to its own ``batch_id`` subpartitions, so a replay overwrites its earlier output.
    """
    batch_table = PartitionedTable(
        table.spark,
        table.path,
        schema_of(**types_of(table.schema), batch_id=LONG),
        (*table.partition_by, "batch_id"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            batch_table.replace(
                transform(batch_df).withColumn("batch_id", lit(batch_id))
            )
        finally:
            batch_df.unpersist()

    return StreamJob(
        df.writeStream.outputMode(mode).foreachBatch(write_batch),
        lambda: batch_table.read().drop("batch_id"),
    )


def append_distinct(df: DataFrame, table: PartitionedTable) -> StreamJob:
    """Deduplicate the stream, appending each row in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. The batch timestamp is
    checkpointed, so a replay sees the same value.
    """
    timestamped_df = df.withColumn("_seen", current_timestamp())
    distinct_df = timestamped_df.groupBy(*df.columns).agg(
        expr("min(_seen) = max(_seen) AS _is_new")
    )
    return append_transformed(
        distinct_df, lambda batch_df: batch_df.filter("_is_new"), table, "update"
    )
