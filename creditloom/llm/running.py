"""Running totals within groups that are too large for one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from creditloom.llm.texts import temp_column_name


def with_exclusive_prefix_sum(
    df: DataFrame, name: str, amount: Column, key: str, order_hash: Column
) -> DataFrame:
    """Add the sum of ``amount`` over the rows with the same non-null ``key`` and a lower 64-bit hash.

    Each group is bucketed by hash range. Rows are summed within their bucket, so the group-wide window sees only
    one subtotal per bucket. Rows with the same hash are accumulated consecutively. The input is read twice.
    """
    n_buckets = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = temp_column_name()
    offset = temp_column_name()
    bucketed = df.withColumn(
        bucket, shiftright(shiftright(order_hash, 32) * n_buckets, 32)
    )

    def exclusive_sum(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    subtotals = bucketed.groupBy(key, bucket).agg(F.sum(amount).alias(offset))
    bucket_offsets = subtotals.withColumn(
        offset, exclusive_sum(col(offset), Window.partitionBy(key).orderBy(bucket))
    )
    prefix_sum = col(offset) + exclusive_sum(
        amount, Window.partitionBy(key, bucket).orderBy(order_hash)
    )
    return (
        bucketed.join(bucket_offsets, [key, bucket])
        .withColumn(name, prefix_sum)
        .drop(bucket, offset)
    )
