"""Data skew handling that keeps hot keys from overloading one task in equi-joins and full-row shuffles."""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from creditloom.operators.relational import quoted, union_tagged
from creditloom.runtime.small import (
    fits_one_task,
    input_bytes,
    literal_table,
    narrow_to_keys,
    rough_row_count,
)
from creditloom.runtime.workspace import materialize

ROWS_PER_TASK = 100_000

# Salt buckets are hash-partitioned, so each task needs several to balance the load. More would only add replication.
_SALTS_PER_TASK = 16

_SALT_COLUMNS = ["_left_slice", "_right_slice"]

# A key must account for more than 1 / _MAX_FREQUENT_KEYS of the rows to be considered frequent.
_MAX_FREQUENT_KEYS = 10_000

# The sketch is guaranteed to find any key with 6 / n_counters of the rows. Each scan task emits one sketch to merge.
_COUNTERS_PER_TASK = 20
_FEWEST_COUNTERS = 1_000
_MOST_COUNTERS = 24_000

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_BYTES = 32 * 2**20


class KeySplit(NamedTuple):
    """Rows with ``ordinary`` keys, repartitioned by key into ``n_tasks``, and unshuffled rows with ``frequent`` keys."""

    ordinary: DataFrame
    frequent: DataFrame
    n_tasks: int


def plan_tasks(df: DataFrame, key: str) -> tuple[int, list]:
    """Compute the task count and the non-null keys that may exceed half a task's rows, in a single pass.

    The keys come from an approximate sketch, so they may guide partitioning but must never affect results.
    """
    target_counters = _COUNTERS_PER_TASK * rough_row_count(df) // ROWS_PER_TASK
    n_counters = min(max(target_counters, _FEWEST_COUNTERS), _MOST_COUNTERS)
    sketch = expr(f"approx_top_k({quoted(key)}, {n_counters}, {n_counters})")
    n_rows, top_keys = df.agg(F.count("*"), sketch).first()
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, 1 + n_rows // ROWS_PER_TASK
    )
    count_threshold = n_rows / min(2 * n_tasks, _MAX_FREQUENT_KEYS)
    return n_tasks, [
        value
        for value, count in top_keys
        if value is not None and count > count_threshold
    ]


def split_frequent_keys(df: DataFrame, key: str) -> KeySplit:
    """Split rows with a non-null ``key`` by key frequency, for aggregations whose state is larger than their input.

    Map-side aggregation would only enlarge such a shuffle, so rows are repartitioned once, unaggregated, into tasks
    small enough not to spill. Only keys that may exceed half a task's rows are left for map-side aggregation.
    If there are none, Spark prunes that branch and its scans from the plan.
    """
    if input_bytes(df) > _SPLIT_BYTES:
        _limit_file_split_size(df.sparkSession)
    df = df.filter(col(key).isNotNull())
    n_tasks, frequent_keys = plan_tasks(df, key)
    is_frequent = col(key).isin(frequent_keys)
    return KeySplit(
        df.filter(~is_frequent).repartition(n_tasks, key),
        df.filter(is_frequent),
        n_tasks,
    )


def prefilter_for_split(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter to a small key set and materialize the result, so :func:`split_frequent_keys` avoids repeated full scans.

    Materialization is skipped if there are too many keys to filter by, or too few rows to split.
    """
    filtered = narrow_to_keys(df, keys_df)
    if filtered is df or fits_one_task(filtered):
        return filtered
    # The materialized data inherits this scan's partitioning.
    if input_bytes(filtered) > _SPLIT_BYTES:
        _limit_file_split_size(df.sparkSession)
    return materialize(filtered)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    *,
    right_is_aggregated: bool = False,
    lookup: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return ``left.join(right, join_keys, how)``, salting hot keys to spread them across tasks.

    A key is hot if the product of its left and right row counts exceeds ``rows_per_task``. Both sides are then split
    into salt buckets, and each pair of buckets is joined separately. Unlike AQE skew handling, this is based on output
    size and works next to an aggregate. Pass ``right_is_aggregated`` when the right side has one row per key, to avoid
    computing it just for counts. ``lookup`` is a third table with one row per key, left-joined in the same shuffle.

    All inputs are assumed to grow with the data, so none is broadcast, regardless of file size.
    """
    sides = {"left": left} if right_is_aggregated else {"left": left, "right": right}
    hot_keys = _find_hot_keys(sides, join_keys, rows_per_task)
    if hot_keys is None:
        joined = left.join(right.hint("merge"), list(join_keys), how)
        return (
            joined
            if lookup is None
            else joined.join(lookup.hint("merge"), list(join_keys), "left")
        )

    salted_keys = [*join_keys, *_SALT_COLUMNS]
    salted_right = _salt_rows(right, join_keys, hot_keys, "right").withColumnRenamed(
        "_right_slices", "_matched"
    )
    joined = _salt_rows(left, join_keys, hot_keys, "left").join(
        salted_right.hint("merge"), salted_keys, how
    )
    # A key salted on the right always has a match, so drop replicated rows that were joined to an empty bucket.
    joined = joined.filter("_matched IS NOT NULL OR _right_slices = 1").drop(
        "_matched", "_right_slices"
    )
    if lookup is not None:
        joined = joined.join(
            _salt_rows(lookup, join_keys, hot_keys).hint("merge"), salted_keys, "left"
        )
    return joined.drop(*_SALT_COLUMNS, "_right_slices")


def _limit_file_split_size(spark: SparkSession) -> None:
    """Cap the file split size so that each task's rows fit in memory during the shuffle sort.

    Small numbers take over ten times more space in a row than in Parquet, so a default-sized split would spill.
    Spark exposes this only as a session config. An existing session value is not overridden.
    """
    if spark.conf.get(_SPLIT_SETTING, None) is None:
        spark.conf.set(_SPLIT_SETTING, _SPLIT_BYTES)


def _find_hot_keys(
    sides: Mapping[str, DataFrame], join_keys: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return each hot key's number of salt buckets per side, from exact counts, or ``None`` if no key is hot.

    Only the largest ``max_buckets`` keys are needed: any other has under ``1 / max_buckets`` of the output, a small
    part of one task's load. The data collected to the driver is therefore bounded by the shuffle partition count.
    """
    keys_df = union_tagged(
        {
            side: df.select(struct(*join_keys).alias("_key"))
            for side, df in sides.items()
        },
        "side",
    )
    spark = keys_df.sparkSession
    max_buckets = _SALTS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys_not_null = " AND ".join(f"_key.{key} IS NOT NULL" for key in join_keys)
    key_counts = keys_df.groupBy("_key").agg(
        expr("double(count_if(side = 'left')) AS n_left"),
        expr(f"greatest(count_if(side = 'right' AND {keys_not_null}), 1) AS n_right"),
    )
    n_joined = col("n_left") * col("n_right")
    hot_keys = (
        key_counts.filter(n_joined > rows_per_task)
        .orderBy(n_joined.desc())
        .limit(max_buckets)
    )
    # Roughly equal bucket sizes on both sides minimize replication.
    bucket_counts = hot_keys.selectExpr(
        "_key",
        f"least(ceil(n_left * n_right * {_SALTS_PER_TASK} / {rows_per_task}), {max_buckets}) AS pairs",
        "int(least(greatest(round(sqrt(pairs * n_left / n_right)), 1), pairs, n_left)) AS _left_slices",
        "int(least(ceil(pairs / _left_slices), n_right)) AS _right_slices",
    ).drop("pairs")
    hot_key_rows = bucket_counts.collect()
    return (
        literal_table(spark, hot_key_rows, bucket_counts.schema)
        if hot_key_rows
        else None
    )


def _salt_rows(
    df: DataFrame,
    join_keys: Sequence[str],
    hot_keys: DataFrame,
    side: str | None = None,
) -> DataFrame:
    """Assign each row one salt bucket on its own ``side``, and replicate it for every bucket of any other side.

    Salts are assigned round-robin within each partition, which spreads even identical rows. Rows are sorted first,
    so the assignment is deterministic across task retries regardless of input order.
    """
    salted = df.join(broadcast(hot_keys), struct(*join_keys) == col("_key"), "left")
    if side:
        salted = salted.sortWithinPartitions(
            when(col("_key").isNotNull(), xxhash64(*join_keys)), *df.columns
        )
    salted = salted.drop("_key").fillna(1, ["_left_slices", "_right_slices"])
    if side:
        round_robin_index = monotonically_increasing_id() % 2**33 + spark_partition_id()
        salted = salted.withColumn(
            f"_{side}_slice",
            (round_robin_index % col(f"_{side}_slices") + 1).cast("int"),
        )
    for other_side in sorted({"left", "right"} - {side}):
        salted = salted.withColumn(
            f"_{other_side}_slice", explode(sequence(lit(1), f"_{other_side}_slices"))
        )
    return salted.drop("_left_slices")
