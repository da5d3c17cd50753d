"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Each source is shuffled and split into fixed-size blocks. Block k (zero-based) of a source with weight w is released at
slot floor(k / w) and is due before slot ceil((k + 1) / w). Each slot is assigned to the released block with the
earliest deadline, so after any t slots each source has received more than w * t - 1 and fewer than w * t + 1 of them.

With integer shares the schedule is periodic, with a period equal to their sum. One period is computed in slot ranges,
each in a separate task that needs only the shares. Blocks are then joined to it to look up their slots.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    rint,
    sequence,
    struct,
    try_add,
    try_multiply,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from creditloom.llm.running import with_exclusive_prefix_sum
from creditloom.llm.texts import temp_column_name, text_of
from creditloom.runtime.small import broadcast_if_small, literal_table
from creditloom.runtime.workspace import materialize, ship_package

BLOCK_SIZE = 8192

# Controls how the computation of a period is partitioned. Does not affect slot assignments.
_SLOTS_PER_RANGE = 1 << 17

# Weights key that groups all sources without an explicit weight, including the null source, into a single source.
OTHER_SOURCES = None

type Weights = Mapping[str | None, float]


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to the smallest integers with the same ratios.

    Integers and simple fractions are exact. Other ratios are rounded to float precision (53 bits).
    """
    rational_weights = [
        Fraction(weight).limit_denominator(10**9) or Fraction(weight)
        for weight in weights
    ]
    total = sum(rational_weights)
    ratios = [weight / total for weight in rational_weights]
    period = math.lcm(*(ratio.denominator for ratio in ratios))
    if any(isinstance(weight, float) for weight in weights):
        period = min(period, 2**53)
    return [max(1, round(ratio * period)) for ratio in ratios]


def schedule_period(
    shares: Sequence[int], start: int = 0, stop: int | None = None
) -> list[tuple[int, int]]:
    """Return (source, turn) for each slot of a period, where turn is the source's block index within the period.

    Ties are broken by source order. ``start`` and ``stop`` select a slot range without scheduling earlier slots.
    """
    period, ready, slots = sum(shares), [], []
    releases = defaultdict(list)
    pending = _find_pending_sources(shares, start)
    for source, share in enumerate(shares):
        turn = -(-start * share // period) - (source in pending)
        releases[max(start, turn * period // share)].append((source, turn))
    for slot in range(start, period if stop is None else stop):
        for source, turn in releases.pop(slot, []):
            heapq.heappush(
                ready, (-(-(turn + 1) * period // shares[source]), source, turn)
            )
        _, source, turn = heapq.heappop(ready)
        slots.append((source, turn))
        releases[max(slot + 1, (turn + 1) * period // shares[source])].append(
            (source, turn + 1)
        )
    return slots


def document_sizes(docs: DataFrame, size: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` for each document.

    Size comes from the named column (e.g. a token count) and defaults to the text's character count. Null or negative
    sizes become 0. The result is materialized so that the texts are read only once.
    """
    doc_size = greatest((col(size) if size else length(text_of())).cast("long"), lit(0))
    return materialize(
        docs.select("doc_id", col("source").cast("string"), doc_size.alias("size"))
    )


def compute_tempered_shares(
    sizes: DataFrame, exponent: float = 0.5, block_size: int = BLOCK_SIZE
) -> tuple[DataFrame, int]:
    """Return each ``source`` with its ``share`` in blocks, and the sum of the shares, downsampling large sources.

    Sources up to the median size are used in full. A source r times the median gets r ** ``exponent`` times the
    median. Documents with a null source are treated as one additional source.
    """
    blocks = col("blocks")
    totals = materialize(
        sizes.groupBy("source").agg(
            _block_count(F.sum("size"), block_size).alias("blocks")
        )
    )
    median = totals.agg(F.median(blocks)).first()[0] or 1.0
    share = least(blocks, rint(median * (blocks / median) ** exponent)).cast("long")
    shares = totals.select("source", share.alias("share"))
    return shares, shares.agg(F.sum("share")).first()[0] or 0


def schedule_blocks(
    sizes: DataFrame,
    weights: Weights | DataFrame,
    slots: int | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Split the documents from ``document_sizes`` into spans and assign each span its position in the mix.

    ``weights`` is a mapping, or a DataFrame with one row per ``source`` and its integer ``share``.

    The mix has ``slots`` blocks, and a source too small for its share is repeated in a new ``epoch``. By default the
    mix ends just before any source would repeat. Only the last block of a source's epoch can be partial.

    Returns one row per document and overlapping block: ``doc_id``, ``source``, the normalised ``weight``, ``epoch``,
    ``block``, ``release``, ``deadline``, ``slot``, the ``offset`` in the block, and the span's ``start`` and
    ``length`` in the document. Every document is included. The slot is null for unscheduled spans and for sources
    without a positive weight. An empty document yields one empty span, and duplicate rows are placed consecutively.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    shares = (
        weights
        if isinstance(weights, DataFrame)
        else _build_share_table(sizes.sparkSession, weights)
    )
    block = col("block")
    share = col("share")
    available_blocks = col("supply")

    # "lane" is a non-null join key that sorts in source order, with OTHER_SOURCES last.
    shares = shares.withColumn("lane", concat(lit("name:"), "source")).fillna(
        {"lane": "others"}
    )
    keyed_sizes = sizes.join(
        broadcast_if_small(shares.select("source", "lane")), "source", "left"
    ).fillna({"lane": "others"})
    block_counts = keyed_sizes.groupBy("lane").agg(
        _block_count(F.sum("size"), block_size).alias("supply")
    )
    lanes = materialize(
        shares.filter(share > 0)
        .drop("source")
        .join(block_counts, "lane", "left")
        .fillna({"supply": 0})
    )
    n_lanes, period = lanes.agg(count("*"), coalesce(F.sum(share), lit(1))).first()

    def get_slot(block_idx: Column) -> Column:
        return try_add(
            try_multiply(_integer_divide(block_idx, share), lit(period)), "period_slot"
        )

    horizon = (
        (lanes.agg(F.min(_deadline_slot(available_blocks, period))).first()[0] or 0)
        if slots is None
        else slots
    )
    period_slots = materialize(
        _assign_period_slots(
            lanes, min(horizon, period), max(_SLOTS_PER_RANGE, n_lanes)
        )
    )
    if slots is None:
        first_repeats = lanes.withColumn("turn", available_blocks % share).join(
            period_slots, ["lane", "turn"]
        )
        slots = first_repeats.agg(F.min(get_slot(available_blocks))).first()[0] or 0

    full_periods, remainder = divmod(slots, period)
    remainder_counts = (
        period_slots.filter(col("period_slot") < remainder).groupBy("lane").count()
    )
    n_scheduled = (full_periods * share + coalesce("count", lit(0))).alias("drawn")
    lanes = broadcast_if_small(
        lanes.join(remainder_counts, "lane", "left").select(
            "lane", share, available_blocks, n_scheduled
        )
    )

    sort_key = xxhash64(lit(seed), "doc_id", "source", "size")
    doc_positions = with_exclusive_prefix_sum(
        keyed_sizes, "position", col("size"), "lane", sort_key
    )
    spans = _split_into_spans(doc_positions.join(lanes, "lane", "left"), block_size)
    return (
        spans.withColumn("turn", block % share)
        .join(period_slots, ["lane", "turn"], "left")
        .select(
            "doc_id",
            "source",
            coalesce(share / period, lit(0.0)).alias("weight"),
            "epoch",
            "block",
            _release_slot(block, period).alias("release"),
            _deadline_slot(block, period).alias("deadline"),
            when(block < col("drawn"), get_slot(block)).alias("slot"),
            "offset",
            "start",
            "length",
        )
    )


def select_scheduled_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the full rows of scheduled ``doc_id`` values, ordered by first appearance and ignoring later epochs."""
    key_col = temp_column_name()
    position_col = temp_column_name()
    scheduled_starts = schedule.filter(col("slot").isNotNull() & (col("start") == 0))
    first_positions = scheduled_starts.groupBy(col("doc_id").alias(key_col)).agg(
        F.min(struct("slot", "offset")).alias(position_col)
    )
    return (
        docs.join(first_positions, col("doc_id").eqNullSafe(col(key_col)))
        .orderBy(position_col, key_col)
        .drop(key_col, position_col)
    )


def _build_share_table(spark: SparkSession, weights: Weights) -> DataFrame:
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    positive = {name: weight for name, weight in weights.items() if weight > 0}
    shares = dict.fromkeys(weights, 0) | dict(
        zip(positive, to_integer_shares(list(positive.values())), strict=True)
    )
    return literal_table(
        spark, shares.items(), StructType.fromDDL("source string, share long")
    )


def _assign_period_slots(lanes: DataFrame, n_slots: int, range_size: int) -> DataFrame:
    """Return ``lane`` and ``turn`` for each ``period_slot`` below ``n_slots``. Shares are replicated to every range."""
    ship_package(lanes.sparkSession)

    def schedule_range(rows: pa.Table) -> pa.Table:
        rows, start = rows.sort_by("lane"), rows["range"][0].as_py() * range_size
        stop = min(start + range_size, n_slots)
        lane, turn = (
            np.array(schedule_period(rows["share"].to_pylist(), start, stop), np.int64)
            .reshape(-1, 2)
            .T
        )
        return pa.table(
            {
                "lane": rows["lane"].take(lane),
                "turn": turn,
                "period_slot": np.arange(start, stop),
            }
        )

    n_ranges = max(1, -(-n_slots // range_size))
    replicated = lanes.select(
        "lane", "share", explode(sequence(lit(0), lit(n_ranges - 1))).alias("range")
    )
    ranges = replicated.repartitionById(n_ranges, "range").groupBy("range")
    return ranges.applyInArrow(
        schedule_range, "lane string, turn long, period_slot long"
    )


def _find_pending_sources(shares: Sequence[int], slot: int) -> set[int]:
    """Return the sources whose last block released before ``slot`` is still unscheduled at that point.

    A pending block has been in the backlog continuously since its release. Whenever the backlog was too small to hold
    all candidates, those with the earliest deadlines must already have been scheduled.
    """
    if slot == 0:
        return set()
    period, pending = sum(shares), []
    turns = [(slot * share - 1) // period for share in shares]
    releases = np.array(
        [turn * period // share for turn, share in zip(turns, shares, strict=True)]
    )
    order = releases.argsort()
    for source, capacity in zip(
        order.tolist(),
        _min_backlogs(shares, releases[order], slot).tolist(),
        strict=True,
    ):
        heapq.heappush(
            pending, (-(-(turns[source] + 1) * period // shares[source]), source)
        )
        if len(pending) > capacity:
            heapq.heappop(pending)
    return {source for _, source in pending}


def _min_backlogs(
    shares: Sequence[int], start_slots: np.ndarray, stop: int
) -> np.ndarray:
    """Return the minimum backlog size from each of the ascending ``start_slots`` up to ``stop`` (exclusive).

    Each slot consumes one block, so the backlog size depends only on the releases, not on which blocks were scheduled.
    """
    period = sum(shares)
    minima = np.zeros(len(start_slots), np.int64)
    running_min = len(shares)
    unique_shares, n_sources = np.unique(shares, return_counts=True)
    unique_shares = unique_shares.astype(np.int64 if stop * period < 2**63 else object)
    while stop > start_slots[0] and running_min:
        start = max(int(start_slots[0]), stop - _SLOTS_PER_RANGE)
        start_turns, stop_turns = (
            (-(-slot * unique_shares // period)).astype(np.int64)
            for slot in (start, stop)
        )
        share_indices = np.repeat(
            np.arange(len(unique_shares)), stop_turns - start_turns
        )
        turns = (
            np.arange(len(share_indices))
            + (stop_turns - np.cumsum(stop_turns - start_turns))[share_indices]
        )
        releases = (
            turns.astype(unique_shares.dtype) * period // unique_shares[share_indices]
        ).astype(np.int64)
        release_counts = np.bincount(
            releases - start, n_sources[share_indices], stop - start
        ).astype(np.int64)
        backlogs = start_turns @ n_sources - start + np.cumsum(release_counts - 1)
        suffix_minima = np.minimum.accumulate(np.minimum(backlogs, running_min)[::-1])[
            ::-1
        ]
        in_range = slice(*start_slots.searchsorted([start, stop]))
        minima[in_range] = suffix_minima[start_slots[in_range] - start]
        stop, running_min = start, suffix_minima[0]
    return minima


def _split_into_spans(doc_positions: DataFrame, block_size: int) -> DataFrame:
    """Split documents at their source's block boundaries, repeating each span for every epoch that schedules it."""
    position, size, available_blocks, part = (
        col(name) for name in ("position", "size", "supply", "part")
    )
    first_block = least(
        _integer_divide(position, lit(block_size)), available_blocks - 1
    )
    last_block = greatest(
        first_block, _integer_divide(position + size - 1, lit(block_size))
    )
    last_epoch = greatest(
        _integer_divide(col("drawn") - 1 - part, available_blocks), lit(0)
    )
    spans = doc_positions.withColumn("part", explode(sequence(first_block, last_block)))
    begin = greatest(position, part * block_size)
    end = least(position + size, (part + 1) * block_size)
    return spans.withColumn(
        "epoch", explode(sequence(lit(0), last_epoch.cast("int")))
    ).withColumns(
        {
            "block": coalesce(col("epoch") * available_blocks, lit(0)) + part,
            "offset": begin - part * block_size,
            "start": begin - position,
            "length": end - begin,
        }
    )


def _block_count(size: Column, block_size: int) -> Column:
    return greatest(_integer_divide(size + block_size - 1, lit(block_size)), lit(1))


def _release_slot(block: Column, period: int) -> Column:
    return _divide_by_share(block.cast("decimal(19, 0)") * period)


def _deadline_slot(block: Column, period: int) -> Column:
    return _divide_by_share(
        (block + 1).cast("decimal(19, 0)") * period + (col("share") - 1)
    )


def _divide_by_share(amount: Column) -> Column:
    """Integer-divide a decimal, which may exceed 64 bits, by ``share``."""
    return ((amount - amount % col("share")) / col("share")).try_cast("long")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
