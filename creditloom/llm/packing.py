"""Pack tokenized documents into training sequences with minimal padding.

Only the histogram of piece lengths is collected to the driver. The packing plan built from it assigns a position to
the n-th piece of each length, so pieces are ranked within each length and joined to the plan.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.patterns import PackingPattern, plan_patterns
from creditloom.llm.running import with_exclusive_prefix_sum
from creditloom.llm.texts import temp_column_name, iter_batch_slices, text_of
from creditloom.llm.vocabularies import load_encoder, broadcast_file
from creditloom.runtime.small import literal_table
from creditloom.runtime.workspace import materialize, ship_package

MAX_TOKENS = 1024
END_OF_DOCUMENT = 2

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "size long, first_rank long, stop_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = MAX_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it only if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). All pieces of a document except the first are full length. Null or empty texts yield only
    the EOS token. Rows are processed independently, even with null or duplicate IDs; other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    ship_package(docs.sparkSession)
    tokenizer_broadcast = broadcast_file(docs.sparkSession, tokenizer_file)
    schema = to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_broadcast.value)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                pieces = []
                for doc_id, text in zip(
                    *batch[batch_slice].to_pydict().values(), strict=True
                ):
                    token_ids = np.append(encoder.encode(text), eos_token_id).astype(
                        "<u4"
                    )
                    bounds = [0, *reversed(range(len(token_ids), 0, -max_tokens))]
                    for piece_idx, (start, stop) in enumerate(pairwise(bounds)):
                        pieces.append(
                            (
                                doc_id,
                                piece_idx,
                                start,
                                stop - start,
                                token_ids[start:stop].tobytes(),
                            )
                        )
                yield pa.record_batch(list(zip(*pieces, strict=True)), schema)

    return docs.select(col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are overwritten. Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``, so the
    result is independent of partitioning. Duplicate rows get separate positions, and empty input yields no sequences.
    Pieces whose length is null or outside 1 to ``max_tokens`` can't be packed and get a null sequence and offset.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    size_col = temp_column_name()
    rank_col = temp_column_name()
    length = col("length").cast("long")
    with_size = materialized.withColumn(
        size_col, when(length.between(1, max_tokens), length).otherwise(0)
    )
    histogram = dict(
        with_size.where(col(size_col) > 0).groupBy(size_col).count().collect()
    )

    plan = plan_patterns(histogram, max_tokens)
    placements = literal_table(
        materialized.sparkSession, _places(plan), StructType.fromDDL(_PLACEMENT_SCHEMA)
    )
    ranked = with_exclusive_prefix_sum(
        with_size, rank_col, lit(1), size_col, xxhash64("doc_id", "piece")
    )
    relative_rank = col(rank_col) - placements.first_rank
    join_condition = (
        (col(size_col) == placements["size"])
        & (relative_rank >= 0)
        & (col(rank_col) < placements.stop_rank)
    )
    return ranked.join(broadcast(placements), join_condition, "left").select(
        materialized["*"],
        (
            placements.first_sequence
            + call_function("div", relative_rank, placements.per_sequence)
        ).alias("sequence_id"),
        (
            placements.first_offset
            + relative_rank % placements.per_sequence * placements["size"]
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one training row per sequence, with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.where(col("sequence_id").isNotNull()).groupBy("sequence_id")
    return sequences.agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    ).select(
        "sequence_id",
        "n_tokens",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _places(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a placement row for each run of equal lengths in each pattern, with its rank range and start position."""
    next_rank, sequence_id = Counter(), 0
    for lengths, repeats in plan:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * repeats, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
