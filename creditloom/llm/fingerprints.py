"""Document fingerprints from locally consistent parsing (Sahinalp and Vishkin, 1994; Mehlhorn et al., 1997).

A text is parsed level by level. Runs of a repeated symbol are collapsed, deterministic coin tossing (Cole and Vishkin,
1986) colours the symbols so that neighbours differ, and a phrase starts at each local maximum of the colours. The
content hashes of the phrases become the symbols of the next level. A phrase boundary depends on only a few surrounding
symbols, so a passage has the same inner phrases regardless of its position.

A fingerprint is the root hash of the text plus a one-permutation MinHash (Li et al., 2012) of its phrase hashes.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    lit,
    split,
    substring_index,
    try_divide,
    when,
    zip_with,
)

from creditloom.llm.texts import (
    code_points,
    splitmix64,
    temp_column_name,
    iter_batch_slices,
    text_of,
)
from creditloom.runtime.workspace import ship_package

BINS = 128

# Shorter phrases are common to all texts in a language, so they are excluded from fingerprints.
MIN_PHRASE_CHARS = 6

# Four rounds reduce 64-bit hashes to six colours, which limits a phrase to twelve symbols.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = splitmix64(np.arange(1, 17)) | np.uint64(1)
_RUN_MULTIPLIER = splitmix64(np.zeros(1))[0] | np.uint64(1)

_EMPTY_BIN = "0000"
_SLICE_BYTES = 1 << 16


class Phrases(NamedTuple):
    """One parse level of concatenated texts. Phrase ``i`` spans ``lengths[i]`` code points from ``starts[i]``."""

    names: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    opens_text: np.ndarray

    @property
    def is_whole_text(self) -> np.ndarray:
        return self.opens_text & np.append(self.opens_text[1:], True)

    def merged(self, group_starts: np.ndarray, hashes: np.ndarray) -> "Phrases":
        return Phrases(
            hashes,
            self.starts[group_starts],
            np.add.reduceat(self.lengths, group_starts),
            self.opens_text[group_starts],
        )


def fingerprint_documents(
    docs: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a ``fingerprint`` column for ``text``, or one per entry of ``columns`` (text column to output column).

    Identical texts have identical fingerprints, and null text is treated as empty. Each distinct text in a batch is
    parsed once, across all input columns. All rows are preserved, including duplicates. Existing columns are
    preserved unless an output column has the same name.
    """
    ship_package(docs.sparkSession)
    columns = columns or {"text": "fingerprint"}

    @arrow_udf("array<string>")
    def fingerprint_row(*texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(texts).dictionary_encode()
        distinct = encoded.dictionary
        fingerprints = [
            value
            for part in iter_batch_slices(distinct, _SLICE_BYTES)
            for value in compute_fingerprints(distinct[part])
        ]
        indices = encoded.indices.to_numpy().reshape(len(texts), -1).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(indices) + 1, len(texts)),
            pa.array(fingerprints).take(indices),
        )

    temp_col = temp_column_name()
    fingerprinted = docs.withColumn(temp_col, fingerprint_row(*map(text_of, columns)))
    return fingerprinted.withColumns(
        {name: col(temp_col)[i] for i, name in enumerate(columns.values())}
    ).drop(temp_col)


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Estimate the Jaccard similarity of two fingerprints' phrase sets. Identical texts score 1, even if empty."""
    bins = [
        split(substring_index(fingerprint, ":", -1), "-")
        for fingerprint in (left, right)
    ]
    matches = array_compact(
        zip_with(
            *bins, lambda a, b: when((a != _EMPTY_BIN) | (b != _EMPTY_BIN), a == b)
        )
    )
    return aggregate(
        matches,
        array(lit(0), lit(0)),
        lambda counts, is_match: array(counts[0] + is_match.cast("int"), counts[1] + 1),
        lambda counts: coalesce(try_divide(counts[0], counts[1]), lit(1.0)),
    )


def extract_phrase_hashes(docs: DataFrame, min_chars: int = 64) -> DataFrame:
    """Return one row per phrase of at least ``min_chars`` code points.

    The columns are ``doc_id``, ``level``, ``start``, ``length`` and ``name`` (the phrase hash). Documents that share a
    hash share that passage. Null, empty and shorter texts produce no rows.
    """
    ship_package(docs.sparkSession)

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part]
            for batch in batches
            for part in iter_batch_slices(batch["text"])
        ):
            points, offsets = code_points(rows["text"])
            for level, phrases in enumerate(
                parse_phrase_levels(points, offsets), start=1
            ):
                hashes, starts, lengths, _ = (
                    values[phrases.lengths >= min_chars] for values in phrases
                )
                text_indices = np.searchsorted(offsets, starts, "right") - 1
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].take(text_indices),
                        "level": np.full(len(hashes), level, np.int32),
                        "start": starts - offsets[text_indices],
                        "length": lengths,
                        "name": hashes.view(np.int64),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), text_of().alias("text"))
    return texts.mapInArrow(
        extract_phrases, "doc_id long, level int, start long, length long, name long"
    )


def compute_fingerprints(texts: pa.Array) -> list[str]:
    points, offsets = code_points(texts)
    sentinel = np.iinfo(np.uint64).max
    root_hashes = np.zeros(len(texts), np.uint64)
    minima = np.full(len(texts) * BINS, sentinel)
    for phrases in parse_phrase_levels(points, offsets):
        is_root = phrases.is_whole_text
        eligible = np.flatnonzero(is_root | (phrases.lengths >= MIN_PHRASE_CHARS))
        hashes = phrases.names[eligible]
        text_indices = np.searchsorted(offsets, phrases.starts[eligible], "right") - 1
        np.minimum.at(
            minima,
            text_indices * BINS + (hashes % np.uint64(BINS)).astype(np.int64),
            hashes,
        )
        root_hashes[text_indices[is_root[eligible]]] = phrases.names[is_root]
    signatures = (
        np.where(minima == sentinel, 0, minima % np.uint64(0xFFFF) + np.uint64(1))
        .astype(">u2")
        .reshape(-1, BINS)
    )
    return [
        f"{root:016x}:{row.tobytes().hex('-', 2)}"
        for root, row in zip(root_hashes.tolist(), signatures, strict=True)
    ]


def parse_phrase_levels(points: np.ndarray, offsets: np.ndarray) -> Iterator[Phrases]:
    """Yield the parse levels of the texts delimited by ``offsets``, bottom-up, until each text is a single phrase."""
    is_text_start = np.zeros(len(points) + 1, bool)
    is_text_start[offsets] = True
    level = Phrases(
        points + np.uint64(1),
        np.arange(len(points)),
        np.ones(len(points), np.int64),
        is_text_start[:-1],
    )
    while len(level.names):
        level = _group_phrases(_collapse_runs(level))
        yield level
        if (finished := level.is_whole_text).any():
            level = Phrases(*(values[~finished] for values in level))


def deterministic_coin_tossing(
    symbols: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Assign colours from 0 to 5 so that neighbours differ. Adjacent input symbols must be distinct.

    Each round replaces a label with the index and value of the lowest bit in which it differs from its predecessor.
    """
    labels = symbols
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        differences = labels ^ np.roll(labels, 1)
        differences[text_starts] = 1
        lowest_bit = differences & -differences
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    return labels


def _collapse_runs(level: Phrases) -> Phrases:
    run_starts = np.flatnonzero(
        level.opens_text | (level.names != np.roll(level.names, 1))
    )
    hashes = level.names[run_starts]
    run_lengths = np.diff(run_starts, append=len(level.names))
    runs = np.flatnonzero(run_lengths > 1)
    hashes[runs] = splitmix64(
        splitmix64(hashes[runs]) + run_lengths[runs].astype(np.uint64) * _RUN_MULTIPLIER
    )
    return level.merged(run_starts, hashes)


def _group_phrases(level: Phrases) -> Phrases:
    colours = deterministic_coin_tossing(level.names, level.opens_text)
    is_text_start = level.opens_text
    is_local_max = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    # Never start a phrase at the second or last symbol of a text, so that each phrase has at least two symbols.
    starts = np.flatnonzero(
        is_text_start
        | (is_local_max & ~np.roll(is_text_start, 1) & ~np.roll(is_text_start, -1))
    )
    positions = np.arange(len(colours)) - np.repeat(
        starts, np.diff(starts, append=len(colours))
    )
    return level.merged(
        starts,
        splitmix64(
            np.add.reduceat(
                level.names * _POSITION_MULTIPLIERS.take(positions, mode="wrap"), starts
            )
        ),
    )
