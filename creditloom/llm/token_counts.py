"""Count tokens without materializing them, using a compiled transducer and a prefix scan over text chunks.

Texts are split into fixed-length chunks, regardless of token boundaries. A chunk's state map takes the transducer's
entry state to its exit state and the number of tokens emitted. The maps are computed in parallel and composed by
recursive doubling, so one long text parallelizes as well as many short ones (Mytkowicz et al., 2014).
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from creditloom.llm.bpe_transducer import END_OF_TEXT, START_STATE, CountingTransducer
from creditloom.llm.texts import annotate_documents
from creditloom.llm.vocabularies import broadcast_file

# A prime, so that the chunks of a periodic text quickly cover every phase in which the transducer can enter them.
CHUNK_SIZE = 127

_LOOKBACK_SYMBOLS = 16
_CHUNK_BATCH_SIZE = 8192
_MOST_TABLE_BYTES = 160 << 20


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, the number of ids that SentencePiece produces for the full text.

    The model must be a BPE with byte fallback. BOS and EOS tokens are not counted, and special token strings are
    treated as ordinary text. Null text counts as empty, with zero bytes and tokens. All rows are preserved, including
    duplicates. Input columns are kept unless an output column of the same name replaces them.
    """
    model = broadcast_file(docs.sparkSession, model_file)

    def count_batch(texts: pa.Array) -> tuple:
        return pc.binary_length(texts).to_numpy(), load_counter(model.value).count(
            texts.to_pylist()
        )

    return annotate_documents(docs, "n_bytes long, n_tokens long", count_batch)


class TokenCounter:
    """Counts tokens for one model, caching compiled transducer states across calls."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._machine = CountingTransducer(self._model)
        probe = (
            "".join(map(self._model.id_to_piece, range(0, len(self._model), 61)))
            + "\U0010ffff"
        )
        if self.count([probe])[0] != len(self._model.encode(probe)):
            raise ValueError(
                "only a BPE model with byte fallback and no user-defined pieces can be compiled"
            )

    def count(self, texts: Sequence[str]) -> np.ndarray:
        if self._machine.table_bytes > _MOST_TABLE_BYTES:
            self._machine.forget_states()
        padded = [
            text + END_OF_TEXT * (CHUNK_SIZE - len(text) % CHUNK_SIZE)
            for text in map(self._model.normalize, texts)
        ]
        stream = "".join(padded)
        step = CHUNK_SIZE * _CHUNK_BATCH_SIZE
        state = START_STATE
        totals = [np.zeros(1, np.int64)]
        for start in range(0, len(stream), step):
            chunks = self._machine.symbols(stream[start : start + step]).reshape(
                -1, CHUNK_SIZE
            )
            state, cumulative_counts = prefix_scan(
                *compute_state_maps(self._machine, chunks, state), len(chunks)
            )
            totals.append(totals[-1][-1] + cumulative_counts)
        return np.diff(
            np.concatenate(totals)[np.cumsum([0, *map(len, padded)]) // CHUNK_SIZE]
        )


@lru_cache(maxsize=1)
def load_counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def compute_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, state: int
) -> tuple[np.ndarray, ...]:
    """Return the state maps as sorted entries, exits and token counts. Entries and exits are ``chunk << 32 | state``.

    A map needs only its chunk's reachable entry states. The symbols just before a chunk nearly always determine
    the entry state; any other exit states of the previous map are added until none is missing.
    """
    predicted_states, _ = transducer.run(
        np.full(len(chunks) - 1, START_STATE), chunks[:-1, -_LOOKBACK_SYMBOLS:]
    )
    pending = np.arange(len(chunks)) << 32 | np.concatenate([[state], predicted_states])
    maps = np.empty((3, 0), np.int64)
    while pending.size:
        exit_states, counts = transducer.run(
            pending & 0xFFFFFFFF, chunks[pending >> 32]
        )
        exits = ((pending >> 32) + 1) << 32 | exit_states
        maps = np.hstack([maps, [pending, exits, counts]])
        pending = np.setdiff1d(exits[exits >> 32 < len(chunks)], maps[0])
    return tuple(maps[:, maps[0].argsort()])


def prefix_scan(
    entries: np.ndarray, exits: np.ndarray, counts: np.ndarray, n_chunks: int
) -> tuple[int, np.ndarray]:
    """Compose the maps from the first entry, returning the final state and the cumulative token count per chunk.

    Each step doubles both the span of the composed maps and the number of chunks whose actual entry state is known.
    """
    next_idx = np.searchsorted(entries, exits).clip(max=len(entries) - 1)
    path = np.zeros(1, np.int64)
    prefix_sums = np.zeros(1, np.int64)
    span_counts = counts
    while len(path) < n_chunks:
        path, prefix_sums = np.append(path, next_idx[path]), np.append(
            prefix_sums, prefix_sums + span_counts[path]
        )
        next_idx, span_counts = next_idx[next_idx], span_counts + span_counts[next_idx]
    return (
        int(exits[path[n_chunks - 1]] & 0xFFFFFFFF),
        (prefix_sums + counts[path])[:n_chunks],
    )
