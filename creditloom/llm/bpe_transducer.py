"""Compile a SentencePiece BPE vocabulary into a deterministic transducer that counts tokens.

A sequence of pieces is a valid BPE tokenization if and only if every adjacent pair is unchanged when re-encoded on its
own (Berglund and van der Merwe, 2023). This defines a character automaton that is nondeterministic in piece boundaries.
Weighted subset construction (Mohri, 1997) determinizes it: each state is the set of active candidates, each with a
residual count of tokens not yet emitted, and each transition emits the count common to all candidates.

States are compiled lazily on first use, since a corpus visits only a small part of the state space.
"""

import math
from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from creditloom.llm.texts import N_CODE_POINTS

START_STATE = 0

# Sentinel that flushes the residual token count and resets the transducer. A lone surrogate never occurs in valid text.
END_OF_TEXT = "\ud800"

# Each symbol k below this value represents all non-merging characters that encode to k tokens (one piece or UTF-8 bytes).
_FIRST_MERGING_SYMBOL = 5
_UTF8_LIMITS = [0, 0x80, 0x800, 0x10000]

_UNCOMPILED = -1


class _MergeStep(NamedTuple):
    """One step in a piece's merge history: first and last parts, next merge rank, and highest rank applied so far."""

    first: str
    last: str
    next_rank: float
    past_rank: float


class _State(NamedTuple):
    """Transducer state: the last completed piece, the residual token count if the text ends here, and active candidates.

    Each candidate in ``guesses`` holds a piece prefix, a bitmask of possible completions, and the residual count before it.
    """

    ended: str | None
    owed: int
    guesses: tuple[tuple[str, int, int], ...]


class MergeRules:
    """The sorted pieces that BPE can produce and the rules for which pieces may be adjacent."""

    def __init__(self, ranks: dict[str, float]):
        self._ranks = ranks
        histories = {piece: self._history(piece) for piece in sorted(ranks)}
        self._histories = {
            piece: steps
            for piece, steps in histories.items()
            if steps[-1].first == piece
        }
        self.pieces = list(self._histories)

        self._partners = defaultdict(list)
        steps_by_first_part = defaultdict(list)
        for index, piece in enumerate(self.pieces):
            for split in range(1, len(piece)):
                if (
                    piece[:split] in self._histories
                    and piece[split:] in self._histories
                ):
                    self._partners[piece[:split]].append(piece[split:])
            for step in self._histories[piece]:
                steps_by_first_part[step.first].append(
                    (index, step.next_rank, step.past_rank)
                )
        self._beginnings = {
            part: np.array(steps).T for part, steps in steps_by_first_part.items()
        }
        self._crossings: dict[str, np.ndarray] = {}
        self._followers: dict[str | None, int] = {None: (1 << len(self.pieces)) - 1}

    def followers(self, piece: str | None) -> int:
        """Return a bitmask of valid next pieces: those where no cross-boundary merge preempts a merge on either side."""
        if piece not in self._followers:
            allowed = np.ones(len(self.pieces), bool)
            for left in self._histories[piece]:
                indices, next_rank, past_rank, rank = self._crossings_from(left.last)
                # Merges on both sides apply in rank order, left first on ties, so only some steps overlap.
                overlaps = left.past_rank <= np.maximum(past_rank, next_rank)
                overlaps &= past_rank < max(left.past_rank, left.next_rank)
                allowed[indices[overlaps & (rank < left.next_rank)].astype(int)] = False
            self._followers[piece] = int.from_bytes(
                np.packbits(allowed, bitorder="little"), "little"
            )
        return self._followers[piece]

    def _crossings_from(self, part: str) -> np.ndarray:
        """Return the steps, across all pieces, where a merge with ``part`` on the left preempts the piece's next merge."""
        if part not in self._crossings:
            right_parts = self._partners[part]
            steps = [self._beginnings[right] for right in right_parts]
            ranks = np.repeat(
                [self._ranks[part + right] for right in right_parts],
                [s.shape[1] for s in steps],
            )
            boundary_merges = np.vstack([np.hstack([np.empty((3, 0)), *steps]), ranks])
            self._crossings[part] = boundary_merges[:, ranks <= boundary_merges[1]]
        return self._crossings[part]

    def _history(self, piece: str) -> list[_MergeStep]:
        parts = list(piece)
        max_rank = -math.inf
        steps = []
        while True:
            merges = (
                (self._ranks.get(left + right, math.inf), i)
                for i, (left, right) in enumerate(pairwise(parts))
            )
            rank, i = min(merges, default=(math.inf, 0))
            steps.append(_MergeStep(parts[0], parts[-1], rank, max_rank))
            if rank == math.inf:
                return steps
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            max_rank = max(max_rank, rank)


class CountingTransducer:
    """Counts tokens from the symbols of normalised text. Each transition stores the number of tokens it emits."""

    def __init__(self, model: SentencePieceProcessor):
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            index
            for index in range(len(model))
            if not any(check(index) for check in special_checks)
        )
        self._rules = MergeRules(
            {model.id_to_piece(index): -model.get_score(index) for index in normal_ids}
        )

        # Pieces that share a prefix are contiguous in sorted order, so map each prefix to (start index, count).
        self._ranges: dict[str, tuple[int, int]] = {}
        for index, piece in enumerate(self._rules.pieces):
            for length in range(len(piece) + 1):
                start, count = self._ranges.get(piece[:length], (index, 0))
                self._ranges[piece[:length]] = start, count + 1

        self._merging = sorted(
            {
                character
                for piece in self._rules.pieces
                if len(piece) > 1
                for character in piece
            }
        )
        self._symbols = np.searchsorted(
            _UTF8_LIMITS, np.arange(N_CODE_POINTS), "right"
        ).astype(np.int32)
        self._symbols[
            [ord(piece) for piece in self._rules.pieces if len(piece) == 1]
        ] = 1
        self._symbols[list(map(ord, self._merging))] = (
            _FIRST_MERGING_SYMBOL + np.arange(len(self._merging))
        )
        self._symbols[ord(END_OF_TEXT)] = 0
        self._width = _FIRST_MERGING_SYMBOL + len(self._merging)
        self.forget_states()

    def forget_states(self) -> None:
        """Clear the compiled states. This invalidates every state id except ``START_STATE``."""
        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._targets, self._emitted = np.empty(0, np.int32), np.empty(0, np.int16)
        self._number(_State(None, 0, ()))

    @property
    def table_bytes(self) -> int:
        return self._targets.nbytes + self._emitted.nbytes

    def symbols(self, text: str) -> np.ndarray:
        return self._symbols.take(
            np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        )

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of symbols from its own state, vectorized across rows. Return the end states and token counts."""
        emitted = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            transition_ids = np.multiply(states, self._width, dtype=np.int64) + symbols
            states = self._targets.take(transition_ids)
            if (is_uncompiled := states == _UNCOMPILED).any():
                for transition_id in set(transition_ids[is_uncompiled].tolist()):
                    self._compile(transition_id)
                states = self._targets.take(transition_ids)
            emitted += self._emitted.take(transition_ids)
        return states, emitted

    def _compile(self, transition_id: int) -> None:
        source, symbol = divmod(transition_id, self._width)
        state = self._states[source]
        if symbol < _FIRST_MERGING_SYMBOL:
            target, emitted = START_STATE, state.owed + symbol
        else:
            next_state, emitted = self._read(
                state, self._merging[symbol - _FIRST_MERGING_SYMBOL]
            )
            target = self._number(next_state)
        self._targets[transition_id], self._emitted[transition_id] = target, emitted

    def _read(self, state: _State, character: str) -> tuple[_State, int]:
        """Extend every candidate by the character. Exactly one completes a piece, because tokenization is unique."""
        candidates, completed = [], []
        for prefix, mask, residual in (
            *state.guesses,
            ("", self._rules.followers(state.ended), state.owed),
        ):
            if (extended := prefix + character) in self._ranges:
                start, count = self._ranges[extended]
                mask = mask >> (start - self._ranges[prefix][0]) & ((1 << count) - 1)
                if mask & 1 and self._rules.pieces[start] == extended:
                    completed.append((extended, residual + 1))
                    mask ^= 1
                if mask:
                    candidates.append((extended, mask, residual))
        [(last_piece, residual)] = completed
        emitted = min(
            [residual, *(prior_residual for _, _, prior_residual in candidates)]
        )
        remaining = tuple(
            (prefix, mask, prior_residual - emitted)
            for prefix, mask, prior_residual in candidates
        )
        return _State(last_piece, residual - emitted, remaining), emitted

    def _number(self, state: _State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if len(self._targets) == state_id * self._width:
                pad_width = (0, max(1024, state_id // 4) * self._width)
                self._targets = np.pad(
                    self._targets, pad_width, constant_values=_UNCOMPILED
                )
                self._emitted = np.pad(self._emitted, pad_width)
        return state_id
