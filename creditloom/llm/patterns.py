"""Sequence packing planned from the length histogram alone (Krell et al., 2021).

The plan's size and cost depend on the sequence length, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Patterns use only the most frequent lengths, which bounds the cost of the fit. Rarer lengths are packed as residuals.
FITTED_LENGTHS = 1024

# Counts are rounded afterwards, so a pattern whose gain is below this fraction of a piece is not worth adding.
_TOLERANCE = 0.05


class PackingPattern(NamedTuple):
    """The ordered piece lengths in a sequence, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    repeats: int


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that cover the histogram exactly: fit the counts, round down, and pack the rest by best fit."""
    remaining = Counter(dict(sorted(histogram.items())))
    top_counts = dict(remaining.most_common(FITTED_LENGTHS))
    candidates = enumerate_full_patterns(sorted(top_counts), capacity)
    target = np.zeros(capacity + 1)
    target[list(top_counts)] = list(top_counts.values())
    selected, repeats = fit_repeat_counts(candidates, target)

    plan = []
    for idx in np.argsort(-repeats, kind="stable"):
        lengths = tuple(
            length for length in candidates[selected[idx]].tolist() if length
        )
        required = Counter(lengths)
        n_repeats = min(
            int(repeats[idx] + 1e-6),
            *(remaining[length] // count for length, count in required.items()),
        )
        if n_repeats > 0:
            plan.append(PackingPattern(lengths, n_repeats))
            remaining.subtract(
                {length: count * n_repeats for length, count in required.items()}
            )
    return plan + best_fit_decreasing(+remaining, capacity)


def enumerate_full_patterns(lengths: list[int], capacity: int) -> np.ndarray:
    """Return all combinations of up to three lengths that sum to ``capacity``, longest first and zero-padded."""
    choices = np.array([0, *lengths])
    first, second = (
        axis.ravel() for axis in np.meshgrid(choices, choices, indexing="ij")
    )
    third = capacity - first - second
    valid = (first >= second) & (second >= third) & np.isin(third, choices)
    return np.column_stack([first[valid], second[valid], third[valid]])


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active pattern indices and repeat counts, fitted by Lawson-Hanson non-negative least squares.

    At most one pattern per length ends up active, so little is lost when the counts are rounded.
    """
    active = _ActiveSet(patterns, len(histogram))
    columns = np.ascontiguousarray(patterns.T)
    for _ in range(10 * FITTED_LENGTHS if len(patterns) else 0):
        residual = histogram - active.pieces_used()
        gains = sum(residual.take(column) for column in columns)
        best = int(gains.argmax())
        if gains[best] <= max(_TOLERANCE, 1e-9 * histogram.max()) or not active.enter(
            best, gains[best]
        ):
            break
    return active.members, active.repeats


class _ActiveSet:
    """The patterns with a positive count. Their inverse Gram matrix is maintained by rank-one updates."""

    def __init__(self, patterns: np.ndarray, n_bins: int):
        self._patterns, self._bins = patterns, n_bins
        self._space = np.zeros((FITTED_LENGTHS + 1, FITTED_LENGTHS + 1))
        self.members = np.empty(0, int)
        self.repeats = np.empty(0)

    @property
    def _inverse(self) -> np.ndarray:
        return self._space[: len(self.members), : len(self.members)]

    def _histogram(self, members: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            self._patterns[members].ravel(),
            np.repeat(repeats, self._patterns.shape[1]),
            self._bins,
        )
        counts[0] = 0
        return counts

    def pieces_used(self) -> np.ndarray:
        return self._histogram(self.members, self.repeats)

    def enter(self, pattern_idx: int, gain: float) -> bool:
        """Add a pattern and move to the new optimum. Return False if it is linearly dependent on the active set."""
        column = self._histogram(np.array([pattern_idx]), np.ones(1))
        dot_products = column[self._patterns[self.members]].sum(axis=1)
        nonzero = np.flatnonzero(dot_products)
        projection_coeffs = dot_products[nonzero] @ self._inverse[nonzero]
        schur_complement = column @ column - dot_products @ projection_coeffs
        if schur_complement < 1e-9:
            return False

        direction = np.append(-projection_coeffs, 1.0)
        self.members, self.repeats = np.append(self.members, pattern_idx), np.append(
            self.repeats, 0.0
        )
        inverse = self._inverse
        inverse[-1, :] = inverse[:, -1] = 0.0
        inverse += np.outer(direction, direction / schur_complement)
        self._advance(self.repeats + direction * gain / schur_complement)
        return True

    def _advance(self, optimum: np.ndarray) -> None:
        """Step towards the unconstrained optimum, dropping each pattern whose count reaches zero."""
        while (negative := np.flatnonzero(optimum < 0)).size:
            steps = self.repeats[negative] / (
                self.repeats[negative] - optimum[negative]
            )
            drop_idx = negative[steps.argmin()]
            inverse = self._inverse
            self.repeats += steps.min() * (optimum - self.repeats)
            pivot_row = inverse[drop_idx] / inverse[drop_idx, drop_idx]
            optimum -= pivot_row * optimum[drop_idx]
            inverse -= np.outer(pivot_row, inverse[drop_idx])
            for values in (self.members, self.repeats, optimum, inverse, inverse.T):
                values[drop_idx] = values[-1]
            self.members, self.repeats, optimum = (
                self.members[:-1],
                self.repeats[:-1],
                optimum[:-1],
            )
        self.repeats = optimum


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, filling all sequences with identical contents in one step."""
    bins: list[tuple[int, tuple[int, ...], int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_idx = bisect_left(bins, (length,))
            free_space, contents, n_bins = (
                bins.pop(best_idx) if best_idx < len(bins) else (capacity, (), count)
            )
            per_bin = min(free_space // length, count)
            n_filled = min(n_bins, count // per_bin)
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    contents + (length,) * per_bin,
                    n_filled,
                ),
            )
            if contents and n_filled < n_bins:
                insort(bins, (free_space, contents, n_bins - n_filled))
            count -= n_filled * per_bin
    return [PackingPattern(contents, n_bins) for _, contents, n_bins in bins]
