"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

type Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return (text position, template position) pairs of matching words, increasing in both positions.

    Words that occur exactly once in each sequence are candidate anchors, and their longest increasing subsequence is
    kept. Gaps between anchors are aligned the same way, since a word repeated overall may be unique within a gap.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        for edge, remaining in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                text_range
                and template_range
                and text[text_range[edge]] == template[template_range[edge]]
            ):
                pairs.append((text_range[edge], template_range[edge]))
                text_range, template_range = (
                    text_range[remaining],
                    template_range[remaining],
                )
        template_positions = _unique_words(template, template_range)
        candidates = [
            (pos, template_positions[word])
            for word, pos in _unique_words(text, text_range).items()
            if word in template_positions
        ]
        if anchors := longest_increasing_subsequence(candidates):
            pairs += anchors
            bounds = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            gaps += [
                (range(i + 1, next_i), range(j + 1, next_j))
                for (i, j), (next_i, next_j) in pairwise(bounds)
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1] = [pair[1]]
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_words(words: Sequence[Hashable], positions: range) -> dict[Hashable, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}
