"""Detect license texts and notices in documents using patience alignment against templates.

Each occurrence of a template's key phrase is an anchor from which the alignment is extended in both directions.
Templates longer than one line are also anchored on seed words (their least frequent words), wherever enough template
words occur nearby. Matching ignores case, punctuation and line breaks, and tolerates word substitutions, deletions
and insertions.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditloom.llm.license_templates import RESERVED, SYNONYMS, TEMPLATES, Template
from creditloom.llm.patience import Pair, align
from creditloom.llm.texts import annotate_documents, tokenize

MIN_COVERAGE = 0.8

# A template segment may match up to twice its word count in the text, plus this many extra words.
_SLACK_WORDS = 4

# Templates up to this length are one-line notices, which can only be distinguished by exact phrase matches.
_NOTICE_WORDS = 20

# Runs of consecutive aligned words shorter than this may be coincidental.
_RUN_WORDS = 3

_RESULT_SCHEMA = (
    "license string, category string, coverage double, "
    "findings array<struct<license: string, category: string, coverage: double, start: long, stop: long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each full text and add its ``findings`` and the primary ``license``, ``category`` and ``coverage``.

    Coverage is the fraction of template words aligned; ``start`` and ``stop`` are code point offsets. Overlapping
    findings are resolved by highest score (aligned minus missing words), then earliest position, then template order.
    The primary finding is chosen by the same ranking, with "all rights reserved" used only as a fallback.

    Texts without findings, including null or empty ones, get a null license and category and coverage 0. All rows are
    preserved, including duplicates. Existing columns pass through unless an output column has the same name.
    """
    return annotate_documents(
        docs, _RESULT_SCHEMA, LicenseScanner(templates, min_coverage).scan
    )


class _CompiledTemplate(NamedTuple):
    """A template encoded as word IDs.

    A match requires at least ``needed`` aligned words and all ``phrases``. For long templates, ``seeds`` maps each
    seed word to its positions in the template.
    """

    template: Template
    words: list[int]
    key: range
    phrases: list[range]
    excluded: list[list[int]]
    needed: int
    seeds: dict[int, list[int]]


class _Match(NamedTuple):
    """A template match that sorts best first. ``first`` and ``last`` are inclusive word indices in the text."""

    demerit: int
    first: int
    pattern: int
    last: int
    coverage: float


class LicenseScanner:
    """Match texts against templates encoded as word ID sequences. Out-of-vocabulary words map to -1."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._min_coverage = min_coverage
        self._numbers: dict[str, int] = {}
        self._patterns = [self._compile(template) for template in templates]
        self._numbers |= {
            word: self._numbers[canonical]
            for word, canonical in SYNONYMS.items()
            if canonical in self._numbers
        }
        self._patterns_by_key = defaultdict(list)
        for pattern_id, pattern in enumerate(self._patterns):
            self._patterns_by_key[pattern.words[pattern.key.start]].append(pattern_id)

    def scan(self, texts: pa.Array) -> list[tuple]:
        tokens = tokenize(texts)
        vocab_indices = pc.index_in(
            tokens.words, pa.array(self._numbers, tokens.words.type)
        ).fill_null(-1)
        words = np.array([*self._numbers.values(), -1])[vocab_indices.to_numpy()]
        anchors_by_doc = defaultdict(lambda: defaultdict(list))
        for pos, pattern_id, template_pos in (
            *self._key_starts(words),
            *self._seed_starts(words),
        ):
            doc_idx = tokens.bounds.searchsorted(pos, "right") - 1
            anchors_by_doc[doc_idx][pattern_id].append(
                (pos - int(tokens.bounds[doc_idx]), template_pos)
            )

        results = [(None, None, 0.0, [])] * len(texts)
        for doc_idx, doc_anchors in anchors_by_doc.items():
            begin, end = tokens.bounds[doc_idx : doc_idx + 2]
            findings = []
            for match in self._best_matches(words[begin:end].tolist(), doc_anchors):
                license, category, *_ = self._patterns[match.pattern].template
                stop = tokens.starts[begin + match.last] + len(
                    tokens.words[begin + match.last].as_py()
                )
                findings.append(
                    (
                        license,
                        category,
                        match.coverage,
                        tokens.starts[begin + match.first],
                        stop,
                    )
                )
            if findings:
                primary = min(findings, key=lambda finding: finding[1] == RESERVED)
                results[doc_idx] = (
                    *primary[:3],
                    sorted(findings, key=lambda finding: finding[3]),
                )
        return list(zip(*results, strict=True))

    def _key_starts(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (text position, pattern ID, template position) for each key phrase occurrence."""
        for pos in np.flatnonzero(np.isin(words, list(self._patterns_by_key))).tolist():
            for pattern_id in self._patterns_by_key[words[pos]]:
                _, template_words, key, *_ = self._patterns[pattern_id]
                if (
                    words[pos : pos + len(key)].tolist()
                    == template_words[key.start : key.stop]
                ):
                    yield pos, pattern_id, key.start

    def _seed_starts(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (text position, pattern ID, template position) for seeds with enough template words nearby to match."""
        known_positions = np.flatnonzero(words >= 0)
        known_words = words[known_positions]
        for pattern_id, pattern in enumerate(self._patterns):
            if not pattern.seeds:
                continue
            hits = known_positions[np.isin(known_words, pattern.words)]
            hit_words = words[hits]
            for word, template_positions in pattern.seeds.items():
                seed_hits = hits[hit_words == word]
                for template_pos in template_positions if len(seed_hits) else ():
                    lookback = _max_match_span(template_pos)
                    lookahead = _max_match_span(len(pattern.words) - template_pos)
                    n_nearby = hits.searchsorted(
                        seed_hits + lookahead
                    ) - hits.searchsorted(seed_hits - lookback)
                    yield from (
                        (pos, pattern_id, template_pos)
                        for pos in seed_hits[n_nearby >= pattern.needed].tolist()
                    )

    def _best_matches(
        self, text: list[int], doc_anchors: dict[int, list[Pair]]
    ) -> list[_Match]:
        matches = (
            match
            for pattern_id, anchors in doc_anchors.items()
            for match in self._matches(text, pattern_id, anchors)
        )
        covered, selected = np.zeros(len(text), bool), []
        for match in sorted(matches):
            if not covered[match.first : match.last + 1].any():
                covered[match.first : match.last + 1] = True
                selected.append(match)
        return selected

    def _matches(
        self, text: list[int], pattern_id: int, anchors: list[Pair]
    ) -> Iterator[_Match]:
        """Yield matches by extending each anchor in both directions, skipping anchors of an already aligned passage."""
        _, words, _, phrases, excluded, min_aligned, _ = self._patterns[pattern_id]
        template_counts, visited = Counter(words), set()
        for pos, template_pos in anchors:
            if (pos, template_pos) in visited:
                continue
            left = text[max(0, pos - _max_match_span(template_pos)) : pos]
            right = text[pos : pos + _max_match_span(len(words) - template_pos)]
            if (template_counts & Counter(left + right)).total() < min_aligned:
                continue
            left_pairs, right_pairs = _align_forward(
                left[::-1], words[:template_pos][::-1]
            ), _align_forward(right, words[template_pos:])
            alignment = {template_pos - 1 - j: pos - 1 - i for i, j in left_pairs} | {
                template_pos + j: pos + i for i, j in right_pairs
            }
            if len(alignment) < min_aligned or not all(
                _is_phrase_contiguous(phrase, alignment) for phrase in phrases
            ):
                continue
            visited.update(
                (i, j)
                for j, i in alignment.items()
                if abs(i - pos - (j - template_pos)) <= len(words) - min_aligned
            )
            first, last = min(alignment.values()), max(alignment.values())
            if not any(
                text[i : i + len(phrase)] == phrase
                for phrase in excluded
                for i in range(first, last)
            ):
                yield _Match(
                    len(words) - 2 * len(alignment),
                    first,
                    pattern_id,
                    last,
                    len(alignment) / len(words),
                )

    def _compile(self, template: Template) -> _CompiledTemplate:
        parts = self._numbered(re.split("[{}]", template.wording))
        words = list(chain(*parts))
        bounds = [0, *accumulate(map(len, parts))]
        phrases = [range(bounds[i], bounds[i + 1]) for i in range(1, len(parts), 2)]
        if not phrases or not all(phrases):
            raise ValueError(
                f"a template of {template.license} needs a phrase in braces"
            )
        min_aligned = max(
            1,
            sum(
                count / len(words) < self._min_coverage
                for count in range(len(words) + 1)
            ),
        )
        key, seeds = phrases[0], {}
        if len(words) > _NOTICE_WORDS:
            version_words = {
                word_id
                for word, word_id in self._numbers.items()
                if re.search(r"\d", word)
            }
            phrases = [
                phrase
                for phrase in phrases
                if any(words[pos] in version_words for pos in phrase)
            ]
            # Seed on the least frequent words, taking enough that every valid match contains at least one.
            word_counts = Counter(words)
            max_seed_frequency = sorted(word_counts[word] for word in words)[
                len(words) - min_aligned
            ]
            for pos, word in enumerate(words):
                if word_counts[word] <= max_seed_frequency:
                    seeds.setdefault(word, []).append(pos)
        return _CompiledTemplate(
            template,
            words,
            key,
            phrases,
            self._numbered(template.excluded),
            min_aligned,
            seeds,
        )

    def _numbered(self, parts: Sequence[str]) -> list[list[int]]:
        tokens = tokenize(pa.array(parts, pa.string()))
        canonical_words = (
            SYNONYMS.get(word, word) for word in tokens.words.to_pylist()
        )
        word_ids = [
            self._numbers.setdefault(word, len(self._numbers))
            for word in canonical_words
        ]
        return [word_ids[start:stop] for start, stop in pairwise(tokens.bounds)]


def _max_match_span(n_words: int) -> int:
    return 2 * n_words + _SLACK_WORDS


def _is_phrase_contiguous(phrase: range, alignment: dict[int, int]) -> bool:
    return all(pos in alignment for pos in phrase) and alignment[
        phrase[-1]
    ] - alignment[phrase[0]] < len(phrase)


def _align_forward(text: list[int], template: list[int]) -> list[Pair]:
    """Align a template segment with the start of a text, without extending into a subsequent license.

    Also tries a window of about the template's length, since a second copy within range leaves no unique words to
    anchor on. The tail after the last consecutive run is realigned within its own maximum match span.
    """
    candidates = []
    for window in (text[: len(template) + _SLACK_WORDS], text):
        pairs = align(window, template)
        while (
            pairs
            and [(pairs[-1][0] - n, pairs[-1][1] - n) for n in range(_RUN_WORDS)][::-1]
            != pairs[-_RUN_WORDS:]
        ):
            pairs.pop()
        pos, template_pos = (pairs[-1][0] + 1, pairs[-1][1] + 1) if pairs else (0, 0)
        tail_pairs = align(
            window[pos : pos + _max_match_span(len(template) - template_pos)],
            template[template_pos:],
        )
        candidates.append(pairs + [(pos + i, template_pos + j) for i, j in tail_pairs])
        if template_pos == len(template):
            break
    return max(candidates, key=len)
