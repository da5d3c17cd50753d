"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

The grammar is fixed. Two things are learned from labels: a lexicon of additional insult words and stems with their
strengths, and a logistic regression that maps matched weight to a toxicity score.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    dense_rank,
    desc,
    explode,
    lit,
    log,
    struct,
    substring,
    when,
    xxhash64,
)

from creditloom.llm.clause_grammar import (
    CLAUSE_ENDS,
    PUNCTUATION_PATTERN,
    ROLE_WORDS,
    SEED_INSULTS,
    Role,
    abuse_grammar,
)
from creditloom.llm.shingles import shingle_sets
from creditloom.llm.texts import annotate_documents, text_of, tokenize
from creditloom.runtime.workspace import materialize

SAMPLE_SIZE = 30_000
_SHINGLE_WORDS = 5

# The strength of a seed insult or a violent verb. Learned strengths are log ratios of toxic to clean frequency.
SEED_STRENGTH = 4.0

# A lexicon entry is a whole word or a prefix followed by "*". It must meet the minimum strength and
# likelihood-ratio statistic, and rank among the top _VOTES entries of at least one toxic document.
_STEM_LENGTHS = range(4, 9)
_LEAST_STRENGTH = 2.0
_LEAST_SIGNIFICANCE = 20.0
_VOTES = 3

# Coefficients used without labels: an intercept and two feature weights. The fit is regularized towards them.
_PRIOR, _PRIOR_PRECISION = (-4.0, 2.5, 0.1), 0.1

_WORD_TO_ROLE = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
_WORD_TO_ROLE |= dict.fromkeys(CLAUSE_ENDS, Role.CLAUSE_END)

_RESULT_SCHEMA = "score double, predicted int, clauses array<struct<start: long, stop: long, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. ``insults`` maps lower-case words, and stems ending in ``*``, to their strengths."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, SEED_STRENGTH)
    )
    coefficients: tuple[float, ...] = _PRIOR

    def match(self, texts: pa.Array) -> tuple[list[list[tuple]], np.ndarray]:
        """Return each text's matched clauses and features: 1, log1p(matched weight), log1p(weight per 100 tokens)."""
        tokens = tokenize(texts, mark=PUNCTUATION_PATTERN)
        words = tokens.words.dictionary_encode()
        roles, strengths = (
            values[words.indices.to_numpy()]
            for values in self._look_up(words.dictionary)
        )
        bounds = np.union1d(tokens.bounds, np.flatnonzero(roles == Role.CLAUSE_END) + 1)

        # Skip clauses without an insult or a violent verb, since the grammar cannot accept them.
        candidates = np.unique(
            np.searchsorted(bounds, np.flatnonzero(strengths), "right")
        )
        text_indices = tokens.text_numbers
        ends = tokens.starts + pc.utf8_length(tokens.words).to_numpy()
        clauses = [[] for _ in range(len(texts))]
        for start, stop in zip(bounds[candidates - 1], bounds[candidates], strict=True):
            if weight := abuse_grammar().score(
                roles[start:stop].tolist(), strengths[start:stop].tolist()
            ):
                clauses[text_indices[start]].append(
                    (tokens.starts[start], ends[stop - 1], weight)
                )

        totals = np.array(
            [sum(weight for _, _, weight in matched) for matched in clauses]
        )
        densities = 100 * totals / np.maximum(np.diff(tokens.bounds), 1)
        return clauses, np.column_stack(
            [np.ones(len(texts)), np.log1p(totals), np.log1p(densities)]
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's role and strength. Closed-class words are never insults."""
        roles = _lookup_words(words, _WORD_TO_ROLE).astype(np.int8)
        strengths = np.zeros(len(words))
        for length, entries in self._entries_by_length.items():
            stems = pc.utf8_slice_codeunits(words, 0, length) if length else words
            strengths = np.maximum(strengths, _lookup_words(stems, entries))
        strengths = np.select(
            [roles == Role.OTHER, roles == Role.VIOLENCE], [strengths, SEED_STRENGTH]
        )
        roles[(roles == Role.OTHER) & (strengths > 0)] = Role.INSULT
        return roles, strengths

    @cached_property
    def _entries_by_length(self) -> dict[int, dict[str, float]]:
        """Lexicon entries grouped by stem length, with whole words under key 0."""
        grouped = defaultdict(dict)
        for entry, strength in self.insults.items():
            grouped[len(entry) - 1 if entry.endswith("*") else 0][
                entry.removesuffix("*")
            ] = strength
        return grouped


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and the matched ``clauses`` with code-point spans.

    Scores depend only on the full text. Text without a match, including null or empty text, gets the base score. All
    rows are preserved, including duplicates. Input columns are kept unless a same-named output column replaces them.
    """

    def score_batch(texts: pa.Array) -> tuple:
        clauses, features = model.match(texts)
        scores = _sigmoid(features @ model.coefficients)
        return scores, (scores >= 0.5).astype(np.int32), clauses

    return annotate_documents(docs, _RESULT_SCHEMA, score_batch)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> ToxicityModel:
    """Fit a model on up to ``sample_size`` of the documents in ``labels`` (``doc_id``, ``toxic``), sampled by hash.

    Null labels and ids are ignored, and a document with several labels is toxic if any is. Duplicate texts count
    once. Falls back to the seed insult model unless the sample has words from both toxic and clean documents.
    """
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    doc_labels = (
        doc_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs, "doc_id", "left_semi")
    )
    label_sample = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    )
    sample = materialize(
        _deduplicate_sample(
            docs.select("doc_id", text_of().alias("text")).join(label_sample, "doc_id")
        )
    )

    insults = _learn_insult_lexicon(sample)
    if insults is None:
        return ToxicityModel()
    matcher = ToxicityModel(insults)
    featurized = annotate_documents(
        sample, "features array<double>", lambda texts: [list(matcher.match(texts)[1])]
    )
    examples = sorted(featurized.select("features", "toxic").collect())
    return ToxicityModel(
        insults, _fit_logistic_regression(*map(np.array, zip(*examples, strict=True)))
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Deduplicate by label and minimum shingle hash. Exact duplicates always share the hash; near ones usually do."""

    def min_shingle_hashes(texts: pa.Array) -> list[list[bytes]]:
        return [
            [shingles[:1].tobytes() for shingles in shingle_sets(texts, _SHINGLE_WORDS)]
        ]

    duplicate_groups = annotate_documents(
        sample, "family binary", min_shingle_hashes
    ).groupBy("family", "toxic")
    return duplicate_groups.agg(F.min(struct("doc_id", "text")).alias("first")).select(
        "first.*", "toxic"
    )


def _learn_insult_lexicon(sample: DataFrame) -> dict[str, float] | None:
    """Learn the words and stems that indicate toxicity, keeping the seed insults that the labels don't contradict.

    Rare words in a passage shared by toxic texts look as toxic as the insults. Insults also occur elsewhere and so
    score higher, which is why each document votes only for its top entries. That also bounds the lexicon size.
    """
    counts = [
        count_if("toxic").alias("n_toxic"),
        count_if(~col("toxic")).alias("n_clean"),
    ]
    sums = [F.sum(name).alias(name) for name in ("n_toxic", "n_clean")]
    words = materialize(_distinct_words(sample).groupBy("word").agg(*counts))
    sum_toxic, sum_clean = words.agg(*sums).first()
    if not (sum_toxic and sum_clean):
        return None

    toxic = col("n_toxic")
    clean = col("n_clean")
    toxic_share = sum_toxic / (sum_toxic + sum_clean)
    strength = log(toxic / sum_toxic * sum_clean / (clean + 1))
    significance = 2 * sum(
        when(
            count > 0, count * log(count / ((toxic + clean) * expected_share))
        ).otherwise(0)
        for count, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    entries = words.withColumn("entry", _entries("word")).groupBy("entry").agg(*sums)
    candidates = entries.filter(
        (strength >= _LEAST_STRENGTH) & (significance >= _LEAST_SIGNIFICANCE)
    )

    toxic_entries = _distinct_words(sample.filter("toxic")).withColumn(
        "entry", _entries("word")
    )
    matches = toxic_entries.join(
        materialize(candidates.select("entry", strength.alias("strength"))), "entry"
    )
    sort_key = struct("strength", col("entry") == col("word"), "entry")
    best = matches.groupBy("doc_id", "word").agg(F.max(sort_key).alias("best"))
    rank = dense_rank().over(Window.partitionBy("doc_id").orderBy(desc("best")))
    top_entries = (
        best.withColumn("place", rank)
        .filter(col("place") <= _VOTES)
        .select("best.entry", "best.strength")
    )

    benign = words.filter(
        col("word").isin(SEED_INSULTS)
        & (clean >= 5)
        & (toxic / sum_toxic <= clean / sum_clean)
    )
    seeds = set(SEED_INSULTS) - {row.word for row in benign.collect()}
    return dict.fromkeys(sorted(seeds), SEED_STRENGTH) | dict(
        sorted(top_entries.distinct().collect())
    )


def _distinct_words(sample: DataFrame) -> DataFrame:
    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        tokens = tokenize(texts)
        return [pa.ListArray.from_arrays(tokens.bounds, tokens.words.cast(pa.string()))]

    words = explode(array_distinct("words")).alias("word")
    return annotate_documents(sample, "words array<string>", tokenize_batch).select(
        "doc_id", "toxic", words
    )


def _entries(word: str) -> Column:
    """Explode a word column into one row per lexicon entry that would match it."""
    stems = [
        when(F.length(word) >= n, concat(substring(word, 1, n), lit("*")))
        for n in _STEM_LENGTHS
    ]
    return explode(array_compact(array(word, *stems)))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with a Gaussian prior, using Newton's method with a bounded step size."""
    coefficients = np.array(_PRIOR)
    for _ in range(200):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (labels - scores) - _PRIOR_PRECISION * (
            coefficients - _PRIOR
        )
        neg_hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _PRIOR_PRECISION * np.eye(len(_PRIOR))
        step = np.linalg.solve(neg_hessian, gradient)
        coefficients += step / max(1.0, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefficients.tolist())


def _lookup_words(words: pa.Array, table: Mapping[str, float]) -> np.ndarray:
    """Look up each word in the table, defaulting to 0."""
    indices = pc.index_in(words, pa.array(table, words.type)).fill_null(len(table))
    return np.array([*table.values(), 0])[indices.to_numpy()]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-700, 700)))
