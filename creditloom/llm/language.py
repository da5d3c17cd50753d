"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Every language has a codeword, and a linear classifier over hashed character n-grams predicts each bit. A text is
assigned the language whose codeword has the lowest loss, with each bit weighted by its classifier's accuracy on that
language (Escalera et al., 2010). Codewords are far apart, so a single bit error doesn't change the prediction.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_distinct,
    explode,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from creditloom.llm.texts import annotate_documents, character_class, text_of
from creditloom.runtime.small import collect_small, literal_table
from creditloom.runtime.workspace import ship_package

UNDETERMINED = "und"
SAMPLE_SIZE = 8000

# A text is ambiguous if the second most likely language has at least this probability.
AMBIGUITY_THRESHOLD = 0.2

_LONGEST_NGRAM, _BUCKET_BITS = 4, 14
_N_BUCKETS = 1 << _BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)

# Sample shards are fitted separately and their weights averaged. Rare languages are replicated to cover every shard.
_SHARD_TEXTS, _LEAST_TEXTS_PER_SHARD = 1000, 20
_RIDGE_PENALTY = 0.3

# Scales loss differences to log-odds.
_INVERSE_TEMPERATURE = 6.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``codewords`` and ``trust`` (normalised accuracy) have shape (languages, bits); ``weights`` has shape
    (n-gram buckets, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted exponential loss of its codeword."""
        losses = (self.trust * np.exp(-self.codewords * margins)).sum(axis=1)
        odds = np.exp(_INVERSE_TEMPERATURE * (losses.min() - losses))
        return odds / odds.sum()

    def identify(self, text: str) -> tuple[str, float, bool]:
        profile = ngram_profile(text)
        if profile is None or not self.languages:
            return UNDETERMINED, 0.0, True
        probs = self.decode(profile @ self.weights)
        best = int(probs.argmax())
        return (
            self.languages[best],
            float(probs[best]),
            bool(np.delete(probs, best).max(initial=0) >= AMBIGUITY_THRESHOLD),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability as ``score``, and an ``ambiguous`` flag for a likely second language.

    Each text is classified as a whole. Null texts and texts without letters get ``und`` with score 0 and are flagged
    ambiguous, as are all texts if the model has no languages. Ties go to the first language in sort order. All rows
    are preserved, including duplicates. Existing columns are preserved unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> list:
        return list(
            zip(*map(broadcast_model.value.identify, texts.to_pylist()), strict=True)
        )

    return annotate_documents(
        docs, "lang_pred string, score double, ambiguous boolean", predict_batch
    )


def fit_language_model(
    docs: DataFrame, sample_size: int = SAMPLE_SIZE
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``sample_size`` hash-sampled rows, with an equal quota per language.

    Rows with a null language or no letters are ignored, and rows that share a ``doc_id`` count once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.select(
        "doc_id", col("lang").cast("string"), text_of().alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed = labelled.select(
        "lang", "text", shiftrightunsigned(xxhash64("doc_id"), 1).alias("draw")
    )
    doc_counts = dict(
        collect_small(
            hashed.groupBy("lang").agg(count_distinct("draw")), "languages", sample_size
        )
    )
    languages = tuple(sorted(doc_counts))
    codebook = codewords(len(languages))
    if not languages:
        return LanguageModel(
            languages, codebook, np.zeros((_N_BUCKETS, codebook.shape[1])), codebook
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        values = np.vstack(_fit_bit_classifiers(shard, codebook)).ravel()
        return pa.table({"cell": np.arange(len(values)), "value": values})

    shards = _stratified_sample(
        hashed,
        [(language, doc_counts[language]) for language in languages],
        sample_size,
    )
    cells = (
        shards.groupBy("shard")
        .applyInArrow(fit_shard, "cell long, value double")
        .groupBy("cell")
        .agg(avg("value"))
    )
    means = (
        cells.toArrow()
        .sort_by("cell")
        .column(1)
        .to_numpy()
        .reshape(-1, codebook.shape[1])
    )
    weights = means[:_N_BUCKETS].astype(np.float32)
    accuracy = means[_N_BUCKETS:]
    return LanguageModel(
        languages, codebook, weights, accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def codewords(n_languages: int) -> np.ndarray:
    """Build the +1/-1 codebook: an exhaustive code for up to six languages, and Hadamard matrix rows for more."""
    rows = np.arange(n_languages)[:, None]
    if n_languages <= 6:
        bits = np.arange(1, 1 << max(n_languages - 1, 1)) >> rows
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (n_languages - 1).bit_length()) & rows
        )
    return np.where(bits & 1, 1.0, -1.0)


def ngram_profile(text: str) -> np.ndarray | None:
    """Return the square roots of the hashed n-grams' relative frequencies, or None if the text has no letters.

    Non-letters are treated as spaces.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    if not character_class(r"\p{L}").take(points).any():
        return None
    in_word = character_class(r"[\p{L}\p{M}]").take(points)
    symbols = np.where(in_word, points, points[0])[
        np.concatenate([[True], in_word[1:] | in_word[:-1]])
    ]
    hashes = [symbols * _HASH_FACTOR]
    for length in range(1, _LONGEST_NGRAM):
        hashes.append((hashes[-1][:-1] ^ symbols[length:]) * _HASH_FACTOR)
    buckets = np.concatenate(hashes) >> np.uint32(32 - _BUCKET_BITS)
    return np.sqrt(
        np.bincount(buckets, minlength=_N_BUCKETS).astype(np.float32)
        / np.float32(len(buckets))
    )


def _stratified_sample(
    hashed: DataFrame, doc_counts: list[tuple[str, int]], sample_size: int
) -> DataFrame:
    """Sample each language's quota and add ``label`` and ``shard``. Downsample before shuffling and ranking."""
    quota = sample_size // len(doc_counts)
    n_shards = math.ceil(
        sum(min(count, quota) for _, count in doc_counts) / _SHARD_TEXTS
    )
    sampling_params = [
        (
            language,
            label,
            (1.2 * quota + 20) / count,
            max(1, min(n_shards, min(count, quota) // _LEAST_TEXTS_PER_SHARD)),
        )
        for label, (language, count) in enumerate(doc_counts)
    ]
    schema = StructType.fromDDL("lang string, label int, share double, groups int")
    sampled = hashed.join(
        broadcast(literal_table(hashed.sparkSession, sampling_params, schema)), "lang"
    )
    sampled = sampled.filter(col("draw") <= col("share") * 2.0**63)
    deduplicated = sampled.groupBy("label", "groups", "draw").agg(
        F.min("text").alias("text")
    )
    ranked = deduplicated.withColumn(
        "rank", row_number().over(Window.partitionBy("label").orderBy("draw"))
    )
    shard = explode(
        sequence(col("rank") % col("groups"), lit(n_shards - 1), col("groups"))
    )
    return ranked.filter(col("rank") <= quota).select(
        "label", "rank", "text", shard.alias("shard")
    )


def _fit_bit_classifiers(
    shard: pa.Table, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ridge classifiers for all bits at once. Return their weights and per-language leave-one-out accuracy."""
    shard = shard.sort_by([("label", "ascending"), ("rank", "ascending")])
    labels = shard["label"].to_numpy()
    profiles = np.zeros((len(labels), _N_BUCKETS), np.float32)
    for row, text in zip(profiles, shard["text"], strict=True):
        if (profile := ngram_profile(text.as_py())) is not None:
            row[:] = profile
    targets = codebook[labels]
    inverse = np.linalg.inv(
        profiles @ profiles.T + _RIDGE_PENALTY * np.eye(len(labels))
    )
    dual_coefs = inverse @ targets
    correct = targets * (targets - dual_coefs / inverse.diagonal()[:, None]) > 0
    accuracy = [
        (correct[labels == label].sum(axis=0) + 1) / ((labels == label).sum() + 2)
        for label in range(len(codebook))
    ]
    return profiles.T @ dual_coefs.astype(np.float32), np.array(accuracy)
