"""Word shingle sets, their MinHash signatures and their exact intersection sizes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from creditloom.llm.texts import splitmix64, tokenize

_SHINGLE_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 4096


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Words are lower-cased and split on whitespace. A text with fewer words has one shingle, and a blank one has none.
    """
    tokens = tokenize(texts, word=r"\S")
    words = tokens.words.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles never cross into the next one.
    starts = tokens.bounds + width * np.arange(len(texts) + 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words)) + width * tokens.text_numbers] = hashes[
        words.indices.to_numpy()
    ]
    factors = splitmix64(np.arange(width)) | np.uint64(1)
    shingles = splitmix64(
        sum(
            padded[offset : offset + starts[-1]] * factor
            for offset, factor in enumerate(factors)
        )
    )

    n_words = np.diff(tokens.bounds)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(starts[:-1], counts, strict=True)
    ]


def minhash_signatures(sets: Sequence[np.ndarray], n_hashes: int) -> np.ndarray:
    """Return each set's MinHash signature: its minimum under each of ``n_hashes`` 64-bit integer permutations."""
    factors = splitmix64(splitmix64(np.arange(n_hashes))) | np.uint64(1)
    signatures = np.full((len(sets), n_hashes), np.iinfo(np.uint64).max)
    for sig, shingles in zip(signatures, sets, strict=True):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            np.minimum(
                sig,
                (shingles[start : start + _SHINGLE_BATCH_SIZE, None] * factors).min(
                    axis=0
                ),
                out=sig,
            )
    return signatures


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the ``left`` and ``right`` sets, exact except for self-pairs."""
    elements = np.concatenate(sets)
    order = elements.argsort()
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    _, doc_freqs = np.unique(elements[order], return_counts=True)
    set_ids = set_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    intersections = np.zeros((len(left), len(right)))
    for start in range(0, len(doc_freqs), _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, len(doc_freqs) - start)), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections


def majority_set(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the elements in more than half of the sets (all non-empty), and each set's Jaccard similarity to them."""
    elements, inverse, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_majority = 2 * doc_freqs > len(sets)
    sizes = np.array([len(members) for members in sets])
    intersections = np.add.reduceat(
        is_majority[inverse], np.cumsum(sizes) - sizes, dtype=np.int64
    )
    return elements[is_majority], intersections / (
        sizes + is_majority.sum() - intersections
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
