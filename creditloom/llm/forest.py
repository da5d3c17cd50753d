"""Candidate generation for a Jaccard similarity join, using a MinHash LSH forest (Bawa et al., 2005).

Every text is a leaf in each of several prefix tries, labelled by a slice of its MinHash signature. A trie is stored as
its sorted labels, so a leaf's longest common prefix with any other text is found at one of its two adjacent leaves.

Each text starts from its full labels and shortens the prefix in all tries at once, until the probability of missing a
similar text is low enough for the target recall. There are two stopping rules:

- A text with similarity s matches d values in a trie with probability s ** d. Once the prefixes are short enough, it
  is very unlikely to be missed in every trie.
- A similar text is very unlikely to have a small total match length across the tries. In each trie, an unseen text's
  match is no longer than the best leaf's, and shorter than the current prefix. If these upper bounds have a small
  sum, the search can stop.

The second rule lets most texts stop immediately, including those that share only a passage with thousands of others.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from creditloom.llm.shingles import minhash_signatures

# A label consists of a `root` (the full first MinHash value) and a `path` (one byte of each subsequent value).
DEPTH = 8


@dataclass(frozen=True)
class LSHForest:
    """MinHash LSH forest. ``recall`` is the minimum probability of finding a pair at or above ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    recall: float = 0.99999

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold must lie in (0, 1], recall in (0, 1), and shingle_words must be positive"
            )
        if self.shortest_prefix == 0:
            raise ValueError(
                f"{self.trees} trees can't reach a recall of {self.recall} at {self.threshold}"
            )

    @property
    def _risk(self) -> float:
        """The false negative probability allowed for each of the two stopping rules."""
        return (1 - self.recall) / 2

    @property
    def shortest_prefix(self) -> int:
        """The prefix length at which every text reaches the target recall."""
        return sum(
            (1 - self.threshold**length) ** self.trees <= self._risk
            for length in range(1, DEPTH + 1)
        )

    @property
    def least_total_match(self) -> int:
        """A high-probability lower bound on a similar pair's total match length across the tries."""
        match_pmf = -np.diff(self.threshold ** np.arange(DEPTH + 1), append=0)
        return int(
            np.searchsorted(
                np.cumsum(reduce(np.convolve, [match_pmf] * self.trees)),
                self._risk,
                "right",
            )
        )

    def labels(self, sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute the root and path of each set in each trie."""
        signatures = (
            minhash_signatures(sets, self.trees * DEPTH)
            .view(np.int64)
            .reshape(len(sets), self.trees, DEPTH)
        )
        path_bytes = (signatures[:, :, 1:] >> 24 & 0xFF) << 8 * np.arange(DEPTH - 1)[
            ::-1
        ]
        return signatures[:, :, 0], path_bytes.sum(axis=2)

    def shared_nodes(self, labelled: DataFrame) -> DataFrame:
        """Map ``doc_id``, ``roots`` and ``paths`` to ``doc_id`` and the trie ``nodes`` that contain its candidates.

        Node ids are hashed from the shortest prefix, so they match across texts that stopped at different lengths.
        """
        leaves = labelled.select("doc_id", inline(arrays_zip("roots", "paths"))).toDF(
            "doc_id", "root", "path"
        )
        sort_keys = ["root", "path", "doc_id"]
        tries = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        matched = tries.mapInArrow(
            _filter_matching_leaves, "doc_id long, root long, path long, match byte"
        )

        node_id = xxhash64(
            "root", shiftright("path", 8 * (DEPTH - self.shortest_prefix))
        )
        leaf = struct(
            "match", when(col("match") >= self.shortest_prefix, node_id).alias("node")
        )
        leaves_by_doc = matched.groupBy("doc_id").agg(
            collect_list(leaf).alias("leaves")
        )
        candidate_leaves = F.filter("leaves", lambda leaf: leaf.match >= col("prefix"))
        with_prefix = leaves_by_doc.withColumn(
            "prefix", self._final_prefix(col("leaves.match"))
        )
        return with_prefix.select(
            "doc_id", candidate_leaves["node"].alias("nodes")
        ).filter(size("nodes") > 0)

    def _final_prefix(self, match_lengths: Column) -> Column:
        """Return the prefix length at which a text's search stops; exceeds ``DEPTH`` if it needs no candidates."""

        def meets_recall(length: Column) -> Column:
            max_unseen_match = aggregate(
                match_lengths, lit(0), lambda acc, match: acc + least(match, length - 1)
            )
            return max_unseen_match < self.least_total_match

        lengths = sequence(lit(DEPTH + 1), lit(self.shortest_prefix + 1))
        return coalesce(
            get(F.filter(lengths, meets_recall), 0), lit(self.shortest_prefix)
        )


def _filter_matching_leaves(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep sorted leaves that share a prefix with a neighbour. A neighbour outside the batch counts as a full match."""
    for leaves in batches:
        roots = leaves["root"].to_numpy()
        paths = leaves["path"].to_numpy()
        suffix_lengths = np.searchsorted(
            256 ** np.arange(DEPTH - 1), paths[1:] ^ paths[:-1], "right"
        )
        prefix_lengths = np.concatenate(
            [
                [DEPTH],
                np.where(roots[1:] == roots[:-1], DEPTH - suffix_lengths, 0),
                [DEPTH],
            ]
        )
        longest_match = np.maximum(prefix_lengths[:-1], prefix_lengths[1:]).astype(
            np.int8
        )
        yield leaves.append_column("match", pa.array(longest_match)).filter(
            longest_match > 0
        )
