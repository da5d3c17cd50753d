"""Approximate nearest neighbour search by cosine similarity, using a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranking of its nearest pivots and added to the posting list of each. A query probes
the posting lists of its own nearest pivots, orders the vectors by Spearman footrule distance between the two
rankings, and reranks the top candidates by exact cosine similarity.

Vectors are hash-partitioned by ID into shards of bounded size, each with its own inverted index, so popular pivots
and duplicate vectors don't cause task skew. Every query block is searched against every shard.

Input rows must have ``vec_id`` and ``embedding``. Rows are dropped if the ID is null, or if the vector is null, is all
zeros, has a null or non-finite component, or doesn't match the index dimension. Rows are deduplicated by ID, keeping
the lexicographically smallest vector. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from creditloom.runtime.workspace import materialize, ship_package

_PROBES, _ROWS_AT_ONCE = 256, 512


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. Each vector is indexed under ``posted_pivots`` pivots; each query probes ``probed_pivots``.

    The index is fitted on a hash-based sample of ``n_pivots + shard_size`` rows. The sample determines the pivots and
    the fraction of a shard that must be reranked to reach the target ``recall``, measured against brute force.
    """

    n_pivots: int = 2048
    posted_pivots: int = 32
    probed_pivots: int = 128
    recall: float = 0.99
    shard_size: int = 4096
    query_block_size: int = 4096


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivot vectors, with the index settings and rerank fraction."""

    directions: np.ndarray
    settings: IndexSettings
    rerank_share: float = 1.0

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of each vector's ``count`` nearest pivots, nearest first."""
        count = min(count, len(self.directions))
        rankings = []
        for start in range(0, len(vectors), _ROWS_AT_ONCE):
            distances = -(vectors[start : start + _ROWS_AT_ONCE] @ self.directions.T)
            nearest = np.argpartition(distances, count - 1)[:, :count]
            rankings.append(
                np.take_along_axis(
                    nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
                )
            )
        return np.vstack(rankings).astype(np.int32)


class InvertedFiles:
    """Inverted index for one shard, mapping each pivot to its vectors and to its rank for each of them."""

    def __init__(self, rankings: np.ndarray, n_pivots: int):
        self._size, self._length = rankings.shape
        by_pivot = rankings.ravel().argsort()
        self._vectors, self._places = np.divmod(by_pivot, self._length)
        self._bounds = np.searchsorted(
            rankings.ravel()[by_pivot], np.arange(n_pivots + 1)
        )

    def footrule(self, ranking: np.ndarray) -> np.ndarray:
        """Return each vector's Spearman footrule distance (sum of absolute rank differences) from ``ranking``.

        Pivots missing from a ranking are ranked just past the end of the longer of the two (Fagin et al., 2003), so
        only shared pivots reduce the distance below that of disjoint rankings.
        """
        missing_rank = max(len(ranking), self._length)
        starts = self._bounds[ranking]
        sizes = self._bounds[ranking + 1] - self._bounds[ranking]
        postings = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(
            sizes.sum()
        )
        max_ranks = np.maximum(
            self._places[postings], np.repeat(np.arange(len(ranking)), sizes)
        )
        disjoint_distance = sum(
            n * missing_rank - n * (n - 1) // 2 for n in (len(ranking), self._length)
        )
        return disjoint_distance - 2 * np.bincount(
            self._vectors[postings], missing_rank - max_ranks, self._size
        )


class PermutationIndex:
    """Index of a DataFrame's valid vectors, tuned for ``k`` neighbours. Uses the most common vector dimension."""

    def __init__(
        self, vectors: DataFrame, k: int = 5, settings: IndexSettings = IndexSettings()
    ):
        ship_package(vectors.sparkSession)
        self._k = k
        valid_vectors = materialize(_clean_vectors(vectors))
        dimension_counts = valid_vectors.groupBy(
            size("embedding").alias("dimension")
        ).count()
        self._dimension, self._size = dimension_counts.orderBy(
            desc("count"), "dimension"
        ).first() or (0, 0)
        valid_vectors = valid_vectors.filter(size("embedding") == self._dimension)
        sample = valid_vectors.orderBy(xxhash64(lit("pivots"), "vec_id")).limit(
            settings.n_pivots + settings.shard_size
        )
        self.pivots = _fit_pivots(sample.toArrow()["embedding"], k, settings)
        self._entries = materialize(
            _with_pivot_order(valid_vectors, self.pivots, settings.posted_pivots)
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The row with the query's own ID is excluded. The score is the exact cosine similarity, and ties are broken by
        ascending ID.
        """
        return self._search(queries, self.pivots)

    def measure_recall(self, queries: DataFrame) -> float | None:
        """Return the recall of ``search`` against brute force, or None if there are no true neighbours."""
        ground_truth = self._search(
            queries, replace(self.pivots, rerank_share=1.0)
        ).select("query_id", "vec_id")
        joined = ground_truth.join(self.search(queries), ["query_id", "vec_id"], "left")
        return joined.agg(avg(col("rank").isNotNull().cast("double"))).first()[0]

    def _search(self, queries: DataFrame, pivots: Pivots) -> DataFrame:
        k, settings = self._k, pivots.settings
        queries = _clean_vectors(queries).filter(size("embedding") == self._dimension)
        queries = materialize(
            _with_pivot_order(queries, pivots, settings.probed_pivots)
        )
        n_buckets = {
            "shard": max(1, math.ceil(self._size / settings.shard_size)),
            "block": max(1, math.ceil(queries.count() / settings.query_block_size)),
        }

        def group_by_tile(
            df: DataFrame, bucket_col: str, replica_col: str
        ) -> GroupedData:
            bucketed = df.withColumn(
                bucket_col,
                pmod(xxhash64("vec_id"), lit(n_buckets[bucket_col])).cast("int"),
            )
            return bucketed.withColumn(
                replica_col, explode(sequence(lit(0), lit(n_buckets[replica_col] - 1)))
            ).groupBy(*n_buckets)

        tiles = group_by_tile(self._entries, "shard", "block").cogroup(
            group_by_tile(queries, "block", "shard")
        )
        candidates = tiles.applyInArrow(
            lambda shard, block: _search_tile(shard, block, pivots, k),
            "query_id long, vec_id long, score double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    df = df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _with_pivot_order(vectors: DataFrame, pivots: Pivots, count: int) -> DataFrame:
    def add_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "order",
                pa.array(
                    list(pivots.nearest(_to_scaled_matrix(batch["embedding"]), count))
                ),
            )

    return vectors.mapInArrow(
        add_order, "vec_id long, embedding array<double>, order array<int>"
    )


def _fit_pivots(sample: pa.ChunkedArray, k: int, settings: IndexSettings) -> Pivots:
    """Select pivots from the head of the sample, and calibrate the rerank fraction for target recall on its tail."""
    if not len(sample):
        return Pivots(np.empty((0, 0)), settings)
    unit_vectors = _to_scaled_matrix(sample)
    unit_vectors /= _l2_norms(unit_vectors)[:, None]
    pivots = Pivots(np.unique(unit_vectors[: settings.n_pivots], axis=0), settings)
    shard = unit_vectors[-settings.shard_size :]
    inverted_index = InvertedFiles(
        pivots.nearest(shard, settings.posted_pivots), len(pivots.directions)
    )
    neighbour_ranks = []
    for i, ranking in enumerate(
        pivots.nearest(shard[:_PROBES], settings.probed_pivots)
    ):
        distances, scores = np.delete(inverted_index.footrule(ranking), i), np.delete(
            shard @ shard[i], i
        )
        neighbour_ranks += [
            1 + np.count_nonzero(distances < distance)
            for distance in distances[np.argsort(-scores)[:k]]
        ]
    return replace(
        pivots,
        rerank_share=np.quantile(
            neighbour_ranks or [1], settings.recall, method="higher"
        )
        / len(shard),
    )


def _search_tile(shard: pa.Table, block: pa.Table, pivots: Pivots, k: int) -> pa.Table:
    results = {
        "query_id": [np.empty(0, np.int64)],
        "vec_id": [np.empty(0, np.int64)],
        "score": [np.empty(0)],
    }
    if len(shard) and len(block):
        ids = shard["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(shard["embedding"])
        queries = _to_scaled_matrix(block["embedding"])
        norms = _l2_norms(vectors)
        inverted_index = InvertedFiles(
            _lists_to_matrix(shard["order"]), len(pivots.directions)
        )
        # Take one extra candidate, since one may be the query's own row. All ties at the cutoff are included.
        cutoff = min(len(ids) - 1, max(k, math.ceil(pivots.rerank_share * len(ids))))
        for query_id, query, ranking in zip(
            block["vec_id"].to_numpy(),
            queries,
            _lists_to_matrix(block["order"]),
            strict=True,
        ):
            distances = inverted_index.footrule(ranking)
            candidates = np.flatnonzero(
                (distances <= np.partition(distances, cutoff)[cutoff])
                & (ids != query_id)
            )
            scores = (vectors[candidates] * query).sum(axis=1) / (
                norms[candidates] * _l2_norms(query)
            )
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            results["query_id"].append(np.full(len(top_k), query_id))
            results["vec_id"].append(ids[candidates[top_k]])
            results["score"].append(scores[top_k])
    return pa.table({name: np.concatenate(chunks) for name, chunks in results.items()})


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings to a matrix, scaling each row by a power of two.

    Scaling preserves cosine similarity and prevents overflow when components are squared.
    """
    vectors = _lists_to_matrix(embeddings)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))
