import math

import numpy as np
import pytest

from creditloom.llm import queries
from creditloom.llm.neighbours import IndexSettings, InvertedFiles, PermutationIndex
from tests.llm.support import with_extra_columns
from tests.support import read_table, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_id, k=5):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors[query_id]
    return {
        int(vec_id): similarities[vec_id]
        for vec_id in np.argsort(-similarities)[: k + 1]
        if vec_id != query_id
    }


def compute_recall(results, vectors):
    ground_truth = {
        query_id: brute_force_neighbours(vectors, query_id)
        for query_id in {row.query_id for row in results}
    }
    hits = [row for row in results if row.vec_id in ground_truth[row.query_id]]
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id][row.vec_id], abs=1e-12)
        for row in hits
    )
    return len(hits) / (5 * len(ground_truth))


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(30)[:6] for _ in range(40)])
    query = rng.permutation(30)[:11]

    def get_pivot_ranks(permutation):
        return np.array(
            [
                list(permutation).index(pivot) if pivot in permutation else 11
                for pivot in range(30)
            ]
        )

    expected = [
        np.abs(get_pivot_ranks(permutation) - get_pivot_ranks(query)).sum()
        for permutation in permutations
    ]
    assert InvertedFiles(permutations, 30).footrule(query).tolist() == expected


def test_multiple_shards_and_query_blocks_meet_recall_target_with_low_rerank_share(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=3000)] + 0.5 * rng.normal(
        size=(3000, 16)
    )
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = PermutationIndex(
        vectors_df,
        settings=IndexSettings(256, 16, 32, shard_size=700, query_block_size=25),
    )
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    recall = compute_recall(index.search(queries_df).collect(), vectors)
    assert recall >= 0.9 and index.pivots.rerank_share < 0.2
    assert index.measure_recall(queries_df) == pytest.approx(recall)


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        *[(3, [2.0, 0.0])] * 2,
        (2, [1e300, 0.0]),
        (1, [0.0, 1e-300]),
        (4, [-1.0, 0.0]),
    ]
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)],
    )
    vectors_df = with_extra_columns(vectors_df, "order", "shard", "rank", "score")
    result_df = PermutationIndex(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 0.0),
        (0, 4, 4, -1.0),
    ]


def test_heavily_duplicated_vector_returns_lowest_ids(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    result_df = PermutationIndex(
        vectors_df, settings=IndexSettings(64, 8, 16, shard_size=200)
    ).search(vectors_df.filter("vec_id = 300"))
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [
        0,
        3,
        6,
        9,
        12,
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = table(spark, VECTOR_SCHEMA, rows)
    assert PermutationIndex(vectors_df).search(vectors_df).count() == 0


def test_meets_recall_target_on_embeddings_table(spark, data_root):
    rows = sorted(
        read_table(data_root / "sf0.1", "embeddings"), key=lambda row: row["vec_id"]
    )
    results = queries.nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert {row.query_id for row in results} == set(range(0, len(rows), 50))
    assert compute_recall(results, np.array([row["embedding"] for row in rows])) >= 0.9
