import numpy as np
import pytest

from tests.comparison import assert_same_rows, to_tuples
from waveplan.llm.neighbours import (
    KdTree,
    ProjectedIndex,
    chi_square_quantile,
    find_nearest_neighbours,
)
from waveplan.llm.queries import embedding_neighbours


def create_vectors_df(spark, rows: list[tuple]):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return vectors_df.selectExpr("*", "1 AS shard", "2 AS score")


def compute_recall(neighbours: list[tuple], vectors: np.ndarray, k: int) -> float:
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert all(
        score == pytest.approx(scores[query_id, vec_id], abs=1e-12)
        for query_id, _, vec_id, score in neighbours
    )
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query_id])[:k]
    }
    assert len(neighbours) == len(expected)
    return len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in neighbours}
    ) / len(expected)


def test_recall_on_sample_data(spark, sample):
    rows = to_tuples(
        spark.read.parquet(f"{sample}/embeddings.parquet")
        .orderBy("vec_id")
        .select("embedding")
    )
    assert (
        compute_recall(
            to_tuples(embedding_neighbours(spark, sample)), np.array(rows)[:, 0], 20
        )
        >= 0.95
    )


def test_recall_across_shards_and_query_blocks_with_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.3, (3000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = create_vectors_df(spark, list(enumerate(vectors.tolist())))
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        k=10,
        shard_vectors=1500,
        block_queries=60,
    )
    assert compute_recall(to_tuples(result_df), vectors, 10) >= 0.95


def test_neighbours_are_independent_of_query_block_size(spark):
    vectors_df = create_vectors_df(
        spark, list(enumerate(np.random.default_rng(4).normal(size=(600, 8)).tolist()))
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    small_blocks_df = find_nearest_neighbours(
        vectors_df, queries_df, shard_vectors=200, block_queries=2
    )
    assert_same_rows(
        find_nearest_neighbours(vectors_df, queries_df, shard_vectors=200),
        to_tuples(small_blocks_df),
    )


def test_breaks_ties_by_smallest_id_and_excludes_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [9.0, None],
        [9.0, float("nan")],
        [float("-inf"), 1.0],
        [9.0, 9.0, 9.0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])]
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("NOT vec_id BETWEEN 1 AND 9 OR vec_id IS NULL")
    )
    assert_same_rows(
        result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, -1.0), (0, 4, 4, -1.0)]
    )


def test_search_returns_smallest_ids_among_duplicate_vectors():
    index = ProjectedIndex(
        np.arange(5000)[::-1],
        np.tile([0.1, 0.7, 0.3], (5000, 1)),
        projections=12,
        seed=0,
    )
    assert index.search(np.array([0.1, 0.7, 0.3]), 1, 3, 20.0)[0].tolist() == [0, 2, 3]


def test_search_terminates_early_on_clustered_data():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 80, axis=0) + rng.normal(
        0, 0.1, (8000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectedIndex(np.arange(8000), vectors, projections=12, seed=0)
    ids, _, num_verified = index.search(
        vectors[0], 0, 10, chi_square_quantile(0.97, 12)
    )
    assert ids.tolist() == np.argsort(-vectors @ vectors[0])[1:11].tolist()
    assert num_verified < 800


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(3).normal(size=(9000, 4))
    order = np.concatenate(
        [indices for indices, _ in KdTree(points).nearest_first(np.ones(4))]
    )
    assert order.tolist() == np.argsort(((points - 1) ** 2).sum(axis=1)).tolist()


def test_chi_square_quantiles_match_reference_values():
    quantiles = [chi_square_quantile(0.95, dof) for dof in (1, 6, 12)]
    assert quantiles == pytest.approx([3.841, 12.592, 21.026], abs=0.001)
