import math

import numpy as np
import pytest

from lotwise.llm import queries
from lotwise.llm.search.hashing import HashTables, transform_queries, transform_vectors
from lotwise.llm.search.neighbours import NeighbourSearch, compute_recall
from lotwise.llm.support.tables import TASK_BYTES_SETTING
from lotwise.plans.tables import read
from lotwise.runtime.literals import create_literal_df
from tests.builders import session_settings
from tests.comparison import assert_same_rows

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def build_vectors(spark, rows):
    df = create_literal_df(spark, rows, "vec_id long, embedding array<float>").coalesce(
        2
    )
    return df.selectExpr("*", "'mine' AS score", "'mine' AS cell", "'mine' AS copy")


def brute_force_knn(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix.astype(float) * matrix[query_id].astype(float)).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        for rank, vec_id in enumerate(ranked_ids[:k], start=1):
            yield query_id, rank, vec_id, float(scores[vec_id])


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4_000, 8))
    hash_tables = HashTables(8, n_tables=2, n_hashes=6, width=3.0, n_probes=32)
    probes = hash_tables.probes(points)
    assert (probes[:, :, 0] == hash_tables.buckets(points)).all()
    assert (np.diff(np.sort(probes), axis=2) != 0).all()
    neighbour_buckets = hash_tables.buckets(
        points + rng.normal(scale=0.25, size=points.shape)
    )
    hit_rates = (probes == neighbour_buckets[:, :, None]).mean(axis=(0, 1))
    assert hit_rates[0] > hit_rates[1] > hit_rates[3] > hit_rates[8] > hit_rates[31]
    assert hit_rates.sum() > 0.9 > 0.5 > hit_rates[0]


def test_sequential_probing_returns_top_k_across_hash_tables(spark, monkeypatch):
    # Small integer values produce many ties with the k-th best score from earlier hash tables.
    matrix = np.random.default_rng(2).choice([-2.0, -1.0, 1.0, 2.0], (600, 6))
    hash_tables = HashTables(7, n_tables=3, n_hashes=5, width=1.5, n_probes=3)
    buckets = hash_tables.buckets(
        transform_vectors(matrix, np.linalg.norm(matrix, axis=1).max())
    )
    probes = hash_tables.probes(transform_queries(matrix))
    expected = []
    for query_id in range(0, 600, 10):
        is_candidate = (buckets[:, :, None] == probes[query_id]).any(axis=(1, 2))
        ranked = [
            neighbour[2:]
            for neighbour in brute_force_knn(matrix, [query_id], 600)
            if is_candidate[neighbour[2]]
        ]
        expected += [
            (query_id, rank, *neighbour)
            for rank, neighbour in enumerate(ranked[:5], start=1)
        ]
    assert expected != list(brute_force_knn(matrix, range(0, 600, 10), 5))

    monkeypatch.setattr(NeighbourSearch, "_tune", lambda *_: hash_tables)
    vectors_df = build_vectors(spark, enumerate(matrix.tolist()))
    with session_settings(spark, {TASK_BYTES_SETTING: str(50 * 8 * 6)}):
        result_df = NeighbourSearch(vectors_df, k=5).approximate(
            vectors_df.where("vec_id % 10 = 0")
        )
    assert_same_rows(result_df, expected)


def test_recall_with_unequal_norms_and_skewed_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1_500, 16)) + 2 * rng.normal(size=(15, 16)).repeat(
        100, axis=0
    )
    matrix = (matrix * rng.uniform(0.5, 1.5, (1_500, 1))).astype(np.float32)
    matrix[::3] = matrix[0] + rng.normal(scale=1e-3, size=(500, 16))
    matrix[::15] = matrix[0]
    vectors_df = build_vectors(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.where("vec_id % 4 = 0")
    ground_truth = list(brute_force_knn(matrix, range(0, 1_500, 4), 10))

    with session_settings(spark, {TASK_BYTES_SETTING: str(200 * 8 * 16)}):
        search = NeighbourSearch(vectors_df, k=10)
        assert_same_rows(search.exact(queries_df), ground_truth)
        result_df = search.approximate(queries_df, sample_size=100)
        assert result_df.count() == len(ground_truth)
        assert (
            compute_recall(
                result_df, create_literal_df(spark, ground_truth, RESULT_SCHEMA)
            )
            >= 0.9
        )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (4, [2, 0]),
        (3, [2, 5]),
        (3, [2, 5]),
        (5, [-9, 0]),
        (5, [-1, 0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [9, 9, 9],
    ]
    vectors_df = build_vectors(
        spark, [*valid_rows, *enumerate(invalid_embeddings, start=20), (None, [7, 7])]
    )
    result_df = NeighbourSearch(vectors_df).approximate(
        vectors_df.where("vec_id = 0 OR vec_id >= 20")
    )
    assert_same_rows(result_df, [(0, 1, 3, 2.0), (0, 2, 4, 2.0), (0, 3, 5, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    vectors_df = build_vectors(spark, rows)
    assert NeighbourSearch(vectors_df).approximate(vectors_df).isEmpty()


def test_nearest_embeddings_query_meets_recall_target_with_exact_scores(
    spark, large_data
):
    vectors_df = read(spark, large_data, "embeddings").orderBy("vec_id")
    matrix = np.array([row.embedding for row in vectors_df.collect()])
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_knn(
            matrix, range(0, len(matrix), 20), 20
        )
    }
    result_df = queries.nearest_embeddings(spark, large_data)
    actual = {
        (query_id, vec_id): score for query_id, _, vec_id, score in result_df.collect()
    }
    matched_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(matched_pairs) >= 0.9 * len(expected)
    assert all(
        math.isclose(actual[pair], expected[pair], rel_tol=1e-12)
        for pair in matched_pairs
    )
