"""Tests for nearest-neighbour search against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pytest

from hoptrail.llm import queries
from hoptrail.llm.cross_polytope import PolytopeHash, hadamard_transform
from hoptrail.llm.neighbours import SearchConfig, find_nearest_neighbours
from hoptrail.llm.tables import SCHEMAS
from tests.llm.support import read_stored_rows, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), SCHEMAS["embeddings"]).coalesce(2)


def validate_and_compute_recall(
    result_df, matrix: np.ndarray, query_ids, k: int
) -> float:
    """Validate each query's ranks, ordering and scores, then return the mean recall@k."""
    hits_by_query = defaultdict(list)
    for query_id, *hit in collect_sorted_rows(result_df):
        hits_by_query[query_id].append(hit)
    assert sorted(hits_by_query) == list(query_ids)
    recalls = []
    for query_id, hits in hits_by_query.items():
        scores = (matrix * matrix[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        ranks, ids, actual_scores = zip(*hits)
        assert ranks == tuple(range(1, k + 1)) and query_id not in ids
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert hits == sorted(hits, key=lambda hit: (-hit[2], hit[1]))
        recalls.append(len(set(ids) & set(expected_ids)) / k)
    return float(np.mean(recalls))


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(h2, np.kron(h2, h2)) / np.sqrt(8)
    )


def test_probes_start_at_query_bucket_and_visit_each_bucket_once():
    unit_vectors = np.random.default_rng(0).normal(size=(20, 7))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    hasher = PolytopeHash.sized(7, 1.0, buckets=1000, tables=3, seed=1)
    assert hasher.axes == (8, 8, 2)
    all_probes = hasher.probes(unit_vectors, 1024)
    assert (all_probes[:, :, 0] == hasher.buckets(unit_vectors)).all()
    assert (all_probes[:, :, :10] == hasher.probes(unit_vectors, 10)).all()
    assert sorted(all_probes[0].ravel()) == list(range(3 * 1024))


def test_recall_on_sample_embeddings(spark, sample_tables):
    matrix = np.array(
        [row["embedding"] for row in read_stored_rows(sample_tables, "embeddings")]
    )
    result_df = queries.find_nearest_embeddings(spark, sample_tables)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        validate_and_compute_recall(result_df, matrix, range(0, len(matrix), 20), 20)
        >= 0.9
    )


def test_recall_with_varying_norms_and_hot_bucket_of_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    matrix = (
        (rng.normal(size=(900, 12)) * rng.uniform(0.2, 3, (900, 1)))
        .astype(np.float32)
        .astype(float)
    )
    matrix[::3] = 4 * matrix[0]
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    config = SearchConfig(
        neighbours=5, bucket_rows=4, lane_rows=50, calibration_queries=60
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), config
    )
    assert validate_and_compute_recall(result_df, matrix, range(0, 900, 10), 5) >= 0.9


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0]),
        (4, [0.0, 2.0]),
        (3, [0.0, -1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(
        make_embeddings_df(spark, rows), "score", "rank", "buckets"
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 3, 0.0),
        (1, 2, 4, 0.0),
        (1, 3, 2, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    assert (
        find_nearest_neighbours(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
        ).count()
        == 0
    )
