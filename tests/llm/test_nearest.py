"""Tests for cross-polytope LSH and approximate nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shopscout.llm.corpus import read_corpus_table
from shopscout.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from shopscout.llm.jobs import nearest_embeddings
from shopscout.llm.nearest import build_index, measure_recall, search
from tests.llm.made_up import table, with_clashing_columns


def make_embeddings_df(spark, rows):
    vectors_df = with_clashing_columns(
        table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    )
    return vectors_df.withColumnsRenamed({"row": "id", "size": "vector"})


def validate_and_compute_recall(result_df, ids, matrix, query_ids, k):
    """Assert that each query has ``k`` correctly ranked and scored results, then return recall@k."""
    rows_by_query = {query_id: [] for query_id in query_ids}
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = dict(
            zip(ids, (matrix * matrix[ids.index(query_id)]).sum(axis=1), strict=True)
        )
        del scores[query_id]
        retrieved_ids, exact_ranking = [row.vec_id for row in rows], sorted(
            scores, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert retrieved_ids == [
            vec_id for vec_id in exact_ranking if vec_id in retrieved_ids
        ]
        assert [row.score for row in rows] == pytest.approx(
            [scores[vec_id] for vec_id in retrieved_ids], abs=1e-12
        )
        hits += len(set(retrieved_ids) & set(exact_ranking[:k]))
    return hits / (k * len(rows_by_query))


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix / 4)


def test_probes_start_at_home_bucket_and_cover_all_buckets():
    hash_family = CrossPolytopeHash.draw(dimensions=6, tables=3, bits=6, seed=0)
    vectors = np.random.default_rng(0).normal(size=(50, 6))
    probes = hash_family.buckets(vectors, 64)
    assert np.array_equal(probes[:, :, :1], hash_family.buckets(vectors * 1e200))
    assert np.array_equal(probes[:, :, -1:], hash_family.buckets(-vectors))
    assert (np.sort(probes.reshape(50, -1)) == np.arange(3 * 64)).all()


def test_recall_stays_high_with_varying_norms_and_many_duplicate_vectors(
    shuffling_spark,
):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0] * 2
    vectors_df = make_embeddings_df(shuffling_spark, enumerate(matrix))
    index = build_index(vectors_df, bucket_size=16)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = search(index, queries_df, k=10, tile_rows=64)
    recall = validate_and_compute_recall(
        result_df, list(range(3000)), matrix.astype(np.float64), range(0, 3000, 10), 10
    )
    assert 0.9 <= recall < 1
    assert measure_recall(index, queries_df, result_df, k=10) == pytest.approx(recall)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1, 0]),
        (2, [2, 0]),
        (2, [2, 0]),
        (3, [2]),
        (4, [-1, 0]),
        (None, [1, 1]),
        (5, None),
        (6, []),
    ]
    rows += [
        (7, [0, 0]),
        (8, [1, None]),
        (9, [float("nan"), 1]),
        (10, [float("inf"), 1]),
    ]
    vectors_df = make_embeddings_df(spark, rows)
    result_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)"),
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
        (4, 1, 1, -1.0),
        (4, 2, 2, -2.0),
        (4, 3, 3, -2.0),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = make_embeddings_df(spark, [(1, [0, 1])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        search(build_index(vectors_df), empty_df).collect()
        == search(build_index(empty_df), vectors_df).collect()
        == []
    )


def test_job_recall_is_at_least_90_percent(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir, "embeddings").collect()
    ids = [row.vec_id for row in rows]
    matrix = np.array([row.embedding for row in rows])
    query_ids = [vec_id for vec_id in ids if vec_id % 20 == 0]
    assert (
        validate_and_compute_recall(
            nearest_embeddings(spark, sample_dir), ids, matrix, query_ids, 20
        )
        >= 0.9
    )
