"""Tests for approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support.rows import read_table, values
from tillcast.llm import queries
from tillcast.llm.dimension_scan import (
    REJECTION_THRESHOLD,
    normalise_vectors,
    prune_candidate_pairs,
)
from tillcast.llm.neighbours import build_index, search


def create_vectors_df(spark, rows):
    return create_df(
        spark, rows, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    )


def compute_recall(neighbours_df, vectors, k=20):
    """Return recall@k and the query count, checking ranks and scores. Ids index ``vectors``."""
    hits = []
    for query_id, rows in (
        neighbours_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert (
            list(rows["rank"]) == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert list(rows.score) == pytest.approx(list(scores[rows.vec_id]), rel=1e-12)
        hits.append(np.isin(np.argsort(-scores, kind="stable")[:k], rows.vec_id))
    return np.mean(hits), len(hits)


def test_query_recall_is_at_least_90_percent(spark, sample_dir):
    rows = sorted(read_table(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    recall, num_queries = compute_recall(
        queries.nearest_vectors(spark, sample_dir), vectors
    )
    assert recall >= 0.9 and num_queries == math.ceil(len(vectors) / 20)


def test_sharded_search_handles_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 40))[rng.integers(30, size=3000)]
    vectors = (vectors + 0.3 * rng.normal(size=vectors.shape)) * rng.uniform(
        0.7, 1.4, (3000, 1)
    )
    vectors[::3] = 2 * vectors[0]
    vectors_df = create_vectors_df(spark, enumerate(vectors))
    index = build_index(vectors_df, sample_rows=1500, shard_rows=400)
    neighbours_df = search(index, vectors_df.where("vec_id % 10 = 0"), batch_queries=64)
    recall, num_queries = compute_recall(neighbours_df, vectors)
    assert recall >= 0.95 and num_queries == 300 and index.probes < len(index.centroids)
    assert values(neighbours_df.where("query_id = 0"), "vec_id") == [
        (3 * n,) for n in range(1, 21)
    ]
    shard_sizes_df = (
        index.blocks.selectExpr("shard", "size(ids) AS size")
        .groupBy("shard")
        .sum("size")
    )
    assert max(size for _, size in shard_sizes_df.collect()) < 500


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        (1, [1, 0]),
        (2, [2, 1]),
        (2, [2, 1]),
        (3, [2, -1]),
        (4, [-1e150, 0]),
        (None, [9, 9]),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    )
    neighbours_df = search(
        build_index(vectors_df), vectors_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert values(neighbours_df) == [(1, 1, 2, 2), (1, 2, 3, 2), (1, 3, 4, -1e150)]


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    neighbours_df = search(build_index(vectors_df), vectors_df)
    assert neighbours_df.count() == 0 and neighbours_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_pruning_keeps_near_candidates_and_can_reject_on_first_block():
    unit_vectors = normalise_vectors(np.random.default_rng(0).normal(size=(600, 96)))[
        0
    ].T
    query_vectors = unit_vectors[:, :100]
    candidate_vectors = unit_vectors[:, 100:]
    is_near = 2 - 2 * query_vectors.T @ candidate_vectors <= 1.6
    retained_pairs = prune_candidate_pairs(
        query_vectors,
        candidate_vectors,
        np.full(is_near.shape, 1.6),
        REJECTION_THRESHOLD,
    )
    assert (
        is_near[retained_pairs].sum() >= 0.98 * is_near.sum()
        and len(retained_pairs[0]) <= 1.01 * is_near.sum()
    )

    # Without rotation, these vectors differ only in the first block, inflating the distance estimate.
    basis = np.eye(96, 2, dtype=np.float32)
    assert not prune_candidate_pairs(
        basis[:, :1], basis[:, 1:], np.array([[2.1]]), REJECTION_THRESHOLD
    )[0].size
