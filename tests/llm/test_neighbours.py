"""Compare multiprobe LSH search with a brute-force NumPy reference."""

from itertools import pairwise
from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from tailgauge.llm import neighbours
from tailgauge.llm.multiprobe import LshHasher, LshConfig, perturbation_sets
from tailgauge.llm.neighbours import exact_neighbours, nearest_neighbours, tune_hashing
from tailgauge.llm.queries import embedding_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import group_rows, collect_rows, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(result, points: np.ndarray) -> float:
    """Return mean recall@10, asserting that each query has ten ordered rows with exact scores."""
    recalls = []
    for query_id, rows in group_rows(
        collect_rows(result.orderBy("rank")), "query_id"
    ).items():
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = inf
        neighbour_ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, 11))
        assert [row["score"] for row in rows] == pytest.approx(
            distances[neighbour_ids], abs=1e-12
        )
        assert all(a["score"] <= b["score"] for a, b in pairwise(rows))
        recalls.append(
            np.isin(np.argsort(distances, kind="stable")[:10], neighbour_ids).mean()
        )
    return np.mean(recalls)


def test_recall_on_stored_embeddings(spark, large_tables):
    embeddings = pd.read_parquet(f"{large_tables}/embeddings.parquet").sort_values(
        "vec_id"
    )

    result = embedding_neighbours(spark, large_tables)

    assert result.count() == len(embeddings) // 10
    assert recall(result, np.stack(embeddings.embedding).astype(float)) >= 0.9


def test_clustered_vectors_need_few_candidates_for_held_out_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_NUMBERS", 60_000)
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(0, 8, (100, 16)), 30, axis=0) + rng.normal(
        size=(3000, 16)
    )
    vectors = spark.createDataFrame(enumerate(points.tolist()), VECTOR_SCHEMA)

    lsh_config = tune_hashing(vectors, vectors.where("vec_id % 20 = 1"))
    queries = vectors.where("vec_id % 20 = 0")

    assert (
        recall(nearest_neighbours(vectors, queries, hashing=lsh_config), points) >= 0.9
    )
    assert recall(exact_neighbours(vectors, queries), points) == 1
    hasher = LshHasher(lsh_config, 16)
    keys = hasher.keys(points)
    candidate_masks = [
        np.isin(keys, hasher.probe_sequence(query)).any(axis=1)
        for query in points[::100]
    ]
    assert np.mean(candidate_masks) < 0.05


def test_probes_start_at_query_buckets_and_have_decreasing_hit_counts():
    rng = np.random.default_rng(2)
    hasher = LshHasher(LshConfig(3.0, 8, 4, 400), 10)
    query = rng.normal(size=10)
    keys = hasher.keys(query + rng.normal(0, 10**-0.5, (5000, 10)))

    probes = hasher.probe_sequence(query)

    assert len(set(probes)) == 400 and set(probes[:4]) == set(
        hasher.keys(query[None])[0]
    )
    hit_counts = [np.isin(keys, chunk).sum() for chunk in np.split(probes, 4)]
    assert hit_counts == sorted(hit_counts, reverse=True)
    assert len(perturbation_sets(3, 1000)) == 3**3


def test_handles_invalid_vectors_ties_and_fewer_than_k_rows(spark):
    valid = [
        (0, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (9, [1e6, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [nan, 1.0],
        [-inf, 1.0],
        [None, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid,
        *valid,
        (3, [7.0, 7.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid, 10),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA), "vector", "score", "query_id"
    )

    result = nearest_neighbours(vectors, vectors.where("vec_id = 0 OR vec_id >= 10"))

    expected = [(1, 5, 0), (2, 2, 2), (3, 3, 2), (4, 9, 999_999)]
    assert sorted(collect_tuples(result)) == [(0, *row) for row in expected]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).isEmpty()


def test_identical_vectors_break_ties_by_smallest_id(spark):
    vectors = spark.createDataFrame(
        [(n, [1.0, 1.0]) for n in range(500)], VECTOR_SCHEMA
    )

    result = nearest_neighbours(vectors, vectors.where("vec_id = 1"), k=3)

    assert sorted(collect_tuples(result, "rank", "vec_id")) == [(1, 0), (2, 2), (3, 3)]
