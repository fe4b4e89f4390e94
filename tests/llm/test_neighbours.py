from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    as_stored,
    dot_product,
    create_embeddings_df,
    make_invalid_vectors,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import read_rows
from tillstone.llm import jobs, neighbours
from tillstone.llm.neighbours import (
    Quantizer,
    build_index,
    measure_recall,
    nearest_neighbours,
)


def brute_force_knn(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scored = sorted(
            (-dot_product(vectors[query_id], vector), n)
            for n, vector in vectors.items()
            if n != query_id
        )
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return results


def compute_recall(results, vectors, query_ids, k):
    """Return recall@k against brute force, asserting that scores are exact and ranks follow score order."""
    hits_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(results):
        assert vec_id != query_id and score == dot_product(
            vectors[query_id], vectors[vec_id]
        )
        hits_by_query[query_id].append((-score, vec_id))
        assert rank == len(hits_by_query[query_id])
    assert sorted(hits_by_query) == sorted(query_ids)
    assert all(
        len(hits) == k and hits == sorted(set(hits)) for hits in hits_by_query.values()
    )
    true_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, query_ids, k)
    }
    return sum(
        (query_id, vec_id) in true_pairs for query_id, _, vec_id, _ in results
    ) / len(true_pairs)


@pytest.mark.parametrize(
    ("centroids", "scale"), [(9, 1), (1, 1), (256, 1e-40), (57, 1e38)]
)
def test_traverse_yields_each_cell_once_ordered_by_summed_distance(centroids, scale):
    rng = np.random.default_rng(1)
    quantizer = Quantizer(
        rng.normal(size=(centroids, 3)), rng.normal(size=(centroids, 4))
    )
    query = rng.normal(size=7) * scale
    distances = -np.add.outer(
        quantizer.first @ query[:3], quantizer.second @ query[3:]
    ).ravel()
    assert list(quantizer.traverse(query)) == np.argsort(distances).tolist()


def test_traverse_breaks_ties_by_cell_id():
    quantizer = Quantizer(np.array([[1.0], [2.0]]), np.array([[1.0], [2.0]]))
    assert list(quantizer.traverse(np.ones(2))) == [3, 1, 2, 0]
    assert list(quantizer.traverse(np.zeros(2))) == [0, 1, 2, 3]


def test_recall_with_clusters_varying_norms_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 40)
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(30, 15))[rng.integers(30, size=1500)]
        + rng.normal(size=(1500, 15)) / 3
    )
    points *= rng.uniform(0.5, 2, size=(1500, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(map(as_stored, points)))
    embeddings_df = create_embeddings_df(
        spark, [(n, vector, None) for n, vector in vectors.items()]
    )
    index = build_index(embeddings_df, sample_rows=600)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    result_df = nearest_neighbours(
        index, queries_df, k=10, test_queries=60, block_rows=128
    )
    assert index.cell_sizes.sum() == len(vectors)
    recall = compute_recall(collect_rows(result_df), vectors, range(0, 1500, 10), 10)
    assert recall >= 0.9 and measure_recall(
        index, queries_df, result_df, 10
    ) == pytest.approx(recall)


def test_returns_all_valid_candidates_when_fewer_than_k(spark):
    vectors = {
        -1: [1.0, 0.0, 2.0],
        1: [1.0, 0.0, 2.0],
        2: [-1.0, 0.0, -2.0],
        3: [0.5],
        4: [1.0, 0.0, 2.0],
    }
    edge_cases = [
        *enumerate(make_invalid_vectors(3), 10),
        (None, [9.0, 9.0, 9.0]),
        (1, vectors[1]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [(n, vector, 0) for n, vector in [*vectors.items(), *edge_cases]]
    )
    assert_rows_equal(
        nearest_neighbours(build_index(embeddings_df), embeddings_df),
        brute_force_knn(vectors, vectors, 20),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0], None)]])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    assert nearest_neighbours(build_index(embeddings_df), embeddings_df).collect() == []


def test_job_recall_is_at_least_90_percent(spark, samples):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(samples / "sf0.1", "embeddings")
    }
    result_df = jobs.nearest_neighbours(spark, str(samples / "sf0.1"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            collect_rows(result_df), vectors, [n for n in vectors if n % 20 == 0], 20
        )
        >= 0.9
    )
