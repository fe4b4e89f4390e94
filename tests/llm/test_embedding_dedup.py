import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    as_stored,
    dot_product,
    create_embeddings_df,
    make_invalid_vectors,
    connected_component_ids,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.tables import write_tables
from tillstone.llm import embedding_dedup, jobs, sql
from tillstone.llm.embedding_dedup import (
    Coder,
    choose_bands,
    cluster_embeddings,
    estimate_lower_bounds,
)


def make_near_duplicate_rows(dimensions):
    """Build clusters near the cosine threshold, a chain of similar vectors, and exact duplicates across two labels."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, dimensions))
    cluster_points = centres[
        rng.integers(60, size=300).clip(max=39)
    ] + 0.27 * rng.normal(size=(300, dimensions))
    chain = [
        math.cos(step / 4) * centres[0] + math.sin(step / 4) * centres[1]
        for step in range(12)
    ]
    points = [
        *(cluster_points * rng.uniform(0.1, 9, size=(300, 1))),
        *chain,
        *[centres[2]] * 60,
    ]
    rng.shuffle(points)
    return [(n, as_stored(point), int(n % 10 == 0)) for n, point in enumerate(points)]


def make_edge_case_rows(dimensions):
    invalid_rows = [
        (1000 + n, vector, 0)
        for n, vector in enumerate(make_invalid_vectors(dimensions) * 2)
    ]
    return invalid_rows + [
        (2000, [1.0] * dimensions, None),
        (2001, [1.0] * dimensions, None),
    ]


def brute_force_clusters(rows, singleton_rows):
    norms = {n: math.sqrt(dot_product(vector, vector)) for n, vector, _ in rows}
    edges = [
        (a, b)
        for (a, vector_a, label_a), (b, vector_b, label_b) in combinations(rows, 2)
        if label_a == label_b
        and dot_product(vector_a, vector_b) / (norms[a] * norms[b]) >= 0.93
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = connected_component_ids(
        [row[0] for row in rows + singleton_rows], edges
    )
    return [
        (n, degrees[n], component_id, n == component_id)
        for n, component_id in component_ids.items()
    ]


@pytest.mark.parametrize(
    ("dimensions", "slice_rows", "has_bands"), [(100, 64, False), (21, 8, True)]
)
def test_degrees_and_clusters_match_brute_force(
    spark, dimensions, slice_rows, has_bands
):
    assert (choose_bands(280, 0.93, 5e-7, slice_rows)[0] > 1) == has_bands
    rows = make_near_duplicate_rows(dimensions) + [
        (500, [1.0], 0),
        (501, [2.0, 0.0], 0),
    ]
    edge_case_rows = make_edge_case_rows(dimensions)
    embeddings_df = create_embeddings_df(
        spark, [*rows, *edge_case_rows, rows[5], (None, *rows[6][1:])]
    )
    assert_rows_equal(
        cluster_embeddings(embeddings_df, slice_rows=slice_rows),
        brute_force_clusters(rows, edge_case_rows),
    )


def test_dense_cores_skip_pairwise_comparison_and_keep_external_edges(
    spark, monkeypatch
):
    rng, core_rows = np.random.default_rng(2), []
    original_links_within_cores = embedding_dedup._links_within_cores

    def spy_links_within_cores(encoded_df):
        core_rows.extend(
            encoded_df.filter("core > 0").select("core", "label").collect()
        )
        return original_links_within_cores(encoded_df)

    monkeypatch.setattr(embedding_dedup, "_links_within_cores", spy_links_within_cores)
    centres = rng.normal(size=(2, 32))[rng.integers(2, size=400)]
    points = centres + rng.uniform(0, 0.45, size=(400, 1)) * rng.normal(size=(400, 32))
    rows = [
        (n, as_stored(point), int(n % 5 == 0))
        for n, point in enumerate([*points, *points[:30]])
    ]
    assert_rows_equal(
        cluster_embeddings(create_embeddings_df(spark, rows), slice_rows=48),
        brute_force_clusters(rows, []),
    )
    assert len(set(core_rows)) == 4 and 100 < len(core_rows) < 300


def test_cosine_estimate_is_unbiased_and_rarely_below_lower_bound():
    dimensions, cosine = 48, 0.93
    stored = np.eye(dimensions)[0]
    query = np.r_[cosine, math.sqrt(1 - cosine**2), np.zeros(dimensions - 2)]
    estimates, misses = [], 0
    for seed in range(500):
        coder = Coder.random(dimensions, 1, 0, seed)
        encoded = coder.encode(pa.array([stored]))
        factors = encoded.field("factor").to_numpy()
        estimates.append(coder.estimators(encoded.field("code"), factors)[0] @ query)
        misses += (
            estimates[-1]
            < estimate_lower_bounds(factors, dimensions, cosine, miss_chance=0.1)[0]
        )
    assert np.mean(estimates) == pytest.approx(cosine, abs=0.006)
    assert 0 < misses <= 50


def test_vector_replication_is_bounded_for_large_label_groups():
    bands, bits = choose_bands(10**9, 0.93, 1e-6, 2048)
    assert bands * max(10**9 / 2**bits / 2048, 1) < 200
    assert (1 - (1 - math.acos(0.93) / math.pi) ** bits) ** bands <= 1e-6


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(create_embeddings_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, tmp_path):
    rows = [
        dict(zip(["vec_id", "embedding", "label"], row))
        for row in make_near_duplicate_rows(64)[:150] + make_edge_case_rows(64)
    ]
    data_dir = write_tables(tmp_path, embeddings=rows)
    assert_matches_sql(
        jobs.embedding_near_dedup(spark, data_dir), sql.EMBEDDING_CLASSES, data_dir
    )
