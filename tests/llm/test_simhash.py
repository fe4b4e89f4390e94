import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    connected_component_ids,
    table,
)
from tests.support.compare import assert_rows_equal, get_query_plan
from tests.support.tables import read_rows
from tillstone.llm import clouds, jobs
from tillstone.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash_clusters,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_clusters(rows, max_distance=4):
    doc_fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (a, b)
        for a, b in combinations(doc_fingerprints, 2)
        if (a[1] ^ b[1]).bit_count() <= max_distance
    ]
    component_ids = connected_component_ids(doc_fingerprints, edges)
    return [(*row, component_ids[row][0]) for row in doc_fingerprints]


def make_near_duplicate_chains():
    """Generate groups of texts where each differs from the previous by one word, so near-duplicate edges form chains."""
    rng, texts = random.Random(1), []
    for _ in range(3):
        words = generate_text(rng, 300).split()
        for _ in range(40):
            words[rng.randrange(len(words))] = generate_text(rng, 1)
            texts.append(" ".join(words))
    texts += EDGE_CASE_TEXTS + [
        "One  TWO\tthree",
        "one two three",
        "É b c d e",
        "é b c d e",
        generate_text(rng, 70_000),
    ]
    texts += [texts[0]] * 60
    rng.shuffle(texts)
    return [*enumerate(texts), (0, texts[0]), (None, texts[1])]


@pytest.mark.parametrize(("max_distance", "slice_rows"), [(4, 5), (9, 2048)])
def test_clusters_match_brute_force(spark, max_distance, slice_rows):
    rows = make_near_duplicate_chains()
    clusters = simhash_clusters(
        documents(spark, rows), max_distance=max_distance, slice_rows=slice_rows
    ).collect()
    expected = brute_force_clusters(rows, max_distance)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 50
    assert_rows_equal(
        [(doc_id, bits % 2**64, cluster_id) for doc_id, bits, cluster_id in clusters],
        expected,
    )


@pytest.mark.parametrize(("max_distance", "radius"), [(4, 7), (3, 12)])
def test_dense_cluster_components_match_brute_force_across_radius_boundary(
    spark, monkeypatch, max_distance, radius
):
    monkeypatch.setattr(clouds, "cloud_radius", lambda _: radius)
    rng, fingerprints = random.Random(2), set()

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(13, 64), count))

    for centre in [rng.getrandbits(64)] * 400:
        member = flip_random_bits(centre, rng.randint(1, 16))
        fingerprints |= {member, flip_random_bits(member, rng.randint(1, 5))}
    fingerprints_df = table(
        spark,
        [(bits - (bits >> 63 << 64),) for bits in fingerprints],
        "fingerprint long",
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in build_fingerprint_edges(
            fingerprints_df, max_distance, 8, 8
        ).collect()
    ]
    expected_edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (src ^ dst).bit_count() <= max_distance
    ]
    assert connected_component_ids(fingerprints, edges) == connected_component_ids(
        fingerprints, expected_edges
    )


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_find_edges_within_distance_connects_all_near_duplicates(spark, max_distance):
    rng, centre = random.Random(3), -0x123456789ABCDEF
    flip_masks = {
        sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(0, 9)))
        for _ in range(300)
    }
    fingerprints = [centre ^ (mask - (mask >> 63 << 64)) for mask in flip_masks]
    members_df = table(
        spark,
        [(bits, centre) for bits in fingerprints],
        "fingerprint long, centre long",
    )
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]
    edges = clouds.find_edges_within_distance(members_df, max_distance).collect()
    assert connected_component_ids(fingerprints, edges) == connected_component_ids(
        fingerprints, expected_edges
    )


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**10, 10**13])
@given(flipped=st.sets(st.integers(0, 63), max_size=4))
def test_near_duplicate_fingerprints_share_a_bucket_at_every_corpus_size(
    fingerprints, flipped
):
    assert any(
        mask & sum(1 << bit for bit in flipped) == 0
        for mask in bucket_masks(4, fingerprints)
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark, as_if_large):
    rows = [
        (3, "a b c d e"),
        (2, "A  b c d e"),
        (2, "A  b c d e"),
        (3, "other words"),
        (4, None),
        (5, ""),
        (None, "x"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (2, "A  b c d e", "untouched"),
        (3, "other words", "untouched"),
        (4, None, "untouched"),
    ]
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "content"), expected)


def test_skips_aggregation_without_duplicate_rows(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(1, "a b c d e"), (2, "A b c d e"), (3, "other words")])
    )
    assert "Aggregate" not in get_query_plan(deduplicated_df)
    assert_rows_equal(deduplicated_df.select("doc_id"), [(1,), (3,)])


def test_empty_input_returns_no_rows(spark):
    assert simhash_clusters(documents(spark, [])).collect() == []


def test_job_outputs_hex_fingerprints(spark, samples):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(samples / "sf0.001", "documents")
    ]
    expected = [
        (doc_id, f"{bits:016x}", cluster_id)
        for doc_id, bits, cluster_id in brute_force_clusters(rows)
    ]
    assert_rows_equal(
        jobs.simhash_near_dedup(spark, str(samples / "sf0.001")), expected
    )
