"""Near-duplicate document detection using SimHash with pivot-based filtering.

Hamming distance satisfies the triangle inequality, so if two fingerprints are within `r` bits, their
distances to any reference fingerprint (pivot) differ by at most `r`. Each task precomputes the
distances from its fingerprints to a set of pivots, prunes pairs whose distances to any pivot
differ by more than `r`, and computes the exact Hamming distance for the remaining candidates.

Bucketing has no false negatives: when split into `r + m` bit blocks, two fingerprints within
`r` bits match on at least `m` blocks, so each combination of `m` blocks is used as a bucket key.
Large groups of near-duplicates skew some buckets. These use their centre as an additional pivot, and
only fingerprints far from the centre are compared pairwise; see `clouds` for how the rest are handled.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm import clouds
from tillstone.llm.arrays import iter_text_slices
from tillstone.llm.frames import pack_row, unpack_row, sanitized_text
from tillstone.llm.tiles import (
    in_tiles,
    iter_candidate_pairs,
    union_edges,
    rebatch_by_tile,
)
from tillstone.operators.components import connected_components
from tillstone.operators.joins import lookup_join
from tillstone.runtime.scratch import materialize
from tillstone.runtime.sizing import repartition_for_parallelism

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
# Use more and longer bucket keys once random collisions would put this many rows in a bucket.
_ROWS_PER_BUCKET = 256
# Above this many slices, pairwise comparison of a bucket costs more than processing it with `clouds`.
_SLICES_PER_CLUSTER = 8


def simhash_clusters(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    pivots: int = 24,
    slice_rows: int = 2048,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its cluster).

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Fingerprints
    are deduplicated before comparison. `pivots` and `slice_rows` (the row count above which a
    bucket is split) only affect performance.

    Texts are not truncated. Null and blank texts have fingerprint 0 and are clustered like any other.
    Duplicate rows get the same result, rows with a null id are dropped, and extra columns are ignored.
    """
    return _assign_clusters(docs, shingle_words, max_distance, pivots, slice_rows).drop(
        "content"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    pivots: int = 24,
    slice_rows: int = 2048,
) -> DataFrame:
    """Keep one row per `simhash_clusters` cluster: the one with the smallest id, with all its columns."""
    clusters = _assign_clusters(docs, shingle_words, max_distance, pivots, slice_rows)
    join_keys = ["doc_id", "content"]
    key_counts = clusters.groupBy(
        *join_keys, F.expr("doc_id = component_id AS is_first")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT is_first OR count > 1").drop("count")
    )
    packed = pack_row(
        docs.filter(F.isnotnull("doc_id")),
        doc_id=F.col("doc_id"),
        content=F.xxhash64(sanitized_text()),
    )
    deduplicated = packed.join(duplicate_keys, join_keys, "left_anti")
    # dropDuplicates sorts the rows with their full text, so apply it only to the keys that need it.
    if not (repeated_keys := duplicate_keys.filter("is_first")).isEmpty():
        deduplicated = deduplicated.unionByName(
            packed.join(repeated_keys, join_keys, "left_semi").dropDuplicates(join_keys)
        )
    return unpack_row(deduplicated)


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: each bit is set if it is set in more than half of the shingle hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    bit_counts = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(
            np.fromiter(hashes, "<u8", len(hashes)).view(np.uint8)
        ).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).view("<i8")[0]
    )


def bucket_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` match under at least one."""
    for matching_blocks in range(1, 5):
        num_blocks = max_distance + matching_blocks
        if num_fingerprints <= _ROWS_PER_BUCKET * 2 ** (
            64 * matching_blocks / num_blocks
        ):
            break
    bounds = [64 * block // num_blocks for block in range(num_blocks + 1)]
    masks = [
        sum(combo)
        for combo in combinations(
            (2**high - 2**low for low, high in pairwise(bounds)), matching_blocks
        )
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, pivots: int, slice_rows: int
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all pairs within `max_distance`.

    The input must have distinct `fingerprint` values.
    """
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in bucket_masks(max_distance, fingerprints.count())
        )
    )
    bucketed = fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket")
    pivot_values = np.random.default_rng(_HASH_SEED).integers(
        2**64, size=pivots, dtype=np.uint64
    )

    def compare_pairwise(df: DataFrame, is_host: str = "true") -> DataFrame:
        find_edges = partial(
            _spanning_edges, pivots=pivot_values, max_distance=max_distance
        )
        return in_tiles(df, ["fingerprint"], slice_rows, is_host=is_host).mapInArrow(
            find_edges, "one long, other long"
        )

    hot_buckets = materialize(
        bucketed.groupBy("bucket")
        .count()
        .filter(F.col("count") > _SLICES_PER_CLUSTER * slice_rows)
    )
    if hot_buckets.isEmpty():
        return compare_pairwise(bucketed)
    centres = materialize(
        clouds.compute_bucket_centres(
            lookup_join(bucketed, hot_buckets, "bucket", "left_semi")
        )
    )
    depth = F.expr(
        f"coalesce({clouds.cloud_radius(max_distance)} - bit_count(fingerprint ^ centre), -1)"
    )
    with_depth = lookup_join(bucketed, centres, "bucket", "left").withColumn(
        "depth", depth
    )
    # Only members near the boundary of a dense cluster can be within `max_distance` of a fingerprint outside it.
    outer_edges = compare_pairwise(
        with_depth.filter(F.col("depth") < max_distance), is_host="depth < 0"
    )
    return outer_edges.unionByName(
        clouds.find_edges_within_distance(with_depth.filter("depth >= 0"), max_distance)
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, pivots: int, slice_rows: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "a shingle has at least one word, and a distance lies between 0 and 31 bits"
        )
    hashed_docs = materialize(_compute_fingerprints(docs, shingle_words))
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = build_fingerprint_edges(fingerprints, max_distance, pivots, slice_rows)

    members = materialize(
        connected_components(edges)
        .toDF("fingerprint", "component")
        .join(fingerprints, "fingerprint")
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = lookup_join(members, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    clusters = fingerprints.join(labelled, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(component_id, first_id) AS component_id"
    )
    return lookup_join(hashed_docs, clusters, "fingerprint").select(
        "doc_id", "content", "fingerprint", "component_id"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    @F.arrow_udf("long")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                yield pa.array(
                    [
                        compute_simhash(text, shingle_words)
                        for text in texts.to_pylist()
                    ],
                    pa.int64(),
                )

    texts = docs.filter(F.isnotnull("doc_id")).select(
        "doc_id", sanitized_text().alias("text")
    )
    return repartition_for_parallelism(texts, "doc_id").select(
        "doc_id",
        F.xxhash64("text").alias("content"),
        simhash_udf(F.col("text").cast("binary")).alias("fingerprint"),
    )


def _spanning_edges(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each fingerprint to its component's root within the tile, preserving connectivity."""
    for batch in rebatch_by_tile(batches):
        signed = batch["fingerprint"].to_numpy()
        unsigned = signed.view(np.uint64)
        distance_table = np.bitwise_count(pivots[:, None] ^ unsigned).astype(np.int8)
        roots = np.arange(len(batch))
        for left, right in iter_candidate_pairs(batch):
            for pivot_distances in distance_table:
                candidates = np.flatnonzero(
                    np.abs(pivot_distances[left] - pivot_distances[right])
                    <= max_distance
                )
                left, right = left[candidates], right[candidates]
            is_match = (
                np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
            )
            union_edges(roots, left[is_match], right[is_match])
        has_parent = roots != np.arange(len(batch))
        yield pa.record_batch(
            [signed[has_parent], signed[roots[has_parent]]], ["one", "other"]
        )
