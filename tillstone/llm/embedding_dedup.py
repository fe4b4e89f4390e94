"""Near-duplicate detection for embeddings using binary quantization with error bounds.

Each unit vector is randomly rotated and quantized to the signs of its components. The code is stored
with a correction factor, the cosine between the code and the vector. The inner product of a code
with another vector, divided by that factor, is an unbiased estimate of the two vectors' cosine, with
a known confidence bound (Gao and Long, "RaBitQ", 2024). Only the pairs whose bound reaches the
threshold are verified with the exact cosine.

Vectors with the same label are compared in tiles. If a label is so large that tiling would replicate
each vector more often than random-hyperplane LSH, the label is first bucketed by LSH bands.

LSH cannot split a dense cluster of near duplicates. Its centroid is estimated from a sample, and all
vectors within half the threshold angle of it form a core. Members of a core are guaranteed to match
each other, so their links are simply counted and they are compared only with vectors outside the core.
The links do not depend on the choice of centroids; the sample affects only performance.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm import arrays
from tillstone.llm.frames import bounded_sample, digest_128
from tillstone.llm.tiles import in_tiles, tile_offsets, union_edges, rebatch_by_tile
from tillstone.llm.vectors import (
    as_matrix,
    inner_products,
    is_valid_vector,
    max_dimensions,
)
from tillstone.operators.components import connected_components
from tillstone.operators.joins import lookup_join
from tillstone.runtime.scratch import materialize

_MAX_BAND_BITS = 30
_QUERIES_PER_BATCH = 256
_DENSITY_THRESHOLD = 0.1
_SAMPLE_SIZE = 2048
# Exceeds the floating-point error of any cosine computed in this module.
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Coder:
    """Binary quantizer holding the random rotation for the codes and the hyperplanes for each LSH band."""

    rotation: np.ndarray
    planes: np.ndarray

    @classmethod
    def random(
        cls, dimensions: int, num_bands: int, bits_per_band: int, seed: int
    ) -> "Coder":
        rng = np.random.default_rng(seed)
        q, r = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
        # Without the sign correction, QR decomposition would not sample rotations uniformly.
        return cls(
            q * np.sign(np.diag(r)),
            rng.normal(size=(num_bands, dimensions, bits_per_band)),
        )

    def scaled(self, embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors and their norms, scaled by a power of two to avoid overflow or underflow when squaring."""
        vectors = as_matrix(embeddings, len(self.rotation))
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        indices = np.arange(len(vectors))
        return vectors, np.sqrt(inner_products(vectors, indices, vectors, indices))

    def directions(self, embeddings: pa.Array) -> np.ndarray:
        """Return the vectors normalized to unit length."""
        vectors, norms = self.scaled(embeddings)
        return vectors / norms[:, None]

    def encode(self, embeddings: pa.Array) -> pa.Array:
        """Return each vector's binary `code`, correction `factor` and LSH band `keys`."""
        vectors, norms = self.scaled(embeddings)
        rotated = vectors @ self.rotation / norms[:, None]
        codes = np.packbits(rotated > 0, axis=1)
        keys = np.stack(
            [
                (vectors @ band > 0) @ (1 << np.arange(band.shape[1]))
                for band in self.planes
            ],
            axis=1,
        )
        row_offsets = np.arange(len(vectors) + 1)
        fields = {
            "code": arrays.binary_array(codes.ravel(), row_offsets * codes.shape[1]),
            "factor": pa.array(
                np.abs(rotated).sum(axis=1) / math.sqrt(len(self.rotation))
            ),
            "keys": arrays.list_array(
                keys.astype(np.int32).ravel(), row_offsets * keys.shape[1]
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def estimators(self, codes: pa.Array, factors: np.ndarray) -> np.ndarray:
        """Decode each code into a vector whose inner product with a unit vector estimates their cosine."""
        dimensions = len(self.rotation)
        bits = np.unpackbits(
            arrays.to_bytes_and_offsets(codes)[0].reshape(len(codes), -1),
            axis=1,
            count=dimensions,
        )
        return (
            (2.0 * bits - 1)
            @ self.rotation.T
            / (math.sqrt(dimensions) * factors[:, None])
        )


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    miss_chance: float = 1e-6,
    slice_rows: int = 2048,
    seed: int = 1,
) -> DataFrame:
    """Cluster vectors by linking pairs with the same `label` and an `embedding` cosine of at least `threshold`.

    Returns each row's `vec_id`, `n_links` (number of linked vectors), `component_id` (smallest id in its
    connected component) and `kept` (whether the row has that id). Pairs below the threshold are never linked.
    At any input size, a pair exactly at the threshold is missed with probability at most `miss_chance`,
    and more similar pairs are missed less often.

    A vector has no links if it or its label is null, if it is zero, or if it has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest label
    and vector. Rows with a null id are dropped, and extra columns are ignored.
    """
    if not 0 < threshold < 1 or not 0 < miss_chance < 1:
        raise ValueError(
            "both the cosine threshold and the chance of a miss lie between 0 and 1"
        )
    rows = vectors.filter(F.isnotnull("vec_id")).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    rows = rows.agg(F.min(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*"
    )
    is_linkable = F.isnotnull("label") & is_valid_vector("embedding")
    rows = materialize(
        rows.select(
            "*", is_linkable.alias("linkable"), *digest_128("label", "embedding")
        )
    )

    nodes = rows.filter("linkable").groupBy(
        "label", "embedding", "digest", "digest_2", "linkable"
    )
    nodes = materialize(
        nodes.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    links = materialize(
        _build_local_components(nodes, threshold, miss_chance, slice_rows, seed)
    )
    components = connected_components(
        links.filter("node != root").select("node", "root")
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    node_clusters = (
        nodes.drop("label", "embedding")
        .join(degrees, "node", "left")
        .join(components, "node", "left")
    )

    members = lookup_join(
        rows.drop("label", "embedding"),
        node_clusters,
        ["digest", "digest_2", "linkable"],
        "left",
    )
    return members.selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
        "vec_id = component_id AS kept",
    )


def choose_bands(
    max_label_size: int, threshold: float, miss_chance: float, slice_rows: int
) -> tuple[int, int]:
    """Return the band count and bits per band that minimize replication. One band of zero bits disables LSH."""
    collision_prob = 1 - math.acos(threshold) / math.pi
    options = [(1, 0)] + [
        (math.ceil(math.log(miss_chance) / math.log1p(-(collision_prob**bits))), bits)
        for bits in range(1, _MAX_BAND_BITS + 1)
    ]
    return min(
        options,
        key=lambda option: option[0]
        * max(max_label_size / 2 ** option[1] / slice_rows, 1),
    )


def estimate_lower_bounds(
    factors: np.ndarray, dimensions: int, threshold: float, miss_chance: float
) -> np.ndarray:
    """Return a lower bound, per code, on the estimated cosine of a pair at or above the threshold.

    The bound fails with probability at most `miss_chance`. The estimation error is the product of the
    components of the code and the query orthogonal to the encoded vector, and the cosine between those
    components. The random rotation distributes that cosine like one coordinate of a random unit vector.
    """
    max_cosine = min(math.sqrt(2 * math.log(1 / miss_chance) / (dimensions - 1)), 1)
    orthogonal_norms = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
    return (
        threshold
        - orthogonal_norms * math.sqrt(1 - threshold**2) * max_cosine
        - _ROUNDING_TOLERANCE
    )


def find_core_centroids(
    unit_vectors: np.ndarray, threshold: float, min_members: float
) -> np.ndarray:
    """Return centroids of dense clusters of at least `min_members` vectors, spaced so that no link joins two cores."""
    is_similar = unit_vectors @ unit_vectors.T >= threshold
    neighbour_counts = is_similar.sum(axis=1)
    centroids = unit_vectors[:0]
    for row in np.argsort(-neighbour_counts, kind="stable")[
        : np.count_nonzero(neighbour_counts >= min_members)
    ]:
        vector_sum = is_similar[row] @ unit_vectors
        centroid = vector_sum / np.linalg.norm(vector_sum)
        if (
            centroids @ centroid
            < math.cos(2 * math.acos(threshold)) - _ROUNDING_TOLERANCE
        ).all():
            centroids = np.vstack([centroids, centroid])
    return centroids


def _build_local_components(
    nodes: DataFrame, threshold: float, miss_chance: float, slice_rows: int, seed: int
) -> DataFrame:
    """Return each `node`'s number of `links` and local component `root` within each tile or core."""
    max_label_size, num_nodes = (
        nodes.groupBy("label")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .fillna(1)
        .first()
    )
    # LSH and the confidence bound can each miss a pair, so split the miss probability evenly between them.
    coder = Coder.random(
        max_dimensions(nodes),
        *choose_bands(max_label_size, threshold, miss_chance / 2, slice_rows),
        seed
    )
    sample = coder.directions(
        bounded_sample(nodes, "node", _SAMPLE_SIZE, seed).toArrow()["embedding"]
    )
    centroids = find_core_centroids(
        sample, threshold, max(slice_rows * len(sample) / num_nodes, 2)
    )

    @F.arrow_udf("long")
    def assign_core(embeddings: pa.Array) -> pa.Array:
        """Return each vector's 1-based core id, or 0 if it is in no core. Cores do not overlap."""
        is_in_core = (
            coder.directions(embeddings) @ centroids.T
            >= math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
        )
        return pa.array(is_in_core @ np.arange(1, len(centroids) + 1))

    @F.arrow_udf("code binary, factor double, keys array<int>")
    def encode(embeddings: pa.Array) -> pa.Array:
        return coder.encode(embeddings)

    coded = nodes.withColumns(
        {"label": F.xxhash64("label"), "coded": encode("embedding")}
    )
    coded = coded.select("node", "copies", "label", "embedding", "coded.*")
    coded = materialize(coded.withColumn("core", assign_core("embedding")))
    banded = coded.select("*", F.posexplode("keys").alias("band", "key"))
    bucketed = banded.withColumn("bucket", F.xxhash64("label", "band", "key")).drop(
        "key"
    )
    cluster_tiles = partial(
        _cluster_tiles, coder=coder, threshold=threshold, miss_chance=miss_chance / 2
    )
    tiles = in_tiles(bucketed, ["node"], slice_rows, is_host="core = 0")
    return tiles.mapInArrow(
        cluster_tiles, "node long, root long, links long"
    ).unionByName(_links_within_cores(coded))


def _links_within_cores(coded: DataFrame) -> DataFrame:
    members = coded.filter("core > 0").select("label", "core", "node", "copies")
    cores = members.groupBy("label", "core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    return lookup_join(members, materialize(cores), ["label", "core"]).selectExpr(
        "node", "root", "size - copies AS links"
    )


def _cluster_tiles(
    batches: Iterable[pa.RecordBatch],
    coder: Coder,
    threshold: float,
    miss_chance: float,
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_tile(batches):
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        roots = np.arange(len(batch))
        link_counts = np.zeros(len(batch), np.int64)
        for start, end in pairwise(tile_offsets(batch)):
            for left, right in _find_similar_pairs(
                batch[start:end], coder, threshold, miss_chance
            ):
                union_edges(roots, start + left, start + right)
                np.add.at(link_counts, start + left, copies[start + right])
                np.add.at(link_counts, start + right, copies[start + left])
        yield pa.record_batch(
            [nodes, nodes[roots], link_counts], ["node", "root", "links"]
        ).filter(link_counts > 0)


def _find_similar_pairs(
    tile: pa.RecordBatch, coder: Coder, threshold: float, miss_chance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the similar pairs between the tile's two slices, skipping those that share a core or an earlier band."""
    if len(tile) < 2:
        return
    vectors, norms = coder.scaled(tile["embedding"])
    factors, slices, labels, cores = (
        tile[name].to_numpy() for name in ("factor", "slice", "label", "core")
    )
    low_slice, high_slice, band = (
        tile[name][0].as_py() for name in ("low_slice", "high_slice", "band")
    )
    earlier_keys = tile["keys"].flatten().to_numpy().reshape(len(tile), -1)[:, :band]
    code_rows = np.flatnonzero(slices == low_slice)
    query_rows = np.flatnonzero(slices == high_slice)
    estimators = coder.estimators(tile["code"], factors)[code_rows]
    lower_bounds = estimate_lower_bounds(
        factors[code_rows], vectors.shape[1], threshold, miss_chance
    )

    for start in range(0, len(query_rows), _QUERIES_PER_BATCH):
        query_batch = query_rows[start : start + _QUERIES_PER_BATCH]
        rows, columns = np.nonzero(
            vectors[query_batch] / norms[query_batch, None] @ estimators.T
            >= lower_bounds
        )
        left = query_batch[rows]
        right = code_rows[columns]
        is_candidate = ((low_slice != high_slice) | (left > right)) & (
            labels[left] == labels[right]
        )
        is_candidate &= (cores[left] == 0) | (cores[right] == 0)
        for keys in earlier_keys.T:
            is_candidate &= keys[left] != keys[right]
        left = left[is_candidate]
        right = right[is_candidate]
        is_similar = _meets_cosine_threshold(vectors, norms, left, right, threshold)
        yield left[is_similar], right[is_similar]


def _meets_cosine_threshold(
    vectors: np.ndarray,
    norms: np.ndarray,
    one: np.ndarray,
    other: np.ndarray,
    limit: float,
) -> np.ndarray:
    """Return whether the exact cosine of each pair is at least `limit`.

    In a dense cluster the pairs fill most of a small matrix, so a single matrix product is much faster.
    Pairs within rounding error of the limit are recomputed individually, so both paths give the same result.
    """
    row_mask, column_mask = (
        np.bincount(indices, minlength=len(vectors)) > 0 for indices in (one, other)
    )
    norm_products = norms[one] * norms[other]
    cosines = np.full(len(one), limit)
    if len(one) >= _DENSITY_THRESHOLD * row_mask.sum() * column_mask.sum():
        dot_products = vectors[row_mask] @ vectors[column_mask].T
        cosines = (
            dot_products[
                (np.cumsum(row_mask) - 1)[one], (np.cumsum(column_mask) - 1)[other]
            ]
            / norm_products
        )
    borderline = np.flatnonzero(np.abs(cosines - limit) < _ROUNDING_TOLERANCE)
    cosines[borderline] = (
        inner_products(vectors, one[borderline], vectors, other[borderline])
        / norm_products[borderline]
    )
    return cosines >= limit
