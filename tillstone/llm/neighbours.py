"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

The two halves of a vector are quantised separately, so K centroids per half give K^2 cells (Babenko
and Lempitsky, "The inverted multi-index", 2012). A query uses a heap to probe cells in order of the
summed distances to their two centroids, and the entries of those cells are reranked by their exact
inner product.

The required search depth depends on the data. It is calibrated by answering a sample of the queries
by brute force and choosing the number of entries to visit that reaches the target recall.

The cells are concatenated and split into equal-sized blocks to handle skew: small cells share a task
and a hot cell is spread over many. A query is routed only to the blocks that contain its cells.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.llm import arrays
from tillstone.llm.frames import bounded_sample
from tillstone.llm.vectors import (
    as_matrix,
    inner_products,
    is_valid_vector,
    max_dimensions,
)
from tillstone.operators.joins import lookup_join
from tillstone.runtime.scratch import materialize
from tillstone.runtime.sizing import repartition_for_parallelism

_ROWS_PER_CELL = 16
_KMEANS_ITERATIONS = 12
# Rows per matrix multiplication, and the approximate number of queries a task runs against its block.
_ROWS_PER_BATCH = 256
_QUERIES_PER_TASK = 4096
# Upper bound on a fixed-point distance, low enough that summing several does not overflow 64 bits.
_MAX_DISTANCE = 2**60

_HITS_SCHEMA = "query_id long, vec_id long, cell int, score double"


@dataclass(frozen=True)
class Quantizer:
    """Centroids for the two vector halves. Cell `i * K + j` pairs centroid `i` of `first` with `j` of `second`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int, seed: int) -> "Quantizer":
        halves = np.hsplit(sample, [sample.shape[1] // 2])
        return cls(
            *(
                _kmeans(half, num_centroids, np.random.default_rng(seed))
                for half in halves
            )
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        left, right = np.hsplit(vectors, [self.first.shape[1]])
        return (
            _nearest_centroids(left, self.first) * len(self.second)
            + _nearest_centroids(right, self.second)
        ).astype(np.int32)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first, using the negated inner product as the distance to a centroid.

        The heap pairs each first-half centroid with its nearest unvisited second-half centroid. Each item
        packs the summed distance and the cell id into one integer, so advancing it takes a single addition.
        """
        left, right = np.split(query, [self.first.shape[1]])
        width = len(self.second)
        num_cells = len(self.first) * len(self.second)
        distances = (
            _to_fixed_point(
                -np.concatenate([self.first @ left, self.second @ right]),
                _MAX_DISTANCE // num_cells,
            )
            * num_cells
        )
        row_keys = distances[:-width] + np.arange(0, num_cells, width)
        column_keys = np.sort(distances[-width:] + np.arange(width))
        increments = np.diff(column_keys, append=4 * _MAX_DISTANCE)[
            np.argsort(column_keys % width)
        ].tolist()
        heap = np.sort(row_keys + column_keys[0]).tolist()
        for _ in range(num_cells):
            nearest = heap[0]
            yield nearest % num_cells
            heapq.heapreplace(heap, nearest + increments[nearest % width])


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: materialized `entries` (each valid vector and its `cell`) and per-cell row counts."""

    quantizer: Quantizer
    entries: DataFrame
    cell_sizes: np.ndarray


def build_index(
    vectors: DataFrame,
    sample_rows: int = 16384,
    max_centroids: int = 256,
    seed: int = 1,
) -> MultiIndex:
    """Build an index over `vec_id` and `embedding`, fitting centroids on at most `sample_rows` rows.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or non-finite
    component. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are
    zero-padded, and extra columns are ignored.
    """
    valid_df = materialize(_filter_valid_vectors(vectors))
    sample = bounded_sample(valid_df, "vec_id", sample_rows, seed).toArrow()[
        "embedding"
    ]
    num_centroids = min(
        math.isqrt(valid_df.count() // _ROWS_PER_CELL) + 1, max_centroids
    )
    quantizer = Quantizer.fit(
        as_matrix(sample, max_dimensions(valid_df)), num_centroids, seed
    )

    @F.arrow_udf("int")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(quantizer.cells_of(as_matrix(embeddings, quantizer.dimensions)))

    entries = materialize(valid_df.withColumn("cell", assign_cells("embedding")))
    cell_sizes = np.zeros(num_centroids**2, np.int64)
    for cell, size in entries.groupBy("cell").count().collect():
        cell_sizes[cell] = size
    return MultiIndex(quantizer, entries, cell_sizes)


def nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    test_queries: int = 256,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours: `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Queries have `vec_id` and `embedding` and are cleaned as in `build_index`. Self-matches are excluded,
    ties are broken by the smaller id, and all candidates are returned if there are fewer than `k`. The
    search depth is calibrated to reach `recall` against brute force on at most `test_queries` queries.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and the recall above 0 and at most 1")
    queries = materialize(_filter_valid_vectors(queries))
    num_visits = _estimate_visits_for_recall(
        index,
        bounded_sample(queries, "vec_id", test_queries, seed=1).toArrow(),
        k,
        recall,
    )
    block_rows = _balanced_block_size(index, block_rows)
    probes, entries = _assign_query_groups(
        materialize(_build_probes(index, queries, num_visits, block_rows)),
        _blocks(index, block_rows),
    )
    dimensions = index.quantizer.dimensions

    def rerank(group_probes: pa.Table, block: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [_empty_hits(), *_rerank(group_probes, block, dimensions, k)]
        )

    hits = (
        probes.groupBy("block", "group")
        .cogroup(entries.groupBy("block", "group"))
        .applyInArrow(rerank, _HITS_SCHEMA)
    )
    return _rank_hits(hits, k).select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: MultiIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    test_queries: int = 256,
) -> float:
    """Return the recall of `results`, measured against brute force on a fresh sample of the queries."""
    query_sample = bounded_sample(
        materialize(_filter_valid_vectors(queries)), "vec_id", test_queries, seed=2
    ).toArrow()
    joined_df = (
        _brute_force_knn(index, query_sample, k)
        .drop("rank")
        .join(results, ["query_id", "vec_id"], "left")
    )
    return joined_df.agg(
        F.coalesce(F.avg(F.isnotnull("rank").cast("int")), F.lit(1.0))
    ).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(F.isnotnull("vec_id") & is_valid_vector("embedding"))
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _to_fixed_point(values: np.ndarray, bound: int) -> np.ndarray:
    """Scale the values proportionally to integers in the range `[-bound, bound]`."""
    values = np.nan_to_num(values)
    return (values / (np.abs(values).max() or 1) * bound).astype(np.int64)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin(
        np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T, axis=1
    )


def _kmeans(sample: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Run Lloyd's algorithm on the distinct vectors, so a heavily duplicated vector takes only one centroid."""
    sample = (
        np.unique(sample, axis=0) if len(sample) else np.zeros((1, sample.shape[1]))
    )
    centroids = sample[np.resize(rng.permutation(len(sample)), count)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(sample, centroids)
        cluster_sizes = np.bincount(assignments, minlength=count)[:, None]
        sums = np.stack(
            [np.bincount(assignments, column, count) for column in sample.T], axis=1
        )
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _brute_force_knn(index: MultiIndex, query_sample: pa.Table, k: int) -> DataFrame:
    """Compute the exact neighbours of a bounded set of queries in one full scan of the index."""
    dimensions = index.quantizer.dimensions
    query_ids = query_sample["vec_id"].to_numpy()
    queries = as_matrix(query_sample["embedding"], dimensions)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = as_matrix(batch["embedding"], dimensions)
            yield from _select_top_k(
                queries @ vectors.T, query_ids, queries, batch, vectors, k
            ).to_batches()

    return _rank_hits(index.entries.mapInArrow(scan, _HITS_SCHEMA), k)


def _estimate_visits_for_recall(
    index: MultiIndex, query_sample: pa.Table, k: int, recall: float
) -> int:
    """Estimate from the sampled queries how many entries a query must visit to reach the target recall."""
    true_cells = dict(
        _brute_force_knn(index, query_sample, k)
        .groupBy("query_id")
        .agg(F.collect_list("cell"))
        .collect()
    )
    required_visits = []
    for query_id, query in zip(
        query_sample["vec_id"].to_pylist(),
        as_matrix(query_sample["embedding"], index.quantizer.dimensions),
    ):
        order = np.fromiter(index.quantizer.traverse(query), np.int64)
        visits_before_cell = arrays.lengths_to_offsets(index.cell_sizes[order])[
            np.argsort(order)
        ]
        required_visits += (
            visits_before_cell[true_cells.get(query_id, [])] + 1
        ).tolist()
    return max(int(np.quantile(required_visits or [0], recall, method="higher")), k + 1)


def _balanced_block_size(index: MultiIndex, max_block_rows: int) -> int:
    """Choose a block size that keeps the blocks evenly sized and gives every core at least one."""
    total_rows = max(int(index.cell_sizes.sum()), 1)
    return math.ceil(
        total_rows
        / max(
            math.ceil(total_rows / max_block_rows),
            index.entries.sparkSession.sparkContext.defaultParallelism,
        )
    )


def _blocks(index: MultiIndex, block_rows: int) -> DataFrame:
    """Assign each entry a `block` by hashing its id to a position within its cell's row range."""
    sizes = index.cell_sizes
    starts = arrays.lengths_to_offsets(index.cell_sizes)

    @F.arrow_udf("long")
    def assign_blocks(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            (starts[cells.to_numpy()] + hashes.to_numpy() % sizes[cells.to_numpy()])
            // block_rows
        )

    return index.entries.withColumn(
        "block", assign_blocks("cell", F.xxhash64("vec_id"))
    )


def _build_probes(
    index: MultiIndex, queries: DataFrame, num_visits: int, block_rows: int
) -> DataFrame:
    """Return one row per query and `block`, listing the `cells` to probe in that block."""
    quantizer = index.quantizer
    sizes = index.cell_sizes.tolist()
    starts = arrays.lengths_to_offsets(index.cell_sizes)

    def iter_probed_cells(query: np.ndarray) -> Iterator[int]:
        visited_rows = 0
        for cell in quantizer.traverse(query):
            if sizes[cell]:
                yield cell
            if (visited_rows := visited_rows + sizes[cell]) >= num_visits:
                return

    def group_cells_by_block(query: np.ndarray) -> list[dict]:
        cells = np.sort(np.fromiter(iter_probed_cells(query), np.int32))
        first_blocks = starts[cells] // block_rows
        blocks_per_cell = (starts[cells + 1] - 1) // block_rows - first_blocks + 1
        blocks, block_offsets = np.unique(
            arrays.concat_ranges(first_blocks, blocks_per_cell), return_index=True
        )
        cell_lists = np.split(np.repeat(cells, blocks_per_cell), block_offsets[1:])
        return [
            {"block": block, "cells": block_cells}
            for block, block_cells in zip(blocks.tolist(), cell_lists)
        ]

    @F.arrow_udf("array<struct<block: long, cells: array<int>>>")
    def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return_type = pa.list_(
            pa.struct({"block": pa.int64(), "cells": pa.list_(pa.int32())})
        )
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                query_batch = as_matrix(
                    batch[start : start + _ROWS_PER_BATCH], quantizer.dimensions
                )
                yield pa.array(
                    [group_cells_by_block(query) for query in query_batch], return_type
                )

    repartitioned_df = repartition_for_parallelism(queries, "vec_id")
    return repartitioned_df.select(
        F.col("vec_id").alias("query_id"),
        "embedding",
        F.inline(route_queries("embedding")),
    )


def _assign_query_groups(
    probes: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt each block's queries into task-sized groups, and replicate its entries once per `group`."""
    group_counts = materialize(
        probes.groupBy("block").agg(
            F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("groups")
        )
    )
    salted_probes = lookup_join(probes, group_counts, "block").withColumn(
        "group", F.pmod(F.xxhash64("query_id"), "groups")
    )
    replicated_entries = lookup_join(entries, group_counts, "block").withColumn(
        "group", F.expr("explode(sequence(0L, groups - 1))")
    )
    return salted_probes.drop("groups"), replicated_entries.drop("groups")


def _rerank(
    probes: pa.Table, block: pa.Table, dimensions: int, k: int
) -> Iterator[pa.Table]:
    """Score each cell of a block against the queries that probe it, and keep the top `k` hits per query."""
    if not len(block):
        return
    block = block.sort_by("cell")
    vectors = as_matrix(block["embedding"], dimensions)
    cells = block["cell"].to_numpy()
    for batch in probes.combine_chunks().to_batches(_ROWS_PER_BATCH):
        queries = as_matrix(batch["embedding"], dimensions)
        probed_cells = batch["cells"].flatten().to_numpy()
        order = np.argsort(probed_cells)
        probed_cells = probed_cells[order]
        probe_rows = np.repeat(np.arange(len(batch)), batch["cells"].value_lengths())[
            order
        ]
        scores = np.full((len(batch), len(block)), -np.inf)
        for start, end in pairwise(arrays.run_offsets(cells)):
            query_rows = probe_rows[
                probed_cells.searchsorted(cells[start]) : probed_cells.searchsorted(
                    cells[start], "right"
                )
            ]
            scores[query_rows, start:end] = queries[query_rows] @ vectors[start:end].T
        yield _select_top_k(
            scores, batch["query_id"].to_numpy(), queries, block, vectors, k
        )


def _select_top_k(
    scores: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    entries: pa.Table | pa.RecordBatch,
    vectors: np.ndarray,
    k: int,
) -> pa.Table:
    """Select the top `k` per query, exactly rescoring all candidates above or within rounding error of the cutoff."""
    entry_ids = entries["vec_id"].to_numpy()
    scores[query_ids[:, None] == entry_ids] = -np.inf
    kth = max(len(entry_ids) - k, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    threshold = np.maximum(
        np.partition(scores, kth, axis=1)[:, kth] - tolerance, np.finfo(float).min
    )
    rows, columns = np.nonzero(scores >= threshold[:, None])
    exact_scores = inner_products(queries, rows, vectors, columns)
    order = np.lexsort((entry_ids[columns], -exact_scores, rows))
    top_k = order[np.arange(len(rows)) - rows.searchsorted(rows) < k]
    values = [
        query_ids[rows[top_k]],
        entry_ids[columns[top_k]],
        entries["cell"].to_numpy()[columns[top_k]],
        exact_scores[top_k],
    ]
    return pa.table(values, schema=_empty_hits().schema)


def _empty_hits() -> pa.Table:
    return pa.schema(
        {"query_id": "int64", "vec_id": "int64", "cell": "int32", "score": "double"}
    ).empty_table()


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
