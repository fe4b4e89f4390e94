"""Partition buckets into bounded-size tiles for pairwise comparison.

A bucket that exceeds the slice size is hash-partitioned into slices, and each pair of slices (including
a slice with itself) forms a tile. Every pair of rows is therefore compared in exactly one tile, and a
hot bucket is spread over many tasks. Tasks emit small per-row results, never the compared pairs.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm.arrays import (
    split_by_size,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tillstone.operators.joins import lookup_join
from tillstone.runtime.scratch import materialize

TILE_KEY = ("bucket", "low_slice", "high_slice")
_PAIR_BATCH_SIZE = 2**16
_INITIAL_CANDIDATES_PER_ROW = 8
# A prime larger than any tile, so striding by it visits each of a row's candidates once, in scattered order.
_STRIDE = 2**31 - 1


def in_tiles(
    rows: DataFrame,
    key: Sequence[str],
    slice_rows: int,
    weight: str = "1",
    is_host: str = "true",
    may_be_large: DataFrame | None = None,
) -> DataFrame:
    """Repartition `rows` by tile and sort each tile by the unique `key`. Requires a long `bucket` column.

    `weight` is a SQL expression for how many rows a large row counts as. `is_host` is a SQL predicate for
    rows that must be compared with all others; the rest (guests) go in slices paired only with host slices.
    To skip counting buckets known to be small, pass the rows of the remaining buckets as `may_be_large`.
    """
    bucket_sizes = (
        (rows if may_be_large is None else may_be_large)
        .groupBy("bucket")
        .agg(
            F.expr(f"sum({weight}) AS total"),
            F.expr(f"sum(if({is_host}, {weight}, 0)) AS hosts"),
        )
    )
    large_buckets = bucket_sizes.filter(F.col("total") > slice_rows).selectExpr(
        "bucket",
        f"int(ceil(hosts / {slice_rows})) AS host_slices",
        f"int(ceil((total - hosts) / {slice_rows})) AS guest_slices",
    )
    key_hash = f"xxhash64({', '.join(key)})"
    slice_id = f"if({is_host}, pmod({key_hash}, host_slices), host_slices + pmod({key_hash}, guest_slices))"
    num_paired_slices = f"host_slices + if({is_host}, guest_slices, 0)"
    with_slice_counts = lookup_join(
        rows, materialize(large_buckets), "bucket", "left"
    ).filter("host_slices IS DISTINCT FROM 0")
    replicated = with_slice_counts.selectExpr(
        *rows.columns,
        f"int(coalesce({slice_id}, 0)) AS slice",
        f"explode(sequence(0, coalesce({num_paired_slices}, 1) - 1)) AS partner",
    )
    tiled = replicated.selectExpr(
        "*",
        "least(slice, partner) AS low_slice",
        "greatest(slice, partner) AS high_slice",
    )
    return (
        tiled.drop("partner")
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, *key)
    )


def rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's input so that no tile spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = tile_offsets(batch)[-2]
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending


def tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each tile in the batch, followed by the batch length."""
    return run_offsets(*(batch[name].to_numpy() for name in TILE_KEY))


def iter_candidate_pairs(
    batch: pa.RecordBatch, is_done: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (later, earlier) row indices of each candidate pair in the batch's tiles once, in bounded chunks.

    Each row is paired with earlier rows in rounds of increasing size. Rows that the caller flags in
    `is_done` are skipped in subsequent rounds, so a search for one match exits early in a dense tile.
    """
    offsets = tile_offsets(batch)
    tile_start = np.repeat(offsets[:-1], np.diff(offsets))
    rows = np.arange(len(batch))
    is_low, is_high = (
        batch["slice"].to_numpy() == batch[side].to_numpy() for side in TILE_KEY[1:]
    )
    # List high-slice rows before low-slice rows, so that each row's earlier candidates form a contiguous range.
    candidates = np.flatnonzero(np.r_[is_high, is_low]) % len(batch)
    positions = lengths_to_offsets(np.r_[is_high, is_low])
    opposite_offset = np.where(is_low, 0, len(batch))
    candidate_starts = positions[opposite_offset + tile_start]
    candidate_counts = positions[opposite_offset + rows] - candidate_starts

    num_visited = 0
    while len(
        rows := rows[
            (candidate_counts[rows] > num_visited)
            & (True if is_done is None else ~is_done[rows])
        ]
    ):
        pair_counts = np.minimum(
            candidate_counts[rows] - num_visited,
            num_visited + _INITIAL_CANDIDATES_PER_ROW,
        )
        for start, end in split_by_size(pair_counts, _PAIR_BATCH_SIZE):
            later_rows = np.repeat(rows[start:end], pair_counts[start:end])
            steps = concat_ranges(
                np.full(end - start, num_visited), pair_counts[start:end]
            )
            yield later_rows, candidates[
                candidate_starts[later_rows]
                + steps * _STRIDE % candidate_counts[later_rows]
            ]
        num_visited = 2 * num_visited + _INITIAL_CANDIDATES_PER_ROW


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges into a union-find forest in place. `roots` maps each row to the smallest row in its component."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
