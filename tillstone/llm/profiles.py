"""Compact bigram profiles that rule out most dissimilar pairs of lines without comparing their text.

A profile is a histogram of a line's hashed character bigrams. A substitution changes the counts by at
most four in total, and an insertion or deletion by at most three (Ukkonen, 1992).
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstone.llm import arrays
from tillstone.llm.tiles import in_tiles, iter_candidate_pairs, rebatch_by_tile

_COUNTER_BITS = 7
PROFILE_BYTES = 2**_COUNTER_BITS
# Counts for longer lines are scaled down to this length so that each fits in a byte.
_FULL_LENGTH = 2048
# A tile holds this many profiles for every full line it would otherwise hold.
_PROFILES_PER_LINE = 4


def compute_profiles(lines: pa.Array) -> pa.Array:
    """Return the binary bigram profile of each line. Lines must be non-empty."""
    profiles = [np.zeros(0, np.uint8)]
    for codes, offsets in map(arrays.code_points, arrays.iter_text_slices(lines)):
        lengths = np.diff(offsets)
        bins = arrays.bigram_hashes(codes, offsets, _COUNTER_BITS)
        bins = np.repeat(np.arange(len(lengths)) * PROFILE_BYTES, lengths) + bins
        counts = np.bincount(bins, minlength=len(lengths) * PROFILE_BYTES).reshape(
            -1, PROFILE_BYTES
        )
        long_rows = np.flatnonzero(lengths > _FULL_LENGTH)
        counts[long_rows] = counts[long_rows] * _FULL_LENGTH // lengths[long_rows, None]
        profiles.append(np.minimum(counts, 255).astype(np.uint8).ravel())
    return arrays.binary_array(
        np.concatenate(profiles), np.arange(len(lines) + 1) * PROFILE_BYTES
    )


class ProfileFilter:
    """Prefilters pairs of lines by row index. Passes every pair an `EditDistanceMatcher` with these limits accepts."""

    def __init__(
        self, profiles: pa.Array, lengths: np.ndarray, limit: int, percent: int
    ):
        self._counts = arrays.to_bytes_and_offsets(profiles)[0].reshape(
            -1, PROFILE_BYTES
        )
        self._lengths = lengths.astype(np.int64)
        self._limit = limit
        self._percent = percent

    def alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs that may be within their edit distance limit."""
        max_lengths = np.maximum(self._lengths[left], self._lengths[right])
        limits = np.maximum(max_lengths * self._percent // 100, self._limit)
        candidates = np.flatnonzero(
            np.abs(self._lengths[left] - self._lengths[right]) <= limits
        )
        max_lengths = max_lengths[candidates]
        thresholds = 4 * limits[candidates]
        # The slack from unequal lengths covers the error from unequal scales; rounding adds less than one per counter.
        thresholds = np.where(
            max_lengths > _FULL_LENGTH,
            thresholds * _FULL_LENGTH // max_lengths + PROFILE_BYTES,
            thresholds,
        )
        left_counts = self._counts.take(left[candidates], axis=0)
        right_counts = self._counts.take(right[candidates], axis=0)
        return candidates[
            (
                np.maximum(left_counts, right_counts)
                - np.minimum(left_counts, right_counts)
            ).sum(axis=1, dtype=np.uint16)
            <= thresholds
        ]


def find_candidates_in_buckets(
    members: DataFrame,
    key_cols: Sequence[str],
    slice_rows: int,
    crowd: int,
    limit: int,
    percent: int,
    may_be_large: DataFrame | None = None,
) -> DataFrame:
    """Pair each unresolved line (`number`, `chars`) with the `earlier` lines in its bucket that pass the filter.

    A line with more than `crowd` candidates in a tile instead gets a single row with its `bucket`,
    meaning it must still be compared with that whole bucket. `members` has `key_cols` plus `bucket`,
    `is_segment`, `is_settled`, `number`, `chars` and `profile`. For `may_be_large`, see `in_tiles`.
    """
    tiles = in_tiles(
        members,
        key_cols,
        _PROFILES_PER_LINE * slice_rows,
        is_host="is_segment",
        may_be_large=may_be_large,
    )
    compare = partial(_compare_profiles, crowd=crowd, limit=limit, percent=percent)
    return tiles.drop(*key_cols).mapInArrow(
        compare, "number long, chars int, earlier long, bucket long"
    )


def _compare_profiles(
    batches: Iterable[pa.RecordBatch], crowd: int, limit: int, percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_tile(batches):
        profile_filter = ProfileFilter(
            batch["profile"], batch["chars"].to_numpy(), limit, percent
        )
        is_segment, is_settled = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("is_segment", "is_settled")
        )
        is_done = is_settled.copy()
        match_counts = np.zeros(len(batch), np.int64)
        pairs = [np.zeros((2, 0), np.int64)]
        for candidate_pairs in map(np.array, iter_candidate_pairs(batch, is_done)):
            segment_pairs = candidate_pairs[:, is_segment[candidate_pairs].any(axis=0)]
            matches = segment_pairs[:, profile_filter.alike(*segment_pairs)]
            np.add.at(match_counts, matches[0], 1)
            is_done[matches[0]] = match_counts[matches[0]] > crowd
            pairs.append(matches[:, ~is_done[matches[0]]])
        pairs = np.concatenate(pairs, axis=1)
        (later, earlier), overflow_rows = pairs[:, ~is_done[pairs[0]]], np.flatnonzero(
            match_counts > crowd
        )
        lines = batch.select(["number", "chars"])
        column_names = ["number", "chars", "earlier", "bucket"]
        null_bucket, null_earlier = (
            pa.nulls(len(rows), pa.int64()) for rows in (later, overflow_rows)
        )
        yield pa.record_batch(
            [*lines.take(later).columns, batch["number"].take(earlier), null_bucket],
            column_names,
        )
        yield pa.record_batch(
            [
                *lines.take(overflow_rows).columns,
                null_earlier,
                batch["bucket"].take(overflow_rows),
            ],
            column_names,
        )
