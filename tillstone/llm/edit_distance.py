"""Vectorized edit distance threshold checks for pairs of lines."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillstone.llm import arrays

# The number of distance matrix columns computed for all pairs at once, enough to resolve nearly all of them.
_SHARED_COLUMNS = 16
_CHARS_PER_BATCH = 2**20
_DIAGONALS_PER_BATCH = 2**16
_MAX_WINDOW_WIDTH = 2**12
_GRAM_WIDTH = 4
_GRAM_HASH_BITS = 12
# Lines longer than this contain most of their language's n-grams, so they are also filtered on wider blocks.
_BLOCKING_THRESHOLD = 1024

BitVector = int | np.ndarray


class EditDistanceMatcher:
    """Checks whether pairs of non-empty lines, given by index, are within `limit` code point edits.

    A pair's threshold is the greater of `limit` and `percent` percent of the longer line's length.
    """

    def __init__(self, lines: pa.Array, limit: int, percent: int = 0):
        slices = [arrays.code_points(chunk) for chunk in arrays.iter_text_slices(lines)]
        padding = np.zeros(_MAX_WINDOW_WIDTH, np.uint32)
        padded = np.concatenate([padding, *(codes for codes, _ in slices), padding])
        self._codes = padded[_MAX_WINDOW_WIDTH:-_MAX_WINDOW_WIDTH]
        self._windows = sliding_window_view(padded, _MAX_WINDOW_WIDTH)
        self._lengths = np.concatenate([np.diff(offsets) for _, offsets in slices])
        self._starts = arrays.lengths_to_offsets(self._lengths)
        self._limit, self._percent = limit, percent

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs that are within their edit distance threshold."""
        longer = np.where(self._lengths[left] >= self._lengths[right], left, right)
        shorter = left + right - longer
        limits = np.maximum(self._lengths[longer] * self._percent // 100, self._limit)
        is_candidate = self._lengths[longer] - self._lengths[shorter] <= limits
        is_match = np.zeros(len(left), bool)

        pairs = np.flatnonzero(is_candidate & (limits == self._limit))
        for width, sketch in self._sketches.items():
            pairs = pairs[
                np.bitwise_count(sketch[left[pairs]] ^ sketch[right[pairs]])
                <= 2 * width * self._limit
            ]
        is_match[pairs] = self._within_band(longer[pairs], shorter[pairs])

        if len(pairs := np.flatnonzero(is_candidate & (limits > self._limit))):
            missing_counts = np.bitwise_count(
                self._gram_sets[longer[pairs]] & ~self._gram_sets[shorter[pairs]]
            )
            pairs = pairs[
                missing_counts.sum(axis=1, dtype=np.int64)
                <= _GRAM_WIDTH * limits[pairs]
            ]
            if len(
                long_indices := np.flatnonzero(
                    self._lengths[shorter[pairs]] > _BLOCKING_THRESHOLD
                )
            ):
                missing_counts = self._lost_blocks(
                    longer[pairs[long_indices]], shorter[pairs[long_indices]]
                )
                pairs = np.delete(
                    pairs, long_indices[missing_counts > limits[pairs[long_indices]]]
                )
            pairs = pairs[np.argsort(limits[pairs], kind="stable")]
            for start, end in arrays.split_by_size(
                2 * limits[pairs] + 1, _DIAGONALS_PER_BATCH
            ):
                chunk = pairs[start:end]
                is_match[chunk] = self._within_limits(
                    longer[chunk], shorter[chunk], limits[chunk]
                )
        return np.flatnonzero(is_match)

    def _slices(
        self, line_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the given lines in size-bounded chunks of (line indices, code points, offsets)."""
        for start, end in arrays.split_by_size(
            self._lengths[line_ids], arrays.SLICE_BYTES
        ):
            chunk = line_ids[start:end]
            lengths = self._lengths[line_ids[start:end]]
            yield chunk, self._codes[
                arrays.concat_ranges(self._starts[chunk], lengths)
            ], arrays.lengths_to_offsets(lengths)

    @cached_property
    def _sketches(self) -> dict[int, np.ndarray]:
        """N-gram parity sketches, keyed by width, for lines short enough that their threshold is `limit`."""
        sketches = {width: np.zeros(len(self._lengths), np.uint64) for width in (2, 1)}
        for chunk, codes, offsets in self._slices(
            np.flatnonzero(self._lengths * self._percent // 100 <= self._limit)
        ):
            for width, sketch in sketches.items():
                sketch[chunk] = _ngram_parities(codes, offsets, width)
        return sketches

    @cached_property
    def _blocks(self) -> tuple[np.ndarray, ...]:
        """Hashes of the long lines' disjoint blocks and bitmaps of all their block-width substrings, with offsets."""
        # Each line gets twice as many blocks as allowed edits, and one bitmap byte per character.
        width = max(50 // self._percent, 1)
        sizes = self._lengths * (self._lengths > _BLOCKING_THRESHOLD)
        blocks, bitmaps = [], []
        for chunk, codes, offsets in self._slices(np.flatnonzero(sizes)):
            hashes = arrays.window_hashes(codes, width)
            has_bit = np.zeros(8 * len(codes), bool)
            for start, size in zip(offsets.tolist(), sizes[chunk].tolist()):
                line_hashes = hashes[start : start + size - width + 1]
                has_bit[8 * start :][line_hashes.astype(np.int64) * size >> 29] = True
                blocks.append(line_hashes[::width].copy())
            bitmaps.append(np.packbits(has_bit, bitorder="little"))
        block_offsets = arrays.lengths_to_offsets(sizes // width)
        bitmap_offsets = arrays.lengths_to_offsets(sizes)
        return (
            np.concatenate(blocks),
            block_offsets,
            np.concatenate(bitmaps),
            bitmap_offsets,
        )

    def _lost_blocks(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Count the longer line's blocks that are missing from the shorter line. Each needs at least one edit."""
        blocks, block_offsets, bitmaps, bitmap_offsets = self._blocks
        counts = np.diff(block_offsets)[longer]
        missing_counts = []
        for start, end in arrays.split_by_size(counts, _DIAGONALS_PER_BATCH):
            hashes = blocks[
                arrays.concat_ranges(
                    block_offsets[longer[start:end]], counts[start:end]
                )
            ]
            shorter_ids = np.repeat(shorter[start:end], counts[start:end])
            bits = hashes * self._lengths[shorter_ids] >> 29
            is_missing = (
                ~bitmaps[bitmap_offsets[shorter_ids] + (bits >> 3)] >> (bits & 7) & 1
            )
            missing_counts.append(
                np.add.reduceat(
                    is_missing, arrays.lengths_to_offsets(counts[start:end])[:-1]
                )
            )
        return np.concatenate(missing_counts)

    @cached_property
    def _gram_sets(self) -> np.ndarray:
        """A bitmap of each line's n-gram hashes. One edit clears at most `_GRAM_WIDTH` bits."""
        bitmaps = []
        for start, end in arrays.split_by_size(
            self._lengths + 2**_GRAM_HASH_BITS, _CHARS_PER_BATCH
        ):
            codes = self._codes[self._starts[start] : self._starts[end]]
            hashes = arrays.window_hashes(codes, _GRAM_WIDTH) * np.uint32(0x9E3779B1)
            counts = np.maximum(self._lengths[start:end] - _GRAM_WIDTH + 1, 0)
            hashes = hashes[
                arrays.concat_ranges(
                    self._starts[start:end] - self._starts[start], counts
                )
            ]
            has_gram = np.zeros((end - start, 2**_GRAM_HASH_BITS), bool)
            row_starts = np.repeat(np.arange(end - start) << _GRAM_HASH_BITS, counts)
            has_gram.ravel()[row_starts + (hashes >> (32 - _GRAM_HASH_BITS))] = True
            bitmaps.append(np.packbits(has_gram, axis=1).view(np.uint64))
        return np.concatenate(bitmaps)

    def _within_limits(
        self, longer: np.ndarray, shorter: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Check pairs against limits of any size using Ukkonen's diagonal transition algorithm (1985).

        `furthest` holds the furthest-reaching position in the shorter line, by diagonal and pair, and
        each iteration allows one more edit. A pair is dropped once it is resolved, and a diagonal is
        pruned once no pair has enough edits left to reach its final diagonal from there.
        """
        is_match, pairs = np.zeros(len(limits), bool), np.arange(len(limits))
        length_diffs, start_diffs = (
            values[longer] - values[shorter] for values in (self._lengths, self._starts)
        )
        furthest, ends, edits_left, min_diagonal = (
            self._starts[shorter][None],
            self._starts[shorter + 1],
            limits,
            0,
        )
        while len(pairs):
            low = max(min_diagonal, (length_diffs - edits_left).min())
            high = min(
                min_diagonal + len(furthest) - 1, (length_diffs + edits_left).max()
            )
            diagonals = np.arange(low, high + 1)[:, None]
            max_pos = np.minimum(ends + length_diffs - diagonals, ends)
            furthest = np.minimum(
                furthest[low - min_diagonal : high - min_diagonal + 1], max_pos
            )
            col_pos = furthest.ravel()
            row_pos = (furthest + start_diffs + diagonals).ravel()
            runs = np.flatnonzero(self._at(col_pos) == self._at(row_pos))
            # Chance matches rarely extend past one character, so check the next one before scanning the full run.
            col_pos[runs] += 1
            runs = runs[self._at(col_pos[runs]) == self._at(row_pos[runs] + 1)]
            col_pos[runs] += self._equal_run(
                col_pos[runs],
                row_pos[runs] + 1,
                max_pos.ravel()[runs] - col_pos[runs],
                1,
            )
            furthest = np.minimum(col_pos.reshape(max_pos.shape), max_pos)
            is_match[pairs] = (length_diffs <= high) & (
                furthest[np.minimum(length_diffs, high) - low, np.arange(len(pairs))]
                == ends
            )

            if not (is_active := ~is_match[pairs] & (edits_left > 0)).all():
                pairs, length_diffs, start_diffs, ends, edits_left = (
                    values[is_active]
                    for values in (pairs, length_diffs, start_diffs, ends, edits_left)
                )
                furthest = furthest.compress(is_active, axis=1)
            previous = np.full((len(furthest) + 4, len(pairs)), -1)
            previous[2:-2] = furthest
            furthest = np.maximum(
                np.maximum(previous[1:-1], previous[2:]) + 1, previous[:-2]
            )
            edits_left, min_diagonal = edits_left - 1, low - 1
        return is_match

    def _within_band(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Check pairs against `limit` by banded alignment, skipping the common prefix and suffix, which cost nothing."""
        length = self._lengths[shorter]
        length_diff = self._lengths[longer] - length
        prefix_len = self._equal_run(
            self._starts[longer], self._starts[shorter], length, 1
        )
        suffix_len = self._equal_run(
            self._starts[longer + 1] - 1,
            self._starts[shorter + 1] - 1,
            length - prefix_len,
            -1,
        )
        row_starts = self._starts[longer] + prefix_len
        col_starts = self._starts[shorter] + prefix_len
        trimmed_len = length - prefix_len - suffix_len

        width = min(trimmed_len.max(initial=0), _SHARED_COLUMNS)
        column_mask = np.arange(width)[:, None] < trimmed_len
        is_match = (
            _banded_edit_distance(
                self._matches(row_starts, col_starts, width),
                column_mask,
                length_diff,
                self._limit,
            )
            <= self._limit
        )
        for pair in np.flatnonzero(is_match & (trimmed_len > width)):
            match_masks = self._matches(
                row_starts[[pair]], col_starts[[pair]], trimmed_len[pair]
            )[:, 0].tolist()
            is_match[pair] = (
                _banded_edit_distance(
                    match_masks, repeat(True), int(length_diff[pair]), self._limit
                )
                <= self._limit
            )
        return is_match

    def _equal_run(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_lengths: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Count the consecutive matching characters from each pair of positions, doubling the window each pass."""
        run_lengths, pairs = np.zeros(len(left), np.int64), np.arange(len(left))
        # With few pairs, a wide window costs no more than a narrow one.
        width = 16 + _MAX_WINDOW_WIDTH // (len(pairs) + 1)
        while len(pairs):
            width, scanned = (
                min(2 * width, _CHARS_PER_BATCH // len(pairs) + 1, _MAX_WINDOW_WIDTH),
                run_lengths[pairs[0]],
            )
            shift = _MAX_WINDOW_WIDTH + (
                scanned if direction > 0 else 1 - scanned - width
            )
            left_windows, right_windows = (
                self._windows[(pos[pairs] + shift) % len(self._windows), :width]
                for pos in (left, right)
            )
            mismatches = (left_windows != right_windows)[:, ::direction]
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
            run_lengths[pairs] += np.where(has_mismatch, first_mismatch, width)
            pairs = pairs[~has_mismatch & (run_lengths[pairs] < max_lengths[pairs])]
        return np.minimum(run_lengths, max_lengths)

    def _matches(
        self, row_starts: np.ndarray, col_starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a bitmask per column and pair, marking the band's rows whose character equals the column's."""
        row_codes = self._at(row_starts + np.arange(width + self._limit)[:, None])
        column_codes = self._at(col_starts + np.arange(width)[:, None])
        match_masks = np.zeros(column_codes.shape, np.int64)
        for bit in range(2 * self._limit + 1):
            # The band's upper diagonals start above the matrix and only enter it in a later column.
            first_column = max(self._limit - bit, 0)
            first_row = max(bit - self._limit, 0)
            columns = column_codes[first_column:]
            match_masks[first_column:] |= (
                row_codes[first_row : first_row + len(columns)] == columns
            ) * (1 << bit)
        return match_masks

    def _at(self, positions: np.ndarray) -> np.ndarray:
        """Return the code points at `positions`. Reads may spill into adjacent lines, which never affects a result."""
        return self._codes.take(positions, mode="clip")


def _ngram_parities(codes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit parity sketch of each line's n-gram counts, for a `width` of 1 or 2.

    An edit removes and adds at most `width` n-grams, so it flips at most `2 * width` bits.
    """
    grams = codes.astype(np.uint64)
    if width == 2:
        prev_codes = np.roll(grams, 1)
        prev_codes[offsets[:-1]] = 0
        grams = arrays.mix_hash_bits(prev_codes << 21 | grams)
    return np.bitwise_xor.reduceat(np.uint64(1) << (grams & 63), offsets[:-1])


def _banded_edit_distance(
    match_masks: Iterable[BitVector],
    column_mask: Iterable,
    length_diff: BitVector,
    limit: int,
) -> BitVector:
    """Compute edit distance with Hyyrö's bit-vector algorithm (2003) on a band of `2 * limit + 1` diagonals.

    An alignment within the limit cannot leave this band. Each bit represents a row of the distance matrix,
    and the band slides down one row per column. The distance is tracked along the diagonal of the last cell
    and is exact up to `limit`. Values are integers for a single pair, or arrays for a batch.
    """
    band_mask = (1 << (2 * limit + 1)) - 1
    distance = length_diff
    last_diagonal = 1 << (limit + length_diff)
    vert_pos = band_mask >> limit << limit
    vert_neg = 0
    for match_mask, is_valid in zip(match_masks, column_mask):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        distance = distance + (is_valid & (diag_zero & last_diagonal == 0))
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~((diag_zero >> 1) | horiz_pos)) & band_mask
        vert_neg = (diag_zero >> 1) & horiz_pos
    return distance
