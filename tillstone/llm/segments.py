"""Substring join keys for finding lines within a small edit distance of each other.

If a line is split into any `max_edits + 1` segments, at least one is unchanged after `max_edits` edits
and stays near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Each line is indexed
by its own segments, and probes for the segments of lines of equal or slightly shorter length.
"""

import numpy as np
import pyarrow as pa

from tillstone.llm import arrays


def substring_keys(lines: pa.Array, max_edits: int) -> np.ndarray:
    """Return one row of join keys per line: its own evenly sized segments, followed by its probe substrings.

    Each key hashes a line length, a segment number and the substring. Lines must be longer than
    twice `max_edits`.
    """
    codes, offsets = arrays.code_points(lines)
    length_diff, segment, shift = np.array(_probe_plan(max_edits)).T
    target_length = np.diff(offsets)[:, None] - length_diff
    base_offset = offsets[:-1, None] + shift
    starts, ends = (
        base_offset + target_length * boundary // (max_edits + 1)
        for boundary in (segment, segment + 1)
    )
    index_id = (target_length * (max_edits + 1) + segment).astype(np.uint64)
    return arrays.mix_hash_bits(
        arrays.SubstringHashes(codes).between(starts, ends) + index_id
    ).view(np.int64)


def choose_segment_boundaries(sample: pa.Array, max_edits: int) -> list[int] | None:
    """Choose segment boundaries for a sample of equal-length lines so that few of them share a segment.

    Templated lines differ only in their variable fields, so evenly sized segments do not distinguish them,
    while boundaries inside those fields do. Returns None unless the candidate pairs are at least halved.
    """
    codes, offsets = arrays.code_points(sample)
    length = int(np.diff(offsets).min())
    lines = np.stack([codes[start : start + length] for start in offsets[:-1]])
    mismatches = lines[1:] != lines[:-1]
    for max_collisions in range(len(mismatches) // (2 * (max_edits + 1))):
        boundaries = [0]
        while len(boundaries) < max_edits + 2 and boundaries[-1] < length:
            remaining = mismatches[:, boundaries[-1] :]
            distinguishing_lengths = (
                np.where(remaining.any(axis=1), remaining.argmax(axis=1), length) + 1
            )
            boundaries.append(
                boundaries[-1]
                + int(np.sort(distinguishing_lengths)[-1 - max_collisions])
            )
        if len(boundaries) == max_edits + 2 and boundaries[-1] <= length:
            return [*boundaries[:-1], length]
    return None


def keys_at_boundaries(
    lines: pa.Array, boundaries: np.ndarray, max_edits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each line's join keys against lines split at its row of `boundaries`, which ends with their length.

    Returns the line index of each key, the key itself, and whether it aligns exactly with a segment.
    """
    codes, offsets = arrays.code_points(lines)
    lengths = np.diff(offsets)
    length_diff, segment, shift = np.array(_probe_plan(max_edits)).T
    rows, probes = np.nonzero((lengths - boundaries[:, -1])[:, None] == length_diff)
    segment, shift = segment[probes], shift[probes]
    starts, ends = (
        offsets[rows] + np.clip(boundaries[rows, boundary] + shift, 0, lengths[rows])
        for boundary in (segment, segment + 1)
    )
    keys = arrays.SubstringHashes(codes).between(starts, ends) + segment.astype(
        np.uint64
    )
    return rows, keys.view(np.int64), shift == 0


def _probe_plan(max_edits: int) -> list[tuple[int, int, int]]:
    """List the (length difference, segment number, shift) probes against lines of equal or shorter length.

    At least one unchanged segment has no more edits before it than there are segments before it, and
    likewise after it. This bounds the shift from both sides.
    """
    plan = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment
    ]
    return sorted(plan, key=lambda probe: (probe[0], probe[2] != 0))
