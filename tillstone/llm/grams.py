"""Q-gram join keys for matching lines when the edit distance threshold grows with line length.

Probing every segment at every length and shift would need a number of keys cubic in the edit distance.
Instead, all segments have a fixed width, and substrings of that width (grams) are ranked by content.
A line probes with its grams up to a rank cutoff, which is raised until the number of disjoint grams
exceeds the line's maximum edit distance. Those disjoint grams are its segments. For two similar lines,
the one with the lower cutoff has a segment that appears unchanged in the other, which probes with it.
No pair is missed (the prefix filter of Xiao, Wang and Lin, "Ed-Join", 2008), and the number of keys
grows only with line length.

With fewer edits than segments, there is also an unchanged segment such that the text from it to the end
of the next segment contains at most one edit (Qin and Xiao, "Pigeonring", 2018). A shared key therefore
yields a candidate only if its context, the following gram-width of text, is also that close.

The edit distance between the prefixes before an unchanged segment is at least their length difference,
and the same holds for the suffixes. The key's two margins, its distances from the start and end of the
line, must therefore be compatible too.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillstone.llm import arrays

# Number of windows on each side of a gram's middle window that determine its rank.
_REACH = 3
# A context sketch holds the parities of its character bigrams. One edit flips at most this many bits.
CONTEXT_BITS = 4
# Lower bounds of the length classes, each 25% above the previous one.
_LENGTH_CLASSES = np.unique([5**exponent // 4**exponent for exponent in range(100)])
_ZONES_PER_LINE = 4
_ZONE_SCALES = (_ZONES_PER_LINE << 32) // _LENGTH_CLASSES
# Margins are quantized so that this many steps equal the maximum edit distance of a length class.
_MARGIN_STEPS = 32


def min_line_length(max_edits: int, percent: int) -> int:
    """Return the minimum length at which a line can match another with more than `max_edits` edits."""
    return -(-(max_edits + 1) * (100 - percent) // percent)


def gram_keys(
    lines: pa.Array, max_edits: int, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line index, key and segment flag of each gram key. Lines must be at least `min_line_length` long."""
    return gram_keys_with_context(lines, max_edits, percent)[:3]


def gram_keys_with_context(
    lines: pa.Array, max_edits: int, percent: int
) -> tuple[np.ndarray, ...]:
    """Return the output of `gram_keys` plus each key's context sketch and probe flag.

    For two similar lines, one probes with a segment of the other, and their sketches differ in at most
    `CONTEXT_BITS` bits. A key encodes the gram's characters, the probing line's length class, and the gram's
    zone in that line. A segment gets a key for every class and zone reachable within the allowed edits.
    """
    return gram_keys_with_margins(lines, max_edits, percent)[:5]


def gram_keys_with_margins(
    lines: pa.Array, max_edits: int, percent: int
) -> tuple[np.ndarray, ...]:
    """Extend `gram_keys_with_context` with two one-byte margins per key. The matching segment passes `margins_compatible`."""
    code_points, offsets = arrays.code_points(lines)
    lengths = np.diff(offsets)
    min_length = min_line_length(max_edits, percent)
    # The percentage applies to the longer line of a pair, which may be the other line.
    allowed_edits = lengths * percent // (100 - percent)
    # Use the largest width at which even the shortest line has enough segments.
    width = min_length * (100 - percent) // (min_length * percent + 100 - percent)
    radius = min(_REACH, width // 4)
    window_hashes = arrays.window_hashes(code_points, width - 2 * radius)
    rows, starts, is_segment = _select_probe_grams(
        _ranks(window_hashes, radius), offsets, allowed_edits + 1, width
    )

    hashes = arrays.mix_hash_bits(
        window_hashes[starts].astype(np.uint64) << 32
        | window_hashes[2 * radius :][starts]
    )
    positions = starts - offsets[rows]
    probe_classes = _class_of(lengths)[rows]
    suffix_lengths = lengths[rows] - positions
    context_ends = starts + np.minimum(suffix_lengths, 2 * width)
    contexts = arrays.substring_parities(
        arrays.bigram_hashes(code_points, offsets, 5), starts + width, context_ends
    )
    probe_buckets = (
        _zone_index(positions, probe_classes) * len(_LENGTH_CLASSES) + probe_classes
    )

    replicas = np.flatnonzero(is_segment)
    range_ids, classes = _expand_ranges(
        _class_of(lengths - allowed_edits)[rows[replicas]],
        _class_of(lengths + allowed_edits)[rows[replicas]],
    )
    replicas = replicas[range_ids]
    origins = positions[replicas]
    max_shift = allowed_edits[rows[replicas]]
    range_ids, zones = _expand_ranges(
        _zone_index(np.maximum(origins - max_shift, 0), classes),
        _zone_index(origins + max_shift, classes),
    )
    replicas, classes = replicas[range_ids], classes[range_ids]
    buckets = zones * len(_LENGTH_CLASSES) + classes
    non_probe = np.flatnonzero(buckets != probe_buckets[replicas])
    replicas, classes, buckets = (
        replicas[non_probe],
        classes[non_probe],
        np.concatenate([probe_buckets, buckets[non_probe]]),
    )

    probe_margins = _encode_margins(positions, suffix_lengths, probe_classes, percent)
    margins = np.concatenate(
        [
            probe_margins,
            _encode_margins(
                positions[replicas], suffix_lengths[replicas], classes, percent
            ),
        ]
    )
    probe_fields = rows, hashes, is_segment, contexts
    rows, hashes, is_segment, contexts = (
        np.concatenate([field, field[replicas]]) for field in probe_fields
    )
    keys = arrays.mix_hash_bits(hashes + buckets.view(np.uint64))
    return (
        rows,
        keys.view(np.int64),
        is_segment,
        contexts,
        np.arange(len(rows)) < len(starts),
        margins,
    )


def margins_compatible(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For pairs of margins with the same key, return whether the allowed edits cover both differences."""
    # Byte wraparound can only shrink a difference. Rounding adds less than one step on each side.
    differences = np.abs(left.view(np.int8) - right.view(np.int8), dtype=np.int16)
    return differences[::2] + differences[1::2] <= _MARGIN_STEPS + 1


def _encode_margins(
    prefix_lengths: np.ndarray,
    suffix_lengths: np.ndarray,
    classes: np.ndarray,
    percent: int,
) -> np.ndarray:
    class_max_edits = (_LENGTH_CLASSES[1:] - 1) * percent // (100 - percent)
    scales = ((_MARGIN_STEPS << 32) // np.maximum(class_max_edits, 1))[classes]
    return (prefix_lengths * scales >> 32).astype(np.uint16) << 8 | (
        suffix_lengths * scales >> 32
    ).astype(np.uint8)


def _ranks(window_hashes: np.ndarray, radius: int) -> np.ndarray:
    """Rank each gram by the radius within which its middle window has the minimum hash. A larger radius ranks lower.

    Low-ranked grams are therefore spaced apart and rarely overlap (Edgar, "Syncmers", 2021).
    """
    num_grams = len(window_hashes) - 2 * radius
    ranks = np.full(num_grams, radius, np.uint8)
    is_minimum = np.ones(num_grams, bool)
    for distance in range(1, radius + 1):
        for offset in (radius - distance, radius + distance):
            is_minimum &= (
                window_hashes[radius : radius + num_grams]
                <= window_hashes[offset : offset + num_grams]
            )
        ranks -= is_minimum
    return ranks


def _select_probe_grams(
    ranks: np.ndarray, offsets: np.ndarray, num_segments: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each probe gram's line index, start offset and whether it is one of the line's `num_segments` segments."""
    # Number of positions in each line where a gram fits without crossing into the next line.
    num_positions = np.diff(offsets) - width + 1
    rows = np.arange(len(num_segments))
    starts = np.flatnonzero(ranks == 0)
    max_rank = 0
    selected = []
    while len(rows):
        first_indices, end_indices = np.searchsorted(
            starts, [offsets[rows], offsets[rows] + num_positions[rows]]
        )
        is_segment, has_enough = _select_disjoint_grams(
            starts, first_indices, end_indices, num_segments[rows], width
        )
        counts = (end_indices - first_indices) * has_enough
        gram_indices = arrays.concat_ranges(first_indices, counts)
        selected.append(
            (np.repeat(rows, counts), starts[gram_indices], is_segment[gram_indices])
        )
        rows, max_rank = rows[~has_enough], max_rank + 1
        starts = arrays.concat_ranges(offsets[rows], num_positions[rows])
        starts = starts[np.flatnonzero(ranks[starts] <= max_rank)]
    return tuple(map(np.concatenate, zip(*selected)))


def _select_disjoint_grams(
    starts: np.ndarray,
    first_indices: np.ndarray,
    end_indices: np.ndarray,
    num_segments: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select up to `num_segments` disjoint grams per line, from left to right.

    Returns a mask of the selected grams and a mask of the lines that have enough of them.
    """
    overlap_counts = np.zeros(len(starts), np.uint8)
    starts_int32 = starts.astype(np.int32)
    for lag in range(1, width):
        if not (overlaps := starts_int32[lag:] - starts_int32[:-lag] < width).any():
            break
        overlap_counts[:-lag] += overlaps
    next_disjoint = np.arange(1, len(starts) + 1) + overlap_counts
    is_selected = np.zeros(len(starts), bool)
    cursors = first_indices.copy()
    remaining = num_segments.copy()
    rows = np.arange(len(num_segments))
    while len(
        rows := rows[(cursors[rows] < end_indices[rows]) & (remaining[rows] > 0)]
    ):
        # Advance all lines by the average remaining count. Grams past a line's end or required count are masked out.
        visited = np.empty(
            (remaining[rows].sum() // len(rows) + 2, len(rows)), np.int64
        )
        visited[0] = cursors[rows]
        for current, following in pairwise(visited):
            next_disjoint.take(current, out=following, mode="clip")
        cursors[rows], visited = visited[-1], visited[:-1]
        is_valid = (visited < end_indices[rows]) & (
            np.arange(len(visited))[:, None] < remaining[rows]
        )
        is_selected[visited[is_valid]] = True
        remaining[rows] -= is_valid.sum(axis=0)
    return is_selected, remaining == 0


def _class_of(lengths: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LENGTH_CLASSES, lengths, "right") - 1


def _zone_index(positions: np.ndarray, classes: np.ndarray) -> np.ndarray:
    return positions * _ZONE_SCALES[classes] >> 32


def _expand_ranges(
    lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive ranges into parallel arrays of range indices and values."""
    counts = upper_bounds - lower_bounds + 1
    return np.repeat(np.arange(len(counts)), counts), arrays.concat_ranges(
        lower_bounds, counts
    )
