"""Remove lines that duplicate an earlier line of the corpus, exactly or within a length-dependent edit distance.

Exact duplicates are found by digest. Near duplicates are found by a segment-partition join: if a line has
one more segment than the allowed number of edits, at least one segment is unchanged, so only lines that
share a substring key can match. Keys come from `segments` for short lines and from `grams` for long lines,
which are allowed more edits. Nearly all keys are unique, so the join runs in two stages:

1. Shuffle the keys of the distinct lines in packed arrays. Each key carries a sketch of its context
   and its margins, which encode its position in the line.
2. Verify by edit distance only the lines that share a key with a similar context and compatible margins.

Chance key collisions become more common as the corpus grows. The context and margin filters keep them out
of the second stage without introducing false negatives.

A long line shares many keys with its near duplicate, and some with every line that has a passage in common
with it, so its text is not shuffled to each of those buckets. Buckets with the same members are merged, and
a line in crowded buckets is first compared only with its most likely original. The remaining lines are
compared by their `profiles`, and each candidate pair is verified once. Only lines with many candidates
fall back to a full-text comparison within their buckets.

Short lines generated from one template, such as a footer with a counter, all share a key. These hot buckets
are split using new segment boundaries, placed where a sample shows that the lines differ. Any boundaries
yield the same pairs, so sampling affects only performance. Buckets that cannot be split are compared in tiles.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.hashing import uniform
from tillstone.functions.sqltext import let
from tillstone.llm import arrays
from tillstone.llm.edit_distance import EditDistanceMatcher
from tillstone.llm.frames import (
    maybe_among,
    pack_row,
    surely_not_among,
    unpack_row,
    sanitized_text,
    digest_128,
)
from tillstone.llm.grams import (
    CONTEXT_BITS,
    gram_keys_with_margins,
    margins_compatible,
    min_line_length,
)
from tillstone.llm.profiles import (
    PROFILE_BYTES,
    find_candidates_in_buckets,
    compute_profiles,
)
from tillstone.llm.segments import (
    keys_at_boundaries,
    substring_keys,
    choose_segment_boundaries,
)
from tillstone.llm.tiles import in_tiles, iter_candidate_pairs, rebatch_by_tile
from tillstone.operators.joins import lookup_join
from tillstone.operators.relational import union_all
from tillstone.runtime.scratch import materialize, materialize_alone, scratch_step
from tillstone.runtime.session import prompt_shuffle_cleanup
from tillstone.runtime.sizing import (
    shuffle_partitions,
    task_count,
    repartition_for_parallelism,
)

# The position columns, in sort order, define which line is earlier. `content` distinguishes texts that share an id.
_DOC_KEY_COLUMNS = ["doc", "content"]
_POSITION_COLUMNS = [*_DOC_KEY_COLUMNS, "line_no"]
_POSITION_SCHEMA = "doc long, content long, line_no int"
_DIGEST_COLUMNS = ["digest", "digest_2"]

# Line ids are grouped in blocks. A packed row stores the block; an entry's `mark` stores the line offset and key roles.
_BLOCK_BITS = 14
_SEGMENT, _PROBE = 1, 2
_ENTRY_DTYPE = np.dtype([("context", "<u4"), ("margins", "<u2"), ("mark", "<u2")])
_PACKED_ENTRIES_SCHEMA = (
    "route long, bin long, block long, is_hot boolean, tags binary, entries binary"
)
# The sign bit of a bucket id is set for the keys of long lines.
_LONG_LINE_FLAG = -(2**63)
# Approximate number of characters whose keys a task packs, and later matches, at a time.
_CHARS_PER_BIN = 2**22
# Sized so that the working arrays fit in the CPU cache.
_KEYING_BATCH_CHARS = 2**17
# A key with more entries than this during packing or matching, respectively, is hot and bypasses the context filter.
_HOT_WHEN_PACKED = 16
_HOT_WHEN_MATCHED = 4096
_CONTEXTS_PER_BATCH = 2**16
# Above this many characters, the two largest shuffles run in multiple passes to limit peak disk usage.
_CHARS_IN_ONE_PASS = 2**26
_PASSES = 3
# Lines that share at least this many keys in crowded buckets are compared first.
_LIKELY_KEYS = 5
# A bucket with more lines than this is crowded, and its pairs are not enumerated.
_CROWDED_BUCKET_THRESHOLD = 16
# Long lines count as several rows when lines are grouped, which bounds bytes as well as row count.
_LINE_WEIGHT_EXPR = "octet_length(line) DIV 8192 + 1"
_SAMPLED_LINES = 512
# Count the buckets of one in this many lines to choose the number of passes for the profile shuffle.
_KEY_COUNT_SAMPLING_INTERVAL = 32
# Intermediate tables hold high-cardinality texts and hashes, so dictionary encoding does not help.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
# Possible exact duplicates get new ids after deduplication, offset to avoid collisions with all other line ids.
_RENUMBER_OFFSET = 2**62


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    slice_rows: int = 1024,
    edit_percent: int = 5,
) -> DataFrame:
    """Remove from each `text` the lines that are exact or near duplicates of an earlier line.

    Two lines are near duplicates if their edit distance is at most `max_edits` or `edit_percent`
    percent of the longer line's length (rounded down), whichever is greater.

    Lines are split on line feeds and ordered by the integer `doc_id`, then by position in the text. The
    earlier line may itself be removed. Edits are counted in code points and apply only between lines of at
    least `min_chars`, since a few edits turn any short line into another. Blank lines are always kept.
    `slice_rows`, the number of lines at which a shared key's bucket is split, affects only performance.

    Returns every input row and column with the cleaned `text`, the original line count `n_lines`, the
    zero-based indices `removed_lines`, and the duplicate counts `n_exact` and `n_near`. These replace
    input columns of the same name. A null text stays null and has no lines. Texts and lines are never
    truncated. Null ids sort last. Rows with the same id and text are treated as one document and get
    the same result; other rows that share an id are ordered by a hash of their text.
    """
    if not 0 <= max_edits <= 30 or min_chars <= 2 * max_edits:
        raise ValueError(
            "edits number from 0 to 30, and apply only to lines of more than twice as many characters"
        )
    if edit_percent not in range(26):
        raise ValueError("the share of edits is a whole percentage from 0 to 25")
    lines = _explode_lines(docs)
    limits = {"max_edits": max_edits, "percent": int(edit_percent)}
    with prompt_shuffle_cleanup(docs.sparkSession):
        exact, near, remaining, pass_size = _screen_duplicates(
            lines, min_chars, slice_rows, **limits
        )
        near = union_all(
            [
                near,
                *_find_near_duplicates_in_buckets(
                    remaining, slice_rows, pass_size, **limits
                ),
            ]
        )
        removals = _materialize_compacted(_aggregate_removals(exact, near))
    return _apply_removals(docs, removals)


def _screen_duplicates(
    lines: DataFrame, min_chars: int, slice_rows: int, max_edits: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Run every stage that needs the materialized lines, then release them.

    Returns the positions of exact duplicates, the positions of near duplicates found so far, the lines
    that still need a full-text comparison, and the number of characters to shuffle per pass.
    """
    run_step = partial(materialize_alone, lines.sparkSession)
    limits = {"max_edits": max_edits, "percent": percent}
    with scratch_step(lines.sparkSession) as save_result:
        originals, exact = _split_exact_duplicates(lines)
        eligible = originals.filter(F.col("chars") >= min_chars)
        lengths = _materialize_compacted(
            eligible.groupBy("chars").agg(F.sum("chars").alias("total"))
        )
        chars = lengths.agg(F.sum("total")).first()[0] or 0
        passes = _PASSES if chars > _CHARS_IN_ONE_PASS else 1
        pass_size = max(chars // passes, _CHARS_IN_ONE_PASS, 1)
        parts = _partition_by_length(eligible, lengths, passes, **limits)
        num_tasks = task_count(eligible, 1 / passes)
        keys_by_part = (
            _find_shared_keys(part, chars // passes, num_tasks, **limits)
            for part in parts
        )
        shared = union_all(
            [
                _materialize_compacted(_count_entries(keys), 1 / passes)
                for keys in keys_by_part
            ]
        )

        profiled = _materialize_compacted(
            _add_profiles(
                _compact_partitions(_prefilter_by_number(eligible, shared), 1 / passes)
            )
        )
        texts = profiled.select(
            "number", F.struct(*_POSITION_COLUMNS).alias("first"), "chars", "line"
        )
        positioned = _materialize_compacted(_placed(shared, profiled))
        leader_matches = _find_near_duplicate_pairs(
            texts,
            run_step(lambda: _compact_partitions(_find_likely_originals(positioned))),
            pass_size,
            **limits,
        )
        entries = run_step(
            lambda: _compact_partitions(_still_open(positioned, leader_matches))
        )

        small_entries = shared.filter("is_small")
        other_entries = entries.filter("bucket < 0 AND NOT is_cloud")
        candidates = _find_profile_candidates(
            profiled.drop("line"),
            small_entries,
            other_entries,
            slice_rows,
            pass_size,
            **limits,
        )
        candidates = _materialize_compacted(
            candidates.join(leader_matches, "number", "left_anti").distinct()
        )
        profile_matches = _find_near_duplicate_pairs(
            texts, candidates.filter("earlier IS NOT NULL"), pass_size, **limits
        )
        unresolved = run_step(
            lambda: _compact_partitions(
                _group_keys_by_line(
                    _filter_unresolved_entries(
                        entries, candidates.filter("earlier IS NULL"), profile_matches
                    )
                )
            )
        )
        remaining = (
            _prefilter_by_number(texts, unresolved)
            .join(unresolved, "number")
            .select("first.*", "line", "keys")
        )
        results = (
            exact,
            leader_matches.union(profile_matches).select(_POSITION_COLUMNS),
            remaining,
        )
        return *(save_result(_compact_partitions(df)) for df in results), pass_size


def _compact_partitions(df: DataFrame, share: float = 1) -> DataFrame:
    """Coalesce so that the file count scales with the input size rather than the shuffle partition count.

    `share` is the fraction of the input that is read.

    Each file needs its own Parquet writer buffers. On a local disk without Hadoop's native library, the executor
    also forks several processes per file, so a monitor that sums over processes may double-count its memory.
    """
    return df.coalesce(task_count(df, share))


def _materialize_compacted(df: DataFrame, share: float = 1) -> DataFrame:
    return materialize(_compact_partitions(df, share), **_WRITE_OPTIONS)


def _document_key() -> dict[str, Column]:
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        "content": F.xxhash64("text"),
    }


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position and digest."""
    texts = docs.select(
        *(key.alias(name) for name, key in _document_key().items()),
        sanitized_text().alias("text"),
    )
    exploded = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = repartition_for_parallelism(texts).select(*_DOC_KEY_COLUMNS, exploded)
    return lines.filter(F.ltrim("line", F.lit(" \t\v\f\r")) != "").select(
        "*", *digest_128("line")
    )


def _split_exact_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines and the positions of their later occurrences.

    Each distinct line has a unique id (`number`), its `first` position and its length (`chars`).
    Digests are counted first, so a line's text is shuffled only if it may have a duplicate.
    """
    lines = _compact_partitions(lines).withColumns(
        {"chars": F.length("line"), "number": F.monotonically_increasing_id()}
    )
    lines, position = materialize(lines, **_WRITE_OPTIONS), F.struct(*_POSITION_COLUMNS)
    duplicate_digests = _materialize_compacted(
        lines.groupBy("digest").count().filter("count > 1").select("digest")
    )
    unique, maybe_duplicates = (
        filter_fn(lines, duplicate_digests, "digest")
        for filter_fn in (surely_not_among, maybe_among)
    )
    deduped = maybe_duplicates.groupBy(*_DIGEST_COLUMNS, "chars").agg(
        F.min(position).alias("first"), F.first("line").alias("line")
    )
    deduped = _compact_partitions(deduped).withColumn(
        "number", F.monotonically_increasing_id() + _RENUMBER_OFFSET
    )
    deduped = materialize(deduped, **_WRITE_OPTIONS)
    occurrences = lookup_join(
        _materialize_compacted(
            maybe_duplicates.select(*_DIGEST_COLUMNS, *_POSITION_COLUMNS)
        ),
        deduped.select(*_DIGEST_COLUMNS, "first"),
        _DIGEST_COLUMNS,
    )
    originals = (
        unique.withColumn("first", position)
        .drop(*_POSITION_COLUMNS)
        .unionByName(deduped)
        .drop(*_DIGEST_COLUMNS)
    )
    return originals, occurrences.filter(position != F.col("first")).select(
        _POSITION_COLUMNS
    )


def _partition_by_length(
    lines: DataFrame, lengths: DataFrame, num_parts: int, max_edits: int, percent: int
) -> list[DataFrame]:
    """Split lines into length ranges with roughly equal character counts.

    The ranges overlap so that every near-duplicate pair falls within at least one of them.
    `lengths` holds the `total` character count for each line length (`chars`).
    """
    if num_parts == 1:
        return [lines]
    quantiles = [i / num_parts for i in range(1, num_parts + 1)]
    boundaries = lengths.agg(F.percentile("chars", quantiles, F.col("total"))).first()[
        0
    ]
    return [
        lines.filter(
            F.col("chars").between(low - max(low * percent // 100, max_edits), high)
        )
        for low, high in pairwise(sorted({0, *map(int, boundaries)}))
    ]


def _partition_predicates(
    size: int | None, pass_size: int
) -> list[Callable[[Column], Column]]:
    """Return predicates that hash-partition data of total `size` into parts averaging at most `pass_size`."""
    num_parts = (size or 0) // pass_size + 1

    def is_in_part(part_index: int, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(num_parts)) == part_index

    return [partial(is_in_part, part_index) for part_index in range(num_parts)]


def _explode_keys(
    lines: DataFrame, bucket_filter: Callable[[Column], Column]
) -> DataFrame:
    """Explode each line's `keys`, keeping those whose bucket passes `bucket_filter`."""
    return lines.select(
        "*", F.inline(F.filter("keys", lambda key: bucket_filter(key["bucket"])))
    ).drop("keys")


def _find_shared_keys(
    lines: DataFrame, chars: int, num_tasks: int, max_edits: int, percent: int
) -> DataFrame:
    """Return entries (`bucket`, `number`, `is_segment`) for keys that may be one line's unchanged segment in another.

    `is_small` marks buckets of long lines that are known not to be crowded.
    """
    bins = max(chars // _CHARS_PER_BIN, 4 * shuffle_partitions(lines.sparkSession))
    pack = partial(_pack_entries, max_edits=max_edits, percent=percent, bins=bins)
    # An entry's route depends on its batch. The lines are materialized, so a retried task forms the same batches.
    packed = (
        lines.select("number", "chars", "line")
        .coalesce(num_tasks)
        .mapInArrow(pack, _PACKED_ENTRIES_SCHEMA)
    )

    def filter_shared(group: pa.Table) -> pa.Table:
        return _filter_shared_entries(group, max_edits)

    schema = "bucket long, number long, is_segment boolean, is_small boolean"
    return (
        packed.repartition(num_tasks, "route")
        .groupBy("route")
        .applyInArrow(filter_shared, schema)
    )


def _count_entries(entries: DataFrame) -> DataFrame:
    """Collapse duplicate entries into one row, with their count in `keys`."""
    grouped = entries.groupBy("bucket", "number", "is_small")
    return grouped.agg(
        F.max("is_segment").alias("is_segment"), F.count("*").alias("keys")
    )


def _generate_keys(
    lines: pa.Array, lengths: np.ndarray, max_edits: int, percent: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of line indices, keys, roles, contexts and margins. A short line's context is the whole line.

    A line that can match both short and long lines gets both kinds of key. Long-line keys have the lowest bit set.
    """
    min_long_length = min_line_length(max_edits, percent) if percent else np.inf
    by_length = np.argsort(lengths, kind="stable")
    for start, end in arrays.split_by_size(lengths[by_length], _KEYING_BATCH_CHARS):
        chunk = by_length[start:end]
        if len(short_rows := chunk[lengths[chunk] <= min_long_length + max_edits]):
            texts = lines.take(short_rows)
            keys, (codes, offsets) = substring_keys(
                texts, max_edits
            ), arrays.code_points(texts)
            rows, key_index = np.indices(keys.shape).reshape(2, -1)
            contexts = arrays.substring_parities(codes, offsets[:-1], offsets[1:])
            yield short_rows[rows], keys.ravel() & ~1, (
                key_index <= max_edits
            ) | np.uint8(_PROBE), contexts[rows], 0
        if len(long_rows := chunk[lengths[chunk] >= min_long_length]):
            gram_keys = gram_keys_with_margins(
                lines.take(long_rows), max_edits, percent
            )
            rows, keys, is_segment, contexts, is_probe, margins = gram_keys
            yield long_rows[rows], keys | 1, is_segment | is_probe * np.uint8(
                _PROBE
            ), contexts, margins


def _pack_entries(
    batches: Iterable[pa.RecordBatch], max_edits: int, percent: int, bins: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for block_start, block_end in pairwise(
            arrays.run_offsets(batch["number"].to_numpy() >> _BLOCK_BITS)
        ):
            block = batch[block_start:block_end]
            for start, end in arrays.split_by_size(
                block["chars"].to_numpy(), _CHARS_PER_BIN
            ):
                yield from _pack_block_entries(
                    block[start:end], max_edits, percent, bins
                )


def _pack_block_entries(
    lines: pa.RecordBatch, max_edits: int, percent: int, bins: int
) -> Iterator[pa.RecordBatch]:
    """Pack the entries for lines of one block into bins by key. A tag identifies the key within its bin.

    A hot key sends only one marker entry to its own bin. All its entries are treated as shared and
    routed with a salt derived from their lines, so a hot key does not skew a bin.
    """
    line_ids = lines["number"].to_numpy()
    key_chunks = _generate_keys(
        lines["line"], lines["chars"].to_numpy(), max_edits, percent
    )
    marks = (line_ids << 2).astype(np.uint16)
    chunks = []
    for rows, keys, roles, contexts, margins in key_chunks:
        entries = np.empty(len(keys), _ENTRY_DTYPE)
        entries["context"], entries["margins"], entries["mark"] = (
            contexts,
            margins,
            marks[rows] | roles,
        )
        chunks.append((keys.view(np.uint64), entries.view(np.uint64)))
    keys, entries = map(np.concatenate, zip(*chunks))
    order = arrays.argsort_by_high_bits(keys)
    keys, entries = keys.take(order), entries.take(order)
    # Deduplicate, since a repetitive line produces the same entry many times.
    is_new = np.r_[True, (keys[1:] != keys[:-1]) | (entries[1:] != entries[:-1])]
    keys, entries = keys[is_new], entries[is_new]
    bin_lower_bounds = (np.arange(bins, dtype=np.uint64) << 32) // bins << 32

    def pack_by_bin(
        selection: np.ndarray, is_hot: bool, salt: int = 0
    ) -> Iterator[pa.RecordBatch]:
        if len(selected_keys := keys[selection]):
            offsets = np.r_[
                np.searchsorted(selected_keys, bin_lower_bounds), len(selected_keys)
            ]
            bin_ids = np.flatnonzero(np.diff(offsets))
            offsets = np.r_[offsets[bin_ids], len(selected_keys)]
            columns = {
                "block": np.full(len(bin_ids), line_ids[0] >> _BLOCK_BITS),
                "is_hot": np.full(len(bin_ids), is_hot),
            }
            for name, values in (
                ("tags", selected_keys.astype("<u4")),
                ("entries", entries[selection]),
            ):
                columns[name] = arrays.binary_array(
                    values.view(np.uint8), offsets * values.itemsize
                )
            yield pa.record_batch(
                {"route": (bin_ids + salt) % bins, "bin": bin_ids, **columns}
            )

    is_hot = np.zeros(len(keys), bool)
    starts_hot_run = keys[_HOT_WHEN_PACKED:] == keys[:-_HOT_WHEN_PACKED]
    for shift in range(_HOT_WHEN_PACKED + 1):
        is_hot[shift : shift + len(starts_hot_run)] |= starts_hot_run
    yield from pack_by_bin(~is_hot, False)
    if len(hot_rows := np.flatnonzero(is_hot)):
        yield from pack_by_bin(hot_rows[arrays.run_offsets(keys[hot_rows])[:-1]], True)
        yield from pack_by_bin(
            hot_rows,
            True,
            int(arrays.mix_hash_bits(line_ids[:1].view(np.uint64))[0]) % bins,
        )


def _filter_shared_entries(packed: pa.Table, max_edits: int) -> pa.Table:
    """Keep the entries that have a hot key or match an entry of another line.

    Long-line buckets with the same members get the same id, except hot buckets, which have members on other routes.
    """
    data, offsets = arrays.to_bytes_and_offsets(packed["entries"].combine_chunks())
    entries = data.view(_ENTRY_DTYPE)
    sizes = np.diff(offsets) // _ENTRY_DTYPE.itemsize
    bins, blocks, is_hot = (
        packed[name].to_numpy() for name in ("bin", "block", "is_hot")
    )
    tags, is_hot = arrays.to_bytes_and_offsets(packed["tags"].combine_chunks())[0].view(
        "<u4"
    ), np.repeat(is_hot, sizes)
    order = arrays.argsort_by_high_bits(tags.astype(np.uint64) << 32)
    is_same_tag = np.diff(tags[order]) == 0
    order = order[
        np.flatnonzero(
            np.r_[is_same_tag, False] | np.r_[False, is_same_tag] | is_hot[order]
        )
    ]

    entries, tags, is_hot = (
        entries.take(order),
        tags[order].astype(np.int64),
        is_hot[order],
    )
    packed_rows = np.repeat(np.arange(len(packed), dtype=np.int32), sizes)[order]
    line_ids = blocks[packed_rows] << _BLOCK_BITS | entries["mark"] >> 2
    matched = np.flatnonzero(_has_match(tags, entries, line_ids, is_hot, max_edits))
    tags = tags[matched]
    line_ids = line_ids[matched]
    is_small = np.zeros(len(matched), bool)
    buckets = (
        bins[packed_rows[matched]] << 31 | tags >> 1 | (tags & 1) * _LONG_LINE_FLAG
    )
    if len(matched):
        offsets = arrays.run_offsets(tags)
        hashes = arrays.mix_hash_bits(
            arrays.mix_hash_bits(line_ids.view(np.uint64) + 1)
        ).view(np.int64)
        member_hashes, hot_counts = (
            np.add.reduceat(values, offsets[:-1]).repeat(np.diff(offsets))
            for values in (hashes, is_hot[matched])
        )
        is_complete = (buckets < 0) & (hot_counts == 0)
        counts = np.diff(offsets)
        buckets = np.where(is_complete, member_hashes | _LONG_LINE_FLAG, buckets)
        is_small = is_complete & np.repeat(counts <= _CROWDED_BUCKET_THRESHOLD, counts)
    is_segment = entries["mark"][matched] & _SEGMENT > 0
    return pa.table(
        {
            "bucket": buckets,
            "number": line_ids,
            "is_segment": is_segment,
            "is_small": is_small,
        }
    )


def _has_match(
    tags: np.ndarray,
    entries: np.ndarray,
    line_ids: np.ndarray,
    is_hot: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """Return a mask of entries whose key is hot or is shared with another line with compatible context and margins.

    Entries must be sorted by tag. A match pairs a segment with a probe. An entry's search stops at its first match.
    """
    offsets = arrays.run_offsets(tags)
    contexts = entries["context"].copy()
    margins = entries["margins"]
    is_segment, is_probe = (entries["mark"] & role > 0 for role in (_SEGMENT, _PROBE))
    sizes = np.diff(offsets)
    segment_counts, hot_counts = (
        np.diff(arrays.lengths_to_offsets(flags)[offsets])
        for flags in (is_segment, is_hot)
    )
    has_match = np.repeat(
        (hot_counts > 0) | (sizes > _HOT_WHEN_MATCHED) & (segment_counts > 0), sizes
    )
    rows = np.flatnonzero(np.repeat(segment_counts > 0, sizes) & ~has_match)
    # Sort each key's segments first so that every entry's candidates form a contiguous range.
    run_starts = np.repeat(offsets[:-1], sizes)
    counts = np.where(is_segment, *np.repeat([sizes, segment_counts], sizes, axis=1))
    candidates = np.argsort(2 * run_starts + ~is_segment, kind="stable")
    candidate_contexts = contexts[candidates]
    max_distance = np.uint8([2 * max_edits, CONTEXT_BITS])[tags & 1]
    num_checked = 0
    while len(rows := rows[(counts[rows] > num_checked) & ~has_match[rows]]):
        round_counts = np.minimum(counts[rows] - num_checked, num_checked + 4)
        for start, end in arrays.split_by_size(round_counts, _CONTEXTS_PER_BATCH):
            chunk = rows[start:end]
            chunk_counts = round_counts[start:end]
            left = np.repeat(chunk, chunk_counts)
            right = arrays.concat_ranges(run_starts[chunk] + num_checked, chunk_counts)
            similar = np.flatnonzero(
                np.bitwise_count(contexts[left] ^ candidate_contexts[right])
                <= max_distance[left]
            )
            left = left[similar]
            right = candidates[right[similar]]
            is_eligible = (
                is_segment[left] & is_probe[right] | is_probe[left] & is_segment[right]
            )
            is_eligible &= margins_compatible(margins[left], margins[right])
            has_match[left[is_eligible & (line_ids[left] != line_ids[right])]] = True
        num_checked = 2 * num_checked + 4
    return has_match


def _prefilter_by_number(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Drop most lines whose `number` is not in `lookup`, before their text is shuffled or processed."""
    # Adjacent ids share a bitmap word, which keeps the bitmap small.
    return maybe_among(
        lines, lookup, "(xxhash64(shiftright(number, 6)) ^ (number & 63))"
    )


def _add_profiles(lines: DataFrame) -> DataFrame:
    """Add a `profile` column computed from each line's text."""

    def append_profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("profile", compute_profiles(batch["line"]))

    flattened = lines.select("number", "first.*", "chars", "line")
    return flattened.mapInArrow(
        append_profiles,
        f"number long, {_POSITION_SCHEMA}, chars int, line string, profile binary",
    )


def _placed(shared: DataFrame, lines: DataFrame) -> DataFrame:
    """Deduplicate the `_count_entries` rows of non-small buckets and add each line's `chars` and `first` position."""
    by_line = (
        shared.filter("NOT is_small").repartition("number").groupBy("number", "bucket")
    )
    deduped = by_line.agg(
        F.max("is_segment").alias("is_segment"), F.sum("keys").alias("keys")
    )
    return deduped.join(
        lines.select("number", "chars", F.struct(*_POSITION_COLUMNS).alias("first")),
        "number",
    )


def _find_likely_originals(entries: DataFrame) -> DataFrame:
    """Pair each long line with the line (`earlier`) that is the leader of most of its crowded buckets.

    A bucket's leader is the line with the lowest document id. Comparing full positions would require a sort,
    so among lines with the same document id the chosen line may actually be a later one.
    """
    members = entries.filter("bucket < 0")
    leader = F.min_by("number", "first.doc")
    leaders = members.groupBy("bucket").agg(
        leader.alias("earlier"), F.count("*").alias("size")
    )
    leaders = _materialize_compacted(
        leaders.filter(F.col("size") > _CROWDED_BUCKET_THRESHOLD).drop("size")
    )
    with_leader = lookup_join(
        members.select("bucket", "number", "chars", "keys"), leaders, "bucket"
    )
    votes = (
        with_leader.filter("number != earlier")
        .groupBy("number", "chars", "earlier")
        .agg(F.sum("keys").alias("keys"))
    )
    best_candidate = F.max(F.struct("keys", "earlier"))["earlier"].alias("earlier")
    return (
        votes.filter(F.col("keys") >= _LIKELY_KEYS)
        .groupBy("number", "chars")
        .agg(best_candidate)
    )


def _find_near_duplicate_pairs(
    lines: DataFrame, pairs: DataFrame, pass_size: int, max_edits: int, percent: int
) -> DataFrame:
    """Verify materialized candidate pairs (`number`, `chars`, `earlier`).

    Returns the id and position of each line that both follows and is a near duplicate of its `earlier` line.
    """
    verify = partial(_verify_pairs, max_edits=max_edits, percent=percent)
    with scratch_step(lines.sparkSession) as save_result:
        line_ids = pairs.select(
            F.explode(F.array("number", "earlier")).alias("number")
        ).distinct()
        texts = _materialize_compacted(
            _prefilter_by_number(lines, line_ids).join(line_ids, "number")
        )
        matches = []
        earlier_texts = texts.selectExpr(
            "number AS earlier", "first AS earlier_place", "line AS earlier_line"
        )
        for is_in_part in _partition_predicates(
            pairs.agg(F.sum("chars")).first()[0], pass_size
        ):
            part = pairs.filter(is_in_part(F.col("number"))).select("number", "earlier")
            with_earlier = lookup_join(part, earlier_texts, "earlier")
            text_pairs = with_earlier.repartition(
                shuffle_partitions(lines.sparkSession), "number"
            ).join(texts, "number")
            text_pairs = _compact_partitions(text_pairs.filter("earlier_place < first"))
            text_pairs = text_pairs.selectExpr(
                "number", "first.*", "line", "earlier_line AS earlier"
            )
            matches.append(
                save_result(
                    _compact_partitions(
                        text_pairs.mapInArrow(
                            verify, f"number long, {_POSITION_SCHEMA}"
                        ).distinct()
                    )
                )
            )
    return union_all(matches)


def _verify_pairs(
    batches: Iterable[pa.RecordBatch], max_edits: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Verify pairs by edit distance. A line's first pair in a batch often matches, in which case the rest are skipped."""

    def filter_matches(batch: pa.RecordBatch, rows: np.ndarray) -> np.ndarray:
        matches = [rows[:0]]
        for start, end in arrays.split_by_size(
            pc.binary_length(batch["line"]).to_numpy()[rows], 4 * arrays.SLICE_BYTES
        ):
            chunk, pair_indices = rows[start:end], np.arange(end - start)
            texts = pa.concat_arrays(
                [batch[name].take(chunk) for name in ("line", "earlier")]
            )
            matches.append(
                chunk[
                    EditDistanceMatcher(texts, max_edits, percent).near(
                        pair_indices, pair_indices + len(pair_indices)
                    )
                ]
            )
        return np.concatenate(matches)

    for batch in filter(len, batches):
        _, first_rows, line_indices = np.unique(
            batch["number"].to_numpy(), return_index=True, return_inverse=True
        )
        matched = filter_matches(batch, first_rows)
        remaining = np.setdiff1d(
            np.flatnonzero(~np.isin(line_indices, line_indices[matched])), first_rows
        )
        yield batch.select(["number", *_POSITION_COLUMNS]).take(
            np.r_[matched, filter_matches(batch, remaining)]
        )


def _still_open(entries: DataFrame, settled: DataFrame) -> DataFrame:
    """Keep the entries that can still reveal a duplicate.

    A known duplicate (in `settled`) is kept in buckets where, by document id, it may precede an unresolved line.
    Long-line buckets with the same members get the same id. A hash collision only adds comparisons.
    `is_cloud` marks buckets with so many known duplicates that the other lines will likely resemble them too.
    """
    known_duplicates = settled.select("number", F.lit(True).alias("is_settled"))
    flagged = _materialize_compacted(
        entries.drop("keys", "chars")
        .join(known_duplicates, "number", "left")
        .fillna({"is_settled": False})
    )
    buckets = flagged.groupBy("bucket").agg(
        F.expr("min(if(is_settled, first.doc, NULL)) AS first_settled"),
        F.expr("max(if(is_settled, NULL, first.doc)) AS last_open"),
        F.expr("count_if(NOT is_settled) AS open"),
        F.bit_xor(F.xxhash64("number")).bitwiseOR(_LONG_LINE_FLAG).alias("members"),
        F.max("is_segment").alias("has_segment"),
        F.expr(
            f"count_if(is_settled) > greatest({_CROWDED_BUCKET_THRESHOLD}, count(*) / 4) AS is_cloud"
        ),
    )
    buckets = buckets.filter("has_segment AND (open > 1 OR first_settled <= last_open)")
    buckets = _materialize_compacted(
        buckets.select("bucket", "last_open", "members", "is_cloud")
    )
    needed = lookup_join(flagged, buckets, "bucket").filter("first.doc <= last_open")
    return needed.withColumn(
        "bucket", F.expr("if(bucket < 0, members, bucket)")
    ).select(*flagged.columns, "is_cloud")


def _deduplicate_by_line(entries: DataFrame) -> DataFrame:
    by_line = entries.repartition("number").groupBy("number", "bucket")
    return by_line.agg(
        F.max("is_segment").alias("is_segment"), F.min("is_settled").alias("is_settled")
    )


def _group_keys_by_line(entries: DataFrame) -> DataFrame:
    """Collect each line's entries into a `keys` array with one element per bucket."""
    keys = F.collect_list(F.struct("bucket", "is_segment", "is_settled")).alias("keys")
    return _deduplicate_by_line(entries).groupBy("number").agg(keys)


def _find_profile_candidates(
    lines: DataFrame,
    small_entries: DataFrame,
    other_entries: DataFrame,
    slice_rows: int,
    pass_size: int,
    max_edits: int,
    percent: int,
) -> DataFrame:
    """Run `find_candidates_in_buckets` on the profiled lines, for the entries of both small and other buckets."""
    small_entries = small_entries.select(
        "bucket", "number", "is_segment", F.lit(False).alias("is_settled")
    )
    entries = small_entries.union(other_entries.select(small_entries.columns))
    results = []
    sample = (
        entries.filter(uniform(0, "number") < 1 / _KEY_COUNT_SAMPLING_INTERVAL)
        .select("bucket", "number")
        .distinct()
    )
    for is_in_part in _partition_predicates(
        sample.count() * _KEY_COUNT_SAMPLING_INTERVAL * PROFILE_BYTES, pass_size
    ):
        part, may_be_large = (
            _deduplicate_by_line(df.filter(is_in_part(F.col("bucket"))))
            for df in (entries, other_entries)
        )
        members = part.join(lines, "number")
        candidates = find_candidates_in_buckets(
            members,
            _POSITION_COLUMNS,
            slice_rows,
            _CROWDED_BUCKET_THRESHOLD,
            max_edits,
            percent,
            may_be_large,
        )
        results.append(_materialize_compacted(candidates.distinct()))
    return union_all(results)


def _filter_unresolved_entries(
    entries: DataFrame, crowded: DataFrame, settled: DataFrame
) -> DataFrame:
    """Keep the entries whose lines need a full-text comparison.

    These belong to short-line buckets, or to `is_cloud` or crowded buckets that have an unresolved line.
    Long-line buckets with the same earliest line are merged, since they share most of their members.
    """
    long_entries = entries.filter("bucket < 0")
    crowded_entries = long_entries.join(
        crowded.select("bucket", "number"), ["bucket", "number"], "left_semi"
    )
    unresolved = crowded_entries.unionByName(
        long_entries.filter("is_cloud AND NOT is_settled")
    ).join(settled, "number", "left_anti")
    unresolved = _materialize_compacted(
        unresolved.select("bucket", "first", F.lit(True).alias("is_open")).distinct()
    )
    last_unresolved = _materialize_compacted(
        unresolved.groupBy("bucket").agg(F.max("first").alias("last_open"))
    )
    members = (
        lookup_join(long_entries, last_unresolved, "bucket")
        .filter("first <= last_open")
        .join(unresolved, ["bucket", "first"], "left")
    )
    members = _materialize_compacted(
        members.select(
            "bucket", "number", "first", F.isnull("is_open").alias("is_settled")
        )
    )
    merged_ids = _materialize_compacted(
        members.groupBy("bucket").agg(
            F.xxhash64(F.min("first")).bitwiseOR(_LONG_LINE_FLAG).alias("merged")
        )
    )
    # Treat unresolved lines as segments so that they are compared with every other line in the merged bucket.
    overrides = {"bucket": F.col("merged"), "is_segment": ~F.col("is_settled")}
    members = (
        lookup_join(members, merged_ids, "bucket").withColumns(overrides).drop("merged")
    )
    return members.unionByName(entries.filter("bucket >= 0").drop("is_cloud"))


def _find_near_duplicates_in_buckets(
    lines: DataFrame, slice_rows: int, pass_size: int, max_edits: int, percent: int
) -> list[DataFrame]:
    """Return the positions of lines that are near duplicates of an earlier line sharing one of their `keys`."""
    short_entries = _deduplicate_bucket_entries(
        _explode_keys(lines, lambda bucket: bucket >= 0)
    )
    short_entries = _split_hot_buckets(short_entries, max_edits, slice_rows).withColumn(
        "is_settled", F.lit(False)
    )
    long_lines = lines.withColumn(
        "keys", F.filter("keys", lambda key: key["bucket"] < 0)
    )
    sizes = long_lines.selectExpr("bigint(length(line)) * size(keys) AS chars").union(
        short_entries.select(F.length("line"))
    )
    matches = []
    for is_in_part in _partition_predicates(
        sizes.agg(F.sum("chars")).first()[0], pass_size
    ):
        part = _explode_keys(long_lines, is_in_part).unionByName(
            short_entries.filter(is_in_part(F.col("bucket")))
        )
        matches.append(
            _materialize_compacted(
                _near_repeats(part, slice_rows, max_edits, percent).distinct()
            )
        )
    return matches


def _deduplicate_bucket_entries(entries: DataFrame) -> DataFrame:
    return _materialize_compacted(
        entries.groupBy("bucket", *_POSITION_COLUMNS, "line").agg(
            F.max("is_segment").alias("is_segment")
        )
    )


def _split_hot_buckets(
    entries: DataFrame, max_edits: int, slice_rows: int
) -> DataFrame:
    """Repeatedly split hot buckets until splitting no longer saves comparisons."""
    finished = []
    while not (
        split_points := materialize(
            _find_hot_bucket_split_points(entries, max_edits, slice_rows)
        )
    ).isEmpty():
        finished.append(lookup_join(entries, split_points, "bucket", "left_anti"))
        schema = "bucket long, doc long, content long, line_no int, line string, key long, is_segment boolean"
        rekeyed = lookup_join(entries, split_points, "bucket").mapInArrow(
            partial(_rekey_entries, max_edits=max_edits), schema
        )
        entries = _deduplicate_bucket_entries(
            rekeyed.withColumn("bucket", F.xxhash64("bucket", "key"))
        )
    return union_all([entries, *finished])


def _find_hot_bucket_split_points(
    entries: DataFrame, max_edits: int, slice_rows: int
) -> DataFrame:
    @F.arrow_udf("array<int>")
    def choose_split_points(samples: pa.Array) -> pa.Array:
        return pa.array(
            [choose_segment_boundaries(sample.values, max_edits) for sample in samples],
            pa.list_(pa.int32()),
        )

    segments = entries.filter("is_segment").withColumn(
        "draw", uniform(0, "bucket", *_POSITION_COLUMNS)
    )
    hot_buckets = (
        segments.groupBy("bucket")
        .agg(F.expr(f"sum({_LINE_WEIGHT_EXPR}) AS weight"))
        .filter(F.col("weight") > slice_rows)
    )
    sample = lookup_join(segments, materialize(hot_buckets), "bucket").filter(
        F.col("draw") * F.col("weight") < _SAMPLED_LINES
    )
    samples = sample.groupBy("bucket").agg(
        F.expr("sort_array(collect_list(struct(draw, line))).line AS sample")
    )
    return samples.select("bucket", choose_split_points("sample").alias("cuts")).filter(
        "cuts IS NOT NULL"
    )


def _rekey_entries(
    batches: Iterable[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in arrays.split_by_size(
            pc.binary_length(batch["line"]).to_numpy(), arrays.SLICE_BYTES
        ):
            chunk = batch[start:end]
            split_points = chunk["cuts"].flatten().to_numpy().reshape(len(chunk), -1)
            rows, keys, is_unshifted = keys_at_boundaries(
                chunk["line"], split_points, max_edits
            )
            rekeyed = (
                chunk.select(["bucket", *_POSITION_COLUMNS, "line"])
                .take(rows)
                .append_column("key", pa.array(keys))
            )
            yield rekeyed.append_column(
                "is_segment", pc.and_(chunk["is_segment"].take(rows), is_unshifted)
            )


def _near_repeats(
    candidates: DataFrame, slice_rows: int, max_edits: int, percent: int
) -> DataFrame:
    tiles = in_tiles(
        candidates,
        _POSITION_COLUMNS,
        slice_rows,
        _LINE_WEIGHT_EXPR,
        is_host="is_segment",
    )
    return tiles.mapInArrow(
        partial(_verify_tiles, max_edits=max_edits, percent=percent), _POSITION_SCHEMA
    )


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], max_edits: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the positions of lines with an earlier near duplicate in their tile, stopping at each line's first match."""
    for batch in rebatch_by_tile(batches):
        matcher = EditDistanceMatcher(batch["line"], max_edits, percent)
        is_segment, is_settled = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("is_segment", "is_settled")
        )
        is_duplicate = is_settled.copy()
        for later, earlier in iter_candidate_pairs(batch, is_done=is_duplicate):
            is_eligible = is_segment[later] | is_segment[earlier]
            later = later[is_eligible]
            earlier = earlier[is_eligible]
            is_duplicate[later[matcher.near(later, earlier)]] = True
        yield batch.select(_POSITION_COLUMNS).filter(is_duplicate & ~is_settled)


def _aggregate_removals(exact: DataFrame, near: DataFrame) -> DataFrame:
    duplicates = exact.withColumn("is_near", F.lit(False)).unionByName(
        near.withColumn("is_near", F.lit(True))
    )
    return (
        duplicates.repartition(*_DOC_KEY_COLUMNS)
        .groupBy(*_DOC_KEY_COLUMNS)
        .agg(
            F.expr("sort_array(collect_set(line_no)) AS removed"),
            F.expr("size(collect_set(line_no) FILTER (WHERE is_near)) AS n_near"),
        )
    )


def _apply_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    # Use a shuffle hash join: the removals are far smaller than the texts, which a sort-merge join would buffer to sort.
    joined = pack_row(docs, **_document_key()).join(
        removals.hint("shuffle_hash"), _DOC_KEY_COLUMNS, "left"
    )
    with_lines = joined.withColumn(
        "lines", F.split(F.col("row.text").cast("string"), "\n")
    )
    retained_sql = let(
        "own",
        "lines",
        "transform(array_except(sequence(0, size(own) - 1), removed), number -> own[number])",
    )
    removed = F.coalesce("removed", F.array())
    n_near = F.coalesce("n_near", F.lit(0)).cast("long")
    return unpack_row(
        with_lines,
        text=F.when(F.isnull("removed"), F.col("row.text").cast("string")).otherwise(
            F.array_join(F.expr(retained_sql), "\n")
        ),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"),
        removed_lines=removed,
        n_exact=F.size(removed) - n_near,
        n_near=n_near,
    )
