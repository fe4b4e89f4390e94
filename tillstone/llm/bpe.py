"""Byte-level BPE encoding and decoding with a given rank table, run in the tasks that read the texts.

Each task splits a slice of texts into pieces with `pretokenize`. Distinct pieces that miss the cache
are merged in one batch, and their tokens are mapped back onto the slice. Both steps are vectorized.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import repeat
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm import arrays
from tillstone.llm.frames import pack_row, unpack_row, sanitized_text
from tillstone.llm.pretokenize import PieceSplitter
from tillstone.runtime.sizing import repartition_for_parallelism

# The maximum piece size for vectorized merging and caching, and the number of pieces cached per task.
_SHORT_PIECE_BYTES = 64
_CACHED_PIECES = 2**15


class Vocabulary:
    """A BPE rank table. A token's rank is both its id and its merge priority, lowest first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must count from 0 without gaps")
        self._ranks = dict(ranks)
        self._bytes, self._offsets = arrays.to_bytes_and_offsets(
            pa.array(sorted(ranks, key=ranks.get), pa.binary())
        )
        self.lengths = np.diff(self._offsets)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] * len(ranks) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        # Looking up an unknown pair returns index -1, which holds a sentinel rank higher than any token's.
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_ranks = np.array([*merges.values(), len(ranks)])

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a local rank file with one base64-encoded token and its rank per line."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def __len__(self) -> int:
        return len(self._ranks)

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Tokenize a piece by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

        A heap of candidate pairs keeps this O(n log n), even for a piece of a million bytes.
        """
        get_rank, size = self._ranks.get, len(piece)
        if (piece_id := get_rank(piece)) is not None:
            return (piece_id,)
        # Parts are indexed by start offset. An end of 0 marks a part that was merged into its predecessor.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not start < middle < end or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start > 0
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return tuple(
            [get_rank(piece[start:end]) for start, end in enumerate(ends) if end]
        )

    def merge_all(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids that `merge` would produce for each piece. Pieces must be non-empty.

        Short pieces are vectorized: each pass merges the best pair in every piece that still has one.
        """
        data, offsets = arrays.to_bytes_and_offsets(pieces)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        texts = pieces.to_numpy(zero_copy_only=False)
        # A piece's ids are stored in order within its byte range, with -1 in the unused slots.
        ids = np.full(len(data), -1)
        ids[starts] = piece_ids = np.fromiter(
            map(self._ranks.get, texts, repeat(-1)), np.int64, len(texts)
        )
        is_long = sizes > _SHORT_PIECE_BYTES
        for start, merged in zip(starts[is_long], map(self.merge, texts[is_long])):
            ids[start : start + len(merged)] = merged

        needs_merge = (piece_ids < 0) & ~is_long
        slots = arrays.concat_ranges(starts[needs_merge], sizes[needs_merge])
        counts = sizes[needs_merge]
        ids[slots] = self._byte_ids[data[slots]]
        while len(slots):
            tokens, ends = ids[slots], np.cumsum(counts)
            ranks = self._pair_ranks[
                self._pairs.get_indexer(tokens * len(self) + np.roll(tokens, -1))
            ]
            ranks[ends - 1] = len(self)
            best = np.minimum.reduceat(
                ranks * len(slots) + np.arange(len(slots)), ends - counts
            ) % len(slots)
            has_pair = ranks[best] < len(self)
            best = best[has_pair]
            is_active = np.repeat(has_pair, counts)
            ids[slots[best]], ids[slots[best + 1]], is_active[best + 1] = (
                ranks[best],
                -1,
                False,
            )
            slots = slots[is_active]
            counts = counts[has_pair] - 1
        return arrays.list_array(
            ids[ids >= 0].astype(np.int32), arrays.lengths_to_offsets(ids >= 0)[offsets]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids, delimited by `offsets`, to bytes."""
        lengths = self.lengths[ids]
        data = self._bytes[arrays.concat_ranges(self._offsets[ids], lengths)]
        return arrays.binary_array(data, arrays.lengths_to_offsets(lengths)[offsets])


class _MergeCache:
    """A per-task LFU cache of the token ids of short pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pieces = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)
        self._tokens = vocabulary.merge_all(self._pieces)

    def tokens_of(self, pieces: pa.Array) -> np.ndarray:
        """Return the concatenated token ids of all pieces, and update the cache."""
        # Dictionary indices follow first appearance, so cached pieces keep their indices and new ones come after.
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        num_cached = len(self._pieces)
        distinct = encoded.dictionary
        indices = encoded.indices[num_cached:].to_numpy()
        tokens = pa.concat_arrays(
            [self._tokens, self._vocabulary.merge_all(distinct[num_cached:])]
        )

        counts = np.bincount(indices, minlength=len(distinct))
        counts[:num_cached] += self._uses
        retained = np.flatnonzero(
            pc.binary_length(distinct).to_numpy() <= _SHORT_PIECE_BYTES
        )
        retained = retained[
            np.argsort(counts[retained], kind="stable")[-_CACHED_PIECES:]
        ]
        self._pieces, self._tokens, self._uses = (
            distinct.take(retained),
            tokens.take(retained),
            counts[retained],
        )
        return tokens.take(indices).flatten().to_numpy()


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize `text`, adding `token_ids` and `token_offsets`, the UTF-8 byte offset at which each token starts.

    With `round_trip`, the same pass also adds `decoded`, the ids decoded back to bytes. There are no
    special tokens. Null text is treated as empty, invalid UTF-8 is read as U+FFFD, and texts are never
    truncated. All rows are kept, including duplicates. Output columns overwrite any of the same name.
    """
    splitter = PieceSplitter()
    output_types = {"token_ids": "array<int>", "token_offsets": "array<int>"} | (
        {"decoded": "binary"} if round_trip else {}
    )

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in output_types.items())
    )
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _MergeCache(vocabulary)
        for batch in batches:
            for texts in arrays.iter_text_slices(batch):
                ids, starts, offsets = _encode_slice(texts, splitter, vocabulary, cache)
                fields = [
                    arrays.list_array(ids, offsets),
                    arrays.list_array(starts, offsets),
                ]
                if round_trip:
                    fields.append(vocabulary.decode(ids, offsets))
                yield pa.StructArray.from_arrays(fields, list(output_types))

    encoded_df = pack_row(
        repartition_for_parallelism(docs), tokens=encode_udf(sanitized_text())
    )
    return unpack_row(
        encoded_df, **{name: F.col("tokens")[name] for name in output_types}
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` to bytes in `decoded`, which is null if the array is null or has a null or unknown id."""

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = batch.value_lengths().to_numpy()
            for start, end in arrays.split_by_size(counts, arrays.SLICE_BYTES):
                yield vocabulary.decode(
                    batch[start:end].flatten().to_numpy(),
                    arrays.lengths_to_offsets(counts[start:end]),
                )

    is_valid = F.forall(
        "token_ids", lambda token_id: token_id.between(0, len(vocabulary) - 1)
    )
    valid_ids = (
        F.when(is_valid, F.col("token_ids")).otherwise(F.array()).cast("array<int>")
    )
    return df.withColumn("decoded", F.when(is_valid, decode_udf(valid_ids)))


def _encode_slice(
    texts: pa.Array, splitter: PieceSplitter, vocabulary: Vocabulary, cache: _MergeCache
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flat token ids, each token's byte offset within its text, and each text's offset into the ids."""
    data, text_offsets = arrays.to_bytes_and_offsets(texts)
    # Every byte except a UTF-8 continuation byte (10xxxxxx) starts a character.
    piece_starts = np.flatnonzero(data >> 6 != 0b10)[
        splitter.starts(*arrays.code_points(texts))
    ]
    ids = cache.tokens_of(arrays.binary_array(data, np.append(piece_starts, len(data))))
    starts = arrays.lengths_to_offsets(vocabulary.lengths[ids])
    offsets = np.searchsorted(starts, text_offsets)
    return (
        ids,
        (starts[:-1] - np.repeat(text_offsets[:-1], np.diff(offsets))).astype(np.int32),
        offsets,
    )
