import base64
import hashlib
import os
import random
import sys
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows
from tillstone.llm import arrays, bpe, jobs
from tillstone.llm.pretokenize import PieceSplitter

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "''''   \n\t\x1c\x85 strevmldSé7½.😀́"


@pytest.fixture(scope="module")
def rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    return bpe.Vocabulary.load(rank_file)


@pytest.fixture(scope="module")
def library(rank_file):
    entries = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def splitter():
    return PieceSplitter()


@settings(max_examples=1000, deadline=None)
@given(texts=st.lists(st.text(EDGE_CASE_CHARS, max_size=24), min_size=1, max_size=5))
def test_piece_boundaries_match_pretokenize_regex(splitter, texts):
    code_points, offsets = arrays.code_points(pa.array(texts))
    expected_starts = [
        offset + match.start()
        for offset, text in zip(offsets, texts)
        for match in regex.finditer(PRETOKENIZE_PATTERN, text)
    ]
    assert (
        np.flatnonzero(splitter.starts(code_points, offsets)).tolist()
        == expected_starts
    )


@pytest.mark.parametrize(
    ("lead", "kind"), [("a", r"\p{L}"), ("1", r"\p{N}"), ("\t", r"\s")]
)
def test_character_classes_match_tiktoken_for_every_code_point(splitter, lead, kind):
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype(np.uint32)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_filter = tiktoken.Encoding(
        "sieve", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    pairs = np.stack(
        [np.full_like(code_points, ord(lead)), code_points], axis=1
    ).ravel()
    continues_piece = ~splitter.starts(pairs, np.arange(0, len(pairs) + 1, 2))[1::2]
    expected_chars = bytes(
        class_filter.encode_ordinary(code_points.tobytes().decode("utf-32-le"))
    ).decode()
    assert code_points[continues_piece].tobytes().decode("utf-32-le") == expected_chars


@settings(max_examples=300, deadline=None)
@given(
    tokens=st.lists(
        st.text("abc", min_size=2, max_size=4).map(str.encode), unique=True, max_size=30
    ),
    pieces=st.lists(
        st.text("abc", min_size=1, max_size=80).map(str.encode), max_size=8
    ),
)
def test_merge_and_merge_all_match_tiktoken_for_arbitrary_ranks(tokens, pieces):
    ranks = {
        token: rank
        for rank, token in enumerate([*tokens, *(bytes([byte]) for byte in range(256))])
    }
    reference = tiktoken.Encoding(
        "any", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    expected = [reference.encode_ordinary(piece.decode()) for piece in pieces]
    vocab = bpe.Vocabulary(ranks)
    assert vocab.merge_all(pa.array(pieces, pa.binary())).to_pylist() == expected
    assert [list(vocab.merge(piece)) for piece in pieces] == expected


def test_full_merge_cache_returns_same_tokens(monkeypatch, vocabulary):
    monkeypatch.setattr(bpe, "_CACHED_PIECES", 50)
    rng = random.Random(2)
    cache = bpe._MergeCache(vocabulary)
    for _ in range(20):
        pieces = [*generate_text(rng, 30).encode().split(), b"long" * 20]
        expected = [token for piece in pieces for token in vocabulary.merge(piece)]
        assert cache.tokens_of(pa.array(pieces)).tolist() == expected


def test_ids_offsets_and_round_trip_for_edge_case_and_long_texts(
    spark, vocabulary, library
):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(EDGE_CASE_CHARS, k=80)) for _ in range(200)
    ]
    texts += [
        "<|endoftext|>",
        "a" * 20_001,
        " " * 5000 + "x",
        generate_text(rng, 150_000),
    ]
    texts.append(generate_text(rng, 3000).replace(" ", ""))
    rows = [*enumerate(texts), (9, texts[9]), (None, "it's")]
    expected = []
    for doc_id, text in rows:
        token_ids = library.encode_ordinary(text or "")
        offsets = list(
            accumulate(map(len, library.decode_tokens_bytes(token_ids)), initial=0)
        )[:-1]
        expected.append(
            (doc_id, token_ids, offsets, (text or "").encode(), "untouched")
        )
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert_rows_equal(
        decoded_df.select("doc_id", "token_ids", "token_offsets", "decoded", "tokens"),
        expected,
    )


def test_invalid_utf8_is_replaced_and_unknown_ids_decode_to_null(spark, vocabulary):
    # These bytes are intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.encode(invalid_utf8_df, vocabulary, round_trip=True).first().decoded
        == "a�b".encode()
    )
    token_ids_df = table(
        spark,
        enumerate([None, [], [64], [-1], [64, None], [len(vocabulary)]]),
        "n int, token_ids array<int>",
    )
    assert_rows_equal(
        bpe.decode(token_ids_df, vocabulary).select("n", "decoded"),
        enumerate([None, b"", b"a", None, None, None]),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encode_handles_empty_table_and_null_or_empty_text(spark, vocabulary, rows):
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, round_trip=True)
    assert_rows_equal(
        encoded_df.select("token_ids", "decoded"), [([], b"")] * len(rows)
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(spark, corpus_dir, library):
    expected = []
    for row in read_rows(corpus_dir, "documents"):
        token_ids = library.encode_ordinary(row["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows_equal(jobs.bpe_round_trip(spark, corpus_dir), expected)
