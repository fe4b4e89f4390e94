import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows
from tillstone.llm import grams, jobs, lines
from tillstone.llm.edit_distance import EditDistanceMatcher
from tillstone.llm.grams import (
    CONTEXT_BITS,
    gram_keys,
    gram_keys_with_context,
    min_line_length,
)
from tillstone.llm.lines import dedup_lines
from tillstone.llm.profiles import ProfileFilter, compute_profiles
from tillstone.llm.segments import (
    keys_at_boundaries,
    substring_keys,
    choose_segment_boundaries,
)
from tillstone.runtime.scratch import new_scratch_folder


def edit_distance(left, right, cutoff=None):
    """Compute the full-matrix Levenshtein distance, stopping early once an entire row exceeds `cutoff`."""
    row = columns = np.arange(len(right) + 1)
    right_code_points = np.fromiter(map(ord, right), int)
    for char in left:
        prev_row, row = row, row + 1
        row[1:] = np.minimum(row[1:], prev_row[:-1] + (right_code_points != ord(char)))
        row = np.minimum.accumulate(row - columns) + columns
        if cutoff is not None and row.min() > cutoff:
            break
    return row[-1]


def add_typos(rng, text, edits, alphabet="abé😀 "):
    """Apply up to `edits` random insertions, deletions or substitutions to the text."""
    for _ in range(edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def brute_force_dedup(rows, max_edits=2, min_chars=20):
    def is_near_duplicate(line, seen_line):
        limit = max(max_edits, max(len(line), len(seen_line)) // 20)
        return (
            abs(len(seen_line) - len(line)) <= limit
            and edit_distance(line, seen_line, limit) <= limit
        )

    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        doc_lines, exact, near = [] if text is None else text.split("\n"), [], []
        for line_no, line in enumerate(doc_lines):
            candidates = (
                seen_line for seen_line in seen if len(seen_line) >= min_chars
            )
            if line in seen:
                exact.append(line_no)
            elif line.strip(" \t\v\f\r"):
                if len(line) >= min_chars and any(
                    is_near_duplicate(line, seen_line) for seen_line in candidates
                ):
                    near.append(line_no)
                seen.add(line)
        deduped_text = "\n".join(
            line
            for line_no, line in enumerate(doc_lines)
            if line_no not in exact + near
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(doc_lines),
            len(exact),
            len(near),
            sorted(exact + near),
        )
    return [results[row] for row in rows]


def select_result_columns(df):
    return df.select("doc_id", "text", "n_lines", "n_exact", "n_near", "removed_lines")


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=8, max_size=45), st.integers(0, 6), st.integers())
def test_banded_edit_distance_matches_full_matrix(text, limit, seed):
    rng = random.Random(seed)
    texts = [add_typos(rng, text, rng.randrange(6), "abc") for _ in range(8)] + [
        "a",
        "bc",
    ]
    left, right = np.tril_indices(len(texts))
    expected = [
        pair
        for pair, (a, b) in enumerate(zip(left, right))
        if edit_distance(texts[a], texts[b]) <= limit
    ]
    assert (
        EditDistanceMatcher(pa.array(texts), limit).near(left, right).tolist()
        == expected
    )


@pytest.mark.parametrize("max_edits", range(5))
def test_near_duplicates_share_a_key_for_any_segment_boundaries(max_edits):
    rng = random.Random(max_edits)
    for _ in range(500):
        line = "".join(rng.choices("abcdefghij", k=rng.randint(3 * max_edits + 1, 40)))
        texts = sorted([line, add_typos(rng, line, max_edits)], key=len)
        pair = pa.array(texts)
        shorter_keys, longer_keys = substring_keys(pair, max_edits)
        assert set(shorter_keys[: max_edits + 1]) & set(longer_keys)
        boundaries = [
            0,
            *sorted(rng.sample(range(1, len(texts[0])), max_edits)),
            len(texts[0]),
        ]
        rows, keys, is_unshifted = keys_at_boundaries(
            pair, np.array([boundaries] * 2), max_edits
        )
        assert set(keys[(rows == 0) & is_unshifted]) & set(keys[rows == 1])


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "slice_rows"), [(2, 20, 8), (3, 7, 1024)]
)
def test_dedup_matches_brute_force(
    spark, as_if_large, max_edits, min_chars, slice_rows
):
    rng = random.Random(1)
    base_lines = [generate_text(rng, rng.randint(1, 7)) for _ in range(40)] + ["", "  "]
    texts = [
        "\n".join(
            add_typos(rng, rng.choice(base_lines), rng.randrange(5)) for _ in range(5)
        )
        for _ in range(60)
    ]
    texts += [
        f"a footer that many pages share, number {rng.randrange(10**5):05}"
        for _ in range(60)
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS * 2, -5),
        (-5, texts[0]),
        (40, texts[45]),
        (None, texts[1] + "\nits own line"),
    ]
    deduped_df = dedup_lines(documents(spark, rows), max_edits, min_chars, slice_rows)
    expected = brute_force_dedup(rows, max_edits, min_chars)
    assert sum(row[4] for row in expected) > 50
    assert_rows_equal(select_result_columns(deduped_df), expected)
    assert_rows_equal(
        deduped_df.select("row", "lines", "content").distinct(), [("untouched",) * 3]
    )


@settings(max_examples=50, deadline=None)
@given(
    st.text("abc", min_size=30, max_size=150),
    st.integers(0, 3),
    st.integers(1, 25),
    st.integers(),
)
def test_length_relative_edit_limit_matches_full_matrix(text, limit, percent, seed):
    rng = random.Random(seed)
    texts = [
        add_typos(rng, text, rng.randrange(percent + 2), "abc") for _ in range(6)
    ] + ["a", "bc"]
    left, right = np.tril_indices(len(texts))
    limits = [max(limit, len(text) * percent // 100) for text in texts]
    is_near = [
        edit_distance(texts[a], texts[b]) <= max(limits[a], limits[b])
        for a, b in zip(left, right)
    ]
    assert (
        EditDistanceMatcher(pa.array(texts), limit, percent).near(left, right).tolist()
        == np.flatnonzero(is_near).tolist()
    )


@pytest.mark.parametrize("letters", [256, 257, 2**16, 2**16 + 1])
def test_large_alphabet_has_no_character_collisions(letters):
    rng = random.Random(letters)
    alphabet = "".join(map(chr, range(0x10000, 0x10000 + letters)))
    # Synthetic data: variants of a line built from the alphabet's first and last characters.
    boundary_chars = alphabet[0] + alphabet[-1]
    line = "".join(rng.choices(boundary_chars, k=200))
    texts = [add_typos(rng, line, edits, boundary_chars) for edits in range(0, 28, 2)]
    left, right = np.tril_indices(len(texts))
    limits = [len(text) // 20 for text in texts]
    is_near = [
        edit_distance(texts[a], texts[b]) <= max(limits[a], limits[b])
        for a, b in zip(left, right)
    ]
    assert len(texts) < sum(is_near) < len(is_near)
    assert (
        EditDistanceMatcher(pa.array([*texts, alphabet]), 2, 5)
        .near(left, right)
        .tolist()
        == np.flatnonzero(is_near).tolist()
    )


@pytest.mark.parametrize(("max_edits", "percent"), [(2, 5), (0, 5), (3, 12), (0, 25)])
def test_long_lines_share_a_key_at_edit_limit(max_edits, percent):
    rng = random.Random(percent)
    for _ in range(300):
        length = (
            min_line_length(max_edits, percent)
            + max_edits
            + 1
            + rng.randrange(rng.choice([3, 900]))
        )
        line = rng.choices(rng.choice(["a", "ab", "abcdefghij"]), k=length)
        edits, edited = length * percent // 100, list(line)
        edit_patterns = rng.choice([[""], ["#"], ["#{}"], ["", "#", "#{}"]])
        spaced_positions = [(2 * i + 1) * length // (2 * edits) for i in range(edits)]
        for pos in rng.choice(
            [spaced_positions, range(edits), rng.sample(range(length), edits)]
        ):
            edited[pos] = rng.choice(edit_patterns).format(line[pos])
        rows, keys, is_segment = gram_keys(
            pa.array(["".join(line), "".join(edited)]), max_edits, percent
        )
        assert set(keys[rows == 0]) & set(keys[rows == 1]) & set(keys[is_segment])


@pytest.mark.parametrize("in_passes", [False, True])
def test_removes_long_lines_with_replaced_words(spark, monkeypatch, in_passes):
    if in_passes:
        monkeypatch.setattr(lines, "_CHARS_IN_ONE_PASS", 0)
    rng = random.Random(5)

    def replace_words(line, count):
        words = line.split()
        for pos in rng.sample(range(len(words)), count):
            words[pos] = "other"
        return " ".join(words)

    # Synthetic data: base lines, copies with one word replaced, and copies on both sides of the edit limit.
    long_lines, short_lines = (
        [generate_text(rng, n_words) for n_words in sizes]
        for sizes in ((50, 87, 150), (8, 9, 10, 20))
    )
    texts = long_lines + [replace_words(line, 1) for line in long_lines]
    texts += [replace_words(line, rng.randint(2, 10)) for line in long_lines * 12]
    texts += [add_typos(rng, line, rng.randrange(6)) for line in short_lines * 12]
    rows = list(enumerate(texts))
    expected = brute_force_dedup(rows)
    assert [row[4] for row in expected[:6]] == [0, 0, 0, 1, 1, 1] and {
        row[4] for row in expected[6:42]
    } == {0, 1}
    assert_rows_equal(
        select_result_columns(dedup_lines(documents(spark, rows), slice_rows=8)),
        expected,
    )


@pytest.mark.parametrize(
    ("max_edits", "percent"), [(2, 5), (1, 5), (0, 5), (3, 12), (1, 25)]
)
def test_near_duplicates_share_a_segment_with_similar_context(max_edits, percent):
    rng = random.Random(percent)
    for _ in range(400):
        length = (
            min_line_length(max_edits, percent)
            + max_edits
            + 1
            + rng.randrange(rng.choice([30, 400]))
        )
        line = rng.choices("abcdefghijklmnopqrstuvwxyz", k=length)
        edits = length * percent // 100
        edited = list(line)
        step = rng.randint(1, length // edits)
        spaced_positions = range(rng.randrange(step), length, step)
        for pos in rng.choice(
            [
                spaced_positions[:edits],
                spaced_positions[-edits:],
                rng.sample(range(length), edits),
            ]
        ):
            edited[pos] = rng.choice(["", "~", "|{}"]).format(line[pos])
        pair = pa.array(["".join(line), "".join(edited)])
        rows, keys, is_segment, contexts, is_probe = gram_keys_with_context(
            pair, max_edits, percent
        )
        left, right = np.nonzero(
            (keys[:, None] == keys)
            & (rows[:, None] != rows)
            & is_probe[:, None]
            & is_segment
        )
        assert np.bitwise_count(contexts[left] ^ contexts[right]).min() <= CONTEXT_BITS


@pytest.mark.parametrize("limit", ["_HOT_WHEN_PACKED", "_HOT_WHEN_MATCHED"])
def test_finds_all_duplicates_with_hot_keys(spark, limit):
    rng = random.Random(6)
    # Synthetic data: enough near-duplicates of one line to exceed the hot key threshold.
    line = generate_text(rng, 20)
    count = getattr(lines, limit) + 50
    docs_df = documents(
        spark, ((doc_id, f"{line} {doc_id:04}") for doc_id in range(count))
    )
    assert_rows_equal(
        dedup_lines(docs_df).select("doc_id", "n_near"),
        [(doc_id, min(doc_id, 1)) for doc_id in range(count)],
    )


def test_lines_sharing_only_a_phrase_are_rarely_candidates(spark, monkeypatch):
    rng = random.Random(7)
    candidate_counts = []
    original_placed = lines._placed

    def spy_placed(shared_df, originals_df):
        candidate_counts.append(shared_df.count())
        return original_placed(shared_df, originals_df)

    def random_letters(count):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=count))

    monkeypatch.setattr(lines, "_placed", spy_placed)
    texts = [
        random_letters(40) + phrase + random_letters(140)
        for phrase in [random_letters(20) for _ in range(100)] * 4
    ]
    assert (
        dedup_lines(documents(spark, enumerate(texts))).filter("n_near > 0").isEmpty()
    )
    assert candidate_counts[0] < len(texts) / 10


def test_lines_sharing_a_passage_at_different_offsets_are_not_candidates(
    spark, monkeypatch
):
    rng = random.Random(13)
    candidate_counts = []
    original_placed = lines._placed

    def spy_placed(shared_df, originals_df):
        candidate_counts.append(shared_df.count())
        return original_placed(shared_df, originals_df)

    def random_letters(count):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=count))

    monkeypatch.setattr(lines, "_placed", spy_placed)
    # Synthetic data: shifting a passage by 12 characters takes 24 edits, and the limit for these lines is 15.
    passages = [random_letters(200) for _ in range(100)]
    texts = [
        random_letters(offset) + passage + random_letters(100 - offset)
        for passage in passages
        for offset in (40, 52)
    ]
    assert (
        dedup_lines(documents(spark, enumerate(texts))).filter("n_near > 0").isEmpty()
    )
    assert candidate_counts == [0]


@pytest.mark.parametrize(
    ("max_edits", "percent"), [(2, 5), (0, 5), (30, 1), (3, 12), (0, 25)]
)
def test_margins_are_compatible_for_any_shift_within_edit_limit(max_edits, percent):
    rng = random.Random(percent)
    for _ in range(300):
        length = min_line_length(max_edits, percent) + rng.randrange(
            rng.choice([30, 400])
        )
        line = "".join(rng.choices("abcdefghijklmnopé😀", k=length))
        edits = length * percent // (100 - percent)
        offset = rng.choice([0, edits, rng.randint(0, edits)])
        pair = pa.array([line, "#" * offset + line + "#" * (edits - offset)])
        rows, keys, is_segment, contexts, is_probe, margins = (
            grams.gram_keys_with_margins(pair, max_edits, percent)
        )
        left, right = np.nonzero(
            (keys[:, None] == keys)
            & (rows[:, None] != rows)
            & is_probe[:, None]
            & is_segment
        )
        has_similar_context = (
            np.bitwise_count(contexts[left] ^ contexts[right]) <= CONTEXT_BITS
        )
        assert (
            has_similar_context
            & grams.margins_compatible(margins[left], margins[right])
        ).any()


def test_only_duplicate_candidates_are_grouped_with_their_text(spark, monkeypatch):
    rng = random.Random(14)
    grouped_counts = []
    dataframe_cls = type(spark.range(0))
    original_group_by = dataframe_cls.groupBy

    def spy_group_by(self, *columns):
        if "line" in self.columns and "digest_2" in map(str, columns):
            grouped_counts.append(self.count())
        return original_group_by(self, *columns)

    monkeypatch.setattr(dataframe_cls, "groupBy", spy_group_by)
    texts = [generate_text(rng, 40) for _ in range(200)]
    deduped_df = dedup_lines(documents(spark, enumerate(texts + texts[:5])))
    assert_rows_equal(
        deduped_df.select("doc_id", "n_exact"),
        [(doc_id, doc_id // 200) for doc_id in range(205)],
    )
    assert grouped_counts == [10]


def test_finds_all_duplicates_with_bitmap_false_positives_and_many_variants_per_document(
    spark, monkeypatch
):
    monkeypatch.setattr("tillstone.llm.frames._BITMAP_WORDS", 1)
    rng = random.Random(15)
    # Synthetic data: variants of two lines with typos, some of which appear twice.
    base_lines = [generate_text(rng, n_words) for n_words in (25, 40)]
    variants = [
        add_typos(rng, line, rng.randrange(len(line) // 15)) for line in base_lines * 50
    ]
    rows = [(2, "\n".join(variants[50:])), (1, "\n".join(variants[:80]))]
    expected = brute_force_dedup(rows)
    assert all(row[3] and row[4] for row in expected)
    assert_rows_equal(
        select_result_columns(dedup_lines(documents(spark, rows), slice_rows=16)),
        expected,
    )


def test_cleans_up_intermediate_tables(spark):
    rng = random.Random(8)
    scratch_dir = Path(urlparse(new_scratch_folder(spark)).path).parent
    existing_files = set(scratch_dir.rglob("*.parquet"))
    originals = [generate_text(rng, 300) for _ in range(200)]
    texts = originals + [f"{line} again" for line in originals]
    deduped_df = dedup_lines(documents(spark, enumerate(texts)))
    assert (
        sum(
            file.stat().st_size
            for file in set(scratch_dir.rglob("*.parquet")) - existing_files
        )
        < sum(map(len, texts)) / 10
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "n_near"),
        [(doc_id, doc_id // 200) for doc_id in range(400)],
    )


def test_intermediate_file_count_does_not_grow_with_shuffle_partitions(
    spark, monkeypatch
):
    session = spark.newSession()
    rng = random.Random(11)
    file_counts = []
    session.conf.set(
        "spark.sql.shuffle.partitions", 4 * spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    writer_cls = type(session.range(0).write)
    original_parquet = writer_cls.parquet

    def spy_parquet(self, path, **options):
        original_parquet(self, path, **options)
        file_counts.append(len(list(Path(urlparse(path).path).glob("*.parquet"))))

    monkeypatch.setattr(writer_cls, "parquet", spy_parquet)
    originals = [generate_text(rng, 40) for _ in range(100)]
    deduped_df = dedup_lines(
        documents(
            session, enumerate(originals + [f"{line} again" for line in originals])
        )
    )
    assert max(file_counts) <= spark.sparkContext.defaultParallelism
    assert_rows_equal(
        deduped_df.select("doc_id", "n_near"),
        [(doc_id, doc_id // 100) for doc_id in range(200)],
    )


def test_skew_handling_applies_only_to_crowded_buckets(spark, monkeypatch):
    rng = random.Random(12)
    crowded_doc_ids = set()
    original_still_open = lines._still_open

    def spy_still_open(entries_df, resolved_df):
        crowded_doc_ids.update(
            row.doc for row in entries_df.select("first.doc").collect()
        )
        return original_still_open(entries_df, resolved_df)

    monkeypatch.setattr(lines, "_still_open", spy_still_open)
    # Synthetic data: two groups of near-duplicates, one at the crowded bucket threshold and one just above it.
    uncrowded_line, crowded_line = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200)) for _ in range(2)
    )
    threshold = lines._CROWDED_BUCKET_THRESHOLD
    texts = [
        f"{uncrowded_line if doc_id < threshold else crowded_line} {doc_id:02}"
        for doc_id in range(2 * threshold + 1)
    ]
    rows = list(enumerate(texts))
    assert_rows_equal(
        select_result_columns(dedup_lines(documents(spark, rows), slice_rows=2)),
        brute_force_dedup(rows),
    )
    assert crowded_doc_ids == set(range(threshold, len(texts)))


def test_lines_sharing_a_passage_are_pruned_without_comparing_text(spark, monkeypatch):
    rng = random.Random(9)
    candidate_counts = []
    original_near_repeats = lines._near_repeats

    def spy_near_repeats(candidates_df, *args, **kwargs):
        candidate_counts.append(candidates_df.count())
        return original_near_repeats(candidates_df, *args, **kwargs)

    monkeypatch.setattr(lines, "_near_repeats", spy_near_repeats)
    # Synthetic data: distinct lines that share one passage, plus copies of ten of them with typos.
    passage = generate_text(rng, 15)
    texts = [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
        for _ in range(100)
    ]
    rows = list(
        enumerate(texts + [add_typos(rng, line, 9) + "!" for line in texts[-10:]])
    )
    assert_rows_equal(
        select_result_columns(dedup_lines(documents(spark, rows), slice_rows=8)),
        brute_force_dedup(rows),
    )
    assert sum(candidate_counts) == 0


def test_finds_all_duplicates_among_many_similar_lines(spark, as_if_large):
    rng = random.Random(10)
    # Synthetic data: variants of two lines with enough typos that only some are near-duplicates of each other.
    base_lines = [generate_text(rng, n_words) for n_words in (25, 40)]
    rows = list(
        enumerate(
            add_typos(rng, line, len(line) // 25 + rng.randrange(3))
            for line in base_lines * 60
        )
    )
    expected = brute_force_dedup(rows)
    assert 10 < sum(row[4] for row in expected) < 110
    assert_rows_equal(
        select_result_columns(dedup_lines(documents(spark, rows), slice_rows=16)),
        expected,
    )


@pytest.mark.parametrize("length", [60, 700, 1030, 2000, 2100, 6000])
def test_filters_keep_pairs_at_edit_limit(length):
    rng, edits = random.Random(length), length // 20
    for line in (
        generate_text(rng, length)[:length],
        "a" * length,
        ("again " * length)[:length],
    ):
        for edit_patterns in ([""], ["#"], ["#{}"], ["", "#", "#{}"]):
            for positions in (
                range(edits),
                range(10, 20 * edits, 20),
                rng.sample(range(length), edits),
            ):
                edited = list(line)
                for pos in positions:
                    edited[pos] = rng.choice(edit_patterns).format(line[pos])
                texts = [line, "".join(edited)]
                pair = (np.array([0]), np.array([1]))
                assert len(
                    ProfileFilter(
                        compute_profiles(pa.array(texts)),
                        np.array([*map(len, texts)]),
                        2,
                        5,
                    ).alike(*pair)
                )
                assert len(EditDistanceMatcher(pa.array(texts), 2, 5).near(*pair))


def test_segment_boundaries_fall_where_lines_differ():
    rng = random.Random(3)
    templated_lines = [
        f"you are visitor {rng.randrange(10**6):06} of this page" for _ in range(300)
    ]
    assert choose_segment_boundaries(
        pa.array([*templated_lines, "x" * len(templated_lines[0])]), 2
    ) == [0, 18, 20, 35]
    assert (
        choose_segment_boundaries(pa.array([line[:18] for line in templated_lines]), 2)
        is None
    )


def test_partitions_templated_lines_without_missing_duplicates(spark, monkeypatch):
    rng, tiled_dfs = random.Random(4), []
    original_in_tiles = lines.in_tiles

    def spy_in_tiles(*args, **kwargs):
        tiled_dfs.append(original_in_tiles(*args, **kwargs))
        return tiled_dfs[-1]

    monkeypatch.setattr(lines, "in_tiles", spy_in_tiles)
    codes = ["".join(rng.choices("0123456789abcdef", k=9)) for _ in range(500)]
    codes += [add_typos(rng, code, rng.randint(1, 3)) for code in codes[:150]]
    rng.shuffle(codes)
    docs_df = documents(
        spark,
        enumerate(f"This page was served for the request {code}." for code in codes),
    )
    expected = [
        (row[0], row[5])
        for row in brute_force_dedup(list(enumerate(codes)), min_chars=0)
    ]
    assert_rows_equal(
        dedup_lines(docs_df, slice_rows=16).select("doc_id", "removed_lines"), expected
    )
    assert tiled_dfs[0].count() < 25 * len(codes)


def test_compares_very_long_lines_and_documents_without_truncation(spark):
    line = generate_text(random.Random(2), 20_000)
    repetitive_text = "\n".join(["again"] * 20_000 + ["the end"])
    rows = [
        (1, line),
        (2, f"#{line[1:-1]}#"),
        (3, f"{line[:-3]}###"),
        (4, repetitive_text),
    ]
    expected = [
        (1, len(line), 0, 0),
        (2, 0, 0, 1),
        (3, 0, 0, 1),
        (4, len("again\nthe end"), 19_999, 0),
    ]
    limit = len(line) // 20
    rows += [
        (5, "%" * limit + line[limit:]),
        (6, line[: -limit - 1] + "&" * (limit + 1)),
    ]
    expected += [(5, 0, 0, 1), (6, len(line), 0, 0)]
    assert_rows_equal(
        dedup_lines(documents(spark, rows)).selectExpr(
            "doc_id", "length(text)", "n_exact", "n_near"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_job_deduplicates_lines_in_sample_documents(spark, samples):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(samples / "sf0.001", "documents")
    ]
    assert_rows_equal(
        jobs.line_dedup(spark, str(samples / "sf0.001")), brute_force_dedup(rows)
    )
