import hashlib
import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support.tables import read_rows, write_tables
from tillstone.runtime.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_injected_cases_and_preserves_input_schema(spark, samples):
    data_dir = str(samples / "sf0.001")
    rng = random.Random(1)
    rows = [tuple(row.values()) for row in read_rows(data_dir, "documents")]
    high_quality_ids = {
        row["doc_id"] for row in read_rows(data_dir, "labels") if row["quality"] == 1
    }
    words = [
        word
        for doc_id, text, *_ in rows
        if doc_id in high_quality_ids
        for word in text.split()
    ]
    base_text, other_text, passage, long_text = (
        " ".join(rng.choices(words, k=n)) for n in (4000, 200, 60, 60_000)
    )
    split_pos = base_text.index(" ", len(base_text) // 2)
    # Synthetic data: spam, an exact duplicate, a near-duplicate with different line breaks, a passage repeated with
    # a typo, and a single-line near-duplicate.
    injected_texts = {
        1000: f"{base_text}\n{passage}",
        1001: "BUY!! NOW!! " * 100,
        1002: f"{base_text}\n{passage}",
        1003: f"{base_text[:split_pos]}\n{base_text[split_pos + 1 :]} {passage} and the",
        1004: f"{other_text}\nx{passage}",
        1005: long_text,
        1006: f"{base_text} {passage} and the",
        **dict(enumerate(EDGE_CASE_TEXTS, 2000)),
    }
    rows += [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in injected_texts.items()
    ]
    docs_df = input_df = add_conflicting_columns(
        table(
            spark,
            [*rows, rows[-len(injected_texts)], (None, None, None, None, None)],
            SCHEMA,
        )
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())
    filtered, line_deduped, doc_deduped = (
        {row.doc_id: row for row in result} for result in stage_outputs[:3]
    )
    mixed, encoded = stage_outputs[3:]

    assert 1001 not in filtered and high_quality_ids | {
        1000,
        1002,
        1003,
        1004,
        1005,
    } <= set(filtered)
    assert 1002 not in line_deduped and (
        line_deduped[1004].text,
        line_deduped[1004].n_chars,
    ) == (other_text, len(other_text))
    assert 1006 in filtered and 1006 not in line_deduped
    assert all(
        line_deduped[doc_id] == filtered[doc_id] for doc_id in (1000, 1003, 1005)
    )
    assert (
        1003 not in doc_deduped
        and {1000, 1004, 1005} <= set(doc_deduped)
        and len(doc_deduped) == len(stage_outputs[2])
    )
    assert all(
        row == doc_deduped[row.doc_id] and set(row[5:]) == {"untouched"}
        for row in mixed
    )
    assert set(Counter(row.doc_id for row in mixed).values()) == {1, 2}
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in mixed
    )


def test_fully_removes_near_duplicate_with_replaced_words(spark, tmp_path):
    rng = random.Random(2)
    # Synthetic data: a document, a copy with one word replaced in each of three long lines, and a copy with an extra line.
    *original_lines, extra_line = (
        generate_text(rng, n_words) for n_words in (30, 55, 90, 40, 200, 60)
    )
    edited_lines = [line.split() for line in original_lines]
    for line_no in (1, 2, 4):
        edited_lines[line_no][rng.randrange(50)] = "whichever"
    edited_lines = [" ".join(words) for words in edited_lines]
    texts = [
        "\n".join(lines)
        for lines in (original_lines, edited_lines, [*original_lines, extra_line])
    ]
    docs_df = table(
        spark,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)],
        SCHEMA,
    )
    for stage in (
        corpus_pipeline.remove_repeated_lines,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
    result = sorted(docs_df.select("doc_id", "text", "n_chars").collect())
    assert result == [(0, texts[0], len(texts[0])), (2, extra_line, len(extra_line))]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, documents=[], labels=[])
        ).collect()
        == []
    )
