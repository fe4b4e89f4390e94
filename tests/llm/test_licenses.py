import random
import re
from fractions import Fraction

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import assert_rows_equal, get_query_plan
from tests.support.tables import read_rows
from tillstone.llm import jobs
from tillstone.llm.licenses import TEMPLATES, LicenseTemplate, scan_licenses


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_scan(text, templates=TEMPLATES, threshold="0.9"):
    """Compare every block of the text with every template, without prefiltering."""
    words = tokenize(text)
    matches = set()
    occurrences = []
    for template in templates:
        template_words = tokenize(template.text)
        starts = [
            pos
            for pos, word in enumerate(words)
            if word == template_words[0]
            and words[pos:][: len(template_words)] == template_words
        ]
        occurrences += [
            (start, template.label) for start in starts if template.verbatim
        ]
        for block_start in range(0, len(words), 32):
            containment = Fraction(
                len(
                    set(template_words).intersection(
                        words[block_start : block_start + 64]
                    )
                ),
                len(set(template_words)),
            )
            if containment >= Fraction(threshold) and (
                not template.verbatim
                or set(starts) & set(range(block_start, block_start + 32))
            ):
                matches.add((block_start, template.label, float(containment)))
    labels = sorted({label for _, label, _ in matches})
    return (
        len(words),
        sorted(matches),
        sorted(occurrences),
        labels,
        max((containment for *_, containment in matches), default=0.0),
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.8"])
def test_prefilters_keep_all_matching_blocks(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(150)]
    weights = [1 / (rank + 3) for rank in range(150)]
    templates = [
        LicenseTemplate(f"t{n}", " ".join(rng.choices(vocabulary, weights, k=3 + n)))
        for n in range(14)
    ]
    templates += [
        LicenseTemplate("twice", "w0 w0", verbatim=True),
        LicenseTemplate("three", "w1 w0 w2", verbatim=True),
    ]
    rows = [
        (n, " ".join(rng.choices(vocabulary, weights, k=rng.randrange(300))))
        for n in range(50)
    ]
    expected = [
        (doc_id, *brute_force_scan(text, templates, threshold)) for doc_id, text in rows
    ]
    assert sum(len(row[2]) for row in expected) > 100
    assert_rows_equal(
        scan_licenses(documents(spark, rows), templates, float(threshold)), expected
    )


def test_handles_edge_case_rows_and_notices_at_any_offset(
    spark, as_if_large, written_plans
):
    texts = EDGE_CASE_TEXTS + [
        "CC-BY cc_by, cc\nBY; ccby cc é by cc cc by",
        "all rights reserved, reserved rights all",
        "Licensed under the\nApache License,\nVersion 2.0",
        "Permission is hereby granted, free of charge, to a person obtaining a copy of this software and "
        "associated documentation files",
        generate_text(random.Random(2), 60_000)
        + " GNU General Public License. ALL RIGHTS RESERVED",
        *("word " * offset + "general public license" for offset in range(29, 34)),
    ]
    rows = [
        *enumerate(texts),
        (9, texts[9]),
        (9, "all rights reserved"),
        (None, "cc by"),
    ]
    result_df = scan_licenses(documents(spark, rows))
    assert_rows_equal(
        result_df, [(doc_id, *brute_force_scan(text)) for doc_id, text in rows]
    )
    assert [brute_force_scan(text)[3] for text in texts[9:13]] == [
        ["cc-by"],
        [],
        ["apache-2.0"],
        ["mit"],
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*written_plans, get_query_plan(result_df)]),
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_reports_key_phrase_positions(spark, corpus_dir):
    expected = []
    for row in read_rows(corpus_dir, "documents"):
        n_words, _, occurrences, labels, score = brute_force_scan(row["text"])
        starts = [start for start, _ in occurrences]
        base_labels = ",".join(sorted({label for _, label in occurrences}))
        position_range = min(starts, default=None), max(starts, default=None)
        expected.append(
            (
                row["doc_id"],
                n_words,
                len(occurrences),
                *position_range,
                base_labels,
                ",".join(labels),
                score,
            )
        )
    assert_rows_equal(jobs.license_scan(spark, corpus_dir), expected)
