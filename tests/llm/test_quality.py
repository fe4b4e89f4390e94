import random
import zlib

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support.tables import read_rows
from tillstone.llm import jobs
from tillstone.llm.quality import UNTRAINED_SCORE, score_quality, train_quality_model

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_texts(count, seed):
    """Generate synthetic (text, label) pairs. Every third text is deliberately corrupted and labelled 0."""
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " @@ "),
        lambda text: (text.split()[0] + " ") * 80,
    ]
    return [
        (
            (rng.choice(corruptions)(generate_text(rng, 80)), 0)
            if i % 3 == 0
            else (generate_text(rng, 80), 1)
        )
        for i in range(count)
    ]


def make_training_tables(spark, count):
    texts, labels = zip(*make_labelled_texts(count, seed=1))
    return documents(spark, enumerate(texts)), table(
        spark, enumerate(labels), LABELS_SCHEMA
    )


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    docs_df, labels_df = make_training_tables(spark, 150)
    docs_df = docs_df.union(
        documents(
            spark, [(500, None), (501, ""), (1, "a second text"), (None, "no id")]
        )
    )
    edge_case_labels = [
        (500, 1),
        (501, None),
        (2, 7),
        (None, 0),
        (999, 0),
        (4, 1),
        (5, 0),
    ]
    model = train_quality_model(
        docs_df, labels_df.union(table(spark, edge_case_labels, LABELS_SCHEMA))
    )

    unseen = make_labelled_texts(90, seed=2)
    long_text = generate_text(random.Random(3), 100_000)
    unseen += [(long_text, 1), (long_text[:5000] + long_text.upper(), 0)]
    rows = [
        *enumerate([text for text, _ in unseen] + EDGE_CASE_TEXTS),
        (0, unseen[0][0]),
    ]
    scored_rows = score_quality(documents(spark, rows), model).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score == scores[row.text] <= 1 for row in scored_rows
    )
    assert all((scores[text] >= 0.7) == label for text, label in unseen)
    assert scores[None] == scores[""]


def test_sharded_training_on_capped_sample_is_independent_of_partitioning(spark):
    docs_df, labels_df = make_training_tables(spark, 1500)
    model = train_quality_model(docs_df, labels_df, max_examples=1200, passes=1)
    repartitioned_model = train_quality_model(
        docs_df.repartition(7), labels_df.coalesce(1), max_examples=1200, passes=1
    )
    assert (
        np.array_equal(model.flattened(), repartitioned_model.flattened())
        and model.vectors.any()
    )


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_returns_untrained_score_without_labels(spark, rows):
    scored_df = jobs.score_documents(
        documents(spark, rows), table(spark, [], LABELS_SCHEMA)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [UNTRAINED_SCORE] * len(rows)
    )


def test_job_is_accurate_on_holdout_set_without_label_leakage(spark, corpus_dir):
    result = {
        row.doc_id: row for row in jobs.quality_scores(spark, corpus_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result.values()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in result.values())
    labels = {row["doc_id"]: row["quality"] for row in read_rows(corpus_dir, "labels")}
    is_correct = [
        result[doc_id].predicted == label
        for doc_id, label in labels.items()
        if result[doc_id].held_out
    ]
    assert np.mean(is_correct) >= 0.97

    flipped_labels_df = table(
        spark,
        [(doc_id, label ^ result[doc_id].held_out) for doc_id, label in labels.items()],
        LABELS_SCHEMA,
    )
    rescored_df = jobs.score_documents(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), flipped_labels_df
    )
    assert all(
        result[doc_id].score == score
        for doc_id, score in rescored_df.select("doc_id", "score").collect()
    )
