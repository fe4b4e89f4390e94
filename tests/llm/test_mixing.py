import random
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, table, add_conflicting_columns
from tests.support.compare import assert_rows_equal, get_query_plan
from tests.support.tables import read_rows
from tillstone.llm import jobs
from tillstone.llm.mixing import mix_sources, explode_copies

SCHEMA = "doc_id long, text string, source string"


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def water_filling_targets(sizes, weights, budget, max_epochs):
    """Compute per-source targets in exact arithmetic, redistributing the excess until no source exceeds its cap."""
    targets, remaining_budget, uncapped_weights = (
        dict.fromkeys(sizes, 0),
        Fraction(budget) * sum(sizes.values()),
        dict(weights),
    )
    while uncapped_weights:
        targets |= {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            over_cap := [
                source
                for source in uncapped_weights
                if targets[source] > max_epochs * sizes[source]
            ]
        ):
            break
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            remaining_budget -= targets[source]
            del uncapped_weights[source]
    return targets


def assert_mix_matches_targets(result, rows, weights=None, budget=1.5, max_epochs=2):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    weights = weights or dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = water_filling_targets(sizes, weights, budget, max_epochs)
    assert_rows_equal(
        [
            (row.doc_id, row.source, row.size, row.source_size, row.target)
            for row in result
        ],
        [
            (doc_id, source, count_words(text), sizes[source], float(targets[source]))
            for doc_id, text, source in rows
        ],
    )
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(max_epochs, min(copies) + 1)


def make_skewed_rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "Z", "a", "", "😀", "￿", None], [40, 3, 20, 10, 9, 2, 16], k=600
    )
    rows = [
        (n, "word " * rng.randrange(60), source) for n, source in enumerate(sources)
    ]
    rows += [(1000 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(2000, None, "wordless"), (2001, "long " * 30_000, "single")]
    return rows + [(None, "no id", "a"), (7, "twice", "a")]


def test_sources_reach_water_filling_targets(spark, as_if_large, written_plans):
    rows = make_skewed_rows() + [(3000, "a repeated row", "hot")] * 2
    mixed_df = jobs.mix_documents(add_conflicting_columns(table(spark, rows, SCHEMA)))
    result = mixed_df.collect()
    assert_mix_matches_targets(result, rows)
    assert {row.copies for row in result} == {0, 1, 2} and {
        row.draw for row in result
    } == {"untouched"}
    expected_copies = [
        (row.doc_id, epoch) for row in result for epoch in range(row.copies)
    ]
    assert_rows_equal(
        explode_copies(mixed_df).select("doc_id", "epoch"), expected_copies
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*written_plans, get_query_plan(mixed_df)]),
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    rows = make_skewed_rows()
    weights_df = table(
        spark,
        [("hot", 1), ("hot", 3), (None, 2), ("Z", 9), ("a", None)],
        "source string, weight double",
    )

    def sample_copies(df, seed):
        result = mix_sources(
            df, weights_df, budget=0.25, max_epochs=4, seed=seed
        ).collect()
        assert_mix_matches_targets(
            result, rows, {"hot": 3, None: 2, "Z": 9}, budget=0.25, max_epochs=4
        )
        return Counter((row.doc_id, row.copies) for row in result)

    docs_df = table(spark, rows, SCHEMA)
    assert (
        sample_copies(docs_df.repartition(5, F.length("text")), 1)
        == sample_copies(docs_df, 1)
        != sample_copies(docs_df, 2)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)], [(1, "a b", "only"), (2, "c", "only")]]
)
def test_oversized_budget_is_capped_at_max_epochs(spark, rows):
    weights_df = table(spark, [("only", 1.0)], "source string, weight double")
    mixed_df = mix_sources(table(spark, rows, SCHEMA), weights_df, budget=10).select(
        "doc_id", "copies"
    )
    assert_rows_equal(
        mixed_df, [(doc_id, 2 if text else 0) for doc_id, text, _ in rows]
    )


def test_job_reports_sampled_word_counts(spark, corpus_dir):
    result = jobs.source_mix(spark, corpus_dir).collect()
    assert_mix_matches_targets(
        result,
        [
            (row["doc_id"], row["text"], row["source"])
            for row in read_rows(corpus_dir, "documents")
        ],
    )
    assert all(row.taken == row.size * row.copies for row in result)
