"""Match predicates and relevance scoring, computed from two aligned arrays on each candidate row:

- `wanted`: one entry per query word, with its `word_no`, its `field` restriction and its `idf`;
- `hits`: one struct per query word, with the term's positions in each field of the document.

The weight is 1000 per query word whose relative position in a field matches the query, plus a BM25
score from 0 to 999 without length normalisation. Results therefore rank by proximity, then by BM25.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.sqltext import let
from tillstone.operators.relational import with_column_evaluated_once
from tillstone.search.analysis import FIELDS
from tillstone.search.query import Query

# BM25's k1 parameter, which controls term frequency saturation.
SATURATION = 1.2

ALL_WORDS = Query(())


def idf(doc_count: str, doc_frequency: str) -> str:
    """Return SQL for a term's inverse document frequency, scaled to the range -0.5 to 0.5."""
    return f"ln(try_divide({doc_count} - {doc_frequency} + 1, {doc_frequency})) / (2 * ln({doc_count} + 1))"


def term_frequency(hit: str) -> str:
    """Return SQL for a hit's term frequency across all fields."""
    return "(" + " + ".join(f"size({hit}.{field})" for field in FIELDS) + ")"


def filter_and_score_matches(
    candidates_df: DataFrame, query: Query = ALL_WORDS
) -> DataFrame:
    """Keep candidates that match all words and any field, phrase or proximity constraints, and add `weight`."""
    proximity = F.expr(" + ".join(_proximity_score(field, query) for field in FIELDS))
    if query.phrase or query.within is not None:
        matched_df = with_column_evaluated_once(
            candidates_df, "closeness", proximity
        ).filter("closeness > 0")
    else:
        has_word = " OR ".join(
            f"size({_allowed_positions(field)}) > 0" for field in FIELDS
        )
        has_all_words = f"array_min(zip_with(wanted, hits, (word, hit) -> {has_word}))"
        matched_df = candidates_df.filter(has_all_words).withColumn(
            "closeness", proximity
        )
    tf = term_frequency("hit")
    term_scores = f"zip_with(wanted, hits, (word, hit) -> {tf} / ({tf} + {SATURATION}D) * word.idf)"
    bm25 = f"0.5D + aggregate({term_scores}, 0D, (total, part) -> total + part) / size(wanted)"
    return matched_df.withColumn(
        "weight", F.expr(f"1000 * closeness + floor(1000 * ({bm25}))")
    ).drop("closeness")


def _proximity_score(field: str, query: Query) -> str:
    """Return SQL for a field's aligned word count, or 0 if it fails the phrase or proximity constraint."""
    if query.phrase:
        return f"int({_max_aligned_words(field)} DIV size(wanted)) * size(wanted)"
    if query.within is not None:
        return f"if({_has_span(field, query.within + len(query.words) - 2)}, {_max_aligned_words(field)}, 0)"
    return _max_aligned_words(field)


def _allowed_positions(field: str, word: str = "word") -> str:
    return f"if({word}.field != '{field}', array(), hit.{field})"


def _max_aligned_words(field: str) -> str:
    """Return SQL for the maximum number of words with the same relative positions in a field as in the query.

    Aligned words share an offset (position minus word number), so this counts the most frequent offset.
    In the sorted offsets, a run exceeds `longest` when an offset equals the one `longest` elements earlier.
    """
    word_offsets = f"transform({_allowed_positions(field)}, p -> p - word.word_no)"
    sorted_offsets = (
        f"sort_array(flatten(zip_with(wanted, hits, (word, hit) -> {word_offsets})))"
    )
    next_longest = (
        "if(i < size(shifts) AND shifts[i] = shifts[i - longest], longest + 1, longest)"
    )
    return let(
        "shifts",
        sorted_offsets,
        f"aggregate(sequence(0, size(shifts)), 0, (longest, i) -> {next_longest})",
    )


def _has_span(field: str, max_distance: int) -> str:
    """Return SQL that checks whether all words occur within `max_distance` positions after any one of them.

    Each occurrence is encoded as one integer holding its position and word index. After sorting, only
    the next few occurrences can be in range, so the scan is linear even for very long text.
    """
    word_codes = f"transform({_allowed_positions(field, 'wanted[i]')}, p -> p * size(wanted) + i)"
    codes = f"sort_array(flatten(transform(hits, (hit, i) -> {word_codes})))"
    in_span = f"code DIV size(wanted) - codes[n - 1] DIV size(wanted) <= {max_distance}"
    span_words = f"transform(filter(slice(codes, n, {max_distance + 1}), code -> {in_span}), code -> code % size(wanted))"
    has_all_words = f"size(array_distinct({span_words})) = size(wanted)"
    return let(
        "codes",
        codes,
        f"size(codes) >= size(wanted) AND exists(sequence(1, size(codes)), n -> {has_all_words})",
    )
