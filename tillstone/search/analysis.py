"""Text analysis: tokenize documents, stem words into terms, and build postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.sqltext import array_literal
from tillstone.functions.stemming import is_stemmable, stem
from tillstone.functions.text import html_words, is_searchable
from tillstone.runtime.sizing import sample_fraction, task_count

FIELDS = ("title", "description")

# Row count and word length limits that keep the broadcast stem lookup under 13 MB.
SHARED_STEMS = 100_000
_SHARED_WORD_LENGTH = 32
# To find frequent words, sample this many stored bytes or this fraction, whichever is larger.
_SAMPLE_BYTES = 2**18
_MIN_SAMPLE_FRACTION = 0.01


def tokenize(documents: DataFrame) -> DataFrame:
    """Return one row per searchable word: `id`, `field`, `word_no` (1-based within the field) and `word`."""
    return _tokens(documents).selectExpr(
        "id", f"{array_literal(FIELDS)}[field_no] AS field", "word_no", "word"
    )


def build_vocabulary(documents: DataFrame) -> DataFrame:
    """Return each distinct `word` with its `term`, document frequency (`docs`) and occurrence count (`hits`).

    Each document emits both its distinct words and all of its occurrences, so both counts are plain
    sums and only the vocabulary is shuffled.
    """
    all_words_sql = f"concat({', '.join(html_words(field) for field in FIELDS)})"
    word_arrays = documents.selectExpr(
        f"explode(array({all_words_sql})) AS words"
    ).selectExpr(
        "stack(2, true, array_distinct(words), false, words) AS (is_member, words)"
    )
    counts = (
        word_arrays.selectExpr("is_member", "explode(words) AS word")
        .groupBy("word")
        .agg(
            F.expr("count_if(is_member) AS docs"),
            F.expr("count_if(NOT is_member) AS hits"),
        )
    )
    return counts.filter(is_searchable("word")).selectExpr(
        "word", f"{stem('word')} AS term", "docs", "hits"
    )


def with_terms(tokens: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the stemmed `term` for each `word` extracted from `documents`, without shuffling the tokens.

    The most frequent words in a sample account for nearly all tokens, so they are stemmed once and
    broadcast. All other words are stemmed inline, so the sample affects only performance.
    """
    fraction = sample_fraction(documents, _SAMPLE_BYTES, _MIN_SAMPLE_FRACTION)
    counts = _tokens(documents.sample(fraction, seed=1)).groupBy("word").count()
    eligible = counts.filter(
        f"length(word) <= {_SHARED_WORD_LENGTH} AND {is_stemmable('word')}"
    )
    stem_lookup = (
        eligible.orderBy(F.desc("count"))
        .limit(SHARED_STEMS)
        .selectExpr("word", f"{stem('word')} AS term")
    )
    joined = tokens.join(F.broadcast(stem_lookup), "word", "left")
    return joined.withColumn("term", F.expr(f"coalesce(term, {stem('word')})"))


def repartition_by_document(documents: DataFrame) -> DataFrame:
    """Repartition the text by `id` up front, so its tokens can be grouped without another shuffle."""
    return documents.select("id", *FIELDS).repartition(task_count(documents), "id")


def postings(documents: DataFrame) -> DataFrame:
    """Return one row per `term` and `id`, with the term's ascending positions in one column per field."""
    tokens = with_terms(_tokens(repartition_by_document(documents)), documents)
    # Encode position and field in one integer: collecting one list is much cheaper than one per field.
    encoded_positions = tokens.groupBy("id", "term").agg(
        F.expr(
            f"sort_array(collect_list(word_no * {len(FIELDS)} + field_no)) AS places"
        )
    )
    position_exprs = (
        f"transform(filter(places, p -> p % {len(FIELDS)} = {field_no}), p -> int(p DIV {len(FIELDS)})) AS {field}"
        for field_no, field in enumerate(FIELDS)
    )
    return encoded_positions.selectExpr("term", "id", *position_exprs)


def explode_postings_by_field(postings_df: DataFrame) -> DataFrame:
    """Unpivot postings to one row per `field` containing the term, with `positions` and term frequency `tf`."""
    stack_args = ", ".join(f"'{field}', {field}" for field in FIELDS)
    unpivoted = postings_df.selectExpr(
        "*", f"stack({len(FIELDS)}, {stack_args}) AS (field, positions)"
    ).drop(*FIELDS)
    return unpivoted.withColumn("tf", F.size("positions")).filter("tf > 0")


def _tokens(documents: DataFrame) -> DataFrame:
    return (
        documents.selectExpr(
            "id", f"posexplode(array({', '.join(FIELDS)})) AS (field_no, html)"
        )
        .selectExpr(
            "id", "field_no", f"posexplode({html_words('html')}) AS (position, word)"
        )
        .filter(is_searchable("word"))
        .selectExpr("id", "field_no", "position + 1 AS word_no", "word")
    )
