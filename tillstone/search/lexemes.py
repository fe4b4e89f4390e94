"""Lexeme vectors: each document's terms and positions, stored on the document's row.

They need no corpus statistics, so a document's score is independent of other documents. All fields
are concatenated into one text, and stop words are removed but still count towards positions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.sqltext import array_literal, let, literal
from tillstone.functions.text import html_words, is_searchable
from tillstone.search.analysis import FIELDS, repartition_by_document, with_terms
from tillstone.search.corpus import Corpus
from tillstone.search.query import Query
from tillstone.search.retrieval import find_matches

# Snowball's English stop words.
STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
    her hers herself it its itself they them their theirs themselves what which who whom this that
    these those am is are was were be been being have has had having do does did doing a an the and
    but if or because as until while of at by for with about against between into through during
    before after above below to from up down in out on off over under again further then once here
    there when where why how all any both each few more most other some such no nor not only own
    same so than too very s t can will just don should now
""".split()

# Term pairs within this distance contribute the pair weight to the score; all others are ignored.
_MAX_DISTANCE = 100
_PAIR_WEIGHT = "0.1D * sqrt(1 / (1.005D + 0.05D * exp({distance} / 1.5D - 2)))"
# Weight of the j-th occurrence for a single-term query. The divisor is the sum of all 1/j^2.
_SINGLE_TERM_WEIGHT = "0.1D / pow({j}, 2) / 1.64493406685D"


def with_lexemes(documents: DataFrame) -> DataFrame:
    """Add `lexemes`: the document's (`term`, `positions`) pairs sorted by term, or an empty array if it has none."""
    all_words_sql = f"concat({', '.join(html_words(field) for field in FIELDS)})"
    tokens = repartition_by_document(documents).selectExpr(
        "id", f"posexplode({all_words_sql}) AS (position, word)"
    )
    filtered_tokens = tokens.filter(
        f"{is_searchable('word')} AND word NOT IN ({', '.join(map(literal, STOP_WORDS))})"
    )
    terms = (
        with_terms(filtered_tokens, documents)
        .groupBy("id", "term")
        .agg(F.expr("sort_array(collect_list(position + 1)) AS positions"))
    )
    vectors = terms.groupBy("id").agg(
        F.expr("sort_array(collect_list(struct(term, positions))) AS lexemes")
    )
    return documents.join(vectors, "id", "left").withColumn(
        "lexemes", F.expr("coalesce(lexemes, array())")
    )


def parse_lexeme_query(text: str) -> Query:
    """Parse a query, dropping stop words and field restrictions, which lexeme vectors do not support."""
    words = Query.of(text).words
    return Query(
        tuple(
            word._replace(field=None) for word in words if word.word not in STOP_WORDS
        )
    )


def search_vectors(vectors: DataFrame, query: Query) -> DataFrame:
    """Return the rows whose `lexemes` contain all query terms, each with its proximity `score`."""
    terms = array_literal(query.terms)
    matches = vectors.filter(
        f"size({terms}) > 0 AND size(array_except({terms}, lexemes.term)) = 0"
    )
    positions = f"transform({terms}, term -> lexemes[array_position(lexemes.term, term) - 1].positions)"
    return matches.withColumn("score", F.expr(_distance_score(positions, query.terms)))


def search_corpus(corpus: Corpus, query: Query) -> DataFrame:
    """Return the same matches and scores as `search_vectors`, for documents without stored vectors."""
    offset, position_exprs = "0", []
    for field in FIELDS:
        position_exprs.append(
            let("offset", offset, f"transform(hit.{field}, p -> p + offset)")
        )
        offset += f" + size({html_words(field)})"
    positions = f"transform(hits, hit -> concat({', '.join(position_exprs)}))"
    return (
        find_matches(corpus, query)
        .withColumn("score", F.expr(_distance_score(positions, query.terms)))
        .drop("hits")
    )


def _distance_score(positions: str, terms: Sequence[str]) -> str:
    """Build SQL for the proximity score, rounded to six decimals, from one array of positions per query term.

    Multi-term queries score 1 - product(1 - weight) over nearby pairs of different terms. Occurrences
    are sorted, so each is paired only with those that can be within the maximum distance.
    """
    if len(terms) == 1:
        occurrence_weight = _SINGLE_TERM_WEIGHT.format(j="j")
        return f"round(aggregate(sequence(1, size({positions}[0])), 0D, (total, j) -> total + {occurrence_weight}), 6)"
    tagged_positions = f"transform({positions}, (places, term_no) -> transform(places, p -> struct(p, term_no)))"
    weight = _PAIR_WEIGHT.format(distance="(later.p - one.p)")
    factor = f"if(later.term_no != one.term_no AND later.p - one.p <= {_MAX_DISTANCE}, 1 - {weight}, 1)"
    pair_product = f"aggregate(slice(found, i + 2, {_MAX_DISTANCE}), 1D, (product, later) -> product * {factor})"
    score = f"1 - aggregate(transform(found, (one, i) -> {pair_product}), 1D, (product, factor) -> product * factor)"
    return (
        f"round({let('found', f'sort_array(flatten({tagged_positions}))', score)}, 6)"
    )
