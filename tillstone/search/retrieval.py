"""Corpus search: matching, ranking, facets, snippets and keyword statistics."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.sqltext import identifier, literal
from tillstone.functions.text import WORD_CHARACTERS, html_to_text
from tillstone.operators.numbering import with_dense_ids_per_group
from tillstone.operators.relational import top_k
from tillstone.runtime.constants import values_table
from tillstone.search import scoring
from tillstone.search.analysis import FIELDS
from tillstone.search.corpus import Corpus
from tillstone.search.query import Query, analyse

# A word and its trailing separator. İ ends a word, because its lowercase form ends in a combining mark.
_WORD_AND_SEPARATOR = rf"([{WORD_CHARACTERS}&&[^İ]]++İ?|İ)([^{WORD_CHARACTERS}]*+)"
# An empty query matches nothing. This placeholder provides the schema for the empty result.
_PLACEHOLDER_QUERY = Query.of("anything")


def find_matches(
    corpus: Corpus, query: Query, where: Column | None = None
) -> DataFrame:
    """Return all matching documents that satisfy the optional `where` filter, with their `hits`."""
    documents = corpus.documents if where is None else corpus.documents.filter(where)
    return corpus.describe(
        _match_documents(corpus, query, documents, {}).drop("weight"), documents
    )


def find_scored_matches(corpus: Corpus, query: Query) -> DataFrame:
    """Return all matching documents with their `hits` and relevance score (`weight`)."""
    corpus = _restrict_to_query_terms(corpus, query)
    return corpus.describe(_score_documents(corpus, query), corpus.documents)


def find_top_matches(corpus: Corpus, query: Query, k: int) -> DataFrame:
    """Return the top `k` matches by weight, ranked in `rank_no`. An index fetches only those documents."""
    corpus = _restrict_to_query_terms(corpus, query)
    return corpus.describe_page(
        top_k(_score_documents(corpus, query), k, *relevance_order())
    )


def relevance_order() -> list[Column]:
    """Return the sort order for results: weight descending, with ties broken by id ascending."""
    return [F.desc("weight"), F.asc("id")]


def facet_counts(matches: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Compute `match_count` and `rank_no` for each `facet` column and `facet_value` in a single pass."""
    stack_args = ", ".join(
        f"{literal(facet)}, string({identifier(facet)})" for facet in facets
    )
    unpivoted = matches.selectExpr(
        f"stack({len(facets)}, {stack_args}) AS (facet, facet_value)"
    )
    counts = unpivoted.groupBy("facet", "facet_value").agg(
        F.count("*").alias("match_count")
    )
    ranked = with_dense_ids_per_group(
        counts, "facet", [F.desc("match_count"), "facet_value"], "rank_no"
    )
    return ranked.selectExpr(*counts.columns, "int(rank_no) AS rank_no")


def with_snippets(
    matches: DataFrame,
    context_words: int = 5,
    highlight_tags: tuple[str, str] = ("<b>", "</b>"),
) -> DataFrame:
    """Return one row per match and `field` with a hit, adding a `snippet` of the field's plain text.

    The snippet spans `context_words` words on each side of the first hit and highlights every hit in it.
    """
    stack_args = ", ".join(
        f"'{field}', {field}, flatten(hits.{field})" for field in FIELDS
    )
    unpivoted = matches.selectExpr(
        "*", f"stack({len(FIELDS)}, {stack_args}) AS (field, _html, _marked)"
    )
    tokenized = unpivoted.filter("size(_marked) > 0").selectExpr(
        "*",
        f"regexp_extract_all({html_to_text('_html')}, {literal(_WORD_AND_SEPARATOR)}, 1) AS _words",
        f"regexp_extract_all({html_to_text('_html')}, {literal(_WORD_AND_SEPARATOR)}, 2) AS _gaps",
    )
    first = f"greatest(array_min(_marked) - {context_words}, 1)"
    last = f"least(array_min(_marked) + {context_words}, size(_words))"
    open_tag, close_tag = map(literal, highlight_tags)
    word = f"if(array_contains(_marked, n), {open_tag} || _words[n - 1] || {close_tag}, _words[n - 1])"
    snippet = f"array_join(transform(sequence({first}, {last}), n -> {word} || if(n < {last}, _gaps[n - 1], '')), '')"
    return tokenized.withColumn("snippet", F.expr(snippet)).drop(
        "_html", "_marked", "_words", "_gaps"
    )


def keyword_statistics(corpus: Corpus, text: str) -> DataFrame:
    """Return each query word's `word_no`, `word` and `term`, with the term's corpus-wide `docs` and `hits`."""
    words = analyse(text)
    words_df = values_table(
        corpus.documents.sparkSession,
        words,
        "word_no int, word string, term string, field string",
    )
    statistics = corpus.term_statistics(
        sorted({word.term for word in words}) or _PLACEHOLDER_QUERY.terms
    )
    return (
        words_df.join(statistics, "term", "left")
        .groupBy("word_no", "word", "term")
        .agg(
            F.expr("coalesce(sum(docs), 0) AS docs"),
            F.expr("coalesce(sum(hits), 0) AS hits"),
        )
    )


def _restrict_to_query_terms(corpus: Corpus, query: Query) -> Corpus:
    return corpus.focused_on(sorted(set(query.terms))) if query.words else corpus


def _score_documents(corpus: Corpus, query: Query) -> DataFrame:
    return _match_documents(
        corpus,
        query,
        corpus.documents,
        _idf_by_term(corpus, query) if query.words else {},
    )


def _idf_by_term(corpus: Corpus, query: Query) -> dict[str, str]:
    """Map each query term that has corpus statistics to a SQL expression for its IDF."""
    rows = corpus.term_statistics(sorted(set(query.terms))).collect()
    doc_frequencies = Counter()
    for row in rows:
        doc_frequencies[row.term] += row.docs
    return {
        row.term: scoring.idf(f"{row.documents}L", f"{doc_frequencies[row.term]}L")
        for row in rows
    }


def _match_documents(
    corpus: Corpus, query: Query, documents: DataFrame, idf_by_term: Mapping[str, str]
) -> DataFrame:
    if not query.words:
        return _match_documents(corpus, _PLACEHOLDER_QUERY, documents, {}).limit(0)
    word_structs = ", ".join(
        f"struct({word_no} AS word_no, {literal(field)} AS field, {idf_by_term.get(term, '0D')} AS idf)"
        for word_no, _, term, field in query.words
    )
    candidates = corpus.find(query.terms, documents).withColumn(
        "wanted", F.expr(f"array({word_structs})")
    )
    return scoring.filter_and_score_matches(candidates, query).drop("wanted")
