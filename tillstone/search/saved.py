"""Batch matching of saved searches against documents.

Joining searches to documents on every shared word would pair each search with every document that
contains its most frequent word. Instead, each search is joined only on its rarest word, which every
match must contain, and the remaining words are checked on those candidate pairs. Equivalent searches
are deduplicated and evaluated once.

Searches are DataFrames with a `search_id`, a `query_text` and any other columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.text import html_words
from tillstone.operators.joins import many_to_many_join, lookup_join
from tillstone.operators.relational import top_k_per_key, with_column_evaluated_once
from tillstone.runtime.scratch import materialize
from tillstone.runtime.sizing import repartition_for_parallelism
from tillstone.search import scoring
from tillstone.search.analysis import FIELDS
from tillstone.search.index import SearchIndex
from tillstone.search.query import deduplicate_terms, query_words
from tillstone.search.retrieval import relevance_order
from tillstone.sources.keyed import KeySet


class Percolator:
    """Reverse search: finds the saved searches that each document matches. Words are not stemmed.

    The searches are analysed once, and can then be matched against any number of batches.
    """

    def __init__(self, searches: DataFrame):
        words_sql = query_words("query_text", stemmed=False)
        conditions = f"transform({words_sql}, word -> struct(word.term AS term, word.field AS field))"
        self._searches = _analyse_searches(
            searches, f"sort_array(array_distinct({conditions}))"
        )

    def match(self, documents: DataFrame, key: str = "id") -> DataFrame:
        """Return one row per search and matching document, with all columns except the query and document text."""
        word_sets = {
            field: F.expr(f"array_distinct({html_words(field)})") for field in FIELDS
        }
        documents = materialize(
            repartition_for_parallelism(documents, key).withColumns(word_sets)
        )
        document_terms = documents.select(
            key, F.explode(F.array_distinct(F.concat(*FIELDS))).alias("term")
        )
        queries = _with_rarest_term(
            self._searches,
            document_terms.groupBy("term").agg(F.count("*").alias("docs")),
            "word",
        )
        candidates = materialize(
            many_to_many_join(document_terms, queries, "term").drop("term")
        )
        contains_word = " OR ".join(
            f"(coalesce(word.field, '{field}') = '{field}' AND array_contains({field}, word.term))"
            for field in FIELDS
        )
        matches = lookup_join(candidates, documents, key).filter(
            f"forall(wanted, word -> {contains_word})"
        )
        return _join_results_to_searches(
            matches.drop("wanted", *FIELDS), self._searches
        )


def top_matches_per_search(
    index: SearchIndex, searches: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` documents per search (`id`, `weight`, `rank_no`), ranked as for a single search."""
    words_sql = deduplicate_terms(query_words("query_text"))
    word_struct = (
        "struct(word.word_no AS word_no, word.term AS term, word.field AS field)"
    )
    searches = _analyse_searches(
        searches, f"transform({words_sql}, word -> {word_struct})"
    )
    idf = scoring.idf(f"{index.document_count}L", "docs")
    queries = _with_rarest_term(searches, index.terms, f"struct(word.*, {idf} AS idf)")
    query_terms = KeySet(queries.selectExpr("explode(wanted.term) AS term"))
    postings = materialize(index.postings_of(query_terms))
    candidates = many_to_many_join(postings.select("term", "id"), queries, "term")
    required_words = candidates.selectExpr(
        "question", "id", "size(wanted) AS word_count", "explode(wanted) AS word"
    )
    word_hits = required_words.withColumn("term", F.col("word.term")).join(
        postings, ["id", "term"]
    )
    grouped_hits = word_hits.groupBy("question", "id", "word_count").agg(
        F.expr(
            f"sort_array(collect_list(struct(word, struct({', '.join(FIELDS)}) AS hit))) AS found"
        )
    )
    matches = grouped_hits.filter("size(found) = word_count").selectExpr(
        "*", "found.word AS wanted", "found.hit AS hits"
    )
    scored = scoring.filter_and_score_matches(matches).select(
        "question", "id", "weight"
    )
    return _join_results_to_searches(
        top_k_per_key(scored, ["question"], k, *relevance_order()), searches
    )


def _analyse_searches(searches: DataFrame, words_sql: str) -> DataFrame:
    """Return the non-empty searches, with their parsed words in `wanted` and a hash of those in `question`."""
    analysed = with_column_evaluated_once(
        repartition_for_parallelism(searches, "search_id"), "wanted", F.expr(words_sql)
    )
    query_hash = F.expr("unhex(sha2(to_json(wanted), 256))")
    return materialize(
        analysed.filter("size(wanted) > 0")
        .withColumn("question", query_hash)
        .drop("query_text")
    )


def _with_rarest_term(
    searches: DataFrame, term_counts: DataFrame, word_sql: str
) -> DataFrame:
    """Return one row per distinct query whose terms all occur in `term_counts`.

    `term` is the query's rarest term, and `wanted` holds `word_sql` evaluated for each of its words.
    """
    words = searches.selectExpr(
        "question", "size(wanted) AS word_count", "explode(wanted) AS word"
    ).distinct()
    with_counts = lookup_join(
        words.withColumn("term", F.col("word.term")),
        term_counts.select("term", "docs"),
        "term",
    )
    queries = with_counts.groupBy("question", "word_count").agg(
        F.expr("min(struct(docs, term)).term AS term"),
        F.expr(f"collect_list({word_sql}) AS wanted"),
    )
    return materialize(queries.filter("size(wanted) = word_count").drop("word_count"))


def _join_results_to_searches(results: DataFrame, searches: DataFrame) -> DataFrame:
    return many_to_many_join(
        materialize(results), searches.drop("wanted"), "question"
    ).drop("question")
