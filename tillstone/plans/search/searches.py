"""Full-text search over the product catalog.

Each job scans the products directly or, if `index` points to an existing index, reads only the
postings for its query terms. Both paths return the same results.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.relational import top_k
from tillstone.plans.search.indexing import index_catalog, store_lexemes
from tillstone.runtime.scratch import materialize
from tillstone.search import lexemes, retrieval
from tillstone.search.attributes import filter_json_contains
from tillstone.search.corpus import Corpus, DocumentScan
from tillstone.search.index import SearchIndex
from tillstone.search.query import Query
from tillstone.sources.store import Release, Store
from tillstone.sources.tables import read_table


def search_ranked(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "wireless bluetooth headphones",
    k: int = 10,
    index: str | None = None,
) -> DataFrame:
    """Find products that match all query terms, ranked by phrase proximity and BM25."""
    return _top_matches(_load_corpus(spark, data_dir, index), Query.of(text), k)


def search_stored_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    text: str = "wireless bluetooth headphones",
    k: int = 10,
) -> DataFrame:
    """Build the catalog index, and run a ranked search using only the postings for the query terms."""
    return _top_matches(index_catalog(spark, data_dir, output), Query.of(text), k)


def search_phrase(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "noise cancelling",
    k: int = 10,
    index: str | None = None,
) -> DataFrame:
    """Find and rank products that contain an exact phrase within a single field."""
    return _top_matches(
        _load_corpus(spark, data_dir, index), Query.of(text, phrase=True), k
    )


def search_proximity(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "portable speaker",
    within: int = 3,
    k: int = 10,
    index: str | None = None,
) -> DataFrame:
    """Find and rank products where the query terms occur near each other, in any order."""
    return _top_matches(
        _load_corpus(spark, data_dir, index), Query.of(text, within=within), k
    )


def search_in_title(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "gaming laptop",
    index: str | None = None,
) -> DataFrame:
    """Return all products whose title contains every query term, with the title hit count."""
    matches = retrieval.find_matches(
        _load_corpus(spark, data_dir, index), Query.of(f"@title {text}")
    )
    return matches.selectExpr(
        "id", "title", "bigint(size(flatten(hits.title))) AS hits"
    )


def search_filtered(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "laptop",
    min_price: Decimal = Decimal(30000),
    max_price: Decimal = Decimal(80000),
    min_rating: Decimal = Decimal(4),
    k: int = 10,
    index: str | None = None,
) -> DataFrame:
    """Find the top-rated products that match a query, filtered by price range and minimum rating."""
    is_eligible = F.col("price").between(min_price, max_price) & (
        F.col("rating") >= min_rating
    )
    matches = retrieval.find_matches(
        _load_corpus(spark, data_dir, index), Query.of(text), is_eligible
    )
    return top_k(
        matches.select("id", "title", "price", "rating"), k, F.desc("rating"), "id"
    )


def search_json_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "phone",
    tag: str = "color",
    value: str = "black",
    k: int = 10,
    index: str | None = None,
) -> DataFrame:
    """Find and rank products that match a query and whose JSON tags have `tag` set to the string `value`."""
    corpus = _load_corpus(spark, data_dir, index)
    matches = filter_json_contains(
        retrieval.find_scored_matches(corpus, Query.of(text)), "tags", {tag: value}
    )
    return top_k(
        matches.select("id", "title", "tags", "weight"), k, *retrieval.relevance_order()
    )


def search_category_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "gaming",
    index: str | None = None,
) -> DataFrame:
    """Compute the match count and average price per category for a query."""
    return _aggregate_by_category(
        retrieval.find_matches(_load_corpus(spark, data_dir, index), Query.of(text))
    )


def search_facets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    text: str = "gaming",
    facets: Sequence[str] = ("category", "brand"),
    k: int = 20,
    index: str | None = None,
) -> DataFrame:
    """Write the top `k` results to `page`, and return facet counts over all matches."""
    matches = retrieval.find_scored_matches(
        _load_corpus(spark, data_dir, index), Query.of(text)
    )
    page_columns = ["id", "title", "price", "weight"]
    matches = materialize(matches.select(*dict.fromkeys([*page_columns, *facets])))
    with Release(spark, output) as release:
        release.replace(
            "page", top_k(matches.select(page_columns), k, *retrieval.relevance_order())
        )
    return retrieval.facet_counts(matches, facets)


def search_highlight(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "wireless headphones",
    k: int = 5,
    index: str | None = None,
) -> DataFrame:
    """Return snippets for the top `k` results, with the matched word forms highlighted."""
    top_matches = retrieval.find_top_matches(
        _load_corpus(spark, data_dir, index), Query.of(text), k
    )
    return retrieval.with_snippets(top_matches).select(
        "rank_no", "id", "field", "snippet"
    )


def keyword_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "wireles headphons",
    index: str | None = None,
) -> DataFrame:
    """Return the analyzed terms of a query and their frequencies in the catalog."""
    return retrieval.keyword_statistics(_load_corpus(spark, data_dir, index), text)


def lexeme_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "wireless bluetooth headphones",
    k: int = 10,
    index: str | None = None,
) -> DataFrame:
    """Find products that match all query terms, ranked by term proximity only."""
    matches = lexemes.search_corpus(
        _load_corpus(spark, data_dir, index), lexemes.parse_lexeme_query(text)
    )
    return top_k(matches.select("id", "title", "score"), k, F.desc("score"), "id")


def lexeme_category_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    text: str = "gaming",
) -> DataFrame:
    """Write the lexeme vectors, and search them to compute the match count and average price per category."""
    return _aggregate_by_category(
        lexemes.search_vectors(
            store_lexemes(spark, data_dir, output), lexemes.parse_lexeme_query(text)
        )
    )


def _load_corpus(spark: SparkSession, data_dir: str, index: str | None) -> Corpus:
    return (
        SearchIndex(Store(spark, index))
        if index
        else DocumentScan(read_table(spark, data_dir, "products"))
    )


def _top_matches(corpus: Corpus, query: Query, k: int) -> DataFrame:
    return retrieval.find_top_matches(corpus, query, k).select(
        "rank_no", "id", "title", "weight"
    )


def _aggregate_by_category(matches: DataFrame) -> DataFrame:
    return matches.groupBy("category").agg(
        F.expr("count(*) AS match_count"),
        F.expr("double(sum(price)) / count(price) AS avg_price"),
    )
