"""Jobs that analyze catalog text and build, update and compact the search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.text import html_to_text
from tillstone.operators.joins import lookup_join
from tillstone.operators.profile import count_files_and_rows
from tillstone.operators.relational import union_tagged
from tillstone.plans.search.collection import init_collection, update_collection
from tillstone.runtime.sizing import repartition_for_parallelism
from tillstone.search.analysis import (
    FIELDS,
    explode_postings_by_field,
    tokenize,
    build_vocabulary,
)
from tillstone.search.index import SearchIndex, compact_index
from tillstone.search.lexemes import with_lexemes
from tillstone.sources.store import Release, Store
from tillstone.sources.tables import read_table, read_tables


def strip_product_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML markup from product titles and descriptions."""
    return _read_products(spark, data_dir).selectExpr(
        "id", *(f"{html_to_text(field)} AS {field}_text" for field in FIELDS)
    )


def tokenize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split product text into lowercase tokens with their field and position."""
    return tokenize(_read_products(spark, data_dir)).withColumnRenamed(
        "id", "product_id"
    )


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word form in the catalog to its stemmed term, with document and hit counts."""
    return build_vocabulary(_read_products(spark, data_dir))


def build_search_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and persist the catalog's full-text index, and return its postings with term statistics."""
    return _postings_with_term_stats(index_catalog(spark, data_dir, output))


def index_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> SearchIndex:
    """Build and return the catalog index, overwriting any existing index and its updates in `output`."""
    with Release(spark, output) as release:
        init_collection(release, read_table(spark, data_dir, "products"))
    return SearchIndex(release)


def update_search_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the catalog, apply the change feed, and return term statistics before and after the update.

    Only documents whose text changed are reanalyzed. The documents are also stored and updated.
    """
    initial, updated = _build_and_update(spark, data_dir, output)
    stats_before = SearchIndex(initial).terms.toDF("term", "docs_before", "hits_before")
    return stats_before.join(
        SearchIndex(updated).terms.toDF("term", "docs_after", "hits_after"),
        "term",
        "full",
    ).fillna(0)


def compact_search_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the catalog, apply the change feed, compact the index, and return its postings and statistics."""
    _, updated = _build_and_update(spark, data_dir, output)
    with Release(spark, updated.path) as release:
        compact_and_report(release)
    index = SearchIndex(release)
    return _postings_with_term_stats(index).selectExpr(
        "*", f"{index.document_count}L AS total_docs"
    )


def compact_and_report(release: Release) -> None:
    """Compact a stored index, and write its file and row counts before and after to `compaction_report`."""

    def collect_table_stats() -> DataFrame:
        return count_files_and_rows(
            {name: release.read(name) for name in ("postings", "terms")}, "table_name"
        )

    before = collect_table_stats()
    compact_index(release)
    release.replace(
        "compaction_report",
        union_tagged({"before": before, "after": collect_table_stats()}, "stage"),
    )


def lexeme_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a new version of `products` with lexeme vectors (stems and positions, excluding stop words)."""
    products = store_lexemes(spark, data_dir, output)
    return products.select(
        "id", "title", F.size("lexemes").alias("lexeme_count"), "lexemes"
    )


def store_lexemes(spark: SparkSession, data_dir: str, output: str | None) -> DataFrame:
    """Write `products` with an added `lexemes` column, and return the stored table."""
    with Release(spark, output) as release:
        release.replace(
            "products", with_lexemes(read_table(spark, data_dir, "products"))
        )
    return release.read("products")


def _build_and_update(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Store, Store]:
    products, changes = read_tables(spark, data_dir, "products", "product_changes")
    with Release(spark, output) as initial:
        init_collection(initial, products)
    with Release(spark, initial.path) as updated:
        update_collection(updated, changes)
    return initial, updated


def _postings_with_term_stats(index: SearchIndex) -> DataFrame:
    enriched_postings = lookup_join(
        index.postings, index.terms.toDF("term", "term_docs", "term_hits"), "term"
    )
    return explode_postings_by_field(enriched_postings).selectExpr(
        "term", "id AS product_id", "field", "tf", "positions", "term_docs", "term_hits"
    )


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, data_dir, "products"), "id")
