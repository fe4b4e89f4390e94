"""Batch evaluation of users' saved searches against the full catalog."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.search.indexing import index_catalog
from tillstone.search.analysis import FIELDS
from tillstone.search.index import SearchIndex
from tillstone.search.saved import Percolator, top_matches_per_search
from tillstone.sources.store import Release, Store
from tillstone.sources.tables import read_table


def percolate_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each product against the saved searches, and write the matches and recipients to `notifications`."""
    products = read_table(spark, data_dir, "products").selectExpr(
        "id AS product_id", *FIELDS
    )
    matches = Percolator(read_saved_searches(spark, data_dir)).match(
        products, "product_id"
    )
    with Release(spark, output) as release:
        release.replace(
            "notifications",
            matches.select("search_id", "product_id", "user_id", "channel"),
        )
    return release.read("notifications")


def rank_saved_searches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    k: int = 10,
    index: str | None = None
) -> DataFrame:
    """Run every saved search against the catalog, and return the top `k` products per search.

    If no `index` path is given, an index is first built in the output directory.
    """
    search_index = (
        SearchIndex(Store(spark, index))
        if index
        else index_catalog(spark, data_dir, output)
    )
    top_matches = top_matches_per_search(
        search_index, read_saved_searches(spark, data_dir), k
    )
    return top_matches.selectExpr("search_id", "rank_no", "id AS product_id", "weight")


def read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved searches, renaming `id` to `search_id`."""
    return read_table(spark, data_dir, "saved_searches").withColumnRenamed(
        "id", "search_id"
    )
