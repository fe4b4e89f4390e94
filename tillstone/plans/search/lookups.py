"""Substring and JSON containment searches backed by a stored index.

Each job builds its index in the output directory, unless `index` points to an existing one.
The indexed rows are stored alongside the index to keep the two consistent.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstone.search.attributes import AttributeIndex
from tillstone.search.substring import TrigramIndex
from tillstone.sources.layout import Layout
from tillstone.sources.store import Release, Store
from tillstone.sources.tables import read_table

NAME_INDEX = TrigramIndex("name_trigrams", key="customer_id", column="customer_name")
TAG_INDEX = AttributeIndex("tag_members", key="id", column="tags")


def customer_name_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    text: str = "Customer 12",
    index: str | None = None,
) -> DataFrame:
    """Build a trigram index on customer names, and use it to find customers whose name contains `text`."""
    if index is None:
        customers = read_table(spark, data_dir, "shop_customers").select(
            "customer_id", "customer_name", "email"
        )
        index = _build_index(NAME_INDEX, customers, output)
    return _search_index(NAME_INDEX, Store(spark, index), text)


def json_containment_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    fragment: str = '{"warranty_months": 12}',
    index: str | None = None,
) -> DataFrame:
    """Build an index on product JSON tags, and use it to find products whose tags contain `fragment`."""
    if index is None:
        index = _build_index(
            TAG_INDEX,
            read_table(spark, data_dir, "products").select("id", "title", "tags"),
            output,
        )
    return _search_index(TAG_INDEX, Store(spark, index), fragment)


def _build_index(
    index: TrigramIndex | AttributeIndex, df: DataFrame, output: str | None
) -> str:
    with Release(df.sparkSession, output) as release:
        release.replace(f"{index.name}_rows", df, Layout(sort_by=(index.key,)))
        index.build(release, df)
    return release.path


def _search_index(
    index: TrigramIndex | AttributeIndex, store: Store, query: str
) -> DataFrame:
    return index.search(store, store.read(f"{index.name}_rows"), query)
