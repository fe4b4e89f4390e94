"""The four operational shop tables and the joins shared across jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillstone.functions.sqltext import literal
from tillstone.operators.joins import lookup_join
from tillstone.operators.relational import first_per_key
from tillstone.sources.schemas import ORDER_STATUSES
from tillstone.sources.store import Release, Store
from tillstone.sources.tables import read_table, read_tables

TABLE_NAMES = ("shop_customers", "shop_orders", "order_items", "products")
IS_VALID_STATUS = f"status IN ({', '.join(map(literal, ORDER_STATUSES))})"


class Shop(NamedTuple):
    """The shop tables. They may have been extracted at different times, so orphan rows are possible."""

    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    products: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return dict(zip(TABLE_NAMES, self))

    def orders_with_customers(self) -> DataFrame:
        """Inner join orders to their customers."""
        return lookup_join(self.orders, self.customers, "customer_id")

    def product_names(self) -> DataFrame:
        """Return the current name and category of each `product_id`."""
        return self.products.selectExpr(
            "id AS product_id", "title AS product_name", "category"
        )

    def detailed_items(self) -> DataFrame:
        """Inner join items to their orders, customers and products."""
        items_with_orders = lookup_join(
            self.items, self.orders_with_customers(), "order_id"
        )
        return lookup_join(
            items_with_orders, self.product_names(), "product_id", keys_as_in=self.items
        )


def read_shop(spark: SparkSession, data_dir: str, store: str | None = None) -> Shop:
    """Read the four tables from `data_dir`, preferring their latest versions in the output directory `store`."""
    return (
        read_current_shop(Store(spark, store), data_dir)
        if store
        else Shop(*read_tables(spark, data_dir, *TABLE_NAMES))
    )


def read_current_shop(store: Store, data_dir: str) -> Shop:
    """Read the latest version of each shop table, so that every job sees the writes of earlier jobs."""
    return Shop(*(read_current_table(store, data_dir, name) for name in TABLE_NAMES))


def read_current_table(store: Store, data_dir: str, name: str) -> DataFrame:
    """Read a table from the store, falling back to `data_dir` if it has not been written yet."""
    return (
        store.read(name) if name in store else read_table(store.spark, data_dir, name)
    )


def ensure_shop_stored(release: Release, data_dir: str) -> Shop:
    """Write any shop tables missing from the output directory and return the stored tables."""
    for name in TABLE_NAMES:
        if name not in release:
            release.replace(name, read_table(release.spark, data_dir, name))
    return read_current_shop(release, data_dir)


def deduplicate_by_title(products: DataFrame) -> DataFrame:
    """Deduplicate products by title, keeping the row with the lowest id."""
    return first_per_key(products, "title", "id")
