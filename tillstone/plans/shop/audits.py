"""Data quality audits and profiling for the shop tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.constraints import (
    Check,
    Constraint,
    ForeignKey,
    NotNull,
    Unique,
    find_duplicate_keys,
    find_orphans,
    violation_counts,
)
from tillstone.operators.profile import column_statistics, table_counts
from tillstone.operators.relational import union_tagged
from tillstone.plans.shop.tables import IS_VALID_STATUS, read_current_shop, read_shop
from tillstone.sources.store import Release
from tillstone.sources.tables import read_tables

FOREIGN_KEYS = {
    "order_customer": ForeignKey(
        "shop_orders", "customer_id", "shop_customers", "customer_id"
    ),
    "item_order": ForeignKey("order_items", "order_id", "shop_orders", "order_id"),
    "item_product": ForeignKey("order_items", "product_id", "products", "id"),
}

CONSTRAINTS: list[Constraint] = [
    NotNull("shop_customers", ("customer_id", "customer_name", "email", "phone")),
    Unique("shop_customers", ("customer_id",)),
    Unique("shop_customers", ("email",)),
    NotNull("products", ("id", "title", "category", "price")),
    Unique("products", ("id",)),
    Unique("products", ("title",)),
    Check("products", "price >= 0"),
    NotNull(
        "shop_orders",
        (
            "order_id",
            "customer_id",
            "order_date",
            "delivery_address",
            "status",
            "total_amount",
        ),
    ),
    Unique("shop_orders", ("order_id",)),
    Check("shop_orders", IS_VALID_STATUS),
    Check("shop_orders", "total_amount >= 0"),
    NotNull("order_items", ("order_id", "product_id", "quantity", "price_at_order")),
    NotNull("order_items", ("product_name_snapshot",)),
    Unique("order_items", ("order_id", "product_id")),
    Check("order_items", "quantity > 0"),
    Check("order_items", "price_at_order >= 0"),
    *FOREIGN_KEYS.values(),
]


def shop_constraint_audit(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Count the rows that violate each not-null, unique, check and foreign key constraint on the shop tables."""
    return violation_counts(read_shop(spark, data_dir, store).by_name(), CONSTRAINTS)


def orphan_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows whose foreign key has no parent row, and count them per missing ID."""
    with Release(spark, output) as release:
        tables = read_current_shop(release, data_dir).by_name()
        for fk_name, foreign_key in FOREIGN_KEYS.items():
            release.replace(f"orphans_{fk_name}", find_orphans(tables, foreign_key))
    missing_ids = {
        fk_name: release.read(f"orphans_{fk_name}").selectExpr(
            f"{foreign_key.column} AS missing_id"
        )
        for fk_name, foreign_key in FOREIGN_KEYS.items()
    }
    return (
        union_tagged(missing_ids, "link_name")
        .groupBy("link_name", "missing_id")
        .agg(F.expr("count(*) AS child_rows"))
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw order export, the flat fact table and the product catalog."""
    raw_orders, flat_orders, products = read_tables(
        spark, data_dir, "orders_raw", "orders_flat", "products"
    )
    tables_with_keys = {
        "orders_raw": (raw_orders, ["order_id"]),
        "orders_flat": (flat_orders, ["order_id", "product_id"]),
        # The ID is enough to distinguish products, so prune the large text columns before the shuffle.
        "products": (products.select("id", "title"), ["title"]),
    }
    duplicates = {
        name: find_duplicate_keys(df, key).select(
            F.concat_ws("|", *key).alias("key_text"), "row_count", "distinct_rows"
        )
        for name, (df, key) in tables_with_keys.items()
    }
    return union_tagged(duplicates, "table_name")


def order_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that have no items, or whose stored total differs from the sum of their items."""
    orders, items = read_tables(spark, data_dir, "shop_orders", "order_items")
    item_totals = items.groupBy("order_id").agg(
        F.expr("count(*) AS items"), F.expr("sum(quantity * price_at_order) AS total")
    )
    return (
        orders.join(item_totals, "order_id", "left")
        .filter("total IS DISTINCT FROM total_amount")
        .selectExpr(
            "order_id",
            "total_amount",
            "coalesce(items, 0) AS item_count",
            "CAST(coalesce(total, 0) AS decimal(22,2)) AS item_total",
            "CAST(total_amount - coalesce(total, 0) AS decimal(22,2)) AS difference",
        )
    )


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the shop tables: row count, null count, approximate distinct count and min/max."""
    tables = read_shop(spark, data_dir).by_name()
    return union_tagged(
        {name: column_statistics(df) for name, df in tables.items()}, "table_name"
    )


def shop_table_counts(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Count the rows in each shop table as a post-load sanity check."""
    return table_counts(read_shop(spark, data_dir, store).by_name())
