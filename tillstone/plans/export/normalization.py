"""Normalize the export's order lines into relational tables and build the sales rollup from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.constraints import (
    Check,
    Constraint,
    ForeignKey,
    NotNull,
    Unique,
    enforce_constraints,
)
from tillstone.operators.joins import lookup_join
from tillstone.operators.numbering import extract_dimension
from tillstone.operators.profile import table_counts
from tillstone.plans.export.validation import write_order_lines
from tillstone.plans.shop.tables import IS_VALID_STATUS, Shop, deduplicate_by_title
from tillstone.plans.warehouse.tables import (
    REBALANCED_FACTS_LAYOUT,
    SALES_ROLLUP,
    to_rollup_rows,
)
from tillstone.plans.warehouse.transfer import flatten
from tillstone.runtime.scratch import materialize, scratch_scope
from tillstone.runtime.threads import run_concurrently
from tillstone.sources.store import Release, Store
from tillstone.sources.tables import read_table, read_tables

# Fallback category for products missing from the catalog.
DEFAULT_CATEGORY = "Network"

TABLES = {
    "customers": ("customer_id", "email", "customer_name", "phone"),
    "addresses": ("address_id", "customer_id", "address"),
    "categories": ("category_id", "category"),
    "products": ("product_id", "product_name", "category_id", "list_price"),
    "orders": (
        "order_id",
        "customer_id",
        "address_id",
        "order_date",
        "status",
        "total_amount",
    ),
    "order_items": ("order_id", "product_id", "quantity", "price_at_order"),
}

CONSTRAINTS: list[Constraint] = [
    *(NotNull(table, columns) for table, columns in TABLES.items()),
    Unique("customers", ("customer_id",)),
    Unique("customers", ("email",)),
    Unique("addresses", ("address_id",)),
    Unique("addresses", ("customer_id", "address")),
    ForeignKey("addresses", "customer_id", "customers", "customer_id"),
    Unique("categories", ("category_id",)),
    Unique("categories", ("category",)),
    Unique("products", ("product_id",)),
    Unique("products", ("product_name",)),
    ForeignKey("products", "category_id", "categories", "category_id"),
    Check("products", "list_price >= 0"),
    Unique("orders", ("order_id",)),
    ForeignKey("orders", "customer_id", "customers", "customer_id"),
    ForeignKey("orders", "address_id", "addresses", "address_id"),
    Check("orders", IS_VALID_STATUS),
    Check("orders", "total_amount >= 0"),
    Unique("order_items", ("order_id", "product_id")),
    ForeignKey("order_items", "order_id", "orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    Check("order_items", "quantity > 0"),
    Check("order_items", "price_at_order >= 0"),
]


def split_order_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the denormalized export into customers, products, orders and items, without requiring a catalog.

    The result is in second normal form: the address stays on the order. Returns the orders.
    """
    with scratch_scope(spark), Release(spark, output) as release:
        lines = write_order_lines(release, read_table(spark, data_dir, "orders_raw"))
        customers, products = run_concurrently(
            spark, lambda: _extract_customers(lines), lambda: _extract_products(lines)
        )
        orders = lookup_join(
            _extract_orders(lines), customers.select("email", "customer_id"), "email"
        )
        release.replace("customers", customers)
        release.replace("products", products)
        release.replace(
            "orders",
            orders.select(
                "order_id",
                "customer_id",
                "order_date",
                "address",
                "status",
                "total_amount",
            ),
        )
        release.replace("order_items", _aggregate_items(lines, products))
    return release.read("orders")


def normalize_order_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the export into validated customers, addresses, categories, products, orders and items.

    Also writes the rejected orders and `row_counts`. Returns the items joined to the other tables.
    """
    raw_orders, catalog = read_tables(spark, data_dir, "orders_raw", "products")
    with scratch_scope(spark), Release(spark, output) as release:
        write_normalized(release, write_order_lines(release, raw_orders), catalog)
    orders = lookup_join(
        release.read("orders"), release.read("customers"), "customer_id"
    )
    items = release.read("order_items")
    enriched_items = lookup_join(
        lookup_join(items, orders, "order_id"),
        _read_products_with_category(release),
        "product_id",
        keys_as_in=items,
    )
    return enriched_items.selectExpr(
        "order_id",
        "product_id",
        "customer_id",
        "email AS customer_email",
        "customer_name",
        "phone AS customer_phone",
        "address_id",
        "product_name",
        "list_price",
        "category_id",
        "category",
        "quantity",
        "price_at_order",
    )


def export_to_sales_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: normalize the export, build the fact table and roll up monthly sales.

    All stages are published atomically, so an interrupted run is safe to retry.
    """
    raw_orders, catalog = read_tables(spark, data_dir, "orders_raw", "products")
    with scratch_scope(spark), Release(spark, output) as release:
        write_normalized(release, write_order_lines(release, raw_orders), catalog)
        # Widen the decimal: lines for the same product are merged, so an item total can exceed the per-line limit.
        facts = flatten(_read_as_shop(release)).withColumn(
            "line_total", F.col("line_total").cast("decimal(18,2)")
        )
        release.replace("facts", facts, REBALANCED_FACTS_LAYOUT)
        release.replace(
            "rollup",
            SALES_ROLLUP.add_up(
                to_rollup_rows(release.read("facts")), F.expr("count(*) AS item_count")
            ),
        )
    return release.read("rollup").withColumn(
        "total_sales", F.col("total_sales").cast("decimal(18,2)")
    )


def write_normalized(release: Release, lines: DataFrame, catalog: DataFrame) -> None:
    """Write the six normalized tables and their `row_counts`, then enforce constraints on the written data.

    Surrogate keys are assigned in natural key order, so the same export always produces the same IDs.
    """
    orders = _extract_orders(lines)
    # Customer IDs follow email order, so addresses can be numbered by email without waiting for those IDs.
    customers, addresses, _ = run_concurrently(
        release.spark,
        lambda: _extract_customers(lines),
        lambda: extract_dimension(orders, ["email", "address"], "address_id"),
        lambda: _write_products_and_items(release, lines, catalog),
    )
    addresses = lookup_join(
        addresses, customers.select("email", "customer_id"), "email"
    )
    _write(release, "customers", customers)
    _write(release, "addresses", addresses)
    _write(release, "orders", lookup_join(orders, addresses, ["email", "address"]))
    written_tables = {name: release.read(name) for name in TABLES}
    release.replace("row_counts", table_counts(written_tables))
    enforce_constraints(written_tables, CONSTRAINTS)


def _extract_orders(lines: DataFrame) -> DataFrame:
    """Return one row per order by filtering to its first line, which deduplicates without a shuffle."""
    column_mapping = {
        "customer_email": "email",
        "customer_phone": "phone",
        "delivery_address": "address",
    }
    return lines.filter("line_no = 1").withColumnsRenamed(
        {**column_mapping, "order_total": "total_amount"}
    )


def _extract_customers(lines: DataFrame) -> DataFrame:
    return extract_dimension(
        _extract_orders(lines), ["email"], "customer_id", ["customer_name", "phone"]
    )


def _extract_products(lines: DataFrame) -> DataFrame:
    lines_with_list_price = lines.withColumnRenamed("product_price", "list_price")
    return extract_dimension(
        lines_with_list_price, ["product_name"], "product_id", ["list_price"]
    )


def _aggregate_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate lines by order and product, summing quantities and taking the minimum price."""
    item_lines = lines.select("order_id", "product_name", "quantity", "product_price")
    lines_with_product_id = lookup_join(
        item_lines, products.select("product_name", "product_id"), "product_name"
    )
    return lines_with_product_id.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("quantity"),
        F.min("product_price").alias("price_at_order"),
    )


def _write_products_and_items(
    release: Release, lines: DataFrame, catalog: DataFrame
) -> None:
    products = _extract_products(lines)
    _write(release, "order_items", _aggregate_items(lines, products))
    category_lookup = deduplicate_by_title(
        catalog.select("id", "title", "category")
    ).selectExpr("title AS product_name", "category")
    categorized_products = materialize(
        products.join(category_lookup, "product_name", "left").fillna(
            DEFAULT_CATEGORY, ["category"]
        )
    )
    categories = extract_dimension(categorized_products, ["category"], "category_id")
    _write(release, "categories", categories)
    _write(
        release, "products", lookup_join(categorized_products, categories, "category")
    )


def _write(release: Release, table: str, df: DataFrame) -> None:
    release.replace(table, df.select(*TABLES[table]))


def _read_products_with_category(store: Store) -> DataFrame:
    return lookup_join(store.read("products"), store.read("categories"), "category_id")


def _read_as_shop(store: Store) -> Shop:
    addresses = store.read("addresses").selectExpr(
        "address_id", "address AS delivery_address"
    )
    return Shop(
        customers=store.read("customers"),
        orders=lookup_join(store.read("orders"), addresses, "address_id"),
        items=store.read("order_items"),
        products=_read_products_with_category(store).withColumnsRenamed(
            {"product_id": "id", "product_name": "title"}
        ),
    )
