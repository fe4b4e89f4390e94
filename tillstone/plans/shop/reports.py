"""Reports and transformations over the shop tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.joins import lookup_join
from tillstone.operators.numbering import with_dense_ids
from tillstone.operators.relational import top_k
from tillstone.plans.shop.tables import Shop, read_shop
from tillstone.sources.store import Release
from tillstone.sources.tables import read_tables


def order_details(
    spark: SparkSession,
    data_dir: str,
    *,
    order_ids: Sequence[int] = (),
    store: str | None = None
) -> DataFrame:
    """List every order item with its order, its customer and the product's current name.

    The `order_ids` filter is pushed down to the order and item scans. With `store`, read the latest
    stored tables, where quantities are sums and therefore stay bigint.
    """
    items = read_shop(spark, data_dir, store).detailed_items()
    return (
        items.filter(F.col("order_id").isin(*order_ids)) if order_ids else items
    ).selectExpr(
        "order_id",
        "product_id",
        "order_date",
        "status",
        "customer_name",
        "email",
        "product_name",
        "quantity" if store else "int(quantity) AS quantity",
        "price_at_order",
    )


def top_products_from_items(
    spark: SparkSession, data_dir: str, *, k: int = 10, store: str | None = None
) -> DataFrame:
    """Return the top `k` catalogue products by order item revenue."""
    _, _, items, products = read_shop(spark, data_dir, store)
    sales = items.groupBy("product_id").agg(
        F.expr("sum(quantity) AS sold_qty"),
        F.expr("CAST(sum(quantity * price_at_order) AS decimal(22,2)) AS revenue"),
    )
    sales_with_names = products.selectExpr(
        "id AS product_id", "title AS product_name"
    ).join(sales, "product_id")
    return top_k(sales_with_names, k, F.desc("revenue"), "product_id")


def pack_orders(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Denormalize orders and items into the packed export format, one row per order."""
    return denormalize_orders(read_shop(spark, data_dir, store))


def denormalize_orders(shop: Shop) -> DataFrame:
    """Return orders with customer details and parallel name, price and quantity lists, sorted by product id."""
    items = (
        lookup_join(shop.items, shop.product_names(), "product_id")
        .groupBy("order_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(product_id, product_name, price_at_order, quantity))) AS items"
            ),
            F.expr(
                "CAST(sum(quantity * price_at_order) AS decimal(22,2)) AS item_total"
            ),
        )
    )
    return (
        shop.orders_with_customers()
        .join(items, "order_id")
        .selectExpr(
            "order_id",
            "order_date",
            "customer_name",
            "email AS customer_email",
            "phone AS customer_phone",
            "delivery_address",
            "array_join(items.product_name, ', ') AS product_names",
            "array_join(CAST(items.price_at_order AS array<string>), ', ') AS product_prices",
            "array_join(CAST(items.quantity AS array<string>), ', ') AS product_quantities",
            "item_total AS total_amount",
            "status",
        )
    )


def extract_addresses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize delivery addresses into a table with dense surrogate keys that the orders reference.

    Writes `addresses` and `orders`. Orders with an unknown customer are excluded.
    """
    orders, customers = read_tables(spark, data_dir, "shop_orders", "shop_customers")
    orders = orders.withColumnRenamed("delivery_address", "address")
    join_keys = ["customer_id", "address"]
    customer_addresses = lookup_join(
        orders.select(join_keys).distinct(),
        customers.select("customer_id"),
        "customer_id",
        "left_semi",
        keys_as_in=orders,
    )
    addresses = with_dense_ids(customer_addresses, join_keys, "address_id")
    enriched = lookup_join(orders, addresses, join_keys)
    with Release(spark, output) as release:
        release.replace("addresses", addresses)
        release.replace(
            "orders",
            enriched.select(
                "order_id",
                "customer_id",
                "address_id",
                "order_date",
                "status",
                "total_amount",
            ),
        )
    stored = lookup_join(
        release.read("orders"),
        release.read("addresses").drop("customer_id"),
        "address_id",
    )
    return stored.select("order_id", "customer_id", "address_id", "address")
