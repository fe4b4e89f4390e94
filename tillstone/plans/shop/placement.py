"""Order placement: convert requests into new orders and items, recording the price at order time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.changes import delete_keys
from tillstone.operators.constraints import first_failed_rule_sql
from tillstone.operators.joins import lookup_join
from tillstone.operators.relational import first_per_key
from tillstone.plans.shop.tables import Shop, deduplicate_by_title, read_current_shop
from tillstone.runtime.scratch import materialize
from tillstone.runtime.threads import run_concurrently
from tillstone.sources.schemas import MONEY, MONEY_LIMIT
from tillstone.sources.store import Release
from tillstone.sources.tables import read_table

# Request validation rules in priority order. Only the first failure is reported.
_REJECTION_RULES = {
    "bad_order_id": "id_is_free IS NULL",
    "unknown_customer": "customer_id IS NULL",
    "no_address": "delivery_address IS NULL",
    "bad_basket": "basket_is_valid IS NOT TRUE",
    "too_large": f"abs(total) >= {MONEY_LIMIT}",
}


def place_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create orders from requests at current prices, accepting or rejecting each request atomically.

    Writes the updated `shop_orders` and `order_items`, plus `rejected_requests`. Orphaned items that already
    reference a new order's ID are moved to `displaced_items`. Returns each request's outcome. Order IDs
    already in use are rejected, so replaying requests does not create duplicate orders.
    """
    requests = read_table(spark, data_dir, "order_requests")
    with Release(spark, output) as release:
        outcomes, _ = write_placed_orders(
            release, read_current_shop(release, data_dir), requests
        )
    return outcomes


def write_placed_orders(
    release: Release, shop: Shop, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write the updated orders and items, and return the request outcomes and the new items."""
    requests = requests.filter("op = 'place'").drop("op", "new_status")
    priced_items, customers = run_concurrently(
        release.spark,
        lambda: materialize(_price_request_items(requests, shop.products)),
        lambda: materialize(_resolve_customers(requests, shop)),
    )
    outcomes = materialize(
        _evaluate_requests(requests, priced_items, customers, shop.orders)
    )
    placed = outcomes.filter("outcome = 'placed'")
    new_orders = placed.withColumn("status", F.lit("new")).select(shop.orders.columns)
    new_items = lookup_join(
        priced_items, placed.select("request_id", "order_id"), "request_id"
    ).select(shop.items.columns)
    release.replace("shop_orders", shop.orders.union(new_orders))
    release.replace(
        "order_items", delete_keys(shop.items, placed, "order_id").union(new_items)
    )
    release.append(
        "displaced_items",
        lookup_join(shop.items, placed.select("order_id"), "order_id", "left_semi"),
    )
    rejected = outcomes.filter("outcome != 'placed'").select("request_id", "outcome")
    release.replace(
        "rejected_requests", requests.distinct().join(rejected, "request_id")
    )
    return outcomes, new_items


def _price_request_items(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return one priced row per request and product, summing the quantities of repeated products."""
    items = (
        requests.select("request_id", "basket")
        .distinct()
        .selectExpr("request_id", "inline(basket)")
    )
    prices = deduplicate_by_title(products.select("id", "title", "price")).selectExpr(
        "title AS product_name", "id AS product_id", "price AS price_at_order"
    )
    priced_items = lookup_join(items, prices, "product_name", "left").withColumnRenamed(
        "product_name", "product_name_snapshot"
    )
    return priced_items.groupBy(
        "request_id", "product_id", "product_name_snapshot", "price_at_order"
    ).agg(
        F.expr("sum(quantity) AS quantity"),
        F.expr(
            "every(product_id IS NOT NULL AND coalesce(quantity, 0) > 0) AS is_valid"
        ),
    )


def _resolve_customers(requests: DataFrame, shop: Shop) -> DataFrame:
    """Look up customers by request email, adding the lexicographically first delivery address from their orders."""
    emails = requests.selectExpr("customer_email AS email").distinct()
    matched_customers = lookup_join(
        shop.customers.select("email", "customer_id"), emails, "email", "left_semi"
    )
    deduped_customers = first_per_key(matched_customers, "email", "customer_id")
    addresses = shop.orders.groupBy("customer_id").agg(
        F.min("delivery_address").alias("delivery_address")
    )
    return deduped_customers.join(addresses, "customer_id", "left").withColumnRenamed(
        "email", "customer_email"
    )


def _evaluate_requests(
    requests: DataFrame,
    priced_items: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    requests_with_id = requests.filter("order_id IS NOT NULL")
    first_requests = requests_with_id.groupBy("order_id").agg(
        F.min("request_id").alias("request_id")
    )
    available_ids = first_requests.join(orders, "order_id", "left_anti").selectExpr(
        "request_id", "true AS id_is_free"
    )
    basket_summaries = priced_items.groupBy("request_id").agg(
        F.expr("every(is_valid) AS basket_is_valid"),
        F.expr("count(*) AS item_count"),
        F.expr("sum(quantity * price_at_order) AS total"),
    )
    validated = (
        lookup_join(
            requests.drop("basket").distinct(),
            customers,
            "customer_email",
            "left",
            keys_as_in=requests,
        )
        .join(available_ids, "request_id", "left")
        .join(basket_summaries, "request_id", "left")
        .withColumn("refusal", F.expr(first_failed_rule_sql(_REJECTION_RULES)))
    )
    order_columns = {
        "customer_id": "customer_id",
        "delivery_address": "delivery_address",
        "order_date": "date(requested_at)",
        "item_count": "item_count",
        "total_amount": f"try_cast(total AS {MONEY})",
    }
    return validated.selectExpr(
        "request_id",
        "coalesce(refusal, 'placed') AS outcome",
        "order_id",
        *(
            f"if(refusal IS NULL, {expr}, NULL) AS {name}"
            for name, expr in order_columns.items()
        ),
    )
