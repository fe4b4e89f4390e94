"""Materialized views that avoid joins or full scans at read time: monthly sales and two lookup indexes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.joins import lookup_join
from tillstone.operators.relational import first_per_key, top_k
from tillstone.operators.rollup import Rollup
from tillstone.plans.shop.placement import write_placed_orders
from tillstone.plans.shop.tables import Shop, read_current_shop, read_current_table
from tillstone.runtime.constants import values_table
from tillstone.sources.keyed import KeySet
from tillstone.sources.layout import Layout, ordered_by
from tillstone.sources.schemas import ACTIVE_STATUSES
from tillstone.sources.store import Release, Store
from tillstone.sources.tables import read_table

VIEW_NAME = "monthly_product_sales"
_MEASURE_TYPES = {"total_qty": "bigint", "total_revenue": "decimal(22,2)"}
_PRODUCT_ID_ROLLUP = Rollup(("sales_month", "product_id"), _MEASURE_TYPES)
_PRODUCT_NAME_ROLLUP = Rollup(
    ("sales_month", "product_name", "category"), _MEASURE_TYPES
)

_MONTH_NO = "year(order_date) * 100 + month(order_date)"
_ACTIVE_LAYOUT = Layout(
    ("month_no",),
    ("order_date", "order_id"),
    {"month_no": _MONTH_NO},
    exchange="ranges",
)


def monthly_product_sales_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh and return the materialized view of monthly sales by product name and category."""
    with Release(spark, output) as release:
        refresh_view(release, read_current_shop(release, data_dir))
    return release.read(VIEW_NAME)


def refresh_view_after_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Place the requested orders, refresh the monthly sales view and compare the affected rows before and after."""
    with Release(spark, output) as order_release:
        shop = read_current_shop(order_release, data_dir)
        refresh_view(order_release, shop)
        outcomes, new_items = write_placed_orders(
            order_release, shop, read_table(spark, data_dir, "order_requests")
        )
    stale = order_release.read(VIEW_NAME).toDF(
        *_PRODUCT_NAME_ROLLUP.keys, "stale_qty", "stale_revenue"
    )
    with Release(spark, order_release.path) as refresh_release:
        refresh_view(refresh_release, read_current_shop(refresh_release, data_dir))
    fresh = refresh_release.read(VIEW_NAME).toDF(
        *_PRODUCT_NAME_ROLLUP.keys, "fresh_qty", "fresh_revenue"
    )
    join_keys = list(_PRODUCT_NAME_ROLLUP.keys)
    new_sales = monthly_product_sales(
        shop._replace(orders=outcomes.filter("outcome = 'placed'"), items=new_items)
    )
    return (
        new_sales.select(join_keys)
        .join(stale, join_keys, "left")
        .join(fresh, join_keys)
    )


def refresh_view(release: Release, shop: Shop) -> None:
    """Fully refresh the view. Readers see the previous version until the release is published."""
    release.replace(
        VIEW_NAME, monthly_product_sales(shop), ordered_by(*_PRODUCT_NAME_ROLLUP.keys)
    )


def monthly_product_sales(shop: Shop) -> DataFrame:
    """Aggregate units and revenue by month, product name and category for items whose order and product exist.

    Items are pre-aggregated to one row per product and month, so best sellers do not skew the product join.
    """
    order_months = shop.orders.selectExpr(
        "order_id", "trunc(order_date, 'month') AS sales_month"
    )
    item_sales = shop.items.selectExpr(
        "order_id",
        "product_id",
        "quantity AS total_qty",
        "quantity * price_at_order AS total_revenue",
    )
    product_sales = _PRODUCT_ID_ROLLUP.add_up(
        lookup_join(item_sales, order_months, "order_id")
    )
    return _PRODUCT_NAME_ROLLUP.add_up(
        product_sales.join(shop.product_names(), "product_id")
    )


def latest_active_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    k: int = 20,
    index: str | None = None,
) -> DataFrame:
    """Index the new, paid and shipped orders by date and return the latest `k`.

    If `index` points to an existing index directory, nothing is written. Only the latest month partitions are read.
    """
    store = (
        Store(spark, index) if index else _store_active_orders(spark, data_dir, output)
    )
    active = store.read("active_orders")
    months = sorted(
        map(int, store.partitions("active_orders", "month_no")), reverse=True
    )
    num_months = 1
    while (
        num_months < len(months)
        and active.filter(F.col("month_no").isin(months[:num_months])).limit(k).count()
        < k
    ):
        num_months *= 2
    recent_orders = active.filter(F.col("month_no").isin(months[:num_months]))
    candidates = recent_orders.select(
        "order_id", "order_date", "status", "total_amount"
    )
    return top_k(candidates, k, F.desc("order_date"), F.desc("order_id"))


def lookup_customers_by_email(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    emails: Sequence[str] = (),
    index: str | None = None,
) -> DataFrame:
    """Index customers by email and look up `emails`, defaulting to all emails in the order requests.

    If `index` points to an existing index directory, nothing is written. The email filter is pushed down to the scan.
    """
    store = (
        Store(spark, index)
        if index
        else _store_customers_by_email(spark, data_dir, output)
    )
    if emails:
        requested_emails = values_table(spark, zip(emails), "email string")
    else:
        requested_emails = read_table(spark, data_dir, "order_requests").selectExpr(
            "customer_email AS email"
        )
    email_keys = KeySet(requested_emails)
    matched = email_keys.among(
        store.read("customers_by_email").select(
            "email", "customer_id", "customer_name", "phone"
        )
    )
    return email_keys.table.join(
        first_per_key(matched, "email", "customer_id"), "email", "left"
    )


def _store_active_orders(
    spark: SparkSession, data_dir: str, output: str | None
) -> Store:
    with Release(spark, output) as release:
        orders = read_current_table(release, data_dir, "shop_orders")
        release.replace(
            "active_orders",
            orders.filter(F.col("status").isin(*ACTIVE_STATUSES)),
            _ACTIVE_LAYOUT,
        )
    return release


def _store_customers_by_email(
    spark: SparkSession, data_dir: str, output: str | None
) -> Store:
    with Release(spark, output) as release:
        customers = read_current_table(release, data_dir, "shop_customers")
        release.replace(
            "customers_by_email", customers, ordered_by("email", "customer_id")
        )
    return release
