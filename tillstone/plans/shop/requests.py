"""Apply all write request types in one run, with each stage reading the previous stage's output."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.errors import IntegrityError
from tillstone.operators.constraints import find_orphans
from tillstone.operators.joins import lookup_join
from tillstone.operators.reconcile import verify_copies_match
from tillstone.operators.relational import union_tagged
from tillstone.plans.shop.audits import FOREIGN_KEYS
from tillstone.plans.shop.placement import write_placed_orders
from tillstone.plans.shop.snapshots import write_snapshots
from tillstone.plans.shop.tables import Shop, read_current_shop, ensure_shop_stored
from tillstone.plans.shop.updates import write_deletions, write_status_changes
from tillstone.sources.store import Release
from tillstone.sources.tables import read_table


def apply_order_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Place orders, update statuses, backfill name snapshots, apply deletes and return the joined shop tables.

    The stages are published atomically, so a failed run leaves the stored tables unchanged.
    """
    with Release(spark, output) as release:
        shop = apply_all_requests(release, data_dir)
    return full_join_shop(shop)


def apply_all_requests(release: Release, data_dir: str) -> Shop:
    """Run the four write stages and verify that no orders were lost and no rows were newly orphaned."""
    requests = read_table(release.spark, data_dir, "order_requests")
    before = ensure_shop_stored(release, data_dir)
    outcomes, _ = write_placed_orders(release, before, requests)
    write_status_changes(release, release.read("shop_orders"), requests)
    write_snapshots(release, release.read("order_items"), before.products)
    deletions = write_deletions(release, read_current_shop(release, data_dir), requests)
    after = read_current_shop(release, data_dir)

    expected_ids = before.orders.select("order_id").union(
        outcomes.filter("outcome = 'placed'").select("order_id")
    )
    actual_ids = after.orders.select("order_id").union(
        deletions.filter("entity = 'order'").select("entity_id")
    )
    verify_copies_match(
        ["order_id"],
        {"old or placed": expected_ids, "remaining or deleted": actual_ids},
    )
    if (
        not _find_missing_parents(after)
        .subtract(_find_missing_parents(before))
        .isEmpty()
    ):
        raise IntegrityError("the requests have left a row without its parent")
    return after


def full_join_shop(shop: Shop) -> DataFrame:
    """Return one row per item, order without items and customer without orders, joined to any parent rows.

    Equivalent to a full outer join, but built from joins that can split skewed keys.
    """
    orders = shop.orders.drop("delivery_address")
    customers = shop.customers.select("customer_id", "customer_name", "email")
    empty_orders = orders.join(
        shop.items.select("order_id").distinct(), "order_id", "left_anti"
    )
    customers_without_orders = customers.join(
        orders.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    order_rows = lookup_join(shop.items, orders, "order_id", "left").unionByName(
        empty_orders, allowMissingColumns=True
    )
    joined = lookup_join(
        order_rows, customers, "customer_id", "left", keys_as_in=orders
    )
    return joined.unionByName(
        customers_without_orders, allowMissingColumns=True
    ).select(
        *customers.columns,
        *("order_id", "order_date", "status", "total_amount"),
        *("product_id", "product_name_snapshot", "quantity", "price_at_order"),
    )


def _find_missing_parents(shop: Shop) -> DataFrame:
    missing = {
        name: find_orphans(shop.by_name(), fk).select(fk.column).toDF("id")
        for name, fk in FOREIGN_KEYS.items()
    }
    return union_tagged(missing, "link")
