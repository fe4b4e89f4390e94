"""Batch status updates and deletes for the shop tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.errors import IntegrityError
from tillstone.operators.changes import delete_keys, update_from, with_child_counts
from tillstone.operators.constraints import first_failed_rule_sql
from tillstone.operators.joins import lookup_join
from tillstone.operators.relational import union_all
from tillstone.plans.shop.audits import FOREIGN_KEYS
from tillstone.plans.shop.tables import (
    IS_VALID_STATUS,
    Shop,
    read_current_shop,
    read_current_table,
)
from tillstone.runtime.scratch import materialize
from tillstone.sources.store import Release
from tillstone.sources.tables import read_table


def update_order_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the latest valid status request to each order and flag the changed rows.

    Writes the updated `shop_orders`, plus `changed_orders` and `rejected_status_requests`.
    """
    requests = read_table(spark, data_dir, "order_requests")
    with Release(spark, output) as release:
        merged = write_status_changes(
            release, read_current_table(release, data_dir, "shop_orders"), requests
        )
    return merged.select("order_id", "old_status", "status", "request_id", "changed")


def write_status_changes(
    release: Release, orders: DataFrame, requests: DataFrame
) -> DataFrame:
    """Write the updated orders and return them with `old_status`, the applied `request_id` and `changed`."""
    updates = requests.filter("op = 'set_status'").selectExpr(
        "request_id", "order_id", "new_status AS status"
    )
    latest = updates.groupBy("order_id").agg(
        F.expr(f"max(request_id) FILTER (WHERE {IS_VALID_STATUS}) AS request_id"),
        F.expr(
            f"max_by(status, request_id) FILTER (WHERE {IS_VALID_STATUS}) AS status"
        ),
    )
    matched = materialize(
        latest.join(orders.selectExpr("order_id", "status AS old_status"), "order_id")
    )
    merged = update_from(
        orders,
        matched.filter("request_id IS NOT NULL").drop("old_status"),
        "order_id",
        "status",
    )
    reason = first_failed_rule_sql(
        {
            "unknown_order": "old_status IS NULL",
            "bad_status": f"({IS_VALID_STATUS}) IS NOT TRUE",
        }
    )
    joined = lookup_join(
        updates.distinct(),
        matched.select("order_id", "old_status"),
        "order_id",
        "left",
        keys_as_in=updates,
    )
    rejected = joined.selectExpr(*updates.columns, f"{reason} AS reason").filter(
        "reason IS NOT NULL"
    )
    release.replace("shop_orders", merged.select(orders.columns))
    release.replace("changed_orders", matched.filter("status != old_status"))
    release.replace("rejected_status_requests", rejected)
    return merged


def delete_orders_and_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply delete requests: order deletes cascade to items, and remaining orders block customer deletes.

    Writes the updated `shop_orders`, `order_items` and `shop_customers`. Returns each target's outcome.
    """
    requests = read_table(spark, data_dir, "order_requests")
    with Release(spark, output) as release:
        outcomes = write_deletions(
            release, read_current_shop(release, data_dir), requests
        )
    return outcomes


def write_deletions(release: Release, shop: Shop, requests: DataFrame) -> DataFrame:
    """Write the shop tables with deletes applied and verify that no rows were newly orphaned."""
    order_ids = requests.filter("op = 'delete_order'").select("order_id").distinct()
    emails = (
        requests.filter("op = 'delete_customer'")
        .selectExpr("customer_email AS email")
        .distinct()
    )
    existing_order_ids = order_ids.join(shop.orders, "order_id", "left_semi")
    orders = materialize(with_child_counts(existing_order_ids, shop.items, "order_id"))
    release.replace("shop_orders", delete_keys(shop.orders, orders, "order_id"))
    release.replace("order_items", delete_keys(shop.items, orders, "order_id"))

    customer_ids = lookup_join(
        shop.customers.select("email", "customer_id"), emails, "email", "left_semi"
    ).drop("email")
    customers = materialize(
        with_child_counts(customer_ids, release.read("shop_orders"), "customer_id")
    )
    release.replace(
        "shop_customers",
        delete_keys(shop.customers, customers.filter("child_rows = 0"), "customer_id"),
    )
    _verify_no_new_orphans(shop.by_name(), release)
    return orders.selectExpr(
        "'order' AS entity",
        "order_id AS entity_id",
        "'deleted' AS outcome",
        "child_rows",
    ).union(
        customers.selectExpr(
            "'customer'",
            "customer_id",
            "if(child_rows = 0, 'deleted', 'blocked')",
            "child_rows",
        )
    )


def _verify_no_new_orphans(before: dict[str, DataFrame], after: Release) -> None:
    violations = []
    for fk in FOREIGN_KEYS.values():
        if fk.parent in after:
            deleted_parents = before[fk.parent].join(
                after.read(fk.parent), fk.parent_column, "left_anti"
            )
            referenced_keys = (
                after.read(fk.table)
                .select(F.col(fk.column).alias(fk.parent_column))
                .distinct()
            )
            violations.append(
                referenced_keys.join(
                    deleted_parents, fk.parent_column, "left_semi"
                ).toDF("id")
            )
    if not union_all(violations).isEmpty():
        raise IntegrityError("a deleted row is still needed by a remaining one")
