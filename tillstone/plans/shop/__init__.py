"""Operational shop jobs: order writes, product name snapshots, materialized views, reports and audits."""

from tillstone.plans.shop.audits import (
    duplicate_key_audit,
    order_total_audit,
    orphan_audit,
    shop_constraint_audit,
    shop_table_counts,
    table_statistics,
)
from tillstone.plans.shop.placement import place_orders
from tillstone.plans.shop.reports import (
    extract_addresses,
    order_details,
    pack_orders,
    top_products_from_items,
)
from tillstone.plans.shop.requests import apply_order_requests
from tillstone.plans.shop.snapshots import (
    backfill_name_snapshots,
    items_by_name_pattern,
    propagate_product_renames,
)
from tillstone.plans.shop.updates import (
    delete_orders_and_customers,
    update_order_status,
)
from tillstone.plans.shop.views import (
    latest_active_orders,
    lookup_customers_by_email,
    monthly_product_sales_view,
    refresh_view_after_orders,
)

__all__ = [
    "apply_order_requests",
    "backfill_name_snapshots",
    "delete_orders_and_customers",
    "duplicate_key_audit",
    "extract_addresses",
    "items_by_name_pattern",
    "latest_active_orders",
    "lookup_customers_by_email",
    "monthly_product_sales_view",
    "order_details",
    "order_total_audit",
    "orphan_audit",
    "pack_orders",
    "place_orders",
    "propagate_product_renames",
    "refresh_view_after_orders",
    "shop_constraint_audit",
    "shop_table_counts",
    "table_statistics",
    "top_products_from_items",
    "update_order_status",
]
