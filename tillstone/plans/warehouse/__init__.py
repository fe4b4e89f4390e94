"""Sales warehouse jobs: loading, reporting, retention, compaction and storage metrics."""

from tillstone.plans.warehouse.maintenance import (
    compact_sales_facts,
    expire_old_order_lines,
    reclaim_warehouse_storage,
)
from tillstone.plans.warehouse.reports import (
    customer_email_summary,
    monthly_category_sales,
    monthly_region_sales,
    order_value_quantiles,
    regional_sales,
    top_products,
)
from tillstone.plans.warehouse.storage import (
    column_compression_report,
    partition_expiry_report,
    table_size_report,
)
from tillstone.plans.warehouse.sync import sync_warehouse_with_shop
from tillstone.plans.warehouse.tables import load_sales_warehouse
from tillstone.plans.warehouse.transfer import shop_to_flat_transfer

__all__ = [
    "column_compression_report",
    "compact_sales_facts",
    "customer_email_summary",
    "expire_old_order_lines",
    "load_sales_warehouse",
    "monthly_category_sales",
    "monthly_region_sales",
    "order_value_quantiles",
    "partition_expiry_report",
    "reclaim_warehouse_storage",
    "regional_sales",
    "shop_to_flat_transfer",
    "sync_warehouse_with_shop",
    "table_size_report",
    "top_products",
]
