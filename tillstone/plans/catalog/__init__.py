"""Product catalogue jobs: import and export, change feed processing and category prediction."""

from tillstone.plans.catalog.categories import learn_product_categories
from tillstone.plans.catalog.changes import (
    apply_product_changes,
    product_change_rejects,
)
from tillstone.plans.catalog.exchange import (
    add_product_attributes,
    bulk_load_catalog,
    catalog_csv_export,
)
from tillstone.plans.catalog.lookups import lookup_products_by_id

__all__ = [
    "add_product_attributes",
    "apply_product_changes",
    "bulk_load_catalog",
    "catalog_csv_export",
    "learn_product_categories",
    "lookup_products_by_id",
    "product_change_rejects",
]
