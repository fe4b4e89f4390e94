"""Jobs for the legacy system's denormalized order export: validation, normalization and contact audits."""

from tillstone.plans.export.contacts import customer_identity_groups, email_phone_audit
from tillstone.plans.export.normalization import (
    export_to_sales_report,
    normalize_order_export,
    split_order_export,
)
from tillstone.plans.export.validation import order_export_rejects, unpack_order_export

__all__ = [
    "customer_identity_groups",
    "email_phone_audit",
    "export_to_sales_report",
    "normalize_order_export",
    "order_export_rejects",
    "split_order_export",
    "unpack_order_export",
]
