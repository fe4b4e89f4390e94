"""Reference implementation that applies the change feed sequentially, used to verify the Spark jobs."""

import json
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

COLUMNS = (
    "title",
    "description",
    "category",
    "brand",
    "price",
    "rating",
    "reviews_count",
    "in_stock",
    "tags",
    "created_at",
)


def parse_json(text: str | None):
    """Parse strict JSON, reading numbers as `Decimal`. Return None if the text is invalid."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            text or "",
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None


def _coerce_value(column: str, value):
    """Cast a JSON value to the column's type. Return None if it has the wrong type or is out of range."""
    if column == "tags":
        return value if isinstance(value, dict | list) else None
    if column == "in_stock":
        return (
            bool(value)
            if isinstance(value, bool | Decimal) and value in (0, 1)
            else None
        )
    if column in ("title", "description", "category", "brand"):
        return value if isinstance(value, str) else None
    if not isinstance(value, Decimal) or abs(value) > 10**11:
        return None
    if column in ("price", "rating"):
        rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if abs(rounded) < (10**10 if column == "price" else 10) else None
    if value != int(value) or not 0 <= value < (
        2**31 if column == "reviews_count" else 2**32
    ):
        return None
    return (
        int(value)
        if column == "reviews_count"
        else datetime(1970, 1, 1) + timedelta(seconds=int(value))
    )


def validate_change(change: dict) -> tuple[str | None, dict]:
    """Return (rejection reason, {}) for an invalid change, or (None, typed document) for a valid one."""
    if change["op"] not in ("insert", "replace", "update", "delete"):
        return "bad_op", {}
    if change["product_id"] is None:
        return "no_id", {}
    if change["op"] == "delete":
        return None, {}
    payload = parse_json(change["doc"])
    if not isinstance(payload, dict):
        return "bad_json", {}
    document = {
        column: _coerce_value(column, payload.get(column)) for column in COLUMNS
    }
    if any(
        payload.get(column) is not None and document[column] is None
        for column in COLUMNS
    ):
        return "bad_value", {}
    return (
        ("no_title", {})
        if change["op"] != "update" and document["title"] is None
        else (None, document)
    )


def deduplicate_and_sort_changes(changes: list[dict]) -> list[dict]:
    return [
        change
        for _, change in sorted(
            {change["change_id"]: change for change in changes}.items()
        )
    ]


def replay_changes(products: list[dict], changes: list[dict]) -> list[dict]:
    """Apply the changes and return the resulting catalog, with `tags` parsed and `last_change_id` added."""
    catalog = {
        row["id"]: {**row, "tags": parse_json(row["tags"]), "last_change_id": None}
        for row in products
    }
    for change in deduplicate_and_sort_changes(changes):
        rejection_reason, document = validate_change(change)
        op = None if rejection_reason else change["op"]
        product_id = change["product_id"]
        if op == "delete":
            catalog.pop(product_id, None)
        elif op == "replace" or (op == "insert" and product_id not in catalog):
            catalog[product_id] = {
                "id": product_id,
                **document,
                "last_change_id": change["change_id"],
            }
        elif op == "update" and product_id in catalog:
            updates = {
                column: document[column]
                for column in ("price", "rating", "reviews_count", "in_stock")
                if document[column] is not None
            }
            catalog[product_id].update(updates, last_change_id=change["change_id"])
    return list(catalog.values())
