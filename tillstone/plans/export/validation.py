"""Validate and unpack the packed order export, which enforces no constraints at the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.sqltext import literal
from tillstone.operators.constraints import first_failed_rule_sql
from tillstone.operators.joins import lookup_join
from tillstone.runtime.scratch import materialize, scratch_scope
from tillstone.sources.schemas import MONEY, MONEY_LIMIT, ORDER_STATUSES
from tillstone.sources.store import Release
from tillstone.sources.tables import read_table

_ARRAY_COLUMNS = [
    f"transform(split(product_{name}, ','), item -> trim(item)) AS {name}"
    for name in ("names", "prices", "quantities")
]
_AMOUNTS = f"zip_with(prices, quantities, (price, n) -> try_cast(price AS {MONEY}) * try_cast(n AS int))"

# Row-level validation rules in priority order. Only the first failure is reported.
_REJECTION_RULES = {
    "uneven_lists": "size(names) != size(prices) OR size(names) != size(quantities)",
    "empty_name": "array_contains(names, '')",
    "bad_price": r"exists(prices, price -> price NOT RLIKE r'\A[0-9]+(\.[0-9]+)?\z')",
    "bad_quantity": r"exists(quantities, n -> n NOT RLIKE r'\A0*[1-9][0-9]*\z' OR try_cast(n AS int) IS NULL)",
    "amount_overflow": f"exists({_AMOUNTS}, amount -> amount IS NULL OR amount >= {MONEY_LIMIT})",
    "negative_total": "total_amount < 0",
    "bad_status": f"status NOT IN ({', '.join(map(literal, ORDER_STATUSES))})",
}


def unpack_order_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the packed order export and unpack it into one row per order line.

    Writes valid rows to `order_lines` and invalid rows to `rejected_orders` with a rejection reason.
    """
    with scratch_scope(spark), Release(spark, output) as release:
        order_lines = write_order_lines(
            release, read_table(spark, data_dir, "orders_raw")
        )
    return order_lines


def order_export_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid export rows, each with its first rejection reason and occurrence count."""
    with scratch_scope(spark), Release(spark, output) as release:
        validated = validate_export(read_table(spark, data_dir, "orders_raw"))
        release.replace("rejected_orders", validated.filter("reason IS NOT NULL"))
    return release.read("rejected_orders")


def write_order_lines(release: Release, raw_orders: DataFrame) -> DataFrame:
    """Write `order_lines` and `rejected_orders`, and return the stored order lines."""
    validated = validate_export(raw_orders)
    release.replace("rejected_orders", validated.filter("reason IS NOT NULL"))
    release.replace(
        "order_lines", explode_order_lines(validated.filter("reason IS NULL"))
    )
    return release.read("order_lines")


def validate_export(raw_orders: DataFrame) -> DataFrame:
    """Deduplicate the export, adding a rejection `reason` (null if valid) and an occurrence count, `copies`."""
    rules = {
        "null_field": " OR ".join(f"{column} IS NULL" for column in raw_orders.columns),
        **_REJECTION_RULES,
    }
    deduped = (
        raw_orders.groupBy(raw_orders.columns)
        .agg(F.expr("count(*) AS copies"))
        .selectExpr("*", *_ARRAY_COLUMNS)
    )
    validated = materialize(
        deduped.selectExpr(
            *raw_orders.columns, f"{first_failed_rule_sql(rules)} AS reason", "copies"
        )
    )
    # The only cross-row check: distinct rows must not share an order ID.
    duplicate_ids = (
        validated.groupBy("order_id")
        .agg(F.expr("count(*) AS claims"))
        .filter("claims > 1")
    )
    reason = F.expr(
        "if(claims > 1 AND reason IS DISTINCT FROM 'null_field', 'duplicate_id', reason)"
    )
    return (
        lookup_join(validated, materialize(duplicate_ids), "order_id", "left")
        .withColumn("reason", reason)
        .drop("claims")
    )


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """Explode the three parallel lists of valid orders into one row per order line, without a shuffle."""
    exploded = orders.selectExpr("*", *_ARRAY_COLUMNS).selectExpr(
        "*", "posexplode(names) AS (position, product_name)"
    )
    price = f"CAST(prices[position] AS {MONEY})"
    quantity = "CAST(quantities[position] AS int)"
    return exploded.selectExpr(
        "order_id",
        "position + 1 AS line_no",
        "order_date",
        "customer_name",
        "customer_email",
        "customer_phone",
        "delivery_address",
        "product_name",
        f"{price} AS product_price",
        f"{quantity} AS quantity",
        f"CAST({price} * {quantity} AS {MONEY}) AS line_amount",
        "total_amount AS order_total",
        "status",
    )
