"""CSV-based ETL from the operational shop tables to the sales warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.plans.shop.tables import Shop, read_shop
from tillstone.plans.warehouse.tables import FACTS_LAYOUT, REBALANCED_FACTS_LAYOUT
from tillstone.sources.delimited import read_csv_by_header, write_csv
from tillstone.sources.schemas import MONEY, MONEY_LIMIT, SCHEMAS
from tillstone.sources.store import Release

_TOTAL_IN_RANGE = f"abs(quantity * price_at_order) < {MONEY_LIMIT}"


def shop_to_flat_transfer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Denormalize the shop tables, export them as CSV and load the files into a new fact table.

    Writes the `facts_csv` export and the `facts` table. Items whose total would overflow `line_total`
    are quarantined in `oversized_items`.
    """
    shop = read_shop(spark, data_dir)
    with Release(spark, output) as release:
        release.replace("oversized_items", shop.items.filter(f"NOT {_TOTAL_IN_RANGE}"))
        csv_dir = release.export_folder("facts_csv")
        write_csv(storable_facts(shop), csv_dir)
        release.create("facts", SCHEMAS["orders_flat"], FACTS_LAYOUT)
        release.append(
            "facts",
            read_csv_by_header(spark, csv_dir, SCHEMAS["orders_flat"]),
            REBALANCED_FACTS_LAYOUT,
        )
    return release.read("facts").drop(*FACTS_LAYOUT.derived)


def storable_facts(shop: Shop) -> DataFrame:
    """Return denormalized order lines in the fact table schema, excluding those whose total would overflow."""
    lines = flatten(shop._replace(items=shop.items.filter(_TOTAL_IN_RANGE)))
    return lines.withColumn("line_total", F.col("line_total").cast(MONEY))


def flatten(shop: Shop) -> DataFrame:
    """Return one denormalized row per item with a matching order, customer and product.

    The region is the first comma-separated part of the delivery address.
    """
    return shop.detailed_items().selectExpr(
        "order_date",
        "CAST(order_date AS timestamp_ntz) AS order_datetime",
        "order_id",
        "customer_id",
        "customer_name",
        "email AS customer_email",
        "substring_index(delivery_address, ',', 1) AS region_name",
        "product_id",
        "product_name",
        "category",
        "bigint(quantity) AS quantity",
        "price_at_order AS price",
        "quantity * price_at_order AS line_total",
        "status AS order_status",
    )
