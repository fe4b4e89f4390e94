"""Sales reports over the denormalized facts. All order lines are included, regardless of order status.

Reports read the input data by default. Pass a load's output folder as `store` to read the stored facts instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.quantiles import exact_quantiles
from tillstone.operators.relational import top_k
from tillstone.plans.warehouse.tables import (
    ROLLUP_SCHEMA,
    SALES_ROLLUP,
    feed_rollup,
    record_loaded_files,
    read_rollup,
    to_rollup_rows,
    aggregate_sales,
)
from tillstone.runtime.scratch import materialize
from tillstone.search.substring import contains_ascii_text
from tillstone.sources.store import Release
from tillstone.sources.tables import split_into_blocks, read_input_or_stored, read_table


def top_products(
    spark: SparkSession, data_dir: str, *, k: int = 10, store: str | None = None
) -> DataFrame:
    """Rank products by revenue."""
    return best_sellers(_read_order_lines(spark, data_dir, store), k)


def best_sellers(lines: DataFrame, k: int) -> DataFrame:
    """Return the top `k` (product ID, product name) pairs by revenue."""
    product_sales = _units_and_revenue(lines, "product_id", "product_name")
    return top_k(product_sales, k, F.desc("revenue"), "product_id", "product_name")


def monthly_category_sales(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Aggregate units and revenue by month and category."""
    lines = _read_order_lines(spark, data_dir, store)
    return _units_and_revenue(
        lines, F.trunc("order_date", "month").alias("sales_month"), "category"
    )


def regional_sales(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Aggregate units and sales by month, category and region, directly from the facts."""
    return aggregate_sales(to_rollup_rows(_read_order_lines(spark, data_dir, store)))


def monthly_region_sales(
    spark: SparkSession, data_dir: str, output: str | None = None, *, blocks: int = 3
) -> DataFrame:
    """Rebuild `rollup` in blocks and return its totals alongside those computed from the facts."""
    with Release(spark, output) as release:
        release.create("rollup", ROLLUP_SCHEMA)
        lines = read_table(spark, data_dir, "orders_flat")
        record_loaded_files(release, lines)
        for block in split_into_blocks(lines, blocks, "order_id"):
            feed_rollup(release, block)
    rollup_totals = read_rollup(release).toDF(
        *SALES_ROLLUP.keys, "rollup_qty", "rollup_sales"
    )
    return regional_sales(spark, data_dir).join(
        rollup_totals, list(SALES_ROLLUP.keys), "full"
    )


def order_value_quantiles(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Compute the mean and the exact 95th and 99th percentiles of order value."""
    lines = _read_order_lines(spark, data_dir, store)
    orders = lines.groupBy("order_id").agg(F.sum("line_total").alias("order_value"))
    quantiles = {"p95_order_value": 0.95, "p99_order_value": 0.99}
    summary = exact_quantiles(
        materialize(orders.select("order_value")), "order_value", quantiles
    )
    return summary.selectExpr(
        "value_count AS order_count", *quantiles, "mean AS avg_order_value"
    )


def customer_email_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "customer120",
    store: str | None = None
) -> DataFrame:
    """Return the order count and revenue for each customer whose email contains `text`."""
    lines = _read_order_lines(spark, data_dir, store).filter(
        contains_ascii_text("customer_email", text)
    )
    return lines.groupBy("customer_id", "customer_email").agg(
        F.expr("min(customer_name) AS customer_name"),
        F.expr("count(DISTINCT order_id) AS orders_count"),
        F.expr("sum(line_total) AS revenue"),
    )


def _read_order_lines(
    spark: SparkSession, data_dir: str, store: str | None
) -> DataFrame:
    return read_input_or_stored(spark, data_dir, "orders_flat", store, "facts")


def _units_and_revenue(lines: DataFrame, *keys) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.expr("sum(quantity) AS sold_qty"), F.expr("sum(line_total) AS revenue")
    )
