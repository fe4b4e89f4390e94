"""DuckDB SQL equivalents of the warehouse jobs, using their default parameters."""

from tillstone.plans.shop.sql import SHOP_AFTER_REQUESTS

_MONTH = "date_trunc('month', order_date)::DATE AS sales_month"
_IS_RETAINED = "order_date + 90 > DATE '2026-06-01'"

BEST_SELLERS = """
SELECT row_number() OVER (ORDER BY revenue DESC, product_id, product_name)::INT AS rank_no, *
FROM (SELECT product_id, product_name, sum(quantity)::BIGINT AS sold_qty, sum(line_total)::DECIMAL(22,2) AS revenue
      FROM orders_flat GROUP BY ALL)
QUALIFY rank_no <= 10"""

CATEGORY_SALES = f"""
SELECT {_MONTH}, category, sum(quantity)::BIGINT AS sold_qty, sum(line_total)::DECIMAL(22,2) AS revenue
FROM orders_flat GROUP BY ALL"""

REGIONAL_SALES = f"""
SELECT {_MONTH}, category, region_name, sum(quantity)::BIGINT AS total_qty,
       sum(line_total)::DECIMAL(18,2) AS total_sales
FROM orders_flat GROUP BY ALL"""

SALES_VS_ROLLUP = f"SELECT *, total_qty AS rollup_qty, total_sales AS rollup_sales FROM ({REGIONAL_SALES})"

ORDER_VALUE_QUANTILES = """
SELECT count(*) AS order_count,
       list(value ORDER BY value)[order_count * 95 // 100 + 1] AS p95_order_value,
       list(value ORDER BY value)[order_count * 99 // 100 + 1] AS p99_order_value,
       avg(value)::DOUBLE AS avg_order_value
FROM (SELECT sum(line_total)::DECIMAL(22,2) AS value FROM orders_flat GROUP BY order_id)"""

CUSTOMERS_BY_EMAIL_SUBSTRING = """
SELECT customer_id, customer_email, min(customer_name) AS customer_name, count(DISTINCT order_id) AS orders_count,
       sum(line_total)::DECIMAL(22,2) AS revenue
FROM orders_flat WHERE contains(lower(customer_email), 'customer120') GROUP BY customer_id, customer_email"""

WAREHOUSE_CONTENTS = f"""
SELECT table_name, sales_month, count(*) AS row_count, sum(quantity)::BIGINT AS total_qty,
       sum(line_total)::DECIMAL(22,2) AS total_sales
FROM (SELECT 'facts' AS table_name, {_MONTH}, quantity, line_total FROM orders_flat
      UNION ALL SELECT 'recent', {_MONTH}, quantity, line_total FROM orders_flat WHERE {_IS_RETAINED}
      UNION ALL SELECT 'rollup', sales_month, total_qty, total_sales FROM ({REGIONAL_SALES}))
GROUP BY ALL"""

RETENTION_BY_MONTH = f"""
SELECT {_MONTH}, count(*) AS rows_before, count(*) FILTER (NOT {_IS_RETAINED}) AS rows_expired,
       count(*) FILTER ({_IS_RETAINED}) AS rows_after, min(order_date) FILTER ({_IS_RETAINED}) AS first_kept_date
FROM orders_flat GROUP BY ALL"""

_FLATTEN_TEMPLATE = """
SELECT order_date, order_date::TIMESTAMP AS order_datetime, order_id, customer_id, customer_name,
       email AS customer_email,
       split_part(delivery_address, ',', 1) AS region_name, product_id, title AS product_name, category,
       quantity::BIGINT AS quantity, price_at_order AS price,
       try_cast(quantity::BIGINT * price_at_order AS DECIMAL(12,2)) AS line_total, status AS order_status
FROM {items} JOIN {orders} USING (order_id) JOIN {customers} USING (customer_id)
JOIN products ON id = product_id
WHERE line_total IS NOT NULL"""

FLATTENED_SHOP = _FLATTEN_TEMPLATE.format(
    items="order_items", orders="shop_orders", customers="shop_customers"
)

FLATTENED_SHOP_AFTER_REQUESTS = f"""WITH {SHOP_AFTER_REQUESTS}
{_FLATTEN_TEMPLATE.format(items="next_items", orders="next_orders", customers="next_customers")}"""

SYNCED_LINES = f"""
WITH earlier AS (SELECT *, {_MONTH}, line AS old FROM ({FLATTENED_SHOP}) line),
     later AS (SELECT *, {_MONTH}, line AS new FROM ({FLATTENED_SHOP_AFTER_REQUESTS}) line)
SELECT sales_month, category, region_name, count(*) FILTER (old IS NULL) AS lines_added,
       count(*) FILTER (new IS NULL) AS lines_removed, count(*) FILTER (old != new) AS lines_changed,
       count(new) AS lines_after, coalesce(sum(new.quantity), 0)::BIGINT AS total_qty,
       coalesce(sum(new.line_total), 0)::DECIMAL(22,2) AS total_sales
FROM earlier FULL JOIN later USING (sales_month, category, region_name, order_id, product_id) GROUP BY ALL"""

WAREHOUSE_TOTALS = f"""
SELECT {_MONTH}, category, region_name, count(*) AS fact_rows, sum(quantity)::BIGINT AS fact_qty,
       sum(line_total)::DECIMAL(22,2) AS fact_sales, count(*) FILTER ({_IS_RETAINED}) AS recent_rows,
       fact_qty AS rollup_qty, fact_sales AS rollup_sales
FROM orders_flat GROUP BY 1, 2, 3"""
