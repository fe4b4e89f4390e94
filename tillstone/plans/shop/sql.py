"""DuckDB SQL equivalents of the shop jobs with their default parameters."""

_STATUSES = "('new', 'paid', 'shipped', 'delivered', 'cancelled')"

_PLACEMENT_CTES = """
requests AS (SELECT DISTINCT * FROM order_requests WHERE op = 'place'),
titled AS (SELECT * FROM products QUALIFY id = min(id) OVER (PARTITION BY title)),
entries AS (
    SELECT request_id, id AS product_id, entry.quantity, price
    FROM (SELECT request_id, unnest(basket) AS entry FROM requests) LEFT JOIN titled ON title = entry.product_name),
baskets AS (
    SELECT request_id, bool_and(product_id IS NOT NULL AND coalesce(quantity, 0) > 0) AS valid,
           count(DISTINCT product_id) AS item_count, sum(quantity * price::DECIMAL(20,2)) AS total
    FROM entries GROUP BY request_id),
judged AS (
    SELECT request_id, order_id, customer_id, address, requested_at::DATE AS order_date, item_count, total, CASE
        WHEN order_id IS NULL OR order_id IN (SELECT order_id FROM shop_orders)
             OR request_id > min(request_id) OVER (PARTITION BY order_id) THEN 'bad_order_id'
        WHEN customer_id IS NULL THEN 'unknown_customer'
        WHEN address IS NULL THEN 'no_address'
        WHEN valid IS NOT TRUE THEN 'bad_basket'
        WHEN abs(total) >= 10000000000 THEN 'too_large'
        ELSE 'placed' END AS outcome
    FROM requests
    LEFT JOIN (SELECT email, min(customer_id) AS customer_id FROM shop_customers GROUP BY 1) ON email = customer_email
    LEFT JOIN (SELECT customer_id, min(delivery_address) AS address FROM shop_orders GROUP BY 1) USING (customer_id)
    LEFT JOIN baskets USING (request_id)),
placed AS (SELECT * FROM judged WHERE outcome = 'placed')"""

PLACEMENT_OUTCOMES = f"""WITH {_PLACEMENT_CTES}
SELECT request_id, judged.outcome, judged.order_id, placed.customer_id, placed.address AS delivery_address,
       placed.order_date, placed.item_count, placed.total::DECIMAL(12,2) AS total_amount
FROM judged LEFT JOIN placed USING (request_id)"""

MERGED_STATUSES = f"""
WITH winners AS (
    SELECT order_id, max(request_id) AS request_id, arg_max(new_status, request_id) AS wish
    FROM order_requests WHERE op = 'set_status' AND new_status IN {_STATUSES} GROUP BY order_id)
SELECT order_id, o.status AS old_status, coalesce(wish, o.status) AS status, request_id,
       coalesce(wish != o.status, false) AS changed
FROM shop_orders o LEFT JOIN winners USING (order_id)"""

DELETION_OUTCOMES = """
WITH doomed AS (SELECT order_id FROM shop_orders SEMI
    JOIN (FROM order_requests WHERE op = 'delete_order') USING (order_id))
SELECT 'order' AS entity, order_id AS entity_id, 'deleted' AS outcome, count(product_id) AS child_rows
FROM doomed LEFT JOIN order_items USING (order_id) GROUP BY order_id
UNION ALL
SELECT 'customer', customer_id, if(count(order_id) = 0, 'deleted', 'blocked'), count(order_id)
FROM shop_customers LEFT JOIN (FROM shop_orders ANTI JOIN doomed USING (order_id)) USING (customer_id)
WHERE email IN (SELECT customer_email FROM order_requests WHERE op = 'delete_customer') GROUP BY customer_id"""

SHOP_AFTER_REQUESTS = f"""{_PLACEMENT_CTES},
wishes AS (
    SELECT order_id, arg_max(new_status, request_id) AS wish
    FROM order_requests WHERE op = 'set_status' AND new_status IN {_STATUSES} GROUP BY order_id),
all_orders AS (
    SELECT * EXCLUDE (wish) REPLACE (coalesce(wish, status) AS status)
    FROM (FROM shop_orders
          UNION ALL SELECT order_id, customer_id, order_date, address, 'new', total::DECIMAL(12,2) FROM placed)
    LEFT JOIN wishes USING (order_id)),
doomed AS (SELECT order_id FROM all_orders SEMI JOIN (FROM order_requests WHERE op = 'delete_order') USING (order_id)),
next_orders AS (FROM all_orders ANTI JOIN doomed USING (order_id)),
next_items AS (
    SELECT i.* REPLACE (quantity::BIGINT AS quantity, coalesce(title, product_name_snapshot) AS product_name_snapshot)
    FROM (FROM order_items ANTI JOIN placed USING (order_id)
          UNION ALL SELECT order_id, product_id, sum(quantity), price, NULL
          FROM placed JOIN entries USING (request_id) GROUP BY order_id, product_id, price) i
    LEFT JOIN products ON id = product_id ANTI JOIN doomed USING (order_id)),
next_customers AS (
    FROM shop_customers WHERE customer_id IN (SELECT customer_id FROM next_orders)
    OR NOT EXISTS (FROM order_requests WHERE op = 'delete_customer' AND customer_email = email))"""

JOINED_SHOP_AFTER_REQUESTS = f"""WITH {SHOP_AFTER_REQUESTS}
SELECT customer_id, customer_name, email, order_id, order_date, status, total_amount, product_id,
       product_name_snapshot, quantity, price_at_order
FROM next_items FULL JOIN next_orders USING (order_id) FULL JOIN next_customers USING (customer_id)"""

MONTHLY_PRODUCT_SALES = """
SELECT date_trunc('month', order_date)::DATE AS sales_month, title AS product_name, category,
       sum(quantity)::BIGINT AS total_qty, sum(quantity::BIGINT * price_at_order)::DECIMAL(22,2) AS total_revenue
FROM order_items JOIN shop_orders USING (order_id) JOIN products ON id = product_id GROUP BY ALL"""

VIEW_REFRESH = f"""WITH {_PLACEMENT_CTES},
added AS (
    SELECT date_trunc('month', order_date)::DATE AS sales_month, title AS product_name, category,
           sum(quantity) AS quantity, sum(quantity::BIGINT * entries.price) AS revenue
    FROM placed JOIN entries USING (request_id) JOIN products ON id = product_id GROUP BY ALL)
SELECT sales_month, product_name, category, total_qty AS stale_qty, total_revenue AS stale_revenue,
       (coalesce(total_qty, 0) + quantity)::BIGINT AS fresh_qty,
       (coalesce(total_revenue, 0) + revenue)::DECIMAL(22,2) AS fresh_revenue
FROM added LEFT JOIN ({MONTHLY_PRODUCT_SALES}) USING (sales_month, product_name, category)"""

BACKFILLED_ITEMS = """
SELECT order_id, product_id, quantity, price_at_order,
       coalesce(title, i.product_name_snapshot) AS product_name_snapshot,
       id IS NOT NULL AND title IS DISTINCT FROM i.product_name_snapshot AS updated
FROM order_items i LEFT JOIN products ON id = product_id"""

RENAMED_ITEMS = """
WITH titles AS (
    SELECT product_id, arg_max(parsed ->> 'title', change_id) AS new_snapshot
    FROM (SELECT *, try_cast(doc AS JSON) AS parsed FROM product_changes WHERE op = 'replace')
    WHERE json_type(parsed, '$.title') = 'VARCHAR' GROUP BY product_id)
SELECT order_id, product_id, product_name_snapshot AS old_snapshot, new_snapshot, price_at_order
FROM order_items JOIN titles USING (product_id) JOIN products ON id = product_id AND title != new_snapshot"""

ITEMS_NAMED_LIKE_PATTERN = """
SELECT order_id, product_id, product_name_snapshot, quantity, price_at_order
FROM order_items WHERE product_name_snapshot ILIKE '%Mouse%'"""

_SHOP_JOIN = """
order_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
JOIN products ON id = product_id"""

ORDER_DETAILS = f"""
SELECT order_id, product_id, order_date, status, customer_name, email, title AS product_name, quantity, price_at_order
FROM {_SHOP_JOIN}"""

DENORMALIZED_ORDERS = f"""
SELECT order_id, order_date, customer_name, email AS customer_email, phone AS customer_phone, delivery_address,
       string_agg(title, ', ' ORDER BY id) AS product_names,
       string_agg(price_at_order::VARCHAR, ', ' ORDER BY id) AS product_prices,
       string_agg(quantity::VARCHAR, ', ' ORDER BY id) AS product_quantities,
       sum(quantity::BIGINT * price_at_order)::DECIMAL(22,2) AS total_amount, status
FROM {_SHOP_JOIN} GROUP BY ALL"""

BEST_SELLERS = """
SELECT row_number() OVER (ORDER BY revenue DESC, product_id)::INT AS rank_no, *
FROM (SELECT product_id, title AS product_name, sum(quantity)::BIGINT AS sold_qty,
             sum(quantity::BIGINT * price_at_order)::DECIMAL(22,2) AS revenue
      FROM order_items JOIN products ON id = product_id GROUP BY ALL)
QUALIFY rank_no <= 10"""

ORDER_ADDRESSES = """
SELECT order_id, customer_id, dense_rank() OVER (ORDER BY customer_id, delivery_address) AS address_id,
       delivery_address AS address
FROM shop_orders SEMI JOIN shop_customers USING (customer_id)"""

LATEST_ACTIVE_ORDERS = """
SELECT row_number() OVER (ORDER BY order_date DESC, order_id DESC)::INT AS rank_no, order_id, order_date, status,
       total_amount
FROM shop_orders WHERE status IN ('new', 'paid', 'shipped') QUALIFY rank_no <= 20"""

CUSTOMERS_BY_EMAIL = """
SELECT email, customer_id, customer_name, phone
FROM (SELECT DISTINCT customer_email AS email FROM order_requests WHERE email IS NOT NULL) LEFT
JOIN shop_customers USING (email)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY customer_id) = 1"""

MISSING_PARENTS = """
SELECT link_name, missing_id, count(*) AS child_rows FROM (
    SELECT 'order_customer' AS link_name, customer_id AS missing_id FROM shop_orders ANTI
    JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'item_order', order_id FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'item_product', product_id FROM order_items ANTI JOIN products ON id = product_id)
GROUP BY ALL"""

DUPLICATE_KEYS = """
SELECT * FROM (
    SELECT 'orders_raw' AS table_name, order_id::VARCHAR AS key_text, count(*) AS row_count,
           count(DISTINCT t) AS distinct_rows
    FROM orders_raw t GROUP BY ALL
    UNION ALL SELECT 'orders_flat', order_id || '|' || product_id, count(*), count(DISTINCT t)
    FROM orders_flat t GROUP BY ALL
    UNION ALL SELECT 'products', title, count(*), count(DISTINCT t) FROM products t GROUP BY ALL)
WHERE row_count > 1 AND key_text IS NOT NULL"""

MISMATCHED_ORDER_TOTALS = """
SELECT order_id, total_amount, count(product_id) AS item_count,
       coalesce(sum(quantity::BIGINT * price_at_order), 0)::DECIMAL(22,2) AS item_total,
       (total_amount - item_total)::DECIMAL(22,2) AS difference
FROM shop_orders LEFT JOIN order_items USING (order_id) GROUP BY order_id, total_amount
HAVING item_count = 0 OR difference != 0"""

TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("shop_customers", "shop_orders", "order_items", "products")
)
