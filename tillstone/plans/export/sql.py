"""DuckDB reference queries for the export jobs with their default parameters."""

_VALIDATION_CTES = r"""
distinct_rows AS (SELECT *, count(*) AS copies FROM orders_raw GROUP BY ALL),
listed AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS claims,
           [trim(x, ' ') FOR x IN string_split(product_names, ',')] AS names,
           [trim(x, ' ') FOR x IN string_split(product_prices, ',')] AS prices,
           [trim(x, ' ') FOR x IN string_split(product_quantities, ',')] AS quantities
    FROM distinct_rows),
checked AS (
    SELECT *, CASE
        WHEN order_id IS NULL OR order_date IS NULL OR total_amount IS NULL
             OR (customer_name || customer_email || customer_phone || delivery_address || product_names
                 || product_prices || product_quantities || status) IS NULL THEN 'null_field'
        WHEN claims > 1 THEN 'duplicate_id'
        WHEN len(names) != len(prices) OR len(names) != len(quantities) THEN 'uneven_lists'
        WHEN list_contains(names, '') THEN 'empty_name'
        WHEN list_contains([regexp_full_match(x, '[0-9]+(\.[0-9]+)?') FOR x IN prices], false) THEN 'bad_price'
        WHEN list_contains([regexp_full_match(x, '[0-9]+') AND coalesce(try_cast(x AS INT), 0) > 0
                            FOR x IN quantities], false) THEN 'bad_quantity'
        WHEN list_contains([coalesce(try_cast(prices[i] AS DECIMAL(20,2)) * try_cast(quantities[i] AS INT)
                                     < 10000000000, false)
                            FOR i IN range(1, len(names) + 1)], false) THEN 'amount_overflow'
        WHEN total_amount < 0 THEN 'negative_total'
        WHEN status NOT IN ('new', 'paid', 'shipped', 'delivered', 'cancelled') THEN 'bad_status'
    END AS reason
    FROM listed)"""

_LINES_CTES = f"""{_VALIDATION_CTES},
positions AS (SELECT *, unnest(range(1, len(names) + 1))::INT AS line_no FROM checked WHERE reason IS NULL),
lines AS (
    SELECT order_id, line_no, order_date, customer_name, customer_email, customer_phone, delivery_address,
           names[line_no] AS product_name, prices[line_no]::DECIMAL(12,2) AS product_price,
           quantities[line_no]::INT AS quantity,
           (product_price::DECIMAL(20,2) * quantity)::DECIMAL(12,2) AS line_amount,
           total_amount AS order_total, status
    FROM positions)"""

_ITEMS_CTES = f"""{_LINES_CTES},
items AS (
    SELECT order_id, order_date, customer_email, delivery_address, product_name,
           coalesce((SELECT arg_min(category, id) FROM products WHERE title = product_name), 'Network') AS category,
           sum(quantity)::BIGINT AS quantity, min(product_price) AS price_at_order
    FROM lines GROUP BY order_id, order_date, customer_email, delivery_address, product_name)"""

ACCEPTED_LINES = f"WITH {_LINES_CTES} SELECT * FROM lines"

REJECTED_ORDERS = f"""WITH {_VALIDATION_CTES}
SELECT * EXCLUDE (copies, claims, names, prices, quantities), copies FROM checked WHERE reason IS NOT NULL"""

NORMALIZED_ORDERS = f"""WITH {_LINES_CTES}
SELECT DISTINCT order_id, dense_rank() OVER (ORDER BY customer_email) AS customer_id, order_date,
                delivery_address AS address, status, order_total AS total_amount
FROM lines"""

NORMALIZED_ITEMS = f"""WITH {_ITEMS_CTES}
SELECT order_id, dense_rank() OVER (ORDER BY product_name) AS product_id,
       dense_rank() OVER (ORDER BY customer_email) AS customer_id, customer_email, customer_name, customer_phone,
       dense_rank() OVER (ORDER BY customer_email, delivery_address) AS address_id, product_name,
       min(price_at_order) OVER (PARTITION BY product_name) AS list_price,
       dense_rank() OVER (ORDER BY category) AS category_id, category, quantity, price_at_order
FROM items JOIN (SELECT customer_email, min(customer_name) AS customer_name, min(customer_phone) AS customer_phone
                 FROM lines GROUP BY customer_email) USING (customer_email)"""

EXPORT_SALES = f"""WITH {_ITEMS_CTES}
SELECT date_trunc('month', order_date)::DATE AS sales_month, category,
       split_part(delivery_address, ',', 1) AS region_name,
       count(*) AS item_count, sum(quantity)::BIGINT AS total_qty,
       sum(quantity * price_at_order)::DECIMAL(18,2) AS total_sales
FROM items GROUP BY ALL"""

PHONES_PER_EMAIL = """
SELECT customer_email, count(*) AS row_count, count(DISTINCT customer_phone) AS phone_count,
       phone_count > 1 AS conflicting
FROM orders_raw GROUP BY customer_email HAVING row_count > 1"""

IDENTITY_GROUPS = """
WITH RECURSIVE contacts AS (
    SELECT DISTINCT lower(trim(customer_email, ' ')) AS email,
           regexp_replace(customer_phone, '[^0-9]', '', 'g') AS phone
    FROM orders_raw WHERE email != ''),
linking AS (SELECT * FROM contacts WHERE phone != '' QUALIFY count(*) OVER (PARTITION BY phone) <= 20),
links AS (SELECT a.email AS one, b.email AS other FROM linking a JOIN linking b USING (phone)),
reach(email, member) AS (
    SELECT email, email FROM contacts UNION SELECT email, other FROM reach JOIN links ON member = one)
SELECT email, min(member) AS group_email, count(*) AS group_size FROM reach GROUP BY email"""
