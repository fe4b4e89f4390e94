"""Declared schemas of the shop's input tables.

Schemas are never inferred. Files may use narrower integer types, and all timestamps are in UTC.
"""

MONEY = "decimal(12,2)"
MONEY_LIMIT = 10**10

# Order statuses, in lifecycle order.
ORDER_STATUSES = ("new", "paid", "shipped", "delivered", "cancelled")
ACTIVE_STATUSES = ("new", "paid", "shipped")

SCHEMAS = {
    "orders_raw": """
        order_id bigint, order_date date, customer_name string, customer_email string,
        customer_phone string, delivery_address string, product_names string, product_prices string,
        product_quantities string, total_amount decimal(12,2), status string""",
    "orders_flat": """
        order_date date, order_datetime timestamp_ntz, order_id bigint, customer_id bigint,
        customer_name string, customer_email string, region_name string, product_id bigint,
        product_name string, category string, quantity bigint, price decimal(12,2),
        line_total decimal(12,2), order_status string""",
    "shop_customers": "customer_id bigint, customer_name string, email string, phone string, segment string",
    "shop_orders": """
        order_id bigint, customer_id bigint, order_date date, delivery_address string, status string,
        total_amount decimal(12,2)""",
    "order_items": """
        order_id bigint, product_id bigint, quantity bigint, price_at_order decimal(12,2),
        product_name_snapshot string""",
    "order_requests": """
        request_id bigint, requested_at timestamp_ntz, op string, order_id bigint, customer_email string,
        new_status string, basket array<struct<product_name: string, quantity: int>>""",
    "products": """
        id bigint, title string, description string, category string, brand string, price decimal(12,2),
        rating decimal(3,2), reviews_count int, in_stock boolean, tags string, created_at timestamp_ntz""",
    "product_changes": "change_id bigint, changed_at timestamp_ntz, op string, product_id bigint, doc string",
    "saved_searches": "id bigint, query_text string, user_id bigint, channel string",
    "replica_events": """
        replica_name string, event_time timestamp_ntz, event_type string, user_id bigint, payload string""",
    "clickstream": """
        event_date date, event_time timestamp_ntz, user_id bigint, session_id string, event_type string,
        page_url string, duration_ms bigint""",
    "host_metrics": """
        sampled_at timestamp_ntz, host string, metric_name string, label_set string, metric_value double""",
}
