"""DuckDB reference queries for the catalogue jobs that can be expressed in SQL."""

EXPORTED_PRODUCTS = "SELECT * REPLACE (epoch(date_trunc('second', created_at))::BIGINT AS created_at) FROM products"
