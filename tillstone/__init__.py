"""Spark jobs for e-commerce data: orders, sales, clickstream events, telemetry and search."""

__version__ = "0.1.0"
