"""Shared Spark runtime utilities: session setup, size estimation, scratch tables and concurrent actions."""
