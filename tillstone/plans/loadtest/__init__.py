"""Synthetic data for load tests."""

from tillstone.plans.loadtest.generators import (
    generate_clickstream,
    generate_shop_load_data,
    generate_telemetry,
)

__all__ = [
    "generate_clickstream",
    "generate_shop_load_data",
    "generate_telemetry",
]
