"""Structured Streaming jobs. Each resumes from its checkpoint and applies every micro-batch exactly once."""

from tillstone.streaming.catalog import stream_index_updates, stream_product_alerts
from tillstone.streaming.ingest import (
    stream_clickstream_ingest,
    stream_sales_rollup,
    stream_sales_warehouse,
)
from tillstone.streaming.windows import stream_metric_windows

__all__ = [
    "stream_clickstream_ingest",
    "stream_index_updates",
    "stream_metric_windows",
    "stream_product_alerts",
    "stream_sales_rollup",
    "stream_sales_warehouse",
]
