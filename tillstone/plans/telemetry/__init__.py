"""Host telemetry: sharded storage, summaries and dashboard series."""

from tillstone.plans.telemetry.loading import host_sample_report, load_sharded_metrics
from tillstone.plans.telemetry.panels import counter_rate_panel, gauge_panel
from tillstone.plans.telemetry.summaries import (
    metric_summary,
    metric_summary_exact,
    recent_metrics,
)

__all__ = [
    "counter_rate_panel",
    "gauge_panel",
    "host_sample_report",
    "load_sharded_metrics",
    "metric_summary",
    "metric_summary_exact",
    "recent_metrics",
]
