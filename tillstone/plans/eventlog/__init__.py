"""Event log jobs: loading, replica comparison and replica repair."""

from tillstone.plans.eventlog.log import load_event_batches, spread_events_evenly
from tillstone.plans.eventlog.replicas import (
    compare_replicas,
    replica_backlog,
    sync_replicas,
)

__all__ = [
    "compare_replicas",
    "load_event_batches",
    "replica_backlog",
    "spread_events_evenly",
    "sync_replicas",
]
