"""Clickstream jobs: activity reports, sharded storage and resharding."""

from tillstone.plans.clickstream.reports import (
    segment_activity,
    top_pages,
    top_users,
    vip_event_count,
)
from tillstone.plans.clickstream.resharding import (
    reshard_clickstream,
    reshard_plan,
    users_split_by_new_shard,
)
from tillstone.plans.clickstream.sessions import build_user_sessions
from tillstone.plans.clickstream.shards import (
    colocated_user_activity,
    load_sharded_clickstream,
    load_user_dictionary,
    top_user_placement,
    vip_events_per_shard,
)

__all__ = [
    "build_user_sessions",
    "colocated_user_activity",
    "load_sharded_clickstream",
    "load_user_dictionary",
    "reshard_clickstream",
    "reshard_plan",
    "segment_activity",
    "top_pages",
    "top_user_placement",
    "top_users",
    "users_split_by_new_shard",
    "vip_event_count",
    "vip_events_per_shard",
]
