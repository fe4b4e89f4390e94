"""User activity and page visit reports.

Events can be heavily skewed towards one user, so they are pre-aggregated per user before any join.
Each report reads the input data or, if `store` is set, the sharded tables in that output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.relational import top_k
from tillstone.sources.store import Store
from tillstone.sources.tables import read_input_or_stored, read_table


def top_users(
    spark: SparkSession, data_dir: str, *, k: int = 10, store: str | None = None
) -> DataFrame:
    """Return the top `k` users by event count."""
    user_counts = event_counts(_read_events(spark, data_dir, store), "user_id")
    return top_k(user_counts, k, F.desc("event_count"), "user_id")


def top_pages(
    spark: SparkSession, data_dir: str, *, k: int = 10, store: str | None = None
) -> DataFrame:
    """Return the top `k` pages by visit count."""
    visits = (
        _read_events(spark, data_dir, store)
        .groupBy("page_url")
        .agg(F.expr("count(*) AS visits"))
    )
    return top_k(visits, k, F.desc("visits"), "page_url")


def segment_activity(
    spark: SparkSession, data_dir: str, *, k: int = 20, store: str | None = None
) -> DataFrame:
    """Count events and distinct users for the top `k` (segment, event type) pairs by event count."""
    events = _read_events(spark, data_dir, store)
    users = _read_users(spark, data_dir, store)
    user_counts = event_counts(events, "user_id", "event_type").join(users, "user_id")
    segment_counts = user_counts.groupBy("segment", "event_type").agg(
        F.expr("sum(event_count) AS event_count"), F.expr("count(*) AS user_count")
    )
    return top_k(segment_counts, k, F.desc("event_count"), "segment", "event_type")


def vip_event_count(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Count the site events of VIP users."""
    events = _read_events(spark, data_dir, store)
    users = _read_users(spark, data_dir, store)
    vip_users = users.filter("segment = 'vip'")
    vip_counts = event_counts(events, "user_id").join(vip_users, "user_id")
    return vip_counts.selectExpr("coalesce(sum(event_count), 0) AS vip_events")


def event_counts(events: DataFrame, *keys: str) -> DataFrame:
    """Return the `event_count` for each key."""
    return events.groupBy(*keys).agg(F.expr("count(*) AS event_count"))


def build_user_dimension(customers: DataFrame) -> DataFrame:
    """Return `user_id`, `name` and `segment` for customers with a non-null segment."""
    return customers.filter("segment IS NOT NULL").selectExpr(
        "customer_id AS user_id", "customer_name AS name", "segment"
    )


def _read_events(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    return read_input_or_stored(spark, data_dir, "clickstream", store, "events")


def _read_users(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    if store:
        return Store(spark, store).read("users").filter("segment IS NOT NULL")
    return build_user_dimension(read_table(spark, data_dir, "shop_customers"))
