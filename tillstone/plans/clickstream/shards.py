"""Shard clickstream events and the user dimension by user ID so that each user's rows are colocated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.relational import top_k
from tillstone.operators.sharding import (
    key_placement,
    shard_by_key,
    fill_missing_shards,
)
from tillstone.plans.clickstream.reports import event_counts, build_user_dimension
from tillstone.plans.defaults import SHARDS
from tillstone.runtime.sizing import task_count
from tillstone.runtime.threads import run_concurrently
from tillstone.sources.bucketed import write_bucketed
from tillstone.sources.delimited import publish_summary
from tillstone.sources.layout import Layout
from tillstone.sources.schemas import SCHEMAS
from tillstone.sources.store import Release
from tillstone.sources.tables import read_table, read_tables

SHARD_KEY = ("user_id",)
USER_SCHEMA = "user_id bigint, name string, segment string"
LAYOUTS = {
    "events": Layout(
        ("shard", "event_month"),
        ("user_id", "event_time"),
        {"event_month": "trunc(event_date, 'month')"},
    ),
    "users": Layout(("shard",), ("user_id",)),
}
_SCHEMAS = {"events": SCHEMAS["clickstream"], "users": USER_SCHEMA}


def load_sharded_clickstream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    shards: int = SHARDS,
) -> DataFrame:
    """Load the clickstream sharded by user and return per-shard totals, with the grand total as shard 0.

    Writes `events` and the tab-separated `shard_report`.
    """
    with Release(spark, output) as release:
        reload_sharded(
            release, "events", read_table(spark, data_dir, "clickstream"), shards
        )
        user_stats = (
            release.read("events")
            .groupBy("shard", "user_id")
            .agg(
                F.expr("count(*) AS events"),
                F.expr("min(event_time) AS first"),
                F.expr("max(event_time) AS last"),
            )
        )
        totals = (
            user_stats.withColumn("shard", F.expr("explode(array(0, shard))"))
            .groupBy("shard")
            .agg(
                F.expr("sum(events) AS row_count"),
                F.expr("count(*) AS user_count"),
                F.expr("min(first) AS first_event"),
                F.expr("max(last) AS last_event"),
            )
        )
        report = publish_summary(
            release, "shard_report", fill_missing_shards(totals, shards, first=0)
        )
    return report


def load_user_dictionary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    shards: int = SHARDS,
) -> DataFrame:
    """Truncate and reload the `users` dimension, using the same shard key as the events."""
    with Release(spark, output) as release:
        reload_sharded(
            release,
            "users",
            build_user_dimension(read_table(spark, data_dir, "shop_customers")),
            shards,
        )
    return (
        release.read("users")
        .groupBy("shard", "segment")
        .agg(
            F.expr("count(*) AS user_count"),
            F.expr("min(user_id) AS first_user_id"),
            F.expr("max(user_id) AS last_user_id"),
        )
    )


def top_user_placement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    shards: int = SHARDS,
    k: int = 10,
) -> DataFrame:
    """Write the sharded clickstream and report which shards contain the `k` most active users."""
    with Release(spark, output) as release:
        reload_sharded(
            release, "events", read_table(spark, data_dir, "clickstream"), shards
        )
    top_users = top_k(
        key_placement(release.read("events"), "user_id", shards),
        k,
        F.desc("row_count"),
        "user_id",
    )
    return top_users.selectExpr(
        "user_id", "size(shards) AS shard_count", "shards", "row_count"
    )


def vip_events_per_shard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    shards: int = SHARDS,
) -> DataFrame:
    """Write events and users with the same shard key and aggregate VIP activity per shard."""
    events, customers = read_tables(spark, data_dir, "clickstream", "shop_customers")
    users = customers.selectExpr(
        "customer_id AS user_id", "customer_name AS name", "segment"
    )
    with Release(spark, output) as release:
        reload_sharded(release, "events", events, shards)
        reload_sharded(release, "users", users, shards)
    vip_users = release.read("users").filter("segment = 'vip'")
    activity = vip_users.join(
        event_counts(release.read("events"), "shard", "user_id"),
        ["shard", "user_id"],
        "left",
    )
    totals = activity.groupBy("shard").agg(
        F.expr("count(*) AS vip_users"),
        F.expr("count(event_count) AS active_vip_users"),
        F.expr("sum(event_count) AS vip_events"),
    )
    return fill_missing_shards(totals, shards)


def colocated_user_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bucket daily activity and the user dimension identically, then aggregate and join without a shuffle.

    Spark recognizes colocated keys in bucketed tables, but not in shard directories. A bucket cannot be
    split, so events are pre-aggregated to one row per user and day to limit skew from very active users.
    """
    events, customers = read_tables(spark, data_dir, "clickstream", "shop_customers")
    daily_counts = event_counts(events, "user_id", "event_date")
    num_buckets = task_count(customers)
    with Release(spark, output) as release:
        user_days, users = run_concurrently(
            spark,
            lambda: write_bucketed(
                release, "user_days", daily_counts, "user_id", num_buckets
            ),
            lambda: write_bucketed(
                release,
                "bucketed_users",
                build_user_dimension(customers),
                "user_id",
                num_buckets,
            ),
        )
    activity = user_days.groupBy("user_id").agg(
        F.expr("sum(event_count) AS event_count"),
        F.expr("count(*) AS active_days"),
        F.expr("max(event_date) AS last_day"),
    )
    return users.join(activity, "user_id")


def create_sharded(release: Release, table: str, shards: int) -> None:
    """Create or replace `events` or `users` as an empty table and record its shard count."""
    release.create(table, f"{_SCHEMAS[table]}, shard int", LAYOUTS[table])
    release.notes[f"{table}_shards"] = shards


def reload_sharded(release: Release, table: str, df: DataFrame, shards: int) -> None:
    """Overwrite the sharded `events` or `users` table with `df`."""
    create_sharded(release, table, shards)
    append_sharded(release, table, df)


def append_sharded(release: Release, table: str, df: DataFrame) -> None:
    """Append `df` to `events` or `users`, routing rows by the table's current shard count."""
    release.append(
        table,
        shard_by_key(df, SHARD_KEY, release.notes[f"{table}_shards"]),
        LAYOUTS[table],
    )
