"""Resharding the clickstream to a new shard count.

Shards are assigned by hash modulo the shard count, so a new count reassigns most keys. Rows move
between existing shards as well as into new ones.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.hashing import shard_of
from tillstone.functions.times import time_literal
from tillstone.operators.reconcile import verify_copies_match
from tillstone.operators.sharding import (
    key_placement,
    fill_missing_shards,
    with_new_shard,
)
from tillstone.plans.clickstream.shards import LAYOUTS, SHARD_KEY, reload_sharded
from tillstone.plans.defaults import SHARDS
from tillstone.sources.store import Release
from tillstone.sources.tables import read_table


def reshard_plan(
    spark: SparkSession, data_dir: str, *, shards: int = SHARDS, new_shards: int = 3
) -> DataFrame:
    """Count the clickstream rows and users that resharding would move, without moving any data."""
    sharded_df = read_table(spark, data_dir, "clickstream").withColumn(
        "shard", shard_of(shards, *SHARD_KEY)
    )
    reassigned_df = with_new_shard(sharded_df, SHARD_KEY, new_shards).filter(
        "old_shard != new_shard"
    )
    return reassigned_df.groupBy(
        F.expr("trunc(event_date, 'month') AS event_month"), "old_shard", "new_shard"
    ).agg(
        F.expr("count(*) AS row_count"), F.expr("count(DISTINCT user_id) AS user_count")
    )


def reshard_clickstream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    shards: int = SHARDS,
    new_shards: int = 3,
) -> DataFrame:
    """Write the sharded clickstream, reshard it, and return a per-shard reconciliation of row counts."""
    with Release(spark, output) as initial_release:
        reload_sharded(
            initial_release,
            "events",
            read_table(spark, data_dir, "clickstream"),
            shards,
        )
    with Release(spark, initial_release.path) as release:
        reshard(release, new_shards)

    move_counts = (
        with_new_shard(initial_release.read("events"), SHARD_KEY, new_shards)
        .groupBy("old_shard", "new_shard")
        .count()
    )
    moved_rows_sql = "if(old_shard = new_shard, 0, count)"
    outflows = move_counts.selectExpr(
        "old_shard AS shard",
        "count AS rows_before",
        "0L AS rows_in",
        f"{moved_rows_sql} AS rows_out",
    )
    flows = outflows.union(
        move_counts.selectExpr("new_shard", "0L", moved_rows_sql, "0L")
    )
    user_stats = (
        release.read("events")
        .groupBy("shard", "user_id")
        .agg(
            F.expr("count(*) AS rows_after"),
            F.expr("1L AS users_after"),
            F.expr("sum(duration_ms) AS duration_after"),
        )
    )
    metrics = flows.unionByName(user_stats.drop("user_id"), allowMissingColumns=True)
    totals = metrics.groupBy("shard").agg(
        *(F.sum(name).alias(name) for name in metrics.columns[1:])
    )
    return fill_missing_shards(totals, max(shards, new_shards))


def reshard(release: Release, shards: int) -> None:
    """Rewrite the store's sharded tables with a new shard count, keeping them co-located.

    The old layout stays in use unless row counts and checksums match. Tables that already have the
    target shard count are skipped, so an interrupted run can be retried.
    """
    for table, layout in LAYOUTS.items():
        if table in release and release.notes[f"{table}_shards"] != shards:
            original_df = release.read(table).drop(*layout.partition_by)
            reload_sharded(release, table, original_df, shards)
            verify_copies_match(
                original_df.columns,
                {"before": original_df, "after": release.read(table)},
            )


def users_split_by_new_shard(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = SHARDS,
    new_shards: int = 3,
    changed_at: datetime = datetime(2026, 5, 1),
) -> DataFrame:
    """Find users whose events would span multiple shards if the shard count changed without migrating old rows."""
    is_before_cutover = F.col("event_time") < time_literal(changed_at)
    shard = F.when(is_before_cutover, shard_of(shards, *SHARD_KEY)).otherwise(
        shard_of(new_shards, *SHARD_KEY)
    )
    sharded_df = read_table(spark, data_dir, "clickstream").withColumn("shard", shard)
    return key_placement(sharded_df, "user_id", new_shards).filter("size(shards) > 1")
