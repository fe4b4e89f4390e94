"""Sharded telemetry ingestion and load validation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.sharding import shard_balance, shard_by_key
from tillstone.plans.defaults import SHARDS
from tillstone.sources.delimited import publish_report, publish_summary
from tillstone.sources.layout import Layout
from tillstone.sources.store import Release
from tillstone.sources.tables import read_table

SHARD_KEY = ("host", "metric_name")
METRICS_LAYOUT = Layout(
    ("shard", "sample_month"),
    (*SHARD_KEY, "sampled_at"),
    {"sample_month": "trunc(date(sampled_at), 'month')"},
)


def load_sharded_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    shards: int = SHARDS
) -> DataFrame:
    """Shard telemetry by host and metric, and report each key's shard assignment and shard size.

    Writes `metrics` and the tab-separated `shard_balance`.
    """
    samples = read_table(spark, data_dir, "host_metrics")
    with Release(spark, output) as release:
        release.replace(
            "metrics", shard_by_key(samples, SHARD_KEY, shards), METRICS_LAYOUT
        )
        stored = release.read("metrics")
        balance = publish_summary(
            release, "shard_balance", shard_balance(stored, shards)
        )
    key_stats = stored.groupBy(*SHARD_KEY, "shard").agg(
        F.expr("count(*) AS sample_count"), F.expr("max(sampled_at) AS last_sampled_at")
    )
    # Safe to broadcast: the balance table has only one row per shard.
    return key_stats.join(F.broadcast(balance), "shard").select(
        *SHARD_KEY,
        "sample_count",
        "last_sampled_at",
        "shard",
        "shard_rows",
        "shard_share"
    )


def host_sample_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-host sample counts to the tab-separated report `host_samples`, and their sum to `total_samples`."""
    counts = (
        read_table(spark, data_dir, "host_metrics")
        .groupBy("host")
        .agg(F.expr("count(*) AS sample_count"))
    )
    with Release(spark, output) as release:
        report = publish_report(release, "host_samples", counts.orderBy("host"))
        publish_summary(
            release,
            "total_samples",
            report.selectExpr("coalesce(sum(sample_count), 0) AS row_count"),
        )
    return report
