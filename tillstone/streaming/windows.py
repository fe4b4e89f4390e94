"""Sliding window aggregations over streaming telemetry.

A watermark would drop late samples, and without one Spark's window state would grow unbounded.
Windows are instead stored in a date-partitioned table, and each micro-batch rewrites only the affected partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.times import epoch_seconds, floor_div, from_epoch_seconds
from tillstone.plans.telemetry.summaries import filter_finite
from tillstone.runtime.scratch import materialize
from tillstone.sources.layout import Layout
from tillstone.sources.store import Release
from tillstone.streaming.batches import BATCH_FILES, TableStream

TABLE = "metric_windows"
_SCHEMA = """
    metric_name string, window_start timestamp_ntz, window_end timestamp_ntz, sample_count bigint,
    last_sampled_at timestamp_ntz, value_sum double"""
_LAYOUT = Layout(
    ("window_date",),
    ("metric_name", "window_start"),
    {"window_date": "date(window_start)"},
)


def stream_metric_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    minutes: int = 60,
    watch: str | None = None,
    batch_files: int = BATCH_FILES,
    every: str | None = None,
) -> DataFrame:
    """Maintain each metric's mean and latest sample time over `minutes`-long windows with a one-minute slide."""
    if minutes < 1:
        raise ValueError(f"a window lasts at least one minute, not {minutes}")
    job = TableStream(
        source="host_metrics",
        target=TABLE,
        create=lambda release: release.create(TABLE, _SCHEMA, _LAYOUT),
        step=lambda release, batch_df: merge_into_windows(
            release, filter_finite(batch_df), minutes
        ),
        columns=("metric_name", "sampled_at", "metric_value"),
    )
    windows_df = job.run(spark, data_dir, output, watch, batch_files, every).read(TABLE)
    return windows_df.selectExpr(
        "* EXCEPT (value_sum, window_date)", "value_sum / sample_count AS avg_value"
    )


def merge_into_windows(release: Release, samples_df: DataFrame, minutes: int) -> None:
    """Merge samples into the stored windows, pre-aggregating by minute before exploding to one row per window."""
    input_df = samples_df.selectExpr(
        "metric_name",
        "1L AS sample_count",
        "sampled_at AS last_sampled_at",
        "metric_value AS value_sum",
    )
    per_minute_df = _aggregate_metrics(
        input_df, floor_div(epoch_seconds(F.col("last_sampled_at")), 60).alias("minute")
    )
    window_starts = F.expr(f"sequence((minute - {minutes - 1}) * 60, minute * 60, 60)")
    updates_df = (
        materialize(per_minute_df)
        .withColumn("second", F.explode(window_starts))
        .withColumn("window_start", from_epoch_seconds(F.col("second")))
        .withColumn("window_end", from_epoch_seconds(F.col("second") + minutes * 60))
        .drop("minute", "second")
    )
    affected_days = [
        day
        for (day,) in updates_df.selectExpr("string(date(window_start))")
        .distinct()
        .collect()
    ]
    stored_df = (
        release.read(TABLE)
        .filter(F.col("window_date").cast("string").isin(affected_days))
        .drop("window_date")
    )
    release.drop_partitions(TABLE, "window_date", lambda day: day in affected_days)
    release.append(
        TABLE,
        _aggregate_metrics(
            stored_df.unionByName(updates_df), "window_start", "window_end"
        ),
        _LAYOUT,
    )


def _aggregate_metrics(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return df.groupBy("metric_name", *group_cols).agg(
        F.expr("sum(sample_count) AS sample_count"),
        F.expr("max(last_sampled_at) AS last_sampled_at"),
        F.expr("sum(value_sum) AS value_sum"),
    )
