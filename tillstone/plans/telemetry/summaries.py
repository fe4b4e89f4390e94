"""Per-metric summary statistics. Null, NaN and infinite values are excluded."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.times import time_literal
from tillstone.operators.quantiles import interpolated_quantile
from tillstone.plans.defaults import AS_OF
from tillstone.sources.tables import read_table

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's sample count, mean and approximate 99th percentile in a single pass."""
    return (
        filter_finite(read_table(spark, data_dir, "host_metrics"))
        .groupBy("metric_name")
        .agg(
            F.expr("count(*) AS sample_count"),
            F.expr("bround(avg(metric_value), 2) AS avg_value"),
            F.expr(
                f"bround(percentile_approx(metric_value, 0.99, {_PERCENTILE_ACCURACY}), 2) AS p99_value"
            ),
        )
    )


def metric_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's sample count, mean and exact, interpolated 99th percentile."""
    samples = filter_finite(read_table(spark, data_dir, "host_metrics"))
    return interpolated_quantile(
        samples, "metric_value", 0.99, ["metric_name"]
    ).selectExpr(
        "metric_name",
        "value_count AS sample_count",
        "mean AS avg_value",
        "quantile AS p99_value",
    )


def recent_metrics(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, minutes: int = 60
) -> DataFrame:
    """Compute each metric's sample count, latest timestamp and mean, starting `minutes` before `as_of`."""
    is_recent = F.col("sampled_at") >= time_literal(as_of - timedelta(minutes=minutes))
    return (
        filter_finite(read_table(spark, data_dir, "host_metrics"))
        .filter(is_recent)
        .groupBy("metric_name")
        .agg(
            F.expr("count(*) AS sample_count"),
            F.expr("max(sampled_at) AS last_sampled_at"),
            F.expr("bround(avg(metric_value), 2) AS avg_value"),
        )
    )


def filter_finite(samples: DataFrame) -> DataFrame:
    """Keep samples with a finite value. NaN is also dropped because Spark treats it as greater than infinity."""
    return samples.filter("abs(metric_value) < double('infinity')")
