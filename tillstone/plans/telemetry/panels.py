"""Time series for the storage host dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.timeseries import counter_rates, gauge_values
from tillstone.plans.telemetry.summaries import filter_finite
from tillstone.sources.tables import read_table

GAUGES = ("stored_rows", "memory_bytes", "replica_fetches", "replica_sends")


def gauge_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    gauges: Sequence[str] = GAUGES,
    step_seconds: int = 10,
    lookback_seconds: int = 300,
) -> DataFrame:
    """Sum the latest value of each series by host, gauge and time step."""
    samples = filter_finite(read_table(spark, data_dir, "host_metrics")).filter(
        F.col("metric_name").isin(list(gauges))
    )
    values = gauge_values(
        samples,
        ["host", "metric_name", "label_set"],
        "sampled_at",
        "metric_value",
        step_seconds,
        lookback_seconds,
    )
    return values.groupBy("host", "metric_name", "step_time").agg(
        F.expr("sum(value) AS gauge_sum"), F.expr("count(*) AS series_count")
    )


def counter_rate_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    counter: str = "queries_total",
    step_seconds: int = 10,
    window_seconds: int = 60,
) -> DataFrame:
    """Sum the per-second rates of a counter's series by host and time step, adjusting for counter resets."""
    samples = filter_finite(read_table(spark, data_dir, "host_metrics")).filter(
        F.col("metric_name") == counter
    )
    rates = counter_rates(
        samples,
        ["host", "label_set"],
        "sampled_at",
        "metric_value",
        step_seconds,
        window_seconds,
    )
    return rates.groupBy("host", "step_time").agg(
        F.expr("sum(rate) AS rate_sum"), F.expr("count(*) AS series_count")
    )
