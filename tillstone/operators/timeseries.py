"""Gauge values and counter rates resampled to fixed time steps for dashboards.

Both need each sample's neighbour in its series. A window over a whole series would send a hot series
to a single task, so series are partitioned into time buckets (the `slab` column). A sample that is
still in range at the start of the next bucket is replicated into it, so each bucket is self-contained.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstone.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_seconds,
)

# Time bucket length as a multiple of the lookback. About one in this many samples is replicated.
_TIME_BUCKET_FACTOR = 8


def gauge_values(
    samples: DataFrame,
    series_keys: Sequence[str],
    time_column: str,
    value_column: str,
    step_seconds: int,
    lookback_seconds: int,
) -> DataFrame:
    """Return the `value` of the latest sample within the lookback for each series and `step_time`."""
    bucketed = _bucket_samples(
        samples, series_keys, time_column, value_column, step_seconds, lookback_seconds
    )
    superseded_at = F.lead("first_step").over(_series_window(series_keys))
    step_ranges = bucketed.withColumn(
        "last_step", F.least("last_step", superseded_at - 1)
    )
    return _explode_steps(step_ranges).select(
        *series_keys, _step_time(step_seconds), "value"
    )


def counter_rates(
    samples: DataFrame,
    series_keys: Sequence[str],
    time_column: str,
    value_column: str,
    step_seconds: int,
    window_seconds: int,
) -> DataFrame:
    """Return the per-second `rate` over the trailing window for each series and `step_time`.

    A rate requires two samples. A decrease is treated as a counter reset. The increase between the
    first and last samples is extrapolated to each window boundary if the gap is under 1.1 mean sample
    intervals, otherwise by half an interval, and never back past the point where the counter was zero.
    """
    step_micros = step_seconds * MICROS_PER_SECOND
    window_micros = window_seconds * MICROS_PER_SECOND
    series_window = _series_window(series_keys)
    bucketed = _bucket_samples(
        samples, series_keys, time_column, value_column, step_seconds, window_seconds
    ).withColumns(
        {
            "previous_at": F.lag("at").over(series_window),
            "previous": F.lag("value").over(series_window),
        }
    )
    window_start = f"(step * {step_micros} - {window_micros})"
    window_end = f"(step * {step_micros})"
    window_stats = (
        _explode_steps(bucketed)
        .groupBy(*series_keys, "slab", "step")
        .agg(
            F.expr("count(*) - 1 AS intervals"),
            F.expr("max(at) - min(at) AS span"),
            F.expr(f"min(at) - {window_start} AS start_gap"),
            F.expr(f"{window_end} - max(at) AS end_gap"),
            F.expr("min_by(value, at) AS first_value"),
            F.expr(
                f"sum(if(value < previous, value, value - previous)) FILTER (WHERE previous_at > {window_start}) AS increase"
            ),
        )
    )

    def extrapolation_sql(gap: str) -> str:
        return f"if(10 * {gap} * intervals < 11 * span, {gap}, span / intervals / 2)"

    duration_to_zero = (
        "if(increase > 0 AND first_value >= 0, span * (first_value / increase), NULL)"
    )
    extrapolated_span = f"span + least({extrapolation_sql('start_gap')}, {duration_to_zero}) + {extrapolation_sql('end_gap')}"
    rate = F.expr(f"increase * (({extrapolated_span}) / span) / {window_seconds}")
    return window_stats.filter("intervals > 0").select(
        *series_keys, _step_time(step_seconds), rate.alias("rate")
    )


def _bucket_samples(
    samples: DataFrame,
    series_keys: Sequence[str],
    time_column: str,
    value_column: str,
    step_seconds: int,
    lookback_seconds: int,
) -> DataFrame:
    """Return one row per series, timestamp and time bucket, with the steps the sample covers in that bucket.

    Samples with the same timestamp are deduplicated by keeping the maximum value.
    """
    if step_seconds < 1 or lookback_seconds < 1:
        raise ValueError("steps, windows and lookbacks last at least one second")
    step_micros = step_seconds * MICROS_PER_SECOND
    lookback_micros = lookback_seconds * MICROS_PER_SECOND
    steps_per_bucket = _TIME_BUCKET_FACTOR * (lookback_micros // step_micros + 1)

    def ceil_step_sql(timestamp: str) -> str:
        return f"({timestamp} + pmod(-({timestamp}), {step_micros})) DIV {step_micros}"

    def bucket_start_sql(step_index: str) -> str:
        return f"{step_index} - pmod({step_index}, {steps_per_bucket})"

    deduplicated = samples.groupBy(
        *series_keys, epoch_micros(F.col(time_column)).alias("at")
    ).agg(F.max(value_column).alias("value"))
    step_ranges = deduplicated.selectExpr(
        "*",
        f"{ceil_step_sql('at')} AS first_step",
        f"{ceil_step_sql(f'at + {lookback_micros}')} - 1 AS last_step",
    )
    bucket_starts = f"array_distinct(array({bucket_start_sql('first_step')}, {bucket_start_sql('last_step')}))"
    return step_ranges.withColumn("slab", F.explode(F.expr(bucket_starts))).withColumns(
        {
            "first_step": F.greatest("first_step", "slab"),
            "last_step": F.expr(f"least(last_step, slab + {steps_per_bucket - 1})"),
        }
    )


def _series_window(series_keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*series_keys, "slab").orderBy("at")


def _explode_steps(df: DataFrame) -> DataFrame:
    return df.filter("first_step <= last_step").selectExpr(
        "*", "explode(sequence(first_step, last_step)) AS step"
    )


def _step_time(step_seconds: int):
    return from_epoch_seconds(F.col("step") * step_seconds).alias("step_time")
