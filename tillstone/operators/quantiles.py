"""Exact quantiles without a global sort or collecting a whole group in one task.

Spark's `percentile` keeps all distinct values of a group in one buffer. Here the first pass builds a
histogram to find the bucket that contains each target rank. Later passes refine only those buckets,
until each is small enough to be sorted by one task.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions.sqltext import literal
from tillstone.operators.joins import lookup_join
from tillstone.runtime.scratch import materialize_small

# A bucket with more values than this is split again, unless they are all equal.
VALUES_PER_TASK = 250_000

# 128 buckets per power of two. The offset of 1075 makes the smallest double's exponent positive.
_LOG_BUCKET = (
    "coalesce(bigint(signum(value)) * floor((log2(abs(value)) + 1075) * 128), 0)"
)
_LINEAR_BUCKET = "floor(double(value - low) / double(high - low) * 4096)"
# Columns that describe a target value, including its name and its rank within the bucket.
_TARGET_COLUMNS = ("octave_range", "target", "rank", "n", "mean")


def exact_quantiles(
    df: DataFrame, column: str, levels: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return `value_count`, `mean` and, for each level p, the value at index min(floor(p*n), n-1) per group."""
    ranks = {
        name: f"least(floor({_decimal_literal(level)} * n), n - 1)"
        for name, level in levels.items()
    }
    return values_at_ranks(df, column, ranks, by)


def interpolated_quantile(
    df: DataFrame, column: str, level: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return `value_count`, `mean` and the `quantile` interpolated at index level*(n-1) per group."""
    ranks = {
        "below": f"floor({_decimal_literal(level)} * (n - 1))",
        "above": f"ceil({_decimal_literal(level)} * (n - 1))",
    }
    fraction = f"double({_decimal_literal(level)} * (value_count - 1) % 1)"
    quantile = F.expr(
        f"if(below = above, below, below * (1 - {fraction}) + above * {fraction})"
    )
    return (
        values_at_ranks(df, column, ranks, by)
        .withColumn("quantile", quantile)
        .drop(*ranks)
    )


def values_at_ranks(
    df: DataFrame, column: str, ranks: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `value_count`, `mean` and the values at the given 0-based ranks per group.

    Ranks are SQL expressions over the count `n`. Nulls are skipped. Values must be finite and group
    keys non-null. The input is scanned at least twice, so materialize it first if it is expensive.
    """
    values = df.select(*by, F.col(column).alias("value")).filter("value IS NOT NULL")
    values = values.withColumn("octave_range", F.expr(_LOG_BUCKET))
    targets = materialize_small(_initial_targets(values, ranks, by))
    needs_split = F.expr(f"size > {VALUES_PER_TASK} AND low < high")
    while not targets.filter(needs_split).isEmpty():
        refined = _refine_targets(values, targets.filter(needs_split), by)
        targets = materialize_small(targets.filter(~needs_split).unionByName(refined))
    # Skip buckets whose values are all equal: the target row already has the value in `low`.
    candidates = _filter_to_target_buckets(
        values, targets.filter("low < high"), by
    ).unionByName(targets, allowMissingColumns=True)
    summary_aggs = [
        F.expr("coalesce(max(n), 0) AS value_count"),
        F.expr("max(mean) AS mean"),
    ]
    return candidates.groupBy(*by).agg(*summary_aggs, *map(_target_value, ranks))


def _decimal_literal(level: float) -> str:
    if not 0 <= level <= 1:
        raise ValueError(f"a quantile level lies between 0 and 1, not at {level}")
    return f"{Decimal(str(level)):f}BD"


def _bucket_aggregates() -> list[Column]:
    return [
        F.expr(sql)
        for sql in ("count(*) AS size", "min(value) AS low", "max(value) AS high")
    ]


def _initial_targets(
    values: DataFrame, ranks: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """For each group and target rank, find the bucket that contains it and its rank within that bucket."""
    buckets = values.groupBy(*by, "octave_range").agg(
        *_bucket_aggregates(), F.sum("value").alias("total")
    )
    group_window = Window.partitionBy(*by)
    rank_entries = ", ".join(
        f"{literal(name)}, bigint({rank})" for name, rank in ranks.items()
    )
    histogram = buckets.withColumns(
        {
            "n": F.sum("size").over(group_window),
            "mean": F.sum("total").over(group_window).cast("double")
            / F.sum("size").over(group_window),
            "reached": F.sum("size").over(group_window.orderBy("low")),
        }
    )
    return _find_rank_bucket(
        histogram.selectExpr(
            "*", f"explode(map({rank_entries})) AS (target, rank)"
        ).drop("total")
    )


def _filter_to_target_buckets(
    values: DataFrame, targets: DataFrame, by: Sequence[str]
) -> DataFrame:
    return lookup_join(values, targets, [*by, "octave_range"]).filter(
        "value BETWEEN low AND high"
    )


def _refine_targets(
    values: DataFrame, targets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Split each target's bucket into equal-width sub-buckets and keep the one that contains its rank."""
    sub_buckets = _filter_to_target_buckets(values, targets, by).groupBy(
        *by, *_TARGET_COLUMNS, F.expr(f"{_LINEAR_BUCKET} AS piece")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*by, "target").orderBy("piece")
    )
    return _find_rank_bucket(
        sub_buckets.agg(*_bucket_aggregates())
        .withColumn("reached", cumulative_count)
        .drop("piece")
    )


def _find_rank_bucket(buckets: DataFrame) -> DataFrame:
    matched = buckets.filter("rank >= reached - size AND rank < reached")
    return matched.withColumn("rank", F.expr("rank - (reached - size)")).drop("reached")


def _target_value(name: str) -> Column:
    target_filter = f"FILTER (WHERE target = {literal(name)})"
    value_at_rank = f"get(sort_array(collect_list(value) {target_filter}), try_cast(max(rank) {target_filter} AS int))"
    return F.expr(f"coalesce({value_at_rank}, max(low) {target_filter})").alias(name)
