"""Dense ids and running totals over a global ordering, without an unpartitioned window.

Rows are range-partitioned and counted within each partition, then offset by the total of all
preceding partitions. The partitioned data is materialized first, because Spark resamples the range
boundaries every time it evaluates a plan.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.operators.joins import lookup_join
from tillstone.runtime.constants import values_table
from tillstone.runtime.scratch import materialize


def with_dense_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_column: str
) -> DataFrame:
    """Add consecutive ids starting at 1. The ids are deterministic if `order_by` is unique."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The lower 33 bits of this id are the zero-based row index within the partition.
    local_id = F.expr("monotonically_increasing_id() % shiftleft(1L, 33) + 1")
    numbered = materialize(
        partitioned.select(
            local_id.alias(id_column), "*", F.spark_partition_id().alias("_range")
        )
    )
    return _add_range_offsets(numbered, id_column, numbered.groupBy("_range").count())


def with_dense_ids_per_group(
    df: DataFrame, group_by: str, order_by: Sequence[Column | str], id_column: str
) -> DataFrame:
    """Like `with_dense_ids`, but restart at 1 in each group. Unlike a window, this spreads large groups over tasks."""
    numbered = with_dense_ids(df, [group_by, *order_by], id_column)
    min_ids = numbered.groupBy(group_by).agg(F.min(id_column).alias("_start"))
    return (
        lookup_join(numbered, min_ids, group_by)
        .withColumn(id_column, F.col(id_column) - F.col("_start") + 1)
        .drop("_start")
    )


def extract_dimension(
    df: DataFrame, key: Sequence[str], id_column: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return one row per natural key with a dense surrogate key. Conflicting attributes resolve to their minimum."""
    min_aggs = [F.min(attribute).alias(attribute) for attribute in attributes]
    return with_dense_ids(
        df.groupBy(*key).agg(*min_aggs) if min_aggs else df.select(*key).distinct(),
        key,
        id_column,
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], count_column: str, output_column: str
) -> DataFrame:
    """Add the cumulative sum of the integer `count_column`, up to and including the current row."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumn(
        output_column, F.sum(count_column).over(running_window)
    )
    return _add_range_offsets(
        local_totals, output_column, partitioned.groupBy("_range").sum(count_column)
    )


def _add_range_offsets(
    df: DataFrame, column: str, range_totals: DataFrame
) -> DataFrame:
    """Offset `column` by the total of all preceding ranges.

    `range_totals` is safe to collect: it has one row per range, so at most one per shuffle partition.
    """
    totals = dict(range_totals.collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    offsets_df = values_table(
        df.sparkSession, enumerate(offsets), "_range int, _offset bigint"
    )
    shifted = df.join(F.broadcast(offsets_df), "_range").withColumn(
        column, F.col(column) + F.col("_offset")
    )
    return shifted.drop("_range", "_offset")
