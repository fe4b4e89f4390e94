"""Sharding by partition column: routing, balance and placement reports, and resharding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions.hashing import shard_of
from tillstone.functions.numbers import safe_ratio


def shard_by_key(df: DataFrame, keys: Sequence[str], num_shards: int) -> DataFrame:
    """Add a 1-based `shard` column. Rows with equal keys are co-located, within and across tables."""
    return df.withColumn("shard", shard_of(_validate_shard_count(num_shards), *keys))


def shard_round_robin(df: DataFrame, num_shards: int) -> DataFrame:
    """Assign `shard` round-robin within each partition, so that even identical rows are distributed.

    The assignment depends on row order. Write the result without an intervening shuffle, so that
    each task's rows are committed atomically and a retry cannot drop or duplicate rows.
    """
    index_in_partition = "monotonically_increasing_id() % shiftleft(1L, 33)"
    return df.withColumn(
        "shard",
        F.expr(
            f"int(({index_in_partition} + spark_partition_id()) % {_validate_shard_count(num_shards)} + 1)"
        ),
    )


def fill_missing_shards(
    report: DataFrame, num_shards: int, first: int = 1
) -> DataFrame:
    """Add missing shards to a per-shard report, with zeros in numeric columns and nulls in the rest."""
    all_shards = report.sparkSession.range(
        first, num_shards + 1, numPartitions=1
    ).selectExpr("int(id) AS shard")
    return all_shards.join(report, "shard", "left").fillna(0)


def shard_balance(df: DataFrame, num_shards: int) -> DataFrame:
    """Return each shard's row count (`shard_rows`) and fraction of all rows (`shard_share`)."""
    counts = fill_missing_shards(
        df.groupBy("shard").agg(F.expr("count(*) AS shard_rows")), num_shards
    )
    return counts.withColumn(
        "shard_share",
        safe_ratio("shard_rows", F.sum("shard_rows").over(Window.partitionBy()), 4),
    )


def key_placement(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Return, for each key, the `shards` that contain its rows, its `row_count` and its `misplaced_rows`.

    A row is misplaced if its shard differs from the one its key hashes to with `num_shards` shards.
    """
    counts = df.groupBy(key, "shard").agg(F.count("*").alias("_rows"))
    misplaced_count = F.when(
        F.col("shard") != shard_of(num_shards, key), F.col("_rows")
    ).otherwise(0)
    return counts.groupBy(key).agg(
        F.sort_array(F.collect_list("shard")).alias("shards"),
        F.sum("_rows").alias("row_count"),
        F.sum(misplaced_count).alias("misplaced_rows"),
    )


def with_new_shard(df: DataFrame, keys: Sequence[str], num_shards: int) -> DataFrame:
    """Rename `shard` to `old_shard` and add each row's `new_shard` for `num_shards` shards."""
    return df.withColumnRenamed("shard", "old_shard").withColumn(
        "new_shard", shard_of(_validate_shard_count(num_shards), *keys)
    )


def _validate_shard_count(num_shards: int) -> int:
    if num_shards < 1:
        raise ValueError(f"a table needs at least one shard, not {num_shards}")
    return num_shards
