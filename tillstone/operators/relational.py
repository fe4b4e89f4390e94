"""Relational helpers that have no built-in Spark equivalent."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of copies of one row that a single task generates in `repeat_rows`.
COPIES_PER_TASK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Like `union_all`, with a leading column that names each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first `k` rows of a total order, numbered from 1 in a leading `rank_no` column.

    Each task keeps only its local top `k`, and the window runs over only the final `k` rows.
    """
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return the first `k` rows for each key, numbered in `rank_no`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the lowest `order_by` value for each key. The `order_by` column must be unique."""
    value_columns = [name for name in df.columns if name != key]
    return df.groupBy(key).agg(
        *(F.min_by(name, order_by).alias(name) for name in value_columns)
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream use.

    Spark inlines an ordinary column's expression into every filter that references it, but cannot
    inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def add_column_if_absent(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column for schema evolution, leaving it unchanged if it already exists."""
    return df if name in df.columns else df.withColumn(name, value)


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by the count in its `copies` column. Very large counts are split across tasks."""
    count = F.col(copies)
    chunk_offsets = F.sequence(F.lit(0), count - 1, F.lit(COPIES_PER_TASK))
    chunks = df.filter(count > 0).withColumn("_made", F.explode(chunk_offsets))
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(count - F.col("_made"), F.lit(COPIES_PER_TASK))
    )
    return repartitioned.withColumn("_copy", F.explode(copy_indices)).drop(
        copies, "_made", "_copy"
    )
