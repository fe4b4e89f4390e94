"""Rollups that are maintained incrementally, one batch at a time."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rollup:
    """A sum aggregation by key. `sums` maps each summed column to its data type.

    Each batch appends its partial sums to the stored table without reading it. Because addition is
    associative, the same aggregation pre-aggregates a batch, merges on read and compacts the table.
    """

    keys: tuple[str, ...]
    sums: Mapping[str, str]

    def add_up(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate to one row per key, with any `extra_aggs` followed by the sums."""
        sum_aggs = (
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in self.sums.items()
        )
        return df.groupBy(*self.keys).agg(*extra_aggs, *sum_aggs)

    def same_totals(self, left: DataFrame, right: DataFrame) -> bool:
        """Return whether two tables of partial sums have the same keys and the same totals per key."""
        negated = right.select(
            *self.keys, *((-F.col(name)).alias(name) for name in self.sums)
        )
        combined = left.select(*self.keys, *self.sums, F.lit(1).alias("_side")).union(
            negated.withColumn("_side", F.lit(2))
        )
        deltas = self.add_up(combined, F.expr("min(_side) = max(_side) AS _one_sided"))
        is_mismatch = F.col("_one_sided")
        for name in self.sums:
            is_mismatch = is_mismatch | (F.col(name) != 0)
        return deltas.filter(is_mismatch).isEmpty()
