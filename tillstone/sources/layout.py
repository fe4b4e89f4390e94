"""Physical layout of Parquet tables: partitioning, sort order and shuffle strategy."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """A table's partition columns and the sort order within each file, which enables min/max data skipping.

    `derived` maps computed partition columns to their SQL expressions, and `sort_by` also takes
    SQL expressions. `exchange` sets how rows are distributed across write tasks:

    - "none": each task sorts and writes its own partition. There is no shuffle, so no hot-key skew.
    - "balanced": rebalance by the partition columns. Spark splits large partitions into evenly sized files.
    - "ranges": range-partition by the sort order, so a lookup reads a single file.

    `salt` lists SQL expressions added to the shuffle key to spread rows that would otherwise be co-located.
    """

    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    exchange: Literal["none", "balanced", "ranges"] = "none"
    salt: tuple[str, ...] = ()

    def arrange(self, df: DataFrame) -> DataFrame:
        """Prepare `df` for writing by applying this layout's derived columns, shuffle and sort order."""
        if self.derived:
            df = df.withColumns(
                {name: F.expr(sql) for name, sql in self.derived.items()}
            )
        sort_cols = [F.expr(sql) for sql in (*self.partition_by, *self.sort_by)]
        if self.exchange != "none":
            salt_cols = {
                f"_salt_{index}": F.expr(sql) for index, sql in enumerate(self.salt)
            }
            salted_df = df.withColumns(salt_cols)
            if self.exchange == "ranges":
                df = salted_df.repartitionByRange(*sort_cols, *salt_cols).select(
                    df.columns
                )
            else:
                df = salted_df.hint("rebalance", *self.partition_by, *salt_cols).select(
                    df.columns
                )
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df


UNORDERED = Layout()


def ordered_by(*keys: str) -> Layout:
    """Return a layout for lookups, globally sorted by `keys` across all files."""
    return Layout(sort_by=keys, exchange="ranges")
