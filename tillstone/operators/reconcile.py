"""Reconciliation of table copies that should contain the same rows, including duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.errors import IntegrityError
from tillstone.functions.hashing import checksum, row_hash
from tillstone.functions.sqltext import array_literal
from tillstone.operators.joins import many_to_many_join, lookup_join
from tillstone.operators.relational import union_tagged
from tillstone.runtime.scratch import materialize


def checksum_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return the order-independent `row_count` and `checksum` aggregates."""
    return [
        F.count("*").alias("row_count"),
        checksum(row_hash(*columns)).alias("checksum"),
    ]


def verify_copies_match(columns: Sequence[str], copies: dict[str, DataFrame]) -> int:
    """Return the copies' common row count. Raise `IntegrityError` if row counts or checksums differ."""
    tagged_df = union_tagged(
        {name: copy_df.select(*columns) for name, copy_df in copies.items()}, "_copy"
    )
    return confirm_same_copies(tagged_df, "_copy", list(copies), columns)


def confirm_same_copies(
    df: DataFrame, name_column: str, names: Sequence[str], columns: Sequence[str]
) -> int:
    """Like `verify_copies_match`, for copies stored in one table and identified by `name_column`."""
    copy_stats = df.groupBy(name_column).agg(*checksum_aggregates(columns)).collect()
    stats_by_name = {name: (count, int(total)) for name, count, total in copy_stats}
    fingerprints = {name: stats_by_name.get(name, (0, 0)) for name in names}
    if len(set(fingerprints.values())) > 1:
        raise IntegrityError(f"row counts and checksums differ: {fingerprints}")
    return next(iter(fingerprints.values()))[0]


def find_mismatched_groups(
    df: DataFrame,
    name_column: str,
    source: str,
    copies: Sequence[str],
    group_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return the (copy, group) pairs whose row count or checksum differs from the source's.

    `df` contains the source and all copies, identified by `name_column`. The result includes
    `source_rows` and `copy_rows`. Only row counts and checksums are shuffled.
    """
    fingerprints = materialize(
        df.groupBy(name_column, group_column).agg(*checksum_aggregates(columns))
    )
    is_source = F.col(name_column) == source
    expected = fingerprints.filter(is_source).withColumn(
        name_column, F.expr(f"explode({array_literal(copies)})")
    )
    joined = expected.toDF(
        name_column, group_column, "source_rows", "source_checksum"
    ).join(
        fingerprints.filter(~is_source).toDF(
            name_column, group_column, "copy_rows", "copy_checksum"
        ),
        [name_column, group_column],
        "full",
    )
    mismatched = joined.fillna(0).filter(
        "source_rows != copy_rows OR source_checksum != copy_checksum"
    )
    return mismatched.select(name_column, group_column, "source_rows", "copy_rows")


def find_mismatched_rows(
    df: DataFrame,
    name_column: str,
    source: str,
    mismatched_groups: DataFrame,
    group_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return the distinct rows whose count in a copy (`copy_rows`) differs from the source's (`source_rows`).

    Only the (copy, group) pairs in `mismatched_groups` are compared, so a matching copy adds no work.
    """
    pairs = mismatched_groups.select(name_column, group_column)
    is_source = F.col(name_column) == source
    expected = many_to_many_join(
        df.filter(is_source).drop(name_column), pairs, group_column
    )
    actual = lookup_join(
        df.filter(~is_source), pairs, [name_column, group_column], "left_semi"
    )
    counts = (
        union_tagged({"source": expected, "copy": actual}, "_side")
        .groupBy(name_column, *columns)
        .agg(
            F.expr("count_if(_side = 'source') AS source_rows"),
            F.expr("count_if(_side = 'copy') AS copy_rows"),
        )
    )
    return counts.filter("source_rows != copy_rows")
