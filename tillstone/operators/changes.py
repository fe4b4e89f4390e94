"""Set-based updates and deletes that apply a batch of changes to a table and return the result."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.operators.joins import lookup_join


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply UPDATE ... SET ... WHERE and add a `changed` flag. All assignments read the pre-update values."""
    new_values = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    changed = F.lit(False)
    for name, value in new_values.items():
        changed = changed | ~value.eqNullSafe(F.col(name))
    return df.withColumns({**new_values, "changed": changed})


def update_from(df: DataFrame, source: DataFrame, key: str, column: str) -> DataFrame:
    """Update `column` from the matching row in `source`, which must have one row per key.

    Unmatched rows are left unchanged. The result also includes `old_<column>`, `changed`, and any
    extra columns of `source`.
    """
    updates = source.withColumnRenamed(column, "_offered").withColumn(
        "_matched", F.lit(True)
    )
    joined = lookup_join(df, updates, key, "left").withColumn(
        f"old_{column}", F.col(column)
    )
    return update_where(joined, F.col("_matched"), {column: F.col("_offered")}).drop(
        "_offered", "_matched"
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Apply DELETE ... WHERE. Rows for which the condition is null are kept."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def delete_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Remove rows whose key appears in `keys`. Apply to a child table to cascade a delete."""
    return lookup_join(df, keys.select(key), key, "left_anti").select(df.columns)


def with_child_counts(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Add `child_rows`, the number of rows that deleting each parent would cascade to or be blocked by."""
    counts = children.groupBy(key).agg(F.count("*").alias("child_rows"))
    return parents.join(counts, key, "left").fillna(0, ["child_rows"])
