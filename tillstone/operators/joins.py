"""Skew-resistant equi-joins that salt hot keys.

Adaptive query execution (AQE) only splits a skewed partition when both sides come directly from a shuffle,
which is not the case when one side was just grouped by the join key. These joins salt hot keys explicitly.
Salting also forces a new shuffle on both sides, so AQE can still split large groups of identical rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.runtime import sizing
from tillstone.runtime.constants import values_table

# Skew is negligible for inputs up to this size.
UNSPLIT_INPUT_BYTES = 2**18
# Key frequencies are estimated from a sample of about this size, or this fraction of the input if larger.
_SAMPLE_BYTES = 2**18
_MIN_SAMPLE_FRACTION = 1e-4
# A key is hot if it alone would fill an average partition and has at least this many sampled rows.
MIN_SAMPLED_ROWS = 50
# Hot keys get this many splits per partition's worth of rows, so that they distribute evenly.
_SPLITS_PER_PARTITION = 8


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup `table` with few rows per key.

    A side within the broadcast threshold needs no shuffle. Otherwise each hot key is salted
    across several tasks, and the matching lookup rows are replicated for every salt value.
    The result is always the same as that of a plain join.

    Detecting hot keys evaluates `df` an extra time. If that is expensive, pass `keys_as_in`: a cheaper
    DataFrame with a similar key distribution, such as the one that `df` was derived from.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot keep unmatched table rows, as {how!r} would")
    keys = _key_list(on)
    key_source = df if keys_as_in is None else keys_as_in
    if _is_tiny(key_source):
        return df.join(table, keys, how)
    if sizing.can_broadcast(table):
        return df.join(F.broadcast(table), keys, how)
    if how == "inner" and sizing.can_broadcast(df):
        return df.join(table, keys, how)
    return _salted_join(df, table, keys, how, _detect_hot_keys(key_source, keys), {})


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, handling skew on either or both sides. `right` should be the smaller side."""
    keys = _key_list(on)
    if sizing.can_broadcast(right):
        return left.join(F.broadcast(right), keys)
    hot_left, hot_right = (
        {} if _is_tiny(side) else _detect_hot_keys(side, keys) for side in (left, right)
    )
    return _salted_join(left, right, keys, "inner", hot_left, hot_right)


def _key_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _is_tiny(df: DataFrame) -> bool:
    return sizing.input_bytes(df) <= UNSPLIT_INPUT_BYTES


def _detect_hot_keys(df: DataFrame, keys: list[str]) -> dict[int, int]:
    """Map each hot key's hash to its number of splits. Sampling only affects the split, never the join result."""
    fraction = sizing.sample_fraction(df, _SAMPLE_BYTES, _MIN_SAMPLE_FRACTION)
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(fraction, seed=1)
    # The rollup's null-key row holds the total sample size.
    key_counts = sample.rollup("key").count().orderBy(F.desc("count"), "key")
    # Each hot key fills a partition, so there are at most as many hot keys as partitions.
    num_partitions = sizing.shuffle_partitions(df.sparkSession)
    top_counts = dict(key_counts.limit(num_partitions + 1).collect())
    rows_per_partition = top_counts.pop(None, 0) / num_partitions
    hot = {
        key: count
        for key, count in top_counts.items()
        if count >= max(rows_per_partition, MIN_SAMPLED_ROWS)
    }
    return {
        key: math.ceil(count / rows_per_partition * _SPLITS_PER_PARTITION)
        for key, count in hot.items()
    }


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    hot_left: dict,
    hot_right: dict,
) -> DataFrame:
    salt_columns = []
    if hot_left:
        left, right = _add_salt(left, right, keys, hot_left, "_left_salt")
        salt_columns.append("_left_salt")
    if hot_right:
        right, left = _add_salt(right, left, keys, hot_right, "_right_salt")
        salt_columns.append("_right_salt")
    return left.join(right, keys + salt_columns, how).drop(*salt_columns)


def _add_salt(
    skewed: DataFrame, other: DataFrame, keys: list[str], hot: dict[int, int], salt: str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt value to each row of `skewed`, and replicate each row of `other` for all salts of its key.

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    splits = F.broadcast(
        values_table(skewed.sparkSession, hot.items(), "_hot_key bigint, _splits int")
    )
    is_hot = F.xxhash64(
        *(F.col(key).try_cast(skewed.schema[key].dataType) for key in keys)
    ) == F.col("_hot_key")
    hashable_columns = [
        name
        for name, dtype in skewed.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_salt = F.when(F.isnull("_splits"), 0).otherwise(
        F.pmod(F.hash(*hashable_columns), "_splits")
    )
    salted = skewed.join(splits, is_hot, "left").withColumn(salt, row_salt)
    replicated = other.join(splits, is_hot, "left").withColumn(
        salt, F.expr("explode(sequence(0, nvl(_splits, 1) - 1))")
    )
    return salted.drop("_hot_key", "_splits"), replicated.drop("_hot_key", "_splits")
