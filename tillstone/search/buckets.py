"""Storage layout shared by all indexes: partitioned by key hash, with files sorted by key.

A lookup reads only the partitions for its keys, and skips data within them using Parquet min/max
statistics. Entries are salted by id across many files, so a hot key does not cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstone.functions.sqltext import literal
from tillstone.sources.keyed import bucket_id_sql
from tillstone.sources.layout import Layout

_NUM_SALTS = 32


def bucket_layout(key: str, num_buckets: int) -> Layout:
    """Return the layout for an index with the columns `key` and `id`."""
    salt = f"pmod(hash(id), {_NUM_SALTS})"
    return Layout(
        ("bucket",),
        (key, "id"),
        {"bucket": bucket_id_sql(key, num_buckets)},
        exchange="balanced",
        salt=(salt,),
    )


def lookup_entries(
    index: DataFrame, key: str, values: Sequence[str], num_buckets: int
) -> DataFrame:
    """Return the index rows whose key is in `values`, which must not be empty."""
    literals = [literal(value) for value in values]
    bucket_ids = ", ".join(
        bucket_id_sql(value_sql, num_buckets) for value_sql in literals
    )
    return index.filter(
        f"bucket IN ({bucket_ids}) AND {key} IN ({', '.join(literals)})"
    ).drop("bucket")


def lookup_ids_matching_all(
    index: DataFrame, key: str, values: Sequence[str], num_buckets: int
) -> DataFrame:
    """Return the `id`s that have an entry for every value. The index must have one row per key and id."""
    distinct_values = sorted(set(values))
    return (
        lookup_entries(index, key, distinct_values, num_buckets)
        .groupBy("id")
        .count()
        .filter(f"count = {len(distinct_values)}")
        .select("id")
    )
