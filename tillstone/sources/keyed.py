"""Hash-partitioned tables that support key lookups without a full scan."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.joins import lookup_join
from tillstone.runtime.constants import values_table
from tillstone.runtime.scratch import materialize
from tillstone.runtime.sizing import task_count
from tillstone.sources.layout import Layout
from tillstone.sources.store import Release, Store

# Up to this many keys are pushed down to the scan as an IN list. Larger sets use a semi-join.
_MAX_INLINE_KEYS = 200
_MAX_BUCKETS = 1024


def bucket_count(df: DataFrame) -> int:
    """Choose a bucket count for a table or index built from `df`."""
    return min(task_count(df) // 4 + 2, _MAX_BUCKETS)


def bucket_id_sql(key: str, num_buckets: int) -> str:
    """Return SQL for a key's bucket ID."""
    return f"int(pmod(xxhash64({key}), {num_buckets}))"


class KeySet:
    """The distinct non-null values of a single-column DataFrame, computed once and reused across lookups."""

    def __init__(self, keys_df: DataFrame):
        first_rows = keys_df.limit(_MAX_INLINE_KEYS + 1).collect()
        if len(first_rows) > _MAX_INLINE_KEYS:
            self._listed = None
            self.table = materialize(keys_df.dropna().distinct())
        else:
            self._listed = sorted({key for (key,) in first_rows} - {None})
            self.table = values_table(
                keys_df.sparkSession, zip(self._listed), keys_df.schema
            )

    def among(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Filter `df` to the keys in this set. Small sets enable data skipping in files sorted by key."""
        key = key or self.table.columns[0]
        if self._listed is not None:
            return df.filter(F.col(key).isin(self._listed))
        return lookup_join(df, self.table.toDF(key), key, "left_semi").select(
            df.columns
        )

    def buckets(self, num_buckets: int) -> list[int]:
        """Return the sorted IDs of the buckets that the keys hash to."""
        ids_df = self.table.toDF("key").selectExpr(bucket_id_sql("key", num_buckets))
        return sorted(
            {
                bucket_id
                for (bucket_id,) in (
                    ids_df.distinct() if self._listed is None else ids_df
                ).collect()
            }
        )


@dataclass(frozen=True)
class KeyedTable:
    """A stored table partitioned by key hash and sorted by key within each file."""

    name: str
    key: str

    def start(self, release: Release, num_buckets: int) -> None:
        """Drop any existing table and set the bucket count for subsequent writes."""
        release.drop(self.name)
        release.notes[f"{self.name}_buckets"] = num_buckets

    def layout(self, store: Store) -> Layout:
        bucket_sql = bucket_id_sql(self.key, store.notes[f"{self.name}_buckets"])
        return Layout(
            ("bucket",), (self.key,), {"bucket": bucket_sql}, exchange="balanced"
        )

    def append(self, release: Release, df: DataFrame) -> None:
        release.append(self.name, df, self.layout(release))

    def fetch(self, store: Store, keys: KeySet) -> DataFrame:
        """Return the rows for the given keys, scanning only their buckets."""
        return self.narrowed(store, store.read(self.name), keys)

    def narrowed(self, store: Store, df: DataFrame, keys: KeySet) -> DataFrame:
        """Like `fetch`, but filter a DataFrame that was already read from this table."""
        bucket_ids = keys.buckets(store.notes[f"{self.name}_buckets"])
        return keys.among(
            df.filter(F.col("bucket").isin(bucket_ids)).drop("bucket"), self.key
        )
