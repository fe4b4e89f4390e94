"""Merge-on-read tables that apply small batches of upserts and deletes without a full rewrite."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.sources.keyed import KeyedTable, KeySet, bucket_count
from tillstone.sources.layout import UNORDERED, Layout
from tillstone.sources.store import Release, Store


@dataclass(frozen=True)
class RevisedTable:
    """A table paired with a tombstone table that marks a key's earlier rows as deleted.

    A change appends to both, so write cost is proportional to its size. Reads anti-join the tombstones.
    `rewrite(release, table.read(release))` compacts the table and clears the tombstones.
    """

    name: str
    key: str
    layout: Layout = UNORDERED

    @property
    def _retired(self) -> str:
        return f"{self.name}_retired"

    def rewrite(self, release: Release, df: DataFrame) -> None:
        """Overwrite the table with `df` and drop its tombstones."""
        release.replace(
            self.name, df.withColumn("revision", _next_revision(release)), self.layout
        )
        release.drop(self._retired)

    def revise(
        self, release: Release, keys_df: DataFrame, upserts_df: DataFrame
    ) -> None:
        """Tombstone rows from earlier releases for the keys in `keys_df`, and append `upserts_df`."""
        tombstones_df = keys_df.select(
            self.key, _next_revision(release).alias("retired_in")
        )
        release.append(self._retired, tombstones_df, Layout(sort_by=(self.key,)))
        release.append(
            self.name,
            upserts_df.withColumn("revision", _next_revision(release)),
            self.layout,
        )

    def read(self, store: Store) -> DataFrame:
        """Return the current rows, excluding those deleted by a tombstone."""
        df = store.read(self.name)
        if self._retired in store:
            tombstones_df = store.read(self._retired).withColumnRenamed(
                self.key, "retired_key"
            )
            is_deleted = (F.col(self.key) == F.col("retired_key")) & F.expr(
                "revision < retired_in"
            )
            df = df.join(tombstones_df, is_deleted, "left_anti")
        return df.drop("revision")

    def added_by(self, release: Release) -> DataFrame:
        """Return the rows written by `release`, which must not be committed yet."""
        return (
            release.read_own(self.name)
            .filter(F.col("revision") == _next_revision(release))
            .drop("revision")
        )


@dataclass(frozen=True)
class RecordTable:
    """A `RevisedTable` with a `KeyedTable` layout, so update and lookup costs scale with the data affected."""

    name: str
    key: str

    def rewrite(self, release: Release, df: DataFrame) -> None:
        """Overwrite the table with `df`, recomputing the bucket count."""
        self._keyed.start(release, bucket_count(df))
        self._revised(release).rewrite(release, df)

    def revise(
        self, release: Release, keys_df: DataFrame, upserts_df: DataFrame
    ) -> None:
        """Tombstone rows from earlier releases for the keys in `keys_df`, and append `upserts_df`."""
        self._revised(release).revise(release, keys_df, upserts_df)

    def read(self, store: Store) -> DataFrame:
        """Return all current rows."""
        return self._revised(store).read(store).drop("bucket")

    def fetch(self, store: Store, keys: KeySet) -> DataFrame:
        """Return the current rows for the given keys."""
        return self._keyed.narrowed(store, self._revised(store).read(store), keys)

    @property
    def _keyed(self) -> KeyedTable:
        return KeyedTable(self.name, self.key)

    def _revised(self, store: Store) -> RevisedTable:
        return RevisedTable(self.name, self.key, self._keyed.layout(store))


def _next_revision(release: Release):
    return F.lit(release.number + 1)
