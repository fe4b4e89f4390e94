"""Output stores with atomic multi-table commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and two folders cannot
be overwritten atomically. Instead, a job writes to new folders, validates them, and then commits a
small manifest that lists the folders of every table:

    <output>/_releases/00000002.json
    <output>/<table>/load=<id>/<partition>=<value>/part-....parquet

An interrupted run leaves only unreferenced folders and is safe to retry. A run can delete folders
that it wrote itself; `Store.unused_folders` lists any others that are eligible for cleanup.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import replace
from itertools import count
from urllib.parse import quote, unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstone.errors import ConcurrentReleaseError
from tillstone.runtime.constants import empty_table
from tillstone.runtime.files import Folder
from tillstone.runtime.scratch import remove_created_folders, new_scratch_folder
from tillstone.runtime.threads import ActionPool
from tillstone.sources.layout import UNORDERED, Layout


class Store:
    """A snapshot of an output folder's tables, as of the latest release when the store was opened.

    `notes` holds metadata committed with the tables, such as the last streaming batch ID.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.number = _latest_release_number(self._folder)
        manifest = (
            json.loads(self._folder.read_text(_manifest_path(self.number)))
            if self.number
            else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._schemas: dict[str, dict] = manifest.get("schemas", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})

    def __contains__(self, name: str) -> bool:
        return name in self._folders

    def names(self) -> list[str]:
        """Return the names of all tables and file exports."""
        return sorted(self._folders)

    def tables(self) -> list[str]:
        """Return the table names, excluding file exports."""
        return sorted(self._schemas)

    def schema(self, name: str) -> StructType:
        """Return a table's schema, including partition columns."""
        return StructType.fromJson(self._schemas[name])

    def folders(self, name: str) -> list[str]:
        """Return the data folder paths of a table or export."""
        return [self._folder / folder for folder in self._listed(name)]

    def partitions(self, name: str, column: str) -> set[str]:
        """Return the distinct values of a table's partition column, as strings."""
        return {
            _parse_partition_values(folder)[column] for folder in self._listed(name)
        }

    def read(self, name: str, *sibling_tables: str) -> DataFrame:
        """Read a table and any given tables of the same family. Fail on a missing folder rather than skip it."""
        folders = [
            folder
            for table in (name, *sibling_tables)
            for folder in self._listed(table)
        ]
        return self._scan(folders, self.schema(name))

    def read_all_files(self, name: str) -> DataFrame:
        """Read all of a table's files, including unreferenced ones. Its structure must never have changed."""
        return self._scan(
            self._folder.glob(f"{quote(name, safe='')}/load=*"), self.schema(name)
        )

    def unused_folders(self) -> list[str]:
        """List orphaned folders from earlier or incomplete runs. Delete them only if no reader or writer is active."""
        referenced = {folder for name in self._folders for folder in self._listed(name)}
        parents = {
            folder.rsplit("/", levels)[0]
            for folder in referenced
            for levels in range(1, folder.count("/"))
        }
        orphaned, pending = [], self._folder.glob("*/load=*")
        while pending:
            orphaned += [
                folder
                for folder in pending
                if folder not in referenced and folder not in parents
            ]
            pending = [
                child
                for folder in pending
                if folder in parents
                for child in self._folder.glob(f"{folder}/*=*")
            ]
        return sorted(self._folder / folder for folder in orphaned)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self._folder / folders[0].split("/")[0]
        )
        return reader.parquet(*(self._folder / folder for folder in folders)).select(
            schema.names
        )

    def _listed(self, name: str) -> list[str]:
        if name not in self._folders:
            raise KeyError(f"{self.path} has no table {name!r}")
        return self._folders[name]


class Release(Store):
    """A transaction on an output folder, committed when the `with` block exits without an error.

    Writes start immediately and run concurrently. Reading a table waits for its pending writes, so a job
    can validate its output before it becomes visible. If no path is given, a new scratch folder is used.

    `merge_every` enables tiered compaction: that many appends to a table are merged into one load, that many
    of those into a load in the next tier, and so on. A stream's folder count is then logarithmic in its batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        merge_every: int | None = None,
    ):
        super().__init__(spark, path or new_scratch_folder(spark))
        self._merge_every = merge_every
        self._own_folders: list[str] = []
        self._pool = ActionPool(spark)
        self._writes: dict[str, list[Future]] = {}
        self._opened_as = self._listing()

    def __enter__(self) -> "Release":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._pool.shutdown(cancel_futures=exc_value is not None)
        if exc_value is not None or self._listing() == self._opened_as:
            return
        self.number += 1
        if not self._folder.create_text(_manifest_path(self.number), self._listing()):
            raise ConcurrentReleaseError(
                f"another run published to {self.path}; run this one again"
            )

    def create(
        self, name: str, schema: str | StructType, layout: Layout = UNORDERED
    ) -> None:
        """Create an empty table, replacing any existing one. Appended rows must match its schema."""
        self._start(name, layout.arrange(empty_table(self.spark, schema)).schema)

    def replace(self, name: str, df: DataFrame, layout: Layout = UNORDERED) -> None:
        """Overwrite a table with `df`."""
        self.drop(name)
        self.append(name, df, layout)

    def append(self, name: str, df: DataFrame, layout: Layout = UNORDERED) -> None:
        """Append rows to a table, creating it if needed. A table with existing files keeps its partitioning."""
        if self._folders.get(name):
            layout = replace(
                layout,
                partition_by=tuple(_parse_partition_values(self._folders[name][0])),
            )
        output_df = layout.arrange(df)
        if name not in self:
            self._start(name, output_df.schema)
        if _column_types(output_df.schema) != _column_types(self.schema(name)):
            raise ValueError(
                f"{name} holds {_column_types(self.schema(name))}, not {_column_types(output_df.schema)}"
            )
        load_path = _new_load_path(name)
        if self._merge_every:
            tier, folders_to_compact = self._take_full_tiers(name)
            load_path = _new_load_path(name, f"tier{tier}-")
            if folders_to_compact:
                output_df = layout.arrange(
                    df.unionByName(
                        self._scan(folders_to_compact, self.schema(name)).select(
                            df.columns
                        )
                    )
                )
        self._writes.setdefault(name, []).append(
            self._pool.submit(self._write, load_path, output_df, layout)
        )

    def append_each(
        self, family: str, names: Sequence[str], df: DataFrame, layout: Layout
    ) -> None:
        """Append to several tables with the same schema in a single write. Each row's `table` must be in `names`.

        The tables share the `family` folder. On read, the `table` column contains the URL-encoded table name.
        """
        layout = replace(layout, partition_by=("table", *layout.partition_by))
        df = layout.arrange(df.withColumn("table", F.url_encode("table")))
        for name in names:
            if name not in self:
                self._start(name, df.schema)
        for folder in self._write(_new_load_path(family), df, layout):
            self._listed(unquote_plus(_parse_partition_values(folder)["table"])).append(
                folder
            )

    def read_own(self, name: str) -> DataFrame:
        """Read only the folders of a table that this release wrote."""
        return self._scan(
            sorted(set(self._listed(name)) & set(self._own_folders)), self.schema(name)
        )

    def export_folder(self, name: str) -> str:
        """Register and return a new path for files in another format, replacing any export of that name."""
        self.drop(name)
        self._folders[name] = [_new_load_path(name)]
        return self.folders(name)[0]

    def drop_partitions(
        self, name: str, column: str, predicate: Callable[[str], bool]
    ) -> None:
        """Drop the partitions whose `column` value, as a string, satisfies the predicate."""
        self._folders[name] = [
            folder
            for folder in self._listed(name)
            if not predicate(_parse_partition_values(folder)[column])
        ]

    def drop(self, name: str) -> None:
        """Drop a table from the store if it exists."""
        if name in self:
            self._listed(name)
            self._schemas.pop(name, None)
            del self._folders[name]

    def remove_own_retired_folders(self) -> int:
        """Delete folders written by this release that the latest manifest no longer references.

        Call this after later releases of the same run. Only a committed release can make a folder
        obsolete, so an interruption never loses data. Returns the number of folders deleted.
        """
        latest = Store(self.spark, self.path)
        obsolete = set(self._own_folders) - {
            folder for name in latest.names() for folder in latest._listed(name)
        }
        remove_created_folders(
            self.spark, [self._folder / folder for folder in obsolete]
        )
        self._own_folders = [
            folder for folder in self._own_folders if folder not in obsolete
        ]
        return len(obsolete)

    def _start(self, name: str, schema: StructType) -> None:
        self.drop(name)
        self._schemas[name], self._folders[name] = schema.jsonValue(), []

    def _take_full_tiers(self, name: str) -> tuple[int, list[str]]:
        """Return the lowest tier with capacity for another load, and the lower-tier folders to compact into it.

        Those folders are removed from the pending manifest.
        """
        folders_to_compact = []
        for tier in count():
            tier_folders = {
                folder
                for folder in self._listed(name)
                if f"/load=tier{tier}-" in folder
            }
            if (
                len({folder.split("/")[1] for folder in tier_folders}) + 1
                < self._merge_every
            ):
                return tier, folders_to_compact
            folders_to_compact += sorted(tier_folders)
            self._folders[name] = [
                folder for folder in self._folders[name] if folder not in tier_folders
            ]

    def _write(self, load_path: str, df: DataFrame, layout: Layout) -> list[str]:
        df.write.parquet(
            self._folder / load_path,
            partitionBy=list(layout.partition_by),
            compression="zstd",
        )
        folders = (
            self._folder.glob(load_path + "/*=*" * len(layout.partition_by))
            if layout.partition_by
            else [load_path]
        )
        self._own_folders.extend(folders)
        return folders

    def _listed(self, name: str) -> list[str]:
        folders = super()._listed(name)
        pending_writes = self._writes.get(name, [])
        while pending_writes:
            folders += pending_writes[0].result()
            del pending_writes[0]
        return folders

    def _listing(self) -> str:
        folders = {name: self._listed(name) for name in self._folders}
        manifest = {
            "number": self.number,
            "notes": self.notes,
            "schemas": self._schemas,
            "folders": folders,
        }
        return json.dumps(manifest, sort_keys=True)


def _manifest_path(release_number: int) -> str:
    return f"_releases/{release_number:08d}.json"


def _latest_release_number(folder: Folder) -> int:
    """Find the latest release by exponential search. Numbers are contiguous from 1, so no listing is needed."""
    upper_bound = 1
    while _manifest_path(upper_bound) in folder:
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: _manifest_path(n) not in folder,
        )
        - 1
    )


def _new_load_path(table: str, prefix: str = "") -> str:
    return f"{quote(table, safe='')}/load={prefix}{uuid.uuid4()}"


def _parse_partition_values(folder: str) -> dict[str, str]:
    pairs = (part.split("=", 1) for part in folder.split("/")[2:])
    return {column: unquote(value) for column, value in pairs}


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
