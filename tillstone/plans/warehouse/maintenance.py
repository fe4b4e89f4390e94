"""Retention and compaction for the warehouse tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.errors import IntegrityError
from tillstone.operators.changes import delete_where
from tillstone.operators.profile import count_files_and_rows
from tillstone.operators.reconcile import verify_copies_match
from tillstone.operators.relational import union_tagged
from tillstone.plans.defaults import AS_OF_DATE, RETENTION_DAYS
from tillstone.plans.warehouse.tables import (
    FACTS_LAYOUT,
    SALES_ROLLUP,
    TABLE_NAMES,
    last_expired_date,
    record_loaded_files,
    to_rollup_rows,
)
from tillstone.runtime.scratch import materialize
from tillstone.sources.layout import Layout
from tillstone.sources.store import Release, Store
from tillstone.sources.tables import split_into_blocks, read_table

_ROLLUP_COMPACTION_LAYOUT = Layout(
    ("sales_month",), ("category", "region_name"), exchange="balanced"
)
# Salt with the source file's row index so that range partitioning can split even identical rows.
_FACTS_COMPACTION_LAYOUT = replace(
    FACTS_LAYOUT, exchange="ranges", salt=("_metadata.row_index",)
)


def store_facts(spark: SparkSession, data_dir: str, output: str | None) -> Release:
    """Write all order lines to the `facts` table."""
    with Release(spark, output) as release:
        release.replace(
            "facts", read_table(spark, data_dir, "orders_flat"), FACTS_LAYOUT
        )
    return release


def expire_old_order_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write the facts partitioned by month, apply retention, and report monthly row counts before and after.

    Deletes the files that this run wrote for the expired rows.
    """
    initial_release = store_facts(spark, data_dir, output)
    counts = materialize(
        initial_release.read("facts")
        .groupBy("sales_month")
        .agg(F.expr("count(*) AS rows_before"))
    )
    with Release(spark, initial_release.path) as release:
        delete_expired_rows(release, "facts", as_of, days)
    initial_release.remove_own_retired_folders()
    retained_counts = (
        release.read("facts")
        .groupBy("sales_month")
        .agg(F.expr("count(*) AS kept"), F.expr("min(order_date) AS first_kept_date"))
    )
    return (
        counts.join(retained_counts, "sales_month", "left")
        .fillna(0)
        .selectExpr(
            "sales_month",
            "rows_before",
            "rows_before - kept AS rows_expired",
            "kept AS rows_after",
            "first_kept_date",
        )
    )


def reclaim_warehouse_storage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write the warehouse by month, apply retention to `recent`, vacuum it, and report row and byte counts.

    Only deletes files written by this run. Use `list_unused_folders` to find those left by earlier runs.
    """
    lines = read_table(spark, data_dir, "orders_flat")
    with Release(spark, output) as initial_release:
        initial_release.replace("facts", lines, FACTS_LAYOUT)
        initial_release.replace("recent", lines, FACTS_LAYOUT)
        initial_release.replace(
            "rollup",
            SALES_ROLLUP.add_up(to_rollup_rows(lines)),
            _ROLLUP_COMPACTION_LAYOUT,
        )
        record_loaded_files(initial_release, lines)
    keys = ["table_name", "sales_month"]
    before = storage_by_month(initial_release).filter("live_rows > 0")
    before = materialize(
        before.selectExpr(*keys, "live_rows AS rows_before", "bytes AS bytes_before")
    )
    with Release(spark, initial_release.path) as release:
        delete_expired_rows(release, "recent", as_of, days)
    initial_release.remove_own_retired_folders()
    return (
        before.join(storage_by_month(release), keys, "left")
        .fillna(0)
        .selectExpr(
            *keys,
            "rows_before",
            "live_rows AS rows_after",
            "rows_in_files",
            "bytes_before",
            "bytes AS bytes_after",
        )
    )


def storage_by_month(store: Store) -> DataFrame:
    """Return reader-visible rows (`live_rows`) and physical storage (`rows_in_files`, `bytes`) per table and month."""
    keys = ["table_name", "sales_month"]
    live = union_tagged(
        {name: store.read(name).select("sales_month") for name in TABLE_NAMES},
        "table_name",
    )
    file_metadata = {
        name: store.read_all_files(name).select(
            "sales_month", "_metadata.file_path", "_metadata.file_size"
        )
        for name in TABLE_NAMES
    }
    files = (
        union_tagged(file_metadata, "table_name")
        .groupBy(*keys, "file_path", "file_size")
        .count()
    )
    storage_stats = files.groupBy(keys).agg(
        F.expr("sum(count) AS rows_in_files"), F.expr("sum(file_size) AS bytes")
    )
    return storage_stats.join(
        live.groupBy(keys).agg(F.expr("count(*) AS live_rows")), keys, "left"
    ).fillna(0)


def delete_expired_rows(release: Release, table: str, as_of: date, days: int) -> None:
    """Delete expired rows from a stored fact table.

    Partitions before the cutoff month are dropped without a scan, and later ones are left untouched.
    Only the cutoff month is rewritten, and only if it still contains expired rows.
    """
    cutoff_date = last_expired_date(as_of, days)
    cutoff_month = cutoff_date.replace(day=1)
    is_expired = F.col("order_date") <= cutoff_date
    cutoff_partition = release.read(table).filter(F.col("sales_month") == cutoff_month)
    release.drop_partitions(
        table, "sales_month", lambda month: date.fromisoformat(month) < cutoff_month
    )
    if not cutoff_partition.filter(is_expired).isEmpty():
        release.drop_partitions(
            table,
            "sales_month",
            lambda month: date.fromisoformat(month) == cutoff_month,
        )
        release.append(table, delete_where(cutoff_partition, is_expired), FACTS_LAYOUT)


def compact_sales_facts(
    spark: SparkSession, data_dir: str, output: str | None = None, *, blocks: int = 3
) -> DataFrame:
    """Load the facts in blocks, compact the files, and report file and row counts before and after."""
    with Release(spark, output) as initial_release:
        initial_release.drop("facts")
        for block in split_into_blocks(
            read_table(spark, data_dir, "orders_flat"), blocks, "order_id"
        ):
            initial_release.append("facts", block, FACTS_LAYOUT)
    with Release(spark, initial_release.path) as release:
        compact_facts(release, "facts")
    return release.read("compaction_report")


def compact_facts(release: Release, table: str) -> None:
    """Compact a fact table fragmented by appends into files with non-overlapping key ranges."""
    before = release.read(table)
    release.replace(table, before, _FACTS_COMPACTION_LAYOUT)
    after = release.read(table)
    _write_compaction_report(release, before, after)
    verify_copies_match(before.columns, {"before": before, "after": after})


def compact_rollup(release: Release) -> DataFrame:
    """Compact `rollup` to one row per key and return the rows with their `partials_merged` count.

    The old files remain active if the compacted totals do not match the original totals.
    """
    before = release.read("rollup")
    release.replace("rollup", SALES_ROLLUP.add_up(before), _ROLLUP_COMPACTION_LAYOUT)
    after = release.read("rollup")
    _write_compaction_report(release, before, after)
    if not SALES_ROLLUP.same_totals(before, after):
        raise IntegrityError(
            "the compacted rollup does not add up to the totals of its partial sums"
        )
    partial_counts = before.groupBy(*SALES_ROLLUP.keys).agg(
        F.expr("count(*) AS partials_merged")
    )
    return partial_counts.join(after, list(SALES_ROLLUP.keys))


def _write_compaction_report(
    release: Release, before: DataFrame, after: DataFrame
) -> None:
    release.replace(
        "compaction_report",
        count_files_and_rows({"before": before, "after": after}, "stage"),
    )
