"""Append-only streams that ingest order lines into the sales warehouse and clickstream events into shards.

These streams are stateless and set no watermark, so late-arriving rows are never dropped.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.changes import delete_keys
from tillstone.plans.clickstream.shards import append_sharded, create_sharded
from tillstone.plans.defaults import AS_OF_DATE, RETENTION_DAYS, SHARDS
from tillstone.plans.warehouse.tables import (
    LOADED_FILES_TABLE,
    ROLLUP_SCHEMA,
    create_warehouse,
    feed_rollup,
    insert_lines,
    read_rollup,
    warehouse_totals,
)
from tillstone.sources.store import Release, Store
from tillstone.streaming.batches import BATCH_FILES, TableStream


def stream_sales_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    watch: str | None = None,
    batch_files: int = BATCH_FILES,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the monthly sales `rollup` from order lines and return it once caught up.

    If `output` contains a full warehouse, its other tables are also updated to keep them consistent.
    """
    if output and "recent" in Store(spark, output):
        stream_sales_warehouse(
            spark, data_dir, output, watch=watch, batch_files=batch_files, every=every
        )
        return read_rollup(Store(spark, output))
    job = TableStream(
        source="orders_flat",
        target="rollup",
        create=lambda release: release.create("rollup", ROLLUP_SCHEMA),
        step=lambda release, batch_df: feed_rollup(
            release, _filter_unloaded_lines(release, batch_df)
        ),
        columns=(
            "order_date",
            "category",
            "region_name",
            "quantity",
            "line_total",
            "_metadata.file_path",
        ),
    )
    return read_rollup(job.run(spark, data_dir, output, watch, batch_files, every))


def stream_sales_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    days: int = RETENTION_DAYS,
    watch: str | None = None,
    batch_files: int = BATCH_FILES,
    every: str | None = None,
) -> DataFrame:
    """Stream order lines into `facts`, `recent` and `rollup`, and return their totals for comparison.

    The stream can follow a batch load of the same directory: files ingested by that load are skipped.
    """
    job = TableStream(
        source="orders_flat",
        target="rollup",
        create=create_warehouse,
        step=lambda release, batch_df: insert_lines(
            release, _filter_unloaded_lines(release, batch_df), as_of, days
        ),
        columns=("*", "_metadata.file_path"),
    )
    return warehouse_totals(job.run(spark, data_dir, output, watch, batch_files, every))


def stream_clickstream_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    shards: int = SHARDS,
    watch: str | None = None,
    batch_files: int = BATCH_FILES,
    every: str | None = None,
) -> DataFrame:
    """Stream clickstream events into the sharded `events` table and return totals per shard and day.

    `shards` only applies to a new table. An existing table keeps its current shard count, even if resharded.
    """
    job = TableStream(
        source="clickstream",
        target="events",
        create=lambda release: create_sharded(release, "events", shards),
        step=lambda release, batch_df: append_sharded(release, "events", batch_df),
    )
    events_df = job.run(spark, data_dir, output, watch, batch_files, every).read(
        "events"
    )
    return events_df.groupBy("shard", "event_date").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT user_id) AS user_count"),
        F.expr("sum(duration_ms) AS duration_total"),
    )


def _filter_unloaded_lines(release: Release, lines_df: DataFrame) -> DataFrame:
    if LOADED_FILES_TABLE in release:
        lines_df = delete_keys(lines_df, release.read(LOADED_FILES_TABLE), "file_path")
    return lines_df.drop("file_path")
